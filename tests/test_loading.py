"""Tests for loading delivered text files. Malformed lines and unusual file names are synthetic."""

from __future__ import annotations

import bz2
import gzip
import re
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from bondsieve import schemas
from bondsieve.analytics.quality import audit_deliveries, profile_unparsed_values
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.plans.export import export_delivery
from bondsieve.plans.loading import Extracts, read_input
from bondsieve.sources import archive, delivery
from bondsieve.sources.tables import SchemaError, Tables
from bondsieve.storage.stages import PersistedStages, write_csv
from tests.builders import write_delivery_files, table, values
from tests.support import assert_same_rows, settings


def make_archive_tables(spark, folder, file_name, header, lines):
    file_row = {
        "file_id": 1,
        "folder": folder,
        "file_name": file_name,
        "header_text": header,
    }
    line_rows = (
        {"line_id": -i, "line_text": line} for i, line in enumerate(reversed(lines))
    )
    return (
        table(spark, schemas.DELIVERY_FILES, [file_row]),
        table(spark, schemas.DELIVERY_LINES, line_rows, file_id=1),
    )


def test_files_are_selected_by_folder_name_and_date(spark, tmp_path):
    pre = [
        "2002/0044-CORP-ACADEMIC-undated.TXT",
        "2012/0044-corp-academic-2012-02-05.txt",
    ]
    post = [
        "2012/0044-corp-academic-2012-02-06.txt",
        "2014/x-0044-corp-academic-2009-01-01.txt",
    ]
    excluded = [
        "2001/0044-corp-academic-2001-12-31.txt",
        "2012/0044-corp-academic-undated.txt",
        "2012/0044-corp-academic-2012-02-30.txt",
        "2012/0044-agcy-academic-2012-01-02.txt",
        "2015/0044-corp-academic-2015-01-02.txt",
        "0044-corp-academic-2011-01-03.txt",
    ]
    root = write_delivery_files(tmp_path, dict.fromkeys(pre + post + excluded, "A\n"))
    listing = delivery.list_files(spark, root)
    for loader, expected in [
        (delivery.academic_pre_loader(), pre),
        (delivery.academic_post_loader(max_year=2014), post),
    ]:
        assert (
            values(listing.filter(loader.selects), "folder || '/' || file_name")
            == expected
        )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "2011/0044-corp-bond-2011-01-03 [50% ü].txt": (
            '\N{BYTE ORDER MARK}CUSIP_ID| Cpn_Rt |ISSUER_NM\r\n 00123E104 |1e1|Müller "&" Co\r\n'
            "cut|off\r\n\r\nsurplus|1|2|3"
        ),
        "2012/0044-corp-bond-now.txt": "new's.col|cusip_id\nx|007\nx|007\nnew's.col|cusip_id\n",
        "2013/0044-corp-bond-empty.txt": "cusip_id|only_here\n",
    }
    extracts = Extracts(
        spark, write_delivery_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    names_df = extracts.bond_names()
    columns = "file_year", "file_date", "cusip_id", "cpn_rt", "issuer_nm"
    assert values(names_df, *columns, "`new's.col`", "only_here") == [
        (2011, date(2011, 1, 3), "00123E104", 10.0, 'Müller "&" Co', "", ""),
        (2012, None, "007", None, "", "x", ""),
        (2012, None, "007", None, "", "x", ""),
        (2012, None, "cusip_id", None, "", "new's.col", ""),
    ]
    paths = extracts.stages.report.paths
    partitions = sorted(
        path.name for path in Path(paths["bond_names"]).glob("file_year=*")
    )
    assert partitions == ["file_year=2011", "file_year=2012"]
    rejects_df = spark.read.parquet(paths["bond_names_rejects"])
    source_file = next(iter(files))
    assert values(rejects_df, "folder || '/' || file_name", "fault", "line_text") == [
        (source_file, "empty", ""),
        (source_file, "field_count", "cut|off"),
        (source_file, "field_count", "surplus|1|2|3"),
    ]


def test_enhanced_extract_quoting_rules(spark, tmp_path):
    long_text = 'a""' * 20_000
    valid = [
        '1," a,b ",2012-02-06',
        '2,"say ""hi""",20120206',
        '"3","",',
        "4,  x ,2012-02-30",
    ]
    valid.append(f'5,"{long_text}",')
    malformed = ['6,a"b,', '7,"open,', '8,"a"b,', '9, "a",']
    text = "\n".join(['MSG_SEQ_NB,"bond_sym_id",trd_exctn_dt', *valid, *malformed])
    listing = delivery.list_files(
        spark, write_delivery_files(tmp_path, {"enhanced/any name.csv": text})
    )
    loaded = delivery.enhanced_loader().read(listing)
    assert values(loaded.rows, "msg_seq_nb", "bond_sym_id", "trd_exctn_dt") == [
        (1, " a,b ", date(2012, 2, 6)),
        (2, 'say "hi"', date(2012, 2, 6)),
        (3, "", None),
        (4, "x", None),
        (5, 'a"' * 20_000, None),
    ]
    assert values(loaded.rejects, "line_text", "fault") == [
        (line, "quoting") for line in malformed
    ]


def test_multi_split_read_drops_only_the_header(spark, tmp_path):
    text = "\n".join(
        ["rec_ct_nb|cusip_id", *(f"{record_id}|X" for record_id in range(2000))]
    )
    listing = delivery.list_files(
        spark, write_delivery_files(tmp_path, {"2011/0044-corp-academic.txt": text})
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = delivery.academic_pre_loader().read(listing).rows
        actual = values(df, "rec_ct_nb", "spark_partition_id()")
    assert [record_id for record_id, _ in actual] == list(range(2000))
    assert len({partition_id for _, partition_id in actual}) > 4


def test_extract_is_empty_when_no_files_match(spark, tmp_path):
    root = write_delivery_files(tmp_path / "in", {"2011/checksums.txt": "FILE|BYTES\n"})
    extract_df = Extracts(spark, root, str(tmp_path / "out")).academic_post()
    assert extract_df.dtypes == list(schemas.ACADEMIC_POST.items())
    assert extract_df.isEmpty()


def test_compressed_file_without_codec_extension_is_rejected(spark, tmp_path):
    (tmp_path / "enhanced").mkdir()
    (tmp_path / "enhanced/all.csv").write_bytes(gzip.compress(b"cusip_id\nX\n"))
    with pytest.raises(SchemaError, match="enhanced/all.csv is neither UTF-8 text"):
        delivery.enhanced_loader().read(delivery.list_files(spark, str(tmp_path)))


@pytest.mark.parametrize(
    ("ending", "compress"), [(".gz", gzip.compress), (".bz2", bz2.compress)]
)
def test_compressed_delivery_matches_uncompressed(
    spark, tiny_dir, tmp_path, ending, compress
):
    tables = Tables(spark, tiny_dir)
    archive.unpack(
        tables.delivery_files, tables.delivery_lines, str(tmp_path / "plain")
    )
    for i, file in enumerate(sorted(tmp_path.glob("plain/[!_]*/[!.]*"))):
        target_path = (
            tmp_path / "mixed" / file.parent.name / (file.name + ending * (i % 4 > 0))
        )
        target_path.parent.mkdir(parents=True, exist_ok=True)
        target_path.write_bytes(
            compress(file.read_bytes()) if i % 4 else file.read_bytes()
        )
    listing = delivery.list_files(spark, str(tmp_path / "mixed"))
    for loader in delivery.academic_post_loader(), delivery.bond_names_loader():
        loaded = loader.read(listing)
        expected = archive.read_archived(
            tables.delivery_files, tables.delivery_lines, loader
        )
        assert_same_rows(
            loaded.rows.select(*loader.layout), expected.rows.select(*loader.layout)
        )
        assert_same_rows(
            loaded.rejects.drop("file_name"), expected.rejects.drop("file_name")
        )


def test_large_compressed_file_is_parsed_in_multiple_partitions(spark, tmp_path):
    lines = [
        "msg_seq_nb,cusip_id",
        *(f"{seq_number},X" for seq_number in range(5000)),
        "cut off",
    ]
    (tmp_path / "all.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert delivery.is_csv(str(tmp_path / "all.csv.gz"))
    with settings(spark, {GROUP_ROWS_SETTING: 1000}):
        loaded = delivery.read_csv(
            spark, str(tmp_path / "all.csv.gz"), {"msg_seq_nb": "int"}
        )
    actual = values(loaded.rows, "msg_seq_nb", "spark_partition_id()")
    assert [seq_number for seq_number, _ in actual] == list(range(5000))
    assert len({partition_id for _, partition_id in actual}) == 6
    assert values(loaded.rejects, "line_text") == ["cut off"]


def test_large_delivery_is_read_only_on_executors(spark, tmp_path):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Pad the headers so they dominate the bytes-read metric; the rest of each file is negligible.
    padding = " " * 10_000
    templates = [
        "{0}rec_ct_nb|cusip_id\n{1}|X\n",
        "CUSIP_ID|note|REC_CT_NB{0}\nX|new|{1}\n",
    ]
    ids = range(10_000, 12_000)
    files = {
        f"2011/0044-corp-academic-{n}.txt": templates[n % 2].format(padding, n)
        for n in ids
    }
    listing = delivery.list_files(spark, write_delivery_files(tmp_path, files))
    bytes_before = get_bytes_read()
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 8}
    ):
        loaded = delivery.academic_pre_loader().read(listing)
    assert values(loaded.rows, "rec_ct_nb", "note") == [
        (n, "new" * (n % 2)) for n in ids
    ]
    # Tasks read each file twice: once for metadata and once to parse it. Nothing else reads headers.
    assert 2 < (get_bytes_read() - bytes_before) / (len(files) * len(padding)) < 2.3


def test_extract_round_trips_through_csv(spark, tiny_dir, tmp_path):
    reports_df = Tables(spark, tiny_dir).academic_post
    path = str(tmp_path / "post.csv")
    write_csv(reports_df.repartition(2), path)
    stages = PersistedStages(spark, str(tmp_path / "out"))
    assert_same_rows(
        read_input(stages, "post", path, schemas.ACADEMIC_POST), reports_df.fillna("")
    )
    with pytest.raises(SchemaError, match="lacks prev_rec_ct_nb"):
        read_input(stages, "pre", path, schemas.ACADEMIC_PRE)


def test_unpack_restores_exact_file_contents(spark, tmp_path):
    lines = ["b|ü", "", " a | ", "b|ü"]
    archive.unpack(
        *make_archive_tables(spark, "2011", "Bonds.TXT", "X|Y", lines), str(tmp_path)
    )
    assert (tmp_path / "2011/Bonds.TXT").read_text("utf-8") == "\n".join(
        ["X|Y", *lines, ""]
    )


def test_large_file_unpacks_to_part_files_that_load_as_one(spark, tmp_path):
    lines = [f"{i}|1.5" for i in range(100)]
    tables = make_archive_tables(
        spark, "2011", "0044-corp-bond.txt", "CUSIP_ID|CPN_RT", lines
    )
    archive.unpack(*tables, str(tmp_path), lines_per_part=30)
    parts = sorted((tmp_path / "2011/0044-corp-bond.txt").glob("part-*"))
    assert len(parts) == 4
    assert [
        line for part in parts for line in part.read_text().splitlines()[1:]
    ] == lines
    loader = delivery.bond_names_loader()
    unpacked_df = loader.read(delivery.list_files(spark, str(tmp_path))).rows
    assert unpacked_df.count() == 100
    assert_same_rows(unpacked_df, archive.read_archived(*tables, loader).rows)


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="would leave its folder"):
        archive.unpack(
            *make_archive_tables(spark, "..", "escape.txt", "X", []),
            str(tmp_path / "in"),
        )


def test_archived_files_with_special_names_are_loaded(spark, tmp_path):
    patterns = [
        "_{}",
        ".{}",
        "{} resent 10:30 +1%41",
        "%~{}%2E",
        "{}.gz",
        "{}._COPYING_",
        "{} [*]",
    ]
    stems = {
        "2011": "0044-corp-academic",
        "2013": "0044-corp-academic",
        "2014": "0044-corp-bond",
    }
    paths = [
        (folder, pattern.format(stem))
        for folder, stem in {**stems, "enhanced": "all"}.items()
        for pattern in patterns
    ]
    file_rows = [
        {"file_id": i, "folder": folder, "file_name": name}
        for i, (folder, name) in enumerate(paths)
    ]
    files_df = table(spark, schemas.DELIVERY_FILES, file_rows, header_text="CUSIP_ID")
    line_rows = ({"file_id": i, "line_id": i} for i in range(len(paths)))
    lines_df = table(spark, schemas.DELIVERY_LINES, line_rows, line_text="X")
    listing = delivery.list_files(
        spark, archive.unpack(files_df, lines_df, str(tmp_path))
    )
    audit_rows = audit_deliveries(files_df, lines_df, delivery.all_loaders()).collect()
    assert sum(row.loaded for row in audit_rows) == len(paths)
    for loader in delivery.all_loaders():
        expected = sorted(row[:2] for row in audit_rows if row.loader == loader.name)
        assert values(loader.read(listing).rows, "folder", "file_name") == expected


def test_loader_raises_when_selected_file_is_hidden(spark, tmp_path):
    files = {
        "2011/_0044-corp-bond.txt": "A\n",
        "2011/.notes": "A\n",
        "enhanced/_SUCCESS": "",
    }
    extracts = Extracts(
        spark, write_delivery_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    with pytest.raises(
        SchemaError, match="2011/_0044-corp-bond.txt .* %~_0044-corp-bond%2Etxt"
    ):
        extracts.bond_names()
    assert extracts.enhanced().isEmpty()


def test_clock_time_parsing_is_opt_in_and_unparsed_values_warn(spark, tmp_path, caplog):
    times = [
        "9:30:05",
        "23:59:59",
        "93005",
        "10:75:00",
        "24:00:00",
        "9:30:05",
        "",
        "999999",
    ]
    text = "\n".join(
        ["MSG_SEQ_NB,TRD_EXCTN_TM", *(f"{i},{time}" for i, time in enumerate(times))]
    )
    root = write_delivery_files(tmp_path / "in", {"enhanced/all.csv": text})

    def load_times(**options):
        reports_df = Extracts(spark, root, str(tmp_path / "out"), **options).enhanced()
        return [time for _, time in values(reports_df, "msg_seq_nb", "trd_exctn_tm")]

    assert load_times() == [None, None, 93005, None, None, None, None, 999999]
    assert load_times(clock_times=True) == [
        93005,
        235959,
        93005,
        None,
        None,
        93005,
        None,
        999999,
    ]
    assert [message for message in caplog.messages if "did not parse" in message] == [
        f"enhanced_extract: {count} values of trd_exctn_tm did not parse and are null"
        for count in (5, 2)
    ]
    loaded = delivery.enhanced_loader().read(delivery.list_files(spark, root))
    counts = {
        row.column_name: row[2:]
        for row in profile_unparsed_values({"all": loaded}).collect()
    }
    assert counts["trd_exctn_tm"] == (8, 0, 1, 5, 1, "9:30:05")
    assert counts["rptd_pr"] == (8, 8, 0, 0, 0, None)


def test_export_uses_per_year_schema_and_is_idempotent(spark, tmp_path):
    files = {
        "2011/0044-corp-bond.txt": 'CUSIP_ID|CPN_RT|FILE_NAME\n007|1e1|"ü,\\\n007|10|\n',
        "2012/0044-corp-bond.txt": "CUSIP_ID\n#8\n",
    }
    root = write_delivery_files(tmp_path / "in", files)
    export_delivery(spark, root, str(tmp_path / "out"))
    result = export_delivery(spark, root, str(tmp_path / "out"))
    header = ",".join(["file_year", "file_date", *schemas.BOND_NAMES])
    csv_files = Path(result.report.paths["csv"]).glob("*/*.csv")
    assert {
        file.parent.name: file.read_text().splitlines()[0] for file in csv_files
    } == {
        "names_2011": f"{header},file_name",
        "names_2012": header,
    }
    column_stats = {row[:2]: row[2:] for row in result.table.collect()}
    assert column_stats["names_2011", "cusip_id"] == (2, 2, 1, 6)
    assert column_stats["names_2011", "cpn_rt"] == (2, 2, 1, None)
    assert column_stats["names_2011", "file_name"] == (2, 1, 1, 4)
    assert column_stats["names_2012", "issuer_nm"] == (1, 0, 0, 0)


def test_export_replaces_previous_output_when_delivery_changes(spark, tmp_path):
    root = write_delivery_files(
        tmp_path / "in", {"2011/0044-corp-bond-a.txt": "CUSIP_ID\nA\n"}
    )
    export_delivery(spark, root, str(tmp_path / "out"))
    write_delivery_files(
        tmp_path / "in", {"2011/0044-corp-bond-b.txt": "CUSIP_ID\nB\n"}
    )
    result = export_delivery(spark, root, str(tmp_path / "out"))
    assert result.report.paths["csv"] == str(tmp_path / "out/csv")
    exported_df = spark.read.csv(
        str(tmp_path / "out/csv"), header=True, recursiveFileLookup=True
    )
    assert values(exported_df, "cusip_id") == ["A", "B"]


def test_parser_codegen_stays_within_jit_method_size_limit(spark, tmp_path, capsys):
    loader = delivery.enhanced_loader(clock_times=True)
    lines = [",".join(loader.layout), ",".join(['"2013"'] * len(loader.layout))]
    root = write_delivery_files(tmp_path, {"enhanced/enhanced.csv": "\n".join(lines)})
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        loader.read(delivery.list_files(spark, root)).parsed.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_simple_and_complex_quoting_parse_consistently(spark):
    parsed = {"": "", " a ": "a", '""': "", '"é"': "é", '" a"': " a", '"a "': "a "}
    parsed |= {'","': ",", '""""': '"', '"a"",""b"': 'a","b'}
    cases = {
        ",".join(raw): [parsed[field] for field in raw]
        for raw in product(parsed, repeat=3)
    }
    cases |= dict.fromkeys(['"a', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b'])
    dialect = delivery.enhanced_loader().dialect
    fields_expr = (
        f"transform({dialect.split('line')}, field -> {dialect.text('field')})"
    )
    lines_df = table(spark, {"line": "string"}, [{"line": line} for line in cases])
    actual = lines_df.selectExpr("line", fields_expr, dialect.width("line")).collect()
    assert {line: fields for line, fields, _ in actual} == cases
    assert all(
        field_count == (3 if fields else -1) for _, fields, field_count in actual
    )
