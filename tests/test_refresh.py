"""Tests for the incremental refresh of extracts by year, using synthetic delivery files."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from bondsieve import cli
from bondsieve.plans.loading import Extracts, refresh_delivery, load_stored_extract
from tests.builders import write_delivery_files, values
from tests.support import stopping_at_move

SOURCE_FILES = {
    "2010/0044-corp-academic-a.txt": "CUSIP_ID|ENTRD_VOL_QT|OLD\nA|5|x\nA|-1|x\n|2|x\ncut off\n",
    "2011/0044-corp-academic-b.txt": "CUSIP_ID\nB\n",
}


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_delivery_files(tmp_path / "in", SOURCE_FILES), str(tmp_path / "out")


def load(spark, folders) -> tuple[list[str], list[str]]:
    """Refresh the pre-era extract and return the reloaded and dropped years."""
    extracts = Extracts(spark, *folders)
    extract_df = extracts.academic_pre()
    metrics = extracts.stages.report.figures
    assert extract_df.count() == metrics["pre_extract"]
    return metrics["pre_extract_reloaded"], metrics["pre_extract_dropped"]


def test_rewrites_only_year_partitions_with_changed_files(spark, folders, capsys):
    delivery_dir = Path(folders[0])
    table_dir = Path(folders[1], "pre_extract")
    assert load(spark, folders) == (["2010", "2011"], [])
    assert load(spark, folders) == ([], [])
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in table_dir.glob("file_year=2010/*")
    }

    write_delivery_files(
        delivery_dir, {"2011/0044-corp-academic-c.txt": "NEW|CUSIP_ID\ny|C\n"}
    )
    assert load(spark, folders) == (["2011"], [])
    assert {
        file: file.stat().st_mtime_ns for file in table_dir.glob("file_year=2010/*")
    } == original_mtimes
    extract = load_stored_extract(spark, folders[1], "pre_extract")
    bonds_df = (
        extract.rows()
        .filter("cusip_id > ''")
        .select("cusip_id", "old", "new")
        .distinct()
    )
    assert values(bonds_df, *bonds_df.columns) == [
        ("A", "x", ""),
        ("B", "", ""),
        ("C", "", "y"),
    ]
    assert values(extract.rejects(), "file_name") == ["0044-corp-academic-a.txt"]
    extract.rows().filter("file_year = 2011").explain()
    assert "PartitionFilters: [isnotnull(file_year" in capsys.readouterr().out
    assert values(
        spark.read.parquet(str(table_dir / "file_year=2011")), "cusip_id"
    ) == ["B", "C"]

    (delivery_dir / "2010/0044-corp-academic-a.txt").unlink()
    assert load(spark, folders) == ([], ["2010"])
    extract = load_stored_extract(spark, folders[1], "pre_extract")
    assert "old" not in extract.rows().columns and extract.rejects().isEmpty()
    assert [partition_dir.name for partition_dir in table_dir.iterdir()] == [
        "file_year=2011"
    ]

    next(table_dir.glob("file_year=2011/part-*")).unlink()
    assert load(spark, folders) == (["2011"], [])
    assert values(spark.read.parquet(str(table_dir)), "cusip_id") == ["B", "C"]


@pytest.mark.parametrize(("stop", "bond"), [(0, "B"), (1, "CHANGED"), (2, "CHANGED")])
def test_interrupted_refresh_stays_consistent_and_completes_on_retry(
    spark, folders, stop, bond
):
    load(spark, folders)
    write_delivery_files(
        Path(folders[0]), {"2011/0044-corp-academic-b.txt": "CUSIP_ID\nCHANGED\n"}
    )
    with stopping_at_move(stop):
        load(spark, folders)
    extract = load_stored_extract(spark, folders[1], "pre_extract")
    assert values(extract.rows(), "cusip_id") == ["", "A", "A", bond]
    assert load(spark, folders) == ([] if stop else ["2011"], [])
    published_df = spark.read.parquet(f"{folders[1]}/pre_extract")
    assert values(published_df, "cusip_id") == ["", "A", "A", "CHANGED"]


def test_summary_lists_stored_partitions_with_their_refresh_labels(
    spark, folders, capsys
):
    cli.main(
        ["refresh", f"--delivery={folders[0]}", f"--output={folders[1]}", "--label=May"]
    )
    assert json.loads(capsys.readouterr().out)["figures"]["pre_extract_rejects"] == 1
    write_delivery_files(
        Path(folders[0]), {"2011/0044-corp-bond-2011-01-03.txt": "CUSIP_ID\nB\nb\n"}
    )
    summary_df = refresh_delivery(spark, *folders, label="June").table
    assert values(summary_df, *summary_df.columns) == [
        ("bond_names", 2011, 2, 2, 0, "June"),
        ("pre_extract", 2010, 3, 1, 7, "May"),
        ("pre_extract", 2011, 1, 1, 0, "May"),
    ]
