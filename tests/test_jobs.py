"""End-to-end tests for jobs run through the CLI."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from bondsieve import cli
from bondsieve.queries import academic_sql, deliveries_sql
from bondsieve.sources import archive
from bondsieve.sources.tables import Tables
from tests.builders import enhanced_post_reports, trades, values
from tests.support import assert_same_rows, run_sql


def read_csv(directory):
    files = sorted(Path(directory).glob("*.csv"))
    assert files
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def query_as_dict(sql, data_dir, key_column, value_column):
    return {
        row[key_column]: row[value_column] for row in run_sql(sql, data_dir).to_pylist()
    }


def test_cli_runs_job_with_optional_filter(spark, holidays, tmp_path, capsys):
    no_commission_trade = {"buy_cpcty_cd": "A", "cmsn_trd": "N"}
    trades(spark, {"cusip_id": ' 0,"1 '}, no_commission_trade).write.parquet(
        str(tmp_path / "transactions")
    )
    holidays.write.parquet(str(tmp_path / "holidays"))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("transactions", "holidays", "output")
    ]
    cli.main(["enhanced", *path_args, "--drop-agency-without-commission"])
    report = json.loads(capsys.readouterr().out)
    assert read_csv(report["paths"]["daily_prices_csv"]) == [
        {
            "cusip_id": ' 0,"1 ',
            "trd_exctn_dt": "2013-07-01",
            "clean_price": "100.0",
            "volume": "50000.0",
            "transaction_number": "1",
        }
    ]


def test_cli_computes_prices_from_saved_academic_transactions(
    spark, tiny_dir, tmp_path, capsys
):
    era_args = [
        f"--{era}={tiny_dir}/academic_{era}_reports.parquet" for era in ("pre", "post")
    ]
    cli.main(["academic-trades", *era_args, f"--output={tmp_path / 'trades'}"])
    transactions_path = json.loads(capsys.readouterr().out)["paths"]["transactions"]
    input_args = [
        f"--transactions={transactions_path}",
        f"--holidays={tiny_dir}/market_holidays.parquet",
    ]
    cli.main(["academic-prices", *input_args, f"--output={tmp_path / 'prices'}"])
    samples_df = spark.read.parquet(
        json.loads(capsys.readouterr().out)["paths"]["daily_samples"]
    )
    expected = run_sql(academic_sql.DAILY_SAMPLES, tiny_dir)
    assert_same_rows(samples_df.select(*expected.column_names), expected)


def test_cli_runs_standalone_delivery_load(spark, tmp_path, capsys):
    year_dir = tmp_path / "delivery" / "2012"
    year_dir.mkdir(parents=True)
    (year_dir / "0044-corp-bond-2012-03-01.txt").write_text(
        "CUSIP_ID|ISSUER_NM\n007|Acme\n"
    )
    cli.main(["load", f"--delivery={year_dir.parent}", f"--output={tmp_path / 'out'}"])
    (row,) = read_csv(
        Path(json.loads(capsys.readouterr().out)["paths"]["csv"], "names_2012")
    )
    assert (row["cusip_id"], row["issuer_nm"], row["file_date"]) == (
        "007",
        "Acme",
        "2012-03-01",
    )


def test_cli_lists_queries_and_saves_results(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "daily_vwap" in capsys.readouterr().out
    trades(spark, {}).write.parquet(str(tmp_path / "saved_trades.parquet"))
    cli.main(
        ["query", "daily_vwap", f"--data={tmp_path}", f"--output={tmp_path / 'out'}"]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "trd_exctn_dt") == [
        date(2013, 7, 1)
    ]


def test_directory_audit_matches_archive_audit(spark, tiny_dir, tmp_path, capsys):
    tables = Tables(spark, tiny_dir)
    archive.unpack(
        tables.delivery_files, tables.delivery_lines, str(tmp_path), lines_per_part=20
    )
    cli.main(["audit", f"--delivery={tmp_path}"])
    actual = pa.Table.from_pylist(
        list(map(json.loads, capsys.readouterr().out.splitlines()))
    )
    assert_same_rows(actual, run_sql(deliveries_sql.FILE_AUDIT, tiny_dir))


def test_cli_streams_compacts_and_exports(spark, tmp_path, capsys):
    enhanced_post_reports(spark, {}).write.parquet(str(tmp_path / "input"))
    store_arg = f"--store={tmp_path / 'store'}"
    cli.main(["stream", "daily-prices", f"--input={tmp_path / 'input'}", store_arg])
    cli.main(["compact", store_arg])
    assert "daily_prices/0000000001-" in capsys.readouterr().out
    cli.main(["export", "daily_prices", store_arg, f"--output={tmp_path / 'out'}"])
    assert [row["clean_price"] for row in read_csv(tmp_path / "out")] == ["100.0"]
