"""Test DataFrame builders. Tests specify only the fields that differ from a default trade."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bondsieve import schemas
from bondsieve.schemas import Schema

Fields = Mapping[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

_DEFAULT_FIELDS = {
    "cusip_id": "BOND00001",
    "exctn_tm": 100000,
    "trd_exctn_tm": 100000,
    "trd_rpt_tm": 100500,
    "entrd_vol_qt": 50_000.0,
    "rptd_pr": 100.0,
    "rpt_side_cd": "B",
    "rptg_mkt_mp_id": "d1",
    "rptg_party_id": "d1",
    "cntra_mp_id": "C",
    "cntra_party_id": "C",
    "trc_st": "T",
    "trd_st_cd": "T",
    "rec_ct_nb": 1,
    "msg_seq_nb": 1,
    "systm_cntrl_dt": 20130701,
    "systm_cntrl_nb": 1,
}


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[Fields], /, **defaults: Any
) -> DataFrame:
    """Build a DataFrame with `schema`. Fields missing from both a row and `defaults` are null."""
    rows = list(rows)
    assert all(set(row) <= set(schema) for row in rows)
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()
    )
    records = [{**defaults, **row} for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def pre_reports(spark: SparkSession, *rows: Fields) -> DataFrame:
    dates = {"trd_exctn_dt": 20110301, "trd_rpt_dt": 20110301}
    return table(spark, schemas.ACADEMIC_PRE, rows, **_DEFAULT_FIELDS, **dates)


def post_reports(spark: SparkSession, *rows: Fields) -> DataFrame:
    dates = {"trd_exctn_dt": 20130701, "trd_rpt_dt": 20130701}
    return table(spark, schemas.ACADEMIC_POST, rows, **_DEFAULT_FIELDS, **dates)


def enhanced_pre_reports(spark: SparkSession, *rows: Fields) -> DataFrame:
    dates = {"trd_exctn_dt": date(2011, 3, 1), "trd_rpt_dt": 20110301}
    return table(spark, schemas.ENHANCED_REPORTS, rows, **_DEFAULT_FIELDS, **dates)


def enhanced_post_reports(spark: SparkSession, *rows: Fields) -> DataFrame:
    dates = {"trd_exctn_dt": date(2013, 7, 1), "trd_rpt_dt": 20130701}
    return table(spark, schemas.ENHANCED_REPORTS, rows, **_DEFAULT_FIELDS, **dates)


def trades(spark: SparkSession, *rows: Fields) -> DataFrame:
    return table(
        spark,
        schemas.ENHANCED_TRADES,
        rows,
        **_DEFAULT_FIELDS,
        trd_exctn_dt=date(2013, 7, 1),
    )


def write_delivery_files(root: Path, files: Mapping[str, str]) -> str:
    """Write `files`, a mapping of relative path to text, under `root`."""
    for relative_path, text in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.selectExpr(*columns).collect()),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
