"""Helpers for running reference SQL, comparing results and overriding Spark configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bondsieve.storage.files import Folder

TABLES = (
    "academic_pre_reports",
    "academic_post_reports",
    "enhanced_reports",
    "saved_trades",
    "market_holidays",
    "delivery_files",
    "delivery_lines",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run `sql` in DuckDB against the standard tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    left = _canonicalize(actual)
    right = _canonicalize(expected)
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-11, atol=0, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), name


def count_last_rows_written(store_dir: Path, table_name: str) -> int:
    """Return the number of rows written to a live table by its latest commit."""
    return pq.read_table(max((store_dir / table_name).iterdir())).num_rows


def count_total_rows_written(store_dir: Path) -> int:
    """Return the number of rows written across all commits and live tables in a store."""
    return sum(
        pq.read_metadata(file).num_rows for file in store_dir.glob("*/*/*.parquet")
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _canonicalize(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    normalized_fields = [
        pa.field(
            name, pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        )
        for name, data_type in zip(table.column_names, table.schema.types, strict=True)
    ]
    table = table.cast(pa.schema(normalized_fields))
    sort_fields = sorted(
        normalized_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )


def run_and_list_shuffles(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute `df` and return the columns and row count of each shuffle in its physical plan."""
    df.toArrow()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), row_count))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Inject a crash in place of rename `number` (zero-based) and expect the block to raise it."""
    move_counter = count()

    def inject_crash(move):
        def move_or_crash(*args):
            if next(move_counter) >= number:
                raise SimulatedCrash
            move(*args)

        return move_or_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        for name in ("move", "move_over"):
            patch.setattr(Folder, name, inject_crash(getattr(Folder, name)))
        yield
