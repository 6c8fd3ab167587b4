"""Read Parquet input tables and validate them against their expected schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bondsieve import schemas
from bondsieve.schemas import Schema


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: Schema, label: str) -> DataFrame:
    """Validate column names and types against `schema` and return `df`. Allows extra columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in schema.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return df


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder, failing fast if it doesn't match `schema`."""
    return require_columns(spark.read.parquet(path), schema, path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark ignores files more than a week older than the newest one it has seen. That
    would skip late-arriving files that were moved or copied with their original modification time.
    """
    return spark.readStream.option("maxFileAge", "10000000d")


@dataclass(frozen=True)
class Tables:
    """Input tables stored in a data folder as `<table name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def academic_pre(self) -> DataFrame:
        return self._read("academic_pre_reports", schemas.ACADEMIC_PRE)

    @cached_property
    def academic_post(self) -> DataFrame:
        return self._read("academic_post_reports", schemas.ACADEMIC_POST)

    @cached_property
    def enhanced(self) -> DataFrame:
        return self._read("enhanced_reports", schemas.ENHANCED_REPORTS)

    @cached_property
    def trades(self) -> DataFrame:
        return self._read("saved_trades", schemas.ENHANCED_TRADES)

    @cached_property
    def holidays(self) -> DataFrame:
        return self._read("market_holidays", schemas.HOLIDAYS)

    @cached_property
    def delivery_files(self) -> DataFrame:
        return self._read("delivery_files", schemas.DELIVERY_FILES)

    @cached_property
    def delivery_lines(self) -> DataFrame:
        return self._read("delivery_lines", schemas.DELIVERY_LINES)

    def _read(self, table: str, schema: Schema) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)
