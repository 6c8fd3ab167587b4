"""Bucketed Parquet datasets that preserve their partitioning to avoid a shuffle after reading.

Spark stores bucketing metadata only in its catalog. Each dataset is registered as an external table
just long enough to write it or plan a read, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondsieve.functions.frames import quoted
from bondsieve.storage.files import Folder


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `key` into `count` files, each sorted by `key` and then by `order`."""

    count: int
    key: str
    order: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        writer = df.repartition(self.count, self.key).write.format("parquet")
        with _temp_table_name(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(
                self.key, *self.order
            )
            bucketed_writer.saveAsTable(
                table_name, path=Folder(spark, path).qualified_path()
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the dataset that `write` saved at `path`, preserving its bucketing."""
        location = (
            Folder(spark, path)
            .qualified_path()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        columns = (
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(f"""CREATE TABLE {table_name} ({", ".join(columns)}) USING parquet
                    CLUSTERED BY ({quoted(self.key)})
                    SORTED BY ({", ".join(map(quoted, [self.key, *self.order]))})
                    INTO {self.count} BUCKETS LOCATION '{location}'""")
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files."""
    table_name = f"bondsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
