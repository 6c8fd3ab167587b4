"""Salted joins for skewed data, where a hot key such as a heavily duplicated trade may dominate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from bondsieve.functions.frames import with_columns, aggregate_by, make_unique_name
from bondsieve.operators.joins import join_by_partition_key, key_hash
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import Materialized, get_broadcast_row_limit, materialize


@dataclass(frozen=True)
class SaltedJoin:
    """Joins on `keys`, with `rows` as the left side, that spread hot keys across tasks.

    A key's number of salt buckets is its row count divided by the average rows per task, rounded
    up. A row's salt is derived from its input partition ID. This also spreads duplicate rows and
    null keys, and a retried task assigns the same salts.
    """

    rows: DataFrame
    keys: Sequence[str]

    def join(self, other: DataFrame, max_rows: int, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with `other`, which has at most `max_rows` rows.

        A small table is broadcast. Otherwise its rows are replicated for each salt of their key.
        """
        if max_rows <= get_broadcast_row_limit(other.sparkSession):
            return self.rows.join(broadcast(other), list(self.keys), how)
        salt_col = make_unique_name("lane", [*self.rows.columns, *other.columns])
        salted, replicated = self._in_lanes(other, salt_col)
        return salted.join(replicated.hint("merge"), [*self.keys, salt_col], how).drop(
            salt_col
        )

    def join_on(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run a null-safe join like `joins.join_on`, where `other` can be of any size."""
        sides = (self.rows, other)
        hash_expr = key_hash(self.rows, self.keys)
        if self._sizes.figures["largest"] > self._share:
            # Duplicate rows compress so well that Spark would otherwise coalesce the partitions.
            num_partitions = get_shuffle_partitions(other.sparkSession)
            left, right = (
                with_columns(side, _route=f"{hash_expr} ^ _lane")
                .drop("_lane")
                .repartition(num_partitions, "_route")
                for side in self._in_lanes(other, "_lane")
            )
        else:
            left, right = (with_columns(side, _route=hash_expr) for side in sides)
        return join_by_partition_key(
            left, right.hint("merge"), "_route", self.keys, how
        ).drop("_route")

    @cached_property
    def _sizes(self) -> Materialized:
        """The row count (`members`) of each hashed `key`."""
        hashed = self.rows.select(xxhash64(*self.keys).alias("key"))
        key_counts = aggregate_by(hashed, ["key"], members="count(*)")
        return materialize(
            key_counts, total="sum(members)", largest="coalesce(max(members), 0)"
        )

    @property
    def _share(self) -> float:
        return (self._sizes.figures["total"] or 1) / get_shuffle_partitions(
            self.rows.sparkSession
        )

    @cached_property
    def _frequent(self) -> DataFrame:
        """The hash (`key`) and salt count (`lanes`) of hot keys: fewer rows than shuffle tasks."""
        num_salts = ceil(col("members") / self._share).cast("int").alias("lanes")
        return self._sizes.frame.select("key", num_salts).filter("lanes > 1")

    def _in_lanes(self, other: DataFrame, salt_col: str) -> tuple[DataFrame, DataFrame]:
        """Salt the left side and replicate the rows of `other` for every salt of their key."""
        row_salt = pmod(spark_partition_id(), col(salt_col))
        all_salts = explode(sequence(lit(0), col(salt_col) - 1))
        return (
            self._with_lane_count(self.rows, salt_col).withColumn(salt_col, row_salt),
            self._with_lane_count(other, salt_col).withColumn(salt_col, all_salts),
        )

    def _with_lane_count(self, df: DataFrame, output_col: str) -> DataFrame:
        hot_keys = broadcast(
            self._frequent.select(struct("key", "lanes").alias(output_col))
        )
        hashed = expr(key_hash(self.rows, self.keys))
        joined = df.join(hot_keys, hashed == col(output_col)["key"], "left")
        return joined.withColumn(output_col, coalesce(col(output_col)["lanes"], lit(1)))
