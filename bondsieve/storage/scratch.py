"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from bondsieve.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_ROWS_KEY = "spark.bondsieve.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
_BYTES_PER_ROW = 50
_PASSES_PER_TABLE = 6
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its exact row count and any other observed metrics."""

    frame: DataFrame
    rows: int
    figures: dict[str, Any]

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a size-based join hint, for use as the right side of a join."""
        return broadcast_if_small(self.frame, self.rows)


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for the broadcast side of a join."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if the count `rows` is within the limit, else a sort-merge join."""
    limit = get_broadcast_row_limit(frame.sparkSession)
    return broadcast(frame) if rows <= limit else frame.hint("merge")


def is_broadcastable(frame: DataFrame) -> bool:
    """Check whether Spark would broadcast `frame` given its input size, without running a job.

    Profiling or repartitioning such a small input costs more than it can save.
    """
    spark = frame.sparkSession
    estimated_bytes = int(
        str(frame._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimated_bytes < min(
        threshold, _BYTES_PER_ROW * get_broadcast_row_limit(spark)
    )


def materialize(frame: DataFrame, /, **figures: str) -> Materialized:
    """Write `frame` to a reliable checkpoint, observing the SQL aggregates in `figures`."""
    _get_checkpoint_dir(frame.sparkSession)
    observed_df, observation = observe_metrics(frame, **figures)
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    return Materialized(checkpointed_df, metrics.pop("rows"), metrics)


def materialize_as_table(frame: DataFrame, /, **figures: str) -> Materialized:
    """Like `materialize`, but via Parquet: slower, but gives Spark accurate size statistics."""
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    observed_df, observation = observe_metrics(frame, **figures)
    observed_df.write.parquet(path)
    metrics = observation.get
    return Materialized(
        spark.read.schema(frame.schema).parquet(path), metrics.pop("rows"), metrics
    )


def materialize_pass(frame: DataFrame, number: int, /, **figures: str) -> Materialized:
    """Materialize the result of iteration `number` of an iterative self-join.

    A checkpoint preserves Spark's size estimate, which each self-join squares until query planning
    alone takes minutes. Writing to Parquet every few iterations resets the estimate.
    """
    materialize_fn = materialize if number % _PASSES_PER_TABLE else materialize_as_table
    return materialize_fn(frame, **figures)


def observe_metrics(
    frame: DataFrame, /, **figures: str
) -> tuple[DataFrame, Observation]:
    """Observe the row count (`rows`) and the aggregates in `figures` on `frame`'s next action."""
    observation = Observation()
    aggregates = {"rows": "count(*)", **figures}
    columns = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return frame.observe(observation, *columns), observation


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files as soon as the action ends.

    Otherwise they remain until garbage collection, and disk usage grows with each step of a job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty, session-scoped directory that all executors can access."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary(purpose)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Get or set the application's checkpoint directory. Only local mode needs no shared root."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, "")
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and urlparse(shared_dir).path.strip("./") in current_dir:
        return current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = Folder(spark, f"file:{tempfile.gettempdir()}").make_temporary(
            "bondsieve"
        )
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()
