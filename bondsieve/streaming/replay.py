"""Backfill a streaming job by replaying historical data one batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.sources.delivery import list_files
from bondsieve.sources.tables import create_file_stream_reader
from bondsieve.storage.files import Folder
from bondsieve.storage.live import LiveTables
from bondsieve.streaming.ingest import load_files, start_file_ingest

DEFAULT_NUM_BATCHES = 3


def batch_number_expr(
    df: DataFrame, day: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> str:
    """Return SQL assigning rows to similarly sized batches in `day` order, never splitting a day."""
    quantiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    upper_bounds = (
        aggregate_by(df, [], ends=f"percentile_approx({day}, array({quantiles}), 100)")
        .first()
        .ends
    )
    return " + ".join(
        ["0", *(f"IF({day} > {bound}, 1, 0)" for bound in (upper_bounds or [])[:-1])]
    )


def replay_table(
    df: DataFrame,
    batch_expr: str,
    work_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> LiveTables:
    """Replay `df` through a streaming job in `batch_expr` order and return the job's tables.

    `start_query` is called once per batch, so the job resumes from its checkpoint every time.
    """
    spark = df.sparkSession
    workspace = Folder(spark, work_dir)
    with_columns(df, batch=batch_expr).write.partitionBy("batch").parquet(
        workspace.path_of("waiting")
    )
    partitions = workspace.entries("waiting")
    if not partitions:
        partitions = ["batch=0"]
        df.write.parquet(workspace.path_of("waiting/batch=0"))
    workspace.make("inbox")
    reader = (
        create_file_stream_reader(spark)
        .schema(df.schema)
        .option("recursiveFileLookup", "true")
    )
    stream = reader.parquet(workspace.path_of("inbox"))
    for batch_number in sorted(int(name.removeprefix("batch=")) for name in partitions):
        workspace.move(f"waiting/batch={batch_number}", f"inbox/{batch_number}")
        start_query(stream, workspace.path_of("store")).awaitTermination()
    return LiveTables(spark, workspace.path_of("store"))


def replay_delivery(
    spark: SparkSession,
    unpack_fn: Callable[[str], object],
    work_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> LiveTables:
    """Stage a delivery with `unpack_fn`, then ingest its directories in `num_batches` batches."""
    workspace = Folder(spark, work_dir)
    unpack_fn(workspace.path_of("waiting"))
    workspace.make("inbox")
    inbox_dir = workspace.path_of("inbox")
    store_dir = workspace.path_of("store")
    folders = workspace.entries("waiting")
    for batch_number in range(num_batches):
        for folder in folders[batch_number::num_batches]:
            workspace.move(f"waiting/{folder}", f"inbox/{folder}")
        start_file_ingest(spark, inbox_dir, store_dir).awaitTermination()
    tables = LiveTables(spark, store_dir)
    if not tables.applied:
        tables.commit("no files", load_files(list_files(spark, inbox_dir)))
    return tables
