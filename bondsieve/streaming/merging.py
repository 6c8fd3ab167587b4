"""Merge a stream into live tables, committing each micro-batch exactly once.

A cancellation may arrive a year after its trade, or before it, so state can never be expired.
It is therefore kept in tables clustered by day rather than in the executors' state store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondsieve.storage.live import TableChange, LiveTables

MergeFunction = Callable[[LiveTables, DataFrame], Mapping[str, TableChange]]


def start_merge_stream(
    stream: DataFrame,
    store_dir: str,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
    **settings: float,
) -> StreamingQuery:
    """Apply `merge_fn` to each micro-batch and commit its changes to the tables in `store_dir`.

    With a `trigger_interval` such as '1 minute', the query runs until stopped; otherwise it ends
    after processing all available data. A restart on the same directory resumes from the checkpoint
    and skips a replayed batch that was already committed. The job's `settings` must not change.
    """
    tables = LiveTables(stream.sparkSession, store_dir, **settings)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label not in tables.applied:
            tables.commit(
                label, merge_fn(tables, batch_df), supersedes=f"batch-{batch_id - 1}"
            )

    checkpoint_dir = f"{store_dir}/progress"
    writer = stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
