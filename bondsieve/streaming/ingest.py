"""Append the academic feed's daily post-era files to a report table as they are delivered."""

from __future__ import annotations

import logging
from datetime import MAXYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bondsieve.functions.dates import number_to_date
from bondsieve.sources.delimited import SOURCE_COLUMNS
from bondsieve.sources.delivery import (
    FILE_DATE,
    academic_post_loader,
    list_files,
    require_readable,
)
from bondsieve.sources.tables import SchemaError
from bondsieve.storage.live import TableChange, LiveTables, slot_expr
from bondsieve.streaming.merging import start_merge_stream

log = logging.getLogger(__name__)

REPORTS_TABLE = "reports"
REJECTS_TABLE = "rejects"

_LOADER = academic_post_loader(max_year=MAXYEAR)


def start_file_ingest(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Watch a delivery's year directories and ingest each file once into `reports` and `rejects`.

    The stream carries only the names of new files. Their contents are loaded by the batch reader,
    so each file can have its own header and large files are still split across tasks.

    A selected file whose name Spark treats as hidden prevents the stream from starting. Once it is
    running, such a file may be an upload in progress, so it only causes a warning on each batch.
    """

    def merge_files(_: LiveTables, new_files: DataFrame) -> dict[str, TableChange]:
        try:
            require_readable(spark, delivery_dir, _LOADER)
        except SchemaError as error:
            log.warning("%s", error)
        return load_files(new_files)

    require_readable(spark, delivery_dir, _LOADER)
    return start_merge_stream(
        list_files(spark, delivery_dir, streaming=True),
        store_dir,
        merge_files,
        trigger_interval,
    )


def load_files(files_df: DataFrame) -> dict[str, TableChange]:
    """Load the listed files and return the changes that append their rows and rejected lines."""
    loaded = _LOADER.read(files_df)
    reports = loaded.rows.selectExpr(*SOURCE_COLUMNS, *_LOADER.layout)
    return {
        REPORTS_TABLE: TableChange(reports, slot_expr(number_to_date("trd_rpt_dt"))),
        REJECTS_TABLE: TableChange(loaded.rejects, slot_expr(FILE_DATE)),
    }
