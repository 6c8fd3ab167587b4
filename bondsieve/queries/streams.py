"""Backfill the streaming jobs from the source tables in several batches, restarting after each."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bondsieve.operators.prices import SIZED_TICK
from bondsieve.sources import archive
from bondsieve.sources.tables import Tables
from bondsieve.storage.live import LiveTables
from bondsieve.storage.scratch import create_scratch_dir
from bondsieve.streaming import alerts, ingest, monitoring, replay, trades


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily files as they arrive, appending to the post-era report table."""
    tables = Tables(spark, data_dir)
    unpack = partial(archive.unpack, tables.delivery_files, tables.delivery_lines)
    live_tables = replay.replay_delivery(
        spark, unpack, create_scratch_dir(spark, "stream")
    )
    return live_tables.read(ingest.REPORTS_TABLE)


def stream_post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of academic trades that have not been withdrawn."""
    reports = Tables(spark, data_dir).academic_post
    return _backfill(reports, "trd_rpt_dt", trades.start_standing_trades).read(
        trades.TRADES_TABLE
    )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional bond-day prices from the stream of enhanced reports."""
    reports = Tables(spark, data_dir).enhanced.selectExpr(
        *trades.DAILY_PRICES_INPUT_COLUMNS
    )
    return _backfill(reports, "trd_rpt_dt", trades.start_daily_prices).read(
        trades.DAILY_PRICES_TABLE
    )


def stream_unmatched_dealer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interdealer reports with no matching counterparty report within 15 minutes."""
    reports = Tables(spark, data_dir).academic_post.selectExpr(
        *alerts.CONFIRMATION_INPUT_COLUMNS
    )
    live_tables = _backfill(reports, "trd_rpt_dt", alerts.start_unconfirmed_reports)
    return live_tables.read(alerts.UNCONFIRMED_TABLE)


def stream_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price spikes (jumps that immediately revert) as soon as the bond's next trade arrives."""
    saved_trades = Tables(spark, data_dir).trades.selectExpr(*SIZED_TICK)
    live_tables = _backfill(
        saved_trades, "unix_date(trd_exctn_dt)", alerts.start_price_spikes
    )
    return live_tables.read(alerts.SPIKES_TABLE)


def stream_report_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, amendments and late trades in the enhanced feed per reporting hour."""
    reports = Tables(spark, data_dir).enhanced.selectExpr(
        *monitoring.HOURLY_COUNTS_INPUT_COLUMNS
    )
    live_tables = _backfill(reports, "trd_rpt_dt", monitoring.start_hourly_counts)
    return live_tables.read(monitoring.HOURLY_COUNTS_TABLE)


def _backfill(
    table: DataFrame, day: str, start: Callable[[DataFrame, str], StreamingQuery]
) -> LiveTables:
    work_dir = create_scratch_dir(table.sparkSession, "stream")
    return replay.replay_table(
        table, replay.batch_number_expr(table, day), work_dir, start
    )
