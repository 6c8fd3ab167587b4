"""Queries for the enhanced feed's individual cleaning steps and end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import explanations
from bondsieve.operators import (
    corrections,
    enhanced,
    enhanced_post,
    enhanced_pre,
    interdealer,
)
from bondsieve.plans import enhanced as jobs
from bondsieve.plans import funnels, incremental
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import create_scratch_dir

# Report date ranges for the three deliveries in `daily_prices_upsert`.
DELIVERY_FILTERS = (
    "trd_rpt_dt < 20130701",
    "trd_rpt_dt >= 20130701 AND trd_rpt_dt < 20140101",
    "trd_rpt_dt >= 20140101",
)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per status code, with a breakdown by era."""
    return enhanced.status_counts(Tables(spark, data_dir).enhanced)


def enhanced_post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-era trades with no matching cancellation, correction or reversal."""
    return enhanced_post.clean(Tables(spark, data_dir).enhanced)


def enhanced_pre_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-era trades that were not cancelled on their report date."""
    return enhanced_pre.get_uncancelled_trades(Tables(spark, data_dir).enhanced)


def correction_chain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the latest correction in each pre-era chain to its original report."""
    return corrections.chain_links(
        enhanced_pre.get_corrections(Tables(spark, data_dir).enhanced)
    )


def correction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pre-era correction's original report, handling branches, time changes and cycles."""
    reports = Tables(spark, data_dir).enhanced
    return corrections.chain_roots(
        enhanced_pre.trades(reports), enhanced_pre.get_corrections(reports)
    )


def enhanced_pre_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncancelled pre-era trades, replacing each corrected one with its latest correction."""
    return enhanced_pre.get_corrected_trades(Tables(spark, data_dir).enhanced)


def enhanced_pre_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected pre-era trades, excluding reversals and the trades they reverse."""
    return enhanced_pre.clean(Tables(spark, data_dir).enhanced)


def enhanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: clean the trades from both eras and drop the buy side of interdealer trades."""
    reports_path = Tables(spark, data_dir).path("enhanced_reports")
    return jobs.build_transactions(
        spark, reports_path, create_scratch_dir(spark, "enhanced")
    ).table


def enhanced_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compute price, volume and trade count per bond-day from the raw reports."""
    tables = Tables(spark, data_dir)
    input_paths = tables.path("enhanced_reports"), tables.path("market_holidays")
    return jobs.build_daily_prices(
        spark, *input_paths, create_scratch_dir(spark, "enhanced")
    ).table


def daily_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: upsert the bond-day table from three incremental deliveries and return the result."""
    tables = Tables(spark, data_dir)
    store_dir = create_scratch_dir(spark, "daily-prices")
    for delivery_number, date_filter in enumerate(DELIVERY_FILTERS, start=1):
        delivery = tables.enhanced.filter(date_filter)
        snapshot = incremental.apply_delivery(
            store_dir, delivery_number, delivery, tables.holidays
        )
    return snapshot.read(incremental.DAILY_PRICES_TABLE)


def enhanced_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the enhanced job."""
    tables = Tables(spark, data_dir)
    return funnels.build_enhanced_funnel(tables.enhanced, tables.holidays)


def dealer_key_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots reported by both a buying and a selling dealer, with counts per side."""
    return interdealer.find_two_sided_lots(
        enhanced.merged_trades(Tables(spark, data_dir).enhanced)
    )


def orphan_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched cancellations and reversals (near matches or missing original trades)."""
    return explanations.find_unmatched_cancellations(Tables(spark, data_dir).enhanced)


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bond-days whose trades changed after the execution date."""
    return explanations.find_daily_restatements(Tables(spark, data_dir).enhanced)
