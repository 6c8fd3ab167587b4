"""Data quality checks across both feeds or both reporting eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import explanations, quality
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.operators import academic, enhanced
from bondsieve.plans import funnels
from bondsieve.sources.tables import Tables


def reversal_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pre-era reversals that match a trade, per feed."""
    tables = Tables(spark, data_dir)
    return funnels.compute_reversal_match_rates(
        tables.academic_pre, tables.academic_post, tables.enhanced
    )


def report_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the fields that cleaning depends on, per report table and month."""
    tables = Tables(spark, data_dir)
    return quality.profile_field_quality(
        {
            "academic_pre_reports": tables.academic_pre,
            "academic_post_reports": tables.academic_post,
            "enhanced_reports": tables.enhanced,
        }
    )


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trade reporting delays per dealer and month."""
    tables = Tables(spark, data_dir)
    return quality.profile_reporting_delays(tables.academic_pre, tables.academic_post)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cleaned trades between the academic and enhanced feeds, per bond-day."""
    tables = Tables(spark, data_dir)
    academic_trades, enhanced_trades = run_concurrently(
        spark,
        [
            lambda: academic.get_distinct_deals(
                tables.academic_pre, tables.academic_post
            ),
            lambda: enhanced.transactions(tables.enhanced),
        ],
    )
    valid_academic_trades = academic.parse_execution_dates(academic_trades).filter(
        "trd_exctn_dt IS NOT NULL"
    )
    return explanations.reconcile_feeds(valid_academic_trades, enhanced_trades)
