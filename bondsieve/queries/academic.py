"""Queries for the academic feed's individual cleaning steps and end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import explanations
from bondsieve.functions.frames import with_columns
from bondsieve.operators import academic, academic_post, academic_pre
from bondsieve.operators.near_matches import find_near_matches
from bondsieve.plans import academic as jobs
from bondsieve.plans import funnels
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import materialize, create_scratch_dir


def academic_post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-era trades with no cancellation, correction or reversal by control number."""
    return academic_post.clean(Tables(spark, data_dir).academic_post)


def academic_post_clean_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean post-era trades, also applying reversals linked only by previous control number."""
    return academic_post.clean(
        Tables(spark, data_dir).academic_post, follow_pointers=True
    )


def late_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncancelled post-era reversals of trades executed before the rule change."""
    return academic_post.get_late_reversals(Tables(spark, data_dir).academic_post)


def academic_reversal_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversals of pre-era trades, filed in either era, with sequence numbers."""
    tables = Tables(spark, data_dir)
    reversals = academic_pre.get_reversals(tables.academic_pre, tables.academic_post)
    return with_columns(academic_pre.add_filing_sequence(reversals), seq="INT(seq)")


def academic_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-era trades that match a reversal."""
    return academic_pre.find_reversed_trades(
        _build_match_candidates(Tables(spark, data_dir))
    )


def academic_pre_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-era trades that were not cancelled, replaced or reversed."""
    tables = Tables(spark, data_dir)
    return academic_pre.clean(tables.academic_pre, tables.academic_post)


def academic_era_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned trades from both eras under a common schema."""
    tables = Tables(spark, data_dir)
    return academic.merged_trades(tables.academic_pre, tables.academic_post)


def academic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: build transactions, excluding wash trades and including both sides of locked-in trades."""
    output_dir = create_scratch_dir(spark, "academic")
    return jobs.build_transactions(
        spark, *_get_extract_paths(Tables(spark, data_dir)), output_dir
    ).table


def academic_deduped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: build transactions and deduplicate interdealer trades."""
    output_dir = create_scratch_dir(spark, "academic")
    return jobs.build_deduped_trades(
        spark, *_get_extract_paths(Tables(spark, data_dir)), output_dir
    ).table


def academic_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: build the eight bond-day samples from the two report extracts."""
    tables = Tables(spark, data_dir)
    return jobs.build_daily_samples(
        spark,
        *_get_extract_paths(tables),
        tables.path("market_holidays"),
        create_scratch_dir(spark, "academic"),
    ).table


def academic_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the academic job."""
    tables = Tables(spark, data_dir)
    return funnels.build_academic_funnel(
        tables.academic_pre, tables.academic_post, tables.holidays
    )


def academic_report_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post-era report with the reason it is kept or removed during cleaning."""
    return explanations.label_report_outcomes(Tables(spark, data_dir).academic_post)


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched reversals of pre-era trades, with the reason each failed to match."""
    return academic_pre.find_unmatched_reversals(
        _build_match_candidates(Tables(spark, data_dir))
    ).selectExpr(
        "* EXCEPT (exctn_tm, trd_rpt_tm, trd_rpt_ts, seq, equal_trades, reason)",
        "INT(seq)",
        "equal_trades",
        "reason",
    )


def reversal_near_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched reversals one-to-one to their likely original trades."""
    tables = Tables(spark, data_dir)
    candidates = _build_match_candidates(tables)
    unreversed_trades = academic_pre.drop_reversed(
        academic_pre.trades(tables.academic_pre),
        academic_pre.find_reversed_trades(candidates),
    )
    return find_near_matches(
        academic_pre.find_unmatched_reversals(candidates), unreversed_trades
    )


def _get_extract_paths(tables: Tables) -> tuple[str, str]:
    return tables.path("academic_pre_reports"), tables.path("academic_post_reports")


def _build_match_candidates(tables: Tables) -> DataFrame:
    return academic_pre.build_match_candidates(
        academic_pre.trades(tables.academic_pre),
        materialize(
            academic_pre.get_reversals(tables.academic_pre, tables.academic_post)
        ),
    )
