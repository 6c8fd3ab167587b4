"""Dealer and interdealer network analytics on the academic feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import dealers, holdings, intermediation, markups, network
from bondsieve.operators import academic, academic_post, interdealer
from bondsieve.plans.academic import AcademicJob, filtered_trades
from bondsieve.plans.pricing import DEFAULT_OPTIONS
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import create_scratch_dir
from bondsieve.storage.stages import PersistedStages


def wash_trades_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wash trade (self-trade) counts and volume per dealer and year."""
    return dealers.summarise_wash_trades(
        academic.merged_trades(*_reports(spark, data_dir))
    )


def interdealer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the buy and sell reports of each interdealer trade, retaining unmatched reports."""
    return interdealer.pair_dealer_reports(
        academic.transactions(*_reports(spark, data_dir))
    )


def dealer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's running position in each bond."""
    return dealers.compute_daily_inventory(
        academic.transactions(*_reports(spark, data_dir))
    )


def dealer_holding_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases to sales in FIFO order per dealer and bond."""
    return holdings.match_holding_lots(
        academic.transactions(*_reports(spark, data_dir))
    )


def dealer_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly seller-to-buyer network from deduplicated trades."""
    return dealers.build_yearly_network(
        academic.get_distinct_deals(*_reports(spark, data_dir))
    )


def dealer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of customer volume among dealers per bond and year."""
    return dealers.compute_concentration(
        academic.transactions(*_reports(spark, data_dir))
    )


def dealer_markup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dealer's markup relative to others, controlling for bond and trade size."""
    tables = Tables(spark, data_dir)
    stages = PersistedStages(spark, create_scratch_dir(spark, "markups"))
    job = AcademicJob(
        stages, tables.academic_pre, tables.academic_post, markups.TRADE_COLUMNS
    )
    trades = filtered_trades(stages, job.deduped(), tables.holidays, DEFAULT_OPTIONS)
    return markups.estimate_dealer_effects(markups.compute_customer_markups(trades))


def intermediation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lot sold by a customer through any number of dealers to its final buyer."""
    return intermediation.find_intermediation_chains(
        academic.get_distinct_deals(*_reports(spark, data_dir))
    )


def dealer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-era dealer purchases resold within 15 minutes, with the markup."""
    return dealers.find_quick_resales(_load_post_trades(spark, data_dir))


def approx_dealer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bond and bond-day counts for each dealer, per year and overall."""
    return dealers.estimate_bond_coverage(_load_post_trades(spark, data_dir))


def dealer_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's PageRank in the post-era interdealer network."""
    return network.compute_centrality(_load_post_trades(spark, data_dir))


def dealer_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers and connected components in the post-era interdealer network."""
    return network.compute_core_numbers(_load_post_trades(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.academic_pre, tables.academic_post


def _load_post_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return academic_post.clean(Tables(spark, data_dir).academic_post)
