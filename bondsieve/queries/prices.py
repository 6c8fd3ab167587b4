"""Pricing stage queries on a saved transaction table: calendar, filters and bond-day aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.operators import calendar, daily, medians, optional_filters, prices
from bondsieve.plans.enhanced import build_from_transactions
from bondsieve.plans.pricing import PriceOptions
from bondsieve.schemas import ENHANCED
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import create_scratch_dir


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from 1970 to 2030 with a trading-day flag and a running trading-day count."""
    return calendar.build_trading_calendar(Tables(spark, data_dir).holidays)


def business_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the nine-trading-day window centred on each bond-day."""
    tables = Tables(spark, data_dir)
    return calendar.build_bond_day_windows(
        tables.trades, calendar.Calendar(tables.holidays)
    )


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's trade-to-trade returns, with their lag and lead values."""
    return prices.compute_price_changes(Tables(spark, data_dir).trades)


def price_reversal_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trades whose price moves by more than 10% and reverts on the next trade."""
    return prices.apply_reversal_filter(Tables(spark, data_dir).trades)


def price_reversal_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades dropped by repeating the reversal filter until it converges."""
    return prices.find_spikes_iteratively(Tables(spark, data_dir).trades)


def bond_day_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price of each bond-day and of its centred nine-trading-day window."""
    tables = Tables(spark, data_dir)
    return medians.compute_bond_day_medians(tables.trades, tables.holidays)


def approx_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the nine-day median from a bounded-size summary of each bond-day."""
    tables = Tables(spark, data_dir)
    return medians.approximate_window_medians(tables.trades, tables.holidays)


def median_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trades priced within 10% of both their daily and nine-day medians."""
    tables = Tables(spark, data_dir)
    return prices.apply_median_filter(tables.trades, tables.holidays)


def price_filter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades rejected by either price filter, labelled with the filter that dropped them."""
    tables = Tables(spark, data_dir)
    return prices.filter_prices(tables.trades, tables.holidays).rejects


def price_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades that the two price filters drop and keep at cutoffs of 2%, 5%, 10% and 20%."""
    tables = Tables(spark, data_dir)
    return prices.sweep_cutoffs(tables.trades, tables.holidays)


def settlement_lag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trades with an unusually short or long settlement lag."""
    tables = Tables(spark, data_dir)
    return optional_filters.drop_unusual_settlement(tables.trades, tables.holidays)


def agency_no_commission_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer trades in which the dealer acted as an agent without commission."""
    return optional_filters.drop_agency_without_commission(
        Tables(spark, data_dir).trades, ENHANCED
    )


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP, volume and trade count per bond-day from unfiltered trades."""
    return daily.daily_prices(Tables(spark, data_dir).trades)


def daily_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight bond-day samples defined by market, trade size, side and counterparty."""
    return daily.daily_samples(Tables(spark, data_dir).trades, ENHANCED)


def snapshot_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that applies both price filters to saved transactions and aggregates by bond-day."""
    return _build_daily_prices(Tables(spark, data_dir), PriceOptions())


def strict_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `snapshot_daily_prices` job, excluding no-commission agency trades and unusual settlements."""
    options = PriceOptions(
        drop_agency_without_commission=True, drop_unusual_settlement=True
    )
    return _build_daily_prices(Tables(spark, data_dir), options)


def _build_daily_prices(tables: Tables, options: PriceOptions) -> DataFrame:
    input_paths = tables.path("saved_trades"), tables.path("market_holidays")
    output_dir = create_scratch_dir(tables.spark, "prices")
    return build_from_transactions(
        tables.spark, *input_paths, output_dir, options
    ).table
