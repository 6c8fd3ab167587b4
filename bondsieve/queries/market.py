"""Price, liquidity and market activity analytics on a saved transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import indices, liquidity, market, panels
from bondsieve.operators.calendar import Calendar
from bondsieve.operators.daily import daily_prices, filter_regular_trades
from bondsieve.operators.prices import filter_prices
from bondsieve.schemas import ENHANCED
from bondsieve.sources.tables import Tables


def customer_bid_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's daily bid and ask prices from large customer sales and purchases."""
    return liquidity.compute_customer_bid_ask(
        _get_priced_trades(Tables(spark, data_dir))
    )


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill bond-day prices across trading days and record their staleness."""
    tables = Tables(spark, data_dir)
    return panels.build_daily_panel(
        daily_prices(_get_priced_trades(tables)), Calendar(tables.holidays)
    )


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end prices and monthly price returns."""
    tables = Tables(spark, data_dir)
    return panels.compute_monthly_returns(
        daily_prices(_get_priced_trades(tables)), Calendar(tables.holidays)
    )


def bond_liquidity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-trading days and price impact per bond and month."""
    tables = Tables(spark, data_dir)
    return liquidity.compute_monthly_liquidity(
        _get_priced_trades(tables), Calendar(tables.holidays)
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-wide monthly price index from each bond's successive monthly prices."""
    return indices.compute_repeat_sales_index(
        daily_prices(_get_priced_trades(Tables(spark, data_dir)))
    )


def liquidity_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for liquidity quintile portfolios, rebalanced monthly."""
    tables = Tables(spark, data_dir)
    trades = _get_priced_trades(tables)
    calendar = Calendar(tables.holidays)
    returns = panels.compute_monthly_returns(daily_prices(trades), calendar)
    return indices.build_liquidity_portfolios(
        returns, liquidity.compute_monthly_liquidity(trades, calendar)
    )


def trade_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bond's effective half spread from price changes between customer buys and sells."""
    return liquidity.estimate_trade_costs(_get_priced_trades(Tables(spark, data_dir)))


def most_traded_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bonds by trade count for each month."""
    return market.rank_most_traded_bonds(Tables(spark, data_dir).trades)


def market_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, bonds and volume by year, counterparty and trade size, with all subtotals."""
    return market.compute_activity_totals(Tables(spark, data_dir).trades)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size percentiles per year and counterparty."""
    return market.estimate_size_quantiles(Tables(spark, data_dir).trades)


def _get_priced_trades(tables: Tables) -> DataFrame:
    return filter_regular_trades(
        filter_prices(tables.trades, tables.holidays).trades, ENHANCED
    )
