"""Bond-day aggregates: volume-weighted price, volume and trade count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bondsieve.functions.frames import aggregate_by
from bondsieve.functions.trades import NOTIONAL, is_regular
from bondsieve.schemas import BOND_DAY_KEY, FeedColumns

# Minimum notionals for the clean samples and their large-trade variants.
MIN_RETAIL_VOLUME = 10_000
MIN_INSTITUTIONAL_VOLUME = 100_000


def daily_prices(
    trades: DataFrame, keys: Sequence[str] = BOND_DAY_KEY, **further: str
) -> DataFrame:
    """Compute `clean_price`, `volume` and `transaction_number` per bond-day.

    `further` holds additional SQL aggregates. Nulls propagate: any null volume makes both the
    volume and the price null. A null price or a total volume of 0 makes the price null.
    """
    return aggregate_by(trades, keys, **_build_daily_aggregates(), **further)


def filter_regular_trades(trades: DataFrame, feed: FeedColumns) -> DataFrame:
    """Drop when-issued, specially priced and primary-market trades."""
    return trades.filter(is_regular(feed))


def get_sample_predicates(feed: FeedColumns) -> dict[str, str]:
    """Return the SQL predicate for each of the eight samples, keyed by sample name.

    `clean_sell` and `clean_buy` are named from the reporting dealer's side. The two samples of
    large customer trades are named from the customer's side, so a dealer buy is a customer sell.
    """
    is_clean = f"{is_regular(feed)} AND {NOTIONAL} >= {MIN_RETAIL_VOLUME}"
    is_large = f"{is_clean} AND {NOTIONAL} >= {MIN_INSTITUTIONAL_VOLUME}"
    is_customer = f"{feed.counterparty} = 'C'"
    return {
        "complete": "true",
        "clean": is_clean,
        "clean_100k": is_large,
        "clean_customers": f"{is_clean} AND {is_customer}",
        "clean_sell": f"{is_clean} AND rpt_side_cd = 'S'",
        "clean_buy": f"{is_clean} AND rpt_side_cd = 'B'",
        "clean_sell_customer": f"{is_large} AND {is_customer} AND rpt_side_cd = 'B'",
        "clean_buy_customer": f"{is_large} AND {is_customer} AND rpt_side_cd = 'S'",
    }


def daily_samples(trades: DataFrame, feed: FeedColumns) -> DataFrame:
    """Compute `daily_prices` for all eight samples in one scan and one shuffle.

    All samples are aggregated together per bond-day, then exploded into one row per `sample`.
    """
    predicates = get_sample_predicates(feed)
    flag_exprs = (f"{predicate} AS in_{name}" for name, predicate in predicates.items())
    flagged = trades.selectExpr(*BOND_DAY_KEY, "rptd_pr", "entrd_vol_qt", *flag_exprs)

    def build_sample_struct(name: str) -> str:
        aggregates = _build_daily_aggregates(f"FILTER (WHERE in_{name})")
        fields = ", ".join(f"{sql} AS {alias}" for alias, sql in aggregates.items())
        return f"struct('{name}' AS sample, {fields})"

    bond_days = aggregate_by(
        flagged,
        BOND_DAY_KEY,
        samples=f"array({', '.join(map(build_sample_struct, predicates))})",
    )
    sample_rows = bond_days.selectExpr(*BOND_DAY_KEY, "inline(samples)").filter(
        "transaction_number > 0"
    )
    return sample_rows.select("sample", *BOND_DAY_KEY, *_build_daily_aggregates())


def _build_daily_aggregates(filter_clause: str = "") -> dict[str, str]:
    """Build the SQL aggregates for `daily_prices`, with an optional FILTER clause."""
    trade_value = "rptd_pr * entrd_vol_qt"
    trade_count = f"count(*) {filter_clause}"
    volume = f"sum(entrd_vol_qt) {filter_clause}"
    price = f"try_divide(sum({trade_value}) {filter_clause}, {volume})"
    return {
        "clean_price": f"IF(count({trade_value}) {filter_clause} = {trade_count}, {price}, NULL)",
        "volume": f"IF(count(entrd_vol_qt) {filter_clause} = {trade_count}, {volume}, NULL)",
        "transaction_number": trade_count,
    }
