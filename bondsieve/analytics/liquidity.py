"""Liquidity and transaction cost metrics from the enhanced feed's price-filtered trades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import (
    HAS_POSITIVE_PRICE_AND_VOLUME,
    NOTIONAL,
    weighted_price,
)
from bondsieve.operators.calendar import MONTH_START, Calendar
from bondsieve.operators.daily import MIN_INSTITUTIONAL_VOLUME
from bondsieve.operators.ordering import Ordering, with_neighbours
from bondsieve.operators.prices import TICK
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import materialize

MIN_DIRECTION_CHANGES = 10


def compute_customer_bid_ask(trades: DataFrame) -> DataFrame:
    """Compute bid and ask prices for bond-days with institutional-size customer buys and sells."""
    institutional_trades = trades.filter(
        f"cntra_mp_id = 'C' AND entrd_vol_qt > 0 AND {NOTIONAL} >= {MIN_INSTITUTIONAL_VOLUME}"
    )
    bid = weighted_price("rpt_side_cd = 'B'")
    ask = weighted_price("rpt_side_cd = 'S'")
    return aggregate_by(
        institutional_trades,
        BOND_DAY_KEY,
        bid_price=bid,
        ask_price=ask,
        mid_price=f"({bid} + {ask}) / 2",
        ask_to_bid=f"try_divide({ask}, {bid})",
        bid_trades="count_if(rpt_side_cd = 'B')",
        ask_trades="count_if(rpt_side_cd = 'S')",
    ).filter("bid_trades > 0 AND ask_trades > 0")


def compute_monthly_liquidity(trades: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each bond-month's zero-trading days and mean price impact per million traded."""
    ticks = _with_previous_trade(
        trades.filter(HAS_POSITIVE_PRICE_AND_VOLUME), "entrd_vol_qt"
    )
    impact_expr = (
        "try_divide(abs(rptd_pr / previous.rptd_pr - 1), entrd_vol_qt / 1000000)"
    )
    daily = aggregate_by(
        ticks,
        BOND_DAY_KEY,
        trades="count(*)",
        volume="sum(entrd_vol_qt)",
        impact=f"sum({impact_expr})",
    )
    monthly = aggregate_by(
        daily,
        ["cusip_id", MONTH_START],
        trades="sum(trades)",
        volume="sum(volume)",
        busy_days=f"count_if({calendar.is_trading('trd_exctn_dt')})",
        price_impact="try_divide(sum(impact), sum(trades - 1))",
    )
    trading_days = calendar.days_between(
        "date_sub(month_start, 1)", "last_day(month_start)"
    )
    return monthly.selectExpr(
        "* EXCEPT (busy_days, price_impact)",
        f"INT({trading_days} - busy_days) AS idle_days",
        "price_impact",
    )


def estimate_trade_costs(
    trades: DataFrame, min_direction_changes: int = MIN_DIRECTION_CHANGES
) -> DataFrame:
    """Estimate each bond's customer transaction cost as a multiple of the mid price.

    The factor is exp(slope) from regressing intraday log price changes on changes in customer trade
    direction. A least-squares slope without an intercept is a ratio of two sums, so a bond's trades
    never need to be collected.
    """
    signed_trades = with_columns(
        trades.filter("rptd_pr > 0"),
        direction="IF(cntra_mp_id = 'C', decode(rpt_side_cd, 'S', 1, 'B', -1, 0), 0)",
    )
    changes = with_columns(
        _with_previous_trade(signed_trades, "direction"),
        x="direction - previous.direction",
        y="ln(rptd_pr / previous.rptd_pr)",
    )
    return aggregate_by(
        changes.filter("x != 0"),
        ["cusip_id"],
        pairs="count(*)",
        cost_factor="exp(sum(x * y) / sum(x * x))",
    ).filter(f"pairs >= {min_direction_changes}")


def _with_previous_trade(trades: DataFrame, extra_column: str) -> DataFrame:
    """Select ticks and `extra_column`, lagging it and the price per bond-day as `previous`."""
    ticks = materialize(trades.selectExpr(*TICK, extra_column))
    sort_columns = ["trd_exctn_tm", "rptd_pr", extra_column]
    intraday_ordering = Ordering(BOND_DAY_KEY, sort_columns).measured(
        ticks.frame, ticks.rows
    )
    return with_neighbours(
        ticks.frame,
        intraday_ordering,
        f"struct(rptd_pr, {extra_column})",
        {"previous": -1},
    )
