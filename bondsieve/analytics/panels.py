"""Regular time series from sparse bond-day prices. Assumes at most one row per bond and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.calendar import MONTH_START, Calendar

CLOSING_DAYS = 5


def build_daily_panel(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Forward-fill prices over the trading days from each bond's first price to its last.

    `stale_days` is the age of the price on each row.
    """
    priced = daily.filter("clean_price IS NOT NULL")
    next_price_date = (
        "lead(trd_exctn_dt) OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)"
    )
    intervals = with_columns(
        priced, last_day=f"coalesce(date_sub({next_price_date}, 1), trd_exctn_dt)"
    )
    filled = with_columns(intervals, day="explode(sequence(trd_exctn_dt, last_day))")
    return filled.filter(calendar.is_trading("day")).selectExpr(
        "cusip_id",
        "day AS cal_dt",
        "trd_exctn_dt AS price_dt",
        "clean_price",
        f"{calendar.days_between('trd_exctn_dt', 'day')} AS stale_days",
        "IF(day = trd_exctn_dt, volume, 0D) AS volume",
    )


def compute_monthly_returns(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute gross monthly returns as the ratio of consecutive month-end prices.

    A month's last price is used only if it falls within the last five trading days. Coupons and
    accrued interest are excluded.
    """
    days_to_month_end = calendar.days_between("trd_exctn_dt", "last_day(trd_exctn_dt)")
    closing_prices = daily.filter(
        f"IF(clean_price > 0, {days_to_month_end}, NULL) < {CLOSING_DAYS}"
    )
    monthly_prices = aggregate_by(
        closing_prices,
        ["cusip_id", MONTH_START],
        price_dt="max(trd_exctn_dt)",
        end_price="max_by(clean_price, trd_exctn_dt)",
    )
    window = "OVER (PARTITION BY cusip_id ORDER BY month_start)"
    return with_columns(
        monthly_prices,
        gross_return=f"""IF(lag(month_start) {window} = add_months(month_start, -1),
                            end_price / lag(end_price) {window}, NULL)""",
    )
