"""Dirty price, yield to maturity and duration of bonds with semiannual coupons.

The present value of the cash flows is a geometric series, so the cost per bond-day doesn't depend
on the number of remaining payments. Present value decreases as the rate rises, so the rate is
solved by bisection using native Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from bondsieve.functions.dates import number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.schemas import BOND_DAY_KEY

MAX_GROSS_YIELD = 1e9
"""Upper search bound for the annual gross yield. The lower bound is its reciprocal."""

_BISECTION_STEPS = 52


def with_terms(daily: DataFrame, bond_names: DataFrame) -> DataFrame:
    """Add the latest `cpn_rt` and `mtrty_dt` from the dated bond files as of each bond-day.

    Conflicts between files of the same date are resolved by latest maturity, then highest coupon.
    Like `names.with_names`, this as-of join has at most two rows per bond and date in a window.
    """
    is_valid = f"file_date IS NOT NULL AND cpn_rt >= 0 AND {number_to_date('mtrty_dt')} IS NOT NULL"
    bond_terms = aggregate_by(
        bond_names.filter(is_valid),
        ["cusip_id", "file_date AS trd_exctn_dt"],
        terms="max(struct(mtrty_dt, cpn_rt))",
    )
    timeline = with_columns(
        daily.unionByName(bond_terms, allowMissingColumns=True),
        known="last(terms, true) OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)",
    )
    return timeline.filter("terms IS NULL").select(
        *daily.columns, "known.cpn_rt", "known.mtrty_dt"
    )


def compute_yields_and_durations(prices: DataFrame) -> DataFrame:
    """Compute dirty price, yield to maturity and duration for each bond-day.

    Applies to bond-days with a positive `clean_price`, a `cpn_rt` and a `mtrty_dt` after the trade
    date. `gross_yield` is an annual factor, so 1.05 means 5%. `duration_years` is the Macaulay
    duration: the mean time to the payments, weighted by their present values. Both are null if
    there is no solution within the search bounds.
    """
    outstanding = with_columns(prices, maturity=number_to_date("mtrty_dt")).filter(
        "clean_price > 0 AND maturity > trd_exctn_dt"
    )

    def coupon_date(periods_left: str) -> str:
        return f"add_months(maturity, -6 * ({periods_left}))"

    months = "12 * (year(maturity) - year(trd_exctn_dt)) + month(maturity) - month(trd_exctn_dt)"
    periods = f"INT(({months}) DIV 6)"
    with_payments = with_columns(
        outstanding, payments=f"{periods} + INT({coupon_date(periods)} > trd_exctn_dt)"
    )
    next_coupon = coupon_date("payments - 1")
    previous_coupon = coupon_date("payments")
    with_period_fraction = with_columns(
        with_payments,
        wait=f"datediff({next_coupon}, trd_exctn_dt) / datediff({next_coupon}, {previous_coupon})",
    )
    with_dirty_price = with_columns(
        with_period_fraction, dirty_price="clean_price + (1 - wait) * cpn_rt / 2"
    )

    # `rate` is the logarithm of the semiannual gross yield.
    max_rate = f"{math.log(MAX_GROSS_YIELD) / 2}D"
    with_rate = with_columns(
        with_dirty_price,
        rate=f"""IF(dirty_price BETWEEN {_present_value(max_rate)} AND {_present_value(f"(-{max_rate})")},
            aggregate(sequence(1, {_BISECTION_STEPS}), 0D, (guess, step) ->
                guess + IF({_present_value("guess")} > dirty_price, 1, -1) * {max_rate} / pow(2, step)),
            NULL)""",
    )
    # Mean zero-based coupon index, weighted by present value. Use a series expansion near a zero
    # rate, where the closed form suffers catastrophic cancellation.
    mean_coupon_index = """IF(abs(payments * rate) < 1e-4,
        (payments - 1) / 2 - (payments * payments - 1) * rate / 12,
        1 / expm1(rate) - payments / expm1(payments * rate))"""
    principal_weight = f"least({_discounted_principal('rate')} / dirty_price, 1)"
    mean_payment_index = f"{mean_coupon_index} + {principal_weight} * (payments - 1 - {mean_coupon_index})"
    return with_rate.selectExpr(
        *BOND_DAY_KEY,
        "clean_price",
        "cpn_rt",
        "mtrty_dt",
        "dirty_price",
        "exp(2 * rate) AS gross_yield",
        f"(wait + {mean_payment_index}) / 2 AS duration_years",
    )


def _discounted_principal(rate: str) -> str:
    return f"100 * exp(-(wait + payments - 1) * {rate})"


def _present_value(rate: str) -> str:
    """Return SQL for the present value of all payments, factoring out the largest coupon term."""
    max_discount_factor = f"exp(-(wait + IF({rate} < 0, payments - 1, 0)) * {rate})"
    geometric_sum = f"coalesce(try_divide(expm1(-payments * abs({rate})), expm1(-abs({rate}))), payments)"
    return f"(IF(cpn_rt = 0, 0, cpn_rt / 2 * {max_discount_factor} * {geometric_sum}) + {_discounted_principal(rate)})"
