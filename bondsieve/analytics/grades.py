"""Credit grade change events and per-grade yield curves.

Trades and listings are pre-aggregated to bond-days, so a window has at most two rows per bond and
date, however heavily the bond trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.analytics.indices import compute_repeat_sales_index
from bondsieve.functions.dates import number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import HAS_BOND
from bondsieve.operators.calendar import MONTH_START
from bondsieve.operators.daily import daily_prices
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import materialize

CURVE_DECAY_YEARS = 5
MIN_MATURITIES = 5
"""Minimum number of distinct times to maturity required to fit a curve."""

CURVE_KEYS = ("month_start", "grade_cd")

_SCALED_MATURITY = f"(years_left / {CURVE_DECAY_YEARS})"
# The two basis functions that, with an intercept, span the Nelson-Siegel (1987) curves.
_BASIS_FUNCTIONS = {
    "slow": f"-expm1(-{_SCALED_MATURITY}) / {_SCALED_MATURITY}",
    "fast": f"exp(-{_SCALED_MATURITY})",
}
_SLOW_CENTRED = "(slow - mean_slow)"
_FAST_RESIDUAL = f"(fast - mean_fast - fast_per_slow * {_SLOW_CENTRED})"


def get_listed_grades(listings: DataFrame) -> DataFrame:
    """Return the grade per bond and file date: investment grade (I) or high yield (H).

    The file date is aliased as `trd_exctn_dt`. If files for the same date conflict, the lower grade
    is used.
    """
    graded = listings.filter(
        f"{HAS_BOND} AND file_date IS NOT NULL AND grade_cd IN ('I', 'H')"
    )
    return aggregate_by(
        graded, ["cusip_id", "file_date AS trd_exctn_dt"], grade_cd="min(grade_cd)"
    )


def find_grade_changes(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Find each bond's grade changes, with their market-adjusted returns and customer flows.

    A change occurred after `from_dt`, the last listing with the old grade, and by `event_dt`. The
    return runs from the last price on or before `from_dt` to the first on or after `event_dt`. The
    benchmark is the repeat-sales index of the same `trades`, which are cleaned, anonymous trades.
    """
    flow_exprs = {
        name: f"sum(IF(cntra_mp_id = 'C' AND rpt_side_cd = '{side}', greatest(entrd_vol_qt, 0), 0))"
        for name, side in [("customer_sold", "B"), ("customer_bought", "S")]
    }
    daily = materialize(daily_prices(trades, **flow_exprs)).frame
    price_struct = (
        "IF(clean_price > 0, struct(trd_exctn_dt AS day, clean_price AS price), NULL)"
    )
    asc_window = "OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)"
    desc_window = "OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt DESC)"
    timeline = with_columns(
        daily.unionByName(get_listed_grades(listings), allowMissingColumns=True),
        event_dt=f"min(IF(grade_cd IS NULL, NULL, trd_exctn_dt)) {desc_window}",
        latest=f"max({price_struct}) {asc_window}",
        next=f"min({price_struct}) {desc_window}",
    )
    listing_periods = aggregate_by(
        timeline.filter("event_dt IS NOT NULL"),
        ["cusip_id", "event_dt"],
        new_grade="max(grade_cd)",
        latest="max(latest)",
        after="max(IF(grade_cd IS NULL, NULL, next))",
        **{name: f"coalesce(sum({name}), 0)" for name in flow_exprs},
    )
    event_window = "OVER (PARTITION BY cusip_id ORDER BY event_dt)"
    changes = with_columns(
        listing_periods,
        old_grade=f"lag(new_grade) {event_window}",
        from_dt=f"lag(event_dt) {event_window}",
        before=f"lag(latest) {event_window}",
    ).filter("new_grade != old_grade")

    # Safe to broadcast: the index is limited to a fixed number of months.
    index_levels = (
        compute_repeat_sales_index(daily)
        .select("month_start", "index_level")
        .hint("broadcast")
    )
    for prefix in ("before", "after"):
        with_month = with_columns(
            changes, **{f"{prefix}_month": f"trunc({prefix}.day, 'month')"}
        )
        changes = with_month.join(
            index_levels.toDF(f"{prefix}_month", f"{prefix}_level"),
            f"{prefix}_month",
            "left",
        )
    returns = with_columns(
        changes,
        gross_return="after.price / before.price",
        market_return="IF(after_month = before_month, 1D, try_divide(after_level, before_level))",
    )
    return returns.selectExpr(
        "cusip_id",
        "event_dt",
        "new_grade",
        "from_dt",
        "before.day AS before_dt",
        "after.day AS after_dt",
        "gross_return",
        "market_return",
        "try_divide(gross_return, market_return) AS abnormal_return",
        *flow_exprs,
    )


def get_month_end_yields(yields: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each bond's last yield per month, with `years_left` and the grade as of that day.

    `yields` is the output of `yields.compute_yields_and_durations`. Bond-months without a grade
    are dropped.
    """
    # Materialize to block predicate pushdown, which would repeat the whole yield derivation in
    # every bisection step.
    materialized_yields = materialize(
        yields.select(*BOND_DAY_KEY, "mtrty_dt", "gross_yield")
    ).frame
    latest_yields = aggregate_by(
        materialized_yields.filter("gross_yield IS NOT NULL"),
        ["cusip_id", MONTH_START],
        last="max(struct(trd_exctn_dt, mtrty_dt, gross_yield))",
    ).select("cusip_id", "month_start", "last.*")
    timeline = with_columns(
        latest_yields.unionByName(
            get_listed_grades(listings), allowMissingColumns=True
        ),
        grade_cd="last(grade_cd, true) OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)",
    )
    return timeline.filter(
        "month_start IS NOT NULL AND grade_cd IS NOT NULL"
    ).selectExpr(
        "cusip_id",
        *CURVE_KEYS,
        "trd_exctn_dt",
        f"datediff({number_to_date('mtrty_dt')}, trd_exctn_dt) / 365.25D AS years_left",
        "gross_yield",
    )


def fit_curves(yields: DataFrame) -> DataFrame:
    """Fit a least-squares Nelson-Siegel curve to the log yields of each month and grade.

    The curve is b0 + b1 (1 - e^-x) / x + b2 e^-x, where x = years_left / 5. Over a narrow maturity
    range the basis functions are nearly collinear and the normal equations are ill-conditioned, so
    a first pass fits one function and a second fits the orthogonal component of the other. The
    columns after the coefficients describe the same curve in that numerically stable form.

    `yields` is the output of `get_month_end_yields` and is scanned twice.
    """
    features = with_columns(yields, level="ln(gross_yield)", **_BASIS_FUNCTIONS)
    first_pass = materialize(
        aggregate_by(
            features,
            CURVE_KEYS,
            curve_bonds="count(*)",
            mean_level=f"IF(count(DISTINCT years_left) >= {MIN_MATURITIES}, avg(level), NULL)",
            mean_slow="avg(slow)",
            mean_fast="avg(fast)",
            level_per_slow="regr_slope(level, slow)",
            fast_per_slow="regr_slope(fast, slow)",
        )
    )
    level_residual = f"level - mean_level - level_per_slow * {_SLOW_CENTRED}"
    residual_slope = f"coalesce(regr_slope({level_residual}, {_FAST_RESIDUAL}), 0)"
    curves = aggregate_by(
        features.join(first_pass.lookup, list(CURVE_KEYS)),
        first_pass.frame.columns,
        b2=f"IF(mean_level IS NULL, NULL, {residual_slope})",
    )
    return with_columns(curves, b1="level_per_slow - b2 * fast_per_slow").selectExpr(
        *CURVE_KEYS,
        "curve_bonds",
        "mean_level - b1 * mean_slow - b2 * mean_fast AS b0",
        "b1",
        "b2",
        f"* EXCEPT ({', '.join(CURVE_KEYS)}, curve_bonds, b1, b2)",
    )


def with_spreads(yields: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the fitted `curve_yield` and the actual-to-fitted ratio; null where there is no curve."""
    fitted_expr = (
        f"exp(mean_level + level_per_slow * {_SLOW_CENTRED} + b2 * {_FAST_RESIDUAL})"
    )
    fitted = with_columns(
        with_columns(yields, **_BASIS_FUNCTIONS).join(curves, list(CURVE_KEYS)),
        curve_yield=fitted_expr,
    )
    spread_expr = "try_divide(gross_yield, curve_yield) AS spread_factor"
    return fitted.selectExpr(*yields.columns, "curve_bonds", "curve_yield", spread_expr)
