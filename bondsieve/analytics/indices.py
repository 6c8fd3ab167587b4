"""Market index and liquidity portfolio returns for irregularly traded bonds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.calendar import MONTH_START
from bondsieve.operators.joins import join_on
from bondsieve.operators.ordering import Ordering, with_running_totals
from bondsieve.storage.scratch import materialize

NUM_PORTFOLIOS = 5

MAX_INDEX_MONTHS = 2_400
"""Maximum number of traded months in an index (200 years). Exceeding it raises `ValueError`."""

_BOND_MONTH_KEYS = ("cusip_id", "month_start")


def compute_repeat_sales_index(daily: DataFrame) -> DataFrame:
    """Fit monthly index levels to each bond's log returns between consecutive traded months.

    Price pairs are weighted by the inverse of their gap in months. Each connected component of
    months shares a `base_month` with level 100. Spark aggregates all bonds to one row per month
    pair; only these normal equations, which don't grow with the number of bonds or trades, are
    solved on the driver.
    """
    closing_prices = aggregate_by(
        daily.filter("clean_price > 0"),
        ["cusip_id", MONTH_START],
        price="max_by(clean_price, trd_exctn_dt)",
    )
    window = "OVER (PARTITION BY cusip_id ORDER BY month_start)"
    price_pairs = with_columns(
        closing_prices,
        earlier=f"lag(month_start) {window}",
        move=f"ln(price) - ln(lag(price) {window})",
    ).filter("earlier IS NOT NULL")
    gap_months = "months_between(month_start, earlier)"
    equations = materialize(
        aggregate_by(
            price_pairs,
            ["earlier", "month_start AS later"],
            pairs="count(*)",
            weight=f"sum(1 / {gap_months})",
            pull=f"sum(move / {gap_months})",
        ),
        months="size(array_union(collect_set(earlier), collect_set(later)))",
    )
    if equations.figures["months"] > MAX_INDEX_MONTHS:
        raise ValueError(f"an index can have at most {MAX_INDEX_MONTHS} months")
    return daily.sparkSession.createDataFrame(_solve_levels(equations.frame.toArrow()))


def build_liquidity_portfolios(returns: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Sort each month's bonds into price impact quintiles and compute their next-month returns.

    The inputs come from `panels.compute_monthly_returns` and `liquidity.compute_monthly_liquidity`.
    Portfolio 1 is the most liquid. A bond without a return in the holding month stays in its
    portfolio.
    """
    returns = materialize(returns.select(*_BOND_MONTH_KEYS, "gross_return")).frame
    price_impacts = liquidity.filter("price_impact IS NOT NULL").selectExpr(
        *_BOND_MONTH_KEYS, "volume", "round(price_impact, 9) AS impact", "1 AS bonds"
    )
    eligible = materialize(join_on(price_impacts, returns, _BOND_MONTH_KEYS, "semi"))
    impact_ordering = Ordering(["month_start"], ["impact", "cusip_id"])
    ranked = with_running_totals(
        eligible.frame,
        impact_ordering.measured(eligible.frame, eligible.rows),
        ["bonds"],
    )
    holdings = with_columns(
        ranked,
        month_start="add_months(month_start, 1)",
        portfolio=f"INT({NUM_PORTFOLIOS} * (bonds_so_far - 1) DIV bonds_total + 1)",
    )
    priced_volume = "sum(IF(gross_return IS NULL, NULL, volume))"
    return aggregate_by(
        join_on(holdings, returns, _BOND_MONTH_KEYS, "left"),
        ["month_start", "portfolio"],
        bonds="count(*)",
        priced_bonds="count(gross_return)",
        equal_return="avg(gross_return)",
        weighted_return=f"sum(gross_return * volume) / {priced_volume}",
    )


def _solve_levels(equations: pa.Table) -> pa.Table:
    month_pairs = np.column_stack(
        [equations[name].to_numpy() for name in ("earlier", "later")]
    )
    months, edges = np.unique(month_pairs, return_inverse=True)
    earlier_idx, later_idx = edges.T

    def to_matrix(column: str) -> np.ndarray:
        matrix = np.zeros(
            (len(months), len(months)), equations[column].type.to_pandas_dtype()
        )
        matrix[earlier_idx, later_idx] = equations[column].to_numpy()
        return matrix

    weights = to_matrix("weight")
    weighted_returns = to_matrix("pull")
    pair_counts = to_matrix("pairs")
    base_idx = np.arange(len(months))
    while (base_idx[earlier_idx] != base_idx[later_idx]).any():
        np.minimum.at(base_idx, edges, base_idx[edges[:, ::-1]])
    laplacian = np.diag(weights.sum(axis=0) + weights.sum(axis=1)) - weights - weights.T
    rhs = weighted_returns.sum(axis=0) - weighted_returns.sum(axis=1)
    free_mask = base_idx != np.arange(len(months))
    log_levels = np.zeros(len(months))
    log_levels[free_mask] = np.linalg.solve(
        laplacian[np.ix_(free_mask, free_mask)], rhs[free_mask]
    )
    return pa.table(
        {
            "month_start": months,
            "base_month": months[base_idx],
            "pairs": pair_counts.sum(axis=0) + pair_counts.sum(axis=1),
            "index_level": 100 * np.exp(log_levels),
        }
    )
