"""Dealer markups on customer trades, controlling for bond and trade size.

Dealers differ in what they trade, so raw mean markups are misleading. A markup is modelled as a
dealer fixed effect plus a *cell* (bond and size class) fixed effect, fitted by least squares. The
cell effects are absorbed, and the dealer effects are solved by matrix-free conjugate gradient,
since forming the normal equations would pair all dealers in a cell. Each iteration is one job over
a row per dealer and cell. These rows are bucketed by cell, so they are not shuffled as long as the
dealers can be broadcast.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from bondsieve.analytics.network import components
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import is_dealer
from bondsieve.operators.daily import get_sample_predicates
from bondsieve.operators.ordering import get_max_group_rows
from bondsieve.operators.skew import SaltedJoin
from bondsieve.schemas import ACADEMIC, ACADEMIC_TRADE_COLUMNS, BOND_DAY_KEY
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.buckets import BucketSpec
from bondsieve.storage.scratch import (
    Materialized,
    broadcast_if_small,
    materialize,
    materialize_as_table,
    materialize_pass,
    create_scratch_dir,
)

TOLERANCE = 1e-12
"""The fit converges when no dealer's absolute residual, divided by its weight, exceeds this."""

TRADE_COLUMNS = ACADEMIC_TRADE_COLUMNS[: ACADEMIC_TRADE_COLUMNS.index("lckd_in_fl") + 1]
"""Columns the cleaning must retain. Later columns only break ties between sells of equal markup."""

_BOND_DAY_WINDOW = f"OVER (PARTITION BY {', '.join(BOND_DAY_KEY)})"
_CELL_WINDOW = "OVER (PARTITION BY cusip_id, is_large)"
_CELL_ID_WINDOW = "OVER (PARTITION BY cell)"
# Number of (numeric dealer ID, value) pairs equal in size to one typical broadcast row.
_PAIRS_PER_ROW = 3


def compute_customer_markups(trades: DataFrame) -> DataFrame:
    """Count customer trades and sum their markups per `dealer_id`, `cusip_id` and `is_large`.

    `trades` holds the academic feed's price-filtered trades. A markup is the log ratio of the price
    to that day's volume-weighted interdealer price, negated for dealer purchases.
    """
    predicates = get_sample_predicates(ACADEMIC)
    clean_trades = trades.filter(
        f"{predicates['clean']} AND rptd_pr > 0 AND {is_dealer('rptg_party_id')}"
    )
    is_customer_trade = "(cntra_party_id = 'C' AND rpt_side_cd IN ('B', 'S'))"
    eligible_trades = clean_trades.filter(
        f"{is_customer_trade} OR {is_dealer('cntra_party_id')}"
    ).dropna(subset=BOND_DAY_KEY)
    side_sign = "IF(rpt_side_cd = 'S', 1, -1)"
    # Aggregate before applying the base price, so a skewed bond-day scales with dealers, not trades.
    # Each bond-day's interdealer trades collapse into a single row with a null `dealer_id`.
    daily_totals = aggregate_by(
        eligible_trades,
        [
            *BOND_DAY_KEY,
            f"IF({is_customer_trade}, rptg_party_id, NULL) AS dealer_id",
            f"({is_customer_trade} AND {predicates['clean_100k']}) AS is_large",
        ],
        trades="count(*)",
        net_sales=f"sum({side_sign})",
        net_level=f"sum({side_sign} * ln(rptd_pr))",
        base_value=f"sum(IF({is_customer_trade}, NULL, rptd_pr * entrd_vol_qt))",
        base_volume=f"sum(IF({is_customer_trade}, NULL, entrd_vol_qt))",
    )
    with_base_price = with_columns(
        daily_totals,
        base=f"try_divide(sum(base_value) {_BOND_DAY_WINDOW}, sum(base_volume) {_BOND_DAY_WINDOW})",
    )
    return aggregate_by(
        with_base_price.filter("dealer_id IS NOT NULL AND base IS NOT NULL"),
        ["dealer_id", "cusip_id", "is_large"],
        trades="sum(trades)",
        markup="sum(net_level - net_sales * ln(base))",
    )


def estimate_dealer_effects(
    markups: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each dealer's mean markup and fixed effect, both as price multipliers.

    `markups` is the output of `compute_customer_markups`. Dealers are comparable only within a
    connected component of shared cells. Each component is identified by its lowest dealer ID, and
    its effects are centred to a trade-weighted mean of zero.
    """
    with_cell_totals = with_columns(
        markups,
        cell_trades=f"sum(trades) {_CELL_WINDOW}",
        cell_markup=f"sum(markup) {_CELL_WINDOW}",
        first_dealer=f"min(dealer_id) {_CELL_WINDOW}",
    )
    with_row_ids = with_columns(with_cell_totals, cell="monotonically_increasing_id()")
    links = materialize_as_table(
        with_columns(with_row_ids, cell=f"min(cell) {_CELL_WINDOW}")
    )
    dealer_totals = aggregate_by(
        links.frame,
        ["dealer_id"],
        trades="sum(trades)",
        raw_factor="exp(sum(markup) / sum(trades))",
        weight="sum(trades / cell_trades * (cell_trades - trades))",
        residual="sum(markup - trades / cell_trades * cell_markup)",
    )
    dealers = materialize(
        with_columns(dealer_totals, dealer="monotonically_increasing_id()")
    )
    shared = links.frame.filter("trades < cell_trades")
    edges = (
        shared.filter("dealer_id > first_dealer")
        .select("dealer_id", "first_dealer")
        .distinct()
    )
    jobs = [
        lambda: _solve_dealer_effects(
            _bucket_links_by_cell(shared, links.rows, dealers), dealers, tolerance
        ),
        partial(components, dealers.frame, edges, dealers.rows),
    ]
    effects, dealer_components = run_concurrently(markups.sparkSession, jobs)
    fitted = dealers.frame.join(dealer_components, "dealer_id").join(
        effects, "dealer", "left"
    )
    dealer_effects = materialize(fitted.fillna({"effect": 0.0})).frame
    component_means = aggregate_by(
        dealer_effects, ["component_id"], centre="sum(effect * trades) / sum(trades)"
    )
    return (
        SaltedJoin(dealer_effects, ["component_id"])
        .join(component_means, dealers.rows)
        .selectExpr(
            "dealer_id",
            "component_id AS group_id",
            "trades",
            "raw_factor",
            "exp(effect - centre) AS adjusted_factor",
        )
    )


def _bucket_links_by_cell(
    shared: DataFrame, max_rows: int, dealers: Materialized
) -> SaltedJoin:
    """Bucket the `shared` links (at most `max_rows`) by cell, as `cell`, `dealer` and `trades`."""
    spark = shared.sparkSession
    salted_join = SaltedJoin(
        shared.select("cell", "dealer_id", "trades"), ["dealer_id"]
    )
    links = salted_join.join(
        dealers.frame.select("dealer_id", "dealer"), dealers.rows
    ).drop("dealer_id")
    num_buckets = min(
        max_rows // max(get_max_group_rows(spark), 1) + 1, get_shuffle_partitions(spark)
    )
    bucket_spec = BucketSpec(num_buckets, "cell", [])
    path = f"{create_scratch_dir(spark, 'links')}/rows"
    bucket_spec.write(links, path)
    return SaltedJoin(bucket_spec.read(spark, path, links.schema), ["dealer"])


def _solve_dealer_effects(
    links: SaltedJoin, dealers: Materialized, tolerance: float
) -> DataFrame:
    """Solve for the `effect` of each `dealer` that shares a cell, up to a constant per component.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which computes both inner
    products in a single pass.
    """
    equivalent_rows = math.ceil(dealers.rows / _PAIRS_PER_ROW)
    linked_dealers = dealers.frame.filter("weight > 0").select(
        "dealer", "weight", "residual"
    )
    state = with_columns(linked_dealers, effect="0D", direction="0D", response="0D")
    previous_rho, alpha = None, None
    # In exact arithmetic, convergence would take at most one iteration per dealer.
    for iteration in range(1, 10 * dealers.rows + 100):
        preconditioned = state.selectExpr("dealer", "residual / weight AS trial")
        with_cell_means = with_columns(
            links.join(preconditioned, equivalent_rows),
            cell_mean=f"sum(trades * trial) {_CELL_ID_WINDOW} / sum(trades) {_CELL_ID_WINDOW}",
        )
        matvec = aggregate_by(
            with_cell_means, ["dealer"], pull="sum(trades * (trial - cell_mean))"
        )
        checkpoint = materialize_pass(
            state.join(broadcast_if_small(matvec, equivalent_rows), "dealer"),
            iteration,
            size="sum(residual * residual / weight)",
            curvature="sum(pull * residual / weight)",
            worst="coalesce(max(abs(residual) / weight), 0D)",
        )
        rho, curvature, max_residual = (
            checkpoint.figures[name] for name in ("size", "curvature", "worst")
        )
        if max_residual <= tolerance:
            return checkpoint.frame.select("dealer", "effect")
        beta = rho / previous_rho if previous_rho else 0.0
        alpha = rho / (curvature - beta * rho / alpha if alpha else curvature)
        with_direction = with_columns(
            checkpoint.frame,
            direction=f"residual / weight + {beta!r}D * direction",
            response=f"pull + {beta!r}D * response",
        )
        state = with_columns(
            with_direction.drop("pull"),
            effect=f"effect + {alpha!r}D * direction",
            residual=f"residual - {alpha!r}D * response",
        )
        previous_rho = rho
    raise ArithmeticError(f"the dealers' effects did not settle within {tolerance}")
