"""Predict the median filter's outlier flag, which is only known four trading days after a trade."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.models.risk import Evaluation, RiskModel
from bondsieve.operators.joins import join_on
from bondsieve.operators.medians import compute_bond_day_medians
from bondsieve.operators.ordering import Ordering, with_neighbours
from bondsieve.operators.prices import DEFAULT_CUTOFF, TICK, is_near
from bondsieve.schemas import BOND_DAY_KEY

TRAIN_BEFORE = date(2013, 7, 1)

_BOND_SECOND_KEY = (*BOND_DAY_KEY, "trd_exctn_tm")
_LAG_OFFSETS = {f"earlier_{lag}": -lag for lag in range(1, 6)}


def _bucket_price_deviation(reference_price: str) -> str:
    """Return SQL that buckets the deviation from `reference_price` in 2.5% steps, capped at 25%."""
    return f"IF({reference_price} IS NULL, NULL, floor(least(abs(rptd_pr / {reference_price} - 1) * 40, 10)))"


OUTLIER_RISK = RiskModel(
    keys=TICK,
    label="outlier",
    features={
        "from_last": _bucket_price_deviation("earlier_1"),
        "from_recent_median": _bucket_price_deviation(
            "get(recent, INT(size(recent) / 2))"
        ),
        "from_recent_low": _bucket_price_deviation("array_min(recent)"),
        "from_recent_high": _bucket_price_deviation("array_max(recent)"),
        "price_scale": "floor(log2(rptd_pr / 150))",
    },
    weights=2**12,
    penalty=1.0,
)


def with_recent_prices(trades: DataFrame) -> DataFrame:
    """Return distinct ticks with a time and a positive price, plus the bond's five previous prices.

    Trades in the same second are averaged into one price and never count as preceding each other.
    This limits a bond-day to one row per second, so it needs no further partitioning.
    """
    ticks = (
        trades.filter("trd_exctn_tm IS NOT NULL AND rptd_pr > 0")
        .selectExpr(*TICK)
        .distinct()
    )
    prices_by_second = aggregate_by(ticks, _BOND_SECOND_KEY, price="avg(rptd_pr)")
    time_order = Ordering(["cusip_id"], ["trd_exctn_tm"], blocks=["trd_exctn_dt"])
    price_history = with_neighbours(
        prices_by_second, time_order, "price", _LAG_OFFSETS
    ).selectExpr(
        *_BOND_SECOND_KEY,
        "earlier_1",
        f"sort_array(array_compact(array({', '.join(_LAG_OFFSETS)}))) AS recent",
    )
    return join_on(ticks, price_history, _BOND_SECOND_KEY)


def evaluate_outlier_risk(
    trades: DataFrame,
    holidays: DataFrame,
    model_dir: str,
    train_before: date = TRAIN_BEFORE,
    cutoff: float = DEFAULT_CUTOFF,
) -> Evaluation:
    """Train on trades executed before `train_before` and evaluate on the rest."""
    dataset = with_columns(
        join_on(
            with_recent_prices(trades),
            compute_bond_day_medians(trades, holidays),
            BOND_DAY_KEY,
        ),
        outlier=f"NOT {is_near(['median_9', 'median_price'], cutoff)}",
    ).drop("median_9", "median_price", "window_trades")
    return OUTLIER_RISK.evaluate(
        dataset, f"trd_exctn_dt < DATE '{train_before}'", model_dir
    )
