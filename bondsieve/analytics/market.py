"""Market-wide summary statistics for trades from the enhanced feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import (
    HAS_POSITIVE_PRICE_AND_VOLUME,
    NOTIONAL,
    is_regular,
)
from bondsieve.operators.calendar import MONTH_START
from bondsieve.operators.daily import MIN_INSTITUTIONAL_VOLUME, MIN_RETAIL_VOLUME
from bondsieve.schemas import ENHANCED

SIZE_PERCENTILES = (10, 50, 90, 99)

_SKETCH_ACCURACY = 10_000


def rank_most_traded_bonds(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top bonds by regular trade count, with their share of its trades."""
    bond_totals = aggregate_by(
        trades.filter(f"entrd_vol_qt > 0 AND {is_regular(ENHANCED)}"),
        [MONTH_START, "cusip_id"],
        trades="count(*)",
        volume="sum(entrd_vol_qt)",
    )
    # Join the totals instead of using a window, so each task shuffles only its local top N.
    monthly_totals = aggregate_by(
        bond_totals, ["month_start"], all_trades="sum(trades)"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY month_start ORDER BY trades DESC, cusip_id)"
    )
    top_bonds = with_columns(bond_totals, place=rank_expr).filter(f"place <= {top_n}")
    return top_bonds.join(monthly_totals, "month_start").selectExpr(
        "month_start",
        "place",
        "cusip_id",
        "trades",
        "volume",
        "trades / all_trades AS trade_share",
    )


def compute_activity_totals(trades: DataFrame) -> DataFrame:
    """Total trades, bonds and volume by year, counterparty and size class; 'all' marks subtotals."""
    dimensions = {
        "trade_year": "STRING(year(trd_exctn_dt))",
        "counterparty": """CASE cntra_mp_id WHEN 'C' THEN 'customer' WHEN 'D' THEN 'dealer'
                                            WHEN 'A' THEN 'affiliate' ELSE 'other' END""",
        "size_class": f"""CASE WHEN {NOTIONAL} IS NULL THEN 'unknown'
                               WHEN {NOTIONAL} < {MIN_RETAIL_VOLUME} THEN 'small'
                               WHEN {NOTIONAL} < {MIN_INSTITUTIONAL_VOLUME} THEN 'medium'
                               ELSE 'large' END""",
    }
    # Pre-aggregate by bond, because the cube expands each input row into eight.
    bond_totals = aggregate_by(
        with_columns(trades, **dimensions),
        [*dimensions, "cusip_id"],
        trades="count(*)",
        volume="coalesce(sum(entrd_vol_qt), 0D)",
    )
    totals = bond_totals.cube(*dimensions).agg(
        F.sum("trades").alias("trades"),
        count_distinct("cusip_id").alias("bonds"),
        F.sum("volume").alias("volume"),
    )
    return totals.fillna("all")


def estimate_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate notional percentiles per year and counterparty, to validate the size thresholds."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in SIZE_PERCENTILES)
    size_quantiles = aggregate_by(
        trades.filter(HAS_POSITIVE_PRICE_AND_VOLUME),
        [
            "year(trd_exctn_dt) AS trade_year",
            "coalesce(cntra_mp_id, '') AS cntra_mp_id",
        ],
        trades="count(*)",
        sizes=f"percentile_approx({NOTIONAL}, array({quantiles_sql}), {_SKETCH_ACCURACY})",
    )
    return size_quantiles.selectExpr(
        "* EXCEPT (sizes)",
        *(
            f"sizes[{i}] AS size_p{percentile}"
            for i, percentile in enumerate(SIZE_PERCENTILES)
        ),
    )
