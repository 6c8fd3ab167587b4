"""Dealer holding periods from first-in, first-out (FIFO) matching of purchases and sales.

Cumulative volume is computed per dealer, bond and side. The running totals of both sides form the
lot boundaries, so each lot belongs to at most one purchase and one sale. This needs only running
totals and a merge, both of which parallelise, instead of a queue in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.analytics.dealers import DEALER, FACE_AMOUNT, AFFECTS_INVENTORY
from bondsieve.functions.dates import number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.ordering import (
    Ordering,
    with_nearest_values,
    with_running_totals,
)
from bondsieve.storage.scratch import materialize

_POSITION_KEYS = ("dealer_id", "cusip_id")


def match_holding_lots(transactions: DataFrame) -> DataFrame:
    """Return one row per FIFO-matched purchase and sale, and per trade with unmatched volume.

    Trades are numbered per dealer, bond and side. Unmatched lots use 0 for the missing side.
    """
    eligible_trades = transactions.filter(
        f"{AFFECTS_INVENTORY} AND rptd_pr > 0"
    ).selectExpr(
        DEALER,
        "cusip_id",
        "rpt_side_cd",
        f"{number_to_date('trd_exctn_dt')} AS day",
        "trd_exctn_tm",
        "rptd_pr AS price",
        f"{FACE_AMOUNT} AS amount",
        "1 AS trades",
    )
    trades = materialize(eligible_trades.filter("day IS NOT NULL AND amount > 0"))
    time_ordering = Ordering(
        [*_POSITION_KEYS, "rpt_side_cd"], ["day", "trd_exctn_tm", "price", "amount"]
    )
    running_totals = with_running_totals(
        trades.frame,
        time_ordering.measured(trades.frame, trades.rows),
        ["amount", "trades"],
    )
    trade_struct = "struct(trades_so_far AS number, day, price, amount_so_far AS reach)"
    boundaries = materialize(
        aggregate_by(
            running_totals,
            [*_POSITION_KEYS, "amount_so_far AS reach"],
            buy=f"max(IF(rpt_side_cd = 'B', {trade_struct}, NULL))",
            sell=f"max(IF(rpt_side_cd = 'S', {trade_struct}, NULL))",
        )
    )
    volume_ordering = Ordering(_POSITION_KEYS, ["reach"]).measured(
        boundaries.frame, boundaries.rows
    )
    lots = with_columns(
        with_nearest_values(boundaries.frame, volume_ordering, ["buy", "sell"]),
        buy="coalesce(buy, buy_after)",
        sell="coalesce(sell, sell_after)",
        face_amount="reach - greatest(buy_before.reach, sell_before.reach, 0)",
    )
    return lots.selectExpr(
        *_POSITION_KEYS,
        "coalesce(buy.number, 0) AS buy_no",
        "coalesce(sell.number, 0) AS sell_no",
        "CAST(face_amount AS decimal(30, 2))",
        "buy.day AS buy_dt",
        "buy.price AS buy_price",
        "sell.day AS sell_dt",
        "sell.price AS sell_price",
        "datediff(sell.day, buy.day) AS held_days",
        "sell.price / buy.price AS price_ratio",
    )
