"""Trace intermediation chains from a customer's sale through successive dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns
from bondsieve.functions.trades import (
    BUYER,
    HAS_POSITIVE_PRICE_AND_VOLUME,
    SELLER,
    is_dealer,
)
from bondsieve.operators.joins import join_on
from bondsieve.operators.ordering import Ordering, with_neighbours
from bondsieve.operators.pointers import follow_pointers
from bondsieve.storage.scratch import materialize

_LOT_KEYS = ("cusip_id", "entrd_vol_qt")
_TRANSFER_STRUCT = f"""struct(trd_exctn_dt AS dt, trd_exctn_tm AS tm,
                   {SELLER} AS seller, {BUYER} AS buyer, rptd_pr AS price)"""


def find_intermediation_chains(deduped: DataFrame) -> DataFrame:
    """Return one row per customer sale to a dealer, with its chain's last transfer and length.

    Each node is a distinct transfer of some amount of a bond. A dealer's purchase links to that
    dealer's next transfer of the same bond and amount if it is a sale, regardless of the time gap.
    """
    purchases = _link_purchases_to_sales(deduped)
    paths = follow_pointers(purchases.filter("target IS NOT NULL"), _LOT_KEYS)
    chain_starts = purchases.filter("node.seller = 'C'").drop("target")
    chains = with_columns(
        join_on(chain_starts, paths, [*_LOT_KEYS, "node"], "left"),
        last="coalesce(target, node)",
    )
    return chains.selectExpr(
        *_LOT_KEYS,
        "node.buyer AS first_dealer",
        "node.dt AS start_dt",
        "node.tm AS start_tm",
        "node.price AS start_price",
        "last.buyer AS last_buyer",
        "last.dt AS end_dt",
        "last.tm AS end_tm",
        "last.price AS end_price",
        "INT(1 + coalesce(steps, 0)) AS moves",
    )


def _link_purchases_to_sales(deduped: DataFrame) -> DataFrame:
    """Return dealer purchases (`node`) that start a chain or link to a sale (`target`)."""
    valid_trades = deduped.filter(
        f"rpt_side_cd IN ('B', 'S') AND {HAS_POSITIVE_PRICE_AND_VOLUME} AND trd_exctn_tm IS NOT NULL"
    )
    transfers = valid_trades.selectExpr(
        *_LOT_KEYS, f"{_TRANSFER_STRUCT} AS node"
    ).distinct()
    legs = transfers.selectExpr(
        "*",
        "node.dt",
        "node.tm",
        "node.price",
        """stack(2, node.buyer, false, node.seller, node.seller, true, node.buyer)
           AS (dealer, sells, other)""",
    )
    dealer_legs = materialize(legs.filter(is_dealer("dealer")))
    time_ordering = Ordering(
        ["dealer", *_LOT_KEYS], ["dt", "tm", "sells", "other", "price"]
    )
    linked = with_neighbours(
        dealer_legs.frame,
        time_ordering.measured(dealer_legs.frame, dealer_legs.rows),
        "IF(sells, node, NULL)",
        {"target": 1},
    )
    purchases = linked.filter("NOT sells AND (other = 'C' OR target IS NOT NULL)")
    return materialize(purchases.selectExpr(*_LOT_KEYS, "node", "target")).frame
