"""Deduplicate interdealer trades, which are reported by both dealers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import BUYER, SELLER
from bondsieve.operators.ordering import number_occurrences
from bondsieve.operators.sieve import bloom_join
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import Materialized, materialize, observe_metrics

# The keys exclude execution time because it is self-reported and often differs between dealers.
LOT_KEY = (*BOND_DAY_KEY, "rptd_pr", "entrd_vol_qt")
DEAL_KEY = (*LOT_KEY, "buyer_id", "seller_id")

_IS_CLIENT_TRADE = "cntra_party_id IN ('C', 'A')"
_IS_DEALER_SIDE = f"NOT {_IS_CLIENT_TRADE} AND rpt_side_cd IN ('B', 'S')"
_IS_DEALER_BUY = "(cntra_mp_id = 'D' AND rpt_side_cd = 'B')"
_IS_DEALER_SELL = "(cntra_mp_id = 'D' AND rpt_side_cd = 'S')"
_SIDE_COUNTS = {
    "buys": "count_if(rpt_side_cd = 'B')",
    "sells": "count_if(rpt_side_cd = 'S')",
}


def drop_duplicate_sells(transactions: DataFrame) -> DataFrame:
    """For each dealer buy, drop the earliest remaining sell of the same deal (academic feed).

    Customer and affiliate trades are kept, and dealer rows with an unknown side are dropped.
    Per-side counts resolve most deals, so only those with more sells than buys are sorted.
    """
    dealer_reports = with_columns(
        transactions.filter(_IS_DEALER_SIDE), _buyer=BUYER, _seller=SELLER
    )
    deal_key = [*LOT_KEY, "_buyer", "_seller"]
    excess_sell_deals = aggregate_by(dealer_reports, deal_key, **_SIDE_COUNTS).filter(
        "sells > buys"
    )
    sells = bloom_join(
        dealer_reports.filter("rpt_side_cd = 'S'"),
        excess_sell_deals.selectExpr(*deal_key, "buys AS _buys"),
        deal_key,
    )
    numbered_sells = number_occurrences(
        sells, deal_key, ["trd_exctn_tm", *transactions.columns], "_seq"
    )
    return transactions.filter(f"{_IS_CLIENT_TRADE} OR rpt_side_cd = 'B'").unionByName(
        numbered_sells.filter("_seq > _buys").drop("_buyer", "_seller", "_buys", "_seq")
    )


def pair_dealer_reports(transactions: DataFrame) -> DataFrame:
    """Pair the n-th buy report of each deal with its n-th sell report (academic feed)."""
    order_by = ["trd_exctn_tm", "rec_ct_nb"]
    dealer_reports = with_columns(
        transactions.filter(_IS_DEALER_SIDE), buyer_id=BUYER, seller_id=SELLER
    )
    sides = dealer_reports.selectExpr(*DEAL_KEY, "rpt_side_cd = 'B' AS buys", *order_by)
    return aggregate_by(
        number_occurrences(sides, [*DEAL_KEY, "buys"], order_by),
        [*DEAL_KEY, "INT(seq) AS seq"],
        buy_tm="max(IF(buys, trd_exctn_tm, NULL))",
        buy_rec_nb="max(IF(buys, rec_ct_nb, NULL))",
        sell_tm="max(IF(buys, NULL, trd_exctn_tm))",
        sell_rec_nb="max(IF(buys, NULL, rec_ct_nb))",
        outcome="IF(count(*) = 2, 'both', IF(any(buys), 'buy_only', 'sell_only'))",
    )


def find_buy_only_lots(trades: DataFrame, /, **count_exprs: str) -> Materialized:
    """Return the few lots with an interdealer buy but no interdealer sell (enhanced feed).

    Non-interdealer trades are aggregated into one row, so the same narrow scan also evaluates the
    SQL `count_exprs` over all trades.
    """
    group_keys = [f"IF(cntra_mp_id = 'D', {key}, NULL) AS {key}" for key in LOT_KEY]
    is_buy_only = f"count_if({_IS_DEALER_BUY}) > 0 AND count_if({_IS_DEALER_SELL}) = 0"
    totals = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    lots, observation = observe_metrics(
        aggregate_by(trades, group_keys, _unsold=is_buy_only, **count_exprs), **totals
    )
    buy_only_lots = materialize(lots.filter("_unsold").select(*LOT_KEY, "_unsold"))
    return replace(
        buy_only_lots, figures={name: observation.get[name] for name in count_exprs}
    )


def drop_duplicate_buys(
    trades: DataFrame, buy_only_lots: Materialized | None = None
) -> DataFrame:
    """Drop every dealer buy whose lot also has a dealer sell (enhanced feed).

    Without dealer IDs, reports cannot be paired one-to-one. Dealer rows with an unknown side are
    dropped. Most dealer buys are duplicates, so the join looks up the ones to keep and no other
    trades are shuffled. Pass `buy_only_lots` to reuse the result of `find_buy_only_lots(trades)`.
    """
    flagged = bloom_join(
        trades,
        buy_only_lots or find_buy_only_lots(trades),
        LOT_KEY,
        "left",
        only=_IS_DEALER_BUY,
    )
    return flagged.filter("cntra_mp_id != 'D' OR rpt_side_cd = 'S' OR _unsold").drop(
        "_unsold"
    )


def find_two_sided_lots(trades: DataFrame) -> DataFrame:
    """Return the lots with both dealer buys and sells, and their `excess_buys` (enhanced feed)."""
    group_keys = [*BOND_DAY_KEY, "entrd_vol_qt", "rptd_pr"]
    lots = aggregate_by(trades.filter("cntra_mp_id = 'D'"), group_keys, **_SIDE_COUNTS)
    return with_columns(
        lots.filter("buys > 0 AND sells > 0"), excess_buys="greatest(buys - sells, 0)"
    )
