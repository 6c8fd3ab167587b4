"""Dealer activity metrics from the academic feed. All windows run over pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.dates import second_of_day, year_of
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import (
    BUYER,
    HAS_POSITIVE_PRICE_AND_VOLUME,
    SELLER,
    is_dealer,
)
from bondsieve.operators.joins import join_on
from bondsieve.operators.parties import IS_WASH
from bondsieve.schemas import BOND_DAY_KEY

DEALER = "rptg_party_id AS dealer_id"
TRADE_YEAR = f"{year_of('trd_exctn_dt')} AS trade_year"

IS_DEALER_REPORT = is_dealer("rptg_party_id")
IS_INTERDEALER = f"{IS_DEALER_REPORT} AND {is_dealer('cntra_party_id')}"

AFFECTS_INVENTORY = f"{IS_DEALER_REPORT} AND rpt_side_cd IN ('B', 'S') AND entrd_vol_qt > 0 AND entrd_vol_qt < 1e15"
FACE_AMOUNT = "try_cast(entrd_vol_qt AS decimal(18, 2))"

QUICK_RESALE_SECONDS = 900

# A theta sketch of 2^13 entries is exact up to that cardinality, and within about 1% beyond it.
_HLL_LG_CONFIG_K = 13


def summarise_wash_trades(merged: DataFrame) -> DataFrame:
    """Return wash trade count, distinct bonds and volume per reporter and year with wash trades."""
    return aggregate_by(
        merged,
        [DEALER, TRADE_YEAR],
        wash_trades=f"count_if({IS_WASH})",
        reports="count(*)",
        wash_bonds=f"count(DISTINCT IF({IS_WASH}, cusip_id, NULL))",
        wash_volume=f"coalesce(sum(IF({IS_WASH}, entrd_vol_qt, NULL)), 0D)",
    ).filter("wash_trades > 0")


def compute_daily_inventory(transactions: DataFrame) -> DataFrame:
    """Compute daily purchases, sales and running position per dealer and bond as exact decimals."""
    daily_totals = aggregate_by(
        transactions.filter(AFFECTS_INVENTORY),
        [DEALER, *BOND_DAY_KEY],
        bought=f"CAST(sum(IF(rpt_side_cd = 'B', {FACE_AMOUNT}, 0)) AS decimal(30, 2))",
        sold=f"CAST(sum(IF(rpt_side_cd = 'S', {FACE_AMOUNT}, 0)) AS decimal(30, 2))",
    )
    window = "OVER (PARTITION BY dealer_id, cusip_id ORDER BY trd_exctn_dt)"
    return with_columns(
        daily_totals,
        net_position=f"CAST(sum(bought - sold) {window} AS decimal(30, 2))",
    )


def build_yearly_network(deduped: DataFrame) -> DataFrame:
    """Build yearly interdealer seller-to-buyer edges with their share of the seller's trades."""
    edges = aggregate_by(
        deduped.filter(IS_INTERDEALER),
        [TRADE_YEAR, f"{SELLER} AS seller_id", f"{BUYER} AS buyer_id"],
        trades="count(*)",
        bonds="count(DISTINCT cusip_id)",
        volume="coalesce(sum(entrd_vol_qt), 0D)",
    )
    return with_columns(
        edges,
        seller_share="trades / sum(trades) OVER (PARTITION BY trade_year, seller_id)",
    )


def compute_concentration(transactions: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and top-3 share of dealers' customer volume per bond-year."""
    dealer_volumes = aggregate_by(
        transactions.filter(
            f"{IS_DEALER_REPORT} AND cntra_party_id = 'C' AND entrd_vol_qt > 0"
        ),
        ["cusip_id", TRADE_YEAR, DEALER],
        volume="sum(entrd_vol_qt)",
    )
    partition_clause = "PARTITION BY cusip_id, trade_year"
    shares = with_columns(
        dealer_volumes,
        share=f"volume / sum(volume) OVER ({partition_clause})",
        place=f"row_number() OVER ({partition_clause} ORDER BY volume DESC)",
    )
    return aggregate_by(
        shares,
        ["cusip_id", "trade_year"],
        dealers="count(*)",
        volume="sum(volume)",
        hhi="sum(share * share)",
        top3_share="sum(IF(place <= 3, share, 0D))",
    )


def find_quick_resales(
    post_trades: DataFrame, within_seconds: int = QUICK_RESALE_SECONDS
) -> DataFrame:
    """Find purchases the dealer resells in the same size within `within_seconds`, with the markup.

    This is a forward as-of join. Reports are pre-aggregated to one row per second, which bounds
    each window partition by the seconds in a day and avoids a pairwise join of purchases and sales.
    """
    match_keys = ["dealer_id", *BOND_DAY_KEY, "entrd_vol_qt"]
    valid_trades = post_trades.filter(
        f"{IS_DEALER_REPORT} AND NOT {IS_WASH} AND {HAS_POSITIVE_PRICE_AND_VOLUME} AND rpt_side_cd IN ('B', 'S')"
    )
    legs = with_columns(
        valid_trades, dealer_id="rptg_party_id", second=second_of_day("exctn_tm")
    )
    per_second = aggregate_by(
        legs.filter("second IS NOT NULL"),
        [*match_keys, "second"],
        has_purchase="any(rpt_side_cd = 'B')",
        sale="min(IF(rpt_side_cd = 'S', struct(second, rptd_pr, cntra_party_id), NULL))",
    )
    desc_window = f"OVER (PARTITION BY {', '.join(match_keys)} ORDER BY second DESC)"
    resales = with_columns(per_second, sale=f"last(sale, true) {desc_window}").filter(
        f"has_purchase AND sale.second - second <= {within_seconds}"
    )
    return join_on(
        legs.filter("rpt_side_cd = 'B'"), resales, [*match_keys, "second"]
    ).selectExpr(
        "dealer_id",
        *BOND_DAY_KEY,
        "exctn_tm AS buy_tm",
        "entrd_vol_qt",
        "cntra_party_id AS bought_from",
        "sale.cntra_party_id AS sold_to",
        "INT(sale.second - second) AS held_seconds",
        "sale.rptd_pr / rptd_pr AS price_ratio",
    )


def estimate_bond_coverage(post_trades: DataFrame) -> DataFrame:
    """Estimate each reporter's distinct bonds and bond-days, per year and overall ('all').

    The overall estimates merge the yearly sketches, so the trades are scanned only once.
    """
    yearly_sketches = aggregate_by(
        post_trades.filter("rptg_party_id != ''"),
        [DEALER, TRADE_YEAR],
        reports="count(*)",
        bonds=f"theta_sketch_agg(cusip_id, {_HLL_LG_CONFIG_K})",
        bond_days=f"theta_sketch_agg(xxhash64(cusip_id, trd_exctn_dt), {_HLL_LG_CONFIG_K})",
    )
    return aggregate_by(
        with_columns(
            yearly_sketches, trade_year="explode(array(STRING(trade_year), 'all'))"
        ),
        ["dealer_id", "trade_year"],
        reports="sum(reports)",
        bonds=f"theta_sketch_estimate(theta_union_agg(bonds, {_HLL_LG_CONFIG_K}))",
        bond_days=f"theta_sketch_estimate(theta_union_agg(bond_days, {_HLL_LG_CONFIG_K}))",
    )
