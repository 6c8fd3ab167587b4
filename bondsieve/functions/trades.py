"""SQL expressions for trade codes and amounts. Codes are case- and whitespace-sensitive."""

from __future__ import annotations

from bondsieve.schemas import FeedColumns

HAS_BOND = "cusip_id != ''"

HAS_POSITIVE_PRICE_AND_VOLUME = "(rptd_pr > 0 AND entrd_vol_qt > 0)"

NOTIONAL = "(entrd_vol_qt * rptd_pr / 100)"
"""The cash value of the trade. Prices are quoted per 100 of face value."""

BUYER = "IF(rpt_side_cd = 'B', rptg_party_id, cntra_party_id)"
SELLER = "IF(rpt_side_cd = 'B', cntra_party_id, rptg_party_id)"

IS_LOCKED_IN = "lckd_in_fl IN ('Y', 'G', 'Q')"
"""True if a single academic report covers both sides of the trade."""


def is_dealer(party: str) -> str:
    """Match parties whose id is non-empty and is neither customer (C) nor affiliate (A)."""
    return f"{party} NOT IN ('C', 'A', '')"


def is_regular(feed: FeedColumns) -> str:
    """Match trades that are not when-issued, special-price or primary-market. Null flags pass."""
    return f"NOT ({feed.when_issued} <=> 'Y' OR {feed.special_price} <=> 'Y' OR trdg_mkt_cd <=> 'P1')"


def weighted_price(condition: str) -> str:
    """Aggregate the volume-weighted average price of trades matching `condition`; null if none."""
    return (
        f"try_divide(sum(IF({condition}, rptd_pr * entrd_vol_qt, NULL)),"
        f" sum(IF({condition}, entrd_vol_qt, NULL)))"
    )
