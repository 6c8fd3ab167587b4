"""Clean the academic reports filed on or after the 2012 rule change.

Cancels (X), withdrawals of corrected reports (C) and reversals all carry the control number of the
trade they withdraw. A corrected trade is reported again as a replacement (R).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.trades import HAS_BOND
from bondsieve.operators.parties import apply_give_ups
from bondsieve.operators.sieve import bloom_anti_join
from bondsieve.schemas import BOND_DAY_KEY, RULE_CHANGE_DATE

CONTROL_KEY = (*BOND_DAY_KEY, "systm_cntrl_nb")

IS_TRADE = f"({HAS_BOND} AND trd_st_cd IN ('T', 'R') AND NOT asof_cd <=> 'R')"
IS_CANCEL = "trd_st_cd IN ('X', 'C')"
IS_REVERSAL = "(trd_st_cd = 'Y' OR asof_cd <=> 'R')"
REVERSES_POST_TRADE = f"({IS_REVERSAL} AND trd_exctn_dt >= {RULE_CHANGE_DATE})"
REVERSES_PRE_TRADE = f"({IS_REVERSAL} AND trd_exctn_dt < {RULE_CHANGE_DATE})"
IS_WITHDRAWAL = f"({HAS_BOND} AND ({IS_CANCEL} OR {REVERSES_POST_TRADE}))"

GIVE_UP_IDS = {
    "rptg_party_id": "rptg_party_gvp_id",
    "cntra_party_id": "cntra_party_gvp_id",
}


def normalise(reports: DataFrame) -> DataFrame:
    """Fill null strings with '' and replace clearing firm IDs with the dealers' give-up IDs."""
    return apply_give_ups(reports.fillna(""), GIVE_UP_IDS)


def trades(reports: DataFrame) -> DataFrame:
    """Return the normalised trade reports, including withdrawn ones."""
    return normalise(reports.filter(IS_TRADE))


def withdrawals(reports: DataFrame) -> DataFrame:
    """Return the control key of every report that withdraws a post-2012 trade.

    A cancelled reversal needs no special handling because its cancel has the same key.
    """
    return reports.filter(IS_WITHDRAWAL).selectExpr(*CONTROL_KEY)


def clean(reports: DataFrame, follow_pointers: bool = False) -> DataFrame:
    """Return the trades that were not cancelled, corrected or reversed.

    Some reversals have their own control number and reference the trade only through
    `prev_trd_cntrl_dt` and `prev_trd_cntrl_nb`. These apply only if `follow_pointers` is set.
    """
    active_trades = bloom_anti_join(trades(reports), withdrawals(reports), CONTROL_KEY)
    if not follow_pointers:
        return active_trades
    reversed_keys = _filter_uncancelled(reports, REVERSES_POST_TRADE).selectExpr(
        *BOND_DAY_KEY,
        "prev_trd_cntrl_dt AS systm_cntrl_dt",
        "prev_trd_cntrl_nb AS systm_cntrl_nb",
    )
    return bloom_anti_join(
        active_trades, reversed_keys.dropna(), [*CONTROL_KEY, "systm_cntrl_dt"]
    )


def get_late_reversals(reports: DataFrame) -> DataFrame:
    """Return uncancelled reversals of trades before the change, for `academic_pre` to apply."""
    return normalise(_filter_uncancelled(reports, REVERSES_PRE_TRADE))


def _filter_uncancelled(reports: DataFrame, condition: str) -> DataFrame:
    matching_reports = reports.filter(f"{HAS_BOND} AND {condition}")
    return bloom_anti_join(matching_reports, reports.filter(IS_CANCEL), CONTROL_KEY)
