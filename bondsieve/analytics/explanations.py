"""Cleaning audits: report outcomes, unmatched cancels, restatements and feed reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bondsieve.functions.dates import date_to_number, number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import (
    HAS_BOND,
    HAS_POSITIVE_PRICE_AND_VOLUME,
    weighted_price,
)
from bondsieve.operators import academic_post, enhanced_post, enhanced_pre
from bondsieve.operators.academic_post import CONTROL_KEY
from bondsieve.operators.corrections import MESSAGE
from bondsieve.operators.interdealer import LOT_KEY
from bondsieve.operators.joins import join_on, semi_join, anti_join
from bondsieve.operators.parties import IS_WASH
from bondsieve.schemas import BOND_DAY_KEY, RULE_CHANGE_DATE


def label_report_outcomes(post_reports: DataFrame) -> DataFrame:
    """Label every academic post-era report with its cleaning outcome."""
    notices = aggregate_by(
        post_reports.filter(academic_post.IS_WITHDRAWAL),
        CONTROL_KEY,
        cancelled=f"any({academic_post.IS_CANCEL})",
    )
    return join_on(
        academic_post.normalise(post_reports), notices, CONTROL_KEY, "left"
    ).selectExpr(
        "trd_rpt_dt",
        "rec_ct_nb",
        *CONTROL_KEY,
        "trd_st_cd",
        f"""CASE WHEN NOT {HAS_BOND} THEN 'no_bond'
                 WHEN {academic_post.IS_CANCEL} THEN 'cancel_notice'
                 WHEN {academic_post.REVERSES_PRE_TRADE} THEN 'late_reversal_notice'
                 WHEN {academic_post.IS_REVERSAL} THEN 'reversal_notice'
                 WHEN NOT {academic_post.IS_TRADE} THEN 'unknown_status'
                 WHEN cancelled THEN 'cancelled'
                 WHEN NOT cancelled THEN 'reversed'
                 WHEN {IS_WASH} THEN 'wash'
                 ELSE 'kept' END AS fate""",
    )


def find_unmatched_cancellations(reports: DataFrame) -> DataFrame:
    """Find the enhanced feed's cancels and reversals that match no trade.

    `reason` is 'differs' if the bond-day has a trade with the referenced message sequence number,
    otherwise 'missing'.
    """
    post_notices = with_columns(
        enhanced_post.withdrawals(reports), notice_nb="msg_seq_nb"
    )
    unmatched_post = _find_unmatched_notices(
        "post", post_notices, enhanced_post.trades(reports), enhanced_post.MESSAGE_KEY
    )
    unmatched_pre = _find_unmatched_notices(
        "pre",
        enhanced_pre.get_cancels(reports),
        enhanced_pre.trades(reports),
        enhanced_pre.CANCEL_KEY,
    )
    return unmatched_pre.union(unmatched_post)


def find_daily_restatements(reports: DataFrame) -> DataFrame:
    """Find post-era bond-days restated by late trades or withdrawals, with first and final prices."""
    post_reports = reports.filter(
        f"trd_exctn_dt >= {number_to_date(str(RULE_CHANGE_DATE))}"
    )
    reported_same_day = f"trd_rpt_dt <= {date_to_number('trd_exctn_dt')}"
    notices = aggregate_by(
        enhanced_post.withdrawals(post_reports),
        enhanced_post.MESSAGE_KEY,
        at_once=f"any({reported_same_day})",
    )
    trades = with_columns(
        join_on(
            enhanced_post.trades(post_reports),
            notices,
            enhanced_post.MESSAGE_KEY,
            "left",
        ),
        at_first=f"{reported_same_day} AND at_once IS NOT TRUE",
        in_the_end="at_once IS NULL",
    )
    return aggregate_by(
        trades,
        BOND_DAY_KEY,
        withdrawn="count_if(at_first AND NOT in_the_end)",
        added="count_if(in_the_end AND NOT at_first)",
        first_price=weighted_price(f"at_first AND {HAS_POSITIVE_PRICE_AND_VOLUME}"),
        final_price=weighted_price(f"in_the_end AND {HAS_POSITIVE_PRICE_AND_VOLUME}"),
    ).filter("withdrawn > 0 OR added > 0")


def reconcile_feeds(
    academic_trades: DataFrame, enhanced_trades: DataFrame
) -> DataFrame:
    """Compare the two feeds' cleaned trades per bond-day, matching them by price and volume."""
    combined = academic_trades.selectExpr(*LOT_KEY, "true AS named").union(
        enhanced_trades.selectExpr(*LOT_KEY, "false")
    )
    lot_counts = aggregate_by(
        combined, LOT_KEY, academic="count_if(named)", enhanced="count_if(NOT named)"
    )
    return aggregate_by(
        lot_counts,
        BOND_DAY_KEY,
        academic_trades="sum(academic)",
        enhanced_trades="sum(enhanced)",
        matched_trades="sum(least(academic, enhanced))",
        academic_volume="coalesce(sum(academic * entrd_vol_qt), 0D)",
        enhanced_volume="coalesce(sum(enhanced * entrd_vol_qt), 0D)",
        verdict="""CASE WHEN sum(enhanced) = 0 THEN 'academic_only'
                        WHEN sum(academic) = 0 THEN 'enhanced_only'
                        WHEN every(academic = enhanced) THEN 'same'
                        ELSE 'differs' END""",
    )


def _find_unmatched_notices(
    era: str, notices: DataFrame, trades: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    referenced_trades = semi_join(
        trades.selectExpr(*join_keys), notices, MESSAGE
    ).distinct()
    known_messages = (
        referenced_trades.selectExpr(*MESSAGE, "true AS known").dropna().distinct()
    )
    return join_on(
        anti_join(notices, referenced_trades, join_keys),
        known_messages,
        MESSAGE,
        "left",
    ).selectExpr(
        f"'{era}' AS era",
        *BOND_DAY_KEY,
        "trd_rpt_dt",
        "trc_st",
        "notice_nb AS msg_seq_nb",
        "msg_seq_nb AS target_nb",
        "IF(known, 'differs', 'missing') AS reason",
    )
