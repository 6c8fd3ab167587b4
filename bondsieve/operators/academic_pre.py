"""Clean the academic reports filed before the 2012 rule change.

Cancelled (C) and replaced (N) reports are filtered out by status. Reversals carry no reference to
the original trade, so the n-th reversal is matched to the n-th trade with the same terms.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from bondsieve.functions.dates import REPORT_TIMESTAMP
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import HAS_BOND
from bondsieve.operators import academic_post
from bondsieve.operators.joins import join_on
from bondsieve.operators.ordering import get_first_rows, number_occurrences
from bondsieve.operators.parties import apply_give_ups
from bondsieve.operators.sieve import bloom_join
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import Materialized, materialize

TERMS = (*BOND_DAY_KEY, "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id")
RECORD_KEY = (*TERMS, "rec_ct_nb", "trd_rpt_dt")

MATCH_COLUMNS = (
    "rec_ct_nb",
    "cusip_id",
    "trd_exctn_dt",
    "exctn_tm",
    "trd_rpt_dt",
    "trd_rpt_tm",
    "entrd_vol_qt",
    "rptd_pr",
    "rpt_side_cd",
    "cntra_mp_id",
    "rptg_mkt_mp_id",
)

_IS_ACTIVE = "NOT (trc_st <=> 'C' OR trc_st <=> 'N')"
IS_TRADE = f"({HAS_BOND} AND {_IS_ACTIVE} AND NOT asof_cd <=> 'R')"
IS_REVERSAL = f"({_IS_ACTIVE} AND asof_cd = 'R')"

GIVE_UP_IDS = {"rptg_mkt_mp_id": "rptg_side_gvp_mp_id", "cntra_mp_id": "cntra_gvp_id"}

# Each window partition holds at most one trade and one reversal per reporter.
_MATCH_WINDOW = f"OVER (PARTITION BY {', '.join(TERMS)}, seq)"


def normalise(reports: DataFrame) -> DataFrame:
    """Coalesce the two sale conditions, fill null strings with '' and apply the give-up IDs."""
    merged = with_columns(
        reports, sale_cndtn_cd="coalesce(sale_cndtn_cd, sale_cndtn2_cd)"
    )
    return apply_give_ups(merged.drop("sale_cndtn2_cd").fillna(""), GIVE_UP_IDS)


def trades(reports: DataFrame) -> DataFrame:
    """Return the normalised active trade reports, including reversed ones."""
    return normalise(reports.filter(IS_TRADE))


def get_reversals(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Return the distinct reversals of pre-2012 trades, including those filed after the change."""
    pre_reversals = normalise(pre_reports.filter(IS_REVERSAL)).selectExpr(
        *MATCH_COLUMNS
    )
    return pre_reversals.union(_get_late_reversals(post_reports)).distinct()


def add_filing_sequence(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `trd_rpt_ts` and `seq`, the filing order per terms, reporter and `extra_keys`."""
    return number_occurrences(
        with_columns(reports, trd_rpt_ts=REPORT_TIMESTAMP),
        keys=[*TERMS, "rptg_mkt_mp_id", *extra_keys],
        order=["trd_rpt_ts", "exctn_tm", "rec_ct_nb", "trd_rpt_dt", "trd_rpt_tm"],
    )


def build_match_candidates(all_trades: DataFrame, reversals: Materialized) -> DataFrame:
    """Union `reversals` with the few trades that share their terms, each numbered in filing order.

    The `reverses` column is true for reversals and false for trades.
    """
    reversal_terms = replace(reversals, frame=reversals.frame.select(*TERMS).distinct())
    candidate_trades = bloom_join(
        all_trades.selectExpr(*MATCH_COLUMNS), reversal_terms, TERMS, "semi"
    )
    combined = with_columns(reversals.frame, reverses="true").union(
        with_columns(candidate_trades, reverses="false")
    )
    return add_filing_sequence(combined, "reverses")


def find_reversed_trades(candidates: DataFrame) -> DataFrame:
    """Return the reversed trades, deduplicated by bond-day and record number.

    `candidates` is the output of `build_match_candidates`. A reversal matches every trade with the
    same terms and `seq`, from any reporter, that was not filed after it. Comparing against the
    latest such reversal is sufficient, so no pairwise join is needed.
    """
    windowed = with_columns(
        candidates, reversed_at=f"max(IF(reverses, trd_rpt_ts, NULL)) {_MATCH_WINDOW}"
    )
    matched = windowed.filter("NOT reverses AND reversed_at >= trd_rpt_ts")
    dedup_keys = ["rec_ct_nb", "trd_exctn_dt", "cusip_id"]
    detail_columns = ["rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id"]
    return get_first_rows(
        matched.selectExpr(*dedup_keys, *detail_columns, "trd_rpt_dt", "trd_rpt_ts"),
        dedup_keys,
        ["trd_rpt_ts", *detail_columns],
    )


def drop_reversed(
    all_trades: DataFrame, reversed_trades: DataFrame | Materialized
) -> DataFrame:
    """Drop the trades returned by `find_reversed_trades`, including their duplicates."""
    return bloom_join(all_trades, reversed_trades, RECORD_KEY, "anti")


def clean(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Return the trades that were not cancelled, replaced or reversed."""
    return clean_with_metrics(pre_reports, post_reports)[0]


def clean_with_metrics(
    pre_reports: DataFrame, post_reports: DataFrame
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the cleaned trades and metrics on reports, trades, reversals and reversed records."""
    active_trades = trades(pre_reports)
    report_counts = materialize(
        _count_reports(pre_reports, post_reports),
        pre_raw="coalesce(sum(reports), 0)",
        pre_trades="coalesce(sum(trades), 0)",
        reversals="count_if(pooled)",
    )
    reversal_rows = report_counts.frame.filter("pooled").select(*MATCH_COLUMNS)
    reversals = replace(
        report_counts, frame=reversal_rows, rows=report_counts.figures["reversals"]
    )
    reversed_trades = materialize(
        find_reversed_trades(build_match_candidates(active_trades, reversals))
    )
    return drop_reversed(active_trades, reversed_trades), {
        **report_counts.figures,
        "reversed": reversed_trades.rows,
        "reversal_match_rate": (
            reversed_trades.rows / reversals.rows if reversals.rows else None
        ),
    }


def find_unmatched_reversals(candidates: DataFrame) -> DataFrame:
    """Return the reversals that match no trade, with an `equal_trades` count and a `reason`.

    `candidates` is the output of `build_match_candidates`. The reason is 'no_equal_trade',
    'surplus' (more reversals than trades) or 'timing' (filed before the trade, or at an unknown
    time).
    """
    windowed = with_columns(
        candidates,
        placed=f"count_if(NOT reverses) {_MATCH_WINDOW}",
        earliest=f"min(IF(reverses, NULL, trd_rpt_ts)) {_MATCH_WINDOW}",
    )
    unmatched = windowed.filter("reverses AND (trd_rpt_ts >= earliest) IS NOT TRUE")
    trade_counts = aggregate_by(
        candidates.filter("NOT reverses"), TERMS, equal_trades="count(*)"
    )
    return with_columns(
        join_on(unmatched, trade_counts, TERMS, "left"),
        equal_trades="coalesce(equal_trades, 0)",
        reason="""CASE WHEN equal_trades IS NULL THEN 'no_equal_trade'
                       WHEN placed = 0 THEN 'surplus'
                       ELSE 'timing' END""",
    ).drop("reverses", "placed", "earliest")


def _get_late_reversals(post_reports: DataFrame) -> DataFrame:
    late_reversals = academic_post.get_late_reversals(post_reports)
    renamed = with_columns(
        late_reversals, rptg_mkt_mp_id="rptg_party_id", cntra_mp_id="cntra_party_id"
    )
    return renamed.selectExpr(*MATCH_COLUMNS)


def _count_reports(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Return counts per `get_reversals` row (flagged `pooled`), and one row for other reports."""
    pre_rows = normalise(pre_reports).selectExpr(
        *(f"IF({IS_REVERSAL}, {name}, NULL) AS {name}" for name in MATCH_COLUMNS),
        f"{IS_REVERSAL} AS pooled",
        f"{IS_TRADE} AS is_trade",
    )
    late_reversals = with_columns(
        _get_late_reversals(post_reports), pooled="true", is_trade="NULL"
    )
    count_exprs = {"reports": "count(is_trade)", "trades": "count_if(is_trade)"}
    return aggregate_by(
        pre_rows.union(late_reversals), [*MATCH_COLUMNS, "pooled"], **count_exprs
    )
