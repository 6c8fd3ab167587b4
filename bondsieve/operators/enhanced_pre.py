"""Clean the enhanced reports filed before the 2012 rule change, in three steps.

Cancels (C) reference a trade with the same report date. Corrections (W) reference a trade or an
earlier correction. Reversals carry no reference and are matched by trade terms and occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import HAS_BOND
from bondsieve.operators.corrections import mark_corrections, standing_rows
from bondsieve.operators.ordering import number_occurrences
from bondsieve.operators.sieve import bloom_anti_join, bloom_join
from bondsieve.schemas import BOND_DAY_KEY, RULE_CHANGE_DATE
from bondsieve.storage.scratch import materialize, materialize_as_table

CANCEL_KEY = (
    *BOND_DAY_KEY,
    "trd_exctn_tm",
    "entrd_vol_qt",
    "rptd_pr",
    "trd_rpt_dt",
    "msg_seq_nb",
)
TERMS = (*BOND_DAY_KEY, "entrd_vol_qt", "rptd_pr", "rpt_side_cd", "cntra_mp_id")
FILING_ORDER = ("trd_exctn_tm", "trd_rpt_dt", "trd_rpt_tm", "msg_seq_nb")
REPORT_KEY = (*TERMS, *FILING_ORDER)

IN_ERA = f"({HAS_BOND} AND trd_rpt_dt < {RULE_CHANGE_DATE})"
IS_TRADE = f"({IN_ERA} AND trc_st = 'T')"
IS_REVERSAL = "(asof_cd = 'R')"

# Excludes reversals (R), delayed reversals (X) and delayed publications (D).
IS_CANDIDATE = "(asof_cd NOT IN ('R', 'X', 'D'))"


def trades(reports: DataFrame) -> DataFrame:
    """Return the pre-2012 trade reports, including reversals, with null strings filled with ''."""
    return reports.filter(IS_TRADE).fillna("")


def get_cancels(reports: DataFrame) -> DataFrame:
    """Return the pre-2012 cancels, with their target's `msg_seq_nb` and their own as `notice_nb`."""
    cancels = reports.filter(f"{IN_ERA} AND trc_st = 'C'")
    return with_columns(cancels, msg_seq_nb="orig_msg_seq_nb", notice_nb="msg_seq_nb")


def get_corrections(reports: DataFrame) -> DataFrame:
    """Return the pre-2012 corrections, with null strings filled with ''."""
    return reports.filter(f"{IN_ERA} AND trc_st = 'W'").fillna("")


def get_uncancelled_trades(reports: DataFrame) -> DataFrame:
    """Return the trades that were not cancelled on their report date."""
    return bloom_anti_join(trades(reports), get_cancels(reports), CANCEL_KEY)


def get_corrected_trades(reports: DataFrame, only_matched: bool = False) -> DataFrame:
    """Return the distinct uncancelled trades, each replaced by its latest correction, if any."""
    return standing_rows(_flag_corrected_trades(reports, only_matched))


def find_reversed_candidates(rows: DataFrame) -> DataFrame:
    """Return the corrected `rows` that were reversed, with a count of matching `reversals`.

    The n-th reversal matches the n-th candidate with the same terms. Both are numbered per symbol
    but matched across symbols. Only rows that share a reversal's terms are sorted.
    """
    reports = rows.filter(f"{IS_REVERSAL} OR {IS_CANDIDATE}").selectExpr(
        *REPORT_KEY, "bond_sym_id", f"{IS_REVERSAL} AS reverses"
    )
    reversal_terms = reports.filter("reverses").select(*TERMS).distinct()
    matching_reports = bloom_join(reports, reversal_terms, TERMS, "semi")
    numbered = number_occurrences(
        matching_reports, [*TERMS, "bond_sym_id", "reverses"], FILING_ORDER
    )
    # Each window partition holds at most one candidate and one reversal per symbol.
    match_window = f"OVER (PARTITION BY {', '.join(TERMS)}, seq)"
    with_counts = with_columns(numbered, reversals=f"count_if(reverses) {match_window}")
    return with_counts.filter("NOT reverses AND reversals > 0")


def drop_reversed(rows: DataFrame, reversed_trades: DataFrame) -> DataFrame:
    """Return each of `rows` once per unreversed candidate with the same report key.

    Nearly all rows appear once if they are candidates and are dropped otherwise, so only
    duplicate or reversed keys are joined back to the full rows.
    """
    count_deltas = rows.selectExpr(*REPORT_KEY, f"INT({IS_CANDIDATE}) AS vote").union(
        reversed_trades.selectExpr(*REPORT_KEY, "-1")
    )
    key_counts = aggregate_by(
        count_deltas, REPORT_KEY, _votes="count(*)", _survivors="sum(vote)"
    )
    joined = bloom_join(
        rows, materialize(key_counts.filter("_votes > 1")), REPORT_KEY, "left"
    )
    copy_count = f"INT(coalesce(_survivors, INT({IS_CANDIDATE})))"
    exploded = joined.selectExpr(
        "*", f"explode(array_repeat(true, {copy_count})) AS _copy"
    )
    return exploded.drop("_votes", "_survivors", "_copy")


@dataclass(frozen=True)
class ReversalMatchResult:
    """The corrected pre-2012 `rows`, the reversed ones (`taken_back`) and metrics (`figures`)."""

    rows: DataFrame
    taken_back: DataFrame | None
    figures: dict[str, float | None]

    def trades(self) -> DataFrame:
        return (
            self.rows
            if self.taken_back is None
            else drop_reversed(self.rows, self.taken_back)
        )


def match_reversals(reports: DataFrame) -> ReversalMatchResult:
    """Apply cancels and corrections, then match reversals to their trades."""
    flagged = materialize_as_table(
        _flag_corrected_trades(reports),
        pre_uncancelled="coalesce(sum(_trades), 0)",
        pre_corrected="count_if(_replaced IS NULL)",
        reversals=f"count_if(_replaced IS NULL AND {IS_REVERSAL})",
    )
    rows = standing_rows(flagged.frame)
    reversal_count = flagged.figures["reversals"]
    reversed_trades, pair_count = None, 0
    if flagged.rows:
        matches = materialize(
            find_reversed_candidates(rows), pairs="coalesce(sum(reversals), 0)"
        )
        reversed_trades = matches.frame
        pair_count = matches.figures["pairs"]
    match_rate = pair_count / reversal_count if reversal_count else None
    metrics = {
        **flagged.figures,
        "reversal_pairs": pair_count,
        "reversal_match_rate": match_rate,
    }
    return ReversalMatchResult(rows, reversed_trades, metrics)


def clean(reports: DataFrame) -> DataFrame:
    """Return the pre-2012 trades after applying cancels, corrections and reversals."""
    return match_reversals(reports).trades()


def _flag_corrected_trades(reports: DataFrame, only_matched: bool = False) -> DataFrame:
    cancelled_keys = get_cancels(reports).select(*CANCEL_KEY)
    return mark_corrections(
        trades(reports), get_corrections(reports), only_matched, cancelled_keys
    )
