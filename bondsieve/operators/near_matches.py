"""Fuzzy-match reversals to their original trades when one field was misreported.

A reversal and a trade are a *near match* if the same dealer reported them for the same bond, side
and execution time, at most one of their *terms* (volume, price, counterparty and execution date)
differs, and the trade was not filed after the reversal. The last check avoids matching the
corrected report that usually follows a reversal. An unknown filing time passes this check.

To avoid a pairwise comparison, reports that agree on all but one term are sorted by that term, and
each reversal is compared only with the nearest preceding and following trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.dates import REPORT_SECOND
from bondsieve.functions.frames import with_columns, aggregate_by, union_all
from bondsieve.operators.academic_pre import RECORD_KEY
from bondsieve.operators.joins import join_on, semi_join
from bondsieve.operators.ordering import (
    Ordering,
    get_first_rows,
    number_occurrences,
    with_nearest_values,
)
from bondsieve.storage.scratch import materialize

EXACT_MATCH_KEY = ("cusip_id", "rptg_mkt_mp_id", "rpt_side_cd", "exctn_tm")

FUZZY_MATCH_COLUMNS = ("entrd_vol_qt", "rptd_pr", "cntra_mp_id", "trd_exctn_dt")
"""Columns that may differ, ordered from most to least likely to be misreported."""

_TERMS_STRUCT = f"struct({', '.join(FUZZY_MATCH_COLUMNS)}) AS terms"
_RECORD_STRUCT = "struct(trd_rpt_dt, trd_rpt_tm, rec_ct_nb) AS record"
_MAX_TIMESTAMP = 2**62


def find_near_matches(reversals: DataFrame, trades: DataFrame) -> DataFrame:
    """Match unmatched pre-era `reversals` one-to-one with active `trades`.

    Unprefixed columns describe the trade, so `academic_pre.drop_reversed` can remove the matched
    trades. `differs_in` names the mismatched column, or is 'nothing'. If a reversal's best
    candidate is assigned to a closer reversal, it is retried until no near matches remain.
    """
    unmatched_reversals = materialize(
        _prepare_reports(reversals, unknown_filing=_MAX_TIMESTAMP)
    ).frame
    deduplicated_trades = get_first_rows(
        semi_join(trades, unmatched_reversals, EXACT_MATCH_KEY),
        RECORD_KEY,
        ["trd_rpt_tm", *EXACT_MATCH_KEY],
    )
    unmatched_trades = materialize(
        _prepare_reports(deduplicated_trades, unknown_filing=-_MAX_TIMESTAMP)
    ).frame
    match_batches = []
    while True:
        candidates = materialize(
            _find_closest_terms(unmatched_reversals, unmatched_trades)
        )
        matches = materialize(_match_by_rank(candidates.frame, unmatched_trades))
        match_batches.append(matches.frame)
        if not matches.rows:
            return _format_matches(union_all(match_batches))
        matched_trades = matches.frame.selectExpr(
            *EXACT_MATCH_KEY, "wanted AS terms", "trade AS record"
        )
        keys = [*EXACT_MATCH_KEY, "terms", "record"]
        unmatched_reversals = materialize(
            join_on(unmatched_reversals, matches.lookup, keys, "anti")
        ).frame
        unmatched_trades = materialize(
            join_on(unmatched_trades, matched_trades, keys, "anti")
        ).frame


def _prepare_reports(reports: DataFrame, unknown_filing: int) -> DataFrame:
    return reports.filter("exctn_tm IS NOT NULL").selectExpr(
        *EXACT_MATCH_KEY,
        _TERMS_STRUCT,
        _RECORD_STRUCT,
        f"coalesce({REPORT_SECOND}, {unknown_filing}) AS filed",
    )


def _find_closest_terms(reversals: DataFrame, trades: DataFrame) -> DataFrame:
    """Return reversals with a near match, adding the closest terms (`wanted`) and the distance."""
    keys = [*EXACT_MATCH_KEY, "terms"]
    candidates = with_columns(
        join_on(
            reversals,
            _find_adjacent_terms(reversals, trades),
            keys,
            condition="offered <= filed",
        ),
        slip="IF(wanted = terms, -1, slip)",
        gap="""greatest(abs(wanted.entrd_vol_qt - terms.entrd_vol_qt),
                        abs(wanted.rptd_pr - terms.rptd_pr),
                        abs(DOUBLE(wanted.trd_exctn_dt) - terms.trd_exctn_dt))""",
    )
    return get_first_rows(
        candidates.drop("offered"), [*keys, "record"], ["slip", "gap", "wanted"]
    )


def _find_adjacent_terms(reversals: DataFrame, trades: DataFrame) -> DataFrame:
    """Find the nearest trade terms below and above each reversal's `terms`, per fuzzy-match column.

    `slip` is that column's index, and `offered` is the earliest filing time of such a trade. Both
    inputs are deduplicated by their terms, and skewed blocks are split across tasks.
    """
    keys = [*EXACT_MATCH_KEY, "terms"]
    trade_terms = aggregate_by(trades, keys, filed="min(filed)", is_request="false")
    reversal_terms = aggregate_by(
        reversals, keys, filed="max(filed)", is_request="true"
    )
    masked_fields = (
        ", ".join(
            f"IF({column == masked_column}, NULL, terms.{column})"
            for column in FUZZY_MATCH_COLUMNS
        )
        for masked_column in FUZZY_MATCH_COLUMNS
    )
    variants = ", ".join(f"struct({fields})" for fields in masked_fields)
    explode_expr = f"posexplode(array({variants})) AS (slip, rest)"
    block_keys = [*EXACT_MATCH_KEY, "slip", "rest"]
    reversal_variants = reversal_terms.selectExpr("*", explode_expr)
    latest_filings = aggregate_by(reversal_variants, block_keys, latest="max(filed)")
    eligible_trades = join_on(
        trade_terms.selectExpr("*", explode_expr),
        latest_filings,
        block_keys,
        "semi",
        "filed <= latest",
    )
    combined = materialize(
        with_columns(
            eligible_trades.union(reversal_variants),
            offer="IF(is_request, NULL, struct(terms, filed))",
        )
    )
    ordering = Ordering(block_keys, ["terms", "is_request"]).measured(
        combined.frame, combined.rows
    )
    upper_candidate_expr = "IF(offer_before.terms = terms, offer_before, offer_after)"
    return (
        with_nearest_values(combined.frame, ordering, ["offer"])
        .filter("is_request")
        .selectExpr(
            *keys,
            "slip",
            f"inline(array(offer_before, {upper_candidate_expr})) AS (wanted, offered)",
        )
    )


def _match_by_rank(candidates: DataFrame, unmatched_trades: DataFrame) -> DataFrame:
    """For each set of `wanted` terms, match the n-th closest reversal to the n-th trade filed."""
    keys = [*EXACT_MATCH_KEY, "wanted"]
    trades = unmatched_trades.selectExpr(
        *EXACT_MATCH_KEY, "terms AS wanted", "record AS trade", "filed AS offered"
    )
    return join_on(
        number_occurrences(
            candidates, keys, ["slip", "gap", "filed", "record", "terms"]
        ),
        number_occurrences(trades, keys, ["offered", "trade"]),
        [*keys, "seq"],
        condition="offered <= filed",
    )


def _format_matches(matches: DataFrame) -> DataFrame:
    mismatch_labels = ", ".join(
        f"'{name}'" for name in ("nothing", *FUZZY_MATCH_COLUMNS)
    )
    return matches.selectExpr(
        *EXACT_MATCH_KEY,
        "trade.rec_ct_nb",
        "trade.trd_rpt_dt",
        "wanted.*",
        "record.rec_ct_nb AS reversal_rec_ct_nb",
        "record.trd_rpt_dt AS reversal_trd_rpt_dt",
        "record.trd_rpt_tm AS reversal_trd_rpt_tm",
        *(f"terms.{column} AS reversal_{column}" for column in FUZZY_MATCH_COLUMNS),
        f"elt(slip + 2, {mismatch_labels}) AS differs_in",
    )
