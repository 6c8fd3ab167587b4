"""DuckDB SQL implementation of the enhanced feed cleaning pipeline."""

from __future__ import annotations

from bondsieve.queries.common_sql import fill_null_strings, null_safe_equals
from bondsieve.queries.prices_sql import (
    bond_day_prices,
    drop_median_outliers,
    filter_regular_trades,
    drop_spikes,
)
from bondsieve.schemas import ENHANCED_REPORTS, ENHANCED_TRADES

_LOT_KEY = "cusip_id, trd_exctn_dt, entrd_vol_qt, rptd_pr"
_TERMS_KEY = f"{_LOT_KEY}, rpt_side_cd, cntra_mp_id"
_MESSAGE_KEY = f"{_TERMS_KEY}, trd_exctn_tm, msg_seq_nb"
_EXECUTION_KEY = "cusip_id, trd_exctn_dt, trd_exctn_tm"
_SORT_COLUMNS = "trd_exctn_tm, trd_rpt_dt, trd_rpt_tm, msg_seq_nb"
_ROW_NUMBER_EXPR = f"row_number() OVER (PARTITION BY {_TERMS_KEY}, bond_sym_id ORDER BY {_SORT_COLUMNS})"
_CANCEL_JOIN_CONDITION = f"""c.orig_msg_seq_nb IS NOT DISTINCT FROM t.msg_seq_nb
               AND {null_safe_equals("t", "c", f"{_LOT_KEY}, trd_exctn_tm, trd_rpt_dt")}"""


def steps(report_filter: str = "true") -> str:
    """Return the pipeline's CTEs for the reports that match the SQL predicate `report_filter`."""
    return f"""
    reports AS (SELECT {fill_null_strings(ENHANCED_REPORTS)} FROM enhanced_reports
                WHERE cusip_id <> '' AND {report_filter}),
    post_trades AS (FROM reports WHERE trd_rpt_dt >= 20120206 AND trc_st IN ('T', 'R')),
    post_notices AS (FROM reports WHERE trd_rpt_dt >= 20120206 AND trc_st IN ('X', 'C', 'Y')),
    post_clean AS (FROM post_trades t ANTI JOIN post_notices n ON {null_safe_equals("t", "n", _MESSAGE_KEY)}),
    pre_trades AS (FROM reports WHERE trd_rpt_dt < 20120206 AND trc_st = 'T'),
    pre_cancels AS (FROM reports WHERE trd_rpt_dt < 20120206 AND trc_st = 'C'),
    corrections AS (FROM reports WHERE trd_rpt_dt < 20120206 AND trc_st = 'W'),
    pre_uncancelled AS (FROM pre_trades t ANTI JOIN pre_cancels c ON {_CANCEL_JOIN_CONDITION}),
    heads AS (SELECT {_EXECUTION_KEY}, msg_seq_nb FROM corrections
              EXCEPT SELECT {_EXECUTION_KEY}, orig_msg_seq_nb FROM corrections),
    tails AS (SELECT {_EXECUTION_KEY}, orig_msg_seq_nb FROM corrections
              EXCEPT SELECT {_EXECUTION_KEY}, msg_seq_nb FROM corrections),
    links AS (
        SELECT h.*, t.orig_msg_seq_nb
        FROM (FROM heads QUALIFY count(*) OVER (PARTITION BY {_EXECUTION_KEY}) = 1) h
        JOIN (FROM tails QUALIFY count(*) OVER (PARTITION BY {_EXECUTION_KEY}) = 1) t
          ON {null_safe_equals("h", "t", _EXECUTION_KEY)}
        UNION
        SELECT {_EXECUTION_KEY}, msg_seq_nb, orig_msg_seq_nb
        FROM corrections w SEMI JOIN heads h ON {null_safe_equals("w", "h", f"{_EXECUTION_KEY}, msg_seq_nb")}
        QUALIFY count(*) OVER (PARTITION BY {_EXECUTION_KEY}, msg_seq_nb) > 1),
    pre_corrected AS (
        FROM pre_uncancelled t ANTI JOIN links l
          ON {null_safe_equals("t", "l", "cusip_id, trd_exctn_dt")}
         AND l.orig_msg_seq_nb IS NOT DISTINCT FROM t.msg_seq_nb
        UNION
        SELECT w.* REPLACE (l.orig_msg_seq_nb AS orig_msg_seq_nb)
        FROM corrections w JOIN links l ON {null_safe_equals("w", "l", f"{_EXECUTION_KEY}, msg_seq_nb")}),
    reversals AS (SELECT *, {_ROW_NUMBER_EXPR} AS seq FROM pre_corrected WHERE asof_cd = 'R'),
    candidates AS (SELECT *, {_ROW_NUMBER_EXPR} AS seq FROM pre_corrected WHERE asof_cd NOT IN ('R', 'X', 'D')),
    survivors AS (FROM candidates c ANTI JOIN reversals r ON {null_safe_equals("c", "r", f"{_TERMS_KEY}, seq")}),
    pre_clean AS (SELECT t.* FROM pre_corrected t
                  JOIN survivors s ON {null_safe_equals("t", "s", f"{_TERMS_KEY}, {_SORT_COLUMNS}")}),
    merged AS (FROM post_clean UNION ALL FROM pre_clean),
    transactions AS (
        SELECT {", ".join(ENHANCED_TRADES)} FROM merged
        QUALIFY cntra_mp_id <> 'D' OR rpt_side_cd = 'S' OR rpt_side_cd = 'B'
            AND NOT bool_or(cntra_mp_id = 'D' AND rpt_side_cd = 'S') OVER (PARTITION BY {_LOT_KEY})),
    after_price_reversal AS ({drop_spikes("FROM transactions")}),
    after_median AS ({drop_median_outliers("FROM after_price_reversal")}),
    priced AS ({filter_regular_trades("FROM after_median")})
    """


def daily_prices(report_filter: str = "true") -> str:
    return f"WITH {steps(report_filter)} {bond_day_prices('FROM priced')}"


STATUS_COUNTS = """
    SELECT trc_st, count(*) AS reports, count(*) FILTER (coalesce(cusip_id, '') = '') AS no_bond,
           count(*) FILTER (cusip_id <> '' AND trd_rpt_dt < 20120206) AS pre_reports,
           count(*) FILTER (cusip_id <> '' AND trd_rpt_dt >= 20120206) AS post_reports
    FROM enhanced_reports GROUP BY trc_st
"""

POST_CLEAN = f"WITH {steps()} FROM post_clean"
PRE_UNCANCELLED = f"WITH {steps()} FROM pre_uncancelled"
CHAIN_LINKS = f"WITH {steps()} FROM links"
PRE_CORRECTED = f"WITH {steps()} FROM pre_corrected"
PRE_CLEAN = f"WITH {steps()} FROM pre_clean"
TRANSACTIONS = f"WITH {steps()} FROM transactions"
DAILY_PRICES = daily_prices()

CHAIN_ROOTS = f"""
    WITH RECURSIVE {steps()},
    pointers AS (SELECT cusip_id, trd_exctn_dt, msg_seq_nb, min(orig_msg_seq_nb) AS target
                 FROM corrections GROUP BY ALL),
    walks AS (
        SELECT *, [msg_seq_nb] AS visited FROM pointers
        UNION ALL
        SELECT w.cusip_id, w.trd_exctn_dt, w.msg_seq_nb, p.target, visited || [p.msg_seq_nb]
        FROM walks w JOIN pointers p
          ON {null_safe_equals("w", "p", "cusip_id, trd_exctn_dt")} AND p.msg_seq_nb = w.target
        WHERE NOT list_contains(visited, w.target)),
    ends AS (
        SELECT *, CASE WHEN target IS NULL THEN 'unlinked'
                       WHEN list_contains(visited, target) THEN 'loop'
                       WHEN EXISTS (FROM pre_trades t WHERE t.msg_seq_nb = w.target
                                    AND {null_safe_equals("w", "t", "cusip_id, trd_exctn_dt")}) THEN 'found'
                       ELSE 'missing' END AS outcome
        FROM walks w
        QUALIFY len(visited)
            = max(len(visited)) OVER (PARTITION BY cusip_id, trd_exctn_dt, msg_seq_nb))
    SELECT cusip_id, trd_exctn_dt, msg_seq_nb,
           if(outcome IN ('found', 'missing'), target, NULL) AS root_msg_seq_nb,
           if(outcome IN ('found', 'missing'), len(visited), NULL)::INT AS depth, outcome,
           NOT EXISTS (FROM pointers p WHERE p.target = e.msg_seq_nb
                       AND {null_safe_equals("e", "p", "cusip_id, trd_exctn_dt")}) AS is_last
    FROM ends e
"""

DAILY_PRICES_AFTER_DELIVERIES = f"""
    SELECT third.*,
           CASE WHEN third.transaction_number IS DISTINCT FROM second.transaction_number THEN 3
                WHEN second.transaction_number IS DISTINCT FROM first.transaction_number THEN 2
                ELSE 1 END AS count_changed_in
    FROM ({daily_prices()}) third
    LEFT JOIN ({daily_prices("trd_rpt_dt < 20140101")}) "second" USING (cusip_id, trd_exctn_dt)
    LEFT JOIN ({daily_prices("trd_rpt_dt < 20130701")}) "first" USING (cusip_id, trd_exctn_dt)
"""

_COUNTED_CTES = (
    """post_trades post_clean pre_trades pre_uncancelled pre_corrected pre_clean merged
                    transactions after_price_reversal after_median priced""".split()
)
STAGE_COUNTS = f"""
    WITH {steps()} SELECT 'raw' AS stage, count(*) AS row_count FROM enhanced_reports
""" + "".join(
    f" UNION ALL SELECT '{cte}', count(*) FROM {cte}" for cte in _COUNTED_CTES
)

REVERSAL_COUNTS = f"""
    WITH {steps()}
    SELECT (SELECT count(*) FROM reversals) AS reversals, count(*) AS matched
    FROM candidates c JOIN reversals r ON {null_safe_equals("c", "r", f"{_TERMS_KEY}, seq")}
"""

TWO_SIDED_LOTS = f"""
    WITH {steps()}
    SELECT {_LOT_KEY}, count(*) FILTER (rpt_side_cd = 'B') AS buys,
           count(*) FILTER (rpt_side_cd = 'S') AS sells, greatest(buys - sells, 0) AS excess_buys
    FROM merged WHERE cntra_mp_id = 'D' GROUP BY {_LOT_KEY} HAVING buys > 0 AND sells > 0
"""

ORPHAN_WITHDRAWALS = f"""
    WITH {steps()},
    orphans AS (
        SELECT 'pre' AS era, *, orig_msg_seq_nb AS target_nb
        FROM pre_cancels c ANTI JOIN pre_trades t ON {_CANCEL_JOIN_CONDITION}
        UNION ALL
        SELECT 'post', *, msg_seq_nb
        FROM post_notices n ANTI JOIN post_trades t ON {null_safe_equals("t", "n", _MESSAGE_KEY)}),
    trades AS (SELECT 'pre' AS era, * FROM pre_trades UNION ALL SELECT 'post', * FROM post_trades)
    SELECT era, cusip_id, trd_exctn_dt, trd_rpt_dt, trc_st, msg_seq_nb, target_nb,
           if(EXISTS (FROM trades t WHERE t.msg_seq_nb = o.target_nb
                      AND {null_safe_equals("t", "o", "era, cusip_id, trd_exctn_dt")}),
              'differs', 'missing') AS reason
    FROM orphans o
"""

DAILY_RESTATEMENTS = f"""
    WITH {steps("trd_exctn_dt >= DATE '2012-02-06'")},
    views AS (
        SELECT *, trd_rpt_dt > strftime(trd_exctn_dt, '%Y%m%d')::INT AS late,
               NOT late AND NOT EXISTS (
                   FROM post_notices n WHERE {null_safe_equals("t", "n", _MESSAGE_KEY)}
                   AND n.trd_rpt_dt <= strftime(n.trd_exctn_dt, '%Y%m%d')::INT) AS in_first,
               NOT EXISTS (FROM post_notices n WHERE {null_safe_equals("t", "n", _MESSAGE_KEY)}) AS in_final,
               rptd_pr > 0 AND entrd_vol_qt > 0 AS usable
        FROM post_trades t)
    SELECT cusip_id, trd_exctn_dt, count(*) FILTER (in_first AND NOT in_final) AS withdrawn,
           count(*) FILTER (in_final AND late) AS added,
           sum(rptd_pr * entrd_vol_qt) FILTER (in_first AND usable)
               / sum(entrd_vol_qt) FILTER (in_first AND usable) AS first_price,
           sum(rptd_pr * entrd_vol_qt) FILTER (in_final AND usable)
               / sum(entrd_vol_qt) FILTER (in_final AND usable) AS final_price
    FROM views GROUP BY cusip_id, trd_exctn_dt HAVING withdrawn > 0 OR added > 0
"""
