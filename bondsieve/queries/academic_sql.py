"""DuckDB SQL equivalents of the academic feed cleaning queries."""

from __future__ import annotations

from bondsieve.queries.common_sql import (
    REPORT_TIMESTAMP,
    as_date,
    fill_null_strings,
    null_safe_equals,
)
from bondsieve.queries.prices_sql import (
    build_daily_samples,
    drop_median_outliers,
    drop_spikes,
)
from bondsieve.schemas import ACADEMIC_POST, ACADEMIC_PRE, ACADEMIC_TRADE_COLUMNS

_CONTROL_KEY = "cusip_id, trd_exctn_dt, systm_cntrl_nb"
_LOT_KEY = "cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt"
_TERMS = f"{_LOT_KEY}, rpt_side_cd, cntra_mp_id"
_MATCH_COLUMNS = """rec_ct_nb, cusip_id, trd_exctn_dt, exctn_tm, trd_rpt_dt, trd_rpt_tm, entrd_vol_qt,
             rptd_pr, rpt_side_cd"""
_SEQ = f"""(row_number() OVER (
    PARTITION BY {_TERMS}, rptg_mkt_mp_id
    ORDER BY {REPORT_TIMESTAMP}, exctn_tm, rec_ct_nb, trd_rpt_dt, trd_rpt_tm))::INT"""

CTES = f"""
post AS (
    SELECT * REPLACE (coalesce(nullif(rptg_party_gvp_id, ''), rptg_party_id) AS rptg_party_id,
                      coalesce(nullif(cntra_party_gvp_id, ''), cntra_party_id) AS cntra_party_id)
    FROM (SELECT {fill_null_strings(ACADEMIC_POST)} FROM academic_post_reports)),
post_flagged AS (
    SELECT *, bool_or(trd_st_cd IN ('X', 'C')) OVER w AS cancelled,
           coalesce(trd_exctn_dt >= 20120206, false)
               AND bool_or(trd_st_cd = 'Y' OR asof_cd = 'R') OVER w AS reversed
    FROM post WINDOW w AS (PARTITION BY {_CONTROL_KEY})),
post_clean AS (
    SELECT * EXCLUDE (cancelled, reversed) FROM post_flagged
    WHERE cusip_id <> '' AND trd_st_cd IN ('T', 'R') AND asof_cd <> 'R'
      AND NOT cancelled AND NOT reversed),
post_reversals AS (FROM post_flagged WHERE (trd_st_cd = 'Y' OR asof_cd = 'R') AND NOT cancelled),
pre AS (
    SELECT * EXCLUDE (sale_cndtn2_cd)
           REPLACE (coalesce(nullif(rptg_side_gvp_mp_id, ''), rptg_mkt_mp_id) AS rptg_mkt_mp_id,
                    coalesce(nullif(cntra_gvp_id, ''), cntra_mp_id) AS cntra_mp_id)
    FROM (SELECT {fill_null_strings(ACADEMIC_PRE)}
          FROM (SELECT * REPLACE (coalesce(sale_cndtn_cd, sale_cndtn2_cd) AS sale_cndtn_cd)
                FROM academic_pre_reports))),
pre_trades AS (FROM pre WHERE cusip_id <> '' AND trc_st NOT IN ('C', 'N') AND asof_cd <> 'R'),
reversal_pool AS (
    SELECT *, {REPORT_TIMESTAMP} AS trd_rpt_ts, {_SEQ} AS seq
    FROM (SELECT {_MATCH_COLUMNS}, cntra_mp_id, rptg_mkt_mp_id FROM pre
          WHERE asof_cd = 'R' AND trc_st NOT IN ('C', 'N')
          UNION
          SELECT {_MATCH_COLUMNS}, cntra_party_id, rptg_party_id FROM post_reversals
          WHERE cusip_id <> '' AND trd_exctn_dt < 20120206)),
numbered_trades AS (SELECT *, {REPORT_TIMESTAMP} AS trd_rpt_ts, {_SEQ} AS seq FROM pre_trades),
reversal_matches AS (
    SELECT rec_ct_nb, trd_exctn_dt, cusip_id, rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id,
           trd_rpt_dt, trd_rpt_ts
    FROM numbered_trades t
    SEMI JOIN reversal_pool r
      ON {null_safe_equals("t", "r", _TERMS)} AND r.seq = t.seq AND r.trd_rpt_ts >= t.trd_rpt_ts
    QUALIFY row_number() OVER (
        PARTITION BY rec_ct_nb, trd_exctn_dt, cusip_id
        ORDER BY trd_rpt_ts, rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id) = 1),
pre_clean AS (
    FROM pre_trades t
    ANTI JOIN reversal_matches m ON {null_safe_equals("t", "m", f"{_TERMS}, rec_ct_nb, trd_rpt_dt")}),
merged({", ".join(ACADEMIC_TRADE_COLUMNS)}) AS (
    SELECT rec_ct_nb, cusip_id, issue_sym_id, prdct_sbtp_cd, trd_exctn_dt, exctn_tm, trd_rpt_dt,
           trd_rpt_tm, entrd_vol_qt, rptd_pr, rpt_side_cd, rptg_party_id, rptg_party_gvp_id,
           cntra_party_id, cntra_party_gvp_id, trd_st_cd, asof_cd, wis_dstrd_cd, spcl_pr_fl,
           trdg_mkt_cd, lckd_in_fl, trd_mdfr_late_cd, no_rmnrn_cd, yld_drctn_cd, calcd_yld_pt,
           buyer_cmsn_amt, buyer_cpcty_cd, sllr_cmsn_amt, sllr_cpcty_cd, pblsh_fl
    FROM post_clean
    UNION ALL
    SELECT * EXCLUDE (prev_rec_ct_nb) FROM pre_clean),
no_wash AS (FROM merged WHERE rptg_party_id <> cntra_party_id),
transactions AS (
    FROM no_wash
    UNION ALL
    SELECT * REPLACE (cntra_party_id AS rptg_party_id, rptg_party_id AS cntra_party_id,
                      CASE rpt_side_cd WHEN 'B' THEN 'S' ELSE 'B' END AS rpt_side_cd)
    FROM no_wash WHERE lckd_in_fl IN ('Y', 'G', 'Q')),
dealer_rows AS (FROM transactions WHERE cntra_party_id NOT IN ('C', 'A')),
deduped AS (
    FROM transactions WHERE cntra_party_id IN ('C', 'A')
    UNION ALL
    FROM dealer_rows WHERE rpt_side_cd = 'B'
    UNION ALL
    FROM dealer_rows s WHERE rpt_side_cd = 'S'
    QUALIFY row_number() OVER (PARTITION BY {_LOT_KEY}, rptg_party_id, cntra_party_id
                               ORDER BY trd_exctn_tm, {", ".join(ACADEMIC_TRADE_COLUMNS)})
        > (SELECT count(*) FROM dealer_rows b
           WHERE b.rpt_side_cd = 'B' AND {null_safe_equals("b", "s", _LOT_KEY)}
             AND b.rptg_party_id = s.cntra_party_id AND b.cntra_party_id = s.rptg_party_id)),
dated AS (
    SELECT * REPLACE ({as_date("trd_exctn_dt")} AS trd_exctn_dt) FROM deduped
    WHERE {as_date("deduped.trd_exctn_dt")} IS NOT NULL),
calm AS ({drop_spikes("FROM dated")}),
filtered AS ({drop_median_outliers("FROM calm")})
"""

POST_CLEAN = f"WITH {CTES} FROM post_clean"

POST_CLEAN_WITH_POINTERS = f"""
    WITH {CTES}
    FROM post_clean t ANTI JOIN post_reversals r
      ON r.trd_exctn_dt >= 20120206 AND r.cusip_id = t.cusip_id AND r.trd_exctn_dt = t.trd_exctn_dt
     AND r.prev_trd_cntrl_dt = t.systm_cntrl_dt AND r.prev_trd_cntrl_nb = t.systm_cntrl_nb
"""

LATE_REVERSALS = f"""
    WITH {CTES}
    SELECT * EXCLUDE (cancelled, reversed) FROM post_reversals
    WHERE cusip_id <> '' AND trd_exctn_dt < 20120206
"""

REVERSAL_POOL = f"WITH {CTES} FROM reversal_pool"
REVERSAL_MATCHES = f"WITH {CTES} FROM reversal_matches"
PRE_CLEAN = f"WITH {CTES} FROM pre_clean"
MERGED_ERAS = f"WITH {CTES} FROM merged"
TRANSACTIONS = f"WITH {CTES} FROM transactions"
DEDUPED_TRADES = f"WITH {CTES} FROM deduped"

PRICED_TRADES = """
    SELECT *, wis_cd AS wis_fl, spcl_pr_fl AS spcl_trd_fl, cntra_party_id AS cntra_mp_id
    FROM filtered
"""
DAILY_SAMPLES = f"WITH {CTES} FROM ({build_daily_samples(PRICED_TRADES)})"

_STAGE_TABLES = {
    "post_raw": "academic_post_reports",
    "post_clean": "post_clean",
    "pre_raw": "academic_pre_reports",
    "pre_trades": "pre_trades",
    "reversals": "reversal_pool",
    "reversed": "reversal_matches",
    "pre_clean": "pre_clean",
    "merged": "merged",
    "no_wash": "no_wash",
    "transactions": "transactions",
    "deduped": "deduped",
    "after_price_reversal": "calm",
    "after_median": "filtered",
}
STAGE_COUNTS = f"WITH {CTES} " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM {table}"
    for stage, table in _STAGE_TABLES.items()
)

REPORT_OUTCOMES = f"""
    WITH {CTES}
    SELECT trd_rpt_dt, rec_ct_nb, {_CONTROL_KEY}, trd_st_cd,
           CASE WHEN cusip_id = '' THEN 'no_bond'
                WHEN trd_st_cd IN ('X', 'C') THEN 'cancel_notice'
                WHEN trd_st_cd = 'Y' OR asof_cd = 'R'
                    THEN if(trd_exctn_dt < 20120206, 'late_reversal_notice', 'reversal_notice')
                WHEN trd_st_cd NOT IN ('T', 'R') THEN 'unknown_status'
                WHEN cancelled THEN 'cancelled'
                WHEN reversed THEN 'reversed'
                WHEN rptg_party_id = cntra_party_id THEN 'wash'
                ELSE 'kept' END AS fate
    FROM post_flagged
"""

UNMATCHED_REVERSALS = f"""
    WITH {CTES}
    SELECT r.rec_ct_nb, r.cusip_id, r.trd_exctn_dt, r.trd_rpt_dt, r.entrd_vol_qt, r.rptd_pr,
           r.rpt_side_cd, r.cntra_mp_id, r.rptg_mkt_mp_id, r.seq, count(t.seq) AS equal_trades,
           CASE WHEN count(t.seq) = 0 THEN 'no_equal_trade'
                WHEN NOT bool_or(t.seq = r.seq) THEN 'surplus'
                ELSE 'timing' END AS reason
    FROM reversal_pool r LEFT JOIN numbered_trades t ON {null_safe_equals("t", "r", _TERMS)}
    GROUP BY ALL
    HAVING bool_or(t.seq = r.seq AND r.trd_rpt_ts >= t.trd_rpt_ts) IS NOT TRUE
"""
