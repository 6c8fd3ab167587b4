"""DuckDB SQL queries for the final contents of the streaming jobs' output tables."""

from __future__ import annotations

from bondsieve.queries import academic_sql, enhanced_sql
from bondsieve.queries.common_sql import REPORT_TIMESTAMP, null_safe_equals
from bondsieve.queries.prices_sql import (
    bond_day_prices,
    filter_regular_trades,
    with_spike_flag,
)

PROVISIONAL_DAILY_PRICES = bond_day_prices(
    f"""FROM ({filter_regular_trades(enhanced_sql.POST_CLEAN)})
        WHERE rptd_pr > 0 AND entrd_vol_qt > 0 AND (cntra_mp_id, rpt_side_cd) <> ('D', 'B')"""
)

UNCONFIRMED_REPORTS = f"""
    WITH {academic_sql.CTES},
    due AS (
        SELECT rec_ct_nb, cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, rpt_side_cd, rptg_party_id,
               cntra_party_id, {REPORT_TIMESTAMP} AS trd_rpt_ts
        FROM post
        WHERE trd_st_cd = 'T' AND asof_cd <> 'R' AND cusip_id <> '' AND rpt_side_cd IN ('B', 'S')
          AND lckd_in_fl NOT IN ('Y', 'G', 'Q') AND rptg_party_id <> cntra_party_id
          AND rptg_party_id NOT IN ('C', 'A', '') AND cntra_party_id NOT IN ('C', 'A', '')
          AND trd_rpt_ts IS NOT NULL)
    FROM due a ANTI JOIN due b
      ON {null_safe_equals("a", "b", "cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt")}
     AND a.rpt_side_cd <> b.rpt_side_cd
     AND a.rptg_party_id = b.cntra_party_id AND a.cntra_party_id = b.rptg_party_id
     AND abs(date_diff('second', a.trd_rpt_ts, b.trd_rpt_ts)) <= 900
"""

PRICE_SPIKES = f"""
    SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, rptd_pr, entrd_vol_qt, price_before, price_after
    FROM ({with_spike_flag("FROM saved_trades")}) WHERE spike
"""

HOURLY_COUNTS = f"""
    SELECT date_trunc('hour', filed) AS hour_start, count(*) AS messages,
           count(*) FILTER (trc_st IN ('X', 'C', 'W', 'R', 'Y') OR asof_cd = 'R') AS amendments,
           count(*) FILTER (trc_st = 'T' AND asof_cd = 'A') AS late_trades
    FROM (SELECT DISTINCT {REPORT_TIMESTAMP} AS filed, msg_seq_nb, coalesce(cusip_id, ''), trc_st,
                 coalesce(asof_cd, '') AS asof_cd
          FROM enhanced_reports)
    WHERE filed IS NOT NULL GROUP BY ALL
"""
