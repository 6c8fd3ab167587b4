"""DuckDB SQL implementation of the data quality checks across feeds and reporting eras."""

from __future__ import annotations

from bondsieve.queries import academic_sql, enhanced_sql
from bondsieve.queries.common_sql import (
    REPORT_TIMESTAMP,
    as_date,
    as_seconds,
    as_timestamp,
)

REVERSAL_MATCH_RATES = f"""
    SELECT *, matched / nullif(reversals, 0) AS match_rate
    FROM (SELECT 'academic' AS feed,
                 (SELECT count(*) FROM ({academic_sql.REVERSAL_POOL})) AS reversals,
                 (SELECT count(*) FROM ({academic_sql.REVERSAL_MATCHES})) AS matched
          UNION ALL
          SELECT 'enhanced', * FROM ({enhanced_sql.REVERSAL_COUNTS}))
"""

FIELD_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, (trd_rpt_dt // 100)::INT AS report_month, count(*) AS reports,
           count(*) FILTER (coalesce(cusip_id, '') = '') AS no_bond,
           count(*) FILTER (cusip_id <> '' AND cusip_id NOT SIMILAR TO '[0-9A-Z]{{9}}') AS odd_bond,
           count(*) - count({date_expr}) AS bad_date,
           count(*) - count({as_seconds(time_column)} + {as_seconds("trd_rpt_tm")}) AS bad_time,
           count(*) FILTER (coalesce(rptd_pr, 0) <= 0) AS bad_price,
           count(*) FILTER (coalesce(entrd_vol_qt, 0) <= 0) AS bad_volume,
           count(*) FILTER (coalesce(rpt_side_cd, '') NOT IN ('B', 'S')) AS bad_side,
           count(*) - count(DISTINCT t) AS repeats
    FROM {table} t GROUP BY report_month
    """
    for table, date_expr, time_column in [
        ("academic_pre_reports", as_date("trd_exctn_dt"), "exctn_tm"),
        ("academic_post_reports", as_date("trd_exctn_dt"), "exctn_tm"),
        ("enhanced_reports", "trd_exctn_dt", "trd_exctn_tm"),
    ]
)

DELAY_PROFILE = f"""
    WITH filed AS (
        SELECT rptg_mkt_mp_id AS firm, * FROM academic_pre_reports WHERE trc_st = 'T'
        UNION ALL BY NAME
        SELECT rptg_party_id AS firm, * FROM academic_post_reports WHERE trd_st_cd = 'T'),
    delays AS (
        SELECT *, date_diff('second', {as_timestamp("trd_exctn_dt", "exctn_tm")},
                            {REPORT_TIMESTAMP}) AS delay
        FROM filed WHERE asof_cd IS DISTINCT FROM 'R')
    SELECT coalesce(firm, '') AS dealer_id, (trd_rpt_dt // 100)::INT AS report_month,
           count(*) AS reports, count(delay) AS timed,
           count(*) FILTER (delay > 900) AS late_reports,
           median(delay)::DOUBLE AS median_delay, max(delay) AS max_delay
    FROM delays GROUP BY ALL
"""

_LOT_KEY = "cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt"
FEED_RECONCILIATION = f"""
    WITH named AS MATERIALIZED (WITH {academic_sql.CTES} SELECT {_LOT_KEY} FROM dated),
    anonymous AS MATERIALIZED (SELECT {_LOT_KEY} FROM ({enhanced_sql.TRANSACTIONS})),
    tagged AS (
        SELECT 'academic' AS tag, * FROM named
        UNION ALL SELECT 'enhanced', * FROM anonymous
        UNION ALL SELECT 'both', * FROM (FROM named INTERSECT ALL FROM anonymous))
    SELECT cusip_id, trd_exctn_dt, count(*) FILTER (tag = 'academic') AS academic_trades,
           count(*) FILTER (tag = 'enhanced') AS enhanced_trades,
           count(*) FILTER (tag = 'both') AS matched_trades,
           coalesce(sum(entrd_vol_qt) FILTER (tag = 'academic'), 0) AS academic_volume,
           coalesce(sum(entrd_vol_qt) FILTER (tag = 'enhanced'), 0) AS enhanced_volume,
           CASE WHEN enhanced_trades = 0 THEN 'academic_only'
                WHEN academic_trades = 0 THEN 'enhanced_only'
                WHEN matched_trades = greatest(academic_trades, enhanced_trades) THEN 'same'
                ELSE 'differs' END AS verdict
    FROM tagged GROUP BY cusip_id, trd_exctn_dt
"""
