"""DuckDB SQL query for the records exported in a release."""

from __future__ import annotations

from bondsieve.queries import academic_sql, enhanced_sql

RELEASED_RECORDS = f"""
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY cusip_id, trd_exctn_dt) AS row_no,
           cusip_id, trd_exctn_dt, clean_price, volume, transaction_number
    FROM (SELECT 'academic_' || sample || '.csv' AS file_name, * FROM ({academic_sql.DAILY_SAMPLES})
          UNION ALL BY NAME
          SELECT 'enhanced_clean.csv' AS file_name, * FROM ({enhanced_sql.DAILY_PRICES}))
"""
