"""DuckDB SQL implementation of the price, liquidity and market activity analytics."""

from __future__ import annotations

from bondsieve.queries.common_sql import TRADING_DAYS
from bondsieve.queries.prices_sql import (
    FILTERED_DAILY_PRICES,
    PRICED_TRADES,
    filter_regular_trades,
)

_MONTH_START_EXPR = "date_trunc('month', trd_exctn_dt)::DATE AS month_start"

CUSTOMER_BID_ASK = f"""
    WITH sides AS (
        SELECT cusip_id, trd_exctn_dt, rpt_side_cd,
               sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS price, count(*) AS trades
        FROM ({PRICED_TRADES})
        WHERE cntra_mp_id = 'C' AND entrd_vol_qt > 0 AND entrd_vol_qt * rptd_pr / 100 >= 100000
        GROUP BY ALL)
    SELECT cusip_id, trd_exctn_dt, b.price AS bid_price, s.price AS ask_price,
           (b.price + s.price) / 2 AS mid_price, s.price / b.price AS ask_to_bid,
           b.trades AS bid_trades, s.trades AS ask_trades
    FROM sides b JOIN sides s USING (cusip_id, trd_exctn_dt)
    WHERE b.rpt_side_cd = 'B' AND s.rpt_side_cd = 'S'
"""

DAILY_PANEL = f"""
    WITH priced AS (FROM ({FILTERED_DAILY_PRICES}) WHERE clean_price IS NOT NULL),
    grid AS (
        SELECT cusip_id, day AS cal_dt
        FROM (SELECT cusip_id, min(trd_exctn_dt) AS since, max(trd_exctn_dt) AS till
              FROM priced GROUP BY cusip_id)
        JOIN ({TRADING_DAYS}) ON day BETWEEN since AND till)
    SELECT g.cusip_id, cal_dt, trd_exctn_dt AS price_dt, clean_price,
           (count(*) FILTER (cal_dt > trd_exctn_dt)
               OVER (PARTITION BY g.cusip_id, trd_exctn_dt ORDER BY cal_dt))::INT AS stale_days,
           if(cal_dt = trd_exctn_dt, volume, 0) AS volume
    FROM grid g ASOF JOIN priced p ON p.cusip_id = g.cusip_id AND cal_dt >= trd_exctn_dt
"""

MONTHLY_RETURNS = f"""
    WITH closings AS (
        SELECT date_trunc('month', day)::DATE AS month_start, max(day, 5)[5] AS closing_from
        FROM ({TRADING_DAYS}) GROUP BY ALL),
    months AS (
        SELECT cusip_id, month_start, max(trd_exctn_dt) AS price_dt,
               arg_max(clean_price, trd_exctn_dt) AS end_price
        FROM (SELECT *, {_MONTH_START_EXPR} FROM ({FILTERED_DAILY_PRICES}))
        LEFT JOIN closings USING (month_start)
        WHERE clean_price > 0 AND trd_exctn_dt >= coalesce(closing_from, month_start)
        GROUP BY ALL)
    SELECT m.*, m.end_price / p.end_price AS gross_return
    FROM months m LEFT JOIN months p
      ON p.cusip_id = m.cusip_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

MONTHLY_LIQUIDITY = f"""
    WITH open_days AS MATERIALIZED ({TRADING_DAYS}),
    impacts AS (
        SELECT *, abs(rptd_pr / lag(rptd_pr) OVER (PARTITION BY cusip_id, trd_exctn_dt
                                                   ORDER BY trd_exctn_tm, rptd_pr, entrd_vol_qt)
                      - 1) / (entrd_vol_qt / 1000000) AS impact
        FROM ({PRICED_TRADES}) WHERE rptd_pr > 0 AND entrd_vol_qt > 0),
    months AS (
        SELECT cusip_id, {_MONTH_START_EXPR}, count(*) AS trades, sum(entrd_vol_qt) AS volume,
               list(DISTINCT trd_exctn_dt) AS active, avg(impact) AS price_impact
        FROM impacts GROUP BY ALL)
    SELECT cusip_id, month_start, trades, volume,
           (count(day) FILTER (NOT list_contains(active, day)))::INT AS idle_days, price_impact
    FROM months LEFT JOIN open_days ON date_trunc('month', day) = month_start
    GROUP BY ALL
"""

PORTFOLIO_RETURNS = f"""
    WITH returns AS MATERIALIZED ({MONTHLY_RETURNS}),
    held AS (
        SELECT cusip_id, (month_start + INTERVAL 1 MONTH)::DATE AS held_in, volume,
               5 * (row_number() OVER (PARTITION BY month_start
                                       ORDER BY round(price_impact, 9), cusip_id) - 1)
                 // count(*) OVER (PARTITION BY month_start) + 1 AS place
        FROM returns JOIN ({MONTHLY_LIQUIDITY}) USING (cusip_id, month_start)
        WHERE price_impact IS NOT NULL)
    SELECT held_in AS month_start, place::INT AS portfolio, count(*) AS bonds,
           count(gross_return) AS priced_bonds, avg(gross_return) AS equal_return,
           sum(gross_return * volume) / sum(volume) FILTER (gross_return IS NOT NULL)
               AS weighted_return
    FROM held h LEFT JOIN returns r ON r.cusip_id = h.cusip_id AND r.month_start = held_in
    GROUP BY ALL
"""

TRADE_COSTS = f"""
    WITH directed AS (
        SELECT *, CASE WHEN cntra_mp_id = 'C' AND rpt_side_cd = 'S' THEN 1
                       WHEN cntra_mp_id = 'C' AND rpt_side_cd = 'B' THEN -1 ELSE 0 END AS direction
        FROM ({PRICED_TRADES}) WHERE rptd_pr > 0),
    changes AS (
        SELECT cusip_id, direction - lag(direction) OVER w AS x,
               ln(rptd_pr / lag(rptd_pr) OVER w) AS y
        FROM directed
        WINDOW w AS (PARTITION BY cusip_id, trd_exctn_dt ORDER BY trd_exctn_tm, rptd_pr, direction))
    SELECT cusip_id, count(*) FILTER (x <> 0) AS pairs, exp(sum(x * y) / sum(x * x)) AS cost_factor
    FROM changes GROUP BY cusip_id HAVING pairs >= 10
"""

MOST_TRADED_BONDS = f"""
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY trades DESC, cusip_id))::INT
               AS place,
           cusip_id, trades, volume,
           trades / sum(trades) OVER (PARTITION BY month_start) AS trade_share
    FROM (SELECT {_MONTH_START_EXPR}, cusip_id, count(*) AS trades, sum(entrd_vol_qt) AS volume
          FROM ({filter_regular_trades("FROM saved_trades")}) WHERE entrd_vol_qt > 0 GROUP BY ALL)
    QUALIFY place <= 10
"""

ACTIVITY_TOTALS = """
    WITH labelled AS (
        SELECT *, entrd_vol_qt * rptd_pr / 100 AS notional, year(trd_exctn_dt)::VARCHAR AS y,
               CASE cntra_mp_id WHEN 'C' THEN 'customer' WHEN 'D' THEN 'dealer'
                                WHEN 'A' THEN 'affiliate' ELSE 'other' END AS c,
               CASE WHEN notional >= 100000 THEN 'large' WHEN notional >= 10000 THEN 'medium'
                    WHEN notional < 10000 THEN 'small' ELSE 'unknown' END AS s
        FROM saved_trades)
    SELECT coalesce(y, 'all') AS trade_year, coalesce(c, 'all') AS counterparty,
           coalesce(s, 'all') AS size_class, count(*) AS trades, count(DISTINCT cusip_id) AS bonds,
           coalesce(sum(entrd_vol_qt), 0) AS volume
    FROM labelled GROUP BY CUBE (y, c, s) HAVING trades > 0
"""
