"""DuckDB SQL equivalents of the dealer analytics queries."""

from __future__ import annotations

from bondsieve.queries.academic_sql import PRICED_TRADES, CTES
from bondsieve.queries.common_sql import as_date, as_seconds, null_safe_equals
from bondsieve.queries.prices_sql import filter_regular_trades

_YEAR = "(trd_exctn_dt // 10000)::INT AS trade_year"
_PARTIES = """if(rpt_side_cd = 'B', cntra_party_id, rptg_party_id) AS seller_id,
              if(rpt_side_cd = 'B', rptg_party_id, cntra_party_id) AS buyer_id"""
_DEAL_KEY = "cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, buyer_id, seller_id"
_NON_DEALER_IDS = "('C', 'A', '')"

WASH_TRADING = f"""
    WITH {CTES}
    SELECT rptg_party_id AS dealer_id, {_YEAR}, count(*) FILTER (wash) AS wash_trades,
           count(*) AS reports, count(DISTINCT cusip_id) FILTER (wash) AS wash_bonds,
           coalesce(sum(entrd_vol_qt) FILTER (wash), 0) AS wash_volume
    FROM (SELECT *, rptg_party_id = cntra_party_id AS wash FROM merged)
    GROUP BY ALL HAVING wash_trades > 0
"""

_COALESCED_KEYS = ", ".join(
    f"coalesce(b.{name}, s.{name}) AS {name}"
    for name in f"{_DEAL_KEY}, seq".split(", ")
)
PAIRED_DEALER_REPORTS = f"""
    WITH {CTES},
    sides AS (
        SELECT *, (row_number() OVER (PARTITION BY {_DEAL_KEY}, rpt_side_cd
                                      ORDER BY trd_exctn_tm, rec_ct_nb))::INT AS seq
        FROM (SELECT *, {_PARTIES} FROM dealer_rows))
    SELECT {_COALESCED_KEYS}, b.trd_exctn_tm AS buy_tm, b.rec_ct_nb AS buy_rec_nb,
           s.trd_exctn_tm AS sell_tm, s.rec_ct_nb AS sell_rec_nb,
           CASE WHEN s.seq IS NULL THEN 'buy_only' WHEN b.seq IS NULL THEN 'sell_only'
                ELSE 'both' END AS outcome
    FROM (FROM sides WHERE rpt_side_cd = 'B') b
    FULL JOIN (FROM sides WHERE rpt_side_cd = 'S') s ON {null_safe_equals("b", "s", f"{_DEAL_KEY}, seq")}
"""

INVENTORY = f"""
    WITH {CTES},
    days AS (
        SELECT rptg_party_id AS dealer_id, cusip_id, trd_exctn_dt,
               sum(if(rpt_side_cd = 'B', amount, 0))::DECIMAL(30, 2) AS bought,
               sum(if(rpt_side_cd = 'S', amount, 0))::DECIMAL(30, 2) AS sold
        FROM (SELECT *, entrd_vol_qt::VARCHAR::DECIMAL(30, 2) AS amount FROM transactions
              WHERE rptg_party_id NOT IN {_NON_DEALER_IDS} AND rpt_side_cd IN ('B', 'S')
                AND entrd_vol_qt > 0 AND entrd_vol_qt < 1e15)
        GROUP BY ALL)
    SELECT *, (sum(bought - sold) OVER (PARTITION BY dealer_id, cusip_id ORDER BY trd_exctn_dt))
              ::DECIMAL(30, 2) AS net_position
    FROM days
"""

HOLDING_LOTS = f"""
    WITH {CTES},
    usable AS (
        SELECT rptg_party_id AS dealer_id, cusip_id, rpt_side_cd, trd_exctn_tm, rptd_pr AS price,
               {as_date("trd_exctn_dt")} AS day,
               try_cast(entrd_vol_qt::VARCHAR AS DECIMAL(30, 2)) AS amount
        FROM transactions
        WHERE rptg_party_id NOT IN {_NON_DEALER_IDS} AND rpt_side_cd IN ('B', 'S')
          AND entrd_vol_qt < 1e15 AND amount > 0 AND rptd_pr > 0 AND day IS NOT NULL),
    stacked AS (
        SELECT dealer_id, cusip_id, rpt_side_cd, day, price, row_number() OVER w AS number,
               sum(amount) OVER w - amount AS low, sum(amount) OVER w AS high
        FROM usable
        WINDOW w AS (PARTITION BY dealer_id, cusip_id, rpt_side_cd
                     ORDER BY day, trd_exctn_tm, price, amount ROWS UNBOUNDED PRECEDING)),
    endless AS MATERIALIZED (
        FROM stacked UNION ALL
        SELECT dealer_id, cusip_id, side, NULL, NULL, 0, max(if(rpt_side_cd = side, high, 0)),
               max(high)
        FROM stacked, (VALUES ('B'), ('S')) AS sides(side) GROUP BY dealer_id, cusip_id, side)
    SELECT dealer_id, cusip_id, b.number AS buy_no, s.number AS sell_no,
           (least(b.high, s.high) - greatest(b.low, s.low))::DECIMAL(30, 2) AS face_amount,
           b.day AS buy_dt, b.price AS buy_price, s.day AS sell_dt, s.price AS sell_price,
           (s.day - b.day)::INT AS held_days, s.price / b.price AS price_ratio
    FROM endless b JOIN endless s USING (dealer_id, cusip_id)
    WHERE b.rpt_side_cd = 'B' AND s.rpt_side_cd = 'S' AND face_amount > 0
"""

YEARLY_NETWORK = f"""
    WITH {CTES}
    SELECT *, trades / sum(trades) OVER (PARTITION BY trade_year, seller_id) AS seller_share
    FROM (SELECT {_YEAR}, {_PARTIES}, count(*) AS trades, count(DISTINCT cusip_id) AS bonds,
                 coalesce(sum(entrd_vol_qt), 0) AS volume
          FROM deduped
          WHERE rptg_party_id NOT IN {_NON_DEALER_IDS} AND cntra_party_id NOT IN {_NON_DEALER_IDS}
          GROUP BY ALL)
"""

CONCENTRATION = f"""
    WITH {CTES}
    SELECT cusip_id, trade_year, count(*) AS dealers, sum(own) AS volume,
           sum(own * own) / sum(own) ** 2 AS hhi, list_sum(max(own, 3)) / sum(own) AS top3_share
    FROM (SELECT cusip_id, {_YEAR}, rptg_party_id, sum(entrd_vol_qt) AS own FROM transactions
          WHERE rptg_party_id NOT IN {_NON_DEALER_IDS} AND cntra_party_id = 'C' AND entrd_vol_qt > 0
          GROUP BY ALL)
    GROUP BY cusip_id, trade_year
"""

QUICK_RESALES = f"""
    WITH {CTES},
    legs AS MATERIALIZED (
        SELECT *, {as_seconds("exctn_tm")} AS clock, row_number() OVER () AS leg FROM post_clean
        WHERE rptg_party_id NOT IN {_NON_DEALER_IDS} AND rptg_party_id <> cntra_party_id
          AND rptd_pr > 0 AND entrd_vol_qt > 0)
    SELECT b.rptg_party_id AS dealer_id, cusip_id, trd_exctn_dt, b.exctn_tm AS buy_tm, entrd_vol_qt,
           b.cntra_party_id AS bought_from, s.cntra_party_id AS sold_to,
           (s.clock - b.clock)::INT AS held_seconds, s.rptd_pr / b.rptd_pr AS price_ratio
    FROM legs b JOIN legs s USING (rptg_party_id, cusip_id, trd_exctn_dt, entrd_vol_qt)
    WHERE b.rpt_side_cd = 'B' AND s.rpt_side_cd = 'S' AND s.clock - b.clock BETWEEN 0 AND 900
    QUALIFY row_number() OVER (PARTITION BY b.leg ORDER BY s.clock, s.rptd_pr, s.cntra_party_id) = 1
"""

INTERMEDIATION_CHAINS = f"""
    WITH RECURSIVE {CTES},
    transfers AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id
        FROM (SELECT DISTINCT cusip_id, entrd_vol_qt, trd_exctn_dt, trd_exctn_tm, rptd_pr,
                              {_PARTIES}
              FROM deduped WHERE rpt_side_cd IN ('B', 'S') AND rptd_pr > 0 AND entrd_vol_qt > 0
                             AND trd_exctn_tm IS NOT NULL)),
    continuations AS MATERIALIZED (
        SELECT id, lead(id) OVER w AS next_id
        FROM (SELECT *, buyer_id AS dealer, false AS sells, seller_id AS other FROM transfers
              UNION ALL SELECT *, seller_id, true, buyer_id FROM transfers)
        WHERE dealer NOT IN {_NON_DEALER_IDS}
        WINDOW w AS (PARTITION BY dealer, cusip_id, entrd_vol_qt
                     ORDER BY trd_exctn_dt, trd_exctn_tm, sells, other, rptd_pr)
        QUALIFY NOT sells AND lead(sells) OVER w),
    chains AS (
        SELECT id AS first_id, id, 1 AS moves FROM transfers
        WHERE seller_id = 'C' AND buyer_id NOT IN {_NON_DEALER_IDS}
        UNION ALL
        SELECT first_id, next_id, moves + 1 FROM chains JOIN continuations USING (id))
    SELECT a.cusip_id, a.entrd_vol_qt, a.buyer_id AS first_dealer, a.trd_exctn_dt AS start_dt,
           a.trd_exctn_tm AS start_tm, a.rptd_pr AS start_price, z.buyer_id AS last_buyer,
           z.trd_exctn_dt AS end_dt, z.trd_exctn_tm AS end_tm, z.rptd_pr AS end_price, moves
    FROM (FROM chains ANTI JOIN continuations USING (id)) c
    JOIN transfers a ON a.id = c.first_id JOIN transfers z ON z.id = c.id
"""

CUSTOMER_MARKUPS = f"""
    WITH {CTES},
    usable AS (
        SELECT *, entrd_vol_qt * rptd_pr / 100 AS notional FROM ({filter_regular_trades(PRICED_TRADES)})
        WHERE notional >= 10000 AND rptd_pr > 0 AND rptg_party_id NOT IN {_NON_DEALER_IDS}),
    bases AS (
        SELECT cusip_id, trd_exctn_dt, sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS base
        FROM usable WHERE cntra_party_id NOT IN {_NON_DEALER_IDS} GROUP BY ALL)
    SELECT rptg_party_id AS dealer_id, cusip_id, notional >= 100000 AS is_large, count(*) AS trades,
           sum(ln(rptd_pr / base) * if(rpt_side_cd = 'B', -1, 1)) AS markup
    FROM usable JOIN bases USING (cusip_id, trd_exctn_dt)
    WHERE cntra_party_id = 'C' AND rpt_side_cd IN ('B', 'S') GROUP BY ALL
"""
