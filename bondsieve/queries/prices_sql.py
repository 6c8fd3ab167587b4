"""DuckDB SQL implementation of the pricing stage. The functions accept and return SQL strings."""

from __future__ import annotations

from bondsieve.queries.common_sql import TRADING_DAYS, as_date

_TRADE_WINDOW = "PARTITION BY cusip_id ORDER BY trd_exctn_dt, trd_exctn_tm, rptd_pr"


def with_spike_flag(trades_sql: str, cutoff: float = 0.1) -> str:
    return f"""
        SELECT *, coalesce(
            price_before <> 0 AND rptd_pr <> 0
            AND abs(rptd_pr / price_before - 1) > {cutoff}::DOUBLE
            AND abs((1 + (rptd_pr / price_before - 1)) * (1 + (price_after / rptd_pr - 1)) - 1)
                < {cutoff}::DOUBLE, false) AS spike
        FROM (SELECT *, lag(rptd_pr) OVER w AS price_before, lead(rptd_pr) OVER w AS price_after
              FROM ({trades_sql}) WINDOW w AS ({_TRADE_WINDOW}))
    """


def drop_spikes(trades_sql: str, cutoff: float = 0.1) -> str:
    return f"""
        SELECT * EXCLUDE (price_before, price_after, spike)
        FROM ({with_spike_flag(trades_sql, cutoff)}) WHERE NOT spike
    """


def window_bounds(trades_sql: str) -> str:
    return f"""
        WITH open_days AS MATERIALIZED ({TRADING_DAYS}),
        bond_days AS MATERIALIZED (SELECT DISTINCT cusip_id, trd_exctn_dt FROM ({trades_sql})),
        bounds AS (
            SELECT trd_exctn_dt,
                   (max(day, 4) FILTER (day < trd_exctn_dt))[4] AS window_start,
                   (min(day, 4) FILTER (day > trd_exctn_dt))[4] AS window_end
            FROM (SELECT DISTINCT trd_exctn_dt FROM bond_days)
            JOIN open_days ON day BETWEEN trd_exctn_dt - 200 AND trd_exctn_dt + 200
            GROUP BY trd_exctn_dt)
        SELECT cusip_id, trd_exctn_dt, window_start, window_end
        FROM bond_days JOIN bounds USING (trd_exctn_dt)
    """


def compute_medians(trades_sql: str) -> str:
    return f"""
        SELECT b.cusip_id, b.trd_exctn_dt,
               median(t.rptd_pr) FILTER (t.trd_exctn_dt = b.trd_exctn_dt) AS median_price,
               median(t.rptd_pr) AS median_9, count(t.rptd_pr) AS window_trades
        FROM ({window_bounds(trades_sql)}) b JOIN ({trades_sql}) t
          ON t.cusip_id = b.cusip_id AND t.trd_exctn_dt BETWEEN window_start AND window_end
        GROUP BY b.cusip_id, b.trd_exctn_dt
    """


def drop_median_outliers(trades_sql: str, cutoff: float = 0.1) -> str:
    return f"""
        WITH tested AS MATERIALIZED ({trades_sql})
        SELECT tested.*, median_price, median_9
        FROM tested JOIN ({compute_medians("FROM tested")}) USING (cusip_id, trd_exctn_dt)
        WHERE median_9 <> 0 AND median_price <> 0
          AND abs(rptd_pr / median_9 - 1) <= {cutoff}::DOUBLE
          AND abs(rptd_pr / median_price - 1) <= {cutoff}::DOUBLE
    """


def filter_prices(trades_sql: str, cutoff: float = 0.1) -> str:
    return drop_median_outliers(drop_spikes(trades_sql, cutoff), cutoff)


def filter_regular_trades(trades_sql: str) -> str:
    return f"""
        FROM ({trades_sql}) WHERE wis_fl IS DISTINCT FROM 'Y' AND spcl_trd_fl IS DISTINCT FROM 'Y'
                          AND trdg_mkt_cd IS DISTINCT FROM 'P1'
    """


def bond_day_prices(trades_sql: str) -> str:
    return f"""
        SELECT cusip_id, trd_exctn_dt,
               CASE WHEN bool_and(entrd_vol_qt IS NOT NULL AND rptd_pr IS NOT NULL)
                    THEN sum(rptd_pr * entrd_vol_qt) / nullif(sum(entrd_vol_qt), 0)
               END AS clean_price,
               CASE WHEN bool_and(entrd_vol_qt IS NOT NULL) THEN sum(entrd_vol_qt) END AS volume,
               count(*) AS transaction_number
        FROM ({trades_sql}) GROUP BY cusip_id, trd_exctn_dt
    """


def build_daily_samples(trades_sql: str) -> str:
    sample_queries = {
        "complete": "FROM sampled",
        "clean": "FROM clean",
        "clean_100k": "FROM large",
        "clean_customers": "FROM clean WHERE cntra_mp_id = 'C'",
        "clean_sell": "FROM clean WHERE rpt_side_cd = 'S'",
        "clean_buy": "FROM clean WHERE rpt_side_cd = 'B'",
        "clean_sell_customer": "FROM large WHERE cntra_mp_id = 'C' AND rpt_side_cd = 'B'",
        "clean_buy_customer": "FROM large WHERE cntra_mp_id = 'C' AND rpt_side_cd = 'S'",
    }
    samples_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS "sample", * FROM ({bond_day_prices(query)})"""
        for name, query in sample_queries.items()
    )
    return f"""
        WITH sampled AS MATERIALIZED ({trades_sql}),
        clean AS (FROM ({filter_regular_trades("FROM sampled")}) WHERE entrd_vol_qt * rptd_pr / 100 >= 10000),
        large AS (FROM clean WHERE entrd_vol_qt * rptd_pr / 100 >= 100000)
        {samples_sql}
    """


TRADING_CALENDAR = f"""
    SELECT cal_dt, is_trading, (sum(is_trading::INT) OVER (ORDER BY cal_dt))::INT AS idx
    FROM (SELECT day::DATE AS cal_dt, cal_dt IN ({TRADING_DAYS}) AS is_trading
          FROM generate_series(DATE '1970-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day))
"""

WINDOW_BOUNDS = window_bounds("FROM saved_trades")

PRICE_CHANGES = f"""
    WITH changes AS (
        SELECT cusip_id, row_number() OVER w AS trade_no, trd_exctn_dt, trd_exctn_tm, rptd_pr,
               rptd_pr / nullif(lag(rptd_pr) OVER w, 0) - 1 AS price_change
        FROM saved_trades WINDOW w AS ({_TRADE_WINDOW}))
    SELECT *, lag(price_change) OVER w AS price_change_lag,
           lead(price_change) OVER w AS price_change_lead
    FROM changes WINDOW w AS (PARTITION BY cusip_id ORDER BY trade_no)
"""

TRADES_WITHOUT_SPIKES = drop_spikes("FROM saved_trades")

_TICK_COLUMNS = "cusip_id, trd_exctn_dt, trd_exctn_tm, rptd_pr, entrd_vol_qt"
_NEXT_PASS_TRADES = f"""
    SELECT {_TICK_COLUMNS}, pass + 1 AS pass FROM passes
    QUALIFY bool_or(spike) OVER (PARTITION BY cusip_id) AND NOT spike
"""
ITERATIVE_SPIKE_FILTER = f"""
    WITH RECURSIVE passes AS (
        ({with_spike_flag(f"SELECT {_TICK_COLUMNS}, 1 AS pass FROM saved_trades")})
        UNION ALL
        ({with_spike_flag(_NEXT_PASS_TRADES)}))
    SELECT {_TICK_COLUMNS}, pass AS dropped_in FROM passes WHERE spike
"""

BOND_DAY_MEDIANS = compute_medians("FROM saved_trades")

MEDIAN_FILTERED_TRADES = drop_median_outliers("FROM saved_trades")

CUTOFF_SWEEP = " UNION ALL ".join(
    f"""(
        WITH calm AS MATERIALIZED ({drop_spikes("FROM saved_trades", cutoff_pct / 100)})
        SELECT {cutoff_pct} AS cutoff_pct,
               (SELECT count(*) FROM saved_trades) - (SELECT count(*) FROM calm)
                   AS reversal_dropped,
               (SELECT count(*) FROM calm) - count(*) AS median_dropped,
               count(*) AS kept, count(DISTINCT (cusip_id, trd_exctn_dt)) AS bond_days
        FROM ({drop_median_outliers("FROM calm", cutoff_pct / 100)}))"""
    for cutoff_pct in (2, 5, 10, 20)
)

STANDARD_SETTLEMENT_TRADES = f"""
    WITH open_days AS MATERIALIZED ({TRADING_DAYS}),
    dated AS (SELECT *, {as_date("stlmnt_dt")} AS settled FROM saved_trades),
    lagged AS (
        SELECT * EXCLUDE (settled),
               (CASE WHEN settled IS NULL THEN days_to_sttl_ct
                     ELSE (SELECT count(*) FROM open_days
                           WHERE day > trd_exctn_dt AND day <= settled) - 1
                END)::INT AS settlement_lag
        FROM dated)
    FROM lagged WHERE settlement_lag IN (0, 1, 2)
"""

TRADES_WITHOUT_UNPAID_AGENCY = """
    SELECT *, coalesce(CASE rpt_side_cd WHEN 'B' THEN buy_cpcty_cd ELSE sell_cpcty_cd END, '')
              AS agency
    FROM saved_trades WHERE (agency = 'A' AND cntra_mp_id = 'C' AND cmsn_trd = 'N') IS NOT TRUE
"""

UNFILTERED_DAILY_PRICES = bond_day_prices("FROM saved_trades")

UNFILTERED_DAILY_SAMPLES = build_daily_samples("FROM saved_trades")

PRICED_TRADES = filter_regular_trades(filter_prices("FROM saved_trades"))

FILTERED_DAILY_PRICES = bond_day_prices(PRICED_TRADES)

PRICE_FILTER_REJECTS = f"""
    SELECT *, 'reversal' AS dropped_by FROM (FROM saved_trades EXCEPT ALL ({TRADES_WITHOUT_SPIKES}))
    UNION ALL
    SELECT *, 'median' FROM (
        ({TRADES_WITHOUT_SPIKES}) EXCEPT ALL
        SELECT * EXCLUDE (median_price, median_9) FROM ({filter_prices("FROM saved_trades")}))
"""

_STRICT_TRADES = f"""
    SELECT * EXCLUDE (agency) FROM ({TRADES_WITHOUT_UNPAID_AGENCY})
    INTERSECT ALL SELECT * EXCLUDE (settlement_lag) FROM ({STANDARD_SETTLEMENT_TRADES})
"""
STRICT_DAILY_PRICES = bond_day_prices(
    filter_regular_trades(filter_prices(_STRICT_TRADES))
)
