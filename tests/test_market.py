"""Tests for price panels, issuer name history and trade size quantiles."""

from __future__ import annotations

from datetime import date

import numpy as np

from bondsieve.analytics import market, names, panels
from bondsieve.operators.calendar import Calendar
from bondsieve.operators.daily import daily_prices
from bondsieve.schemas import BOND_NAMES
from tests.builders import table, trades, values


def make_daily_prices(spark, prices):
    rows = (
        {"trd_exctn_dt": date(2013, *day), "rptd_pr": price}
        for day, price in prices.items()
    )
    return daily_prices(trades(spark, *rows))


def test_daily_panel_forward_fills_holiday_price_to_trading_days(spark, holidays):
    daily_df = make_daily_prices(spark, {(7, 2): 1, (7, 4): 2, (7, 8): None, (7, 9): 3})
    panel_df = panels.build_daily_panel(daily_df, Calendar(holidays))
    assert values(panel_df, "day(cal_dt)", "clean_price", "stale_days", "volume") == [
        (2, 1, 0, 50_000),
        (3, 1, 1, 0),
        (5, 2, 1, 0),
        (8, 2, 2, 0),
        (9, 3, 0, 50_000),
    ]


def test_monthly_return_requires_price_in_last_five_trading_days(spark, holidays):
    daily_df = make_daily_prices(
        spark, {(4, 24): 100, (5, 28): 1, (5, 31): 110, (6, 23): 1, (7, 27): 90}
    )
    returns_df = panels.compute_monthly_returns(daily_df, Calendar(holidays))
    expected = [(4, 100, None), (5, 110, 1.1), (7, 90, None)]
    assert (
        values(returns_df, "month(month_start)", "end_price", "gross_return")
        == expected
    )


def test_name_history_allows_recurring_names_and_joins_point_in_time(spark):
    snapshots = [(2, "Old"), (3, "Old"), (4, "NEW"), (4, "New"), (5, "Old")]
    rows = [
        {"file_date": date(2013, month, 1), "issuer_nm": name}
        for month, name in snapshots
    ]
    schema = {"file_date": "date", **BOND_NAMES}
    history_df = names.build_name_history(
        table(spark, schema, rows, cusip_id="BOND00001", bond_sym_id="")
    )
    assert values(
        history_df, "month(valid_from)", "month(valid_to)", "issuer_nm", "snapshots"
    ) == [
        (2, 4, "Old", 2),
        (4, 5, "New", 1),
        (5, None, "Old", 1),
    ]
    enriched_df = names.with_names(
        make_daily_prices(spark, {(1, 31): 1, (3, 31): 2, (4, 1): 3}), history_df
    )
    assert values(enriched_df, "clean_price", "issuer_nm") == [
        (1, None),
        (2, "Old"),
        (3, "New"),
    ]


def test_size_quantiles_stay_within_rank_error(spark):
    trades_df = spark.range(150_000).selectExpr(
        "DATE '2013-07-01' AS trd_exctn_dt",
        "CASE WHEN id < 2 THEN NULL WHEN id < 9 THEN 'A' ELSE 'C' END AS cntra_mp_id",
        "IF(id % 50 = 1, NULL, 100D) AS rptd_pr",
        "IF(id % 3 = 0, 25000D, exp(10 + 2 * randn(1))) AS entrd_vol_qt",
    )
    valid_pdf = trades_df.filter("rptd_pr > 0").fillna("").toPandas()
    actual = market.estimate_size_quantiles(trades_df).collect()
    assert sorted(row.cntra_mp_id for row in actual) == ["", "A", "C"]
    for row in actual:
        group = valid_pdf[valid_pdf.cntra_mp_id == row.cntra_mp_id]
        sizes = group.entrd_vol_qt * group.rptd_pr / 100
        assert row.trades == len(sizes)
        for percentile in market.SIZE_PERCENTILES:
            estimate = row[f"size_p{percentile}"]
            assert np.mean(sizes <= estimate) >= percentile / 100 - 0.005
            assert np.mean(sizes >= estimate) >= 1 - percentile / 100 - 0.005
