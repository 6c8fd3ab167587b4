"""Tests for the trading calendar, medians, price filters and bond-day aggregates."""

from __future__ import annotations

import random
import re
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from bondsieve.operators import calendar, daily, medians, prices
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.schemas import ENHANCED, HOLIDAYS
from tests.builders import table, trades, values
from tests.support import assert_same_rows, run_and_list_shuffles, settings

CLOSED = ["2013-07-04"]


def expected_window_bounds(day, holiday_dates=CLOSED):
    start = np.busday_offset(day, -4, roll="forward", holidays=holiday_dates)
    end = np.busday_offset(day, 4, roll="backward", holidays=holiday_dates)
    return start.item(), end.item()


def create_price_series(spark, **bonds):
    """Create trades from each bond's prices, 20 days apart so lag and lead cross month ends."""
    return trades(
        spark,
        *(
            {
                "cusip_id": bond,
                "trd_exctn_dt": date(2013, 1, 1) + timedelta(20 * i),
                "rptd_pr": p,
            }
            for bond, series in bonds.items()
            for i, p in enumerate(series)
        ),
    )


def generate_random_trades(count):
    """Generate trades on trading and non-trading days, a third on one day, some with bad prices."""
    rng = random.Random(5)
    rows = [
        {
            "cusip_id": rng.choice(["busy"] * 9 + ["quiet"]),
            "trd_exctn_dt": date(2013, 6, 1) + timedelta(day),
            "rptd_pr": rng.choice(
                [None, 0.0, -1.0, *[rng.lognormvariate(4.6, 0.3)] * 30]
            ),
        }
        for day in [rng.choice([32, *rng.sample(range(70), 2)]) for _ in range(count)]
    ]
    return [
        *rows,
        {"cusip_id": "unpriced", "trd_exctn_dt": date(2013, 7, 1), "rptd_pr": None},
    ]


def get_prices_between(rows, bond, start, end):
    return [
        row["rptd_pr"]
        for row in rows
        if row["cusip_id"] == bond and start <= row["trd_exctn_dt"] <= end
        if row["rptd_pr"] is not None
    ]


@pytest.mark.parametrize("closure", [0, 1, 200])
def test_windows_skip_market_closures_and_support_any_year(spark, closure):
    rng = random.Random(closure)
    start = date(2013, 1, 1)
    offsets = [*range(closure), *rng.sample(range(600), closure)]
    holiday_dates = [start + timedelta(day) for day in offsets]
    days = [start + timedelta(day) for day in range(-20, 620)]
    days = [
        date(1000, 1, 15),
        date(1961, 5, 6),
        *days,
        date(2045, 1, 2),
        date(9999, 1, 1),
    ]
    holidays = table(spark, HOLIDAYS, [{"holiday_dt": day} for day in holiday_dates])
    trades_df = trades(spark, *({"trd_exctn_dt": day} for day in days))
    actual_df = calendar.build_bond_day_windows(trades_df, calendar.Calendar(holidays))
    expected = [(day, *expected_window_bounds(day, holiday_dates)) for day in days]
    assert values(actual_df, "trd_exctn_dt", "window_start", "window_end") == expected


def test_wide_date_range_does_not_generate_date_spine(spark, holidays, capsys):
    trades_df = trades(
        spark, *({"trd_exctn_dt": date(year, 6, 2)} for year in (1000, 9999))
    )
    assert values(
        medians.compute_bond_day_medians(trades_df, holidays), "window_trades"
    ) == [1, 1]
    calendar.build_bond_day_windows(trades_df, calendar.Calendar(holidays)).explain()
    assert not re.search("Generate|Range|Join|Window", capsys.readouterr().out)


def test_oversized_holiday_table_is_rejected(holidays, monkeypatch):
    monkeypatch.setattr(calendar, "MAX_HOLIDAYS", 1)
    with pytest.raises(ValueError, match="at most 1 weekdays"):
        calendar.Calendar(holidays)


def test_calendar_index_counts_trading_days(holidays):
    calendar_df = calendar.build_trading_calendar(
        holidays, date(2013, 6, 30), date(2013, 7, 8)
    )
    assert values(calendar_df, "idx") == [0, 1, 2, 3, 3, 4, 4, 4, 5]


@pytest.mark.parametrize(
    "limit", [10_000, 150, 40], ids=["plain", "one month", "crowded"]
)
def test_medians_are_exact(spark, holidays, limit):
    rows = generate_random_trades(400)
    with settings(spark, {GROUP_ROWS_SETTING: limit}):
        actual = medians.compute_bond_day_medians(
            trades(spark, *rows), holidays
        ).collect()
    assert len(actual) == len({(row["cusip_id"], row["trd_exctn_dt"]) for row in rows})
    for bond, day, day_median, window_median, window_trades in actual:
        day_prices = get_prices_between(rows, bond, day, day)
        window_prices = get_prices_between(rows, bond, *expected_window_bounds(day))
        assert day_median == (statistics.median(day_prices) if day_prices else None)
        assert window_median == (
            statistics.median(window_prices) if window_prices else None
        )
        assert window_trades == len(window_prices)


def test_skew_handling_applies_only_near_skewed_month_and_sorts_few_prices(
    spark, holidays, monkeypatch
):
    rng, sorted_row_counts = random.Random(2), []
    days = [date(2013, 1, 1) + timedelta(day) for day in [*range(365), *[195] * 5000]]
    rows = [{"trd_exctn_dt": day, "rptd_pr": rng.gauss(100, 2)} for day in days]
    original_running_totals = medians.with_running_totals

    def running_totals_spy(df, ordering, weights):
        if ordering.order == ["rptd_pr"]:
            sorted_row_counts.append(df.count())
        return original_running_totals(df, ordering, weights)

    monkeypatch.setattr(medians, "with_running_totals", running_totals_spy)
    levels_df = trades(spark, *rows).select(*medians.PRICE_LEVEL)
    with settings(spark, {GROUP_ROWS_SETTING: 1000}):
        skewed_months = medians.crowded_months(levels_df)
        result = medians.compute_medians(
            levels_df, calendar.Calendar(holidays), skewed_months
        )
    skewed_days = values(result.heavy_days.frame, "trd_exctn_dt")
    assert (skewed_days[0], skewed_days[-1]) == (date(2013, 6, 25), date(2013, 8, 6))
    assert sum(sorted_row_counts) < 500
    actual = values(result.per_day(), "trd_exctn_dt", "rptd_pr_window")
    assert len(actual) == 365
    for day, median in actual:
        start, end = expected_window_bounds(day)
        window_prices = [
            row["rptd_pr"] for row in rows if start <= row["trd_exctn_dt"] <= end
        ]
        assert median == statistics.median(window_prices)


def test_rows_near_skewed_month_are_materialized_and_not_rescanned(
    spark, holidays, tmp_path, capsys
):
    trades(spark, *generate_random_trades(400)).select(*prices.TICK).write.parquet(
        str(tmp_path / "ticks")
    )
    ticks_df = spark.read.parquet(str(tmp_path / "ticks"))
    cal = calendar.Calendar(holidays)
    with settings(spark, {GROUP_ROWS_SETTING: 150}):
        result = medians.compute_medians(
            ticks_df, cal, medians.crowded_months(ticks_df)
        )
    assert 0 < result.heavy_days.rows
    result.per_row().explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_same_rows(
        result.per_row(), medians.compute_medians(ticks_df, cal, None).per_row()
    )


def test_approximate_medians_stay_within_rank_error(spark, holidays):
    sizes = [1, 2, 3, 100, 127, 128, 129, 130, 131, 200, 255, 257, 385, 1_000, 40_000]
    rows = generate_random_trades(15_000) + [
        {
            "cusip_id": f"{size} in a day",
            "trd_exctn_dt": date(2013, 7, 1),
            "rptd_pr": price,
        }
        for size in sizes
        for price in range(size)
    ]
    actual = medians.approximate_window_medians(
        trades(spark, *rows), holidays
    ).collect()
    assert len(actual) == len({(row["cusip_id"], row["trd_exctn_dt"]) for row in rows})
    for bond, day, window_trades, median in actual:
        window_prices = np.array(
            get_prices_between(rows, bond, *expected_window_bounds(day))
        )
        assert window_trades == len(window_prices)
        assert (median is None) == (window_trades == 0)
        if window_trades:
            assert (
                min(np.mean(window_prices <= median), np.mean(window_prices >= median))
                >= 0.495
            )


def test_returns_span_month_and_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(prices, "TRADES_PER_STRETCH", 2)
    changes_df = prices.compute_price_changes(
        create_price_series(spark, bond=[1, 2, 6, 3, 0, 4, None, 5])
    )
    returns = [None, 1, 2, -0.5, -1, None, None, None]
    columns = "trade_no", "price_change", "price_change_lag", "price_change_lead"
    expected = zip(
        range(1, 9), returns, [None, *returns[:-1]], [*returns[1:], None], strict=True
    )
    assert values(changes_df, *columns) == list(expected)


def test_reversal_filter_drops_only_price_jumps_that_revert(spark):
    trades_df = create_price_series(
        spark,
        spike=[100, 150, 101],
        fall=[100, 60, 61],
        run=[100, 150, 150, 100],
        ends=[150, 100, 100, 150],
        beside_null=[100, 150, None, 100],
        zero=[100, 0, 100],
        negative=[100, -1, 100],
    )
    dropped_df = trades_df.exceptAll(prices.apply_reversal_filter(trades_df))
    assert values(dropped_df, "cusip_id", "rptd_pr") == [
        ("negative", -1),
        ("spike", 150),
    ]


def test_iterative_filter_detects_masked_spikes(spark):
    trades_df = create_price_series(
        spark, hidden=[100, 115, 300, 109, 109], calm=[100, 101]
    )
    assert values(
        prices.find_spikes_iteratively(trades_df), "dropped_in", "rptd_pr"
    ) == [(1, 300), (2, 115)]


def test_nested_spikes_are_removed_one_level_per_pass(spark):
    rng = random.Random(4)
    series = {
        f"bond_{n}": [rng.uniform(100, 135) for _ in range(60)] for n in range(50)
    }
    series["nested"] = [
        163,
        137,
        119,
        153,
        103,
        169,
        97,
        167,
        113,
        149,
        83,
        109,
        89,
        157,
    ]
    expected = []
    for bond, remaining in series.items():
        for pass_number in range(1, len(remaining)):
            spike_indices = [
                i
                for i in range(1, len(remaining) - 1)
                if abs(remaining[i] / remaining[i - 1] - 1)
                > 0.1
                > abs(remaining[i + 1] / remaining[i - 1] - 1)
            ]
            expected += [(bond, pass_number, remaining[i]) for i in spike_indices]
            remaining = [
                price for i, price in enumerate(remaining) if i not in spike_indices
            ]
    assert max(pass_number for _, pass_number, _ in expected) == 5
    actual_df = prices.find_spikes_iteratively(create_price_series(spark, **series))
    assert values(actual_df, "cusip_id", "dropped_in", "rptd_pr") == sorted(expected)


def test_medians_are_computed_after_spike_removal(spark, holidays):
    series = [None, 100, 200, 100, 200, 200, 100, 100]
    trades_df = trades(
        spark, *({"trd_exctn_tm": i, "rptd_pr": p} for i, p in enumerate(series))
    )
    filtered = prices.filter_prices(trades_df, holidays)
    assert values(filtered.trades, "trd_exctn_tm") == [1, 6, 7]
    assert values(
        filtered.rejects.filter("dropped_by = 'reversal'"), "trd_exctn_tm"
    ) == [2, 3]
    assert list(filtered.figures.values()) == [8, 2, 6, 3, 3]


def test_daily_aggregates_propagate_nulls(spark):
    cases = {
        "a whole": [(100, 1), (104, 3)],
        "b no price": [(100, 1), (None, 3)],
        "c no volume": [(100, 1), (104, None)],
        "d zero": [(100, 0)],
    }
    rows = (
        {"cusip_id": bond, "rptd_pr": price, "entrd_vol_qt": volume}
        for bond, fills in cases.items()
        for price, volume in fills
    )
    actual_df = daily.daily_prices(trades(spark, *rows))
    assert values(
        actual_df, "cusip_id", "clean_price", "volume", "transaction_number"
    ) == [
        ("a whole", 103, 4, 2),
        ("b no price", None, 4, 2),
        ("c no volume", None, None, 2),
        ("d zero", None, 0, 1),
    ]


def test_volume_thresholds_are_inclusive_and_customer_samples_use_customer_side(spark):
    trades_df = trades(
        spark,
        {"cusip_id": "large", "entrd_vol_qt": 100_000},
        {
            "cusip_id": "retail",
            "entrd_vol_qt": 10_000,
            "rpt_side_cd": "S",
            "cntra_mp_id": "D",
        },
        {"cusip_id": "small", "entrd_vol_qt": 9_999},
        {"cusip_id": "primary", "trdg_mkt_cd": "P1"},
    )
    samples_df = daily.daily_samples(trades_df, ENHANCED)
    assert values(samples_df.filter("sample != 'complete'"), "cusip_id", "sample") == [
        ("large", "clean"),
        ("large", "clean_100k"),
        ("large", "clean_buy"),
        ("large", "clean_customers"),
        ("large", "clean_sell_customer"),
        ("retail", "clean"),
        ("retail", "clean_sell"),
    ]


def test_bond_day_is_shuffled_once_and_nulls_propagate_only_within_their_samples(spark):
    trades_df = trades(
        spark, {"entrd_vol_qt": 100_000}, {"entrd_vol_qt": None}
    ).coalesce(1)
    samples_df = daily.daily_samples(
        trades_df.union(trades(spark, {"cusip_id": "other"})), ENHANCED
    )
    assert sum(row_count for _, row_count in run_and_list_shuffles(samples_df)) == 2
    bond_df = samples_df.filter(
        "cusip_id != 'other' AND sample IN ('complete', 'clean', 'clean_sell')"
    )
    assert values(bond_df, "sample", "clean_price", "volume", "transaction_number") == [
        ("clean", 100, 100_000, 1),
        ("complete", None, None, 2),
    ]
