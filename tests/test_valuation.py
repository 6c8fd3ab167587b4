"""Check yields, the market index and liquidity portfolios against hand-computed and DCF values."""

from __future__ import annotations

import random
from calendar import monthrange
from datetime import date, timedelta

import numpy as np
import pytest

from bondsieve.analytics import indices, yields
from tests.builders import table, values

PRICES_SCHEMA = {"cusip_id": "string", "trd_exctn_dt": "date", "clean_price": "double"}
BOND_TERMS_SCHEMA = {"cpn_rt": "double", "mtrty_dt": "int"}


def create_dataframe(spark, schema, rows):
    return table(spark, schema, [dict(zip(schema, row, strict=True)) for row in rows])


def get_coupon_dates(trade_date: date, maturity: date) -> list[date]:
    """Return the last coupon date on or before `trade_date`, followed by all later ones."""
    dates = [maturity]
    while dates[0] > trade_date:
        year, month = divmod(
            maturity.year * 12 + maturity.month - 1 - 6 * len(dates), 12
        )
        dates.insert(
            0, date(year, month + 1, min(maturity.day, monthrange(year, month + 1)[1]))
        )
    return dates


def test_yield_discounts_cash_flows_to_dirty_price(spark):
    rng, cases = random.Random(0), {}
    for i in range(300):
        maturity = date(rng.choice([2014, 2016, 2043, 2500]), rng.choice([3, 9]), 1)
        maturity -= timedelta(rng.choice([1, 2, 15]))
        trade_date = date(2013, 8, 25) + timedelta(rng.choice([*range(10), 100, 170]))
        cases[str(i)] = (
            trade_date,
            rng.choice([90, 100, 103]),
            rng.choice([0, 0.5, 9]),
            maturity,
        )
    rows = [(bond, *case[:3], int(f"{case[3]:%Y%m%d}")) for bond, case in cases.items()]
    actual_rows = yields.compute_yields_and_durations(
        create_dataframe(spark, PRICES_SCHEMA | BOND_TERMS_SCHEMA, rows)
    ).collect()
    assert len(actual_rows) == len(cases)
    for row in actual_rows:
        trade_date, price, coupon, maturity = cases[row.cusip_id]
        last_coupon_date, *payment_dates = get_coupon_dates(trade_date, maturity)
        remaining_fraction = (payment_dates[0] - trade_date) / (
            payment_dates[0] - last_coupon_date
        )
        years = (remaining_fraction + np.arange(len(payment_dates))) / 2
        present_values = (
            coupon / 2 + 100 * (years == years[-1])
        ) / row.gross_yield**years
        assert row.dirty_price == pytest.approx(
            price + (1 - remaining_fraction) * coupon / 2
        )
        assert row.dirty_price == pytest.approx(present_values.sum(), rel=1e-9)
        assert row.duration_years == pytest.approx(
            np.average(years, weights=present_values), rel=1e-8
        )


def test_matured_bonds_are_dropped_and_extreme_prices_have_null_yield(spark):
    trade_date = date(2013, 7, 1)
    rows = [
        ("matured", trade_date, 100, 5, 20130701),
        ("cheap", trade_date, 1, 5, 20130702),
    ]
    rows += [
        ("dear", trade_date, 10_000, 0, 20130702),
        ("endless", trade_date, 100, 4, 99990701),
    ]
    actual_df = yields.compute_yields_and_durations(
        create_dataframe(spark, PRICES_SCHEMA | BOND_TERMS_SCHEMA, rows)
    )
    assert values(actual_df, "cusip_id", "gross_yield", "duration_years") == [
        ("cheap", None, None),
        ("dear", None, None),
        ("endless", pytest.approx(1.02**2), pytest.approx(1.02 / 0.02 / 2)),
    ]


def test_bond_terms_use_latest_valid_listing_as_of_trade_date(spark):
    daily_df = create_dataframe(
        spark, PRICES_SCHEMA, [("a", date(2013, 1, day), 100) for day in (1, 2, 9)]
    )
    listings = [(2, 9, 20200101), (2, 5, 20300101), (5, -1, 20400101), (6, 1, 20400231)]
    listings += [(9, 2, 20150101), (10, 3, 20500101)]
    listings_df = create_dataframe(
        spark,
        {"cusip_id": "string", "file_date": "date", **BOND_TERMS_SCHEMA},
        [("a", date(2013, 1, day), *terms) for day, *terms in listings],
    )
    actual_df = yields.with_terms(daily_df, listings_df)
    assert values(actual_df, "day(trd_exctn_dt)", "cpn_rt") == [
        (1, None),
        (2, 5),
        (9, 2),
    ]


def test_index_weights_pairs_by_inverse_gap_and_rebases_each_connected_component(spark):
    prices = [("a", 1, 100), ("a", 2, 100), ("a", 3, 100), ("b", 1, 50), ("b", 3, 200)]
    prices += [("c", 5, 10), ("c", 8, 11), ("c", 9, 0), ("lone", 10, 100)]
    rows = [(bond, date(2013, month, 20), price) for bond, month, price in prices]
    index_df = indices.compute_repeat_sales_index(
        create_dataframe(spark, PRICES_SCHEMA, [*rows, ("a", date(2013, 2, 1), 7)])
    )
    # Two one-month log returns of 0 (weight 1 each) and one two-month log return of ln 4
    # (weight 1/2) give a fitted total log return of ln 2.
    assert values(
        index_df, "month(month_start)", "month(base_month)", "pairs", "index_level"
    ) == [
        (1, 1, 2, 100),
        (2, 1, 2, pytest.approx(100 * 2**0.5)),
        (3, 1, 2, pytest.approx(200)),
        (5, 5, 1, 100),
        (8, 5, 1, pytest.approx(110)),
    ]
    assert (
        indices.compute_repeat_sales_index(
            create_dataframe(spark, PRICES_SCHEMA, [])
        ).dtypes
        == index_df.dtypes
    )


def test_liquidity_portfolios_use_next_month_returns(spark):
    key_schema = {"cusip_id": "string", "month_start": "date"}
    formation_month = date(2013, 1, 1)
    holding_month = date(2013, 2, 1)
    returns = [(bond, formation_month, 9.0) for bond in "abcdefg"]
    returns += [
        ("a", holding_month, 1.0),
        ("b", holding_month, 2.0),
        ("f", holding_month, 0.5),
    ]
    impacts = {
        "a": 1 + 4e-10,
        "b": 1,
        "c": 1 - 4e-10,
        "d": 4,
        "e": 5,
        "f": 6,
        "g": None,
        "h": 0,
    }
    liquidity = [
        (bond, formation_month, 3 if bond == "b" else 1, impact)
        for bond, impact in impacts.items()
    ]
    actual_df = indices.build_liquidity_portfolios(
        create_dataframe(spark, {**key_schema, "gross_return": "double"}, returns),
        create_dataframe(
            spark,
            {**key_schema, "volume": "double", "price_impact": "double"},
            liquidity,
        ),
    )
    assert values(actual_df, *actual_df.columns) == [
        (holding_month, 1, 2, 2, 1.5, 1.75),
        *((holding_month, portfolio, 1, 0, None, None) for portfolio in (2, 3, 4)),
        (holding_month, 5, 1, 1, 0.5, 0.5),
    ]
