"""Test grade changes against a brute-force search and yield curves against a high-precision fit."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal, localcontext
from itertools import pairwise

import pytest

from bondsieve import cli, schemas
from bondsieve.analytics import grades
from bondsieve.plans.loading import YEARLY_SCHEMAS
from bondsieve.queries import deliveries, deliveries_sql, market, prices_sql
from tests.builders import table
from tests.support import run_sql

JULY = date(2013, 7, 1)
BONDS_SCHEMA = {
    "month_start": "date",
    "grade_cd": "string",
    "years_left": "double",
    "gross_yield": "double",
}


def query_by_bond(sql: str, data_dir: str) -> dict[str, list[dict]]:
    rows_by_bond = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        rows_by_bond[row["cusip_id"]].append(row)
    return rows_by_bond


def fit_reference_curve(points: list[tuple[float, float]]) -> list[float]:
    """Return fitted yields by solving the normal equations with 80-digit precision."""
    with localcontext(prec=80):
        xs = [Decimal(years) / 5 for years, _ in points]
        design_matrix = [(Decimal(1), (1 - (-x).exp()) / x, (-x).exp()) for x in xs]
        rows = [
            (*basis, Decimal(value).ln())
            for basis, (_, value) in zip(design_matrix, points)
        ]
        system = [
            [sum(row[i] * row[j] for row in rows) for j in range(4)] for i in range(3)
        ]
        for i in range(3):
            pivot = [value / system[i][i] for value in system[i]]
            system = [[a - row[i] * b for a, b in zip(row, pivot)] for row in system]
            system[i] = pivot
        return [
            math.exp(sum(row[3] * x for row, x in zip(system, basis)))
            for basis in design_matrix
        ]


def test_grade_change_study_matches_brute_force_reference(spark, rough_dir):
    index_levels = {
        row[0]: row[-1] for row in market.repeat_sales_index(spark, rough_dir).collect()
    }
    daily_prices = query_by_bond(
        f"FROM ({prices_sql.FILTERED_DAILY_PRICES}) WHERE clean_price > 0", rough_dir
    )
    customer_filter = "WHERE cntra_mp_id = 'C' AND entrd_vol_qt > 0"
    trades = query_by_bond(
        f"FROM ({prices_sql.PRICED_TRADES}) {customer_filter}", rough_dir
    )
    listings_sql = f"""FROM ({deliveries_sql.BOND_NAMES}) WHERE cusip_id > '' AND file_date IS NOT NULL
                 AND grade_cd IN ('I', 'H') ORDER BY file_date, grade_cd DESC"""
    expected = {}
    for bond, listings in query_by_bond(listings_sql, rough_dir).items():
        prices = {row["trd_exctn_dt"]: row["clean_price"] for row in daily_prices[bond]}
        ratings = {row["file_date"]: row["grade_cd"] for row in listings}
        for start, end in (
            pair for pair in pairwise(ratings) if ratings[pair[0]] != ratings[pair[1]]
        ):
            pre_date = max((day for day in prices if day <= start), default=None)
            post_date = min((day for day in prices if day >= end), default=None)
            returns = [None] * 3
            if pre_date and post_date:
                pre_month = pre_date.replace(day=1)
                post_month = post_date.replace(day=1)
                market_return = (
                    1
                    if pre_month == post_month
                    else index_levels[post_month] / index_levels[pre_month]
                )
                returns = [
                    gross := prices[post_date] / prices[pre_date],
                    market_return,
                    gross / market_return,
                ]
            window_trades = [
                row for row in trades[bond] if start < row["trd_exctn_dt"] <= end
            ]
            flows = [
                sum(t["entrd_vol_qt"] for t in window_trades if t["rpt_side_cd"] == s)
                for s in "BS"
            ]
            metrics = pytest.approx(returns + flows)
            expected[bond, end] = (ratings[end], start, pre_date, post_date), metrics
    actual = deliveries.grade_change_study(spark, rough_dir).collect()
    assert any(row.abnormal_return and row.customer_sold for row in actual)
    assert {row[:2]: (row[2:6], list(row[6:])) for row in actual} == expected


def test_curve_fit_is_accurate_for_closely_spaced_maturities(spark):
    rng = random.Random(0)
    days_to_maturity = {
        "spread out": [rng.randrange(1, 11_000) for _ in range(200)],
        "a week": [3650 + day for day in (0, 1, 1, 2, 4, 6)],
        "distant": [rng.randrange(30_000, 40_000) for _ in range(9)],
        "too few": [100, 200, 300, 400, 400, 400],
    }
    points = {
        name: sorted((day / 365.25, rng.uniform(0.9, 1.3)) for day in maturities)
        for name, maturities in days_to_maturity.items()
    }
    rows = [
        dict(zip(BONDS_SCHEMA, (JULY, name, *point)))
        for name in points
        for point in points[name]
    ]
    bonds_df = table(spark, BONDS_SCHEMA, rows)
    curves_df = grades.fit_curves(bonds_df)
    spreads = sorted(grades.with_spreads(bonds_df, curves_df).collect())
    for name, curve_points in points.items():
        fitted = [row for row in spreads if row.grade_cd == name]
        expected = (
            [None] * 6
            if name == "too few"
            else pytest.approx(fit_reference_curve(curve_points), rel=1e-7)
        )
        assert [row.curve_yield for row in fitted] == expected
        assert {row.curve_bonds for row in fitted} == {len(curve_points)}

    curve = curves_df.filter("grade_cd = 'spread out'").first()
    bond = next(row for row in spreads if row.grade_cd == "spread out")
    x = bond.years_left / 5
    log_yield = curve.b0 + curve.b1 * (1 - math.exp(-x)) / x + curve.b2 * math.exp(-x)
    assert bond.spread_factor == pytest.approx(bond.gross_yield / math.exp(log_yield))


def test_curves_job_uses_latest_monthly_yield_and_as_of_grade(spark, tmp_path, capsys):
    days = [date(2013, 6, 28), date(2013, 7, 1), date(2013, 7, 15), date(2013, 8, 1)]
    daily_prices_df = table(
        spark,
        schemas.DAILY_PRICES,
        (
            {"cusip_id": str(bond), "trd_exctn_dt": day}
            for bond in range(6)
            for day in days
        ),
        clean_price=100.0,
    )
    listings = [(JULY, "I"), (date(2013, 7, 10), "h"), (days[3], "I"), (days[3], "H")]
    rows = (
        {
            "cusip_id": str(n),
            "file_date": day,
            "grade_cd": grade,
            "mtrty_dt": 20150115 + n * 10_000,
        }
        for n in range(6)
        for day, grade in listings
    )
    daily_prices_df.write.parquet(f"{tmp_path}/daily")
    table(spark, YEARLY_SCHEMAS["bond_names"], rows, cpn_rt=4.0).write.parquet(
        f"{tmp_path}/names"
    )
    cli.main(
        [
            "curves",
            *(f"--{name}={tmp_path / name}" for name in ("daily", "names", "output")),
        ]
    )
    paths = json.loads(capsys.readouterr().out)["paths"]
    spreads = spark.read.parquet(paths["curve_spreads"]).collect()
    assert {(row.trd_exctn_dt, row.grade_cd) for row in spreads} == {
        (days[2], "I"),
        (days[3], "H"),
    }
    flat_curve = (
        spark.read.parquet(paths["curve_coefficients"]).filter("grade_cd = 'I'").first()
    )
    assert flat_curve[2:6] == pytest.approx((6, 2 * math.log(1.02), 0, 0), abs=1e-9)
