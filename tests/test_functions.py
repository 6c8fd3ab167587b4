"""Test date, time and number parsing, with a focus on invalid input."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from bondsieve.functions import dates, parsing
from bondsieve.functions.frames import repeat_rows
from tests.builders import table


def evaluate(spark, sql_expr, data_type, inputs):
    df = table(spark, {"x": data_type}, [{"x": value} for value in inputs]).repartition(
        1
    )
    return dict(df.selectExpr("x", sql_expr).collect())


def test_number_to_date_matches_python_date(spark):
    def parse_reference_date(number):
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    numbers = [
        year * 10000 + month_day
        for year in (1900, 2011, 2012)
        for month_day in range(1400)
    ]
    out_of_range = dict.fromkeys(
        [None, 0, -20110301, 1110301, 201103011, 2**31 - 1, -(2**31)]
    )
    actual = evaluate(
        spark, dates.number_to_date("x"), "int", [*numbers, *out_of_range]
    )
    assert (
        actual
        == {number: parse_reference_date(number) for number in numbers} | out_of_range
    )


def test_second_of_day(spark):
    expected = {0: 0, 59: 59, 93005: 34205, 235959: 86399}
    expected |= dict.fromkeys([None, -1, 60, 106000, 240000, 999999])
    assert evaluate(spark, dates.second_of_day("x"), "int", expected) == expected


def test_epoch_second_ignores_daylight_saving_time(spark):
    actual = evaluate(spark, dates.epoch_second("20130310", "x"), "int", [23000])
    assert actual == {23000: datetime(2013, 3, 10, 2, 30, tzinfo=UTC).timestamp()}


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"007": 7, "+5": 5, "-0": 0},
            ["", "1.0", "1e3", "2147483648", " 1", "1\n", "١"],
        ),
        (
            "bigint",
            {"4000000013": 4000000013},
            ["9223372036854775808", "5MM+", "1L", None],
        ),
        (
            "double",
            {"1e+06": 1e6, "-.5": -0.5, "5.": 5.0, "0099.25": 99.25},
            ["", ".", "N/A", "NaN", "Infinity", "1e999", "12d", "0x1p3", "1,5", "1e"],
        ),
        (
            "date",
            {"2012-02-29": date(2012, 2, 29), "20120229": date(2012, 2, 29)},
            [
                "2011-02-29",
                "20111301",
                "2012",
                "2012-2-9",
                "2012-0229",
                "2012-02-29 10:00",
                "",
            ],
        ),
    ],
)
def test_parsing_is_strict(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, parsing.parse("x", kind), "string", expected) == expected


def test_extracts_only_first_date_from_file_name(spark):
    expected = {
        "data-2012-02-06-of-2013-01-01.txt": date(2012, 2, 6),
        "data-2012-02-31-of-2013-01-01.txt": None,
        "data-latest.txt": None,
    }
    assert (
        evaluate(spark, parsing.extract_first_date("x"), "string", expected) == expected
    )


def test_repeat_rows_produces_requested_counts(spark):
    counts = [None, -1, 0, 1, 65_536, 65_537, 200_000]
    repeated_df = repeat_rows(spark.createDataFrame(zip(counts), "_left long"), "_left")
    assert dict(repeated_df.groupBy("_left").count().collect()) == {
        n: n for n in counts[3:]
    }
