"""SQL fragments shared by the DuckDB versions of the queries."""

from __future__ import annotations

from bondsieve.schemas import Schema


def fill_null_strings(schema: Schema) -> str:
    """Build a select list that replaces nulls in string columns with ''."""
    return ", ".join(
        f"coalesce({name}, '') AS {name}" if data_type == "string" else name
        for name, data_type in schema.items()
    )


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two aliases on comma-separated columns."""
    names = (name.strip() for name in columns.split(","))
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def as_date(column: str) -> str:
    """Build SQL that parses an eight-digit yyyymmdd date, returning null if invalid."""
    parsed = f"try_strptime({column}::VARCHAR, '%Y%m%d')::DATE"
    return f"(CASE WHEN {column} BETWEEN 10000000 AND 99999999 THEN {parsed} END)"


def as_seconds(column: str) -> str:
    """Build SQL that converts HHMMSS to seconds since midnight, returning null if invalid."""
    parsed = f"try_strptime('1970-01-01 ' || lpad({column}::VARCHAR, 6, '0'), '%Y-%m-%d %H%M%S')"
    return f"(CASE WHEN {column} BETWEEN 0 AND 235959 THEN epoch({parsed})::BIGINT END)"


def as_timestamp(date_column: str, time_column: str) -> str:
    return f"({as_date(date_column)} + to_seconds({as_seconds(time_column)}))"


REPORT_TIMESTAMP = as_timestamp("trd_rpt_dt", "trd_rpt_tm")

TRADING_DAYS = """
    SELECT day::DATE AS day
    FROM generate_series(DATE '1950-01-01', DATE '2060-12-31', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) <= 5 AND day::DATE NOT IN (SELECT holiday_dt FROM market_holidays)
"""
