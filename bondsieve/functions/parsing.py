"""SQL expressions that parse raw text into typed values, returning null for malformed input.

Spark's built-in casts are too permissive: they accept `Infinity`, `12d` or `0x1p3` as doubles and
`2012` as a date.
"""

from __future__ import annotations

CLOCK_TIME = "clock_time"
"""Pseudo-type for an integer time that may also be formatted as H:MM:SS or HH:MM:SS."""

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})\z"
_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse(text: str, sql_type: str) -> str:
    """Parse `text` as string, int, bigint, double, date or `CLOCK_TIME`. Null strings become ''."""
    if sql_type == "string":
        return f"coalesce({text}, '')"
    if sql_type in ("int", "bigint"):
        return f"try_cast({_null_unless_matches(text, _INTEGER_PATTERN)} AS {sql_type})"
    if sql_type == CLOCK_TIME:
        return f"coalesce(INT(replace({_null_unless_matches(text, _TIME_PATTERN)}, ':')), {parse(text, 'int')})"
    if sql_type == "double":
        number = f"try_cast({_null_unless_matches(text, _DECIMAL_PATTERN)} AS double)"
        return f"IF(abs({number}) < DOUBLE('Infinity'), {number}, NULL)"
    if sql_type == "date":
        iso_date = f"regexp_replace({_null_unless_matches(text, _DATE_PATTERN)}, '(....)-?(..)-?(..)', '$1-$2-$3')"
        return f"try_cast({iso_date} AS date)"
    raise ValueError(f"cannot parse text as {sql_type}")


def extract_first_date(text: str) -> str:
    """Extract the first YYYY-MM-DD match in `text` as a date, or null if missing or invalid."""
    return (
        f"try_cast(regexp_substr({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS date)"
    )


def _null_unless_matches(text: str, pattern: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', {text}, NULL)"
