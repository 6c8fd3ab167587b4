"""SQL expressions for the feeds' integer-encoded dates (yyyymmdd) and times (HHMMSS).

Invalid dates and times convert to null. The expressions use plain arithmetic, so the results don't
depend on the session's time zone, ANSI mode or parser policy.
"""

from __future__ import annotations


def number_to_date(yyyymmdd: str) -> str:
    """Convert a yyyymmdd integer to a date."""
    month = f"({yyyymmdd} DIV 100 % 100)"
    day = f"({yyyymmdd} % 100)"
    month_start = f"make_date({year_of(yyyymmdd)}, IF({month} BETWEEN 1 AND 12, INT({month}), NULL), 1)"
    date = f"date_add({month_start}, {day} - 1)"
    return f"IF({yyyymmdd} BETWEEN 10000101 AND 99991231 AND day({date}) = {day}, {date}, NULL)"


def date_to_number(date: str) -> str:
    """Convert a date to a yyyymmdd integer."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def year_of(yyyymmdd: str) -> str:
    """Extract yyyy from a yyyymmdd integer without validating the date."""
    return f"INT({yyyymmdd} DIV 10000)"


def month_of(yyyymmdd: str) -> str:
    """Extract yyyymm from a yyyymmdd integer without validating the date."""
    return f"INT({yyyymmdd} DIV 100)"


def second_of_day(hhmmss: str) -> str:
    """Convert an HHMMSS integer to seconds since midnight."""
    minute = f"({hhmmss} DIV 100 % 100)"
    second = f"({hhmmss} % 100)"
    return (
        f"IF({hhmmss} BETWEEN 0 AND 235959 AND {minute} < 60 AND {second} < 60,"
        f" {hhmmss} DIV 10000 * 3600 + {minute} * 60 + {second}, NULL)"
    )


def epoch_second(yyyymmdd: str, hhmmss: str) -> str:
    """Convert a date and time to seconds since the Unix epoch, ignoring daylight saving time."""
    return f"(unix_date({number_to_date(yyyymmdd)}) * 86400L + {second_of_day(hhmmss)})"


REPORT_SECOND = epoch_second("trd_rpt_dt", "trd_rpt_tm")

REPORT_TIMESTAMP = f"timestamp_seconds({REPORT_SECOND})"
"""The report's filing timestamp, interpreted as UTC."""

REPORT_DELAY = f"({REPORT_SECOND} - {epoch_second('trd_exctn_dt', 'exctn_tm')})"
"""Seconds from execution to filing of an academic report."""
