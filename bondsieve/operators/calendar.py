"""The trading calendar: Monday to Friday, excluding listed holidays.

The number of trading days up to a date is the weekday count minus the holiday count. Weekdays are
computed arithmetically and holidays are looked up in a bitmap, so each date is evaluated
independently, without a date dimension table or a join.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, let
from bondsieve.schemas import BOND_DAY_KEY

# Date range of the published calendar.
FIRST_DAY = date(1970, 1, 1)
LAST_DAY = date(2030, 12, 31)

MAX_HOLIDAYS = 100_000
"""Size limit for the holiday list, which is sent with every task. Sixty years have about 600."""

WINDOW_RADIUS = 4
"""Trading days on each side of the centre of a nine-day window."""

# Trading day i has position i * _POSITION_STRIDE. The non-trading days after it are offset by
# i + 1, so they sort before the next trading day and are just over four strides from the
# non-trading days four trading days away.
_POSITION_STRIDE = 10**8

NINE_DAY_FRAME = (
    "ORDER BY position"
    f" RANGE BETWEEN {WINDOW_RADIUS * _POSITION_STRIDE} PRECEDING AND {WINDOW_RADIUS * _POSITION_STRIDE} FOLLOWING"
)
"""A window frame from the fourth trading day strictly before a date to the fourth after it."""

MONTH_START = "trunc(trd_exctn_dt, 'month') AS month_start"

# Day number of 1 January 1970. Days are numbered from a Monday long before the year 1.
_EPOCH_OFFSET = 7 * 200_000 + 3


class Calendar:
    """SQL expression builder for trading-day arithmetic, based on a `holiday_dt` column."""

    def __init__(self, holidays: DataFrame) -> None:
        weekday_holidays = holidays.filter("weekday(holiday_dt) < 5").selectExpr(
            _number("holiday_dt")
        )
        holiday_rows = weekday_holidays.take(MAX_HOLIDAYS + 1)
        if len(holiday_rows) > MAX_HOLIDAYS:
            raise ValueError(
                f"a holiday table may list at most {MAX_HOLIDAYS} weekdays"
            )
        self._closed = sorted({day_number for (day_number,) in holiday_rows})
        # One bitmap word per 64 days, covering all holidays plus one day at each end.
        self._first = min(self._closed, default=0) - 1
        self._last = max(self._closed, default=0) + 1
        self._words = [0] * ((self._last - self._first) // 64 + 1)
        for word_index, bit in (
            divmod(day_number - self._first, 64) for day_number in self._closed
        ):
            self._words[word_index] += 1 << bit if bit < 63 else -(1 << bit)
        self._before_word = [
            bisect_left(self._closed, start)
            for start in range(self._first, self._last + 1, 64)
        ]

    def is_trading(self, day: str) -> str:
        return f"(weekday({day}) < 5 AND {self._bits_through(day)} >= 0)"

    def index(self, day: str) -> str:
        """Return SQL for the cumulative count of trading days up to and including `day`."""
        weekdays = f"INT({_number(day)} DIV 7) * 5 + least({_number(day)} % 7 + 1, 5)"
        prior_holidays = f"{_array_literal_sql(self._before_word)}[shiftright({self._place(day)}, 6)]"
        return f"({weekdays} - {prior_holidays} - bit_count({self._bits_through(day)}))"

    def days_between(self, start: str, end: str) -> str:
        """Return SQL counting the trading days from `start` (exclusive) to `end` (inclusive)."""
        return f"({self.index(end)} - {self.index(start)})"

    def trading_day(self, index: str) -> str:
        """Return SQL for the date of the trading day with the given `index`."""
        post_holiday_indices = [
            day // 7 * 5 + day % 7 + 1 - rank for rank, day in enumerate(self._closed)
        ]
        prior_weekdays = let(
            "wanted", index, f"wanted - 1 + {_rank(post_holiday_indices, 'wanted')}"
        )
        day_number = let(
            "weekdays", prior_weekdays, "weekdays DIV 5 * 7 + weekdays % 5"
        )
        return f"date_from_unix_date(INT({day_number}) - {_EPOCH_OFFSET})"

    def window_start(self, day: str) -> str:
        """Return SQL for the fourth trading day strictly before `day`."""
        return self.trading_day(
            f"{self.index(f'date_sub({day}, 1)')} + 1 - {WINDOW_RADIUS}"
        )

    def window_end(self, day: str) -> str:
        """Return SQL for the fourth trading day strictly after `day`."""
        return self.trading_day(f"{self.index(day)} + {WINDOW_RADIUS}")

    def with_positions(self, rows: DataFrame) -> DataFrame:
        """Add the execution date's index as `idx`, and its `position` for `NINE_DAY_FRAME`."""
        position = f"idx * {_POSITION_STRIDE}L + IF({self.is_trading('trd_exctn_dt')}, 0, idx + 1)"
        return with_columns(
            with_columns(rows, idx=self.index("trd_exctn_dt")), position=position
        )

    def _place(self, day: str) -> str:
        return f"(least(greatest({_number(day)}, {self._first}), {self._last}) - ({self._first}))"

    def _bits_through(self, day: str) -> str:
        """Return SQL for the day's bitmap word, shifted so the day's bit is most significant."""
        word = f"{_array_literal_sql(self._words, 'bigint')}[shiftright({self._place(day)}, 6)]"
        return f"shiftleft({word}, 63 - {self._place(day)} % 64)"


def build_trading_calendar(
    holidays: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build a table of `cal_dt`, `is_trading` and `idx`, the trading-day count from `first_day`."""
    calendar = Calendar(holidays)
    first_day_sql = f"DATE '{first_day}'"
    offsets = holidays.sparkSession.range((last_day - first_day).days + 1)
    return with_columns(
        offsets.selectExpr(f"date_add({first_day_sql}, INT(id)) AS cal_dt"),
        is_trading=calendar.is_trading("cal_dt"),
        idx=calendar.days_between(f"date_sub({first_day_sql}, 1)", "cal_dt"),
    )


def build_bond_day_windows(trades: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each bond-day with the bounds of the nine-trading-day window centred on it."""
    return with_columns(
        trades.selectExpr(*BOND_DAY_KEY).distinct(),
        window_start=calendar.window_start("trd_exctn_dt"),
        window_end=calendar.window_end("trd_exctn_dt"),
    )


def _number(day: str) -> str:
    return f"(unix_date({day}) + {_EPOCH_OFFSET})"


def _array_literal_sql(numbers: Sequence[int], kind: str = "int") -> str:
    """Return SQL for an array that is parsed as one literal and then constant-folded."""
    return f"from_json('{list(numbers)}', 'array<{kind}>')"


def _rank(sorted_numbers: Sequence[int], value: str) -> str:
    """Return SQL that counts the numbers less than or equal to `value` by binary search."""
    steps = [1 << bit for bit in reversed(range(len(sorted_numbers).bit_length()))]
    return f"""aggregate({_array_literal_sql(steps)}, 0, (found, step) ->
        IF(get({_array_literal_sql(sorted_numbers)}, found + step - 1) <= {value}, found + step, found))"""
