"""Exact medians per bond-day and per centred window of nine trading days.

Monthly trade counts split the bond-days into two groups. For a *regular* day, prices are collected
into a sorted array, and a window function over a chunk of days merges nine arrays at a time. This
avoids shuffling each price nine times and is several times faster than any join.

A *skewed* day's window overlaps a month with too many trades for one task. Its medians use
histogram-based selection: counts per narrow price band locate the band containing the median, and
only the prices in that band are sorted. The bond's other days still take the regular path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.calendar import (
    MONTH_START,
    NINE_DAY_FRAME,
    WINDOW_RADIUS,
    Calendar,
    build_bond_day_windows,
)
from bondsieve.operators.joins import join_on
from bondsieve.operators.ordering import (
    BLOCK_COLUMN,
    Ordering,
    find_skewed_groups,
    with_running_totals,
)
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import Materialized, broadcast_if_small, materialize

PRICE_LEVEL = (*BOND_DAY_KEY, "rptd_pr")

SUMMARY_POINTS = 128
"""Number of quantiles used to summarise a day in `approximate_window_medians`."""

_BOND_MONTH = ("cusip_id", "month_start")
_SKETCH_ACCURACY = 2000
_CHUNK_TRADING_DAYS = 32
# Log-scale price bucket: increases by one for each 0.01% increase in price.
_PRICE_BAND = "signum(rptd_pr) * rint(log1p(abs(rptd_pr)) * 10000)"
# Identifies one median by bond, centre date, price column and scope (day or window).
_MEDIAN_KEY = ("cusip_id", "centre", "series", "scope")
_OUTPUT_COLUMN_MAPPING = {
    "rptd_pr_day": "median_price",
    "rptd_pr_window": "median_9",
    "rptd_pr_trades": "window_trades",
}


@dataclass(frozen=True)
class Medians:
    """Medians per bond-day, held separately for regular and skewed days.

    Each price column `p` has the medians `p_day` and `p_window`, and the window count `p_trades`.
    """

    ordinary_days: DataFrame
    heavy_days: Materialized | None = None
    heavy_rows: DataFrame | None = None

    def per_day(self) -> DataFrame:
        days = self.ordinary_days.drop("members")
        return (
            days if self.heavy_days is None else days.unionByName(self.heavy_days.frame)
        )

    def per_row(self) -> DataFrame:
        """Return the input rows with their bond-day medians. Regular days need no join."""
        regular_rows = self.ordinary_days.selectExpr(
            "* EXCEPT (members)", "inline_outer(members)"
        )
        return self._with_heavy(regular_rows, self.heavy_rows)

    def joined_to(self, trades: DataFrame) -> DataFrame:
        """Join the medians to the wider `trades` rows, joining skewed days separately."""
        regular_rows = trades
        if self.heavy_days is not None:
            regular_rows = join_on(trades, self.heavy_days.lookup, BOND_DAY_KEY, "anti")
        joined = join_on(regular_rows, self.ordinary_days.drop("members"), BOND_DAY_KEY)
        return self._with_heavy(joined, trades)

    def _with_heavy(self, regular_rows: DataFrame, rows: DataFrame | None) -> DataFrame:
        if self.heavy_days is None:
            return regular_rows
        return regular_rows.unionByName(
            join_on(rows, self.heavy_days.lookup, BOND_DAY_KEY)
        )


def crowded_months(trades: DataFrame, at_most: int | None = None) -> DataFrame | None:
    """Return the (`cusip_id`, `month_start`) pairs with too many trades for one task, or None."""
    return find_skewed_groups(trades, ["cusip_id", MONTH_START], at_most)


def compute_medians(
    rows: DataFrame,
    calendar: Calendar,
    crowded: DataFrame | None,
    price_columns: Sequence[str] = ("rptd_pr",),
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df.drop("month_start"),
) -> Medians:
    """Compute day and window medians for a narrow projection of trades.

    `crowded` is the result of `crowded_months`. Each of `price_columns` equals `rptd_pr` on the
    rows included in its median, and is null elsewhere. Rows already partitioned by the
    `BLOCK_COLUMN` of their bond and month are aggregated without a shuffle. Rows near a skewed
    month are materialized once, so no selection step scans the full input. `preprocess` receives
    complete bond-months after that split, so it processes a skewed month only once.
    """
    if crowded is None:
        return Medians(
            _compute_array_medians(preprocess(rows), calendar, price_columns)
        )
    rows_with_month = (
        rows if "month_start" in rows.columns else rows.selectExpr("*", MONTH_START)
    )
    nearby_days = materialize(_find_days_near_skewed_months(crowded, calendar))
    non_skewed_rows = preprocess(join_on(rows_with_month, crowded, _BOND_MONTH, "anti"))
    tagged_rows = join_on(non_skewed_rows, nearby_days.lookup, BOND_DAY_KEY, "left")
    regular_days = _compute_array_medians(tagged_rows, calendar, price_columns).filter(
        "steps IS DISTINCT FROM 1"
    )

    nearby_months = broadcast_if_small(
        nearby_days.frame.selectExpr("cusip_id", MONTH_START), nearby_days.rows
    )
    nearby_month_rows = preprocess(
        join_on(rows_with_month, nearby_months, _BOND_MONTH, "semi")
    ).drop(BLOCK_COLUMN)
    jobs = [
        partial(
            materialize, join_on(nearby_month_rows, nearby_days.lookup, BOND_DAY_KEY)
        ),
        partial(
            materialize,
            _expand_window_days(nearby_days.frame.filter("steps <= 1"), calendar),
        ),
    ]
    nearby_rows, window_days = run_concurrently(rows.sparkSession, jobs)
    skewed_days = materialize(
        _compute_medians_by_selection(
            nearby_rows.frame, window_days.lookup, price_columns
        )
    )
    return Medians(
        regular_days.drop("steps"), skewed_days, nearby_rows.frame.drop("steps")
    )


def compute_bond_day_medians(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the daily `median_price`, window `median_9` and `window_trades` per bond-day.

    Trades are weighted equally regardless of volume, and null prices are ignored.
    """
    return (
        _compute_price_medians(trades, holidays)
        .per_day()
        .withColumnsRenamed(_OUTPUT_COLUMN_MAPPING)
    )


def with_medians(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the `median_price` and `median_9` of each trade's bond-day."""
    joined = _compute_price_medians(trades, holidays).joined_to(trades)
    return joined.drop("rptd_pr_trades").withColumnsRenamed(_OUTPUT_COLUMN_MAPPING)


def approximate_window_medians(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the exact `window_trades` and an approximate `median_9` per bond-day.

    At least 49% of the window's trades lie on either side of the estimate. Each bond-day is
    summarised by evenly spaced quantiles from a mergeable sketch, with its trade count split among
    them as weights. The cost per window is then independent of the number of trades and prices.
    """
    percentiles = ", ".join(
        f"{(point + 0.5) / SUMMARY_POINTS}D" for point in range(SUMMARY_POINTS)
    )
    sketches = aggregate_by(
        trades,
        BOND_DAY_KEY,
        trades="count(rptd_pr)",
        points=f"least(count(rptd_pr), {SUMMARY_POINTS})",
        quantiles=f"percentile_approx(rptd_pr, array({percentiles}), {_SKETCH_ACCURACY})",
    )

    def cumulative_trades_expr(point: str) -> str:
        return f"(trades * {point} + points DIV 2) DIV points"

    summary_expr = f"""transform(sequence(1, nullif(points, 0)), point -> struct(
        quantiles[INT((2 * point - 1) * {SUMMARY_POINTS} DIV (2 * points))] AS price,
        {cumulative_trades_expr("point")} - {cumulative_trades_expr("(point - 1)")} AS weight))"""
    daily_summaries = sketches.selectExpr(*BOND_DAY_KEY, f"{summary_expr} AS summary")
    window_summaries = with_columns(
        _with_merged_windows(daily_summaries, Calendar(holidays), ["summary"]),
        window_trades="aggregate(summary_9, 0L, (total, point) -> total + point.weight)",
    )
    median_expr = """aggregate(summary_9, struct(DOUBLE(NULL) AS price, 0L AS weight), (passed, point) ->
        IF(2 * passed.weight >= window_trades, passed,
           struct(point.price AS price, passed.weight + point.weight AS weight))).price"""
    return window_summaries.selectExpr(
        *BOND_DAY_KEY, "window_trades", f"{median_expr} AS median_9"
    )


def compute_weighted_medians(
    values: DataFrame,
    ordering: Ordering,
    weight_columns: Mapping[str, str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Compute weighted medians of the single `ordering.order` column, grouped by `ordering.keys`.

    `weight_columns` maps each output name to a frequency column, which must be 0 for null values.
    An even total weight gives the mean of the two middle values, and a total of 0 gives null.
    Additional SQL `aggregates` are computed in the same pass.
    """
    (value_column,) = ordering.order
    for name, weight in weight_columns.items():
        lower = f"min(IF(2 * {weight}_so_far >= {weight}_total, {value_column}, NULL))"
        upper = f"min(IF(2 * {weight}_so_far > {weight}_total, {value_column}, NULL))"
        aggregates[name] = f"{lower} / 2 + {upper} / 2"
    cumulative = with_running_totals(values, ordering, list(weight_columns.values()))
    return aggregate_by(cumulative, ordering.keys, **aggregates)


def _compute_price_medians(trades: DataFrame, holidays: DataFrame) -> Medians:
    jobs = [partial(Calendar, holidays), partial(crowded_months, trades)]
    return compute_medians(
        trades.selectExpr(*PRICE_LEVEL), *run_concurrently(trades.sparkSession, jobs)
    )


def _find_days_near_skewed_months(crowded: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the bond-days within two half-windows of a skewed month, with the distance as `steps`.

    Days within one step are skewed, and their windows lie within two steps.
    """
    date_ranges = with_columns(
        crowded, start_0="month_start", end_0="last_day(month_start)"
    )
    for step in (1, 2):
        start = calendar.window_start(f"start_{step - 1}")
        end = calendar.window_end(f"end_{step - 1}")
        date_ranges = with_columns(
            date_ranges, **{f"start_{step}": start, f"end_{step}": end}
        )
    out_of_range_exprs = (
        f"INT(trd_exctn_dt NOT BETWEEN start_{step} AND end_{step})" for step in (0, 1)
    )
    days = with_columns(date_ranges, trd_exctn_dt="explode(sequence(start_2, end_2))")
    return aggregate_by(
        days, BOND_DAY_KEY, steps=f"min({' + '.join(out_of_range_exprs)})"
    )


def _compute_array_medians(
    rows: DataFrame, calendar: Calendar, price_columns: Sequence[str]
) -> DataFrame:
    def median_expr(array: str) -> str:
        lower = f"(size({array}) - 1) DIV 2"
        upper = f"size({array}) DIV 2"
        return f"get({array}, INT({lower})) / 2 + get({array}, INT({upper})) / 2"

    keys = [
        column
        for column in rows.columns
        if column in (*BOND_DAY_KEY, BLOCK_COLUMN, "steps")
    ]
    non_key_columns = ", ".join(column for column in rows.columns if column not in keys)
    days = aggregate_by(
        rows,
        keys,
        members=f"collect_list(struct({non_key_columns}))",
        **{price: f"sort_array(collect_list({price}))" for price in price_columns},
    )
    return _with_merged_windows(days, calendar, price_columns).selectExpr(
        *BOND_DAY_KEY,
        "members",
        *(f"{median_expr(price)} AS {price}_day" for price in price_columns),
        *(f"{median_expr(f'{price}_9')} AS {price}_window" for price in price_columns),
        *(f"BIGINT(size({price}_9)) AS {price}_trades" for price in price_columns),
    )


def _with_merged_windows(
    days: DataFrame, calendar: Calendar, array_columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_9`, the sorted elements of each array column over the bond-day's window."""
    # Replicate days near a chunk boundary into the adjacent chunk, whose windows include them.
    first_chunk, own_chunk, last_chunk = (
        f"(idx + {offset}) DIV {_CHUNK_TRADING_DAYS}"
        for offset in (-WINDOW_RADIUS, 0, WINDOW_RADIUS)
    )
    replicated = with_columns(
        calendar.with_positions(days),
        stretch=f"explode(sequence({first_chunk}, {last_chunk}))",
    )
    window = f"OVER (PARTITION BY cusip_id, stretch {NINE_DAY_FRAME})"
    merge_exprs = {
        f"{name}_9": f"sort_array(flatten(collect_list({name}) {window}))"
        for name in array_columns
    }
    return with_columns(replicated, **merge_exprs).filter(f"stretch = {own_chunk}")


def _expand_window_days(centres: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand each `centre` bond-day into the dates included in each `scope` (day or window)."""
    days = build_bond_day_windows(centres, calendar).selectExpr(
        "cusip_id",
        "trd_exctn_dt AS centre",
        "explode(sequence(window_start, window_end)) AS trd_exctn_dt",
    )
    scope_expr = (
        "explode(IF(trd_exctn_dt = centre, array('day', 'window'), array('window')))"
    )
    return with_columns(days, scope=scope_expr)


def _count_by_price_band(
    rows: DataFrame, keys: Sequence[str], price_columns: Sequence[str]
) -> DataFrame:
    """Count rows (`size`) and the `trades` of each price `series`, per `keys` and price `band`."""
    count_entries = ", ".join(f"'{price}', count({price})" for price in price_columns)
    banded = with_columns(rows, band=_PRICE_BAND)
    grouped = aggregate_by(
        banded, [*keys, "band"], size="count(*)", counts=f"map({count_entries})"
    )
    return grouped.selectExpr(
        "* EXCEPT (counts)", "explode(counts) AS (series, trades)"
    )


def _compute_medians_by_selection(
    rows: DataFrame, members: DataFrame, price_columns: Sequence[str]
) -> DataFrame:
    """Compute medians by histogram-based selection for centre dates in `members` that have rows."""
    band_lookup = _find_median_bands(
        _count_by_price_band(rows, BOND_DAY_KEY, price_columns), members
    )
    median_bands = materialize(band_lookup, largest="coalesce(max(size), 0)")
    price_counts = _count_by_price_band(rows, PRICE_LEVEL, price_columns)
    prices_in_band = join_on(
        price_counts, median_bands.lookup, [*BOND_DAY_KEY, "series", "band"]
    )
    candidates = prices_in_band.select(
        *_MEDIAN_KEY, "band", "below", "total", "rptd_pr", "trades"
    )
    band_ordering = Ordering([*_MEDIAN_KEY, "band"], ["rptd_pr"])
    cumulative = with_running_totals(
        candidates,
        band_ordering.measured(candidates, median_bands.figures["largest"]),
        ["trades"],
    )
    aggregates = {}
    for price in price_columns:
        for scope in ("day", "window"):
            condition = f"series = '{price}' AND scope = '{scope}'"
            lower, upper = (
                f"min(IF({condition} AND 2 * (below + trades_so_far) {operator} total, rptd_pr, NULL))"
                for operator in (">=", ">")
            )
            aggregates[f"{price}_{scope}"] = f"{lower} / 2 + {upper} / 2"
        aggregates[f"{price}_trades"] = f"max(IF(series = '{price}', total, 0))"
    keys = ["cusip_id", "centre AS trd_exctn_dt"]
    medians = aggregate_by(cumulative, keys, traded="any(scope = 'day')", **aggregates)
    return medians.filter("traded").drop("traded")


def _find_median_bands(daily_counts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the price bands containing each median's middle values, for each contributing day.

    `total` is the median's trade count, `below` is the number of those trades in lower bands, and
    `size` is the band's row count.
    """
    band_counts = aggregate_by(
        join_on(daily_counts, members, BOND_DAY_KEY).repartition(*_MEDIAN_KEY),
        [*_MEDIAN_KEY, "band"],
        trades="sum(trades)",
        size="sum(size)",
    )
    cumulative = with_running_totals(
        band_counts, Ordering(_MEDIAN_KEY, ["band"]), ["trades"]
    )
    band_offsets = with_columns(
        cumulative, below="trades_so_far - trades", total="trades_total"
    )
    matching_bands = band_offsets.filter(
        "total BETWEEN 2 * below AND 2 * trades_so_far"
    )
    median_bands = matching_bands.select(*_MEDIAN_KEY, "band", "below", "total", "size")
    return join_on(median_bands, members, ["cusip_id", "centre", "scope"])
