"""The two price filters, which remove data entry errors.

The *reversal filter* drops a spike: a price that jumps by more than the cutoff and reverts on the
bond's next trade. The *median filter* then drops prices that deviate by more than the cutoff from
the daily median or from the median over the surrounding nine trading days.

Both filters depend only on a trade's *tick*: its bond, date, time and price. They therefore run on
these four columns, and the full rows are joined only to the few rejected ticks, using a Bloom join.
A tick uniquely identifies a spike, because a trade adjacent to an equal price is never a spike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.calendar import MONTH_START, Calendar
from bondsieve.operators.joins import join_on, semi_join
from bondsieve.operators.medians import (
    Medians,
    crowded_months,
    compute_medians,
    with_medians,
)
from bondsieve.operators.ordering import (
    BLOCK_COLUMN,
    Ordering,
    build_lag_lead_transform,
    get_max_group_rows,
    in_blocks,
    with_neighbours,
    with_row_numbers,
)
from bondsieve.operators.sieve import bloom_join
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.storage.scratch import Materialized, is_broadcastable, materialize

# The maximum relative price deviation that both filters accept.
DEFAULT_CUTOFF = 0.1

TICK = (*BOND_DAY_KEY, "trd_exctn_tm", "rptd_pr")
SIZED_TICK = (*TICK, "entrd_vol_qt")

TRADES_PER_STRETCH = 50_000

TickStore = Callable[[Callable[[], DataFrame], str, Sequence[str]], DataFrame]
"""Takes a tick builder, a bucket column and sort columns, and returns the persisted ticks."""


@dataclass(frozen=True)
class FilteredTrades:
    """The result of both price filters: the `tested` trades and their `rejected_ticks`.

    `figures` holds the input row count and the rows dropped and remaining per screen and filter.
    """

    tested: DataFrame
    rejected_ticks: Materialized
    figures: dict[str, int]

    @property
    def trades(self) -> DataFrame:
        """The trades that pass both filters."""
        return bloom_join(self.tested, self.rejected_ticks, TICK, "anti")

    @property
    def rejects(self) -> DataFrame:
        """The rejected trades, with `dropped_by` set to 'reversal' or 'median'."""
        return bloom_join(self.tested, self.rejected_ticks, TICK)


def is_spike(cutoff: float) -> str:
    """Return a SQL predicate: the price jumps from `price_before` and reverts at `price_after`."""
    price_return = "(try_divide(rptd_pr, price_before) - 1)"
    next_return = "(try_divide(price_after, rptd_pr) - 1)"
    net_return = f"(1 + {price_return}) * (1 + {next_return}) - 1"
    return f"coalesce(abs({price_return}) > {cutoff}D AND abs({net_return}) < {cutoff}D, false)"


def is_near(median_columns: Sequence[str], cutoff: float) -> str:
    """Return a SQL predicate: the price is within the cutoff of every median. Null or 0 fails."""
    conditions = (
        f"abs(try_divide(rptd_pr, {median}) - 1) <= {cutoff}D"
        for median in median_columns
    )
    return f"coalesce({' AND '.join(conditions)}, false)"


def find_spikes(
    ticks: DataFrame, crowded: DataFrame | None, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the spikes in `ticks` with adjacent prices. `crowded` lists the skewed bond-months."""
    offsets = {"price_before": -1, "price_after": 1}
    spikes = with_neighbours(
        *_build_trade_ordering(ticks, crowded), "rptd_pr", offsets, is_spike(cutoff)
    )
    return spikes.drop("month_start")


def compute_price_changes(trades: DataFrame) -> DataFrame:
    """Number each bond's trades and compute their current, lagged and lead returns."""
    ticks = trades.selectExpr(*TICK)
    numbered = with_row_numbers(
        *_build_trade_ordering(ticks, crowded_months(ticks)), "trade_no"
    )
    # Replicate trades near a chunk boundary to the adjacent chunk, which needs them for lag/lead.
    first_chunk, own_chunk, last_chunk = (
        f"(trade_no + {offset}) DIV {TRADES_PER_STRETCH}" for offset in (-1, 0, 2)
    )
    adjacent = with_neighbours(
        with_columns(
            numbered, stretch=f"explode(sequence({first_chunk}, {last_chunk}))"
        ),
        Ordering(["cusip_id", "stretch"], ["trade_no"]),
        "rptd_pr",
        {"second_before": -2, "before": -1, "after": 1},
    )
    return adjacent.filter(f"stretch = {own_chunk}").selectExpr(
        "cusip_id",
        "trade_no",
        "trd_exctn_dt",
        "trd_exctn_tm",
        "rptd_pr",
        "try_divide(rptd_pr, before) - 1 AS price_change",
        "try_divide(before, second_before) - 1 AS price_change_lag",
        "try_divide(after, rptd_pr) - 1 AS price_change_lead",
    )


def apply_reversal_filter(
    trades: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Drop spikes in a single pass, comparing each trade with its unfiltered neighbours."""
    spikes = find_spikes(trades.selectExpr(*TICK), crowded_months(trades), cutoff)
    return bloom_join(trades, materialize(spikes), TICK, "anti")


def apply_median_filter(
    trades: DataFrame, holidays: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add `median_price` and `median_9`, and keep the trades within the cutoff of both."""
    return with_medians(trades, holidays).filter(
        is_near(["median_9", "median_price"], cutoff)
    )


def filter_prices(
    trades: DataFrame,
    holidays: DataFrame,
    cutoff: float = DEFAULT_CUTOFF,
    screens: Mapping[str, str] | None = None,
    store: TickStore | None = None,
) -> FilteredTrades:
    """Apply the reversal filter, then the median filter with medians over the remaining trades.

    Only trades that pass all `screens` (named SQL predicates) are tested. A few columns of
    `trades` are scanned several times, so it should be a persisted table. For large tables,
    `store` persists the ticks by bond and month, so that runs with another cutoff can reuse them.
    """
    screen_predicate = "true"
    count_exprs = {"before_price_filters": "count(*)"}
    for name, condition in (screens or {}).items():
        screen_predicate += f" AND ({condition})"
        count_exprs[f"after_{name}"] = f"count_if({screen_predicate})"
    # A single aggregation by bond-month yields all these metrics and detects skewed months.
    compute_month_counts = partial(
        materialize,
        aggregate_by(
            trades,
            ["cusip_id", MONTH_START],
            tested=f"count_if({screen_predicate})",
            **count_exprs,
        ),
        largest="coalesce(max(tested), 0)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    spark = trades.sparkSession
    month_counts, calendar = run_concurrently(
        spark, [compute_month_counts, partial(Calendar, holidays)]
    )
    skewed_months = None
    max_group_rows = get_max_group_rows(spark)
    if month_counts.figures["largest"] > max_group_rows:
        oversized = month_counts.frame.filter(f"tested > {max_group_rows}").select(
            "cusip_id", "month_start"
        )
        skewed_months = materialize(oversized).lookup

    screened = trades.filter(screen_predicate)
    store = None if is_broadcastable(trades) else store
    ticks_with_medians = compute_despiked_medians(
        screened, calendar, skewed_months, {"calm": cutoff}, store
    ).per_row()
    outliers = ticks_with_medians.filter(
        f"calm IS NULL OR NOT {is_near(['calm_window', 'calm_day'], cutoff)}"
    )
    reason_expr = "IF(calm <=> rptd_pr, 'median', 'reversal') AS dropped_by"
    rejected = materialize(
        aggregate_by(outliers, [*TICK, reason_expr], copies="count(*)"),
        spikes="count_if(dropped_by = 'reversal')",
        trades="coalesce(sum(copies), 0)",
    )

    remaining = [month_counts.figures[name] for name in count_exprs]
    remaining += [
        remaining[-1] - rejected.figures["spikes"],
        remaining[-1] - rejected.figures["trades"],
    ]
    metrics = {"before_price_filters": remaining[0]}
    for step, name in enumerate([*(screens or {}), "price_reversal", "median"]):
        metrics |= {
            f"{name}_dropped": remaining[step] - remaining[step + 1],
            f"after_{name}": remaining[step + 1],
        }
    return FilteredTrades(
        screened, replace(rejected, frame=rejected.frame.drop("copies")), metrics
    )


def compute_despiked_medians(
    trades: DataFrame,
    calendar: Calendar,
    crowded: DataFrame | None,
    cutoffs: Mapping[str, float],
    store: TickStore | None = None,
) -> Medians:
    """Compute tick medians over one price column per named cutoff, with its spikes set to null."""
    ticks, ordering = _build_trade_ordering(trades.selectExpr(*TICK), crowded)
    partition_ticks = partial(in_blocks, ticks, ordering)
    partitioned = (
        partition_ticks()
        if store is None
        else store(partition_ticks, BLOCK_COLUMN, ordering.order)
    )
    with_lag_lead = build_lag_lead_transform(
        partitioned, ordering, "rptd_pr", "price_before", "price_after"
    )
    despiked_exprs = [
        f"IF({is_spike(cutoff)}, NULL, rptd_pr) AS {name}"
        for name, cutoff in cutoffs.items()
    ]

    def with_despiked_prices(df: DataFrame) -> DataFrame:
        return with_lag_lead(df).selectExpr(*TICK, BLOCK_COLUMN, *despiked_exprs)

    return compute_medians(
        partitioned, calendar, crowded, list(cutoffs), with_despiked_prices
    )


def find_spikes_iteratively(
    trades: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the reversal filter to convergence; return the spikes, with their pass in `dropped_in`.

    Outliers can mask each other, so dropping one may expose the next. Only a trade adjacent to a
    dropped trade has a new neighbour, and both its neighbours are at most two positions from a
    dropped trade. So the trades are numbered once, and each later pass sorts only those rows.
    """
    ticks = trades.selectExpr(*SIZED_TICK)
    skewed_months = crowded_months(ticks)
    spikes = materialize(find_spikes(ticks, skewed_months, cutoff))
    affected = semi_join(ticks, spikes.lookup, ["cusip_id"])
    numbered = materialize(
        with_row_numbers(*_build_trade_ordering(affected, skewed_months), "trade_no")
    ).frame
    columns = [*SIZED_TICK, "trade_no"]
    position_key = ["cusip_id", "trade_no"]
    dropped = join_on(numbered, spikes.lookup, TICK, "semi").selectExpr(
        *columns, "1 AS dropped_in"
    )
    for iteration in count(2):
        if not spikes.rows:
            break
        dropped = materialize(dropped).frame
        offsets = semi_join(dropped, spikes.lookup, ["cusip_id"]).selectExpr(
            *position_key, "explode(sequence(-2, 2)) AS step"
        )
        gaps = aggregate_by(
            offsets, ["cusip_id", "trade_no + step AS trade_no"], gap="min(abs(step))"
        )
        neighbour_positions = materialize(gaps.filter("gap > 0")).lookup
        neighbours = materialize(
            join_on(numbered.select(*columns), neighbour_positions, position_key)
        )
        candidates = find_spikes(
            neighbours.frame, crowded_months(neighbours.frame, neighbours.rows), cutoff
        )
        spikes = materialize(candidates.filter("gap = 1"))
        dropped = dropped.union(spikes.frame.selectExpr(*columns, f"{iteration}"))
    return dropped.drop("trade_no")


def sweep_cutoffs(
    trades: DataFrame, holidays: DataFrame, percentages: Sequence[int] = (2, 5, 10, 20)
) -> DataFrame:
    """Count the trades that both filters drop and keep at each cutoff.

    The cutoffs share all shuffles: each only adds a price column with its spikes set to null.
    """
    skewed_months = crowded_months(trades)
    cutoffs = {f"calm_{percent}": percent / 100 for percent in percentages}
    ticks_with_medians = compute_despiked_medians(
        trades, Calendar(holidays), skewed_months, cutoffs
    ).per_row()

    daily_aggs = {"trades": "count(*)"}
    total_aggs = {}
    stack_rows = []
    for percent, (name, cutoff) in zip(percentages, cutoffs.items(), strict=True):
        spikes_col, kept_col, days_col = (
            f"{metric}_{percent}" for metric in ("spikes", "kept", "days")
        )
        within_cutoff = is_near([f"{name}_window", f"{name}_day"], cutoff)
        daily_aggs[spikes_col] = f"count(rptd_pr) - count({name})"
        daily_aggs[kept_col] = f"count({name}) FILTER (WHERE {within_cutoff})"
        total_aggs[days_col] = f"count_if({kept_col} > 0)"
        stack_rows.append(
            f"{percent}, {spikes_col}, trades - {spikes_col} - {kept_col}, {kept_col}, {days_col}"
        )
    total_aggs |= {metric: f"coalesce(sum({metric}), 0)" for metric in daily_aggs}
    return aggregate_by(
        aggregate_by(ticks_with_medians, BOND_DAY_KEY, **daily_aggs), [], **total_aggs
    ).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (cutoff_pct, reversal_dropped, median_dropped, kept, bond_days)"
    )


def _build_trade_ordering(
    ticks: DataFrame, crowded: DataFrame | None
) -> tuple[DataFrame, Ordering]:
    """Order each bond's ticks by date, time, price and any remaining columns, in monthly blocks."""
    sort_columns = [
        *TICK[1:],
        *(column for column in ticks.columns if column not in TICK),
    ]
    ordering = Ordering(
        ["cusip_id"], sort_columns, blocks=["month_start"], crowded=crowded
    )
    return ticks.selectExpr("*", MONTH_START), ordering
