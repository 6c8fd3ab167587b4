"""Incrementally update the enhanced feed's bond-day table as deliveries of reports arrive.

After each delivery the table matches a full recompute over all reports so far, but only the data
that the delivery can affect is recomputed:

1. Report cleaning is local to a bond-day, so it is rerun for the bond-days with new reports.
2. Their trades are adjacent to those of the bond's previous and next traded days, where the
   reversal filter's result may now change.
3. Any of these days can shift the surrounding nine-day medians, so all days in that window are
   repriced. This in turn needs the same two levels of surrounding days as read-only context.

Only the trades and prices that differ from the stored ones are written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bondsieve import schemas
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, repeat_rows, aggregate_by
from bondsieve.functions.trades import is_regular
from bondsieve.operators import enhanced
from bondsieve.operators.calendar import NINE_DAY_FRAME, Calendar
from bondsieve.operators.daily import daily_prices
from bondsieve.operators.joins import join_on, semi_join
from bondsieve.operators.prices import DEFAULT_CUTOFF, SIZED_TICK, filter_prices
from bondsieve.schemas import BOND_DAY_KEY
from bondsieve.sources.tables import require_columns
from bondsieve.storage.live import (
    ENHANCED_SLOT,
    SLOTS_PER_BUCKET,
    TableChange,
    LiveTables,
    SlottedRows,
    with_slots,
)
from bondsieve.storage.scratch import materialize

DAILY_PRICES_TABLE = "daily_prices"

_REPORTS_TABLE = "reports"
_TRADES_TABLE = "trades"
_TRADED_DAYS_TABLE = "traded_days"


def apply_delivery(
    store_dir: str,
    delivery_number: int,
    reports: DataFrame,
    holidays: DataFrame,
    cutoff: float = DEFAULT_CUTOFF,
) -> LiveTables:
    """Merge a delivery into the `daily_prices` table, unless it has already been applied.

    `count_changed_in` is the last delivery that inserted the row or changed its trade count.
    All deliveries to the same `store_dir` must use the same holidays and cutoff.
    """
    tables = LiveTables(reports.sparkSession, store_dir, cutoff=cutoff)
    label = f"delivery-{delivery_number}"
    if label in tables.applied:
        return tables
    schema = schemas.ENHANCED_REPORTS
    reports = require_columns(reports, schema, label).selectExpr(*schema)
    touched = with_slots(reports.selectExpr(*BOND_DAY_KEY).distinct(), ENHANCED_SLOT)
    recompute_trades = partial(_recompute_transactions, tables, reports, touched)
    if tables.applied:
        find_scope = partial(_find_recompute_scope, tables, touched, holidays)
        cleaned, scope = run_concurrently(
            reports.sparkSession, [recompute_trades, find_scope]
        )
    else:
        cleaned, scope = recompute_trades(), None

    def recompute_prices() -> dict[str, TableChange]:
        if scope is None:
            return {
                DAILY_PRICES_TABLE: TableChange(
                    _compute_daily_prices(cleaned, holidays, cutoff, delivery_number),
                    ENHANCED_SLOT,
                )
            }
        unchanged = scope.lookup.filter("NOT touched")
        context = join_on(
            tables.read(_TRADES_TABLE, scope.slots), unchanged, BOND_DAY_KEY, "semi"
        )
        prices = _compute_daily_prices(
            materialize(context.union(cleaned)).frame, holidays, cutoff, delivery_number
        )
        return _diff_prices(tables, prices, scope)

    traded_days = cleaned.selectExpr(*BOND_DAY_KEY).distinct()
    update_tasks = [
        recompute_prices,
        partial(_diff_affected_days, tables, _TRADES_TABLE, cleaned, touched),
        partial(_diff_affected_days, tables, _TRADED_DAYS_TABLE, traded_days, touched),
    ]
    changes = {_REPORTS_TABLE: TableChange(reports, ENHANCED_SLOT)}
    for update in run_concurrently(reports.sparkSession, update_tasks):
        changes |= update
    tables.commit(label, changes)
    return tables


def _recompute_transactions(
    tables: LiveTables, reports: DataFrame, touched: SlottedRows
) -> DataFrame:
    """Recompute the transactions of the touched bond-days from their existing and new reports."""
    existing_reports = tables.read_like(_REPORTS_TABLE, reports, touched.slots)
    all_reports = join_on(
        existing_reports, touched.lookup, BOND_DAY_KEY, "semi"
    ).unionByName(reports)
    if tables.applied:
        all_reports = materialize(all_reports).frame
    is_regular_expr = f"{is_regular(schemas.ENHANCED)} AS is_regular"
    return materialize(
        enhanced.transactions(all_reports).selectExpr(*SIZED_TICK, is_regular_expr)
    ).frame


def _compute_daily_prices(
    trades: DataFrame, holidays: DataFrame, cutoff: float, delivery_number: int
) -> DataFrame:
    valid_trades = filter_prices(trades, holidays, cutoff).trades
    return with_columns(
        daily_prices(valid_trades.filter("is_regular")),
        count_changed_in=f"{delivery_number:d}",
    )


def _find_recompute_scope(
    tables: LiveTables, touched: SlottedRows, holidays: DataFrame
) -> SlottedRows:
    """Find the bond-days whose trades are needed; `repriced` flags those that may change."""
    buckets = {slot // SLOTS_PER_BUCKET for slot in touched.slots}
    slots = [
        slot
        for slot in tables.slots(_TRADED_DAYS_TABLE)
        if slot // SLOTS_PER_BUCKET in buckets
    ]
    traded_days = semi_join(
        tables.read(_TRADED_DAYS_TABLE, slots), touched.lookup, ["cusip_id"]
    )
    untouched = join_on(traded_days, touched.lookup, BOND_DAY_KEY, "anti")
    days = with_columns(untouched, touched="false").union(
        with_columns(touched.frame, touched="true")
    )
    # A touched day may have lost all its trades, so the days on either side must count as adjacent:
    # `turn` increases by two per untouched day, and touched days take the odd values in between.
    running_window = "OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)"
    indexed_days = with_columns(
        Calendar(holidays).with_positions(days),
        turn=f"2 * count_if(NOT touched) {running_window} + INT(touched)",
    )
    adjacent_frame = "ORDER BY turn RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING"
    for flag, source_flag, frame in [
        ("retested", "touched", adjacent_frame),
        ("repriced", "retested", NINE_DAY_FRAME),
        ("in_a_median", "repriced", NINE_DAY_FRAME),
        ("needed", "in_a_median", adjacent_frame),
    ]:
        indexed_days = with_columns(
            indexed_days,
            **{flag: f"any({source_flag}) OVER (PARTITION BY cusip_id {frame})"},
        )
    required_days = indexed_days.filter("needed").selectExpr(
        *BOND_DAY_KEY, "touched", "repriced"
    )
    return with_slots(required_days, ENHANCED_SLOT)


def _diff_prices(
    tables: LiveTables, prices: DataFrame, scope: SlottedRows
) -> dict[str, TableChange]:
    """Return the minimal changes that update the repriced bond-days to the new `prices`."""
    repriced = scope.lookup.filter("repriced")
    new_prices = join_on(prices, repriced, BOND_DAY_KEY, "semi")
    stored_prices = join_on(
        tables.read(DAILY_PRICES_TABLE, scope.slots), repriced, BOND_DAY_KEY, "semi"
    )
    join_keys = [*BOND_DAY_KEY, "transaction_number"]
    last_changed = stored_prices.selectExpr(*join_keys, "count_changed_in AS since")
    updated_prices = with_columns(
        join_on(new_prices, last_changed, join_keys, "left"),
        count_changed_in="coalesce(since, count_changed_in)",
    )
    return _diff_rows(
        tables, DAILY_PRICES_TABLE, stored_prices, updated_prices.drop("since")
    )


def _diff_affected_days(
    tables: LiveTables, table: str, rows: DataFrame, touched: SlottedRows
) -> dict[str, TableChange]:
    """Return the minimal changes that replace the touched bond-days in `table` with `rows`."""
    if tables.slots(table).isdisjoint(touched.slots):
        return {table: TableChange(rows, ENHANCED_SLOT)}
    old_rows = join_on(
        tables.read(table, touched.slots), touched.lookup, BOND_DAY_KEY, "semi"
    )
    return _diff_rows(tables, table, old_rows, rows)


def _diff_rows(
    tables: LiveTables, table: str, old_rows: DataFrame, new_rows: DataFrame
) -> dict[str, TableChange]:
    """Return the changes that replace `old_rows` with `new_rows`, skipping unchanged rows.

    A tombstone deletes all duplicates of a row, so any that should remain are reinserted.
    """
    combined = with_columns(old_rows, is_new="false").unionByName(
        with_columns(new_rows, is_new="true")
    )
    counts = aggregate_by(
        combined, new_rows.columns, old="count_if(NOT is_new)", new="count_if(is_new)"
    )
    changed = with_slots(counts.filter("old != new"), ENHANCED_SLOT, mark="new < old")
    deletes = changed.frame.filter("new < old").select(new_rows.columns)
    inserts = repeat_rows(changed.frame, "IF(new < old, new, new - old)").select(
        new_rows.columns
    )
    return tables.striking(
        table, deletes, changed.marked, TableChange(inserts, ENHANCED_SLOT)
    )
