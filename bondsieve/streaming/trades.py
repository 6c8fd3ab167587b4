"""Streaming jobs that maintain tables of active trades and provisional daily bond prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.trades import HAS_POSITIVE_PRICE_AND_VOLUME, is_regular
from bondsieve.operators import academic_post, enhanced_post
from bondsieve.operators.daily import daily_prices
from bondsieve.operators.joins import join_on, anti_join
from bondsieve.schemas import BOND_DAY_KEY, ENHANCED
from bondsieve.storage.live import (
    ACADEMIC_SLOT,
    ENHANCED_SLOT,
    TableChange,
    LiveTables,
    SlottedRows,
    with_slots,
)
from bondsieve.storage.scratch import broadcast_if_small
from bondsieve.streaming.merging import start_merge_stream

TRADES_TABLE = "trades"
WITHDRAWALS_TABLE = "withdrawals"
DAILY_PRICES_TABLE = "daily_prices"

DAILY_PRICES_INPUT_COLUMNS = (
    *enhanced_post.MESSAGE_KEY,
    "trc_st",
    "trd_rpt_dt",
    "wis_fl",
    "spcl_trd_fl",
    "trdg_mkt_cd",
)

# Exclude all inter-dealer buys, since the matching sell may not have arrived yet.
_IS_PRICED = f"""{HAS_POSITIVE_PRICE_AND_VOLUME} AND {is_regular(ENHANCED)}
                 AND NOT (cntra_mp_id = 'D' AND rpt_side_cd = 'B')"""


def start_standing_trades(
    reports: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `trades` from academic post reports, matching the batch cleaning."""
    return start_merge_stream(reports, store_dir, _merge_academic, every)


def start_daily_prices(
    reports: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `daily_prices` from enhanced post reports, without price filters."""
    filtered_reports = reports.fillna("").filter(
        f"{enhanced_post.IS_WITHDRAWAL} OR {enhanced_post.IS_TRADE} AND {_IS_PRICED}"
    )
    keyed_reports = filtered_reports.selectExpr(
        *enhanced_post.MESSAGE_KEY, f"{enhanced_post.IS_TRADE} AS is_trade"
    )
    return start_merge_stream(keyed_reports, store_dir, _merge_enhanced, every)


def _merge_academic(tables: LiveTables, reports: DataFrame) -> dict[str, TableChange]:
    batch = with_slots(reports, ACADEMIC_SLOT, mark=academic_post.IS_WITHDRAWAL)
    withdrawals = academic_post.withdrawals(batch.frame)
    trades = _drop_withdrawn_trades(
        tables, academic_post.trades(batch.frame), withdrawals, batch
    )
    return _build_trade_changes(tables, trades, withdrawals, ACADEMIC_SLOT, batch)


def _merge_enhanced(tables: LiveTables, reports: DataFrame) -> dict[str, TableChange]:
    batch = with_slots(reports, ENHANCED_SLOT, mark="NOT is_trade")
    withdrawals = batch.frame.filter("NOT is_trade").drop("is_trade")
    reported_trades = batch.frame.filter("is_trade").drop("is_trade")
    trades = _drop_withdrawn_trades(tables, reported_trades, withdrawals, batch)
    trades_task = partial(
        _build_trade_changes, tables, trades, withdrawals, ENHANCED_SLOT, batch
    )
    prices_task = partial(_recompute_daily_prices, tables, trades, withdrawals, batch)
    trade_changes, price_changes = run_concurrently(
        reports.sparkSession, [trades_task, prices_task]
    )
    return trade_changes | price_changes


def _drop_withdrawn_trades(
    tables: LiveTables, trades: DataFrame, withdrawals: DataFrame, batch: SlottedRows
) -> DataFrame:
    """Drop the batch's trades that match a withdrawal from this or any earlier batch."""
    all_withdrawals = tables.read_like(
        WITHDRAWALS_TABLE, withdrawals, batch.slots
    ).unionByName(withdrawals)
    return anti_join(trades, all_withdrawals, withdrawals.columns)


def _build_trade_changes(
    tables: LiveTables,
    trades: DataFrame,
    withdrawals: DataFrame,
    slot: str,
    batch: SlottedRows,
) -> dict[str, TableChange]:
    """Build changes that delete withdrawn trades and append the batch's trades and withdrawals."""
    changes = tables.striking(
        TRADES_TABLE, withdrawals, batch.marked, TableChange(trades, slot)
    )
    return {**changes, WITHDRAWALS_TABLE: TableChange(withdrawals.distinct(), slot)}


def _recompute_daily_prices(
    tables: LiveTables, trades: DataFrame, withdrawals: DataFrame, batch: SlottedRows
) -> dict[str, TableChange]:
    """Re-aggregate the batch's bond-days, since subtracting would cause floating-point error."""
    affected_days = batch.frame.select(*BOND_DAY_KEY).distinct()
    stored_trades = tables.read_like(TRADES_TABLE, trades, batch.slots)
    for keys, how in [(affected_days, "semi"), (withdrawals.distinct(), "anti")]:
        stored_trades = join_on(
            stored_trades, broadcast_if_small(keys, batch.rows), keys.columns, how
        )
    price_change = TableChange(
        daily_prices(stored_trades.unionByName(trades)), ENHANCED_SLOT
    )
    return tables.striking(DAILY_PRICES_TABLE, affected_days, batch.slots, price_change)
