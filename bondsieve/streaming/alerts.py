"""Streaming alerts for price spikes and for interdealer trades reported by only one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondsieve.functions.dates import REPORT_TIMESTAMP
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import IS_LOCKED_IN, is_dealer
from bondsieve.operators import academic_post
from bondsieve.operators.interdealer import LOT_KEY
from bondsieve.operators.joins import join_on
from bondsieve.operators.medians import crowded_months
from bondsieve.operators.parties import IS_WASH
from bondsieve.operators.prices import DEFAULT_CUTOFF, SIZED_TICK, find_spikes
from bondsieve.storage.live import (
    ACADEMIC_SLOT,
    TableChange,
    LiveTables,
    slot_expr,
    with_slots,
)
from bondsieve.streaming.merging import start_merge_stream

SPIKES_TABLE = "spikes"
UNCONFIRMED_TABLE = "unconfirmed"

CONFIRMATION_SECONDS = 900

CONFIRMATION_INPUT_COLUMNS = (
    "rec_ct_nb",
    *LOT_KEY,
    "rpt_side_cd",
    *academic_post.GIVE_UP_IDS,
    *academic_post.GIVE_UP_IDS.values(),
    "trd_st_cd",
    "asof_cd",
    "lckd_in_fl",
    "trd_rpt_dt",
    "trd_rpt_tm",
)

_LAST_TRADES_TABLE = "last_trades"
_CONFIRMATIONS_TABLE = "confirmations"

_DAY_SLOT = slot_expr("trd_exctn_dt")
_REPORT_KEY = (*LOT_KEY, "rpt_side_cd", "rptg_party_id", "cntra_party_id")
_REPORT_EPOCH_SECONDS = "unix_seconds(trd_rpt_ts)"
_PERIOD_EXPR = f"floor({_REPORT_EPOCH_SECONDS} / {CONFIRMATION_SECONDS})"


def start_price_spikes(
    trades: DataFrame,
    store_dir: str,
    every: str | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> StreamingQuery:
    """Append each trade that the reversal filter rejects to `spikes` once the next trade arrives.

    Batches must contain complete execution dates in ascending order, or the query fails. Only the
    last two trades per bond are kept as state between batches.
    """

    def merge_spikes(tables: LiveTables, batch_df: DataFrame) -> dict[str, TableChange]:
        batch = with_slots(batch_df, _DAY_SLOT)
        state_slots = tables.slots(_LAST_TRADES_TABLE)
        if batch.slots and state_slots and min(batch.slots) <= max(state_slots):
            raise ValueError(
                f"trades of {min(batch.slots)} came after those of {max(state_slots)}"
            )
        ticks = tables.read_like(_LAST_TRADES_TABLE, batch.frame, state_slots).union(
            batch.frame
        )
        # The older of the two retained trades has no previous price, so it is never flagged again.
        spikes = find_spikes(ticks, crowded_months(batch.frame, batch.rows), cutoff)
        descending_order = ", ".join(
            f"{column} DESC NULLS FIRST" for column in SIZED_TICK[1:]
        )
        ranked_df = with_columns(
            ticks,
            age=f"row_number() OVER (PARTITION BY cusip_id ORDER BY {descending_order})",
        )
        return {
            SPIKES_TABLE: TableChange(spikes, _DAY_SLOT),
            _LAST_TRADES_TABLE: TableChange(
                ranked_df.filter("age <= 2").drop("age"), _DAY_SLOT, state_slots
            ),
        }

    return start_merge_stream(
        trades.selectExpr(*SIZED_TICK), store_dir, merge_spikes, every, cutoff=cutoff
    )


def start_unconfirmed_reports(
    reports: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `unconfirmed` table of academic interdealer reports with no counterparty match.

    A match is a report with the side and parties swapped, filed within fifteen minutes. It may
    arrive in any later batch, at which point the unconfirmed report is removed from the table.
    """
    input_df = reports.selectExpr(*CONFIRMATION_INPUT_COLUMNS)
    return start_merge_stream(input_df, store_dir, _merge_unconfirmed, every)


def _merge_unconfirmed(
    tables: LiveTables, reports: DataFrame
) -> dict[str, TableChange]:
    batch = with_slots(_filter_two_sided_reports(reports), ACADEMIC_SLOT)
    # Per key and 15-minute period, the earliest and latest reports cover every possible match.
    # Each report is therefore compared with at most three rows, however many duplicates there are.
    confirmations = aggregate_by(
        with_columns(
            batch.frame,
            rpt_side_cd="IF(rpt_side_cd = 'B', 'S', 'B')",
            rptg_party_id="cntra_party_id",
            cntra_party_id="rptg_party_id",
        ),
        [*_REPORT_KEY, f"{_PERIOD_EXPR} AS period"],
        earliest=f"min({_REPORT_EPOCH_SECONDS})",
        latest=f"max({_REPORT_EPOCH_SECONDS})",
    )
    all_confirmations = aggregate_by(
        tables.read_like(_CONFIRMATIONS_TABLE, confirmations, batch.slots).union(
            confirmations
        ),
        [*_REPORT_KEY, "period"],
        earliest="min(earliest)",
        latest="max(latest)",
    )
    pending_reports = tables.read_like(
        UNCONFIRMED_TABLE, batch.frame, batch.slots
    ).union(batch.frame)
    unconfirmed = join_on(
        with_columns(pending_reports, period=_PERIOD_EXPR),
        with_columns(
            all_confirmations, period="explode(array(period - 1, period, period + 1))"
        ),
        [*_REPORT_KEY, "period"],
        "anti",
        f"{_REPORT_EPOCH_SECONDS} BETWEEN earliest - {CONFIRMATION_SECONDS} AND latest + {CONFIRMATION_SECONDS}",
    )
    return {
        UNCONFIRMED_TABLE: TableChange(
            unconfirmed.drop("period"), ACADEMIC_SLOT, batch.slots
        ),
        _CONFIRMATIONS_TABLE: TableChange(confirmations, ACADEMIC_SLOT),
    }


def _filter_two_sided_reports(reports: DataFrame) -> DataFrame:
    """Keep original reports of trades that the counterparty dealer must also report."""
    two_sided_df = academic_post.trades(reports).filter(
        f"""trd_st_cd = 'T' AND rpt_side_cd IN ('B', 'S') AND NOT {IS_LOCKED_IN} AND NOT {IS_WASH}
            AND {is_dealer("rptg_party_id")} AND {is_dealer("cntra_party_id")}"""
    )
    timestamped_df = two_sided_df.selectExpr(
        "rec_ct_nb", *_REPORT_KEY, f"{REPORT_TIMESTAMP} AS trd_rpt_ts"
    )
    return timestamped_df.filter("trd_rpt_ts IS NOT NULL")
