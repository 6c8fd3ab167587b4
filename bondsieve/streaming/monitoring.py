"""Hourly message counts for the enhanced feed, with resent messages deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondsieve.functions.dates import REPORT_TIMESTAMP
from bondsieve.functions.frames import aggregate_by
from bondsieve.operators.joins import join_on
from bondsieve.storage.live import TableChange, LiveTables, slot_expr, with_slots
from bondsieve.streaming.merging import start_merge_stream

HOURLY_COUNTS_TABLE = "hourly_counts"

_MESSAGES_TABLE = "messages"
_MESSAGE_COLUMNS = ("msg_seq_nb", "cusip_id", "trc_st", "asof_cd")

HOURLY_COUNTS_INPUT_COLUMNS = ("trd_rpt_dt", "trd_rpt_tm", *_MESSAGE_COLUMNS)


def start_hourly_counts(
    reports: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `hourly_counts` table of messages, amendments and late trades by filing hour.

    Late data is never dropped: all messages are retained in an append-only table.
    """
    timestamped_df = reports.selectExpr(
        f"{REPORT_TIMESTAMP} AS filed", *_MESSAGE_COLUMNS
    )
    return start_merge_stream(
        timestamped_df.filter("filed IS NOT NULL").fillna(""),
        store_dir,
        _merge_hourly_counts,
        every,
    )


def _merge_hourly_counts(
    tables: LiveTables, messages: DataFrame
) -> dict[str, TableChange]:
    batch = with_slots(messages.distinct(), _hour_slot_expr("filed"))
    existing_messages = tables.read_like(_MESSAGES_TABLE, batch.frame, batch.slots)
    new_messages = join_on(batch.frame, existing_messages, messages.columns, "anti")
    hourly_counts = aggregate_by(
        existing_messages.union(new_messages),
        ["window(filed, '1 hour')"],
        messages="count(*)",
        amendments="count_if(trc_st IN ('X', 'C', 'W', 'R', 'Y') OR asof_cd = 'R')",
        late_trades="count_if(trc_st = 'T' AND asof_cd = 'A')",
    ).selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    return {
        _MESSAGES_TABLE: TableChange(new_messages, _hour_slot_expr("filed")),
        HOURLY_COUNTS_TABLE: TableChange(
            hourly_counts, _hour_slot_expr("hour_start"), batch.slots
        ),
    }


def _hour_slot_expr(timestamp: str) -> str:
    epoch_hours = f"floor(unix_seconds({timestamp}) / 3600)"
    return slot_expr(
        f"date_from_unix_date(floor({epoch_hours} / 24))", f"pmod({epoch_hours}, 24)"
    )
