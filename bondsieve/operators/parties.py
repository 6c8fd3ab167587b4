"""Counterparty handling for the academic feed: give-up ids, wash trades and locked-in trades."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns
from bondsieve.functions.trades import IS_LOCKED_IN

IS_WASH = "(rptg_party_id = cntra_party_id)"


def apply_give_ups(reports: DataFrame, give_up_columns: Mapping[str, str]) -> DataFrame:
    """Replace each party id with its give-up id (the dealer a clearing firm acts for), if set."""
    return with_columns(
        reports,
        **{
            party: f"IF({give_up} != '', {give_up}, {party})"
            for party, give_up in give_up_columns.items()
        },
    )


def drop_wash_trades(trades: DataFrame) -> DataFrame:
    """Drop trades where the reporting party is also the counterparty."""
    return trades.filter(f"NOT {IS_WASH}")


def add_locked_in_sides(trades: DataFrame) -> DataFrame:
    """Add the opposite-side report of each locked-in trade, as its counterparty need not file."""
    sides = trades.selectExpr(
        "*",
        f"explode(IF({IS_LOCKED_IN}, array(false, true), array(false))) AS _mirrored",
    )
    return with_columns(
        sides,
        rptg_party_id="IF(_mirrored, cntra_party_id, rptg_party_id)",
        cntra_party_id="IF(_mirrored, rptg_party_id, cntra_party_id)",
        rpt_side_cd="IF(_mirrored, IF(rpt_side_cd = 'B', 'S', 'B'), rpt_side_cd)",
    ).drop("_mirrored")
