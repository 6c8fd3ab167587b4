"""Point-in-time bond symbols and issuers. Windows have at most two rows per bond and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.trades import HAS_BOND


def build_name_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of symbol and issuer from dated bond files.

    `valid_to` is exclusive. If files for the same date conflict on a bond, the greatest
    (symbol, issuer) pair is used.
    """
    snapshots = aggregate_by(
        listings.filter(f"{HAS_BOND} AND file_date IS NOT NULL"),
        ["cusip_id", "file_date"],
        name="max(struct(bond_sym_id, issuer_nm))",
    )
    window = "OVER (PARTITION BY cusip_id ORDER BY file_date)"
    changes = with_columns(
        snapshots,
        is_new=f"NOT name <=> lag(name) {window}",
        earlier=f"row_number() {window} - 1",
        listings="count(*) OVER (PARTITION BY cusip_id)",
    ).filter("is_new")
    return changes.selectExpr(
        "cusip_id",
        "file_date AS valid_from",
        f"lead(file_date) {window} AS valid_to",
        "name.*",
        f"coalesce(lead(earlier) {window}, listings) - earlier AS snapshots",
    )


def with_names(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Add the symbol, issuer and `named_since` as of each bond-day, without look-ahead.

    This is a backward as-of join: the tables are unioned and the latest version is forward-filled.
    """
    versions = history.selectExpr(
        "cusip_id",
        "valid_from AS trd_exctn_dt",
        "struct(bond_sym_id, issuer_nm, valid_from AS named_since) AS version",
    )
    timeline = with_columns(
        daily.unionByName(versions, allowMissingColumns=True),
        known="last(version, true) OVER (PARTITION BY cusip_id ORDER BY trd_exctn_dt)",
    )
    return timeline.filter("version IS NULL").selectExpr(*daily.columns, "known.*")
