"""Mutable tables stored as plain Parquet.

A commit writes one new directory per table, then a manifest that lists, for every table, which
slots of which directories are current. The manifest is written atomically, so readers always see
a consistent snapshot of all tables, a failure leaves the last commit intact, and a replayed commit
can be detected by its label. Only one writer may run at a time.

A *slot* is a logical partition: one day of one bond bucket. Inserts are appended, and deletes are
appended as tombstones, which hide earlier rows with the same key at read time. A slot is rewritten
only once a quarter of its rows are deleted, so the amortized cost is at most three rows copied per
deleted row, regardless of slot size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.dates import date_to_number, number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.sieve import bloom_anti_join, bloom_join
from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import (
    Materialized,
    broadcast_if_small,
    materialize,
    observe_metrics,
)

BOND_BUCKETS = 16

_MANIFESTS_DIR = "manifests"
_MAX_FILTER_SLOTS = 1_000
_TOMBSTONES = "_strikes"
_MAX_DELETED_RATIO = 0.25
_IS_DELETED = "((_slot < _struck) IS TRUE)"

# A slot is a two-digit bucket followed by an eight-digit date. `_slot` prefixes the commit number.
SLOTS_PER_BUCKET = 10**8
_SLOTS_PER_CHANGE = 100 * SLOTS_PER_BUCKET
_STORED_SLOT = f"(_slot % {_SLOTS_PER_CHANGE})"


@dataclass(frozen=True)
class TableChange:
    """A write that removes a table's existing rows in the `replaced` slots, then appends `rows`.

    `slot` is the SQL expression for a row's slot, as returned by `slot_expr`.
    """

    rows: DataFrame
    slot: str
    replaced: Collection[int] = ()


def slot_expr(date: str, bucket: str = "0") -> str:
    """Return SQL for a row's slot. Null dates and dates outside years 1 to 9999 map to day 0."""
    day = f"IF(year({date}) BETWEEN 1 AND 9999, {date_to_number(date)}, 0)"
    return f"({bucket} * {SLOTS_PER_BUCKET}L + {day})"


_BOND_BUCKET = f"pmod(xxhash64(cusip_id), {BOND_BUCKETS})"
ACADEMIC_SLOT = slot_expr(number_to_date("trd_exctn_dt"), _BOND_BUCKET)
ENHANCED_SLOT = slot_expr("trd_exctn_dt", _BOND_BUCKET)


@dataclass(frozen=True)
class SlottedRows(Materialized):
    """Materialized rows, their distinct `slots`, and the subset of slots with `marked` rows."""

    slots: set[int]
    marked: set[int]


def with_slots(rows: DataFrame, slot_sql: str, mark: str = "false") -> SlottedRows:
    """Materialize `rows` and collect their distinct slots, a set bounded by the date range."""
    materialized = materialize(
        with_columns(rows, _slot=slot_sql),
        slots="to_json(collect_set(_slot))",
        marked=f"to_json(collect_set(IF({mark}, _slot, NULL)))",
    )
    slots, marked_slots = (
        set(json.loads(materialized.figures[name])) for name in ("slots", "marked")
    )
    return SlottedRows(
        materialized.frame.drop("_slot"), materialized.rows, {}, slots, marked_slots
    )


class LiveTables:
    """The tables in one directory, as of the latest commit.

    A writer passes the `settings` that determine the tables' contents. A ValueError is raised if
    the tables were built with different settings.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: Any) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._manifest = {
            "change": 0,
            "settings": settings,
            "applied": [],
            "tables": {},
        }
        if manifests := self._folder.entries(_MANIFESTS_DIR):
            self._manifest = self._folder.read_json(f"{_MANIFESTS_DIR}/{manifests[-1]}")
            if self._manifest.get("buckets") != BOND_BUCKETS:
                raise ValueError(
                    f"{folder} is laid out for another version; build it again"
                )
        if settings and settings != self._manifest["settings"]:
            raise ValueError(
                f"{folder} was made with {self._manifest['settings']}, not {settings}"
            )

    @property
    def applied(self) -> list[str]:
        """The labels of the applied commits, oldest first."""
        return list(self._manifest["applied"])

    def slots(self, table: str) -> set[int]:
        """Return the slots in which a table has rows."""
        return {slot for segment in self._segments(table) for slot in segment["slots"]}

    def read(self, table: str, slots: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows, optionally restricted to `slots`."""
        return self._standing(table, slots).drop("_slot")

    def read_like(
        self, table: str, template_df: DataFrame, slots: Collection[int]
    ) -> DataFrame:
        """Like `read`, but return an empty `template_df` if the table has no rows in `slots`."""
        return (
            template_df.limit(0)
            if self.slots(table).isdisjoint(slots)
            else self.read(table, slots)
        )

    def striking(
        self,
        table: str,
        keys_df: DataFrame,
        slots: Collection[int],
        inserts: TableChange,
    ) -> dict[str, TableChange]:
        """Build the changes that delete the rows matching `keys_df` and then apply `inserts`.

        The keys must fall within `slots`. Their columns must be the same on every call and include
        those that determine a row's slot. Matching is null-safe, and duplicate or unmatched keys
        are allowed.
        """
        deleted_ratios = self._hidden_shares(table, keys_df, slots)
        rewrite_slots = {
            slot
            for slot, ratio in deleted_ratios.items()
            if ratio >= _MAX_DELETED_RATIO
        }
        rows = inserts.rows
        tombstone_table = table + _TOMBSTONES
        if rewrite_slots:
            rows = bloom_anti_join(
                self.read(table, rewrite_slots), keys_df, keys_df.columns
            ).unionByName(rows)
        changes = {
            table: TableChange(
                rows, inserts.slot, rewrite_slots.union(inserts.replaced)
            )
        }
        if len(rewrite_slots) < len(deleted_ratios) or not rewrite_slots.isdisjoint(
            self.slots(tombstone_table)
        ):
            tombstones = _filter_by_slots(
                keys_df, inserts.slot, deleted_ratios.keys() - rewrite_slots
            )
            changes[tombstone_table] = TableChange(
                tombstones.distinct(), inserts.slot, rewrite_slots
            )
        return changes

    def commit(
        self, label: str, changes: Mapping[str, TableChange], supersedes: str = ""
    ) -> None:
        """Commit changes to several tables atomically, dropping `supersedes` from `applied`."""
        commit_number = self._manifest["change"] + 1
        writes = [
            partial(self._write, name, change, commit_number)
            for name, change in changes.items()
        ]
        tables = dict(zip(changes, run_concurrently(self._spark, writes), strict=True))
        manifest = {
            "change": commit_number,
            "buckets": BOND_BUCKETS,
            "settings": self._manifest["settings"],
            "applied": [
                *(previous for previous in self.applied if previous != supersedes),
                label,
            ],
            "tables": self._manifest["tables"] | tables,
        }
        self._folder.write_json(f"{_MANIFESTS_DIR}/{commit_number:010d}.json", manifest)
        self._manifest = manifest

    def compact(self) -> None:
        """Rewrite each table's current rows into one directory, leaving the others unreferenced."""
        changes = {}
        for table in self._manifest["tables"]:
            rows = self._standing(table, () if table.endswith(_TOMBSTONES) else None)
            changes[table] = TableChange(rows, _STORED_SLOT, self.slots(table))
        if changes:
            self.commit("compaction", changes, supersedes="compaction")

    def unused_folders(self) -> list[str]:
        """List unreferenced directories. They can be deleted while no commit is in progress."""
        return [
            self._folder.path_of(f"{table}/{entry}")
            for table in self._manifest["tables"]
            for entry in self._folder.entries(table)
            if f"{table}/{entry}"
            not in {segment["folder"] for segment in self._segments(table)}
        ]

    def _segments(self, table: str) -> list[dict[str, Any]]:
        return self._manifest["tables"].get(table, {}).get("segments", [])

    def _standing(self, table: str, slots: Collection[int] | None) -> DataFrame:
        """Read rows with tombstones applied. Only rows that may match a tombstone are shuffled."""
        rows = self._read_slots(table, slots)
        tombstone_slots = self.slots(table + _TOMBSTONES)
        if (
            not tombstone_slots
            or slots is not None
            and tombstone_slots.isdisjoint(slots)
        ):
            return rows
        joined_df = _with_latest_tombstone(
            rows, self._read_slots(table + _TOMBSTONES, slots)
        )
        return joined_df.filter(f"NOT {_IS_DELETED}").drop("_struck")

    def _hidden_shares(
        self, table: str, keys_df: DataFrame, slots: Collection[int]
    ) -> dict[int, float]:
        """Return the deleted-row ratio that each affected slot has once `keys_df` is deleted."""
        if self.slots(table).isdisjoint(slots):
            return {}
        next_commit_offset = f"{(self._manifest['change'] + 1) * _SLOTS_PER_CHANGE}L"
        tombstones = with_columns(keys_df, _slot=next_commit_offset)
        if not self.slots(table + _TOMBSTONES).isdisjoint(slots):
            tombstones = tombstones.unionByName(
                self._read_slots(table + _TOMBSTONES, slots)
            )
        joined_df = _with_latest_tombstone(
            self._read_slots(table, slots).select(tombstones.columns), tombstones
        )
        ratios_df = aggregate_by(
            joined_df,
            [f"{_STORED_SLOT} AS slot"],
            share=f"avg(INT({_IS_DELETED}))",
            matched=f"any(_struck = {next_commit_offset})",
        )
        return dict(ratios_df.filter("matched").select("slot", "share").collect())

    def _read_slots(self, table: str, slots: Collection[int] | None) -> DataFrame:
        if table not in self._manifest["tables"]:
            raise LookupError(
                f"nothing has been written to {self._folder.path_of(table)} yet"
            )
        requested_slots = self.slots(table) if slots is None else set(slots)
        segments = [
            segment
            for segment in self._segments(table)
            if not requested_slots.isdisjoint(segment["slots"])
        ]
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        paths = [self._folder.path_of(segment["folder"]) for segment in segments]
        rows = self._spark.read.schema(schema).parquet(*paths)
        versioned_slots = [
            segment["change"] * _SLOTS_PER_CHANGE + slot
            for segment in segments
            for slot in requested_slots.intersection(segment["slots"])
        ]
        if len(versioned_slots) == sum(segment["written"] for segment in segments):
            return rows
        return _filter_by_slots(rows, "_slot", versioned_slots)

    def _write(
        self, table: str, change: TableChange, commit_number: int
    ) -> dict[str, Any]:
        folder = f"{table}/{commit_number:010d}-{uuid.uuid4().hex[:8]}"
        slotted_df = with_columns(
            change.rows, _slot=f"{commit_number * _SLOTS_PER_CHANGE}L + {change.slot}"
        )
        clustered_df, observation = observe_metrics(
            slotted_df.hint("rebalance", "_slot").sortWithinPartitions("_slot"),
            slots=f"to_json(collect_set({_STORED_SLOT}))",
        )
        clustered_df.write.parquet(self._folder.path_of(folder))
        slots = sorted(json.loads(observation.get["slots"]))
        replaced_slots = set(change.replaced)
        segments = [
            {
                **segment,
                "slots": [
                    slot for slot in segment["slots"] if slot not in replaced_slots
                ],
            }
            for segment in self._segments(table)
        ]
        segments.append(
            {
                "folder": folder,
                "change": commit_number,
                "slots": slots,
                "written": len(slots),
            }
        )
        return {
            "schema": slotted_df.schema.jsonValue(),
            "segments": [segment for segment in segments if segment["slots"]],
        }


def _filter_by_slots(
    rows: DataFrame, slot_sql: str, slots: Collection[int]
) -> DataFrame:
    """Keep the rows for which `slot_sql` evaluates to one of `slots`."""
    if len(slots) <= _MAX_FILTER_SLOTS:
        return rows.filter(f"{slot_sql} IN ({', '.join(map(str, slots)) or 'NULL'})")
    slots_df = rows.sparkSession.createDataFrame(pa.table({"_listed": list(slots)}))
    return rows.join(
        broadcast_if_small(slots_df, len(slots)), expr(f"{slot_sql} = _listed"), "semi"
    )


def _with_latest_tombstone(rows: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Add `_struck`, the `_slot` of each key's latest tombstone. It increases with each commit."""
    join_keys = tombstones.drop("_slot").columns
    return bloom_join(
        rows,
        aggregate_by(tombstones, join_keys, _struck="max(_slot)"),
        join_keys,
        "left",
    )
