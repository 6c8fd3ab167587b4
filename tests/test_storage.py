"""Tests for scratch storage, persisted stages and live tables."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from bondsieve.storage.live import TableChange, LiveTables
from bondsieve.storage.scratch import (
    BROADCAST_ROWS_KEY,
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
)
from bondsieve.storage.stages import PersistedStages, write_partitioned_csv
from tests.builders import table, values
from tests.support import count_total_rows_written, run_and_list_shuffles, settings


def days(spark, *rows):
    schema = {"day": "int", "note": "string"}
    return table(spark, schema, [dict(zip(schema, row, strict=True)) for row in rows])


def commit_delete_and_insert(tables, delete_keys_df, inserts_df):
    partitions = {row.day for row in delete_keys_df.collect()}
    tables.commit(
        "change",
        tables.striking(
            "t", delete_keys_df, partitions, TableChange(inserts_df, "day")
        ),
    )


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(5), total="sum(id)")
    assert (materialized.rows, materialized.figures) == (5, {"total": 10})
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert str(checkpoint_dir) in create_scratch_dir(spark, "work")


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_stage_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    source = tmp_path / "input" / "2011" / "file.txt"
    source.parent.mkdir(parents=True)
    source.write_text("one")

    def run_stage(rows, **options):
        stages = PersistedStages(spark, str(tmp_path / "out")).given(
            str(tmp_path / "input"), **options
        )
        stage_df = stages.table("ids", lambda: spark.range(rows))
        assert stage_df.count() == stages.report.figures["ids"]
        return stages.report.figures["ids"]

    assert [run_stage(1), run_stage(2), run_stage(3, cutoff=0.2), run_stage(4)] == [
        1,
        1,
        3,
        1,
    ]
    source.write_text("another")
    assert run_stage(5) == 5


def test_partially_written_stage_is_ignored_and_not_overwritten(spark, tmp_path):
    partial_file = tmp_path / "_editions/ids/000001/ids/part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated Parquet file left by an interrupted writer.
    partial_file.write_text("PAR1")
    assert (
        PersistedStages(spark, str(tmp_path))
        .table("ids", lambda: spark.range(3))
        .count()
        == 3
    )
    assert partial_file.read_text() == "PAR1"


def test_stage_with_missing_file_is_recomputed(spark, tmp_path):
    def run_stage():
        return (
            PersistedStages(spark, str(tmp_path))
            .table("ids", lambda: spark.range(0, 4, 1, 2))
            .count()
        )

    assert run_stage() == 4
    next(tmp_path.glob("ids/part-*")).unlink()
    assert run_stage() == 4


def test_writes_header_only_csv_for_empty_partition(spark, tmp_path):
    write_partitioned_csv(
        days(spark, (1, "a")), str(tmp_path / "out"), "note", ["a", "b"]
    )
    csv_by_partition = {
        file.parent.name: file.read_text() for file in tmp_path.glob("out/*/*.csv")
    }
    assert csv_by_partition == {"note=a": "day\n1\n", "note=b": "day\n"}


def test_live_tables_append_replace_and_delete_by_day(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    tables.commit(
        "one", {"t": TableChange(days(spark, (1, "a"), (2, "b"), (3, "c")), "day")}
    )
    snapshot_df = tables.read("t")
    tables.commit(
        "two",
        {"t": TableChange(days(spark, (1, "a"), (2, "B")), "day", replaced=[2, 3])},
    )

    reopened = LiveTables(spark, str(tmp_path))
    assert reopened.applied == ["one", "two"]
    assert values(reopened.read("t"), "day", "note") == [(1, "a"), (1, "a"), (2, "B")]
    assert values(reopened.read("t", [2, 3]), "note") == ["B"]
    assert len(reopened.read("t", [2]).inputFiles()) == 1
    assert values(snapshot_df, "note") == ["a", "b", "c"]

    reopened.commit("three", {"t": TableChange(days(spark), "day", replaced=[1, 2])})
    assert reopened.read("t").isEmpty()
    assert len(reopened.unused_folders()) == 3


def test_reads_subset_from_decades_of_daily_partitions(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    tables.commit("one", {"t": TableChange(spark.range(20_000), "id")})
    assert tables.read("t", range(0, 20_000, 2)).count() == 10_000


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    rows = days(spark, (1, "a"))
    LiveTables(spark, str(tmp_path)).commit(
        "one", dict.fromkeys("st", TableChange(rows, "day"))
    )
    failing_df = rows.repartition(1).filter("raise_error('stopped') IS NULL")
    changes = {
        "s": TableChange(days(spark), "day", [1]),
        "t": TableChange(failing_df, "day", [1]),
    }
    with pytest.raises(Exception, match="stopped"):
        LiveTables(spark, str(tmp_path)).commit("two", changes)
    tables = LiveTables(spark, str(tmp_path))
    assert tables.applied == ["one"]
    assert values(tables.read("s").union(tables.read("t")), "note") == ["a", "a"]


def test_compaction_merges_rows_into_one_directory(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    tables.commit("one", {"t": TableChange(days(spark, (1, "a"), (2, "b")), "day")})
    tables.commit("two", {"t": TableChange(days(spark, (2, "B")), "day", replaced=[2])})
    tables.compact()
    assert values(tables.read("t"), "day", "note") == [(1, "a"), (2, "B")]
    assert len({Path(file).parent for file in tables.read("t").inputFiles()}) == 1


def test_random_deletes_and_inserts_match_in_memory_reference(spark, tmp_path):
    rng = random.Random(0)
    tables = LiveTables(spark, str(tmp_path))
    candidates = [
        (day, note) for day in (1, 2, 3) for note in [None, *map(str, range(15))]
    ]
    expected = []
    for insert_count in (90, 6, 0, 6, 6):
        delete_keys, inserts = rng.choices(candidates, k=5), rng.choices(
            candidates, k=insert_count
        )
        inserts += delete_keys[:1]
        commit_delete_and_insert(
            tables, days(spark, *delete_keys), days(spark, *inserts)
        )
        expected = [row for row in expected if row not in delete_keys] + inserts
        assert Counter(LiveTables(spark, str(tmp_path)).read("t").collect()) == Counter(
            expected
        )
    assert Counter(tables.read("t", [2]).collect()) == Counter(
        r for r in expected if r[0] == 2
    )
    tables.compact()
    assert Counter(tables.read("t").collect()) == Counter(expected)
    assert len({Path(file).parent for file in tables.read("t").inputFiles()}) == 1


def test_partition_is_rewritten_once_a_quarter_of_its_rows_are_deleted(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    rows = [(1, str(note)) for note in range(100)]
    commit_delete_and_insert(tables, days(spark), days(spark, *rows, (2, "0")))
    commit_delete_and_insert(
        tables, days(spark, *rows[:24], (2, "none"), (3, "none")), days(spark)
    )
    assert count_total_rows_written(tmp_path) == 101 + 24
    commit_delete_and_insert(tables, days(spark, rows[24]), days(spark))
    assert count_total_rows_written(tmp_path) == 101 + 24 + 75
    assert values(tables.read("t"), "day", "note") == sorted([*rows[25:], (2, "0")])
    assert not any(
        "strikes" in Path(file).parts[-3] for file in tables.read("t").inputFiles()
    )


def test_read_shuffles_only_rows_that_may_match_tombstones(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    rows = spark.range(50_000).selectExpr("id % 3 AS day", "id", "string(id) AS note")
    tables.commit("one", {"t": TableChange(rows, "day")})
    with settings(
        spark, {BROADCAST_ROWS_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        commit_delete_and_insert(
            tables, rows.filter("id < 300").drop("note"), rows.filter("id = 7")
        )
        active_df = tables.read("t")
        assert max(count for _, count in run_and_list_shuffles(active_df)) < 1000
        assert active_df.columns == rows.columns
        assert values(active_df, "id") == [7, *range(300, 50_000)]


def test_live_tables_reject_writer_with_different_settings(spark, tmp_path):
    LiveTables(spark, str(tmp_path), cutoff=0.1).commit("one", {})
    assert LiveTables(spark, str(tmp_path), cutoff=0.1).applied == ["one"]
    with pytest.raises(ValueError, match="cutoff"):
        LiveTables(spark, str(tmp_path), cutoff=0.2)
