"""Test that skew-aware window operators match a full per-group sort without performing one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from bondsieve.operators.joins import join_on, semi_join, anti_join
from bondsieve.operators.ordering import (
    GROUP_ROWS_SETTING,
    Ordering,
    find_skewed_groups,
    number_occurrences,
    with_nearest_values,
    with_neighbours,
    with_running_totals,
)
from bondsieve.operators.pointers import follow_pointers
from tests.builders import table, values
from tests.support import settings

SCHEMA = {"key": "string", "block": "int", "value": "int", "weight": "int"}


def random_rows():
    """Generate rows with null keys, blocks and values, single-row blocks and a third duplicates."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "calm", None]),
            rng.choice([None, 1, 1, 1, rng.randrange(2, 40)]),
            rng.choice([None, *range(12)]),
            rng.randrange(4),
        )
        for _ in range(200)
    ]
    return rows + [("hot", 1, 5, 2)] * 100 + [("alone", 1, 1, 1)]


def sorted_groups(rows):
    for key in {row[0] for row in rows}:
        group_rows = (row for row in rows if row[0] == key)
        yield sorted(group_rows, key=lambda row: [(x is None, x or 0) for x in row[1:]])


@pytest.fixture(
    params=[
        (use_blocks, limit) for use_blocks in (False, True) for limit in (1000, 10)
    ],
    ids=["plain", "crowded", "blocks", "crowded blocks"],
)
def ordered(request, spark):
    use_blocks, limit = request.param
    df = table(
        spark, SCHEMA, [dict(zip(SCHEMA, row, strict=True)) for row in random_rows()]
    )
    ordering = (
        Ordering(["key"], ["value", "weight"], blocks=["block"])
        if use_blocks
        else Ordering(["key"], ["block", "value", "weight"])
    )
    with settings(spark, {GROUP_ROWS_SETTING: limit}):
        profiled_ordering = ordering.measured(df)
        assert (profiled_ordering.crowded is not None) == (limit == 10)
        yield df, profiled_ordering


def test_lag_and_lead_values(ordered):
    offsets = {"two_back": -2, "back": -1, "on": 1}
    expected = Counter(
        (
            *row,
            *(
                rows[i + o][2] if 0 <= i + o < len(rows) else None
                for o in offsets.values()
            ),
        )
        for rows in sorted_groups(random_rows())
        for i, row in enumerate(rows)
    )
    assert (
        Counter(map(tuple, with_neighbours(*ordered, "value", offsets).collect()))
        == expected
    )


def test_nearest_non_null_values(ordered):
    def first_sparse_value(rows):
        return next(
            (row[2] for row in rows if row[3] == 0 and row[2] is not None), None
        )

    expected = Counter(
        (
            *row,
            first_sparse_value(reversed(rows[:i])),
            first_sparse_value(rows[i + 1 :]),
        )
        for rows in sorted_groups(random_rows())
        for i, row in enumerate(rows)
    )
    df, ordering = ordered
    sparse_df = df.selectExpr("*", "IF(weight = 0, value, NULL) AS rare")
    actual_df = with_nearest_values(sparse_df, ordering, ["rare"]).drop("rare")
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_running_totals(ordered):
    expected = Counter(
        (*row, running_total, sum(row[3] for row in rows))
        for rows in sorted_groups(random_rows())
        for row, running_total in zip(
            rows, accumulate(row[3] for row in rows), strict=True
        )
    )
    assert (
        Counter(map(tuple, with_running_totals(*ordered, ["weight"]).collect()))
        == expected
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(4000).selectExpr("99.5D AS key", "1 AS value")
    with settings(
        spark, {GROUP_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        numbered_df = number_occurrences(duplicates_df, ["key"], ["value"])
        rows = numbered_df.selectExpr("seq", "spark_partition_id() AS task").collect()
    assert sorted(row.seq for row in rows) == list(range(1, 4001))
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_only_groups_above_row_limit_are_skewed(spark):
    df = table(spark, SCHEMA, [{"key": key} for key in ["a"] * 3 + [None] * 4])
    with settings(spark, {GROUP_ROWS_SETTING: 3}):
        assert values(find_skewed_groups(df, ["key"]), "key") == [None]


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    left = table(spark, SCHEMA, [{"value": value} for value in (None, None, 0, 1, 1)])
    right = table(
        spark, {"value": "int"}, [{"value": value} for value in (None, None, 1)]
    )
    assert values(semi_join(left, right, ["value"]), "value") == [1, 1, None, None]
    assert values(anti_join(left, right, ["value"]), "value") == [0]
    assert join_on(left, right, ["value"]).columns == left.columns


def test_follow_pointers_handles_long_chains_branches_and_cycles(spark):
    targets = {node: node - 1 for node in range(1, 71)}
    targets |= {80: 35, 90: 91, 91: 92, 92: 90, 93: 90, 94: 94, 95: None, 96: 95}
    rows = [
        {"scope": 1, "node": node, "target": target} for node, target in targets.items()
    ]
    rows.append({"scope": 2, "node": 0, "target": 70})
    pointers_df = table(spark, dict.fromkeys(["scope", "node", "target"], "int"), rows)
    paths = follow_pointers(pointers_df, ["scope"]).collect()
    resolved = {row.node: (row.target, row.steps) for row in paths if row.ended}
    expected = {node: (0, node) for node in range(1, 71)}
    assert resolved == expected | {
        80: (0, 36),
        95: (None, 1),
        96: (None, 2),
        0: (70, 1),
    }
    assert sorted(row.node for row in paths if not row.ended) == [90, 91, 92, 93, 94]
