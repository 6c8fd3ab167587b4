"""Tests comparing salted joins with regular joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from bondsieve.operators.skew import SaltedJoin
from tests.support import assert_same_rows, settings

UNREACHABLE_THRESHOLD = 10**9


@pytest.fixture(scope="module")
def rows(spark):
    """Build a salted join over rows split evenly among one hot key, null keys and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return SaltedJoin(
        spark.range(0, 2400, 1, 24).selectExpr(key_expr, "'own' AS lane"), ["key"]
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(1000).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, how):
    actual_df = rows.join(table, UNREACHABLE_THRESHOLD, how)
    expected_df = rows.rows.join(table, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


def test_hot_and_null_keys_span_multiple_partitions(spark, rows, table):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        key_partitions = (
            rows.join(table, UNREACHABLE_THRESHOLD, "left")
            .select("key", spark_partition_id())
            .collect()
        )
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 1
        )


def test_null_safe_join_spreads_hot_keys_with_default_settings(rows, table):
    key_partitions = (
        rows.join_on(table, "left").select("key", spark_partition_id()).collect()
    )
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 1
        )


def test_salted_join_handles_empty_input(rows, table):
    assert (
        SaltedJoin(rows.rows.filter("key < 0"), ["key"])
        .join(table, UNREACHABLE_THRESHOLD)
        .collect()
        == []
    )
