"""Tests for the Bloom filter and for Bloom-filtered joins against regular joins."""

from __future__ import annotations

import pytest

from bondsieve.operators.bloom import (
    DEFAULT_FILTER_BYTES,
    FILTER_BYTES_SETTING,
    might_contain,
)
from bondsieve.operators.joins import join_on
from bondsieve.operators.sieve import bloom_join
from bondsieve.storage.scratch import BROADCAST_ROWS_KEY, materialize
from tests.support import assert_same_rows, run_and_list_shuffles, settings

KEYS = ["bond", "price", "number"]
NO_BROADCAST_CONF = {BROADCAST_ROWS_KEY: -1}


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows whose join keys include nulls, signed zeros and NaN. A third are identical."""
    price_expr = "array(0D, -0D, NULL, DOUBLE('nan'), 99.5D)[INT(key % 5)] AS price"
    keys_df = spark.range(0, 6000, 1, 6).selectExpr("IF(id % 3 = 0, 14, id) AS key")
    return keys_df.selectExpr(
        "nullif(STRING(key % 4), '0') AS bond", price_expr, "key % 700 AS number"
    )


@pytest.fixture(scope="module")
def table(rows):
    """Build a lookup of a seventh of the keys, each twice, with INT for BIGINT and no -0.0."""
    subset_df = rows.filter("number % 7 = 0").selectExpr(
        "bond", "price + 0 AS price", "INT(number)"
    )
    return materialize(
        subset_df.distinct().selectExpr("*", "explode(array('a', 'b')) AS note")
    )


@pytest.mark.parametrize("kind", ["roomy", "saturated", "left out"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_join_matches_regular_join(spark, rows, table, how, kind, monkeypatch):
    filter_bytes = DEFAULT_FILTER_BYTES if kind == "roomy" else 8
    if kind == "saturated":
        monkeypatch.setattr(
            "bondsieve.operators.sieve.is_selective", lambda table: True
        )
    condition = "nullif(number % 3, 1) != 0"
    with settings(spark, {**NO_BROADCAST_CONF, FILTER_BYTES_SETTING: filter_bytes}):
        actual_df = bloom_join(rows, table, KEYS, how, condition)
    comparison_exprs = ["* EXCEPT (price)", "STRING(price)"]
    expected_df = join_on(rows, table.frame, KEYS, how, condition)
    assert_same_rows(
        actual_df.selectExpr(*comparison_exprs),
        expected_df.selectExpr(*comparison_exprs),
    )


def test_filter_has_no_false_negatives_and_few_false_positives_unless_undersized(spark):
    keys = materialize(spark.range(0, 1_000_000, 20))

    def count_positives() -> dict[bool, int]:
        positives_df = spark.range(1_000_000).filter(might_contain(keys, ["id"]))
        return dict(positives_df.groupBy(positives_df.id % 20 == 0).count().collect())

    default_counts = count_positives()
    with settings(spark, {FILTER_BYTES_SETTING: 25_000}):
        capped_counts = count_positives()
    assert default_counts[True] == capped_counts[True] == 50_000
    assert (
        default_counts[False] < 0.01 * 950_000 < capped_counts[False] < 0.25 * 950_000
    )


def test_bloom_join_shuffles_few_unmatched_rows(spark):
    rows = spark.range(0, 200_000, 1, 4).selectExpr("id", "STRING(id) AS payload")
    with settings(spark, NO_BROADCAST_CONF):
        unmatched_df = bloom_join(rows, spark.range(0, 200_000, 200), ["id"], "anti")
        (shuffled_count,) = [
            count
            for columns, count in run_and_list_shuffles(unmatched_df)
            if "payload" in columns
        ]
    assert 1_000 <= shuffled_count < 3_000
    assert unmatched_df.count() == 199_000


@pytest.mark.parametrize(("filter_bytes", "scans"), [(400, 2), (200, 1)])
def test_skips_second_scan_when_keys_exceed_filter_capacity(
    spark, capsys, filter_bytes, scans
):
    with settings(spark, {**NO_BROADCAST_CONF, FILTER_BYTES_SETTING: filter_bytes}):
        unmatched_df = bloom_join(
            spark.range(20_000), spark.range(0, 20_000, 20), ["id"], "anti"
        )
    unmatched_df.explain()
    assert capsys.readouterr().out.count("Range (0, 20000, step=1,") == scans
    assert unmatched_df.count() == 19_000


def test_bloom_join_handles_empty_input_on_either_side(spark, rows, table):
    with settings(spark, NO_BROADCAST_CONF):
        assert bloom_join(rows, table.frame.limit(0), KEYS, "anti").count() == 6000
        assert bloom_join(rows.limit(0), table, KEYS, "left").isEmpty()


def test_row_is_hashed_once_for_all_bit_probes(spark, rows, table, capsys):
    input_df = materialize(rows.selectExpr("*", "'own' AS _digest")).frame
    with settings(spark, NO_BROADCAST_CONF):
        unmatched_df = bloom_join(input_df, table, KEYS, "anti")
    unmatched_df.explain()
    probes = [
        line for line in capsys.readouterr().out.splitlines() if "shiftleft(" in line
    ]
    assert len(probes) == 2 and not any("xxhash64(" in probe for probe in probes)
    assert unmatched_df.columns == input_df.columns
