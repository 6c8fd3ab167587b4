"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql.functions import lit, spark_partition_id

from bondsieve.operators import academic_post, enhanced_pre, interdealer, medians
from bondsieve.operators.calendar import MONTH_START, Calendar
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.operators.prices import compute_despiked_medians, filter_prices
from bondsieve.queries import academic, enhanced_sql, prices
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import BROADCAST_ROWS_KEY, materialize
from bondsieve.storage.stages import PersistedStages
from tests.support import assert_same_rows, run_and_list_shuffles, run_sql, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
CUTOFFS = {"calm": 0.1}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def get_max_full_rows_shuffled(trades):
    """Return the largest row count among shuffles that carry full rows rather than just keys."""
    return max(
        row_count
        for columns, row_count in run_and_list_shuffles(trades)
        if "yld_pt" in columns
    )


def test_status_filters_are_pushed_down_and_withdrawal_columns_are_pruned(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(
        academic.academic_post_clean(spark, tiny_dir), capsys, "formatted"
    )
    assert all(
        "In(trd_st_cd" in filters for filters in re.findall(r"PushedFilters: .*", plan)
    )
    column_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert sorted(column_counts) == [5, 37]


def test_daily_samples_use_one_scan_and_one_shuffle(spark, tiny_dir, capsys):
    plan = get_query_plan(prices.daily_samples(spark, tiny_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_medians_scan_once_without_joins_or_partitioning_by_bond_alone(
    spark, tiny_dir, capsys
):
    tables = Tables(spark, tiny_dir)
    plan = get_query_plan(
        medians.compute_bond_day_medians(tables.trades, tables.holidays), capsys
    )
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Broadcast")) == (
        1,
        0,
        0,
    )
    secondary_keys = re.findall(r"Exchange hashpartitioning\(cusip_id#\d+, (\w+)", plan)
    assert secondary_keys == ["stretch", "trd_exctn_dt"]


def test_lookup_is_broadcast_only_within_row_limit(spark, capsys):
    keys = materialize(spark.range(10))
    for limit, expected in [(10, True), (9, False)]:
        with settings(spark, {BROADCAST_ROWS_KEY: limit, **NO_BROADCAST_CONF}):
            plan = get_query_plan(spark.range(100).join(keys.lookup, "id"), capsys)
        assert ("BroadcastExchange" in plan) == expected


def test_hot_key_spans_partitions_for_every_withdrawal_join_strategy(spark, small_dir):
    reports = Tables(spark, small_dir).academic_post
    seed_df = (
        academic_post.clean(reports).limit(1).withColumn("cusip_id", lit("REPEATED"))
    )
    hot_key_df = seed_df.selectExpr("*", "explode(sequence(1, 300000)) AS copy").drop(
        "copy"
    )
    skewed_df = materialize(reports.unionByName(hot_key_df).repartition(8)).frame
    for overrides in (
        {},
        NO_BROADCAST_CONF,
        {BROADCAST_ROWS_KEY: 0, **NO_BROADCAST_CONF},
    ):
        with settings(spark, overrides):
            partitions_df = academic_post.clean(skewed_df).select(
                "cusip_id", spark_partition_id()
            )
            counts_df = (
                partitions_df.groupBy(*partitions_df.columns)
                .count()
                .filter("cusip_id = 'REPEATED'")
            )
            rows_per_partition = [row["count"] for row in counts_df.collect()]
        assert sum(rows_per_partition) == 300_000 and max(rows_per_partition) < 100_000


def test_price_filter_drops_rejects_without_shuffling_all_trades(spark, small_dir):
    tables = Tables(spark, small_dir)
    with settings(spark, {BROADCAST_ROWS_KEY: 0, **NO_BROADCAST_CONF}):
        filtered = filter_prices(tables.trades, tables.holidays)
        shuffled_count = get_max_full_rows_shuffled(filtered.trades)
    metrics = filtered.figures
    dropped_count = metrics["before_price_filters"] - metrics["after_median"]
    assert (
        dropped_count <= shuffled_count < dropped_count + 0.02 * metrics["after_median"]
    )


def test_full_rows_are_shuffled_only_for_trades_sharing_a_message_key(spark, small_dir):
    reports = Tables(spark, small_dir).enhanced
    with settings(spark, NO_BROADCAST_CONF):
        corrected_df = enhanced_pre.get_corrected_trades(reports)
        assert (
            0
            < get_max_full_rows_shuffled(corrected_df)
            < 0.2 * enhanced_pre.trades(reports).count()
        )
        assert_same_rows(corrected_df, run_sql(enhanced_sql.PRE_CORRECTED, small_dir))


def test_interdealer_deduplication_shuffles_only_buys_that_may_be_retained(
    spark, small_dir
):
    trades = Tables(spark, small_dir).trades.fillna("")
    is_buy = "cntra_mp_id = 'D' AND rpt_side_cd = 'B'"
    with settings(spark, {BROADCAST_ROWS_KEY: 0, **NO_BROADCAST_CONF}):
        deduplicated_df = interdealer.drop_duplicate_buys(trades)
        shuffled_count = get_max_full_rows_shuffled(deduplicated_df)
    retained_count = deduplicated_df.filter(is_buy).count()
    assert (
        0
        < retained_count
        <= shuffled_count
        < retained_count + 0.02 * trades.filter(is_buy).count()
    )
    assert_same_rows(deduplicated_df, interdealer.drop_duplicate_buys(trades))


def test_ticks_in_skewed_months_are_not_reshuffled_for_ordinary_days(spark, small_dir):
    tables = Tables(spark, small_dir)
    calendar = Calendar(tables.holidays)
    with settings(spark, {GROUP_ROWS_SETTING: 25}):
        skewed_months = medians.crowded_months(tables.trades)
        despiked = compute_despiked_medians(
            tables.trades, calendar, skewed_months, CUTOFFS
        )
    trades_with_month = tables.trades.selectExpr("*", MONTH_START)
    unskewed_count = trades_with_month.join(
        skewed_months, skewed_months.columns, "anti"
    ).count()
    shuffles = run_and_list_shuffles(despiked.ordinary_days)
    shuffled_count = sum(
        row_count for columns, row_count in shuffles if "trd_exctn_tm" in columns
    )
    assert shuffled_count == unskewed_count < tables.trades.count()
    assert sum("trd_exctn_dt" in columns for columns, _ in shuffles) == 2
    baseline = compute_despiked_medians(tables.trades, calendar, None, CUTOFFS)
    assert_same_rows(despiked.per_row(), baseline.per_row())


def test_bucketed_ticks_are_sorted_and_grouped_by_day_without_a_shuffle(
    spark, small_dir, tmp_path
):
    tables = Tables(spark, small_dir)

    def count_tick_shuffles(stages):
        persist_ticks = partial(stages.bucketed, "ticks") if stages else None
        despiked = compute_despiked_medians(
            tables.trades, Calendar(tables.holidays), None, CUTOFFS, persist_ticks
        )
        result_df = despiked.per_row()
        return sum(
            "trd_exctn_tm" in columns for columns, _ in run_and_list_shuffles(result_df)
        )

    initial, restarted = (
        PersistedStages(spark, str(tmp_path / "it's 100% odd")) for _ in range(2)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert [
            count_tick_shuffles(stages) for stages in (None, initial, restarted)
        ] == [1, 0, 0]
    assert restarted.report.reused == ["ticks"]
    assert spark.catalog.listTables() == []
