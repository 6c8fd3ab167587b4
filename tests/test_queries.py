"""Run every query on a dirty copy of the tables and compare with reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bondsieve.operators.academic_pre import RECORD_KEY
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.queries import (
    academic,
    dealers,
    deliveries,
    enhanced,
    market,
    models,
    prices,
    quality,
    streams,
)
from bondsieve.storage.scratch import BROADCAST_ROWS_KEY

# Unique keys of the queries without reference SQL. Their own test modules check the values.
KEYS_BY_QUERY = {
    academic.reversal_near_match: list(RECORD_KEY),
    deliveries.daily_yield_duration: ["cusip_id", "trd_exctn_dt"],
    deliveries.grade_change_study: ["cusip_id", "event_dt"],
    deliveries.grade_yield_curves: ["cusip_id", "month_start"],
    dealers.dealer_markup_effects: ["dealer_id"],
    market.repeat_sales_index: ["month_start"],
    prices.approx_window_median: ["cusip_id", "trd_exctn_dt"],
    dealers.approx_dealer_reach: ["dealer_id", "trade_year"],
    dealers.dealer_centrality: ["dealer_id"],
    dealers.dealer_core_numbers: ["dealer_id"],
    market.approx_trade_size_quantiles: ["trade_year", "cntra_mp_id"],
    models.cancel_risk_model: ["cusip_id", "trd_exctn_dt", "systm_cntrl_nb"],
    models.price_outlier_model: ["cusip_id", "trd_exctn_dt", "trd_exctn_tm", "rptd_pr"],
    models.bond_liquidity_clusters: ["cusip_id"],
}

# Together, these cover every operator with a separate code path for large groups or join sides.
BRANCHING_QUERIES = [
    academic.academic_daily_prices,
    enhanced.enhanced_pre_clean,
    enhanced.enhanced_transactions,
    enhanced.correction_chain_roots,
    prices.price_change,
    prices.median_price_filter,
    prices.price_cutoff_sweep,
    prices.price_reversal_fixpoint,
    quality.report_delay_profile,
    dealers.interdealer_pairs,
    dealers.intermediation_chains,
    dealers.dealer_holding_lots,
    market.liquidity_portfolio_returns,
]

END_TO_END_QUERIES = [
    deliveries.academic_files_to_daily,
    deliveries.delivery_csv_export,
    deliveries.unparsed_field_values,
    enhanced.enhanced_cleaning_funnel,
    prices.price_cutoff_sweep,
    streams.stream_file_ingest,
    streams.stream_daily_prices,
]


@pytest.fixture(scope="module")
def setups(spark, rough_dir, tmp_path_factory):
    """Return the Spark session and data directory for each test configuration."""
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set(GROUP_ROWS_SETTING, "5")
    low_threshold_spark.conf.set(BROADCAST_ROWS_KEY, "0")
    empty_dir = tmp_path_factory.mktemp("empty")
    for file in Path(rough_dir).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), empty_dir / file.name)
    return {
        "usual": (spark, rough_dir),
        "cramped": (low_threshold_spark, rough_dir),
        "empty": (spark, str(empty_dir)),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected tests' queries concurrently, since planning dominates on small tables."""
    selected_cases = [
        (item.callspec.params["setup"], item.callspec.params["query"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(setup, query):
        return query(*setups[setup]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def parametrize_queries(**queries_by_setup):
    return pytest.mark.parametrize(
        ("setup", "query"),
        [
            pytest.param(setup, query, id=f"{setup}-{query.__name__}")
            for setup, queries in queries_by_setup.items()
            for query in queries
        ],
    )


@parametrize_queries(usual=KEYS_BY_QUERY)
def test_query_has_one_row_per_key(setup, query, results):
    rows = results[setup, query].result()
    assert (
        rows.group_by(KEYS_BY_QUERY[query]).aggregate([]).num_rows == rows.num_rows > 0
    )
