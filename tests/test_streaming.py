"""Tests for the streaming jobs with out-of-order data and restarts."""

from __future__ import annotations

import os
import time
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bondsieve import cli
from bondsieve.sources.tables import SchemaError
from bondsieve.storage.live import LiveTables
from bondsieve.streaming import alerts, ingest, monitoring
from bondsieve.streaming import trades as live_trades
from tests.builders import enhanced_post_reports, post_reports, trades, values
from tests.support import count_total_rows_written, count_last_rows_written


def backdate_file(path: Path, days: int) -> None:
    mtime = time.time() - days * 86_400
    os.utime(path, (mtime, mtime))


class StreamingJobRunner:
    """Send batches to a streaming job, restarting the job for each batch."""

    def __init__(self, start, folder: Path, table: str):
        self._start, self._table = start, table
        self._inbox = str(folder / "inbox")
        self._store = str(folder / "store")

    def send(self, batch_df):
        spark = batch_df.sparkSession
        batch_df.coalesce(1).write.mode("append").parquet(self._inbox)
        stream_df = spark.readStream.schema(batch_df.schema).parquet(self._inbox)
        self._start(stream_df, self._store).awaitTermination()
        return LiveTables(spark, self._store).read(self._table)

    def send_and_stop(self, batch_df, monkeypatch):
        """Send a batch and fail after the table commit, before Spark marks the batch complete."""
        original_commit = LiveTables.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(LiveTables, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                self.send(batch_df)


def test_withdrawals_apply_whether_they_arrive_before_or_after_trades(
    spark, tmp_path, monkeypatch
):
    runner = StreamingJobRunner(
        live_trades.start_standing_trades, tmp_path, live_trades.TRADES_TABLE
    )
    first_batch = [
        {"systm_cntrl_nb": 1},
        {"systm_cntrl_nb": 2},
        {"systm_cntrl_nb": 3, "trd_st_cd": "X"},
    ]
    other_day_trade = {"systm_cntrl_nb": 4, "trd_exctn_dt": -5}
    runner.send_and_stop(
        post_reports(spark, *first_batch, other_day_trade), monkeypatch
    )
    second_batch = [
        {"systm_cntrl_nb": 1},
        {"systm_cntrl_nb": 2, "trd_st_cd": "Y"},
        {"systm_cntrl_nb": 3},
    ]
    assert values(
        runner.send(post_reports(spark, *second_batch)), "systm_cntrl_nb"
    ) == [1, 1, 4]


def test_bond_day_is_deleted_when_its_last_trade_is_cancelled(spark, tmp_path):
    runner = StreamingJobRunner(
        live_trades.start_daily_prices, tmp_path, live_trades.DAILY_PRICES_TABLE
    )
    sole_trade = {"cusip_id": "lone"}
    large_trade = {"msg_seq_nb": 2, "entrd_vol_qt": 1e20}
    initial_df = runner.send(
        enhanced_post_reports(spark, {"entrd_vol_qt": 0.1}, large_trade, sole_trade)
    )
    assert values(initial_df, "transaction_number") == [1, 2]
    cancels = ({**row, "trc_st": "X"} for row in (large_trade, sole_trade))
    updated_df = runner.send(enhanced_post_reports(spark, *cancels))
    assert values(updated_df, "cusip_id", "volume") == [("BOND00001", 0.1)]


def test_late_counterparty_report_confirms_reports_within_fifteen_minutes(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        alerts.start_unconfirmed_reports, tmp_path, alerts.UNCONFIRMED_TABLE
    )
    report_times = [100459, 100500, 102000, 103500, 103501]
    buys = (
        {"rec_ct_nb": hhmmss, "trd_rpt_tm": hhmmss, "cntra_party_id": "d2"}
        for hhmmss in report_times
    )
    assert values(runner.send(post_reports(spark, *buys)), "rec_ct_nb") == report_times
    sell = {
        "rpt_side_cd": "S",
        "rptg_party_id": "d2",
        "cntra_party_id": "d1",
        "trd_rpt_tm": 102000,
    }
    assert values(runner.send(post_reports(spark, sell)), "rec_ct_nb") == [
        100459,
        103501,
    ]


def test_spike_is_flagged_when_next_trade_arrives(spark, tmp_path):
    runner = StreamingJobRunner(
        alerts.start_price_spikes, tmp_path, alerts.SPIKES_TABLE
    )

    def send_prices(day, *prices):
        rows = (
            {"trd_exctn_dt": date(2013, 7, day), "trd_exctn_tm": i, "rptd_pr": price}
            for i, price in enumerate(prices)
        )
        return values(
            runner.send(trades(spark, *rows)), "price_before", "rptd_pr", "price_after"
        )

    assert send_prices(1, 99, 100, 150) == []
    assert send_prices(2, 101) == [(100, 150, 101)]
    assert send_prices(3, 102) == [(100, 150, 101)]
    with pytest.raises(StreamingQueryException, match="came after"):
        send_prices(3, 103)


def test_resent_messages_are_deduplicated_across_restarts(spark, tmp_path, monkeypatch):
    runner = StreamingJobRunner(
        monitoring.start_hourly_counts, tmp_path, monitoring.HOURLY_COUNTS_TABLE
    )
    first_batch = [
        {"asof_cd": None},
        {"trd_rpt_tm": 5, "asof_cd": "A"},
        {"trd_rpt_tm": 999999},
    ]
    runner.send_and_stop(enhanced_post_reports(spark, *first_batch), monkeypatch)
    hourly_df = runner.send(
        enhanced_post_reports(spark, {"asof_cd": ""}, {"trc_st": "X"})
    )
    midnight = datetime(2013, 7, 1, tzinfo=UTC).timestamp()
    assert values(
        hourly_df, "unix_seconds(hour_start)", "messages", "amendments", "late_trades"
    ) == [
        (midnight, 1, 0, 1),
        (midnight + 10 * 3600, 2, 1, 0),
    ]


def test_hourly_counts_include_arbitrarily_late_reports(spark, tmp_path):
    runner = StreamingJobRunner(
        monitoring.start_hourly_counts, tmp_path, monitoring.HOURLY_COUNTS_TABLE
    )
    runner.send(enhanced_post_reports(spark, {"trd_rpt_dt": 20130710}))
    second_batch = [{"trd_rpt_dt": 20120701}, {"trd_rpt_dt": 20130710, "msg_seq_nb": 2}]
    assert values(
        runner.send(enhanced_post_reports(spark, *second_batch)), "messages"
    ) == [1, 2]
    assert count_last_rows_written(tmp_path / "store", "messages") == 2


def test_withdrawal_rewrites_only_affected_bucket(spark, tmp_path):
    runner = StreamingJobRunner(
        live_trades.start_standing_trades, tmp_path, live_trades.TRADES_TABLE
    )
    runner.send(post_reports(spark, *({"cusip_id": f"bond {i}"} for i in range(320))))
    runner.send(post_reports(spark, {"cusip_id": "bond 0", "systm_cntrl_nb": 2}))
    assert count_last_rows_written(tmp_path / "store", live_trades.TRADES_TABLE) == 1
    assert (
        runner.send(
            post_reports(spark, {"cusip_id": "bond 1", "trd_st_cd": "X"})
        ).count()
        == 320
    )
    assert count_last_rows_written(tmp_path / "store", live_trades.TRADES_TABLE) < 40


def test_writes_scale_with_batch_size_for_withdrawals_in_all_buckets(
    spark, tmp_path, monkeypatch
):
    runner = StreamingJobRunner(
        live_trades.start_standing_trades, tmp_path, live_trades.TRADES_TABLE
    )
    day_trades = [
        {"cusip_id": f"bond {i % 1000}", "systm_cntrl_nb": i} for i in range(5000)
    ]
    runner.send(post_reports(spark, *day_trades))
    cancels = ({**trade, "trd_st_cd": "X"} for trade in day_trades[:100])
    runner.send_and_stop(post_reports(spark, *cancels), monkeypatch)
    active_df = runner.send(post_reports(spark, day_trades[0], day_trades[100]))
    assert values(active_df, "systm_cntrl_nb") == [100, *range(100, 5000)]
    assert count_total_rows_written(tmp_path / "store") == 5000 + 2 * 100 + 1


def test_recomputes_prices_only_for_bond_days_in_batch(spark, tmp_path):
    runner = StreamingJobRunner(
        live_trades.start_daily_prices, tmp_path, live_trades.DAILY_PRICES_TABLE
    )
    day_trades = [
        {"cusip_id": f"bond {i % 2000}", "msg_seq_nb": i} for i in range(6000)
    ]
    runner.send(enhanced_post_reports(spark, *day_trades))
    cancels = ({**trade, "trc_st": "X"} for trade in day_trades[:100])
    prices_df = runner.send(enhanced_post_reports(spark, *cancels))
    assert values(prices_df, "transaction_number") == [2] * 100 + [3] * 1900
    assert count_total_rows_written(tmp_path / "store") == 6000 + 2000 + 4 * 100


def test_file_backdated_by_a_year_is_processed_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    for i, days_old in enumerate([0, 365, 1]):
        path = input_dir / f"{i}.parquet"
        pq.write_table(post_reports(spark, {"systm_cntrl_nb": i}).toArrow(), path)
        backdate_file(path, days_old)
        cli.main(
            [
                "stream",
                "standing-trades",
                f"--input={input_dir}",
                f"--store={store_dir}",
            ]
        )
    stored_df = LiveTables(spark, str(store_dir)).read(live_trades.TRADES_TABLE)
    assert values(stored_df, "systm_cntrl_nb") == [0, 1, 2]


def test_each_delivered_file_is_ingested_once(spark, tmp_path):
    def write_and_ingest(name, text, days_old=0):
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        backdate_file(path, days_old)
        store_dir = str(tmp_path / "store")
        ingest.start_file_ingest(
            spark, str(tmp_path / "delivery"), store_dir
        ).awaitTermination()
        return LiveTables(spark, store_dir)

    # The trailer line is synthetic test data.
    write_and_ingest(
        "2035/0044-corp-academic-b.txt", "REC_CT_NB|CUSIP_ID\n1|X\nCount: 1\n"
    )
    write_and_ingest("2011/0044-corp-academic-a.txt", "REC_CT_NB|CUSIP_ID\n9|X\n")
    tables = write_and_ingest(
        "2013/0044-corp-academic-a.txt", "new|cusip_id|rec_ct_nb\n|Y|2\n", 365
    )
    assert values(
        tables.read(ingest.REPORTS_TABLE), "rec_ct_nb", "cusip_id", "folder"
    ) == [
        (1, "X", "2035"),
        (2, "Y", "2013"),
    ]
    assert values(tables.read(ingest.REJECTS_TABLE), "file_name", "line_text") == [
        ("0044-corp-academic-b.txt", "Count: 1")
    ]
    with pytest.raises(SchemaError, match="2013/_0044-corp-academic-c.txt"):
        write_and_ingest("2013/_0044-corp-academic-c.txt", "REC_CT_NB\n3\n")
