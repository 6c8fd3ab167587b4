"""Test that incremental daily prices match a full recompute after every delivery."""

from __future__ import annotations

import random
from datetime import date, timedelta

from bondsieve.plans.incremental import DAILY_PRICES_TABLE, apply_delivery
from bondsieve.queries import enhanced_sql
from tests.builders import enhanced_post_reports, values
from tests.support import assert_same_rows, count_total_rows_written, run_sql

MONDAY = date(2013, 7, 8)


def trade(bond, day_offset, price, seq_num=1):
    trade_date = MONDAY + timedelta(day_offset)
    return {
        "cusip_id": bond,
        "trd_exctn_dt": trade_date,
        "rptd_pr": price,
        "msg_seq_nb": seq_num,
    }


def cancel(*trade_args):
    return {**trade(*trade_args), "trc_st": "X"}


FIRST_DELIVERY = [
    # The last price is only flagged as a spike when the bond trades again, months later.
    *(trade("spike", day, price) for day, price in [(0, 100), (100, 150)]),
    # Once day 9's 150 is flagged as a spike, the rolling median drops and day 4 passes the filter.
    *(trade("ripple", 2, price, seq_num) for seq_num, price in enumerate([149, 150])),
    *(
        trade("ripple", 4, price, seq_num)
        for seq_num, price in enumerate([100, 100, 101])
    ),
    trade("ripple", 9, 150),
    # The price of 150 is flagged as a spike until the following trade is cancelled.
    *(trade("revived", day, price) for day, price in [(0, 100), (50, 150), (100, 100)]),
    trade("gone", 0, 100),
    trade("same count", 0, 100),
    trade("untouched", 0, 100),
]
SECOND_DELIVERY = [
    trade("spike", 200, 100),
    trade("ripple", 150, 100),
    cancel("revived", 100, 100),
    cancel("gone", 0, 100),
    cancel("same count", 0, 100),
    trade("same count", 0, 105, 2),
    cancel("never", 0, 100),
]
THIRD_DELIVERY = [trade("never", 0, 100), trade("gone", 0, 99, 2)]


def random_deliveries():
    """Yield sparse, volatile trades so later reports change outlier flags across a wide date range."""
    rng = random.Random(1)
    reported_trades = []
    for trades_per_bond in (20, 1, 1):
        cancels = [
            {**row, "trc_st": "X"}
            for row in rng.sample(reported_trades, len(reported_trades) // 25)
        ]
        new_trades = [
            trade(
                f"random {bond}",
                rng.randrange([20, 45, 120][bond % 3]),
                rng.choice([100, 100, 108, 125, 125]),
                rng.randrange(10**6),
            )
            for bond in range(600)
            for _ in range(trades_per_bond)
        ]
        reported_trades += new_trades
        yield new_trades + cancels


def test_deliveries_recompute_affected_days(spark, holidays, tmp_path):
    store_dir = str(tmp_path / "store")
    holidays.write.parquet(str(tmp_path / "market_holidays.parquet"))
    deliveries = zip(
        [FIRST_DELIVERY, SECOND_DELIVERY, THIRD_DELIVERY],
        random_deliveries(),
        strict=True,
    )
    for delivery_id, (fixed_rows, random_rows) in enumerate(deliveries, start=1):
        reports_df = enhanced_post_reports(spark, *fixed_rows, *random_rows)
        reports_df.write.mode("append").parquet(
            str(tmp_path / "enhanced_reports.parquet")
        )
        stored_df = apply_delivery(store_dir, delivery_id, reports_df, holidays).read(
            DAILY_PRICES_TABLE
        )
        expected = run_sql(enhanced_sql.DAILY_PRICES, tmp_path)
        assert_same_rows(stored_df.drop("count_changed_in"), expected)

    day_offset_expr = f"datediff(trd_exctn_dt, DATE '{MONDAY}')"
    fixed_cases_df = stored_df.filter("cusip_id NOT LIKE 'random%'")
    assert values(fixed_cases_df, "cusip_id", day_offset_expr, "count_changed_in") == [
        ("gone", 0, 3),
        ("revived", 0, 1),
        ("revived", 50, 2),
        ("ripple", 4, 2),
        ("ripple", 150, 2),
        ("same count", 0, 1),
        ("spike", 0, 1),
        ("spike", 200, 2),
        ("untouched", 0, 1),
    ]

    replayed = apply_delivery(
        store_dir, 2, enhanced_post_reports(spark, *SECOND_DELIVERY), holidays
    )
    assert replayed.applied == ["delivery-1", "delivery-2", "delivery-3"]
    assert_same_rows(replayed.read(DAILY_PRICES_TABLE), stored_df)


def test_rows_written_are_proportional_to_changes(spark, holidays, tmp_path):
    def apply_and_count_writes(delivery_id, *reports):
        initial_count = count_total_rows_written(tmp_path)
        apply_delivery(
            str(tmp_path), delivery_id, enhanced_post_reports(spark, *reports), holidays
        )
        return count_total_rows_written(tmp_path) - initial_count

    # A bond-day's only trade writes four rows: a report, a trade, a traded day and a price.
    assert (
        apply_and_count_writes(1, *(trade(f"bond {i}", 0, 100) for i in range(2000)))
        == 4 * 2000
    )
    # Another trade writes a report, a trade, a new price and a tombstone for the old price.
    assert apply_and_count_writes(2, trade("bond 0", 0, 101, 2)) == 4
    assert (
        apply_and_count_writes(3, *(cancel(f"bond {i}", 0, 100) for i in range(1, 101)))
        == 4 * 100
    )
    # A duplicate report adds a second copy of its trade without rewriting the first.
    assert apply_and_count_writes(4, trade("bond 101", 0, 100)) == 4
