"""End-to-end query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from bondsieve.queries import academic, dealers, enhanced, market, prices, quality
from tests import builders
from tests.builders import values

BOND, DAY = "BOND00001", date(2013, 7, 1)
SELL_FIELDS = {"rpt_side_cd": "S"}
PRE_ERA_FIELDS = {"trd_exctn_dt": date(2011, 3, 1), "trd_rpt_dt": 20110301}


@pytest.fixture
def run(spark, holidays, tmp_path):
    """Provide a helper that writes input rows to Parquet, runs a query and returns its sorted rows."""

    def run_query(query, pre=(), post=(), reports=(), trades=()):
        tables = {
            "academic_pre_reports": builders.pre_reports(spark, *pre),
            "academic_post_reports": builders.post_reports(spark, *post),
            "enhanced_reports": builders.enhanced_post_reports(spark, *reports),
            "saved_trades": builders.trades(spark, *trades),
            "market_holidays": holidays,
        }
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        result_df = query(spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_query


def make_trade(price, volume, **fields):
    return {"rptd_pr": price, "entrd_vol_qt": volume, **fields}


def between(reporting_party, counterparty, **fields):
    return {"rptg_party_id": reporting_party, "cntra_party_id": counterparty, **fields}


def test_bid_ask_uses_only_large_customer_trades(run):
    included = [
        make_trade(100, 1e5),
        make_trade(104, 3e5),
        make_trade(105, 1e6, **SELL_FIELDS),
    ]
    excluded = [
        make_trade(99, 1e5),
        make_trade(101, 1e6, cntra_mp_id="D"),
        make_trade(101, 1e6, wis_fl="Y"),
    ]
    actual = run(
        market.customer_bid_ask,
        trades=[*included, *excluded, make_trade(100, 1e6, cusip_id="bid")],
    )
    assert actual == [(BOND, DAY, 103, 105, 104, approx(105 / 103), 2, 1)]


def test_liquidity_computes_zero_trade_days_and_intraday_price_impact(run):
    monday_trades = [
        make_trade(100, 1e6),
        make_trade(102, 5e5),
        make_trade(102, 1e6),
        make_trade(102, 0),
    ]
    holiday_trade = make_trade(101, 1e6, trd_exctn_dt=date(2013, 7, 4))
    # July 2013 has 22 trading days. The two price impacts are 2% per 500,000 of volume and zero.
    actual = run(market.bond_liquidity_monthly, trades=[*monday_trades, holiday_trade])
    assert actual == [(BOND, DAY, 4, 3.5e6, 21, approx(0.02))]


def test_cost_factor_is_half_the_bid_ask_spread(run):
    def make_alternating_trades(bond, count):
        sides = [{"rptd_pr": 100}, {"rptd_pr": 102.01, **SELL_FIELDS}]
        return [
            {"cusip_id": bond, "trd_exctn_tm": i, **sides[i % 2]} for i in range(count)
        ]

    actual = run(
        market.trade_cost_regression,
        trades=make_alternating_trades("ten", 11) + make_alternating_trades("nine", 10),
    )
    assert actual == [("ten", 10, approx(1.01))]


def test_most_traded_bond_shares_are_relative_to_monthly_total(run):
    rows = [make_trade(100, 1, cusip_id=bond) for bond in "abcdefghijZkk"]
    rows += [
        make_trade(100, 0, cusip_id="j"),
        make_trade(100, 1, cusip_id="j", trdg_mkt_cd="P1"),
    ]
    assert run(market.most_traded_bonds, trades=rows) == [
        (DAY, 1, "k", 2, 2, approx(2 / 13)),
        *(
            (DAY, rank, bond, 1, 1, approx(1 / 13))
            for rank, bond in enumerate("Zabcdefgh", 2)
        ),
    ]


def test_market_activity_includes_all_subtotals(run):
    rows = [make_trade(100, 10_000), make_trade(100, None, cntra_mp_id=None)]
    totals = [
        ("all", "all", 2, 1, 10_000),
        ("all", "medium", 1, 1, 10_000),
        ("all", "unknown", 1, 1, 0),
        ("customer", "all", 1, 1, 10_000),
        ("customer", "medium", 1, 1, 10_000),
        ("other", "all", 1, 1, 0),
        ("other", "unknown", 1, 1, 0),
    ]
    expected = [(year, *total) for year in ("2013", "all") for total in totals]
    assert run(market.market_activity_totals, trades=rows) == expected


def test_wash_trades_are_detected_after_resolving_give_ups(run):
    rows = [
        between("d1", "firm", cntra_party_gvp_id="d1"),
        between("d1", "d1", cusip_id="b"),
        {},
    ]
    rows += [between(None, "", entrd_vol_qt=None), between("d2", "d1")]
    actual = run(dealers.wash_trades_by_dealer, post=rows)
    assert actual == [("", 2013, 1, 1, 1, 0), ("d1", 2013, 2, 3, 2, 100_000)]


def test_dealer_network_deduplicates_trades_reported_by_both_sides(run):
    rows = [
        between("b", "s"),
        between("s", "b", **SELL_FIELDS),
        between("b", "s", cusip_id="other"),
    ]
    rows += [
        between("s", "c", entrd_vol_qt=None, **SELL_FIELDS),
        between("s", "A"),
        between("s", ""),
    ]
    assert run(dealers.dealer_network, post=rows) == [
        (2013, "s", "b", 2, 2, 100_000, approx(2 / 3)),
        (2013, "s", "c", 1, 1, 0, approx(1 / 3)),
    ]


def test_dealer_concentration_sums_squared_customer_volume_shares(run):
    volumes = [("a", 3), ("a", 1), ("b", 3), ("c", 2), ("d", 1), ("e", 0), ("", 9)]
    rows = [between(dealer, "C", entrd_vol_qt=volume) for dealer, volume in volumes]
    actual = run(dealers.dealer_concentration, post=[*rows, between("a", "b")])
    assert actual == [(BOND, 2013, 4, 10, approx(0.3), approx(0.9))]


def test_interdealer_reports_are_paired_in_execution_time_order(run):
    buys = [
        between("b", "s", exctn_tm=None, rec_ct_nb=1),
        between("b", "s", rec_ct_nb=2),
    ]
    sells = [
        between("s", "b", exctn_tm=9, rec_ct_nb=3, **SELL_FIELDS),
        between("s", "x", **SELL_FIELDS),
    ]
    assert [
        row[4:] for row in run(dealers.interdealer_pairs, post=[*buys, *sells, {}])
    ] == [
        ("b", "s", 1, 100000, 2, 9, 3, "both"),
        ("b", "s", 2, None, 1, None, None, "buy_only"),
        ("x", "s", 1, None, None, 100000, 1, "sell_only"),
    ]


def test_dealer_key_intersect_counts_excess_buys_for_keys_on_both_sides(run):
    sides_by_price = {100: "BBBS", None: "BSS", 99: "BB"}
    rows = [
        make_trade(price, 5, rpt_side_cd=side, cntra_mp_id="D")
        for price, sides in sides_by_price.items()
        for side in sides
    ]
    actual = run(
        enhanced.dealer_key_intersect, reports=[*rows, make_trade(99, 5, **SELL_FIELDS)]
    )
    assert actual == [(BOND, DAY, 5, 100, 3, 1, 2), (BOND, DAY, 5, None, 1, 2, 0)]


def test_reports_are_classified_by_first_matching_outcome(run):
    cases = [
        ("no_bond", {"cusip_id": None, "trd_st_cd": "X"}),
        ("cancel_notice", {"systm_cntrl_nb": 2, "trd_st_cd": "C", "asof_cd": "R"}),
        ("late_reversal_notice", {"trd_exctn_dt": 20120205, "asof_cd": "R"}),
        ("reversal_notice", {"systm_cntrl_nb": 3, "trd_st_cd": "Y"}),
        ("unknown_status", {"trd_st_cd": "t"}),
        ("cancelled", {"systm_cntrl_nb": 2}),
        ("reversed", between("d1", "d1", systm_cntrl_nb=3)),
        ("wash", between("d1", "firm", cntra_party_gvp_id="d1")),
        ("kept", {"trd_st_cd": "R"}),
    ]
    rows = [{"rec_ct_nb": i, **row} for i, (_, row) in enumerate(cases)]
    actual = run(academic.academic_report_fates, post=rows)
    assert [row[-1] for row in actual] == [outcome for outcome, _ in cases]


def test_unmatched_cancellations_are_classified_as_mismatched_or_missing(run):
    post = [
        {},
        {"trc_st": "X"},
        {"trc_st": "Y", "rptd_pr": 99},
        {"trc_st": "C", "msg_seq_nb": 2},
    ]
    cancellation = {**PRE_ERA_FIELDS, "trc_st": "C", "msg_seq_nb": 7}
    actual = run(
        enhanced.orphan_withdrawals,
        reports=[
            *post,
            PRE_ERA_FIELDS,
            cancellation,
            {**cancellation, "orig_msg_seq_nb": 1},
        ],
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        ("post", "C", 2, 2, "missing"),
        ("post", "Y", 1, 1, "differs"),
        ("pre", "C", 7, None, "missing"),
    ]


def test_daily_restatements_count_only_reports_filed_after_execution_date(run):
    next_day_fields = {"trd_rpt_dt": 20130702}
    rows = [
        make_trade(100, 1),
        make_trade(104, 3),
        make_trade(104, 3, trc_st="X", **next_day_fields),
        make_trade(110, 1, **next_day_fields),
    ]
    same_day_rows = [{"cusip_id": "calm"}, {"cusip_id": "calm", "trc_st": "X"}]
    actual = run(enhanced.daily_restatements, reports=rows + same_day_rows)
    assert actual == [(BOND, DAY, 1, 1, 103, 105)]


def test_feed_reconciliation_matches_reports_by_trade_key(run):
    shared_rows = [make_trade(None, 1, cusip_id="a"), make_trade(100, 1, cusip_id="b")]
    academic_rows = [
        make_trade(100, 1, cusip_id="b"),
        make_trade(100, None, cusip_id="c"),
        {"trd_exctn_dt": 20130231},
    ]
    enhanced_rows = [make_trade(100, 2, cusip_id="b"), make_trade(100, 7, cusip_id="d")]
    assert run(
        quality.feed_reconciliation,
        post=shared_rows + academic_rows,
        reports=shared_rows + enhanced_rows,
    ) == [
        ("a", DAY, 1, 1, 1, 1, 1, "same"),
        ("b", DAY, 2, 2, 1, 2, 3, "differs"),
        ("c", DAY, 1, 0, 0, 0, 0, "academic_only"),
        ("d", DAY, 0, 1, 0, 0, 7, "enhanced_only"),
    ]


def test_field_quality_counts_invalid_values_and_exact_duplicates(run):
    # The last three rows differ only in which flag is null or blank, so two of their hashes collide.
    rows = [{}, {}, {}, {"wis_dstrd_cd": "Y"}, {"spcl_pr_fl": "Y"}, {"spcl_pr_fl": ""}]
    rows += [
        make_trade(
            0, None, cusip_id="bond00001", trd_exctn_dt=20130231, rpt_side_cd="b"
        )
    ]
    rows += [{"cusip_id": None, "trd_rpt_tm": 106000}]
    assert run(quality.report_field_quality, post=rows, reports=[{}]) == [
        ("academic_post_reports", 201307, 8, 1, 1, 1, 1, 1, 1, 1, 2),
        ("enhanced_reports", 201307, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_reports_are_late_only_when_delay_exceeds_fifteen_minutes(run):
    rows = [{"trd_rpt_tm": time} for time in (95900, 101500, 101501, None)]
    rows += [{"trd_rpt_dt": 20130702}, {"trd_st_cd": "X"}, {"asof_cd": "R"}]
    invalid_time_row = {"rptg_mkt_mp_id": None, "exctn_tm": 250000}
    assert run(quality.report_delay_profile, pre=[invalid_time_row], post=rows) == [
        ("", 201103, 1, 0, 0, None, None),
        ("d1", 201307, 5, 4, 2, 900.5, 86_700),
    ]


def test_lower_price_cutoff_drops_more_trades(run):
    price_series = [100, 103, 100, 100, 115, 100, 100, 108, 108, None]
    rows = [
        {"trd_exctn_tm": i, "rptd_pr": price} for i, price in enumerate(price_series)
    ]
    expected = [(2, 2, 3, 5, 1), (5, 1, 3, 6, 1), (10, 1, 1, 8, 1), (20, 0, 1, 9, 1)]
    assert run(prices.price_cutoff_sweep, trades=rows) == expected


def test_reversal_can_match_zero_or_multiple_trades(run):
    reversal = {"asof_cd": "R", "trd_rpt_tm": 110000}
    pre = [{}, {"rec_ct_nb": 2, "rptg_mkt_mp_id": "d2"}, reversal, reversal]
    reports = [
        PRE_ERA_FIELDS,
        {**PRE_ERA_FIELDS, **reversal},
        {**PRE_ERA_FIELDS, **reversal, "rptd_pr": 1},
    ]
    actual = run(quality.reversal_match_rate, pre=pre, reports=reports)
    assert actual == [("academic", 1, 2, 2), ("enhanced", 2, 1, 0.5)]


def test_academic_cleaning_funnel_counts_rows_per_stage(run):
    pre = [
        {},
        {"asof_cd": "R", "trd_rpt_tm": 110000},
        {"trc_st": "C"},
        {"rptd_pr": 101},
    ]
    post = [
        {"systm_cntrl_nb": 2},
        {"systm_cntrl_nb": 2, "trd_st_cd": "X"},
        between("d1", "d1"),
    ]
    post += [between("d1", "d2", lckd_in_fl="Y"), {"trd_exctn_dt": 20130231}]
    post += [{"exctn_tm": 90000, "rptd_pr": 150}, {"rptd_pr": None}]
    assert dict(run(academic.academic_cleaning_funnel, pre=pre, post=post)) == {
        "post_raw": 7,
        "post_clean": 5,
        "pre_raw": 4,
        "pre_trades": 2,
        "reversals": 1,
        "reversed": 1,
        "pre_clean": 1,
        "merged": 6,
        "no_wash": 5,
        "transactions": 6,
        "deduped": 5,
        "after_price_reversal": 3,
        "after_median": 2,
    }


def test_enhanced_cleaning_funnel_counts_rows_per_stage(run):
    pre = [
        {},
        {},
        {"msg_seq_nb": 2},
        {"trc_st": "C", "orig_msg_seq_nb": 2},
        {"msg_seq_nb": 3},
    ]
    pre += [
        {"trc_st": "W", "msg_seq_nb": 4, "orig_msg_seq_nb": 3},
        {"asof_cd": "D", "rptd_pr": 9},
    ]
    post = [{"msg_seq_nb": 2}, {"msg_seq_nb": 2, "trc_st": "X"}, {"wis_fl": "Y"}]
    post += [{"cntra_mp_id": "D"}, {"cntra_mp_id": "D", **SELL_FIELDS}]
    post += [{"trd_exctn_tm": 90000, "rptd_pr": 150}, {"rptd_pr": None}]
    reports = [{**PRE_ERA_FIELDS, **row} for row in pre] + post
    assert dict(run(enhanced.enhanced_cleaning_funnel, reports=reports)) == {
        "raw": 14,
        "post_trades": 6,
        "post_clean": 5,
        "pre_trades": 5,
        "pre_uncancelled": 4,
        "pre_corrected": 3,
        "pre_clean": 2,
        "merged": 7,
        "transactions": 6,
        "after_price_reversal": 5,
        "after_median": 4,
        "priced": 3,
    }
