"""Test the academic feed's cleaning rules against hand-computed cases."""

from __future__ import annotations

from bondsieve.functions.dates import number_to_date
from bondsieve.operators import academic, academic_post, academic_pre, interdealer
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.storage.scratch import materialize
from tests.builders import post_reports, pre_reports, values
from tests.support import settings

REVERSAL = {"asof_cd": "R", "trd_rpt_dt": 20110302}


def number_occurrences(pre_df, post_df):
    reversals = materialize(academic_pre.get_reversals(pre_df, post_df))
    return academic_pre.build_match_candidates(academic_pre.trades(pre_df), reversals)


def transactions(spark, *rows):
    merged_df = academic.merge_eras(
        academic_pre.trades(pre_reports(spark)),
        academic_post.trades(post_reports(spark, *rows)),
    )
    return academic.to_transactions(merged_df)


def test_post_cancellations_remove_all_trades_with_matching_control_key(spark):
    reports_df = post_reports(
        spark,
        *({"systm_cntrl_nb": number} for number in (1, 1, 2, 3, 4, 5, 6, 6)),
        {"systm_cntrl_nb": 1, "trd_st_cd": "X"},
        {"systm_cntrl_nb": 2, "trd_st_cd": "C"},
        {"systm_cntrl_nb": 3, "trd_st_cd": "Y"},
        {"systm_cntrl_nb": 4, "asof_cd": "R"},
        {"systm_cntrl_nb": 5, "trd_st_cd": "X", "trd_exctn_dt": 20130702},
        {"systm_cntrl_nb": 6, "trd_st_cd": "x"},
        {"systm_cntrl_nb": 7, "trd_st_cd": "R"},
        {"systm_cntrl_nb": 8, "cusip_id": None},
        {"systm_cntrl_nb": 9, "cusip_id": ""},
    )
    assert values(academic_post.clean(reports_df), "systm_cntrl_nb") == [5, 6, 6, 7]


def test_reversal_references_apply_only_when_enabled_and_not_cancelled(spark):
    reversal_fields = {"trd_st_cd": "Y", "prev_trd_cntrl_dt": 20130701}
    reports_df = post_reports(
        spark,
        {"systm_cntrl_nb": 1},
        {"systm_cntrl_nb": 2},
        {"systm_cntrl_nb": 11, "prev_trd_cntrl_nb": 1, **reversal_fields},
        {"systm_cntrl_nb": 12, "prev_trd_cntrl_nb": 2, **reversal_fields},
        {"systm_cntrl_nb": 12, "trd_st_cd": "X"},
    )
    assert values(academic_post.clean(reports_df), "systm_cntrl_nb") == [1, 2]
    assert values(
        academic_post.clean(reports_df, follow_pointers=True), "systm_cntrl_nb"
    ) == [2]


def test_resolves_give_up_parties_and_sale_conditions(spark):
    reports_df = pre_reports(
        spark,
        {
            "rec_ct_nb": 1,
            "rptg_side_gvp_mp_id": "d7",
            "cntra_gvp_id": "",
            "sale_cndtn2_cd": "Z",
        },
        {
            "rec_ct_nb": 2,
            "cntra_gvp_id": "d8",
            "sale_cndtn_cd": "",
            "sale_cndtn2_cd": "Z",
        },
    )
    columns = "rec_ct_nb", "rptg_mkt_mp_id", "cntra_mp_id", "sale_cndtn_cd"
    expected = [(1, "d7", "C", "Z"), (2, "d1", "d8", "")]
    assert values(academic_pre.trades(reports_df), *columns) == expected


def test_nth_reversal_removes_nth_trade_across_eras(spark):
    pre_df = pre_reports(
        spark,
        *({"rec_ct_nb": number, "trd_rpt_tm": 110000 + number} for number in (3, 1, 2)),
        {"rec_ct_nb": 4, "rptd_pr": None},
        {"rec_ct_nb": 5, "trc_st": "N"},
        *[{"rec_ct_nb": 11, **REVERSAL}] * 2,
        {"rec_ct_nb": 12, "rptd_pr": None, **REVERSAL},
    )
    late_reversal = {"trd_exctn_dt": 20110301, "trd_st_cd": "Y"}
    post_df = post_reports(
        spark,
        {"rec_ct_nb": 21, "systm_cntrl_nb": 21, **late_reversal},
        {"rec_ct_nb": 22, "systm_cntrl_nb": 22, **late_reversal},
        {"systm_cntrl_nb": 22, "trd_exctn_dt": 20110301, "trd_st_cd": "X"},
    )
    assert values(academic_pre.clean(pre_df, post_df), "rec_ct_nb") == [3]


def test_reversal_matches_one_trade_per_reporting_party(spark):
    pre_df = pre_reports(
        spark,
        {"rec_ct_nb": 1},
        {"rec_ct_nb": 2, "rptg_mkt_mp_id": "d2"},
        {"rec_ct_nb": 11, **REVERSAL},
    )
    reversed_df = academic_pre.find_reversed_trades(
        number_occurrences(pre_df, post_reports(spark))
    )
    assert values(reversed_df, "rec_ct_nb") == [1, 2]


def test_unmatched_reversals_include_reason(spark):
    pre_df = pre_reports(
        spark,
        *({"rec_ct_nb": price, "rptd_pr": price} for price in (1, 2, 3)),
        {"rec_ct_nb": 11, "rptd_pr": 1, **REVERSAL},
        {"rec_ct_nb": 12, "rptd_pr": 1, **REVERSAL},
        {"rec_ct_nb": 13, "rptd_pr": 2, "asof_cd": "R", "trd_rpt_tm": 100459},
        {"rec_ct_nb": 14, "rptd_pr": 3, "trd_rpt_tm": 999999, **REVERSAL},
        {"rec_ct_nb": 15, "rptd_pr": 4, **REVERSAL},
    )
    unmatched_df = academic_pre.find_unmatched_reversals(
        number_occurrences(pre_df, post_reports(spark))
    )
    assert values(unmatched_df, "rec_ct_nb", "equal_trades", "reason") == [
        (12, 1, "surplus"),
        (13, 1, "timing"),
        (14, 1, "timing"),
        (15, 0, "no_equal_trade"),
    ]


def test_merge_eras_allows_missing_columns_and_preserves_extra_columns(spark):
    pre_df = academic_pre.trades(pre_reports(spark, {"rec_ct_nb": 1, "dissem_fl": "Y"}))
    post_df = academic_post.trades(post_reports(spark, {"rec_ct_nb": 2}))
    merged_df = academic.merge_eras(
        pre_df, post_df.selectExpr("* EXCEPT (pblsh_fl)", "'N' AS `ats.fl`")
    )
    assert values(merged_df, "rec_ct_nb", "dissem_fl", "`ats.fl`") == [
        (1, "Y", None),
        (2, None, "N"),
    ]
    assert "systm_cntrl_nb" not in merged_df.columns


def test_drops_wash_trades_and_adds_contra_side_for_locked_in_trades(spark):
    transactions_df = transactions(
        spark,
        {
            "rec_ct_nb": 1,
            "cntra_party_id": "d9",
            "cntra_party_gvp_id": "d1",
            "lckd_in_fl": "Y",
        },
        {"rec_ct_nb": 2, "rptg_party_id": None, "cntra_party_id": ""},
        {"rec_ct_nb": 3, "cntra_party_id": "d2", "lckd_in_fl": "Q"},
        {"rec_ct_nb": 4, "rpt_side_cd": "?", "lckd_in_fl": "G"},
    )
    assert values(
        transactions_df, "rec_ct_nb", "rptg_party_id", "cntra_party_id", "rpt_side_cd"
    ) == [
        (3, "d1", "d2", "B"),
        (3, "d2", "d1", "S"),
        (4, "C", "d1", "B"),
        (4, "d1", "C", "?"),
    ]


def test_each_dealer_buy_removes_earliest_matching_sell(spark):
    sell = {"rpt_side_cd": "S", "rptg_party_id": "d2", "cntra_party_id": "d1"}
    transactions_df = transactions(
        spark,
        *[{"rec_ct_nb": 1, "cntra_party_id": "d2"}] * 2,
        {"rec_ct_nb": 2, "exctn_tm": None, **sell},
        *[{"rec_ct_nb": 3, "exctn_tm": 120000, **sell}] * 2,
        {"rec_ct_nb": 4, "exctn_tm": 90000, **sell},
        {"rec_ct_nb": 5, **sell, "rptg_party_id": "d3"},
        {"rec_ct_nb": 6, "cntra_party_id": "d2", "rpt_side_cd": "b"},
        {"rec_ct_nb": 7, "rpt_side_cd": "b"},
    )
    expected = [1, 1, 2, 3, 5, 7]
    assert (
        values(interdealer.drop_duplicate_sells(transactions_df), "rec_ct_nb")
        == expected
    )
    with settings(spark, {GROUP_ROWS_SETTING: 2}):
        assert (
            values(interdealer.drop_duplicate_sells(transactions_df), "rec_ct_nb")
            == expected
        )


def test_date_is_parsed_once_with_multiple_predicates(spark, capsys):
    raw_dates = [20110228, 20110231, None]
    reports_df = materialize(
        pre_reports(spark, *({"trd_exctn_dt": day} for day in raw_dates))
    ).frame
    parsed_df = academic.parse_execution_dates(reports_df)
    assert parsed_df.columns == reports_df.columns
    assert values(parsed_df, "STRING(trd_exctn_dt)") == ["2011-02-28", None, None]
    parsed_df.filter("trd_exctn_dt IS NOT NULL AND weekday(trd_exctn_dt) < 5").explain()
    calls_per_parse = number_to_date("trd_exctn_dt").count("make_date(")
    assert capsys.readouterr().out.count("make_date(") == calls_per_parse
