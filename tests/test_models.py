"""Tests for model datasets and labels, look-ahead leakage and held-out accuracy."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pytest

from bondsieve.models import outliers, withdrawals
from bondsieve.models.liquidity_classes import FEATURE_COLUMNS, cluster_by_liquidity
from bondsieve.queries import academic_sql, prices_sql
from bondsieve.sources.tables import Tables
from tests.builders import post_reports, trades, values
from tests.support import assert_same_rows, run_sql


def area_under_roc(pdf, label_col):
    positives, negatives = (
        pdf.risk[pdf[label_col] == label].to_numpy() for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_withdrawal_risk_on_held_out_reports(spark, small_dir, tmp_path):
    reports_df = Tables(spark, small_dir).academic_post
    evaluation = withdrawals.evaluate_withdrawal_risk(reports_df, str(tmp_path))
    expected_sql = f"""
        WITH {academic_sql.CTES}
        SELECT DISTINCT cusip_id, trd_exctn_dt, systm_cntrl_nb, cancelled AS withdrawn
        FROM post_flagged
        WHERE cusip_id <> '' AND trd_st_cd = 'T' AND asof_cd <> 'R' AND trd_exctn_dt >= 20130701
    """
    assert_same_rows(evaluation.scored.drop("risk"), run_sql(expected_sql, small_dir))
    scored_pdf = evaluation.scored.toPandas()
    auc = area_under_roc(scored_pdf, "withdrawn")
    assert auc >= 0.62
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.withdrawn.mean(), abs=0.04
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_withdrawal_risk_is_one_half_without_training_data(spark, tmp_path):
    incomplete = {
        "rptg_party_id": None,
        "exctn_tm": None,
        "entrd_vol_qt": 0,
        "rptd_pr": None,
    }
    evaluation = withdrawals.evaluate_withdrawal_risk(
        post_reports(spark, incomplete), str(tmp_path)
    )
    assert values(evaluation.scored, "risk") == [pytest.approx(0.5)]


def test_cancellation_changes_label_but_not_features(spark):
    cancel = {
        "trd_st_cd": "X",
        "trd_rpt_dt": 20140101,
        "entrd_vol_qt": 1e9,
        "rptg_party_id": "z",
    }
    baseline = (
        withdrawals.build_withdrawal_dataset(post_reports(spark, {})).first().asDict()
    )
    cancelled = (
        withdrawals.build_withdrawal_dataset(post_reports(spark, {}, cancel))
        .first()
        .asDict()
    )
    assert cancelled == {**baseline, "withdrawn": True}
    assert not baseline["withdrawn"]


def test_outlier_risk_on_held_out_trades(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    evaluation = outliers.evaluate_outlier_risk(
        tables.trades, tables.holidays, str(tmp_path)
    )
    join_keys = "cusip_id, trd_exctn_dt, trd_exctn_tm, rptd_pr"
    expected_sql = f"""
        SELECT DISTINCT {join_keys}, median_9 IS NULL AS outlier
        FROM saved_trades LEFT JOIN ({prices_sql.MEDIAN_FILTERED_TRADES}) USING ({join_keys})
        WHERE trd_exctn_tm IS NOT NULL AND rptd_pr > 0 AND trd_exctn_dt >= '2013-07-01'
    """
    assert_same_rows(evaluation.scored.drop("risk"), run_sql(expected_sql, small_dir))
    scored_pdf = evaluation.scored.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf, "outlier") >= 0.8


def test_outlier_features_use_only_strictly_earlier_trades(spark):
    ticks = [
        (1, 5, 10),
        (2, 1, 20),
        (2, 1, 40),
        (2, None, 77),
        (2, 2, -1),
        (2, 3, 50),
        (3, 1, 60),
    ]
    rows = (
        {"trd_exctn_dt": date(2013, 7, day), "trd_exctn_tm": time, "rptd_pr": price}
        for day, time, price in ticks
    )
    assert values(
        outliers.with_recent_prices(trades(spark, *rows)), "rptd_pr", "recent"
    ) == [
        (10, []),
        (20, [10]),
        (40, [10]),
        (50, [10, 30]),
        (60, [10, 30, 50]),
    ]


def test_liquidity_clusters_are_compact_and_match_saved_model(
    spark, rough_dir, tmp_path
):
    clusters_df = cluster_by_liquidity(Tables(spark, rough_dir).trades, str(tmp_path))
    features_sql = """
        SELECT cusip_id, count(*) AS trades, count(DISTINCT trd_exctn_dt) AS active_days,
               avg(entrd_vol_qt) AS mean_volume
        FROM saved_trades WHERE entrd_vol_qt > 0 GROUP BY cusip_id
    """
    assert_same_rows(clusters_df.drop("cluster_id"), run_sql(features_sql, rough_dir))
    clusters_pdf = clusters_df.toPandas()
    labels = clusters_pdf.cluster_id.to_numpy()
    log_features = np.log(clusters_pdf[list(FEATURE_COLUMNS)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def assign_clusters(points, centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.mean(assign_clusters(points, centroids) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    saved_model = json.loads((tmp_path / "liquidity_classes.json").read_text())
    scaled_features = (log_features - saved_model["centres"]) / saved_model["scales"]
    assert (
        assign_clusters(scaled_features, np.array(saved_model["class_means"])) == labels
    ).all()


def test_single_bond_forms_one_cluster(spark, tmp_path):
    assert values(
        cluster_by_liquidity(trades(spark, {}), str(tmp_path)), "cluster_id"
    ) == [0]
