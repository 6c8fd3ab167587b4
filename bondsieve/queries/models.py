"""Queries that train and apply the ML models. These have no SQL equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.models.liquidity_classes import cluster_by_liquidity
from bondsieve.models.outliers import evaluate_outlier_risk
from bondsieve.models.withdrawals import evaluate_withdrawal_risk
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import create_scratch_dir


def cancel_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of cancellation or correction for each trade report from July 2013 on."""
    model_dir = create_scratch_dir(spark, "withdrawal-risk")
    return evaluate_withdrawal_risk(
        Tables(spark, data_dir).academic_post, model_dir
    ).scored


def price_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the median filter drops a price, using only earlier trades."""
    tables = Tables(spark, data_dir)
    model_dir = create_scratch_dir(spark, "outlier-risk")
    return evaluate_outlier_risk(tables.trades, tables.holidays, model_dir).scored


def bond_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bonds into four liquidity classes by trade frequency and size."""
    model_dir = create_scratch_dir(spark, "liquidity-classes")
    return cluster_by_liquidity(Tables(spark, data_dir).trades, model_dir)
