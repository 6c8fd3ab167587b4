"""Fit a yield curve per month and credit grade from bond-day prices and bond names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondsieve.analytics import grades, yields
from bondsieve.plans.loading import YEARLY_SCHEMAS
from bondsieve.schemas import DAILY_PRICES
from bondsieve.sources.tables import read_table
from bondsieve.storage.scratch import broadcast_if_small
from bondsieve.storage.stages import JobResult, PersistedStages


def build_yield_curves(
    spark: SparkSession, daily_path: str, names_path: str, output_dir: str
) -> JobResult:
    """Run `run_yield_curve_stages` on a persisted bond-day table and the `bond_names` extract."""
    daily_prices = read_table(spark, daily_path, DAILY_PRICES).select(*DAILY_PRICES)
    bond_names = read_table(spark, names_path, YEARLY_SCHEMAS["bond_names"])
    stages = PersistedStages(spark, output_dir).given(daily_path, names_path)
    return stages.result(run_yield_curve_stages(stages, daily_prices, bond_names))


def run_yield_curve_stages(
    stages: PersistedStages, daily_prices: DataFrame, bond_names: DataFrame
) -> DataFrame:
    """Save `month_end_yields`, `curve_coefficients` and each bond's spread in `curve_spreads`."""

    def build_month_end_yields() -> DataFrame:
        daily_yields = yields.compute_yields_and_durations(
            yields.with_terms(daily_prices, bond_names)
        )
        return grades.get_month_end_yields(daily_yields, bond_names)

    month_end_yields = stages.table("month_end_yields", build_month_end_yields)
    curves = stages.table(
        "curve_coefficients", lambda: grades.fit_curves(month_end_yields)
    )
    lookup = broadcast_if_small(curves, stages.report.figures["curve_coefficients"])
    return stages.table(
        "curve_spreads", lambda: grades.with_spreads(month_end_yields, lookup)
    )
