"""Job metrics as tables. Jobs run only on the columns that affect counts and persist no stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns
from bondsieve.operators import academic_pre, enhanced_pre
from bondsieve.operators.academic import DEAL_COLUMNS
from bondsieve.operators.prices import DEFAULT_CUTOFF, SIZED_TICK
from bondsieve.plans import academic, enhanced
from bondsieve.plans.pricing import PriceOptions
from bondsieve.storage.stages import ScratchStages

ACADEMIC_STAGES = (
    "post_raw",
    "post_clean",
    "pre_raw",
    "pre_trades",
    "reversals",
    "reversed",
    "pre_clean",
    "merged",
    "no_wash",
    "transactions",
    "deduped",
    "after_price_reversal",
    "after_median",
)

ENHANCED_STAGES = (
    "raw",
    "post_trades",
    "post_clean",
    "pre_trades",
    "pre_uncancelled",
    "pre_corrected",
    "pre_clean",
    "merged",
    "transactions",
    "after_price_reversal",
    "after_median",
    "priced",
)


def build_academic_funnel(
    pre_reports: DataFrame,
    post_reports: DataFrame,
    holidays: DataFrame,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return `stage` and `row_count` for each stage of the academic job."""
    stages = ScratchStages(holidays.sparkSession)
    job = academic.AcademicJob(
        stages, pre_reports, post_reports, [*DEAL_COLUMNS, "lckd_in_fl"]
    )
    academic.filtered_trades(stages, job.deduped(), holidays, PriceOptions(cutoff))
    return _build_funnel(stages, ACADEMIC_STAGES)


def build_enhanced_funnel(
    reports: DataFrame, holidays: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return `stage` and `row_count` for each stage of the enhanced job."""
    stages = ScratchStages(holidays.sparkSession)
    code_columns = [
        "rpt_side_cd",
        "cntra_mp_id",
        "wis_fl",
        "spcl_trd_fl",
        "trdg_mkt_cd",
    ]
    build_transactions = partial(
        enhanced.transactions, stages, reports, *SIZED_TICK, *code_columns
    )
    enhanced.filtered_trades(stages, build_transactions, holidays, PriceOptions(cutoff))
    return _build_funnel(stages, ENHANCED_STAGES)


def compute_reversal_match_rates(
    pre_reports: DataFrame, post_reports: DataFrame, enhanced_reports: DataFrame
) -> DataFrame:
    """Compute the pre-era reversal match rate per feed. One reversal can match several trades."""
    spark = enhanced_reports.sparkSession
    academic_metrics, enhanced_metrics = run_concurrently(
        spark,
        [
            lambda: academic_pre.clean_with_metrics(pre_reports, post_reports)[1],
            lambda: enhanced_pre.match_reversals(enhanced_reports).figures,
        ],
    )
    feed_counts = {
        "feed": ["academic", "enhanced"],
        "reversals": [academic_metrics["reversals"], enhanced_metrics["reversals"]],
        "matched": [academic_metrics["reversed"], enhanced_metrics["reversal_pairs"]],
    }
    return with_columns(
        spark.createDataFrame(pa.table(feed_counts)),
        match_rate="try_divide(matched, reversals)",
    )


def _build_funnel(stages: ScratchStages, stage_names: Sequence[str]) -> DataFrame:
    counts = [stages.report.figures[name] for name in stage_names]
    return stages.spark.createDataFrame(
        pa.table({"stage": stage_names, "row_count": counts})
    )
