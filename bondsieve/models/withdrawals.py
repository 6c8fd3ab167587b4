"""Predict which new trade reports will later be cancelled or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondsieve.functions.dates import REPORT_DELAY, second_of_day
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.models.risk import Evaluation, RiskModel
from bondsieve.operators import academic_post
from bondsieve.operators.academic_post import CONTROL_KEY

TRAIN_BEFORE = 20130701

WITHDRAWAL_RISK = RiskModel(
    keys=CONTROL_KEY,
    label="withdrawn",
    features={
        "filed_by": "filer",
        "on_behalf_of": "dealer",
        "is_late": "delay > 900",
        "delay_scale": "floor(log(4, greatest(delay, 1)))",
        "is_large": "volume >= 1000000",
        "size_scale": "floor(log10(volume))",
        "in_office_hours": "hour BETWEEN 8 AND 16",
        "part_of_day": "hour DIV 3",
        "has_usual_price": "price BETWEEN 20 AND 150",
    },
    weights=2**14,
    penalty=3.0,
)


def build_withdrawal_dataset(post_reports: DataFrame) -> DataFrame:
    """Return the original report's features and a `withdrawn` label, one row per control key."""
    is_original = f"{academic_post.IS_TRADE} AND trd_st_cd = 'T'"
    feature_exprs = {
        "filer": "xxhash64(coalesce(rptg_party_id, ''))",
        "dealer": "xxhash64(coalesce(nullif(rptg_party_gvp_id, ''), rptg_party_id, ''))",
        "delay": REPORT_DELAY,
        "volume": "entrd_vol_qt",
        "price": "rptd_pr",
        "hour": f"{second_of_day('exctn_tm')} DIV 3600",
    }
    originals_and_cancels = post_reports.filter(
        f"{is_original} OR {academic_post.IS_CANCEL}"
    )
    return aggregate_by(
        with_columns(
            originals_and_cancels, cancels=academic_post.IS_CANCEL, **feature_exprs
        ),
        CONTROL_KEY,
        withdrawn="any(cancels)",
        **{name: f"max(IF(cancels, NULL, {name}))" for name in feature_exprs},
    ).filter("filer IS NOT NULL")


def evaluate_withdrawal_risk(
    post_reports: DataFrame, model_dir: str, train_before: int = TRAIN_BEFORE
) -> Evaluation:
    """Train on trades executed before `train_before` (yyyymmdd) and evaluate on the rest."""
    dataset = build_withdrawal_dataset(post_reports)
    return WITHDRAWAL_RISK.evaluate(
        dataset, f"trd_exctn_dt < {train_before}", model_dir
    )
