"""Fit, save and evaluate a logistic regression model for a binary outcome."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import materialize

log = logging.getLogger(__name__)

_NUM_RISK_BINS = 10_000


@dataclass(frozen=True)
class Evaluation:
    """The held-out rows with their predicted `risk`, and the evaluation metrics."""

    scored: DataFrame
    quality: dict[str, float | None]


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression of the boolean `label` on categorical `features` defined in SQL.

    Categories are hashed into a fixed number of weights, so the model's size doesn't grow with the
    number of dealers, and a category unseen in training contributes nothing to the prediction.
    """

    keys: Sequence[str]
    label: str
    features: Mapping[str, str]
    weights: int
    penalty: float

    def fit(self, dataset: DataFrame, model_dir: str) -> None:
        """Train on `dataset` and save the model to the new directory `model_dir`."""
        weighted_examples = aggregate_by(
            self._featured(dataset), [*self.features, self.label], cases="count(*)"
        )
        # One featureless pseudo-observation per class keeps the risk in (0, 1) even with little data.
        prior = dataset.sparkSession.range(0, 2, 1, 1).selectExpr(
            f"id = 1 AS {self.label}", "1L AS cases"
        )
        examples = weighted_examples.unionByName(prior, allowMissingColumns=True)
        training = materialize(
            with_columns(examples, outcome=f"DOUBLE({self.label})"), cases="sum(cases)"
        )
        regression = LogisticRegression(
            labelCol="outcome",
            weightCol="cases",
            regParam=self.penalty / training.figures["cases"],
            standardization=False,
            maxIter=30,
            tol=1e-5,
        )
        regression.fit(self._hashed(training.frame)).save(f"{model_dir}/model")

    def score(self, dataset: DataFrame, model_dir: str) -> DataFrame:
        """Add a `risk` column with the saved model's predicted probability."""
        model = LogisticRegressionModel.load(f"{model_dir}/model")
        predictions = model.transform(self._hashed(self._featured(dataset)))
        return predictions.select(
            *dataset.columns, vector_to_array("probability")[1].alias("risk")
        )

    def evaluate(
        self, dataset: DataFrame, train_condition: str, model_dir: str
    ) -> Evaluation:
        """Fit on rows matching the SQL `train_condition`, then score and evaluate the rest."""
        materialized_df = materialize(dataset).frame
        self.fit(materialized_df.filter(train_condition), model_dir)
        held_out = self.score(
            materialized_df.filter(f"NOT ({train_condition})"), model_dir
        )
        predictions = held_out.selectExpr(*self.keys, self.label, "risk")
        metrics = compute_metrics(predictions, self.label)
        log.info("held-out quality of %s: %s", self.label, metrics)
        Folder(dataset.sparkSession, model_dir).write_json("quality.json", metrics)
        return Evaluation(predictions, metrics)

    def _featured(self, dataset: DataFrame) -> DataFrame:
        return with_columns(
            dataset,
            **{
                name: f"coalesce(STRING({sql}), '?')"
                for name, sql in self.features.items()
            },
        )

    def _hashed(self, features_df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=self.weights,
        )
        return hasher.transform(features_df)


def compute_metrics(predictions: DataFrame, label: str) -> dict[str, float | None]:
    """Return the row count, positive rate, mean risk and area under the ROC curve.

    Risks are first aggregated into narrow fixed-width bins, so only the bins need sorting.
    """
    bins = aggregate_by(
        predictions,
        [f"floor(risk * {_NUM_RISK_BINS}) AS level"],
        positives=f"DOUBLE(count_if({label}))",
        negatives=f"DOUBLE(count_if(NOT {label}))",
        risk="sum(risk)",
    )
    ranked_bins = with_columns(
        bins, beaten="sum(negatives) OVER (ORDER BY level) - negatives / 2"
    )
    row_count_sql = "sum(positives + negatives)"
    metrics = aggregate_by(
        ranked_bins,
        [],
        cases=f"BIGINT(coalesce({row_count_sql}, 0))",
        positive_share=f"sum(positives) / {row_count_sql}",
        mean_risk=f"sum(risk) / {row_count_sql}",
        area_under_roc="try_divide(sum(positives * beaten), sum(positives) * sum(negatives))",
    )
    return metrics.first().asDict()
