"""Cluster bonds by trading frequency and trade size."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import materialize

DEFAULT_NUM_CLASSES = 4
FEATURE_COLUMNS = ("trades", "active_days", "mean_volume")


def cluster_by_liquidity(
    trades: DataFrame, model_dir: str, num_classes: int = DEFAULT_NUM_CLASSES
) -> DataFrame:
    """Return each bond's liquidity features and k-means `cluster_id`, where 0 is the least traded.

    Features are log-transformed and standardised. Scaler parameters and centroids are saved to
    `liquidity_classes.json` in `model_dir`. Fitting is skipped if all features are constant.
    """
    features = aggregate_by(
        trades.filter("entrd_vol_qt > 0"),
        ["cusip_id"],
        trades="count(*)",
        active_days="count(DISTINCT trd_exctn_dt)",
        mean_volume="avg(entrd_vol_qt)",
    )
    log_features = {f"log_{feature}": f"ln({feature})" for feature in FEATURE_COLUMNS}
    has_variance = " OR ".join(f"min({name}) < max({name})" for name in log_features)
    bonds = materialize(with_columns(features, **log_features), varied=has_variance)
    if not bonds.figures["varied"]:
        return bonds.frame.selectExpr("cusip_id", *FEATURE_COLUMNS, "0 AS cluster_id")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=num_classes, seed=1, maxIter=100, tol=0.01),
        ]
    ).fit(bonds.frame)
    _, scaler, kmeans = model.stages
    centroids = [centroid.tolist() for centroid in kmeans.clusterCenters()]
    sorted_centroids = sorted(centroids)
    Folder(trades.sparkSession, model_dir).write_json(
        "liquidity_classes.json",
        {
            "features": list(log_features),
            "centres": scaler.mean.toArray().tolist(),
            "scales": scaler.std.toArray().tolist(),
            "class_means": sorted_centroids,
        },
    )
    cluster_ranks = ", ".join(
        str(sorted_centroids.index(centroid)) for centroid in centroids
    )
    return model.transform(bonds.frame).selectExpr(
        "cusip_id",
        *FEATURE_COLUMNS,
        f"array({cluster_ranks})[prediction] AS cluster_id",
    )
