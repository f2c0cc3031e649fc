"""Segment customers by service frequency, revenue and recall rate."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.errors import ConvergenceError
from yardbook.functions.events import is_recall
from yardbook.functions.numbers import exact_sum
from yardbook.session import materialize

_MAX_FIT_ATTEMPTS = 5


def segment_accounts(
    current_orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each account's job count, revenue, recall share and k-means ``segment``.

    Jobs and revenue are log-transformed, and all three features are standardised. Segments are
    numbered from 0 by ascending revenue so that labels are consistent across runs.
    """
    billed_amount = F.when(F.col("completedamount") > 0, F.col("completedamount"))
    accounts = materialize(
        current_orders.dropna(subset="accountid")
        .groupBy("accountid")
        .agg(
            F.count("*").alias("jobs"),
            exact_sum(billed_amount, 6, "double").alias("revenue"),
            (F.count_if(is_recall()) / F.count("*")).alias("recall_share"),
        )
    )
    features = [F.log1p("jobs"), F.log1p("revenue"), F.col("recall_share")]
    stats = accounts.agg(
        *(F.array(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if stats[0][0] is None:
        return accounts.withColumn("segment", F.lit(0))
    scaled = [
        (f - mean) / (stddev or math.inf) for f, (mean, stddev) in zip(features, stats)
    ]
    features_df = accounts.withColumn("features", array_to_vector(F.array(*scaled)))

    model = _fit_kmeans(features_df, num_segments, seed)
    centers = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *accounts.columns, segment.alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster ends up empty."""
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_segments, maxIter=200, tol=0.005, solver="row")
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            return model
    raise ConvergenceError(
        f"every start left a segment empty; ask for fewer than {num_segments}"
    )
