"""Segment customers by screen usage, with k-means on their share of visits per screen."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    when,
    zip_with,
)

from logwharf.operators.activity import get_visits
from logwharf.storage.files import cached, materialize

_CUSTOMERS_PER_TASK = 100_000
# k-means can converge to a poor local optimum, so keep the lowest-cost model of several initializations.
_N_INITIALIZATIONS = 3


class Segmentation(NamedTuple):
    """``customers`` holds segments and centroid distances; ``means`` holds the mean share per segment and screen."""

    customers: DataFrame
    means: DataFrame


def _with_segment(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    n_customers = profiles.count()
    if not n_customers:
        return profiles.withColumn("segment", lit(0))
    # The initial centroids depend on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(
        math.ceil(n_customers / _CUSTOMERS_PER_TASK), "customerid"
    )
    features = partitioned.sortWithinPartitions("customerid").select(
        array_to_vector("profile").alias("features")
    )

    def fit(run: int) -> KMeansModel:
        return KMeans(
            k=n_segments,
            seed=seed * _N_INITIALIZATIONS + run,
            maxIter=50,
            predictionCol="segment",
        ).fit(features)

    with cached(features), ThreadPoolExecutor(_N_INITIALIZATIONS) as pool:
        model = min(
            pool.map(fit, range(_N_INITIALIZATIONS)),
            key=lambda candidate: candidate.summary.trainingCost,
        )
    return model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    ).drop("features")


def segment_customers(
    events: DataFrame,
    n_segments: int = 5,
    n_screens: int = 20,
    min_visits: int = 20,
    seed: int = 0,
) -> Segmentation:
    """Segment customers with at least ``min_visits`` visits by their visit shares on the top ``n_screens`` screens."""
    usage = materialize(get_visits(events).groupBy("customerid", "view_id").count())
    ranked_screens = (
        usage.groupBy("view_id")
        .agg(F.sum("count").alias("visits"))
        .orderBy(desc("visits"), "view_id")
    )
    top_screens = [row["view_id"] for row in ranked_screens.take(n_screens)]

    visit_counts = [
        when(col("view_id") == screen, col("count")).otherwise(0)
        for screen in top_screens
    ]
    shares = [F.sum(visit_count) / F.sum("count") for visit_count in visit_counts]
    profiles = usage.groupBy("customerid").agg(
        F.sum("count").alias("n_visits"),
        array(*shares).cast("array<double>").alias("profile"),
    )
    assigned = _with_segment(
        materialize(profiles.filter(col("n_visits") >= min_visits)), n_segments, seed
    )

    centroid = array(*[avg(col("profile")[i]) for i in range(len(top_screens))]).cast(
        "array<double>"
    )
    centroids = assigned.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    share_by_screen = map_from_arrays(lit(top_screens).cast("array<string>"), "mean")
    # Safe to broadcast: the centroids have only one row per segment.
    with_centroids = assigned.join(broadcast(centroids), "segment")
    return Segmentation(
        with_centroids.select(
            "customerid", "n_visits", "segment", distance.alias("distance")
        ),
        centroids.select("segment", explode(share_by_screen).alias("view_id", "share")),
    )
