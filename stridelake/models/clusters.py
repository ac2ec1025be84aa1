"""Engagement segments learned by k-means.

Clusters are initialised from the fixed step-count segments, which MLlib's k-means does not support. The result is
reproducible and never worse than the fixed segmentation, since no iteration increases the total squared distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    lit,
    struct,
)

from stridelake.errors import StrideLakeError
from stridelake.functions.labels import STEP_THRESHOLDS
from stridelake.models.moments import compute_moments
from stridelake.sources.scratch import materialize

BEHAVIOUR_MEASURES = (
    "total_steps",
    "very_active_minutes",
    "lightly_active_minutes",
    "sedentary_minutes",
)
_FEATURES = (
    "mean_steps",
    "mean_very_active_minutes",
    "mean_lightly_active_minutes",
    "mean_sedentary_minutes",
)
_STANDARDISED_FEATURES = tuple(f"standard_{feature}" for feature in _FEATURES)
_N_CLUSTERS = len(STEP_THRESHOLDS) + 1
_MAX_ITERATIONS = 300

Centroid = Sequence[float]


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(_STANDARDISED_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _reseed_empty_clusters(
    users_df: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed empty clusters with the users farthest from existing centroids, stopping if no distinct points remain."""
    while len(centroids) < _N_CLUSTERS:
        ((distance, farthest_point),) = users_df.agg(
            F.max(
                struct(
                    array_min(_squared_distances(centroids)),
                    array(*_STANDARDISED_FEATURES),
                )
            )
        ).first()
        if distance < 1e-24:
            break
        centroids = [*centroids, farthest_point]
    return centroids


def _run_kmeans(users_df: DataFrame, max_reassignments: float) -> Column:
    """Run Lloyd's algorithm, one scan per iteration, until at most `max_reassignments` users would change cluster."""
    cluster = sum(
        ((col("mean_steps") >= threshold).cast("int") for threshold in STEP_THRESHOLDS),
        lit(0),
    )
    prev_cluster, prev_centroids = lit(-1), None
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            users_df.withColumns({"cluster": cluster, "earlier": prev_cluster})
            .groupBy("cluster")
            .agg(
                array(*map(avg, _STANDARDISED_FEATURES)),
                count_if(col("cluster") != col("earlier")),
            )
            .collect()
        )
        if (
            prev_centroids
            and sum(n_reassigned for *_, n_reassigned in cluster_stats)
            <= max_reassignments
        ):
            ids_by_steps = sorted(
                range(len(prev_centroids)), key=prev_centroids.__getitem__
            )
            return (array_position(lit(ids_by_steps), prev_cluster) - 1).cast("int")
        cluster_ids, centroids, _ = map(list, zip(*sorted(cluster_stats)))
        next_centroids = _reseed_empty_clusters(users_df, centroids)
        ids_unchanged = cluster_ids == list(range(len(next_centroids)))
        prev_cluster = cluster
        prev_centroids = centroids if ids_unchanged else None
        cluster = _nearest_centroid(next_centroids)
    raise StrideLakeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def behaviour_clusters(activity_days: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each user's mean daily measures and `cluster_id`, numbered from 0 by ascending mean steps.

    Distances are computed on standardised means. `tolerance` is the maximum fraction of users that may remain closer
    to another cluster's centroid than to their own.
    """
    mean_exprs = [
        avg(measure).alias(feature)
        for measure, feature in zip(BEHAVIOUR_MEASURES, _FEATURES)
    ]
    users_df = materialize(activity_days.groupBy("user_id").agg(*mean_exprs).dropna())
    stats = compute_moments(users_df, _FEATURES)
    if not stats:
        return users_df.withColumn("cluster_id", lit(0))
    scaling_params = zip(
        _STANDARDISED_FEATURES,
        _FEATURES,
        stats.mean * stats.unit,
        stats.deviation * stats.unit,
        stats.varies,
    )
    standardised_df = users_df.withColumns(
        {
            output_col: (
                (col(feature) - float(mean)) / float(stddev)
                if has_variance
                else lit(0.0)
            )
            for output_col, feature, mean, stddev, has_variance in scaling_params
        }
    )
    cluster = _run_kmeans(standardised_df, tolerance * stats.count)
    return standardised_df.select(*users_df.columns, cluster.alias("cluster_id"))
