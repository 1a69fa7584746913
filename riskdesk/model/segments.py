"""Cluster points into segments with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

_MAX_ITERATIONS = 100
_MISASSIGNMENT_TOLERANCE = 0.01
_DISTANCE_EPSILON = 1e-9


def _centroid_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return an array column of the Euclidean distances from a point to each centroid."""
    squared_distance_exprs = [
        " + ".join(
            f"pow(`{name}` - double('{value}'), 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    ]
    return F.array(*(F.sqrt(F.expr(expr)) for expr in squared_distance_exprs))


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    distances = _centroid_distances(feature_cols, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _refine_centroids(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids, num_segments: int
) -> tuple[Centroids, Centroids]:
    """Return the centroids used to assign points to segments, and the resulting segment means.

    MLlib may leave a segment empty, or stop while some points are still closer to another
    segment's mean. This corrects both cases; a converged fit exits on the first iteration.
    """
    for _ in range(_MAX_ITERATIONS):
        means_df = df.groupBy(_nearest_centroid(feature_cols, centroids)).agg(
            F.array(*map(F.avg, feature_cols))
        )
        segments = sorted(means_df.collect())
        active_centroids = [centroids[index] for index, _ in segments]
        means = [mean for _, mean in segments]
        nearest_distance = F.array_min(_centroid_distances(feature_cols, means))
        misassignment_rate, max_distance, farthest_point = df.agg(
            F.avg(
                (
                    _nearest_centroid(feature_cols, active_centroids)
                    != _nearest_centroid(feature_cols, means)
                ).cast("int")
            ),
            F.max(nearest_distance),
            F.max_by(F.array(*feature_cols), nearest_distance),
        ).first()
        if len(means) < num_segments and max_distance > _DISTANCE_EPSILON:
            centroids = [*means, farthest_point]
        elif misassignment_rate > _MISASSIGNMENT_TOLERANCE:
            centroids = means
        else:
            break
    return active_centroids, means


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 0
) -> DataFrame:
    """Add each point's ``segment`` and its ``distance`` from that segment's mean.

    No segment is empty if there are at least ``num_segments`` distinct points. ``df`` is
    scanned many times, so it should be materialized.
    """
    if df.isEmpty():
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    vectors_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    model = KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01).fit(
        vectors_df
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, means = _refine_centroids(df, feature_cols, centroids, num_segments)
    assigned_df = df.withColumn("segment", _nearest_centroid(feature_cols, centroids))
    return assigned_df.withColumn(
        "distance", _centroid_distances(feature_cols, means)[F.col("segment")]
    )
