"""Deterministic k-means clustering.

MLlib's k-means is initialised from random rows, so its clusters depend on the partitioning. This version is initialised
from equal-sized buckets of the first feature. Each iteration is one aggregation and never increases the within-cluster
variance, so the result is never worse than those buckets, and clusters keep roughly the same order across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.operators.ordering import assign_row_numbers
from campusmart.sources.scratch import save

MAX_ITERATIONS = 200

# Round centroids so that the floating-point summation order across tasks does not affect cluster assignments.
_CENTROID_DIGITS = 9

type Centres = dict[int, list[float]]


def k_means(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a ``segment`` cluster ID from 0 to k - 1, using Euclidean distance over the standardised non-null features.

    ``tolerance`` is the maximum fraction of rows that may end up closer to another cluster's centroid than their own.
    """
    stddevs = {
        f"spread_{name}": F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in features
    }
    saved, row_count, stats = save(
        df, "points", **{f"mean_{name}": F.avg(name) for name in features}, **stddevs
    )
    if not row_count:
        return saved.withColumn("segment", F.lit(0))
    scaled_features = {
        f"_axis_{name}": F.coalesce(
            (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"], F.lit(0.0)
        )
        for name in features
    }
    points = saved.withColumns(scaled_features)

    ranked = assign_row_numbers(
        points, [features[0], id_column], "_order", row_count=row_count
    )
    bucket = _rank_to_bucket(F.col("_order") - 1, row_count, k)
    centroids, _ = _compute_centroids(ranked, list(scaled_features), bucket, bucket)
    previous = None
    for _ in range(MAX_ITERATIONS):
        centroids = _reseed_empty_clusters(
            points, id_column, list(scaled_features), centroids, k
        )
        nearest = _nearest(list(scaled_features), centroids)["segment"]
        new_centroids, reassigned_count = _compute_centroids(
            points,
            list(scaled_features),
            nearest,
            nearest if previous is None else previous,
        )
        if previous is not None and reassigned_count <= tolerance * row_count:
            return points.withColumn("segment", previous).drop(*scaled_features)
        previous = nearest if len(new_centroids) == len(centroids) else None
        centroids = new_centroids
    raise RuntimeError(f"The segments did not settle within {MAX_ITERATIONS} passes")


def _rank_to_bucket(rank: Column, row_count: int, k: int) -> Column:
    """Map a zero-based rank to one of k near-equal buckets, with the larger buckets first."""
    size, remainder = divmod(row_count, k)
    return sum(
        (
            (rank >= bucket * size + min(bucket, remainder)).cast("int")
            for bucket in range(1, k)
        ),
        start=F.lit(0),
    )


def _nearest(features: Sequence[str], centroids: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment``."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        deltas = (
            f"(`{feature}` - {value!r}D)"
            for feature, value in zip(features, centroid, strict=True)
        )
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(
            f"named_struct('distance', {distance}, 'segment', {cluster_id})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column, previous: Column
) -> tuple[Centres, int]:
    """Return the centroid of each non-empty cluster and the number of rows that changed cluster."""
    assigned = points.withColumns({"_segment": cluster, "_previous": previous})
    reassigned_count = F.count_if(F.col("_segment") != F.col("_previous"))
    means = (F.round(F.avg(feature), _CENTROID_DIGITS) for feature in features)
    clusters = assigned.groupBy("_segment").agg(reassigned_count, *means).collect()
    return {cluster_id: centroid for cluster_id, _, *centroid in clusters}, sum(
        count for _, count, *_ in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    centroids: Centres,
    k: int,
) -> Centres:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        candidates = points.withColumn(
            "_distance", _nearest(features, centroids)["distance"]
        )
        candidates = candidates.filter(F.col("_distance") > 10.0**-_CENTROID_DIGITS)
        farthest = (
            candidates.orderBy(F.desc("_distance"), id_column).select(*features).first()
        )
        if farthest is None:
            break
        centroids = {**centroids, cluster_id: list(farthest)}
    return centroids
