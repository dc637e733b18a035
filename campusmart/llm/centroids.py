"""Exact k-means over a vector approximation file (VA-file).

Each vector is stored once, alongside an approximation quantised to a few bits per component. Each iteration scans the
approximations first: lookup tables give distance bounds per centroid, and if only one candidate centroid remains, it is
the nearest. Cluster sums are updated incrementally, so a vector whose assignment provably has not changed is skipped.
Only the remaining vectors are fetched, compared with their candidates, and moved from the old sum to the new one.

Previous assignments are recomputed from the previous centroids. An iteration therefore writes nothing and shuffles only
the deltas of the sums, and a failed task can simply be retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, isqrt, nan
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.llm.arrays import lists_to_matrix
from campusmart.llm.rows import AliasedColumns, add_library_to_worker_path
from campusmart.llm.va_file import (
    QuantisationGrid,
    find_nearest_centroids,
    pack_flags,
    unpack_flags,
)
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import lookup
from campusmart.sources.scratch import save

# Maximum number of distance intervals a task holds in memory at once.
_INTERVALS = 1 << 18


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Each component x is converted to the integer floor(``scale`` * x).

    ``bits`` is the quantisation width per component. It affects how many vectors are fetched, but never the result.
    """

    clusters: int
    dimensions: int
    rounds: int = 10
    seed: int = 0
    scale: int = 1024
    bits: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions) < 1
            or self.rounds < 0
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "k-means needs a cluster, a dimension, no negative rounds, and from 1 to 8 bits"
            )

    @property
    def component_limit(self) -> int:
        """The largest scaled component for which every squared distance fits in a long."""
        return isqrt(2**60 // self.dimensions)


class ClusteringResult(NamedTuple):
    """The rows with their ``cluster`` and squared ``distance``, and each cluster's ``centroid``, ``size``, ``inertia``.

    ``fetched`` holds the number of full vectors fetched in each iteration.
    """

    assigned: DataFrame
    clusters: DataFrame
    fetched: list[int]


def cluster_vectors(
    vectors: DataFrame, config: KMeansConfig, initial_clusters: DataFrame | None = None
) -> ClusteringResult:
    """Cluster rows by ``embedding``, giving the same result as Lloyd's algorithm in integer arithmetic.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order; null ids sort
    last, and duplicate ids are ordered by their components. Each vector is assigned to the nearest centroid, with ties
    going to the lowest index. Each centroid is updated to the floor of its cluster's mean, or left unchanged if the
    cluster is empty.

    Pass the ``clusters`` of an earlier result as ``initial_clusters`` to warm-start from its centroids. This resumes
    the clustering or, with zero rounds, assigns new vectors to the existing clusters.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate rows
    are all counted. With fewer vectors than clusters, there are as many clusters as vectors. Input columns named like
    an output column are overwritten, all others are preserved, and empty input gives empty output. Raises
    ``ValueError`` if components are large enough for a squared distance to overflow a long.
    """
    spark = vectors.sparkSession
    aliased = AliasedColumns(vectors)
    valid_df = _filter_valid_vectors(aliased, config.dimensions)
    seeds = (
        _sample_initial_centroids(valid_df, aliased, config)
        if initial_clusters is None
        else _load_initial_centroids(initial_clusters, config)
    )
    if not len(seeds) or (initial_clusters is not None and valid_df.isEmpty()):
        empty_clusters = spark.createDataFrame(
            [], "cluster int, centroid array<long>, size long, inertia long"
        )
        return ClusteringResult(
            aliased.restore(valid_df, cluster=F.lit(0), distance=F.lit(0).cast("long")),
            empty_clusters,
            [],
        )

    add_library_to_worker_path(spark)
    grid = _build_grid(valid_df, config)
    encode_udf = F.arrow_udf(
        lambda batch: _encoded(grid, batch, config.scale),
        "_cells binary, _vector binary",
    )
    encoded = valid_df.withColumn("_encoded", encode_udf("_given")).select(
        *aliased.rows.columns, "_encoded.*"
    )
    va_file = save(encoded, "va-file").rows
    centroids, fetch_counts = _run_lloyd_iterations(
        va_file, grid, lists_to_matrix(seeds), config.rounds
    )

    assign_udf = F.arrow_udf(
        lambda cells, batch: _assign_clusters(grid, centroids, cells, batch),
        "cluster int, distance long",
    )
    with_nearest = va_file.withColumn(
        "_nearest", assign_udf("_cells", "_vector")
    ).select(*aliased.rows.columns, "_nearest.*")
    assigned = save(with_nearest, "assigned-vectors").rows
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": list(centroids),
        }
    )
    cluster_stats = aggregate_by(
        assigned, ["cluster"], size=F.count("*"), inertia=F.sum("distance")
    )
    clusters = lookup(
        spark.createDataFrame(centroid_table),
        cluster_stats,
        "cluster",
        {"size": 0, "inertia": 0},
    )
    return ClusteringResult(
        aliased.restore(assigned, "cluster", "distance"),
        save(clusters, "clusters").rows,
        fetch_counts,
    )


def _filter_valid_vectors(aliased: AliasedColumns, dimensions: int) -> DataFrame:
    """Return rows with a valid vector, added as ``_given``. These checks use codegen; a lambda would be interpreted."""
    vector = F.col("_given")
    # The NaN check evaluates to null if any component is null, which also drops the row.
    is_finite = (
        ~F.array_contains(vector, nan)
        & (F.array_min(vector) > -inf)
        & (F.array_max(vector) < inf)
    )
    rows = aliased.rows.withColumn("_given", aliased["embedding"].cast("array<double>"))
    return rows.filter((F.size(vector) == dimensions) & is_finite)


def _sample_initial_centroids(
    valid_df: DataFrame, aliased: AliasedColumns, config: KMeansConfig
) -> pa.ChunkedArray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), aliased["vec_id"].cast("string")), 256
    )
    ordered = valid_df.select(sample_key.alias("draw"), "_given").orderBy(
        F.asc_nulls_last("draw"), "_given"
    )
    scaled_vector = F.transform(
        "_given", lambda component: F.floor(component * config.scale)
    )
    return ordered.limit(config.clusters).select(scaled_vector).toArrow()[0]


def _load_initial_centroids(
    clusters: DataFrame, config: KMeansConfig
) -> pa.ChunkedArray:
    limit = config.component_limit
    centroid = F.col("centroid").cast("array<long>")
    is_valid = (F.size(centroid) == config.dimensions) & F.forall(
        centroid, lambda x: x.between(-limit, limit)
    )
    seeds = (
        clusters.orderBy("cluster")
        .limit(config.clusters + 1)
        .select(F.when(is_valid, centroid))
        .toArrow()[0]
    )
    if seeds.null_count or not 1 <= len(seeds) <= config.clusters:
        raise ValueError(f"The centroids to start from do not fit {config}")
    return seeds


def _build_grid(valid_df: DataFrame, config: KMeansConfig) -> QuantisationGrid:
    exploded = valid_df.select(F.posexplode("_given").alias("dimension", "x"))
    components = exploded.withColumn("x", F.floor(F.col("x") * config.scale))
    agg_exprs = {
        "least": F.min("x"),
        "greatest": F.max("x"),
        "mean": F.avg("x"),
        "deviation": F.stddev_pop("x"),
    }
    stats = (
        aggregate_by(components, ["dimension"], **agg_exprs)
        .toArrow()
        .sort_by("dimension")
    )
    minimum, maximum, mean, stddev = (stats[name].to_numpy() for name in agg_exprs)
    limit = config.component_limit
    if minimum.min() < -limit or maximum.max() > limit:
        raise ValueError(
            f"A component times the scale is beyond {limit}, too large for exact distances"
        )
    return QuantisationGrid.around(minimum, maximum, mean, stddev, config.bits)


def _encoded(grid: QuantisationGrid, vectors: pa.Array, scale: int) -> pa.Array:
    """Encode approximations and full vectors as binary, which Spark reads or skips without per-element decoding."""
    points = np.floor(lists_to_matrix(vectors) * scale).astype(np.int64)
    return pa.StructArray.from_arrays(
        [grid.approximate(points), grid.pack(points)], ["_cells", "_vector"]
    )


def _run_lloyd_iterations(
    va_file: DataFrame,
    grid: QuantisationGrid,
    centroids: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, list[int]]:
    """Return the final centroids and the fetch count per iteration, stopping early once the centroids converge."""
    # One row per cluster: its component sums followed by its size, stored as Python ints to avoid overflow.
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    previous, fetch_counts = None, []
    while len(fetch_counts) < max_iterations and not np.array_equal(
        centroids, previous
    ):
        stages = [centroids] if previous is None else [centroids, previous]
        deltas = _aggregate_sum_deltas(
            _fetch_candidate_vectors(va_file, grid, stages), grid, stages
        ).collect()
        for cluster, position, delta, _ in deltas:
            sums[cluster, position] += int(delta)
        fetch_counts.append(sum(row.fetched for row in deltas))
        sizes = sums[:, -1:]
        means = (sums[:, :-1] // np.maximum(sizes, 1)).astype(np.int64)
        previous = centroids
        centroids = np.where(sizes > 0, means, centroids)
    return centroids, fetch_counts


def _fetch_candidate_vectors(
    va_file: DataFrame, grid: QuantisationGrid, stages: list[np.ndarray]
) -> DataFrame:
    """Return the vectors that may have changed cluster, with their current and previous candidate centroids."""

    def flag_candidates(cells: pa.Array) -> pa.Array:
        current, *previous = grid.contenders(cells, *stages)
        is_unchanged = (
            (current.sum(axis=1) == 1) & (current == previous[0]).all(axis=1)
            if previous
            else np.zeros(len(current), bool)
        )
        return pc.if_else(
            is_unchanged, None, pack_flags(np.hstack([current, *previous]))
        )

    @F.arrow_udf("binary")
    def candidates_udf(cells: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                flag_candidates(cells[chunk])
                for chunk in _iter_row_slices(len(cells), stages[0])
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for the filter and again for the projection.
    flagged = va_file.select(
        "_vector", candidates_udf.asNondeterministic()("_cells").alias("_contenders")
    )
    return flagged.filter(F.isnotnull("_contenders"))


def _aggregate_sum_deltas(
    candidate_vectors: DataFrame, grid: QuantisationGrid, stages: list[np.ndarray]
) -> DataFrame:
    compute_deltas = partial(_compute_sum_deltas, grid, stages)
    partition_deltas = candidate_vectors.mapInArrow(
        compute_deltas, "cluster long, place long, change long, fetched long"
    )
    total_delta = F.sum(F.col("change").cast("decimal(28,0)"))
    return aggregate_by(
        partition_deltas,
        ["cluster", "place"],
        change=total_delta,
        fetched=F.sum("fetched"),
    )


def _compute_sum_deltas(
    grid: QuantisationGrid, stages: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each reassigned vector to its current cluster's sum and subtract it from its previous cluster's sum."""
    num_clusters, dimensions = stages[0].shape
    deltas, fetch_counts = np.zeros((2, num_clusters, dimensions + 1), np.int64)
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in _iter_row_slices(len(batch), stages[0])
    ):
        points = grid.unpack(batch["_vector"])
        candidates = np.hsplit(
            unpack_flags(batch["_contenders"], num_clusters * len(stages)), len(stages)
        )
        current, *previous = (
            find_nearest_centroids(points, *stage)[0]
            for stage in zip(stages, candidates, strict=True)
        )
        reassigned = current != previous[0] if previous else slice(None)
        points_with_count = np.pad(
            points[reassigned], [(0, 0), (0, 1)], constant_values=1
        )
        np.add.at(deltas, current[reassigned], points_with_count)
        if previous:
            np.subtract.at(deltas, previous[0][reassigned], points_with_count)
        fetch_counts[:, -1] += np.bincount(current, minlength=num_clusters)
    cluster, position = nonzero = np.nonzero(deltas | fetch_counts)
    yield pa.record_batch(
        {
            "cluster": cluster,
            "place": position,
            "change": deltas[nonzero],
            "fetched": fetch_counts[nonzero],
        }
    )


def _assign_clusters(
    grid: QuantisationGrid, centroids: np.ndarray, cells: pa.Array, points: pa.Array
) -> pa.Array:
    chunk_results = (
        find_nearest_centroids(
            grid.unpack(points[chunk]),
            centroids,
            *grid.contenders(cells[chunk], centroids),
        )
        for chunk in _iter_row_slices(len(cells), centroids)
    )
    clusters, distances = map(np.concatenate, zip(*chunk_results, strict=True))
    return pa.StructArray.from_arrays(
        [clusters.astype(np.int32), distances], ["cluster", "distance"]
    )


def _iter_row_slices(row_count: int, centroids: np.ndarray) -> Iterator[slice]:
    chunk_size = max(1, _INTERVALS // len(centroids))
    return (
        slice(start, start + chunk_size) for start in range(0, row_count, chunk_size)
    )
