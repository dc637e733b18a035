"""Tests that k-means over the VA-file matches Lloyd's algorithm while fetching fewer vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from campusmart.llm.centroids import KMeansConfig, cluster_vectors
from campusmart.llm.va_file import QuantisationGrid
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_k_means(
    rows: list[tuple], settings: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    points = [
        (vec_id, [math.floor(x * settings.scale) for x in vector])
        for vec_id, vector in rows
    ]
    sorted_by_hash = sorted(
        points,
        key=lambda row: hashlib.sha256(
            f"{settings.seed}:{row[0]}".encode()
        ).hexdigest(),
    )
    centroids = [point for _, point in sorted_by_hash[: settings.clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(settings.rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest_centroid(point)[0]].append(point)
        centroids = [
            [sum(xs) // len(cluster) for xs in zip(*cluster)] or prev
            for cluster, prev in zip(clusters, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def make_blobs(count: int, noise: float) -> list[tuple]:
    rng = random.Random(0)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    return [
        (vec_id, [x + rng.gauss(0, noise) for x in rng.choice(centres)])
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        KMeansConfig(5, 6, 4, bits=1),
        KMeansConfig(11, 6, 3, seed=1, bits=8),
        KMeansConfig(4, 6, 3, scale=1),
        KMeansConfig(3, 6, 0),
    ],
    ids=["one bit", "eight bits", "coarse points with many ties", "no rounds"],
)
def test_matches_reference_lloyd_algorithm(frame, settings):
    rows = [*make_blobs(600, 0.6), (600, [500.0] * 6)]
    result = cluster_vectors(frame(VECTOR_SCHEMA, *rows).repartition(3), settings)
    expected, centroids = reference_k_means(rows, settings)
    assert (
        collect_sorted_tuples(result.assigned, "vec_id", "cluster", "distance")
        == expected
    )
    distances = [
        [distance for _, cluster, distance in expected if cluster == i]
        for i in range(settings.clusters)
    ]
    assert collect_sorted_tuples(result.clusters) == [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]


def test_resumes_from_saved_clusters_and_assigns_new_vectors(spark, frame, tmp_path):
    rows = make_blobs(400, 0.8)
    cluster_vectors(
        frame(VECTOR_SCHEMA, *rows), KMeansConfig(5, 6, 1)
    ).clusters.write.parquet(f"{tmp_path}/clusters")
    resumed = cluster_vectors(
        frame(VECTOR_SCHEMA, *rows),
        KMeansConfig(5, 6, 2),
        spark.read.parquet(f"{tmp_path}/clusters"),
    )
    expected, _ = reference_k_means(rows, KMeansConfig(5, 6, 3))
    assert (
        collect_sorted_tuples(resumed.assigned, "vec_id", "cluster", "distance")
        == expected
    )

    assigned_df = cluster_vectors(
        frame(VECTOR_SCHEMA, *rows[:3]), KMeansConfig(5, 6, 0), resumed.clusters
    ).assigned
    assert (
        collect_sorted_tuples(assigned_df, "vec_id", "cluster", "distance")
        == expected[:3]
    )
    assert cluster_vectors(
        frame(VECTOR_SCHEMA), KMeansConfig(5, 6, 0), resumed.clusters
    ).assigned.isEmpty()
    for incompatible_settings in (KMeansConfig(4, 6), KMeansConfig(5, 7)):
        with pytest.raises(ValueError, match="do not fit"):
            cluster_vectors(
                frame(VECTOR_SCHEMA, *rows), incompatible_settings, resumed.clusters
            )


def test_skips_fetching_vectors_whose_assignment_cannot_change(frame):
    fetch_counts = cluster_vectors(
        frame(VECTOR_SCHEMA, *make_blobs(2000, 0.2)), KMeansConfig(5, 6, 5)
    ).fetched
    assert fetch_counts[0] == 2000 and fetch_counts[-1] < 500


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_bounds_contain_exact_distance(bits):
    points = (
        np.random.default_rng(bits).standard_cauchy((500, 5)) * [0, 1, 10, 100, 1000]
    ).astype(np.int64)
    grid = QuantisationGrid.around(
        points.min(0), points.max(0), points.mean(0), points.std(0), bits
    )
    centroids = points[:7]
    approximations = grid.approximate(points)
    lower, upper = grid.intervals(approximations, centroids)
    distance_to_mean = ((points - centroids.sum(0) // 7) ** 2).sum(1, keepdims=True)
    exact = ((points[:, None] - centroids) ** 2).sum(2) - distance_to_mean
    assert (lower <= exact).all() and (exact <= upper).all()
    assert len(approximations[0].as_py()) == math.ceil(5 * bits / 8)


@pytest.mark.parametrize("bits", range(1, 9))
@pytest.mark.parametrize(
    "reach",
    [3, 10_000, 10_400, 2**27],
    ids=["ties", "ints just do", "ints just fail", "huge"],
)
def test_candidates_include_nearest_centroid_of_each_set(bits, reach):
    points = np.random.default_rng(bits).integers(
        -reach, reach, (400, 5), endpoint=True
    )
    points[:2] = [[-reach], [reach]]
    grid = QuantisationGrid.around(
        points.min(0), points.max(0), points.mean(0), points.std(0), bits
    )
    centroid_sets = points[:6], points[6:12]
    for centroids, candidates in zip(
        centroid_sets,
        grid.contenders(grid.approximate(points), *centroid_sets),
        strict=True,
    ):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert candidates[distances == distances.min(1, keepdims=True)].all()
        assert bits < 6 or candidates.sum() < 1.5 * len(points)


@pytest.mark.parametrize(
    ("least", "greatest", "width"),
    [(0, 0, 1), (-128, 127, 1), (0, 128, 2), (-129, -5, 2), (1, 2**15, 4)],
)
def test_vectors_are_packed_losslessly_with_minimal_byte_width(least, greatest, width):
    points = np.array([[least, greatest, least], [greatest, least, least]])
    grid = QuantisationGrid.around(
        points.min(0), points.max(0), points.mean(0), points.std(0), 4
    )
    packed = grid.pack(points)
    assert (
        len(packed[0].as_py()) == 3 * width
        and (grid.unpack(packed[1:]) == points[1:]).all()
    )


def test_invalid_vectors_null_ids_and_duplicate_rows(frame):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = frame(
        VECTOR_SCHEMA,
        *enumerate(invalid_vectors),
        (None, [-0.5, 0.0]),
        *[(10, [1.0, 1.0])] * 2,
    )
    result = cluster_vectors(
        with_conflicting_columns(df.selectExpr("*", "'x' AS cluster", "1 AS _point")),
        KMeansConfig(8, 2),
    )
    assert collect_sorted_tuples(
        result.assigned, "vec_id", "cluster", "distance", "_point"
    ) == [(None, 2, 0, 1), *[(10, 0, 0, 1)] * 2]
    assert collect_sorted_tuples(result.clusters) == [
        (0, [1024, 1024], 2, 0),
        (1, [1024, 1024], 0, 0),
        (2, [-512, 0], 1, 0),
    ]


def test_empty_input(frame):
    result = cluster_vectors(frame(VECTOR_SCHEMA), KMeansConfig(2, 2))
    assert (
        collect_sorted_tuples(result.assigned, "cluster", "distance")
        == collect_sorted_tuples(result.clusters)
        == result.fetched
        == []
    )


def test_rejects_components_too_large_for_exact_distances(frame):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(frame(VECTOR_SCHEMA, (1, [1e300, 0.0])), KMeansConfig(1, 2))
