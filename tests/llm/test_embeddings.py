"""Tests that embedding near-dedup matches brute force and that binary codes give unbiased, bounded estimates."""

import numpy as np
import pytest

from campusmart.llm import binary_codes, embeddings
from campusmart.llm.cliques import find_centroid_cliques
from campusmart.llm.embeddings import CosineSearchConfig, find_embedding_near_duplicates
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


@pytest.mark.parametrize(
    ("dimension", "tile_size"), [(64, 1024), (64, 60), (100, 200), (3, 200)]
)
def test_matches_brute_force_with_cells_and_tiles(frame, dimension, tile_size):
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(150, dimension))
    skewed_indices = rng.choice(150, size=1200, p=[0.4, *[0.6 / 149] * 149])
    vectors = (
        centres[skewed_indices] + rng.normal(size=(1200, dimension)) * 0.15
    ) * rng.uniform(0.1, 9, (1200, 1))
    vectors[rng.choice(1200, 100)] = vectors[0]
    labels = rng.integers(2, size=1200)
    df = frame(VECTOR_SCHEMA, *zip(range(1200), vectors.tolist(), labels.tolist()))
    result = find_embedding_near_duplicates(df, CosineSearchConfig(tile_size=tile_size))
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, labels
    )


def test_dense_clusters_with_outliers_match_brute_force(frame):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    nearby_centre = centre + rng.normal(size=64) * 0.19
    cluster_specs = [
        (centre, 500, 0.01),
        (nearby_centre, 150, 0.03),
        (centre, 100, 0.1),
        (centre, 100, 0.2),
        (0, 350, 1),
    ]
    vectors = np.concatenate(
        [
            mean + rng.normal(size=(count, 64)) * noise
            for mean, count, noise in cluster_specs
        ]
    )
    vectors[rng.choice(1200, 60)] = vectors[0]
    labels = rng.choice(2, size=1200, p=[0.7, 0.3])
    df = frame(VECTOR_SCHEMA, *zip(range(1200), vectors.tolist(), labels.tolist()))
    assert collect_sorted_tuples(
        find_embedding_near_duplicates(df, CosineSearchConfig(tile_size=60)),
        *RESULT_COLUMNS,
    ) == brute_force_dedup(vectors, labels)


def test_skips_pairwise_comparisons_within_dense_cluster(frame, monkeypatch):
    rng = np.random.default_rng(6)
    captured = []
    in_tile_pairs = embeddings._in_tile_pairs
    monkeypatch.setattr(
        embeddings,
        "_in_tile_pairs",
        lambda rows: captured.append(in_tile_pairs(rows)) or captured[-1],
    )
    vectors = rng.normal(size=(4000, 64))
    vectors[:3000] = vectors[0] + vectors[:3000] * 1e-3
    df = frame(
        VECTOR_SCHEMA,
        *((vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())),
    )
    result = find_embedding_near_duplicates(df, CosineSearchConfig(tile_size=100))
    assert (
        collect_sorted_tuples(result.filter("n_links > 0"), "n_links", "component_id")
        == [(2999, 0)] * 3000
    )
    assert (
        captured[0]
        .filter("clique IS NOT NULL")
        .groupBy("node", "table")
        .count()
        .filter("count > 2")
        .isEmpty()
    )


def test_clique_is_limited_to_half_threshold_angle_and_requires_nonzero_centroid(frame):
    half_angle = np.arccos(0.98) / 2
    polar_coords = [(0, 1e200), (0.999, 1e-200), (-0.999, 1), (1.001, 1), (-1.001, 1)]
    boundary_rows = [
        (node, 2, 0, [np.cos(t * half_angle) * norm, np.sin(t * half_angle) * norm])
        for node, (t, norm) in enumerate(polar_coords)
    ]
    opposite_rows = [(5, 1, 1, [1.0, 0.0]), (6, 1, 1, [-1.0, 0.0])]
    df = frame(
        "node long, copies long, crowd long, vector array<double>",
        *boundary_rows,
        *opposite_rows,
    )
    assert collect_sorted_tuples(find_centroid_cliques(df, 0.98)) == [
        (0, 0, 4),
        (1, 0, 4),
        (2, 0, 4),
    ]


def test_estimates_are_unbiased_and_bound_filters_dissimilar_vectors():
    pair = np.array([[1.0, 0, 0, 0], [0.6, 0.8, 0, 0]])
    rotated_pairs = [
        binary_codes.normalize_and_rotate(pair, seed) for seed in range(1000)
    ]
    estimates = [
        binary_codes.estimate_cosines(*binary_codes.encode(rotated), rotated)[0, 1]
        for rotated in rotated_pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)

    random_vectors = binary_codes.normalize_and_rotate(
        np.random.default_rng(1).normal(size=(500, 64)), seed=0
    )
    codes, factors = binary_codes.encode(random_vectors)
    lower_bounds = binary_codes.min_cosine_estimates(factors, 64, 0.98, 1e-7)
    assert np.array_equal(
        binary_codes.estimate_cosines(codes, factors, random_vectors)
        >= lower_bounds[:, None],
        np.eye(500),
    )


def test_invalid_vectors_and_null_labels_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*((vector, 1) for vector in invalid_vectors), ([1.0, 2.0], None)] * 2
    result = find_embedding_near_duplicates(
        frame(VECTOR_SCHEMA, *((vec_id, *row) for vec_id, row in enumerate(rows)))
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (vec_id, 0, vec_id, True) for vec_id in range(14)
    ]


def test_extreme_values_mixed_dimensions_and_null_or_duplicate_ids(frame):
    df = frame(
        VECTOR_SCHEMA,
        *[
            (5, [1e200, 1e200], 1),
            (6, [1e-200, 1e-200], 1),
            (6, [1e-200, 1e-200], 1),
            (None, [2.0, 2.0], 1),
        ],
        *[(1, [1.0, 1.0, 0.0], 1), (2, [1.0, 1.0], 2), (3, [-1.0, -1.0], 1)],
    )
    assert collect_sorted_tuples(
        find_embedding_near_duplicates(with_conflicting_columns(df)), *RESULT_COLUMNS
    ) == [
        (None, 3, 5, False),
        *((vec_id, 0, vec_id, True) for vec_id in (1, 2, 3)),
        (5, 3, 5, True),
        *[(6, 3, 5, False)] * 2,
    ]


def test_empty_input(frame):
    assert find_embedding_near_duplicates(frame(VECTOR_SCHEMA)).collect() == []
