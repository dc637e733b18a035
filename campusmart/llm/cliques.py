"""Find cliques of vectors in which every pair exceeds the similarity threshold, without pairwise comparisons.

Two vectors that each lie within half the threshold angle of a common direction lie within the full angle of each other.
A text embedded a million times with slight rounding noise therefore costs only one cosine computation per vector.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.llm.columns import let
from campusmart.llm.rows import SaltedRows
from campusmart.operators.aggregates import aggregate_by
from campusmart.sources.scratch import save

# Well above the rounding error of a double-precision cosine.
_COSINE_TOLERANCE = 1e-9


def find_centroid_cliques(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find the nodes close enough to their ``crowd``'s centroid that all pairwise cosines exceed the threshold.

    ``vectors`` has one row per ``node``, with its ``copies`` and a finite, non-zero ``vector``; vectors in the same
    ``crowd`` must have the same dimension. Returns ``node``, ``clique`` (the minimum node id in the clique) and
    ``linked`` (the total row count of the clique's other nodes).
    """
    unit_vectors = save(
        vectors.select(
            "node", "copies", "crowd", _normalize(F.col("vector")).alias("unit")
        ),
        "crowds",
    ).rows
    by_group = SaltedRows(unit_vectors, ["crowd"], spread_by="node")
    with_centroids = by_group.join(
        by_group.groups().join(_compute_centroids(unit_vectors), "crowd")
    )
    half_angle_cosine = sqrt((1 + threshold) / 2) + _COSINE_TOLERANCE
    near_centroid = with_centroids.filter(
        _dot(F.col("unit"), F.col("centre"))
        > half_angle_cosine * _norm(F.col("centre"))
    )

    members = SaltedRows(
        save(near_centroid.select("node", "copies", "crowd"), "clique-members").rows,
        ["crowd"],
        spread_by="node",
    )
    with_clique_ids = members.join(
        members.groups(clique=F.min("node"), all_copies=F.sum("copies"))
    )
    return save(
        with_clique_ids.select(
            "node", "clique", (F.col("all_copies") - F.col("copies")).alias("linked")
        ),
        "cliques",
    ).rows


def _compute_centroids(unit_vectors: DataFrame) -> DataFrame:
    """Sum each group's unit vectors into ``centre``, using map-side partial aggregation before the shuffle."""
    exploded = unit_vectors.select("crowd", F.posexplode("unit").alias("axis", "value"))
    sums = aggregate_by(exploded, ["crowd", "axis"], value=F.sum("value"))
    return aggregate_by(
        sums,
        ["crowd"],
        centre=F.sort_array(F.collect_list(F.struct("axis", "value")))["value"],
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))


def _normalize(vector: Column) -> Column:
    """Return the unit vector. Divides by the largest magnitude first so squares neither overflow nor underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return let(divide(vector, max_abs), lambda scaled: divide(scaled, _norm(scaled)))
