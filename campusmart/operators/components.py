"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node selects as its leader the node with the smallest hash among itself and its neighbours, and edges
are rewritten to connect leaders. The edge count never grows and the node count shrinks by a constant fraction, so even
a long chain needs only a logarithmic number of iterations. A high-degree node costs one aggregation and one lookup.
Once too few edges remain to be worth distributing, a single task finishes with union-find.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.session import MIN_TASK_ROWS
from campusmart.sources.scratch import save

# Reusing a seed lets the lowest-hash leader propagate, collapsing star graphs quickly; reseeding keeps chains shrinking.
_PASSES_PER_HASH = 4


def build_edges_by_shared_value(
    df: DataFrame, node_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) from each node to the smallest node with equal ``match_columns``, avoiding all pairs."""
    groups = aggregate_by(
        df, match_columns, a=F.min(node_column), last=F.max(node_column)
    ).filter(F.col("a") < F.col("last"))
    edges = join_many_to_one(
        df.select(*match_columns, F.col(node_column).alias("b")), groups, match_columns
    ).select("a", "b")
    return edges.filter(F.col("a") != F.col("b"))


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MIN_TASK_ROWS
) -> DataFrame:
    """Return each ``node`` connected to another node, with its ``component``, identified by one of its members."""
    leader_mappings = []
    remaining = save(_deduplicate_edges(edges), "links")
    while remaining.row_count > max_single_task_edges:
        leaders = _select_leaders(
            remaining.rows, seed=len(leader_mappings) // _PASSES_PER_HASH
        )
        leader_mappings.append(leaders)
        contracted = remaining.rows
        for endpoint in ("a", "b"):
            contracted = lookup(
                contracted, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
            )
        remaining = save(
            _deduplicate_edges(contracted.select("leader_a", "leader_b")), "links"
        )

    components = _run_union_find(remaining.rows)
    for leaders in reversed(leader_mappings):
        resolved = lookup(
            leaders, components.toDF("component", "merged_into"), "component"
        )
        components = resolved.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    ordered = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Find the components of a small graph in one task. The UDF is nested so executors do not need this package."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        columns = {"node": list(parents), "component": list(map(find_root, parents))}
        yield pa.record_batch(
            {name: pa.array(nodes, pa.int64()) for name, nodes in columns.items()}
        )

    return save(
        edges.coalesce(1).mapInArrow(union_find, "node long, component long"),
        "last-components",
    ).rows


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return aggregate_by(candidates, ["node"], component=F.min_by("candidate", "rank"))
