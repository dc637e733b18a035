"""Near-duplicate detection for embeddings, with binary-code filtering and double-precision verification.

Each distinct vector is stored with a randomised-rotation code and its correction factor. To avoid work that is
quadratic in a label's size, random-hyperplane LSH partitions each label into cells (buckets) of bounded expected size,
using enough hash tables that a similar pair shares a cell. Only codes and quantised directions are shuffled to the
cells to estimate pairwise cosines. Full vectors are fetched for the pairs whose confidence bound reaches the threshold.
An oversized cell is split into tiles, and no task holds more than two. A task returns link counts and a spanning forest
rather than the pairs.

Exact duplicates are first collapsed into one node. Near-identical vectors in an oversized cell form a clique, whose
internal links are counted without pairwise comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.llm import binary_codes
from campusmart.llm.arrays import (
    lists_to_matrix,
    from_binary,
    label_components,
    to_binary,
)
from campusmart.llm.classes import (
    CONTENT_HASH_COLUMNS,
    content_hash_columns,
    materialize_with_node_ids,
    with_class_ids,
)
from campusmart.llm.cliques import find_centroid_cliques
from campusmart.llm.rows import AliasedColumns, SaltedRows, add_library_to_worker_path
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.components import connected_components
from campusmart.operators.joins import join_many_to_one
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import save

_CODED = "code binary, factor double, levels binary, step double, cells array<long>"
_SCREENED = "node long, table int, tile long, left_tile long, right_tile long"
_CELL = ["label", "dimension", "table", "cell"]
_TASK = [*_CELL, "left_tile", "right_tile"]
_RECOMPUTED_VALUES = 1 << 18


@dataclass(frozen=True)
class CosineSearchConfig:
    """Configuration for the cosine similarity search.

    LSH and the confidence bound each miss a pair at the ``threshold`` with probability at most ``miss_rate``, and more
    similar pairs far less often. ``tile_size`` is the target number of vectors per cell or tile.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-7
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.tile_size > 0
        ):
            raise ValueError(
                "Threshold and miss rate must be between 0 and 1, and tiles must hold a vector"
            )

    def tables(self, planes: int) -> int:
        """Return the number of LSH tables needed to meet ``miss_rate`` with ``planes`` hyperplanes per table."""
        table_miss_rate = 1 - (1 - acos(self.threshold) / pi) ** planes
        return (
            ceil(log(self.miss_rate) / log(table_miss_rate)) if table_miss_rate else 1
        )


def find_embedding_near_duplicates(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at or above the threshold.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum ``vec_id`` in the row's
    connected component; and ``kept``, whether that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions are not compared. Duplicate rows count as separate rows. Rows with a null id
    are linked normally, but are kept only if every id in their component is null. Existing columns with an output
    column's name are overwritten and all others are preserved. Empty input returns an empty result.
    """
    add_library_to_worker_path(embeddings.sparkSession)
    aliased = AliasedColumns(embeddings)
    vector = aliased["embedding"].cast("array<double>")
    vec_id = aliased["vec_id"].cast("long")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    label = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), aliased["label"]
    )
    rows = aliased.rows.withColumn("label", label).withColumn(
        "vector", F.when(F.isnotnull("label"), vector)
    )

    by_content = SaltedRows(
        rows.withColumns(content_hash_columns("label", "vector")),
        CONTENT_HASH_COLUMNS,
        spread_by=vec_id,
    )
    content_aggs = {
        "label": F.first("label"),
        "vector": F.first("vector"),
        "dimension": F.first(F.size("vector")),
    }
    distinct_vectors = by_content.groups(
        **content_aggs, copies=F.count("*"), least_id=F.min(vec_id)
    )
    nodes = materialize_with_node_ids(
        _with_codes(distinct_vectors.filter(F.isnotnull("label")), search)
    )
    links = save(_find_links(nodes, search), "cosine-links").rows

    classes = with_class_ids(
        nodes.drop("label", "vector"),
        connected_components(links.select("node", "root")),
    )
    node_stats = classes.join(
        aggregate_by(links, ["node"], linked=F.sum("linked")), "node", "left"
    )
    component_id = F.coalesce("class_id", vec_id)
    return aliased.restore(
        by_content.join(node_stats, "left"),
        n_links=F.coalesce(F.col("copies") - 1, F.lit(0))
        + F.coalesce("linked", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(vec_id),
    )


def _with_codes(vectors: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Add each vector's binary ``code``, correction ``factor``, quantised direction, and cell in each LSH table."""

    @F.arrow_udf(_CODED)
    def encode_batch(values: pa.Array, planes: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [values.value_lengths().to_numpy(), planes.to_numpy()]
        )
        groups = [
            np.flatnonzero((group_keys == key).all(axis=1))
            for key in np.unique(group_keys, axis=0)
        ]
        encoded = [
            _encode(
                lists_to_matrix(values.take(rows)), int(group_keys[rows[0], 1]), search
            )
            for rows in groups
        ]
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(groups)))

    n_planes = F.ceil(F.log2(F.count("*") / search.tile_size))
    planes_per_label = aggregate_by(
        vectors, ["label", "dimension"], planes=F.greatest(n_planes, F.lit(0))
    )
    with_planes = join_many_to_one(vectors, planes_per_label, ["label", "dimension"])
    return with_planes.withColumn("coded", encode_batch("vector", "planes")).select(
        *vectors.columns, "coded.*"
    )


def _encode(
    vectors: np.ndarray, planes: int, search: CosineSearchConfig
) -> pa.StructArray:
    rotated = binary_codes.normalize_and_rotate(vectors, search.seed)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32)
    codes, factors = binary_codes.encode(rotated)
    rng = np.random.default_rng([search.seed, 0, planes])
    n_tables = search.tables(planes)
    sign_bits = (
        rotated @ rng.normal(size=(rotated.shape[1], planes)) > 0
        for _ in range(n_tables)
    )
    cells = np.column_stack([bits @ (1 << np.arange(planes)) for bits in sign_bits])
    levels, steps = binary_codes.quantise(rotated, search.seed)
    columns = {
        "code": to_binary(codes.ravel(), offsets * codes.shape[1]),
        "factor": factors,
        "levels": to_binary(levels.ravel(), offsets * levels.shape[1]),
        "step": steps,
        "cells": pa.ListArray.from_arrays(offsets * n_tables, cells.ravel()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _explode_by_cell(nodes: DataFrame, *columns: str) -> SaltedRows:
    """Return one row per node and LSH table, with its ``table``, ``cell`` and the requested columns."""
    exploded = nodes.select(
        "node",
        "label",
        "dimension",
        *columns,
        F.posexplode("cells").alias("table", "cell")
    )
    return SaltedRows(exploded, _CELL, spread_by="node")


def _find_links(nodes: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Return a node's ``linked`` row count and component ``root`` for each clique or task in which it has links."""
    by_cell = _explode_by_cell(nodes)
    cell_sizes = by_cell.groups(size=F.count("*")).filter(
        F.col("size") > 2 * search.tile_size
    )
    oversized_cells = save(
        cell_sizes.withColumn("crowd", F.monotonically_increasing_id()), "crowded-cells"
    ).rows

    # A hyperplane may split a tight cluster. A node's largest cell is the most likely to contain its whole cluster.
    largest_cells = aggregate_by(
        by_cell.join(oversized_cells),
        ["node"],
        crowd=F.max_by("crowd", F.struct("size", "table")),
    )
    cliques = find_centroid_cliques(nodes.join(largest_cells, "node"), search.threshold)
    cell_links = _search_cells(
        nodes.join(cliques.drop("linked"), "node", "left"), oversized_cells, search
    )
    return cell_links.unionByName(cliques.withColumnRenamed("clique", "root"))


def _search_cells(
    nodes: DataFrame, oversized_cells: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Find links between nodes that share a cell but not a ``clique``."""

    def apply_per_task(
        rows: DataFrame,
        func: Callable[[pa.Table, CosineSearchConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        grouped = rows.repartition(
            get_shuffle_partitions(nodes.sparkSession), *_TASK
        ).groupBy(*_TASK)
        return grouped.applyInArrow(
            lambda task: func(task.sort_by("node"), search), schema
        )

    filter_columns = ("code", "factor", "levels", "step", "clique")
    tiled = _in_tile_pairs(
        _explode_by_cell(nodes, *filter_columns).join(
            _plan_tiles(nodes, oversized_cells, search), "left"
        )
    )
    node_vectors = nodes.select(
        "node", "label", "dimension", *filter_columns, "cells", "copies", "vector"
    )
    candidates = apply_per_task(tiled, _filter_tile_candidates, _SCREENED).join(
        node_vectors, "node"
    )
    cell_columns = {
        "cell": F.get("cells", "table"),
        "cells": F.slice("cells", 1, F.col("table")),
    }
    return apply_per_task(
        candidates.withColumns(cell_columns),
        _find_tile_links,
        "node long, linked long, root long",
    )


def _plan_tiles(
    nodes: DataFrame, oversized_cells: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Return each oversized cell's ``core`` (its largest clique) and the tile counts for core and non-core nodes."""
    members = nodes.filter(F.isnotnull("clique")).select(
        "*", F.posexplode("cells").alias("table", "cell")
    )
    clique_sizes = aggregate_by(members, [*_CELL, "clique"], members=F.count("*"))
    cores = aggregate_by(
        clique_sizes,
        _CELL,
        core=F.max_by("clique", "members"),
        core_size=F.max("members"),
    )
    cells = join_many_to_one(oversized_cells, cores, _CELL, "left").fillna(
        {"core_size": 0}
    )
    sizes = {
        "core_tiles": F.col("core_size"),
        "loose_tiles": F.col("size") - F.col("core_size"),
    }
    tile_counts = cells.withColumns(
        {name: F.ceil(size / search.tile_size) for name, size in sizes.items()}
    )
    return save(tile_counts.drop("crowd", "size", "core_size"), "tilings").rows


def _in_tile_pairs(placed: DataFrame) -> DataFrame:
    """Assign each row a ``tile`` and replicate it per tile pair. Core tiles are paired only with non-core tiles."""
    n_loose = F.coalesce("loose_tiles", F.lit(1))
    n_core = F.coalesce("core_tiles", F.lit(0))
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    tile = F.when(in_core, n_loose + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_loose)
    )
    other_tiles = F.sequence(
        F.lit(0), F.when(in_core, n_loose).otherwise(n_loose + n_core) - 1
    )
    paired = placed.filter(n_loose > 0).select(
        "*", tile.alias("tile"), F.explode(other_tiles).alias("other")
    )
    pair_columns = {
        "left_tile": F.least("tile", "other"),
        "right_tile": F.greatest("tile", "other"),
    }
    return paired.withColumns(pair_columns).drop(
        "other", "core", "core_tiles", "loose_tiles"
    )


def _find_candidate_pairs(
    task: pa.Table, search: CosineSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs between the task's two tiles that share no clique and pass the code filter."""
    tile, factors, steps = (
        task[name].to_numpy() for name in ("tile", "factor", "step")
    )
    left, right = (
        np.flatnonzero(tile == task[side][0].as_py())
        for side in ("left_tile", "right_tile")
    )
    codes = from_binary(task["code"], np.uint8)[0].reshape(len(task), -1)
    directions = (
        from_binary(task["levels"], np.int8)[0].reshape(len(task), -1) * steps[:, None]
    )

    n_bits = directions.shape[1]
    cutoffs = binary_codes.min_cosine_estimates(
        factors[left], n_bits, search.threshold, search.miss_rate, steps.max()
    )
    is_candidate = (
        binary_codes.estimate_cosines(codes[left], factors[left], directions[right])
        >= cutoffs[:, None]
    )
    cliques = pc.coalesce(task["clique"], task["node"]).to_numpy()
    is_candidate &= cliques[left, None] != cliques[right]
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1)
        if task["left_tile"][0] == task["right_tile"][0]
        else is_candidate
    )
    return left[rows], right[columns]


def _filter_tile_candidates(task: pa.Table, search: CosineSearchConfig) -> pa.Table:
    is_candidate = (
        np.bincount(
            np.concatenate(_find_candidate_pairs(task, search)), minlength=len(task)
        )
        > 0
    )
    return task.select(["node", "table", "tile", "left_tile", "right_tile"]).filter(
        is_candidate
    )


def _find_tile_links(task: pa.Table, search: CosineSearchConfig) -> pa.Table:
    a, b = _find_candidate_pairs(task, search)
    # Deduplicate across tables: a pair that shares several cells is counted only in the first.
    for earlier_cell in lists_to_matrix(task["cells"]).T:
        in_different_cells = earlier_cell[a] != earlier_cell[b]
        a = a[in_different_cells]
        b = b[in_different_cells]
    vectors = binary_codes.rescale_rows(lists_to_matrix(task["vector"]))
    is_link = (
        np.concatenate([*_iter_pair_cosines(vectors, a, b), []]) >= search.threshold
    )
    a, b = a[is_link], b[is_link]

    copies = task["copies"].to_numpy()
    nodes = task["node"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(task)) + np.bincount(
        b, copies[a], len(task)
    )
    roots = nodes[label_components(len(task), a, b)]
    return pa.table(
        {"node": nodes, "linked": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)


def _iter_pair_cosines(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Iterator[np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(_RECOMPUTED_VALUES // vectors.shape[1], 1)
    for start in range(0, len(a), batch_size):
        left = a[start : start + batch_size]
        right = b[start : start + batch_size]
        yield np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
            norms[left] * norms[right]
        )
