"""Find the links missed by pivot comparisons, using an exact search of buckets that still contain multiple classes.

1. Bigram filter. An edit changes at most two word bigrams, so a text with too many bigrams private to its class cannot
   match another class and is pruned. This removes, in linear time, texts that only share a common passage.
2. Length filter. Similar texts have similar lengths. A text is dropped from any bucket in which no other class has a
   compatible length, and buckets are split into sections wherever the gap between lengths is too wide for a match.
   Large classes of longer and shorter versions of the same text are therefore never compared.
3. Tiled comparison. In each section, the texts outside the largest class (the ``seeker`` side) probe for matches, tile
   by tile. A large class is therefore never compared with itself, and no task holds more than two tiles. Word overlap
   gives a lower bound on edit distance, and only pairs that pass this bound are aligned, until their classes are linked.
"""

from dataclasses import replace
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.llm.alignment import max_allowed_edits, is_similar
from campusmart.llm.arrays import (
    lists_to_matrix,
    from_binary,
    splitmix64,
    run_start_mask,
)
from campusmart.llm.routing import PACKET_SCHEMA, Router
from campusmart.llm.rows import SaltedRows, map_text_batches
from campusmart.llm.sketches import hash_labelled_kmers
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import MaterializedResult, save

TILE_TEXTS = 256
TILE_WORDS = 1 << 18

_PART_GRAMS = 1 << 20
_MATRIX_COLUMNS = 2048

# Lengths are binned on a log scale, with this many bins per unit.
_LENGTH_STEPS = 200

# A bigram found in more texts than this in one batch is sent once, marked as shared. This can only reduce pruning.
_MOST_LISTED_HOLDERS = 16
_SHARED = -1
_PRIVATE_COUNTS = pa.schema(
    {"to": pa.int32(), "node": pa.int64(), "private": pa.int32()}
)
_HELD_GRAMS = pa.schema(
    {"to": pa.int32(), "gram": pa.uint64(), "component": pa.int64(), "node": pa.int64()}
)


def find_cross_class_links(
    members: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return links that connect all classes with a pair of similar members in the same ``bucket``.

    ``classes`` maps each non-singleton ``node`` to its ``component``; ``texts`` provides ``words`` and ``buckets``.
    """
    mixed_bucket_texts = (
        _find_mixed_bucket_nodes(members, classes)
        .join(texts, "node")
        .withColumn("length", F.length("words") / 4)
    )
    candidates = save(
        _filter_by_shared_bigrams(
            save(mixed_bucket_texts, "contested", words=F.sum("length")), threshold
        ),
        "hopeful",
    )
    task_keys = ["bucket", "section", "seeker_tile", "member_tile"]
    tiled = _replicate_to_tiles(
        candidates.rows, _plan_sections(candidates.rows, threshold)
    )
    grouped = tiled.repartition(
        get_shuffle_partitions(texts.sparkSession), *task_keys
    ).groupBy(*task_keys)
    return grouped.applyInArrow(
        lambda tiles: _find_tile_links(tiles, threshold), "a long, b long"
    )


def _find_mixed_bucket_nodes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares buckets with another class, with its ``component`` and those ``mixed`` buckets."""
    with_components = members.join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    by_bucket = SaltedRows(with_components, ["bucket"], spread_by="node")
    mixed_buckets = by_bucket.groups(
        is_mixed=F.min("component") < F.max("component")
    ).filter("is_mixed")
    mixed_members = by_bucket.join(mixed_buckets, "left_semi")
    return aggregate_by(
        mixed_members,
        ["node"],
        component=F.min("component"),
        mixed=F.collect_list("bucket"),
    )


def _filter_by_shared_bigrams(texts: MaterializedResult, threshold: float) -> DataFrame:
    """Keep the texts with at most ``2 * (1 - threshold) * length`` bigrams that occur in no other class."""
    router = Router.sized(
        texts.rows.sparkSession,
        _HELD_GRAMS,
        ceil((texts.totals["words"] or 1) / _PART_GRAMS),
    )
    words = texts.rows.select("node", "component", F.col("words").alias("text"))
    partitions = router.deliver(
        map_text_batches(words, partial(_route_bigrams, router), PACKET_SCHEMA)
    )
    count_router = replace(router, columns=_PRIVATE_COUNTS)
    partial_counts = partitions.applyInArrow(
        lambda part: _count_private_bigrams(router.receive(part), count_router),
        PACKET_SCHEMA,
    )
    totals = count_router.deliver(partial_counts).applyInArrow(
        lambda packets: _sum_private_counts(count_router.receive(packets)),
        "node long, private long",
    )
    with_counts = texts.rows.join(totals, "node", "left")
    return with_counts.filter(
        F.coalesce("private", F.lit(0)) <= 2 * (1 - threshold) * F.col("length") + 1e-6
    )


def _route_bigrams(router: Router, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Range-partition the batch's labelled bigrams by hash, each with the node and component it occurs in."""
    bigrams, offsets = hash_labelled_kmers(
        *from_binary(texts["text"], np.uint32), width=2, edges=1
    )
    order = np.argsort(bigrams)
    bigrams = bigrams[order]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
    run_ids = np.cumsum(run_start_mask(bigrams)) - 1
    is_frequent = np.bincount(run_ids)[run_ids] > _MOST_LISTED_HOLDERS
    components = np.where(
        is_frequent, _SHARED, texts["component"].to_numpy()[text_indices]
    )
    send_mask = ~is_frequent | run_start_mask(bigrams)
    packets = router.send(
        router.node_for(texts["node"][0].as_py()),
        to=router.node_of(bigrams[send_mask]),
        gram=bigrams[send_mask],
        component=components[send_mask],
        node=texts["node"].take(text_indices[send_mask]),
    )
    return pa.record_batch(
        [column.combine_chunks() for column in packets.columns], schema=packets.schema
    )


def _count_private_bigrams(part: pa.Table, count_router: Router) -> pa.Table:
    """Count each node's private bigrams. A text spans many partitions, so the counts are also batched into packets."""
    bigrams, components, nodes = (
        part[name].to_numpy() for name in ("gram", "component", "node")
    )
    _, first_indices, bigram_ids = np.unique(
        bigrams, return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            bigram_ids,
            (components != components[first_indices][bigram_ids])
            | (components == _SHARED),
        )
        > 0
    )
    unique_nodes, counts = np.unique(nodes[~is_shared[bigram_ids]], return_counts=True)
    return count_router.send(
        part["to"][0].as_py(),
        to=count_router.node_of(splitmix64(unique_nodes.view(np.uint64))),
        node=unique_nodes,
        private=counts,
    )


def _sum_private_counts(counts: pa.Table) -> pa.Table:
    unique_nodes, node_indices = np.unique(
        counts["node"].to_numpy(), return_inverse=True
    )
    return pa.table(
        {
            "node": unique_nodes,
            "private": np.bincount(node_indices, counts["private"].to_numpy()).astype(
                np.int64
            ),
        }
    )


def _explode_buckets_with_length_bin(texts: DataFrame) -> DataFrame:
    length_bin = F.floor(_LENGTH_STEPS * F.log(F.greatest("length", F.lit(1))))
    return (
        texts.withColumn("step", length_bin)
        .withColumn("bucket", F.explode("mixed"))
        .drop("mixed")
    )


def _plan_sections(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each ``bucket`` and length bin (``step``) where classes may link, with its ``section`` and tile counts."""
    weight = F.greatest(
        F.lit(TILE_WORDS // TILE_TEXTS),
        F.least(F.col("length").cast("long"), F.lit(TILE_WORDS)),
    )
    weights = aggregate_by(
        _explode_buckets_with_length_bin(texts),
        ["bucket", "step", "component"],
        weight=F.sum(weight),
    )
    weights = save(weights, "class-weights").rows

    max_bin_gap = ceil(-_LENGTH_STEPS * log(max(threshold, 1e-9))) + 1
    bucket_window = Window.partitionBy("bucket").orderBy("step")
    range_window = bucket_window.rangeBetween(-max_bin_gap, max_bin_gap)
    follows_gap = F.col("step") - F.lag("step").over(bucket_window) > max_bin_gap
    bins = aggregate_by(
        weights,
        ["bucket", "step"],
        least=F.min("component"),
        greatest=F.max("component"),
    )
    bins = bins.withColumn(
        "is_mixed",
        F.min("least").over(range_window) < F.max("greatest").over(range_window),
    ).filter("is_mixed")
    bins = bins.withColumn("gap", follows_gap).withColumn(
        "section", F.count_if("gap").over(bucket_window)
    )
    bins = bins.select("bucket", "step", "section")

    section_weights = join_many_to_one(weights, bins, ["bucket", "step"])
    section_keys = ["bucket", "section"]
    sections = aggregate_by(
        aggregate_by(
            section_weights, [*section_keys, "component"], weight=F.sum("weight")
        ),
        section_keys,
        largest=F.max_by("component", F.struct("weight", "component")),
        member_tiles=F.ceil(F.sum("weight") / TILE_WORDS),
        seeker_tiles=F.ceil((F.sum("weight") - F.max("weight")) / TILE_WORDS),
    )
    return bins.join(sections.filter(F.col("seeker_tiles") > 0), section_keys)


def _replicate_to_tiles(texts: DataFrame, sections: DataFrame) -> DataFrame:
    """Replicate each section's members to every probe (``seeker``) tile, and its probes to every member tile."""

    def build_assignments(own_side: str, other_side: str) -> Column:
        def build_assignment(other_tile: Column) -> Column:
            tiles = {
                own_side: F.pmod(F.xxhash64("node"), f"{own_side}_tiles"),
                other_side: other_tile,
            }
            tile_columns = (
                tiles[side].alias(f"{side}_tile") for side in ("seeker", "member")
            )
            return F.struct(*tile_columns, F.lit(own_side == "seeker").alias("seeks"))

        return F.transform(
            F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1), build_assignment
        )

    probe_assignments = F.when(
        F.col("component") != F.col("largest"), build_assignments("seeker", "member")
    ).otherwise(F.array())
    with_sections = join_many_to_one(
        _explode_buckets_with_length_bin(texts), sections, ["bucket", "step"]
    )
    return with_sections.select(
        "*",
        F.inline(F.concat(build_assignments("member", "seeker"), probe_assignments)),
    )


def _find_tile_links(task: pa.Table, threshold: float) -> pa.Table:
    nodes, components, is_probe = (
        task[name].to_numpy() for name in ("node", "component", "seeks")
    )
    words, offsets = from_binary(task["words"], np.uint32)
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    max_lengths = np.maximum.outer(np.diff(offsets)[probes], np.diff(offsets)[members])
    slack = max_allowed_edits(max_lengths, threshold) - (
        max_lengths - _count_common_words(words, offsets, is_probe)
    )
    is_canonical_pair = (components[members] == task["largest"][0].as_py()) | (
        components[members] < components[probes, None]
    )
    rows, columns = np.nonzero((slack >= 0) & is_canonical_pair)
    slack_order = np.argsort(-slack[rows, columns], kind="stable")
    a = probes[rows[slack_order]]
    b = members[columns[slack_order]]

    # Align each pair in only one of its shared buckets: the first in a rotation of the hash tables set by its node ids.
    buckets = lists_to_matrix(task["buckets"])
    table_ranks = (
        np.arange(buckets.shape[1]) + (nodes[a] ^ nodes[b])[:, None]
    ) % buckets.shape[1]
    chosen_tables = np.where(
        buckets[a] == buckets[b], table_ranks, buckets.shape[1]
    ).argmin(axis=1)
    in_current_bucket = buckets[a, chosen_tables] == task["bucket"][0].as_py()

    texts = np.split(words, offsets[1:-1])
    merged_components = components.copy()
    links = []
    for left, right in zip(
        a[in_current_bucket].tolist(), b[in_current_bucket].tolist(), strict=True
    ):
        if merged_components[left] != merged_components[right] and is_similar(
            texts[left], texts[right], threshold
        ):
            merged_components[merged_components == merged_components[left]] = (
                merged_components[right]
            )
            links.append((left, right))
    return pa.table(
        dict(
            zip(
                "ab",
                components[np.array(links, np.int64).reshape(-1, 2).T],
                strict=True,
            )
        )
    )


def _count_common_words(
    words: np.ndarray, offsets: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Return a probe-by-member matrix of word overlap, ignoring order: an upper bound on the words a pair can match."""
    text_indices = np.repeat(np.arange(len(is_probe)), np.maximum(np.diff(offsets), 1))
    word_ids = np.unique(
        hash_labelled_kmers(words, offsets, width=1)[0], return_inverse=True
    )[1]
    on_both_sides = (np.bincount(word_ids, is_probe[text_indices]) > 0) & (
        np.bincount(word_ids, ~is_probe[text_indices]) > 0
    )
    blocks, columns = np.divmod(
        np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)[word_ids],
        _MATRIX_COLUMNS,
    )

    overlap = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for block in range(blocks.max() + 1):
        has_word = np.zeros((len(is_probe), _MATRIX_COLUMNS), np.float32)
        has_word[text_indices[blocks == block], columns[blocks == block]] = 1
        overlap += (has_word[is_probe] @ has_word[~is_probe].T).astype(np.int64)
    return overlap
