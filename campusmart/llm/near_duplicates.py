"""Near-duplicate text clustering, with Order MinHash for candidate generation and banded alignment for verification.

The classes are exactly those produced by aligning every pair of texts that share a bucket, but a bucket's pairs are
never enumerated. Exact duplicates are collapsed into one node, and each node is aligned with one pivot in each of its
buckets. This resolves a bucket of near duplicates of any size in linear time. The ``contested`` module finds the few
remaining links.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.llm.alignment import is_similar
from campusmart.llm.arrays import lists_to_matrix, run_start_mask, to_binary
from campusmart.llm.classes import (
    CONTENT_HASH_COLUMNS,
    content_hash_columns,
    materialize_with_node_ids,
    with_class_ids,
)
from campusmart.llm.columns import id_nulls_last
from campusmart.llm.contested import find_cross_class_links
from campusmart.llm.routing import PACKET_SCHEMA, Router
from campusmart.llm.rows import AliasedColumns, SaltedRows, map_text_batches
from campusmart.llm.sketches import OrderMinHash, hash_words
from campusmart.operators.components import connected_components
from campusmart.operators.joins import lookup
from campusmart.operators.ordering import top_n_per_group
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import save

_PART_BUCKETS = 1 << 20
_LISTED_APART = -1
_HELD_BUCKETS = pa.schema({"to": pa.int32(), "bucket": pa.int64(), "node": pa.int64()})


def assign_near_duplicate_classes(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the row's near-duplicate class, and ``kept``, true for that document.

    Words are compared in lower case, ignoring differences in whitespace. Null, empty and blank texts are all duplicates
    of each other. A text too short to allow one edit matches only identical words, and long texts are aligned whole.
    Duplicate rows get the same result. Rows with a null id are linked normally, but are kept only if every id in their
    class is null; rows that share an id stay in separate classes unless their texts are linked. Existing columns with
    an output column's name are overwritten and all others are preserved. Empty input returns an empty result.
    """
    aliased = AliasedColumns(docs)
    rows = _with_content_hash(aliased)
    classified = SaltedRows(rows, CONTENT_HASH_COLUMNS, spread_by="_id").join(
        _classify_nodes(rows, sketch).hint("shuffle_hash")
    )
    return aliased.restore(
        classified, "class_id", kept=F.col("class_id").eqNullSafe(F.col("_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that ``assign_near_duplicate_classes`` keeps, unchanged and deduplicated by id and text."""
    aliased = AliasedColumns(docs)
    rows = _with_content_hash(aliased)
    representatives = _classify_nodes(rows, sketch).filter(
        F.col("class_id").eqNullSafe(F.col("least_id"))
    )
    return aliased.restore(
        _select_representative_rows(rows, representatives, aliased.fingerprint())
    )


def _with_content_hash(aliased: AliasedColumns) -> DataFrame:
    text = F.coalesce(aliased["text"], F.lit(""))
    return aliased.rows.withColumns(
        {
            "_id": aliased["doc_id"].cast("long"),
            "text": text,
            **content_hash_columns(text),
        }
    )


def _select_representative_rows(
    rows: DataFrame, nodes: DataFrame, tie_break: Column
) -> DataFrame:
    """Select one row per ``node`` with its text and minimum id. The id in the join key avoids skew from duplicates."""
    join_key = ["_id", *CONTENT_HASH_COLUMNS]
    keyed_nodes = nodes.withColumn("_id", id_nulls_last("least_id")).hint(
        "shuffle_hash"
    )
    return top_n_per_group(
        rows.withColumn("_id", id_nulls_last("_id")).join(keyed_nodes, join_key),
        join_key,
        [tie_break],
        1,
        "_place",
    )


def _classify_nodes(rows: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return one row per distinct text with its ``least_id`` and ``class_id``."""
    texts = rows.select("_id", *CONTENT_HASH_COLUMNS, "text")
    nodes = _build_node_sketches(texts, sketch)
    members = save(_find_bucket_members(nodes, sketch.tables), "bucket-members").rows
    words = save(
        _load_word_hashes(nodes.join(members, "node", "left_semi"), texts),
        "candidate-words",
    ).rows
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    classes = save(
        connected_components(_find_pivot_links(non_pivots, words, sketch)),
        "pivot-classes",
    ).rows
    merged = connected_components(
        find_cross_class_links(non_pivots, classes, words, sketch.similarity)
    )

    non_roots = lookup(
        classes.filter(F.col("node") != F.col("component")),
        merged.toDF("component", "into"),
        "component",
    )
    roots = classes.filter(F.col("node") == F.col("component")).join(
        merged.toDF("node", "into"), "node", "full"
    )
    components = non_roots.unionByName(roots).select(
        "node", F.coalesce("into", "component").alias("component")
    )
    return with_class_ids(nodes.drop("buckets"), components)


def _build_node_sketches(texts: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return one row per distinct text with its ``node``, ``least_id`` and ``buckets``."""

    def with_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = pa.FixedSizeListArray.from_arrays(
            sketch.buckets(*hash_words(batch["text"])).ravel(), sketch.tables
        )
        return batch.drop_columns("text").append_column(
            "buckets", buckets.cast(pa.list_(pa.int64()))
        )

    sketched = map_text_batches(
        texts, with_buckets, f"{texts.drop('text').schema.toDDL()}, buckets array<long>"
    )
    by_content = SaltedRows(sketched, CONTENT_HASH_COLUMNS, spread_by="_id")
    return materialize_with_node_ids(
        by_content.groups(least_id=F.min("_id"), buckets=F.first("buckets"))
    )


def _find_bucket_members(nodes: DataFrame, tables: int) -> DataFrame:
    """Return ``node``, ``bucket`` and the bucket's ``pivot`` for every member of a bucket with multiple nodes.

    Most buckets contain a single node, so buckets are shuffled in packed form and only shared ones become rows.
    """
    router = Router.sized(
        nodes.sparkSession, _HELD_BUCKETS, ceil(nodes.count() * tables / _PART_BUCKETS)
    )
    packets = nodes.select("node", "buckets").mapInArrow(
        partial(_route_buckets, router), PACKET_SCHEMA
    )
    partitions = router.deliver(packets)
    shared_buckets = partitions.applyInArrow(
        lambda part: _filter_shared_buckets(router.receive(part)),
        "node long, bucket long",
    )
    by_bucket = SaltedRows(
        save(shared_buckets, "shared-buckets").rows, ["bucket"], spread_by="node"
    )
    return by_bucket.join(by_bucket.groups(pivot=F.min("node")))


def _route_buckets(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each batch's distinct buckets, with their nodes, to the partition that owns their hash range.

    Nodes that share a bucket within a batch go to a partition chosen per batch, so a hot bucket does not cause skew.
    """
    for batch in batches:
        matrix = lists_to_matrix(batch["buckets"]).view(np.uint64)
        order = np.argsort(matrix, axis=None)
        buckets = matrix.ravel()[order]
        nodes = batch["node"].to_numpy()[order // matrix.shape[1]]
        is_first = run_start_mask(buckets)
        is_shared = ~(is_first & np.append(is_first[1:], True))
        batch_partition = router.node_for(nodes[0])
        yield from router.send(
            batch_partition,
            to=np.append(
                router.node_of(buckets[is_first]),
                np.full(is_shared.sum(), batch_partition),
            ),
            bucket=np.append(buckets[is_first], buckets[is_shared]).view(np.int64),
            node=np.append(
                np.where(is_shared, _LISTED_APART, nodes)[is_first], nodes[is_shared]
            ),
        ).to_batches()


def _filter_shared_buckets(part: pa.Table) -> pa.Table:
    buckets = part["bucket"].to_numpy()
    nodes = part["node"].to_numpy()
    _, inverse, counts = np.unique(buckets, return_inverse=True, return_counts=True)
    is_member = (counts[inverse] > 1) & (nodes != _LISTED_APART)
    return pa.table({"node": nodes[is_member], "bucket": buckets[is_member]})


def _load_word_hashes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``buckets`` and the hashed ``words`` of its representative document."""

    def with_word_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "words", to_binary(*hash_words(batch["text"]))
        )

    node_texts = _select_representative_rows(texts, nodes, F.col("node")).select(
        "node", "buckets", "text"
    )
    return map_text_batches(
        node_texts, with_word_hashes, "node long, buckets array<long>, words binary"
    )


def _find_pivot_links(
    non_pivots: DataFrame, words: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that share a bucket and meet the similarity threshold."""

    def is_link(*word_hashes: pa.BinaryScalar) -> bool:
        return is_similar(
            *(np.frombuffer(hashes.as_py(), np.uint32) for hashes in word_hashes),
            sketch.similarity,
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_mask = pa.array(
                map(is_link, batch["words"], batch["pivot_words"]), pa.bool_()
            )
            yield batch.select(["node", "pivot"]).filter(link_mask)

    words = words.select("node", "words")
    by_pivot = SaltedRows(
        non_pivots.select("node", "pivot").distinct(), ["pivot"], spread_by="node"
    )
    pairs = by_pivot.join(
        by_pivot.groups().join(words.toDF("pivot", "pivot_words"), "pivot")
    )
    pairs_with_words = pairs.repartition(
        get_shuffle_partitions(words.sparkSession), "node"
    ).join(words, "node")
    return pairs_with_words.mapInArrow(verify_pairs, "node long, pivot long")
