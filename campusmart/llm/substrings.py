"""Exact substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Each text is indexed by non-overlapping blocks of half a window, so every window contains a full block. Duplicates of
a window are found by probing the index with the block-sized n-gram at every position:

1. *Index and probe.* Blocks and probes are hash-partitioned into buckets. A block probed from another position is a hit.
2. *Extend.* The words around each hit are sent to its bucket. Identical windows select the same hit, so they are
   co-located and compared word by word: all but the earliest are duplicates. This is linear in the number of copies.
3. *Remove.* Overlapping or adjacent duplicate windows are merged into maximal spans, which are removed.

Hashes are only used for partitioning. A collision costs an extra comparison and never changes the result.

The texts are shuffled once, into shards of a few megabytes that all three steps read. To avoid skew, each shard
deduplicates locally before sending anything, and the windows around a hot key are spread across all buckets. Even a
passage that appears in a third of all texts does not produce an oversized bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.llm.arrays import (
    counts_to_offsets,
    ranges,
    rolling_hashes,
    run_start_mask,
    duplicate_mask,
)
from campusmart.llm.routing import FAN_OUT, PACKET_SCHEMA, Router
from campusmart.llm.rows import AliasedColumns, add_library_to_worker_path
from campusmart.llm.words import Words
from campusmart.session import get_shuffle_partitions

# Estimated per-document overhead (excluding the text), and estimated size of the words around one hit.
_ROW_BYTES = 64
_PASSAGE_BYTES = 256

# Sentinel anchor values that sort after every real anchor.
_COMMON = np.uint64(2**64 - 2)
_NO_HIT = np.uint64(2**64 - 1)

_NODE = pa.int32()
_PROBES = pa.schema(
    {
        "to": _NODE,
        "shard": _NODE,
        "key": pa.uint32(),
        "times": pa.uint8(),
        "is_block": pa.bool_(),
    }
)
_HITS = pa.schema(
    {"to": _NODE, "bucket": _NODE, "key": pa.uint32(), "is_common": pa.bool_()}
)
_REPEATS = pa.schema({"to": _NODE, "position": pa.int32(), "windows": pa.int32()})
_PASSAGES = pa.schema(
    [*_REPEATS, ("shard", _NODE), ("doc_id", pa.int64()), ("words", pa.binary())]
)
_RESULT = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    shard_bytes: int = 6 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs earlier, ordered by ``doc_id`` and then position.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and the
    removed ``spans`` in zero-based word offsets. Windows are compared on the original input, ignoring whitespace
    differences.

    A null text stays null and has zero words. Texts shorter than a window are unchanged, and a long text is never split
    across tasks. Rows with the same id are ordered by text, so the second of two identical rows is a duplicate. Rows
    with a null id are left unchanged and excluded from matching. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    aliased = AliasedColumns(docs)
    add_library_to_worker_path(spark)
    texts_df = aliased.rows.select(
        aliased["doc_id"].cast("long").alias("doc_id"),
        aliased["text"].cast("string").alias("text"),
    )
    total_bytes = (
        texts_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    num_tasks = min(get_shuffle_partitions(spark), ceil(8 * total_bytes / shard_bytes))
    num_shards = num_tasks * ceil(total_bytes / shard_bytes / num_tasks)
    routers = (
        Router(schema, num_shards, num_tasks, fan_out)
        for schema in (_PROBES, _HITS, _PASSAGES, _REPEATS)
    )
    finder = _RepeatFinder(min_words, shard_bytes // _PASSAGE_BYTES, *routers)

    shard_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    sharded_df = texts_df.withColumn(
        "node", F.pmod(shard_hash, F.lit(num_shards)).cast("int")
    )

    def apply_per_shard(
        router: Router,
        packets_df: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = router.by_node(sharded_df).cogroup(router.deliver(packets_df))
        return cogrouped.applyInArrow(
            lambda shard_docs, packets: func(
                _Shard(shard_docs), router.receive(packets)
            ),
            schema,
        )

    def apply_per_bucket(
        router: Router, packets_df: DataFrame, func: Callable[..., pa.Table]
    ) -> DataFrame:
        grouped = router.deliver(packets_df)
        return grouped.applyInArrow(
            lambda packets: func(packets["node"][0].as_py(), router.receive(packets)),
            PACKET_SCHEMA,
        )

    probes_df = finder.probes.by_node(sharded_df).applyInArrow(
        lambda shard_docs: finder.index_and_probe(_Shard(shard_docs)), PACKET_SCHEMA
    )
    hits_df = apply_per_bucket(finder.probes, probes_df, finder.find_hits)
    passages_df = apply_per_shard(
        finder.hits, hits_df, finder.extend_hits, PACKET_SCHEMA
    )
    repeats_df = apply_per_bucket(finder.passages, passages_df, finder.find_repeats)
    return apply_per_shard(finder.repeats, repeats_df, finder.cut_repeats, _RESULT)


class _Shard:
    """A shard's documents, sorted in corpus order so that word positions are stable across steps."""

    def __init__(self, docs: pa.Table) -> None:
        self.number = docs["node"][0].as_py()
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words(self.docs["text"])

    def starts_window(self, width: int) -> np.ndarray:
        is_window_start = self.words.starts_window(width)
        is_window_start[
            self.words.bounds[len(self.docs) - self.docs["doc_id"].null_count] :
        ] = False
        return is_window_start


@dataclass(frozen=True)
class _RepeatFinder:
    """The per-shard and per-bucket steps and the routers between them. The bucket count equals the shard count.

    A hit with at least ``common_times`` occurrences is a hot key: its surrounding words alone would fill a bucket.
    """

    window: int
    common_times: int
    probes: Router
    hits: Router
    passages: Router
    repeats: Router

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each hash with a bucket id."""
        return ((hashes >> 32) * self.probes.nodes & 0xFFFFFFFF00000000) | (
            hashes & 0xFFFFFFFF
        )

    def index_and_probe(self, shard: _Shard) -> pa.Table:
        anchors = self._addresses(rolling_hashes(shard.words.hashes(), self.block))
        is_unaligned = shard.words.places() % self.block > 0
        tagged_anchors = np.sort(
            (anchors << 1 | is_unaligned)[shard.starts_window(self.block)]
        )
        run_starts = np.flatnonzero(run_start_mask(tagged_anchors >> 1))
        return self.probes.send(
            shard.number,
            to=(tagged_anchors[run_starts] >> 33).astype(np.int32),
            shard=np.full(len(run_starts), shard.number, np.int32),
            key=(tagged_anchors[run_starts] >> 1).astype(np.uint32),
            times=np.minimum(np.diff(run_starts, append=len(tagged_anchors)), 255),
            is_block=tagged_anchors[run_starts] & 1 == 0,
        )

    def find_hits(self, bucket: int, probes: pa.Table) -> pa.Table:
        """Send each shard its probes that match a block. Every block matches itself, so a single probe is not a hit."""
        key_indices = (
            probes["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        probe_counts, block_counts = (
            np.bincount(key_indices, probes[name].to_numpy())[key_indices]
            for name in ("times", "is_block")
        )
        matched = probes.filter(is_hit := (block_counts > 0) & (probe_counts > 1))
        bucket_ids = np.full(len(matched), bucket)
        is_common = probe_counts[is_hit] >= self.common_times
        return self.hits.send(
            bucket,
            to=matched["shard"],
            bucket=bucket_ids,
            key=matched["key"],
            is_common=is_common,
        )

    def extend_hits(self, shard: _Shard, hits: pa.Table) -> pa.Table:
        """Group consecutive windows with the same target bucket into passages and send them to that bucket.

        Duplicates within the shard are already resolved, so they are passed through as positions without their words.
        """
        words, hashes = shard.words, shard.words.hashes()
        anchors = self._least_hits(hashes, hits)
        positions = np.flatnonzero(
            (anchors != _NO_HIT) & shard.starts_window(self.window)
        )
        anchors = anchors[positions]
        if (is_common := anchors == _COMMON).any():
            anchors[is_common] = self._addresses(
                rolling_hashes(hashes, self.window)[positions[is_common]]
            )
        is_local_duplicate = words.repeats(positions, self.window)
        buckets = np.where(is_local_duplicate, shard.number, anchors >> 32).astype(
            np.int32
        )

        doc_indices = words.text_of(positions)
        run_starts, window_counts = _find_runs(
            positions, buckets, is_local_duplicate, doc_indices
        )
        passage_starts = positions[run_starts]
        passages = words.passages(
            passage_starts,
            passage_starts
            + np.where(
                is_local_duplicate[run_starts], 1, window_counts + self.window - 1
            ),
        )
        return self.passages.send(
            shard.number,
            to=buckets[run_starts],
            shard=np.full(len(run_starts), shard.number),
            doc_id=shard.docs["doc_id"].take(doc_indices[run_starts]),
            position=passage_starts,
            windows=window_counts,
            words=pc.if_else(is_local_duplicate[run_starts], None, passages),
        )

    def _least_hits(self, hashes: np.ndarray, hits: pa.Table) -> np.ndarray:
        """Return each window's minimum hit over the positions where its first full block could start.

        The result depends only on the window's words, so identical windows select the same anchor.
        """
        addresses = (
            hits["bucket"].to_numpy().astype(np.uint64) << 32 | hits["key"].to_numpy()
        )
        hit_indices = pc.index_in(
            pa.array(self._addresses(rolling_hashes(hashes, self.block))),
            pa.array(addresses),
        )
        anchors = np.append(
            np.where(hits["is_common"].to_numpy(), _COMMON, addresses), _NO_HIT
        )
        probe_anchors = anchors[hit_indices.fill_null(-1).to_numpy()]
        min_anchors = probe_anchors.copy()
        for offset in range(1, self.block):
            np.minimum(
                min_anchors[:-offset], probe_anchors[offset:], out=min_anchors[:-offset]
            )
        return min_anchors

    def find_repeats(self, bucket: int, passages: pa.Table) -> pa.Table:
        """Send each shard the positions of its windows that also occur earlier in the corpus."""
        passages = passages.sort_by(
            [("doc_id", "ascending"), ("position", "ascending")]
        )
        texts = passages["words"].combine_chunks()
        window_counts = passages["windows"].to_numpy()
        is_duplicate_passage = duplicate_mask(
            texts.fill_null(b"")
        ) | texts.is_null().to_numpy(zero_copy_only=False)
        words = Words(texts.filter(~is_duplicate_passage))
        is_duplicate_window = np.repeat(is_duplicate_passage, window_counts)
        is_duplicate_window[~is_duplicate_window] = words.repeats(
            np.flatnonzero(words.starts_window(self.window)), self.window
        )

        shard_ids = np.repeat(passages["shard"].to_numpy(), window_counts)[
            is_duplicate_window
        ]
        positions = ranges(passages["position"].to_numpy(), window_counts)[
            is_duplicate_window
        ]
        run_starts, run_lengths = _find_runs(positions, shard_ids)
        return self.repeats.send(
            bucket,
            to=shard_ids[run_starts],
            position=positions[run_starts],
            windows=run_lengths,
        )

    def cut_repeats(self, shard: _Shard, repeats: pa.Table) -> pa.Table:
        words = shard.words
        positions = np.sort(
            ranges(repeats["position"].to_numpy(), repeats["windows"].to_numpy())
        )
        is_span_start = run_start_mask(words.text_of(positions)) | (
            np.diff(positions, prepend=0) > self.window
        )
        starts = positions[is_span_start]
        stops = positions[np.roll(is_span_start, -1)] + self.window

        span_offsets = np.searchsorted(starts, words.bounds)
        relative_starts = starts - words.bounds[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [relative_starts, stops - starts], ["start", "length"]
        )
        return pa.table(
            {
                "doc_id": shard.docs["doc_id"],
                "text": pc.if_else(
                    shard.docs["text"].is_valid(),
                    words.texts_without(starts, stops),
                    None,
                ),
                "n_words": words.counts,
                "n_removed": np.diff(counts_to_offsets(stops - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            }
        )


def _find_runs(
    positions: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with the same ``group_keys``."""
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)), *group_keys)
    )
    return run_starts, np.diff(run_starts, append=len(positions))
