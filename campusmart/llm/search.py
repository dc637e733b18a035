"""Ranked lexical search over a corpus for a set of queries (items), pruned by presence-mask grouping.

Queries are processed in blocks of bounded size. For each block:

1. *Index.* One scan of the texts stores each document's length and its term frequencies for the block's vocabulary.
2. *Weight.* Document frequencies are counted per task and then summed.
3. *Search.* Each task builds presence-bitmap segments from its index partition. For each query it groups a segment's
   documents by their mask of matched terms, and scores the groups by descending upper bound until none can improve
   the task's top k. Spark then merges the per-task results.

The search starts with a pilot pass over about sqrt(n) of the n index files. Each query's k-th pilot hit is the initial
threshold for all other tasks. They then score fewer masks and emit about k documents per pilot task, not per task.

Neither texts nor postings are shuffled, so a term that appears in every document causes no skew.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmart.llm.arrays import counts_to_offsets, from_binary, to_binary
from campusmart.llm.presence_masks import TopK, IndexSegment
from campusmart.llm.rows import AliasedColumns, map_text_batches
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.ordering import top_n_per_group
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import save, saved_for_block, new_scratch_path
from campusmart.sources.stored import StoredTable

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same rule as a UTF-8 translation table: term bytes map to their lowercase form and separators map to 0.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()

# Memory limit for a segment's bitmaps or for one query's masks.
_SEGMENT_BYTES = 1 << 24

_INDEX = "doc_id long, length long, terms binary, counts binary"
_HITS = "item_id long, doc_id long, score long"
_RESULT = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weight(self, holders: int, documents: int) -> int:
        """Return the IDF, scaled by 1,000, of a term with document frequency ``holders``."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def damping(
        self, doc_lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return the length normalisation ``k1 * (1 - b + b * dl / avgdl)`` for each document, scaled by 1,000."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * documents) // total_length
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def saturation(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factor that multiplies the IDF, scaled by 1,000,000."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    block_terms: int = 1 << 15,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    Each distinct term in an item's ``text`` counts once. Ties are broken by ascending ``doc_id``, nulls last. Results
    are identical to scoring every document. A query block is closed once it reaches ``block_terms`` terms, which
    bounds the data sent to each task.

    Null and empty texts have no terms: such documents are not counted and such items return no hits. Long texts are
    not truncated. Duplicate rows in ``docs`` are separate documents. Rows in ``items`` with the same id, including
    null, are merged into one query. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    spark = docs.sparkSession
    aliased = AliasedColumns(docs)
    texts_df = aliased.rows.select(
        aliased["doc_id"].cast("long").alias("doc_id"),
        aliased["text"].cast("string").alias("text"),
    )
    results_table = StoredTable(
        spark, new_scratch_path(spark, "search-results"), StructType.fromDDL(_RESULT)
    )
    corpus_stats = {
        "documents": F.count_if(F.col("length") > 0),
        "total_length": F.sum("length"),
    }
    for block in _iter_query_blocks(items, block_terms):
        with saved_for_block(
            map_text_batches(texts_df, block.index, _INDEX),
            "term-index",
            **corpus_stats,
        ) as index:
            matching_df = index.rows.filter(F.length("terms") > 0)
            doc_freqs = _compute_document_frequencies(
                matching_df, len(block.vocabulary)
            )
            idf_weights = np.array(
                [
                    scoring.weight(doc_freq, index.totals["documents"])
                    for doc_freq in doc_freqs.tolist()
                ]
            )
            searcher = _TopKSearcher(block, k, scoring, idf_weights, **index.totals)
            results_table.append_rows(
                _merge_top_k(_candidates(matching_df, searcher), k)
            )
    return results_table.read()


class _QueryBlock:
    """A block of queries, each encoded as term ids in a shared vocabulary."""

    def __init__(self, items: list[Row]) -> None:
        term_lists = pa.array([item.terms for item in items])
        encoded_terms = term_lists.flatten().cast(pa.binary()).dictionary_encode()
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self.vocabulary = encoded_terms.dictionary
        self.item_terms = np.split(
            encoded_terms.indices.to_numpy(), term_lists.offsets.to_numpy()[1:-1]
        )

    def index(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's ``length`` in terms, its in-vocabulary ``terms`` and their ``counts``."""
        terms, offsets = _extract_terms(docs["text"])
        term_ids = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        doc_indices = np.repeat(np.arange(len(docs)), np.diff(offsets))
        postings, term_freqs = np.unique(
            (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        posting_offsets = np.searchsorted(postings, np.arange(len(docs) + 1) << 32)
        binary_cols = (
            to_binary(values.astype(np.uint32), posting_offsets)
            for values in (postings, term_freqs)
        )
        return pa.record_batch(
            [docs["doc_id"], np.diff(offsets), *binary_cols],
            ["doc_id", "length", "terms", "counts"],
        )


def _iter_query_blocks(items: DataFrame, block_terms: int) -> Iterator[_QueryBlock]:
    aliased = AliasedColumns(items)
    lowercased = F.translate(
        aliased["text"].cast("string"), ascii_uppercase, ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM), 0)).alias("term")
    item_terms_df = aliased.rows.select(
        aliased["item_id"].cast("long").alias("item_id"), term
    )
    block, n_terms = [], 0
    for item in aggregate_by(
        item_terms_df, ["item_id"], terms=F.collect_set("term")
    ).toLocalIterator():
        block.append(item)
        if (n_terms := n_terms + len(item.terms)) >= block_terms:
            yield _QueryBlock(block)
            block, n_terms = [], 0
    if block:
        yield _QueryBlock(block)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of terms with each text's offsets into it."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, text_offsets = from_binary(delimited, np.uint8)
    normalised = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    starts, stops = (
        np.flatnonzero(np.diff(normalised > 0, prepend=False)).reshape(-1, 2).T
    )
    return to_binary(
        normalised[normalised > 0], counts_to_offsets(stops - starts)
    ), np.searchsorted(starts, text_offsets)


def _compute_document_frequencies(index: DataFrame, vocabulary: int) -> np.ndarray:
    partial_counts_df = index.select("terms").mapInArrow(
        partial(_count_docs_per_term, vocabulary), "term long, holders long"
    )
    total_counts = aggregate_by(
        partial_counts_df, ["term"], holders=F.sum("holders")
    ).toArrow()
    doc_freqs = np.zeros(vocabulary, np.int64)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["holders"].to_numpy()
    return doc_freqs


def _count_docs_per_term(
    vocabulary: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(vocabulary, np.int64)
    for batch in batches:
        doc_freqs += np.bincount(
            from_binary(batch["terms"], np.uint32)[0], minlength=vocabulary
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


@dataclass(frozen=True)
class _TopKSearcher:
    """Searches one partition. The top k carries over between segments, so later segments score fewer masks.

    ``bars`` holds optional per-item thresholds: the score and id of a document known to rank no higher than k-th.
    """

    block: _QueryBlock
    k: int
    scoring: Bm25
    weights: np.ndarray
    documents: int
    total_length: int
    bars: Mapping[int | None, tuple[int, int | None]] = field(default_factory=dict)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_ks = [
            self._starting_list(item_id) for item_id in self.block.item_ids.to_pylist()
        ]
        bytes_per_document = max(
            len(self.weights) // 8, 8 * max(map(len, self.block.item_terms))
        )
        segment_size = max(64, _SEGMENT_BYTES // bytes_per_document)
        for docs in (
            batch[start : start + segment_size]
            for batch in batches
            for start in range(0, len(batch), segment_size)
        ):
            segment, ids = self._segment(docs), docs["doc_id"]
            sort_keys = np.vstack(
                [
                    ids.is_null().cast(pa.int64()),
                    ids.fill_null(0),
                    np.zeros(len(ids), np.int64),
                ]
            )
            for terms, top_k in zip(self.block.item_terms, top_ks, strict=True):
                segment.search(terms, sort_keys, top_k)
        is_null, doc_ids, is_sentinel = np.hstack([top_k.names for top_k in top_ks])
        item_indices = np.repeat(
            np.arange(len(top_ks)), [len(top_k.scores) for top_k in top_ks]
        )
        yield pa.record_batch(
            {
                "item_id": self.block.item_ids.take(item_indices),
                "doc_id": pa.array(doc_ids, mask=is_null > 0),
                "score": np.concatenate([top_k.scores for top_k in top_ks]),
            }
        ).filter(is_sentinel == 0)

    def _starting_list(self, item_id: int | None) -> TopK:
        """Seed a top k with k sentinels if the item has a threshold. Sort keys are (is_null, doc_id, is_sentinel)."""
        top_k = TopK(self.k, name_length=3)
        if item_id in self.bars:
            score, doc_id = self.bars[item_id]
            top_k.offer(
                np.full(self.k, score),
                np.tile([[doc_id is None], [doc_id or 0], [1]], self.k),
            )
        return top_k

    def _segment(self, docs: pa.RecordBatch) -> IndexSegment:
        terms, offsets = from_binary(docs["terms"], np.uint32)
        term_freqs = from_binary(docs["counts"], np.uint32)[0].astype(np.int64)
        doc_indices = np.repeat(np.arange(len(docs)), np.diff(offsets))
        length_norms = self.scoring.damping(
            docs["length"].to_numpy(), self.documents, self.total_length
        )
        impacts = self.weights[terms] * self.scoring.saturation(
            term_freqs, length_norms[doc_indices]
        )
        return IndexSegment(len(docs), len(self.weights), doc_indices, terms, impacts)


def _candidates(index: DataFrame, search: _TopKSearcher) -> DataFrame:
    """Return each item's top hits from the pilot files, plus hits from the other files that meet its threshold."""
    stride = math.isqrt(len(index.inputFiles()))
    if stride < 2:
        return index.mapInArrow(search, _HITS)
    in_pilot = (
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("long") % stride == 0
    )
    pilot_hits_df = save(
        _merge_top_k(index.filter(in_pilot).mapInArrow(search, _HITS), search.k),
        "pilot-hits",
    ).rows
    kth_hits = pilot_hits_df.filter(F.col("rank") == search.k).collect()
    seeded_search = replace(
        search, bars={hit.item_id: (hit.score, hit.doc_id) for hit in kth_hits}
    )
    return (
        index.filter(~in_pilot)
        .mapInArrow(seeded_search, _HITS)
        .unionByName(pilot_hits_df.drop("rank"))
    )


def _merge_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits into each item's top k, in two stages because the task count grows with the corpus."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salt = F.pmod(
        F.hash("doc_id"),
        F.lit(math.isqrt(get_shuffle_partitions(hits_df.sparkSession))),
    )
    partial_top_k_df = top_n_per_group(
        hits_df.withColumn("heat", salt), ["item_id", "heat"], order, k, "place"
    )
    return top_n_per_group(
        partial_top_k_df.drop("heat", "place"), ["item_id"], order, k, "rank"
    )
