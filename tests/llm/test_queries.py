"""Tests for the corpus queries on the sample tables and on edge-case rows."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campusmart.llm import queries, sql
from campusmart.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    COLLIDING_WORDS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_sentence,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def odd_dir(frame, tmp_path) -> str:
    texts = [*EDGE_CASE_TEXTS, *[random_sentence(random.Random(0), 300)] * 3]
    vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.19],
        [1.0, 0.39],
        [0.0, 1.0],
    ]
    tables = {
        "benchmark": frame("item_id long, text string", *enumerate(texts)),
        "documents": frame(
            DOCUMENT_SCHEMA,
            *((doc_id, text, None, None, None) for doc_id, text in enumerate(texts)),
        ),
        "pages": frame(
            "page_id long, html string, url string",
            *((*page, None) for page in enumerate(texts)),
        ),
        "embeddings": frame(
            "vec_id long, embedding array<float>, label int",
            *((*v, 1) for v in enumerate(vectors)),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "name",
    [name.lower() for name in vars(sql) if name.isupper() and not name.startswith("_")],
)
def test_query_matches_sql(spark, sample_dir, odd_dir, name):
    for data_dir in (sample_dir, odd_dir):
        assert_matches_sql(
            getattr(queries, name)(spark, data_dir),
            getattr(sql, name.upper()),
            data_dir,
        )


def test_packing_manifest_covers_every_token_with_little_padding(
    spark, sample_dir, token_ids
):
    docs = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: [*token_ids(text), 1] for doc_id, text in docs}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 2048 and len(
        sequence_lengths
    ) * 2048 < 1.005 * sum(sequence_lengths.values())


def test_best_fit_packing_splits_only_oversized_documents_and_is_near_optimal(
    spark, sample_dir, odd_dir
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    for data_dir in (sample_dir, odd_dir):
        expected, sequence_lengths = [], defaultdict(int)
        for doc_id, text in collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        ):
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            )
            starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
            indexed_pieces = enumerate(np.split(ids, starts[1:]))
            expected += [
                (doc_id, index, starts[index], len(piece_ids), zlib.crc32(piece_ids))
                for index, piece_ids in indexed_pieces
            ]
        pieces = collect_sorted_tuples(queries.best_fit_packing(spark, data_dir))
        assert [piece[:5] for piece in pieces] == expected
        for *_, length, _, sequence_id, offset in sorted(
            pieces, key=lambda piece: piece[-1]
        ):
            assert offset == sequence_lengths[sequence_id]
            sequence_lengths[sequence_id] += length
        assert (
            max(sequence_lengths.values()) <= 2048
            and len(sequence_lengths) < sum(sequence_lengths.values()) / 2048 + 2
        )


def test_shard_manifest_has_sizes_and_checksums(spark, odd_dir):
    docs = collect_sorted_tuples(
        queries.read_table(spark, odd_dir, "documents"), "doc_id", "text"
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    manifest = collect_sorted_tuples(
        queries.feistel_sharding(spark, odd_dir).drop("shard")
    )
    assert manifest == [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", 0, None)
        for doc_id, content in encoded_docs
    ]


def test_mixture_matches_domain_weights(spark, sample_dir, token_ids):
    texts = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    corpus_tokens = sum(len(token_ids(text)) for (text,) in texts)
    tokens_by_domain = dict(
        collect_sorted_tuples(
            queries.source_mixing(spark, sample_dir)
            .groupBy("domain")
            .sum("tokens_taken")
        )
    )
    expected = {
        domain: corpus_tokens * weight / 100
        for domain, weight in queries.MIXTURE.levels[0].weights.items()
    }
    assert (
        tokens_by_domain == pytest.approx(expected, abs=1)
        and sum(tokens_by_domain.values()) == corpus_tokens
    )


def test_incremental_edits_reuse_persisted_trees(frame, token_ids, tmp_path):
    versions = [random_sentence(random.Random(1), 2000)]
    trees_dir = f"{tmp_path}/trees"
    docs_df = frame(TEXT_SCHEMA, (1, versions[0]), (2, None))
    for word in COLLIDING_WORDS:
        versions.append(f"{word} {versions[-1]}")
        edits_df = frame(
            "doc_id long, start long, length long, replacement string",
            (1, 0, 0, f"{word} "),
        )
        (_, tokens_before, tokens_after, encoded_chars), unedited_row = (
            collect_sorted_tuples(
                queries.token_counts_after_edits(docs_df, edits_df, trees_dir)
            )
        )
        assert [tokens_before, tokens_after] == [
            len(token_ids(text)) for text in versions[-2:]
        ]
        assert encoded_chars < 1000 and unedited_row == (2, 0, 0, 0)
        docs_df = frame(TEXT_SCHEMA)
