"""Each pipeline stage has its intended effect and handles edge-case rows."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from campusmart.sources.scratch import save
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

CLEAN_DOC_IDS = range(40)
SHORT, REPETITIVE, COPY, QUOTING, NEAR_COPY = range(100, 105)


def test_each_stage_removes_expected_content(spark, frame, token_ids, tmp_path):
    rng = random.Random(0)
    bodies = {
        doc_id: "\n".join(random_sentence(rng) for _ in range(20))
        for doc_id in CLEAN_DOC_IDS
    }
    texts = {
        doc_id: f"{body}\nAll rights reserved {doc_id}"
        for doc_id, body in bodies.items()
    } | {
        SHORT: random_sentence(rng, 19),
        REPETITIVE: "buy it now " * 30,
        COPY: bodies[0],
        QUOTING: f"{random_sentence(rng, 500)}\n{bodies[1]}",
        NEAR_COPY: bodies[2].replace("\n", " ") + " and more",
    }
    docs_df = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()),
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save(stage(spark, docs_df, str(tmp_path)), name).rows
        assert (
            docs_df.dtypes == frame(DOCUMENT_SCHEMA).dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        stage_outputs.append(dict(collect_sorted_tuples(docs_df, "doc_id", "text")))
    after_quality, after_line_dedup, after_near_dedup, after_mixing = stage_outputs
    assert after_quality == bodies | {
        doc_id: texts[doc_id] for doc_id in (COPY, QUOTING, NEAR_COPY)
    }
    assert (
        set(after_line_dedup) == {*CLEAN_DOC_IDS, QUOTING, NEAR_COPY}
        and after_line_dedup[QUOTING].count("\n") < 8
    )
    assert after_near_dedup == bodies | {QUOTING: after_line_dedup[QUOTING]}

    token_counts = {
        doc_id: len(token_ids(text)) for doc_id, text in after_near_dedup.items()
    }
    assert after_mixing == after_near_dedup
    packed_lengths_df = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(collect_sorted_tuples(packed_lengths_df)) == {
        doc_id: token_counts[doc_id] + 1 for doc_id in after_mixing
    }
    assert_is_training_data(tmp_path / "out", after_mixing, token_ids)


def assert_is_training_data(output_dir: Path, texts: dict[int, str], token_ids) -> None:
    """Read the output without Spark and assert that it holds the texts, with their token IDs at the manifest's offsets."""
    tables = {
        path.stem: pq.read_table(path).to_pylist() for path in output_dir.iterdir()
    }
    assert {doc["doc_id"]: doc["text"] for doc in tables["documents"]} == texts
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in tables["sequences"]
    }
    assert {len(ids) for ids in sequences.values()} == {2048}
    for piece in tables["manifest"]:
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        assert (
            ids.tolist()
            == [*token_ids(texts[piece["doc_id"]]), 1][piece["start"] :][
                : piece["length"]
            ]
        )
        assert zlib.crc32(ids) == piece["ids_crc32"]
    total_tokens = sum(len(token_ids(text)) for text in texts.values())
    assert [tuple(row.values()) for row in tables["mixture"]] == [
        ("web", total_tokens, total_tokens, total_tokens)
    ]


@pytest.mark.parametrize(
    ("supply", "budget", "kept"),
    [
        pytest.param((8, 5, 4, 3), None, (8, 5, 4, 3), id="weights met"),
        pytest.param(
            (30, 5, 9, 3), 20, (8, 5, 4, 3), id="a budget that all domains can serve"
        ),
        pytest.param(
            (30, 5, 9, 3), 32, (16, 5, 8, 3), id="two domains cover for the short ones"
        ),
        pytest.param(
            (30, 5, 9, 3),
            None,
            (24, 5, 9, 3),
            id="only the greatest surplus is trimmed",
        ),
        pytest.param((60, 0, 16, 12), None, (52, 0, 16, 12), id="no books"),
        pytest.param(
            (60, 1, 16, 12),
            None,
            (51, 1, 16, 12),
            id="a single book holds nothing back",
        ),
    ],
)
def test_mixing_downsamples_only_as_weights_require(
    spark, frame, token_ids, supply, budget, kept
):
    text = random_sentence(random.Random(2), 30)
    sources = ("site", "src1", "src5", "src8")
    doc_sources = [
        source
        for source, count in zip(sources, supply, strict=True)
        for _ in range(count)
    ]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, text, "en", source, len(text))
            for doc_id, source in enumerate(doc_sources)
        ),
    )
    mixed_df = corpus_pipeline.mix_to_weights(
        spark, docs_df, "", tokens=budget and budget * len(token_ids(text))
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        pair for pair in zip(sources, kept, strict=True) if pair[1]
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 10, 10, 11]),
        ("line_dedup", [None, 0, 1, 2, 3, 4, 5, 10, 10, 11]),
        ("near_dedup", [None, 0, 4, 5, 10, 11]),
        ("source_mixing", [None, 4, 5, 10, 10, 11]),
        ("packing", [None, 0, 1, 2, 3, 4, 5, 10, 10, 11]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, frame, name, kept):
    rng = random.Random(1)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_sentence(rng, 30)),
        *[(10, random_sentence(rng, 30))] * 2,
    ]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        *((*row, None, None, None) for row in rows),
        (11, random_sentence(rng, 50_000), "en", "site", 0),
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), "")
    assert collect_sorted_tuples(
        result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
    ) == list(zip(kept))
    assert stage(spark, frame(DOCUMENT_SCHEMA), "").collect() == []
