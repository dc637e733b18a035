"""Tests that chunk boundaries are shift-resistant and that only byte-identical chunks are removed."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from campusmart.llm import line_chunks
from campusmart.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    get_final_plan,
    random_sentence,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def reference_chunk_ranges(
    lines: list[str], min_lines: int, window: int
) -> list[range]:
    non_blank = [line_no for line_no, line in enumerate(lines) if words_of(line)]
    hashes = [
        xxhash.xxh64_intdigest(lines[line_no].encode(), seed=42)
        for line_no in non_blank
    ]
    rolling_hashes = []
    for i in range(len(non_blank)):
        rolling_hash = 0
        for lag in range(min(window, i + 1)):
            rolling_hash ^= (
                hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            ) % 2**64
        rolling_hashes.append(rolling_hash ^ 2**63)
    candidates = range(min_lines - 1, len(non_blank) - min_lines)
    cut_points = [
        i
        for i in candidates
        if all(
            rolling_hashes[i] < rolling_hashes[i + offset]
            for offset in range(1 - min_lines, min_lines)
            if offset
        )
    ]
    bounds = (
        zip([-1, *cut_points], [*cut_points, len(non_blank) - 1])
        if len(non_blank) >= min_lines
        else []
    )
    return [
        range(non_blank[prev_end + 1], non_blank[end] + 1) for prev_end, end in bounds
    ]


def reference_dedup(
    texts: list[str | None], min_lines: int = 2, window: int = 2
) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        for chunk in reference_chunk_ranges(lines, min_lines, window):
            if (content := tuple(lines[chunk.start : chunk.stop])) in seen:
                removed.update(chunk)
            seen.add(content)
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def make_overlapping_texts(rng: random.Random) -> list[str]:
    line_pool = [
        rng.choice([random_sentence(rng, 3)] * 6 + ["", " "]) for _ in range(300)
    ]
    passages = (
        line_pool[rng.randrange(300) :][: rng.randrange(25)] * rng.randint(1, 2)
        for _ in range(150)
    )
    return [
        "\n".join([random_sentence(rng)] * rng.randrange(3) + passage)
        for passage in passages
    ]


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (3, 4)])
def test_matches_brute_force(frame, min_lines, window):
    rng = random.Random(min_lines)
    texts = [
        *make_overlapping_texts(rng),
        *EDGE_CASE_TEXTS,
        "same\n" * 50,
        "\n".join(rng.choices("abcdef", k=40_000)),
    ]
    result = remove_repeated_chunks(
        frame(TEXT_SCHEMA, *enumerate(texts)), min_lines, window
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(reference_dedup(texts, min_lines, window))
    )


def test_hash_collisions_do_not_remove_distinct_chunks(frame, monkeypatch):
    monkeypatch.setattr(
        line_chunks, "_chunk_hash", lambda content: F.length(content) % 2
    )
    texts = make_overlapping_texts(random.Random(5))
    result = remove_repeated_chunks(frame(TEXT_SCHEMA, *enumerate(texts)))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(reference_dedup(texts))
    )


def test_removes_shifted_passage_but_keeps_single_shared_line(frame):
    rng = random.Random(3)
    passage = [random_sentence(rng) for _ in range(40)]
    shifted_docs = [
        [random_sentence(rng) for _ in range(shift)] + passage + [random_sentence(rng)]
        for shift in range(8)
    ]
    shared_line_docs = [
        [random_sentence(rng), passage[5], random_sentence(rng)] for _ in range(20)
    ]
    result = remove_repeated_chunks(
        frame(TEXT_SCHEMA, *enumerate(map("\n".join, shifted_docs + shared_line_docs)))
    )
    removed_counts = [
        count for _, count in collect_sorted_tuples(result, "doc_id", "n_removed_lines")
    ]
    assert (
        removed_counts[0] == 0
        and all(28 <= count <= 40 for count in removed_counts[1:8])
        and not any(removed_counts[8:])
    )


def test_null_ids_duplicate_rows_and_extra_columns(frame):
    docs = with_conflicting_columns(
        frame(
            TEXT_SCHEMA,
            (None, "a\nb"),
            (7, "a\nb"),
            (7, "a\nb"),
            (7, "c\nd"),
            (8, "\na\nb\n"),
        )
    )
    assert collect_sorted_tuples(
        remove_repeated_chunks(docs), "doc_id", "text", "removed_chunks", "_row"
    ) == [
        (None, "", [(0, 2)], "extra"),
        (7, "a\nb", [], "extra"),
        (7, "a\nb", [], "extra"),
        (7, "c\nd", [], "extra"),
        (8, "\n", [(1, 2)], "extra"),
    ]


def test_empty_input(frame):
    assert remove_repeated_chunks(frame(TEXT_SCHEMA)).collect() == []


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(
        remove_repeated_chunks(
            session.read.parquet(f"{sample_dir}/documents.parquet")
        ).select("text")
    )
    assert plan.count("FileScan parquet [doc_id") == 1
