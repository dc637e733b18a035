"""Quality metrics match a pure-Python reference, and boilerplate is detected per host."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusmart.llm import quality
from campusmart.llm.quality import TEXT_METRICS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_final_plan,
    random_words,
    random_sentence,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    num_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference(frame):
    rng = random.Random(0)
    separators = [" "] * 9 + ["\n", "\n", "\r\n", "\n \n", "\t", " #| ", "\xa0"]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in random_words(rng, rng.randrange(70), rng.choice([2, 3, 900]))
        )
        for _ in range(400)
    ]
    repeated_span = random_words(rng, 9)
    boundary_texts = [
        " ".join(repeated_span + random_words(rng, num_filler_words) + repeated_span)
        for num_filler_words in (42, 41)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a " * 8,
        "a " * 9,
        "ha " * 50_000,
        random_sentence(rng, 100_000),
    ]
    result_df = apply_quality_rules(
        frame(
            DOCUMENT_SCHEMA,
            *((doc_id, text, "host") for doc_id, text in enumerate(texts)),
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", *TEXT_METRICS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


@pytest.mark.parametrize("width", [1, 3, 5, 8])
def test_window_hashes_are_equal_iff_words_are_equal(frame, width):
    words = random.Random(width).choices("abc", k=300)
    (hashes,) = (
        frame("words array<string>", (words,))
        .select(quality._window_hashes(F.col("words"), width))
        .first()
    )
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert list(map(hashes.index, hashes)) == list(map(windows.index, windows))


def test_removes_lines_above_both_per_host_thresholds(frame):
    rng = random.Random(1)
    doc_counts_by_host = {"busy": (6, 0), None: (6, 0), "few": (5, 0), "large": (6, 60)}
    docs, expected = [], []
    for host, (num_with_footer, num_without_footer) in doc_counts_by_host.items():
        for index in range(num_with_footer + num_without_footer):
            body = random_sentence(rng, 25)
            footer = f"{' ' * index}Page\t{7**index}  {rng.choice(['of', 'OF'])} us"
            text = f"{body}\n{footer}" if index < num_with_footer else body
            expected.append(
                (len(docs), body, 1, 4, True)
                if host in ("busy", None)
                else (len(docs), text, 0, 0, True)
            )
            docs.append((len(docs), text, host))
    result_df = apply_quality_rules(
        frame(DOCUMENT_SCHEMA, *docs), rules=QualityRules(max_line_share=0.1)
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "text", "n_removed_lines", "n_removed_words", "kept"
        )
        == expected
    )


def test_boilerplate_threshold_is_independent_of_host_size(frame):
    rng, docs = random.Random(4), []
    for host, size in (("small", 100), ("large", 11_000)):
        footers = ["\nFollow us"] * 6 + ["\nRead on"] * 5 + [""] * size
        docs += [
            (doc_id, random_sentence(rng, 3) + footer, host)
            for doc_id, footer in enumerate(footers)
        ]
    cleaned_df = apply_quality_rules(frame(DOCUMENT_SCHEMA, *docs)).where(
        "n_removed_lines > 0"
    )
    assert collect_sorted_tuples(cleaned_df, "source", "doc_id") == [
        (host, doc_id) for host in ("large", "small") for doc_id in range(6)
    ]


def test_rejects_documents_that_are_mostly_boilerplate(frame):
    rng = random.Random(2)
    boilerplate = random_sentence(rng, 70)
    docs = [
        (num_words, f"{boilerplate}\n{random_sentence(rng, num_words)}", "host")
        for num_words in (0, 19, 20, 29, 30, 200)
    ]
    result_df = apply_quality_rules(frame(DOCUMENT_SCHEMA, *docs))
    assert collect_sorted_tuples(result_df.where("kept"), "doc_id") == [(30,), (200,)]
    assert result_df.where("base_failed or kept = depleted").isEmpty()


def test_duplicate_documents_and_lines_repeated_within_document_count_once(frame):
    rng = random.Random(3)
    duplicate_text = random_sentence(rng, 30)
    repeated_line_text = "\n".join(f"{random_sentence(rng)}\nnext" for _ in range(9))
    docs = [
        *((doc_id, duplicate_text, "host") for doc_id in (1, 1, None, *range(2, 9))),
        (1, repeated_line_text, "host"),
        (9, None, None),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *docs))
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "source"
    ) == collect_sorted_tuples(frame(DOCUMENT_SCHEMA, *docs))
    assert collect_sorted_tuples(
        result_df.where("not kept"), "doc_id", "n_words", "_text"
    ) == [(9, 0, "extra")]


def test_empty_input_returns_no_rows(frame):
    assert apply_quality_rules(frame(DOCUMENT_SCHEMA)).collect() == []
