"""Tests that substring deduplication matches a brute-force scan over all word windows."""

import random

import pytest
from pyspark import cloudpickle

from campusmart.llm import substrings
from campusmart.llm.substrings import remove_repeated_passages
from campusmart.llm.words import Words
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    get_final_plan,
    random_words,
    random_sentence,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return results


def make_overlapping_texts(
    rng: random.Random, count: int, vocab_size: int
) -> list[str]:
    """Generate texts that mix random words with passages copied from earlier texts at random offsets."""
    texts = [random_words(rng, 80, vocab_size)]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts)
            words += (
                random_words(rng, rng.randrange(15), vocab_size)
                + source[rng.randrange(30) :][: rng.randrange(45)]
            )
        texts.append(words)
    return [
        "".join(word + rng.choice([" ", " ", "\n", "\t ", "\r\n"]) for word in words)
        for words in texts
    ]


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 1000), (20, 2), (7, 4), (1, 3000)]
)
def test_matches_brute_force_over_many_shards(frame, window, vocabulary):
    rng = random.Random(window + vocabulary)
    texts = [
        *make_overlapping_texts(rng, 400, vocabulary),
        *EDGE_CASE_TEXTS,
        "la " * 5000,
        "x" * 100_000 + " " + random_sentence(rng, 30_000),
    ]
    rng.shuffle(texts)
    docs = frame(
        TEXT_SCHEMA,
        *((index * 2**33 - 2**35, text) for index, text in enumerate(texts)),
    )
    rows = sorted(remove_repeated_passages(docs, window, shard_bytes=20_000).collect())

    assert [words_of(row.text) for row in rows] == reference_substring_dedup(
        texts, window
    )
    for row, text in zip(rows, texts, strict=True):
        removed = {
            index
            for span in row.spans
            for index in range(span.start, span.start + span.length)
        }
        assert (row.n_words, row.n_removed) == (len(words_of(text)), len(removed))
        assert [
            word for index, word in enumerate(words_of(text)) if index not in removed
        ] == words_of(row.text)
        assert all(span.start - 1 not in removed for span in row.spans)
        assert removed or row.text == text


@pytest.mark.parametrize(
    "shard_bytes", [100, 1 << 20], ids=["across shards", "within a shard"]
)
def test_hash_collisions_are_not_treated_as_duplicates(frame, shard_bytes):
    prefix = random_sentence(random.Random(2), 19)
    docs = frame(
        TEXT_SCHEMA, *enumerate(f"{prefix} {word}" for word in COLLIDING_WORDS * 2)
    )
    result = remove_repeated_passages(docs, shard_bytes=shard_bytes)
    assert collect_sorted_tuples(result, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 20),
        (3, 20),
    ]


def test_result_is_exact_with_one_bit_word_hash(frame, monkeypatch, request):
    class OneBitHashWords(Words):
        def hashes(self):
            return super().hashes() & 1

    monkeypatch.setattr(substrings, "Words", OneBitHashWords)
    cloudpickle.register_pickle_by_value(substrings)
    request.addfinalizer(lambda: cloudpickle.unregister_pickle_by_value(substrings))
    texts = make_overlapping_texts(random.Random(3), 300, 1000)
    rows = sorted(
        remove_repeated_passages(
            frame(TEXT_SCHEMA, *enumerate(texts)), 12, shard_bytes=40_000
        ).collect()
    )
    assert [words_of(row.text) for row in rows] == reference_substring_dedup(texts, 12)


def test_deduplicates_frequent_passage_with_three_hop_shuffle(frame):
    rng = random.Random(4)
    passage = random_sentence(rng, 40)
    texts = [
        f"{random_sentence(rng, n % 10)} {passage if n % 3 == 0 else ''} {random_sentence(rng)}"
        for n in range(600)
    ] * 2
    result = remove_repeated_passages(
        frame(TEXT_SCHEMA, *enumerate(texts)), shard_bytes=10_000, fan_out=4
    )
    assert [
        words_of(row.text) for row in sorted(result.collect())
    ] == reference_substring_dedup(texts, 20)


def test_detects_single_window_duplicate_at_every_alignment(frame):
    rng, texts = random.Random(1), []
    for offset in range(21):
        passage = random_words(rng, 20)
        texts += [
            random_words(rng, offset) + passage,
            passage[:19] + random_words(rng, 4),
            random_words(rng, 3) + passage + random_words(rng, 2),
        ]
    result = remove_repeated_passages(
        frame(TEXT_SCHEMA, *enumerate(map(" ".join, texts))), shard_bytes=2000
    )
    assert [
        n_removed
        for _, n_removed in collect_sorted_tuples(result, "doc_id", "n_removed")
    ] == [0, 0, 20] * 21


def test_handles_null_ids_duplicate_ids_and_extra_columns(frame):
    docs = frame(
        TEXT_SCHEMA,
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "x\na b  c y"),
        (None, "a b c"),
        (2, None),
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(with_conflicting_columns(docs), 3), "doc_id", "text"
    ) == [
        (None, "a b c"),
        (None, "a b c"),
        (1, ""),
        (1, "a b c"),
        (1, "x\ny"),
        (2, None),
    ]


def test_handles_empty_input_and_null_text(frame):
    assert remove_repeated_passages(frame(TEXT_SCHEMA)).collect() == []
    assert collect_sorted_tuples(
        remove_repeated_passages(frame(TEXT_SCHEMA, (1, None)))
    ) == [(1, None, 0, 0, [])]


def test_texts_are_shuffled_once(spark, sample_dir):
    plan = get_final_plan(
        remove_repeated_passages(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
