"""Top-k search matches exhaustive scoring while scoring only a subset of the documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from campusmart.llm import search
from campusmart.llm.presence_masks import TopK, IndexSegment
from campusmart.llm.search import TERM, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return [term.encode().lower() for term in re.findall(TERM, text or "")]


def reference_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(term_freqs: Counter, terms: set[bytes]) -> int:
        length_norm = 50 + 50 * term_freqs.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in terms
        )

    hits = []
    for item_id, text in items:
        terms = set(extract_terms(text))
        ranked = sorted(
            (-bm25_score(term_freqs, terms & term_freqs.keys()), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )
        hits += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, _, doc_id) in enumerate(ranked[:k], 1)
            if negated_score
        ]
    return hits


@pytest.mark.parametrize(
    ("k", "block_terms"), [(1, 1 << 15), (10, 150), (5000, 1 << 15)]
)
def test_ranking_matches_exhaustive_scoring(frame, k, block_terms):
    rng = random.Random(k)

    def random_text(num_words: int) -> str:
        words = (
            word
            for _ in range(num_words)
            for word in random_words(rng, 1, rng.choice([3, 30, 1000]))
        )
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", "-", ".\n", "_"])
            for word in words
        )

    duplicate_text = random_text(12)
    docs = [
        (
            rng.randrange(-(2**62), 2**62),
            random_text(rng.randrange(80)) if n % 3 else duplicate_text,
        )
        for n in range(1500)
    ]
    items = [*enumerate([duplicate_text, *map(random_text, (1, 2, 8, 9, 40, 300, 70))])]
    ranked_df = rank_documents(
        frame(TEXT_SCHEMA, *docs).repartition(3),
        frame(ITEM_SCHEMA, *items),
        k,
        block_terms=block_terms,
    )
    assert collect_sorted_tuples(ranked_df) == reference_search(docs, items, k)


def test_pilot_pass_prunes_most_per_task_candidates(frame, monkeypatch):
    def spy_candidates(index_df, search_fn):
        hits_df = original_candidates(index_df, search_fn)
        calls.append((len(index_df.inputFiles()), hits_df.count()))
        return hits_df

    rng = random.Random(0)
    calls = []
    original_candidates = search._candidates
    monkeypatch.setattr(search, "_candidates", spy_candidates)
    duplicate_text = " ".join(random_words(rng, 9, 30))
    docs = [
        (
            n - 5,
            " ".join(random_words(rng, 1 + n % 40, 30)) if n % 3 else duplicate_text,
        )
        for n in range(4000)
    ]
    docs += [(None, duplicate_text), (-5, duplicate_text)] * 3
    items = [
        (None, duplicate_text),
        *((n, " ".join(random_words(rng, 4, 30))) for n in range(5)),
    ]
    ranked_df = rank_documents(
        frame(TEXT_SCHEMA, *docs).repartition(100), frame(ITEM_SCHEMA, *items), 10
    )
    assert collect_sorted_tuples(ranked_df) == reference_search(docs, items, 10)
    ((num_files, num_hits),) = calls
    assert num_files == 100 and num_hits < 0.25 * num_files * len(items) * 10


def test_handles_edge_case_rows(frame):
    long_text = random_sentence(random.Random(0), 60_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "One"),
        (7, "one"),
        (7, "one"),
        (8, long_text),
        (9, "É K k"),
    ]
    items = [
        (None, "ONE"),
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (8, "unheard"),
        (9, "é k"),
    ]
    items_with_duplicates_df = frame(
        ITEM_SCHEMA, *items, (9, "k"), (9, None), (None, "one")
    )
    ranked_df = rank_documents(
        with_conflicting_columns(frame(TEXT_SCHEMA, *docs)),
        with_conflicting_columns(items_with_duplicates_df),
        4,
    )
    assert collect_sorted_tuples(ranked_df) == reference_search(docs, items, 4)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "!")], [(1, "a")])]
)
def test_empty_input_or_no_matches_returns_no_rows(frame, docs, items):
    ranked_df = rank_documents(frame(TEXT_SCHEMA, *docs), frame(ITEM_SCHEMA, *items), 3)
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.isEmpty()
    )


def test_segment_groups_by_mask_and_terminates_early_on_upper_bounds():
    rng = np.random.default_rng(0)
    terms = np.arange(11)
    impacts = (rng.random((3000, 11)) < 0.2) * rng.integers(90, 100, (3000, 11))
    segment = IndexSegment(3000, 11, *np.nonzero(impacts), impacts[impacts > 0])

    members, offsets, upper_bounds = segment.group_by_mask(terms)
    assert len(upper_bounds) == len(np.unique(impacts > 0, axis=0))
    for group, upper_bound in zip(
        np.split(members, offsets[1:-1]), upper_bounds, strict=True
    ):
        assert ((impacts[group] > 0) @ impacts.max(axis=0) == upper_bound).all()

    top_k = TopK(10, name_length=1)
    assert segment.search(terms, np.arange(3000)[None], top_k) < 100
    assert (
        top_k.names[0].tolist()
        == np.argsort(-impacts.sum(axis=1), kind="stable")[:10].tolist()
    )
