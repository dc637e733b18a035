"""Near-duplicate classes match a brute-force alignment of every pair of texts that share an LSH bucket."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from campusmart.llm import contested, near_duplicates
from campusmart.llm.alignment import within_edit_distance
from campusmart.llm.near_duplicates import (
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from campusmart.llm.sketches import OrderMinHash, hash_words
from tests.llm.corpus import (
    TEXT_SCHEMA,
    edit_distance,
    reference_connected_components,
    random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import measured_work, collect_sorted_tuples


def mutate_words(
    rng: random.Random,
    words: list[str],
    num_edits: int,
    vocab_size: int = 50_000,
    run: int = 1,
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randint(0, len(words)), rng.choice(
            [(run, run), (0, run), (run, 0)]
        )
        words[position : position + num_deleted] = random_words(
            rng, num_inserted, vocab_size
        )
    return words


def compute_buckets(texts: list[list[str]], sketch: OrderMinHash) -> np.ndarray:
    return sketch.buckets(*hash_words(pa.array(map(" ".join, texts), pa.string())))


def is_similar(left: list[str], right: list[str]) -> bool:
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


@pytest.mark.parametrize("seed", range(40))
def test_banded_edit_distance_is_exact_at_limit(seed):
    rng = random.Random(seed)
    vocab_size = rng.choice([2, 20, 5000])
    original = random_words(rng, rng.choice([0, 5, 130, 500]), vocab_size)
    mutated = mutate_words(
        rng, original, rng.choice([0, 3, 12]), vocab_size, run=rng.choice([1, 9, 70])
    )
    word_hashes, offsets = hash_words(pa.array([" ".join(original), " ".join(mutated)]))
    distance = edit_distance(original, mutated)
    for limit in {0, max(distance - 1, 0), distance, distance + 1, 2 * distance}:
        assert within_edit_distance(
            word_hashes[: offsets[1]], word_hashes[offsets[1] :], limit
        ) == (distance <= limit)


def test_sketches_are_sensitive_to_word_order_and_repetition():
    words = random_words(random.Random(0), 200)
    sketch = OrderMinHash(shingle_words=1, minima=3, tables=2000)
    original_buckets, *variant_buckets = compute_buckets(
        [words, words[::-1], words * 2, words[:160], [word.upper() for word in words]],
        sketch,
    )
    collision_rates = [
        np.mean(original_buckets == buckets) for buckets in variant_buckets
    ]
    assert collision_rates == pytest.approx([0, 0.5**3, 0.8**3, 1], abs=0.04)


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(minima=1, tables=2)],
    ids=["default", "mixed buckets"],
)
def test_links_all_similar_pairs_within_bucket(frame, monkeypatch, sketch):
    monkeypatch.setattr(contested, "TILE_TEXTS", 16)
    monkeypatch.setattr(contested, "_PART_GRAMS", 1000)
    rng = random.Random(1)
    shared_prefix = random_words(rng, 30)
    texts = [
        shared_prefix + random_words(rng, rng.randint(5, 40)) for _ in range(60)
    ] + [random_words(rng, 40, 3) for _ in range(10)]
    for _ in range(170):
        texts.append(
            mutate_words(
                rng, rng.choice(texts), rng.randrange(4), run=rng.choice([1, 4])
            )
        )
    rng.shuffle(texts)
    buckets = compute_buckets(texts, sketch)
    candidates = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if np.any(buckets[pair[0]] == buckets[pair[1]])
    )
    expected = reference_connected_components(
        range(len(texts)),
        [(a, b) for a, b in candidates if is_similar(texts[a], texts[b])],
    )

    result_df = assign_near_duplicate_classes(
        frame(TEXT_SCHEMA, *enumerate(map(" ".join, texts))), sketch
    )
    assert collect_sorted_tuples(result_df, "doc_id", "class_id", "kept") == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    ]


def test_classes_match_all_pairs_alignment(frame):
    rng = random.Random(5)
    texts = [random_words(rng, rng.randint(5, 45)) for _ in range(15)]
    for _ in range(85):
        texts.append(mutate_words(rng, rng.choice(texts), rng.randrange(10)))
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(texts[a], texts[b])
    ]
    result_df = assign_near_duplicate_classes(
        frame(TEXT_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    assert dict(
        collect_sorted_tuples(result_df, "doc_id", "class_id")
    ) == reference_connected_components(range(len(texts)), links)


def test_detects_injected_near_duplicates_without_false_positives(frame):
    rng = random.Random(2)
    originals = [random_words(rng, length) for length in [60, 150, 400] * 20 + [60_000]]
    copies = [mutate_words(rng, words, len(words) // 60) for words in originals]
    half_replaced = [
        words[: len(words) // 2] + random_words(rng, len(words) // 2)
        for words in originals
    ]
    swapped = [
        words[len(words) // 2 :] + words[: len(words) // 2] for words in originals
    ]
    result_df = assign_near_duplicate_classes(
        frame(
            TEXT_SCHEMA,
            *enumerate(map(" ".join, originals + copies + half_replaced + swapped)),
        )
    )
    assert [
        class_id
        for _, class_id in collect_sorted_tuples(result_df, "doc_id", "class_id")
    ] == [*range(61), *range(61), *range(122, 244)]


def test_detects_copies_with_scattered_edits_down_to_similarity_threshold(frame):
    rng, pairs = random.Random(4), []
    # Synthetic data: copies are edited at random positions or at even intervals, which changes the most k-mers.
    cases = [(5, 20), (10, 20), *product([20, 100, 400], [5, 10, 15, 20, 25])]
    for (length, edit_percent), evenly_spaced, edit_types in product(
        cases, [False, True], [[(0, 1)], [(0, 1), (1, 1), (0, 0)]]
    ):
        original = random_words(rng, length)
        step = 100 // edit_percent
        positions = (
            range(step // 2, length, step)
            if evenly_spaced
            else sorted(rng.sample(range(length), length // step))
        )
        copy = list(original)
        for position in reversed(positions[: length * edit_percent // 100]):
            num_kept, num_inserted = rng.choice(edit_types)
            copy[position + num_kept : position + 1] = random_words(rng, num_inserted)
        pairs.append((original, copy))
    num_pairs = len(pairs)
    expected = [
        doc_id if is_similar(*pair) else num_pairs + doc_id
        for doc_id, pair in enumerate(pairs)
    ]

    originals, copies = zip(*pairs, strict=True)
    result_df = assign_near_duplicate_classes(
        frame(TEXT_SCHEMA, *enumerate(map(" ".join, originals + copies)))
    )
    assert [
        class_id
        for _, class_id in collect_sorted_tuples(result_df, "doc_id", "class_id")
    ] == [*range(num_pairs), *expected]


def test_buckets_are_matched_within_and_across_batches(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PART_BUCKETS", 100)
    rng = random.Random(5)
    bucket_ids = [rng.randrange(-(2**63), 2**63) for _ in range(400)]
    nodes = [(node, [0, *rng.sample(bucket_ids, 3)]) for node in range(200)]
    members_by_bucket = {
        bucket: [node for node, buckets in nodes if bucket in buckets]
        for bucket in (0, *bucket_ids)
    }
    expected = sorted(
        (node, bucket, members[0])
        for bucket, members in members_by_bucket.items()
        if len(members) > 1
        for node in members
    )
    nodes_df = frame("node long, buckets array<long>", *nodes).repartition(5)
    assert (
        collect_sorted_tuples(
            near_duplicates._find_bucket_members(nodes_df, 4), "node", "bucket", "pivot"
        )
        == expected
    )


def test_large_classes_of_different_lengths_are_not_compared(spark, frame, monkeypatch):
    monkeypatch.setattr(contested, "TILE_TEXTS", 8)
    # Three classes share one bucket: a full text, its prefix and its suffix. Node 600 is just long enough to match the full text.
    variants = [range(100), range(60), range(60, 100)]
    words_by_node = {node: variants[node % 3] for node in range(600)} | {600: range(80)}
    texts = (
        (node, [7], np.array(words, np.uint32).tobytes())
        for node, words in words_by_node.items()
    )
    texts = frame("node long, buckets array<long>, words binary", *texts)
    classes_df = frame(
        "node long, component long", *((node, node % 3) for node in range(600))
    )
    with measured_work(spark) as metrics:
        links = collect_sorted_tuples(
            contested.find_cross_class_links(
                texts.selectExpr("node", "7L AS bucket"), classes_df, texts, 0.8
            )
        )
    assert set(links) == {(600, 0)}
    assert metrics["shuffled"] < 15 * len(words_by_node)


def test_handles_edge_case_texts_and_ids(frame):
    rng = random.Random(3)
    duplicate_text = random_sentence(rng, 30)
    other_text = random_sentence(rng, 30)
    unique_text = random_sentence(rng, 30)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "two birds"),
    ]
    docs = with_conflicting_columns(
        frame(
            TEXT_SCHEMA,
            *docs,
            (7, duplicate_text),
            (7, duplicate_text),
            (None, duplicate_text),
            (7, other_text),
            (None, unique_text),
        )
    )
    assert collect_sorted_tuples(
        assign_near_duplicate_classes(docs), "doc_id", "class_id", "kept"
    ) == [
        *[
            (None, None, True),
            (None, 7, False),
            (1, 1, True),
            (2, 1, False),
            (3, 1, False),
        ],
        *[(4, 4, True), (5, 4, False), (6, 6, True), *[(7, 7, True)] * 3],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (7,),
    ]


def test_empty_input_returns_no_rows(frame):
    assert assign_near_duplicate_classes(frame(TEXT_SCHEMA)).collect() == []
