"""Tests that batch encoding and incremental token counts match tokenizing the full text."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from campusmart.llm.token_trees import apply_edits, build_token_trees
from campusmart.llm.tokenizing import Encoder, get_tokenizer_path, with_token_counts
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EDIT_SCHEMA = "doc_id long, start long, length long, replacement string"
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments that affect how adjacent text is tokenized.
EDGE_CASE_FRAGMENTS = [
    "  ",
    "\n",
    "\n\n ",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "́",
    "Σ",
    "12",
    "!?",
    "\U0001f600",
    "<|endoftext|>",
]


def random_text(rng: random.Random, num_parts: int) -> str:
    return "".join(
        rng.choice([*random_words(rng, 1), rng.choice(EDGE_CASE_FRAGMENTS), " "])
        for _ in range(num_parts)
    )


def random_edit(rng: random.Random, text: str | None) -> tuple:
    return (
        rng.randint(-2, len(text or "") + 2),
        rng.choice([0, 1, 3, 60]),
        random_text(rng, rng.choice([0, 1, 2, 30])),
    )


def edited(text: str | None, edits: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for start, length, replacement in sorted(edits):
        clamped_start = max(start, cursor)
        parts += [(text or "")[cursor:clamped_start], replacement]
        cursor = max(start + length, clamped_start)
    return "".join(parts) + (text or "")[cursor:] if edits else text


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "slots", [1, 8, 1 << 20], ids=["no hash bits", "three hash bits", "many hash bits"]
)
def test_hash_collisions_do_not_affect_token_ids(name, slots):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(get_tokenizer_path(name), slots)
    for text in (
        *COLLIDING_WORDS,
        " ".join(COLLIDING_WORDS),
        *(random_text(rng, 100) for _ in range(20)),
    ):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cache_overflow_does_not_affect_token_ids(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(get_tokenizer_path(name), slots=257, pool_size=6000)
    for _ in range(12):
        texts = [
            *(random_text(rng, rng.randrange(200)) for _ in range(rng.randrange(20))),
            *EDGE_CASE_TEXTS,
            "ab" * 40,
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_uncached_plain_words_skip_per_word_normalization_and_pre_tokenization(
    name, monkeypatch
):
    rng = random.Random(0)
    encoder = Encoder(get_tokenizer_path(name))
    slow_path_texts = []
    words = (
        "".join(rng.choices("aeHnrSstéßÜÿ", k=rng.randint(1, 14))) for _ in range(3000)
    )
    text = "".join(f" {word}{rng.choice(['', 'e,', 's.', 't?!'])}" for word in words)
    original_ids_of = encoder._ids_of
    monkeypatch.setattr(
        encoder,
        "_ids_of",
        lambda texts: slow_path_texts.extend(texts) or original_ids_of(texts),
    )
    expected = (
        Tokenizer.from_file(get_tokenizer_path(name))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == expected
    assert sorted(slow_path_texts) == [",", ".", "?!"]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ack"]),
        lambda tokenizer: tokenizer.add_tokens(["e.g"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ck", "k")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
    ids=["added letters", "added mark", "replaced letters", "marks within words"],
)
def test_matches_tokenizer_with_rules_spanning_letters_and_punctuation(
    tmp_path, change
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = " they pack, e.g. the black sacks."
    change(tokenizer)
    tokenizer.save(path := f"{tmp_path}/changed.json")
    assert (
        Encoder(path).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_token_counts_handle_edge_cases_and_extra_columns(frame, token_ids):
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, *enumerate(EDGE_CASE_TEXTS)))
    expected = [
        (doc_id, len(token_ids(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_tuples(
            with_token_counts(docs, get_tokenizer_path()), "doc_id", "n_tokens"
        )
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_stay_correct_across_edit_batches(frame, name):
    rng = random.Random(1)
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        *(random_text(rng, rng.randrange(150)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    trees = build_token_trees(
        frame(TEXT_SCHEMA, *enumerate(texts)), path, segment_chars=12
    )
    rows = sorted(trees.collect())
    for _ in range(4):
        edits = [
            [random_edit(rng, text) for _ in range(rng.randrange(5))] for text in texts
        ]
        texts, previous_counts = list(map(edited, texts, edits)), [
            row.n_tokens for row in rows
        ]
        edits_df = frame(
            EDIT_SCHEMA,
            *(
                (doc_id, *edit)
                for doc_id, doc_edits in enumerate(edits)
                for edit in doc_edits
            ),
        )
        stored_df = frame(trees.schema, *(row[:4] for row in rows))
        rows = sorted(
            apply_edits(stored_df, edits_df, path, segment_chars=12).collect()
        )
        assert [row.text for row in rows] == texts
        assert [row.n_tokens for row in rows] == [
            len(tokenizer.encode(text or "").ids) for text in texts
        ]
        assert [row.n_tokens - row.token_change for row in rows] == previous_counts


def test_edit_in_long_text_reencodes_only_nearby_segments(frame, token_ids):
    text = random_sentence(random.Random(2), 100_000)
    trees = build_token_trees(frame(TEXT_SCHEMA, (1, text)), get_tokenizer_path())
    (row,) = apply_edits(
        trees, frame(EDIT_SCHEMA, (1, 300_000, 10, " new words ")), get_tokenizer_path()
    ).collect()
    assert row.n_tokens == len(token_ids(row.text)) and 0 < row.n_encoded_chars < 600


def test_handles_nulls_duplicates_and_extra_columns(frame):
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, (1, "a b"), (1, "c"), (None, "d"), (2, None), (3, None))
    )
    edits = frame(
        EDIT_SCHEMA,
        *[(1, None, None, "x ")] * 2,
        (None, 0, 1, "y"),
        (2, 5, 5, None),
        (9, 0, 0, "z"),
    )
    result = apply_edits(
        build_token_trees(docs, get_tokenizer_path()),
        with_conflicting_columns(edits),
        get_tokenizer_path(),
    )
    assert collect_sorted_tuples(result, "doc_id", "text", "n_tokens") == [
        (None, "d", 1),
        (1, "x x a b", 4),
        (1, "x x c", 3),
        (2, "", 0),
        (3, None, 0),
    ]


def test_handles_empty_input(frame):
    trees = build_token_trees(frame(TEXT_SCHEMA), get_tokenizer_path())
    assert apply_edits(trees, frame(EDIT_SCHEMA), get_tokenizer_path()).collect() == []
    assert with_token_counts(frame(TEXT_SCHEMA), get_tokenizer_path()).collect() == []
