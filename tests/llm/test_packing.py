"""Packed sequences contain every token exactly once, with little padding."""

import random
from collections import Counter

import numpy as np
import pytest

from campusmart.llm.cutting_stock import plan_patterns, solve_relaxation
from campusmart.llm.packing import assemble_sequences, tokenize_and_split, place_pieces
from campusmart.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_cutting_stock_solver_reaches_known_optimum():
    """Solve the textbook instance with roll width 100, whose optimum is 452.25 rolls (LP relaxation) or 453 (integer)."""
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    _, pattern_counts = solve_relaxation(
        np.array(list(demand)), np.array(list(demand.values())) * 1000, 100
    )
    assert pattern_counts.sum() == pytest.approx(452_250, rel=2e-4)
    assert sum(plan_patterns(demand, 100).values()) == 453


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using a bitmask DP that minimizes (bin count, last bin's fill) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << index], size)
            for index, size in enumerate(sizes)
            if subset >> index & 1
        )
        best.append(
            min(
                (
                    (num_bins, used + size)
                    if used + size <= capacity
                    else (num_bins + 1, size)
                )
                for num_bins, used, size in transitions
            )
        )
    return best[-1][0]


def test_small_plans_are_within_one_bin_of_optimal():
    instances = [random.Random(seed).choices(range(4, 30), k=11) for seed in range(40)]
    extra_bins = [
        sum(plan_patterns(Counter(sizes), 40).values()) - optimal_bin_count(sizes, 40)
        for sizes in instances
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= len(instances) // 10


@pytest.mark.parametrize("seed", range(30))
def test_patterns_meet_demand_exactly(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 200])
    max_demand = rng.choice([2, 50, 10**10])
    demand = {
        rng.randint(1, capacity): rng.randint(1, max_demand)
        for _ in range(rng.randint(1, 80))
    }
    plan = plan_patterns(demand, capacity)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert 0 < sum(pattern) <= capacity and num_bins > 0
        packed_counts.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert packed_counts == demand
    sizes = sorted(demand, reverse=True)
    _, pattern_counts = solve_relaxation(
        np.array(sizes), np.array([demand[size] for size in sizes]), capacity
    )
    assert sum(plan.values()) <= pattern_counts.sum() * 1.001 + 3


@pytest.mark.parametrize(("length", "classes"), [(64, 512), (250, 100)])
def test_documents_round_trip_through_packed_sequences(
    frame, token_ids, length, classes
):
    rng = random.Random(length)
    texts = [
        *(random_sentence(rng, rng.randrange(60)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 20_000),
    ]
    texts += ["a " * (length - 1), "a " * length, "same", "same"]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(frame(TEXT_SCHEMA, *enumerate(texts))),
        get_tokenizer_path(),
        length,
        end_id=1,
    )
    sequences = assemble_sequences(
        place_pieces(pieces_df, length, classes), length, pad_id=70_000
    ).collect()

    reconstructed = {
        doc_id: [None] * (len(token_ids(text)) + 1) for doc_id, text in enumerate(texts)
    }
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert (
                piece.offset == offset
                and reconstructed[piece.doc_id][piece.start] is None
            )
            reconstructed[piece.doc_id][piece.start : piece.start + piece.length] = ids[
                offset : offset + piece.length
            ]
            offset += piece.length
        assert offset == sequence.n_tokens <= length and ids[offset:] == [70_000] * (
            length - offset
        )
    assert list(reconstructed.values()) == [[*token_ids(text), 1] for text in texts]
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) * length < 1.01 * sum(map(len, reconstructed.values()))


def test_ties_and_duplicate_rows_get_unique_positions_regardless_of_partitioning(frame):
    rows = [(1, 3)] * 20 + [(None, 5)] * 20 + [(doc_id, 4) for doc_id in range(10)]
    pieces_df = with_conflicting_columns(frame("doc_id long, length long", *rows))
    placements = collect_sorted_tuples(
        place_pieces(pieces_df, 8), "sequence_id", "offset", "length", "doc_id"
    )
    assert len({row[:2] for row in placements}) == 50 and placements[-1][0] == 24
    assert placements == collect_sorted_tuples(
        place_pieces(pieces_df.repartition(7), 8),
        "sequence_id",
        "offset",
        "length",
        "doc_id",
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(frame, length):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(frame("length long", (length,), (3,)), 8)


def test_empty_input_returns_no_rows(frame):
    assert (
        place_pieces(
            tokenize_and_split(frame(TEXT_SCHEMA), get_tokenizer_path(), 8, end_id=1), 8
        ).collect()
        == []
    )
