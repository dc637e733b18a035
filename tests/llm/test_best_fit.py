"""Tests that vector best-fit packing matches a reference implementation, respects capacities and packs efficiently."""

import random
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusmart.llm.best_fit import (
    SequenceCapacity,
    FitConfig,
    FitHeuristic,
    assign_to_sequences,
    pack_best_fit,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

PIECE_SCHEMA = "doc_id long, length long"
TIGHT_CAPACITY = SequenceCapacity(tokens=64, documents=4, attention=2048)


def reference_best_fit(
    lengths: list[int], capacity: SequenceCapacity, config: FitConfig
) -> list[tuple[int, int]]:
    def utilization(sequence: list[int]) -> list[float]:
        usage = sum(sequence), len(sequence), sum(length**2 for length in sequence)
        return [used / limit for used, limit in zip(usage, astuple(capacity))]

    def fit_score(sequence: list[int]) -> float:
        residual = [1 - fraction for fraction in utilization(sequence)]
        factors = (
            residual
            if config.rule is FitHeuristic.RESIDUAL_NORM
            else utilization(sequence[-1:])
        )
        return sum(
            weight * a * b for weight, a, b in zip(config.weights, residual, factors)
        )

    sequences, placements = [], []
    for length in lengths:
        candidates = [
            (fit_score([*seq, length]), i)
            for i, seq in enumerate(sequences)
            if max(utilization([*seq, length])) <= 1
        ]
        if not candidates:
            sequences.append([])
        best_index = min(candidates)[1] if candidates else len(sequences) - 1
        placements.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    return placements


def lengths_by_sequence(packed_df) -> list[list[int]]:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def test_matches_reference_for_each_heuristic_and_weighting():
    lengths = random.Random(0).choices(range(1, 46), k=300)
    results = {}
    for config in (
        FitConfig(rule, weights)
        for rule in FitHeuristic
        for weights in [(1, 1, 1), (1, 0.25, 0), (0, 0.5, 2)]
    ):
        placements = list(
            zip(*assign_to_sequences(np.array(lengths), TIGHT_CAPACITY, config))
        )
        assert placements == reference_best_fit(lengths, TIGHT_CAPACITY, config)
        results[config.rule, config.weights] = placements
    assert (
        results[FitHeuristic.DOT_PRODUCT, (1, 1, 1)]
        != results[FitHeuristic.RESIDUAL_NORM, (1, 1, 1)]
    )
    assert all(
        results[rule, (1, 0.25, 0)] != results[rule, (0, 0.5, 2)]
        for rule in FitHeuristic
    )


def test_all_capacity_constraints_are_respected_and_binding(frame):
    pieces_df = frame(
        PIECE_SCHEMA,
        *enumerate(random.Random(1).choices([1, 1, 2, 2, 3, 19, 30, 45], k=3000))
    )
    packed_df = pack_best_fit(pieces_df, TIGHT_CAPACITY, pool_pieces=500)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "length"
    ) == collect_sorted_tuples(pieces_df)
    usage = np.array(
        [
            (sum(seq), len(seq), np.dot(seq, seq))
            for seq in lengths_by_sequence(packed_df)
        ]
    )
    assert (usage <= astuple(TIGHT_CAPACITY)).all() and (
        usage.max(axis=0) >= (64, 4, 2040)
    ).all()


def test_length_sorted_input_packs_close_to_lower_bound(frame):
    rng = random.Random(2)
    lengths = sorted(min(512, 1 + int(rng.lognormvariate(4.5, 1))) for _ in range(6000))
    packed_df = pack_best_fit(
        frame(PIECE_SCHEMA, *enumerate(lengths)),
        SequenceCapacity(512, 64, 512**2),
        pool_pieces=1500,
    )
    assert len(lengths_by_sequence(packed_df)) < 1.005 * sum(lengths) / 512


def test_duplicate_rows_are_distributed_across_pools(frame):
    pieces_df = with_conflicting_columns(frame(PIECE_SCHEMA, *[(None, 16)] * 2000))
    packed_df = pack_best_fit(pieces_df, TIGHT_CAPACITY, pool_pieces=250)
    assert (
        sum(map(len, lengths_by_sequence(packed_df))) == 2000
        and packed_df.filter("_draw <> 'extra'").isEmpty()
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                packed_df.groupBy(F.shiftright("sequence_id", 32)).count()
            )
        )
        < 350
    )


def test_empty_input(frame):
    assert pack_best_fit(frame(PIECE_SCHEMA), TIGHT_CAPACITY).collect() == []


def test_rejects_invalid_and_oversized_pieces(frame):
    with pytest.raises(ValueError, match="4 pieces"):
        pack_best_fit(
            frame(PIECE_SCHEMA, *enumerate([None, 0, 45, 46, 2**62])), TIGHT_CAPACITY
        )
