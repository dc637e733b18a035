"""Hierarchical token budgets match hand-computed values, and each leaf samples an exact prefix of its epochs."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from campusmart.llm.mixing import MixtureLevel, MixtureConfig, leaf_budgets, mix_sources
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

TOKEN_COUNT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n_tokens long"
)
LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixtureLevel("source"),
)
LEAVES = [
    (1, "books", "de", "a", 1000),
    (2, "books", "en", "a", 1000),
    (3, "web", "de", "a", 400),
    (4, "web", "en", "a", 50),
    (5, "web", "en", "b", 450),
]


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        pytest.param(200, [25, 25, 50, 50, 50], id="no shortage"),
        pytest.param(800, [100, 100, 200, 50, 350], id="a sibling source steps in"),
        pytest.param(1120, [140, 140, 340, 50, 450], id="then a sibling language"),
        pytest.param(2000, [550, 550, 400, 50, 450], id="then another domain"),
        pytest.param(9999, [1000, 1000, 400, 50, 450], id="everything is used up"),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    frame, tokens, budgets
):
    budgets_df = leaf_budgets(
        frame(TOKEN_COUNT_SCHEMA, *LEAVES), MixtureConfig(LEVELS, tokens)
    )
    assert [row[-1] for row in collect_sorted_tuples(budgets_df)] == budgets


def reference_budgets(
    supply: dict[tuple, int], budget: float, path: tuple = ()
) -> dict[tuple, float]:
    """Recursively split the budget by weight, capping each child at its supply and redistributing the remainder."""
    if len(path) == len(LEVELS):
        return {path: budget}
    level, capacities, allocations = LEVELS[len(path)], Counter(), {}
    for leaf, tokens in supply.items():
        if leaf[: len(path)] == path:
            capacities[leaf[: len(path) + 1]] += tokens
    weights = {
        child: level.weights.get(child, level.weights.get(child[-1], level.default))
        for child in capacities
    }
    while pending := capacities.keys() - allocations.keys():
        per_weight = (budget - sum(allocations.values())) / sum(
            weights[child] for child in pending
        )
        capped = {
            child: capacities[child]
            for child in pending
            if capacities[child] < per_weight * weights[child]
        }
        allocations |= capped or {
            child: per_weight * weights[child] for child in pending
        }
    return {
        leaf: leaf_budget
        for child in allocations
        for leaf, leaf_budget in reference_budgets(
            supply, allocations[child], child
        ).items()
    }


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_budgets_match_recursive_reference(frame, share):
    rng = random.Random(share)
    leaves = product(["web", "books", "code", "news"], ["en", "de", "fr"], "abcd")
    supply = {
        leaf: int(10 ** rng.uniform(1, 6)) for leaf in leaves if rng.random() < 0.7
    }
    tokens = int(share * sum(supply.values()))
    budgets_df = leaf_budgets(
        frame(
            TOKEN_COUNT_SCHEMA,
            *((0, *leaf, n_tokens) for leaf, n_tokens in supply.items()),
        ),
        MixtureConfig(LEVELS, tokens),
    )
    assert {
        row[:3]: row[-1] for row in collect_sorted_tuples(budgets_df)
    } == pytest.approx(reference_budgets(supply, tokens), abs=3)


def test_each_leaf_samples_exact_prefix_of_its_epochs(frame):
    rng = random.Random(0)
    choices = (["web", "books"], ["en", "de", None], "aaaaaab", range(1, 90))
    docs_df = frame(
        TOKEN_COUNT_SCHEMA,
        *((doc_id, *map(rng.choice, choices)) for doc_id in range(3000)),
    )
    config = MixtureConfig(LEVELS, tokens=150_001, max_epochs=3, seed=7)
    budgets = {
        tuple(leaf): budget
        for *leaf, _, budget in leaf_budgets(docs_df, config).collect()
    }
    assert sum(budgets.values()) == 150_001

    epochs_df = docs_df.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<long>"))
    )
    expected = []
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_taken := min(row.n_tokens, budgets[row[1:4]]):
            expected.append((row.doc_id, row.epoch, tokens_taken))
            budgets[row[1:4]] -= tokens_taken
    actual = collect_sorted_tuples(
        mix_sources(docs_df.repartition(5), config), "doc_id", "epoch", "tokens_taken"
    )
    assert actual == sorted(expected)
    assert {epoch for _, epoch, _ in actual} == {0, 1, 2}


def test_handles_edge_case_rows_and_zero_weights(frame):
    docs_df = frame(
        "doc_id long, source string, n_tokens long",
        *[
            (1, "a", 10),
            (1, "a", 10),
            (None, None, 30),
            (2, "a", 0),
            (3, "a", None),
            (4, "a", -5),
            (5, "off", 99),
        ],
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df),
        MixtureConfig([MixtureLevel("source", {"off": 0})], tokens=30),
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "tokens_taken", "budget") == [
        (None, 15, "extra"),
        *[(1, 10, "extra")] * 2,
    ]


def test_empty_input_or_zero_budget_returns_no_rows(frame):
    assert mix_sources(frame(TOKEN_COUNT_SCHEMA), MixtureConfig(LEVELS)).collect() == []
    assert (
        mix_sources(
            frame(TOKEN_COUNT_SCHEMA, *LEAVES), MixtureConfig(LEVELS, tokens=0)
        ).collect()
        == []
    )


def test_negative_weight_raises():
    with pytest.raises(ValueError, match="source"):
        MixtureLevel("source", {"a": -1})
