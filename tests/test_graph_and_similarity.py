"""Tests for connected components, fuzzy matching and frequent itemsets against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from campusmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from campusmart.operators.itemsets import frequent_itemsets
from campusmart.operators.similarity import find_fuzzy_matches
from tests.support import collect_sorted_tuples


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        current_row = [i]
        for j, b in enumerate(right, start=1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (a != b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("one_task_links", [0, 500, 5_000])
def test_connected_components_on_chain_star_and_random_edges(frame, one_task_links):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1_000)),
        *((-(2**63), 2**62 + leaf) for leaf in range(500)),
        *(
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(200)
        ),
        (5_000, 5_000),
    ]
    expected: dict[int, set] = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, {a}) | expected.get(b, {b})
            expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, component in connected_components(
        frame("a long, b long", *edges), one_task_links
    ).collect():
        actual[component].add(node)
    assert {frozenset(nodes) for nodes in actual.values()} == {
        frozenset(nodes) for nodes in expected.values()
    }


def test_shared_value_produces_linear_edge_count(spark):
    assert (
        build_edges_by_shared_value(
            spark.range(1_000).selectExpr("id", "'same' AS v"), "id", ["v"]
        ).count()
        == 999
    )


@pytest.mark.parametrize("pairs_per_text", [50, 1])
def test_fuzzy_matching_finds_all_pairs_within_max_distance(frame, pairs_per_text):
    rng = random.Random(4)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "澄", "🎓"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    # Synthetic names: short random strings, plus templated names that share blocking keys and cause skew.
    references = {"".join(rng.choices("ab🎓", k=rng.randint(0, 14))) for _ in range(60)}
    references |= {f"sekolah menengah {rng.randrange(400):03d} kota" for _ in range(40)}
    queries = {
        apply_random_edits(text) for text in sorted(references) for _ in range(2)
    }

    matches_df = find_fuzzy_matches(
        frame("t string", *zip(queries)),
        frame("t string", *zip(references)),
        pairs_per_text,
    )
    distances = (
        (query, reference, edit_distance(query, reference))
        for query in queries
        for reference in references
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_fuzzy_matching_does_not_truncate_long_strings(frame):
    long_text = "".join(random.Random(5).choices("abc", k=20_000))
    queries_df = frame("t string", (f"x{long_text[:-1]}",), (f"{long_text[:-3]}xyz",))
    assert collect_sorted_tuples(
        find_fuzzy_matches(queries_df, frame("t string", (long_text,))), "distance"
    ) == [(2,)]


@pytest.mark.parametrize("tile_items", [1_000, 3])
def test_frequent_itemsets_do_not_truncate_large_baskets(frame, tile_items):
    rng, min_support = random.Random(6), 5
    baskets = [
        rng.sample(range(-5, 20), size)
        for size in [25, 20, 15, 12, 9, 9, 8, *rng.choices(range(1, 6), k=60)]
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(sorted(basket), size)
    )

    itemsets = frequent_itemsets(
        frame("b int, i long", *rows, *rows[:50]),
        ["b"],
        "i",
        min_support,
        3,
        tile_items,
    ).collect()
    assert {tuple(items): count for items, count, _ in itemsets} == {
        items: count
        for items, count in counts.items()
        if len(items) > 1 and count >= min_support
    }
    for items, count, lift in itemsets:
        assert lift == pytest.approx(
            count
            / len(baskets)
            / math.prod(counts[(item,)] / len(baskets) for item in items)
        )


def test_few_oversized_baskets_do_not_cause_combinatorial_explosion(spark):
    large_baskets_df = spark.range(150_000).selectExpr(
        "id div 50000 AS b", "id - id div 50000 * 50000 AS i"
    )
    small_baskets_df = spark.range(10, 12).selectExpr(
        "id AS b", "explode(array(1L, 2L, 3L)) AS i"
    )
    itemsets_df = frequent_itemsets(
        large_baskets_df.unionByName(small_baskets_df), ["b"], "i", 5, 3
    )
    assert collect_sorted_tuples(itemsets_df, "items", "baskets") == [
        ([1, 2], 5),
        ([1, 2, 3], 5),
        ([1, 3], 5),
        ([2, 3], 5),
    ]
