"""Test how much data the iterative and pairwise operators shuffle and return to the driver."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from campusmart import session
from campusmart.operators.effects import estimate_column_effects
from campusmart.operators.itemsets import frequent_itemsets
from campusmart.operators.similarity import find_fuzzy_matches
from tests.support import (
    measured_work,
    collect_sorted_tuples,
    session_without_broadcasts,
)


def test_effects_iteration_shuffles_fewer_rows_than_input(spark, monkeypatch):
    monkeypatch.setattr(session, "MIN_TASK_ROWS", 100)
    no_broadcast_spark = session_without_broadcasts(spark)
    rng = np.random.default_rng(0)
    no_broadcast_spark.conf.set("spark.sql.shuffle.partitions", 32)
    data = pd.DataFrame(
        {"r": rng.integers(0, 200, 9_000), "c": rng.integers(0, 200, 9_000), "v": 50.0}
    )
    with measured_work(spark) as metrics:
        actual = estimate_column_effects(
            no_broadcast_spark.createDataFrame(data), "r", "c", "v", 10
        ).toPandas()
    assert list(actual.adjusted_mean) == pytest.approx([50] * 200)
    # Constant values converge in one iteration. The limit also covers the setup shuffles,
    # which count the observations and partition them into tiles.
    assert metrics["shuffled"] < 3 * len(data)


def test_itemsets_are_counted_without_shuffling_item_pairs(spark, monkeypatch):
    monkeypatch.setattr(session, "MIN_TASK_ROWS", 100)
    rng = random.Random(0)
    # Item 0 is in every basket, so it spans multiple tasks.
    baskets = [[0, *sorted(rng.sample(range(1, 16), 11))] for _ in range(1_000)]
    basket_items = pd.DataFrame(
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        columns=["b", "i"],
    )
    with measured_work(spark) as metrics:
        actual = frequent_itemsets(
            session_without_broadcasts(spark).createDataFrame(basket_items),
            ["b"],
            "i",
            365,
            3,
        )
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    assert collect_sorted_tuples(actual, "items", "baskets") == sorted(
        (list(items), n) for items, n in counts.items() if n >= 365
    )
    assert metrics["shuffled"] < 9 * len(basket_items)


def test_fuzzy_match_blocking_keys_are_not_broadcast(spark):
    reference_df = spark.range(6_000).selectExpr("md5(string(id)) AS name")
    query_df = spark.range(3_000).selectExpr("concat(md5(string(id)), 'x') AS name")
    with measured_work(spark) as metrics:
        assert collect_sorted_tuples(
            find_fuzzy_matches(query_df, reference_df).groupBy("distance").count()
        ) == [(1, 3_000)]
    assert metrics["returned"] < 2_000_000
