"""Test row numbering, running sums, sampling and previews against plain Python results."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campusmart import session
from campusmart.operators import ordering
from tests.support import collect_sorted_tuples


@pytest.fixture
def small_ranges(monkeypatch):
    """Lower the size thresholds so that a few hundred rows use the large-table code path."""
    monkeypatch.setattr(session, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(ordering, "SMALL_KEY_BYTES", 0)


def test_row_numbers_follow_composite_key_order_across_ranges(frame, small_ranges):
    rng = random.Random(1)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + 300),
        *rng.sample(range(-500, 500), 200),
    ]
    keys = [(rng.choice(["", "b", "Z", "é", "🎓", "\uffff"]), row_id) for row_id in ids]
    numbered = ordering.assign_row_numbers(
        frame("a string, b long", *keys).repartition(5), ["a", "b"], "n"
    )
    assert collect_sorted_tuples(numbered) == [
        (*key, n) for n, key in enumerate(sorted(keys), start=1)
    ]


def test_ranges_are_balanced_for_skewed_ids(spark):
    ids = spark.range(400_000).select(
        F.when(F.col("id") < 10, F.col("id") * 2**58).otherwise(F.col("id")).alias("id")
    )
    ranges = ordering.KeyRanges.balanced(ids, ["id"])
    sizes = [
        size
        for _, size in ranges.assign(ids, "range").groupBy("range").count().collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 400_000 / 8 * 1.5


def test_query_plan_stays_small_with_many_ranges(spark):
    ranges = ordering.KeyRanges(["id"], [(start,) for start in range(10, 10_000, 10)])
    assigned = ranges.assign(spark.range(10_000), "range").join(
        spark.range(1_000).toDF("range"), "range"
    )
    assert len(assigned._jdf.queryExecution().optimizedPlan().toString()) < 200_000
    assert assigned.filter("range = id div 10").count() == 10_000


@pytest.mark.parametrize(
    ("ids", "message"), [((1, 2, 2), "Duplicate key"), ((1, None), "Null in the key")]
)
def test_row_numbering_rejects_duplicate_and_null_keys(frame, ids, message):
    with pytest.raises(PySparkException, match=message):
        ordering.assign_row_numbers(frame("id long", *zip(ids)), ["id"], "n").collect()


def test_running_sums_carry_over_between_ranges(frame, small_ranges):
    rng = random.Random(2)
    ids = rng.sample(range(9999), 500)
    rows = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(3), row_id, rng.randint(-5, 9))
        for row_id in ids
    ]
    df = frame("a int, b int, id long, v long", *rows)
    sums = ordering.add_running_sums(
        df, ["a", "b", "id"], ["v"], {"inner": ["a", "b"], "outer": ["a"]}
    )

    totals, expected = Counter(), []
    for a, b, row_id, value in sorted(rows):
        totals.update({a: value, (a, b): value})
        expected.append((a, b, row_id, totals[a, b], totals[a]))
    assert sums.select(F.spark_partition_id()).distinct().count() == 8
    assert collect_sorted_tuples(sums, "a", "b", "id", "inner_v", "outer_v") == expected


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(1_003).withColumn("g", F.col("id") < 3)
    sampled = collect_sorted_tuples(
        ordering.sample_per_group(df, ["g"], "id", 10, seed=1)
    )
    assert Counter(group for _, group in sampled) == {True: 3, False: 10}
    assert (
        collect_sorted_tuples(
            ordering.sample_per_group(df.repartition(7), ["g"], "id", 10, seed=1)
        )
        == sampled
    )
    assert (
        collect_sorted_tuples(ordering.sample_per_group(df, ["g"], "id", 10, seed=2))
        != sampled
    )


def test_preview_counts_omitted_rows(spark):
    assert collect_sorted_tuples(
        ordering.preview_top_n(spark.range(5), [F.desc("id")], 2)
    ) == [(1, 4, 3), (2, 3, 3)]
    assert collect_sorted_tuples(ordering.preview_top_n(spark.range(1), ["id"], 2)) == [
        (1, 0, 0)
    ]


def test_reports_sort_by_hidden_columns(frame):
    df = frame("name string, weight int", ("b", 1), ("c", 2), ("a", 1))
    assert ordering.sort_report(
        df, [F.desc("weight"), "name"], ["weight"]
    ).collect() == [("c",), ("a",), ("b",)]
