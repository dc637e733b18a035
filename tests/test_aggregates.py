"""Tests for grouped aggregations and constraint checks."""

import pytest
from pyspark.sql import functions as F

from campusmart.operators import aggregates, constraints
from tests.support import collect_sorted_tuples


def test_first_and_last_per_key_preserve_nulls(frame):
    df = frame("k int, n int, v string", (1, 1, "a"), (1, 2, None), (2, 5, "b"))
    assert collect_sorted_tuples(aggregates.last_per_key(df, ["k"], ["n"])) == [
        (1, 2, None),
        (2, 5, "b"),
    ]
    assert collect_sorted_tuples(aggregates.first_per_key(df, ["k"], ["n"])) == [
        (1, 1, "a"),
        (2, 5, "b"),
    ]


def test_distinct_ratio_counts_each_entity_once(frame):
    df = frame(
        "g int, student int, flag int",
        (1, 1, 1),
        (1, 1, 0),
        (1, 2, 0),
        (1, 2, 0),
        (1, 3, None),
    )
    assert collect_sorted_tuples(
        aggregates.distinct_ratio(df, ["g"], "student", F.col("flag") == 1)
    ) == [(1, 3, 1, 33.33)]


def test_linear_fit_skips_null_pairs_and_handles_zero_variance(frame):
    df = frame(
        "g int, x double, y double",
        *[(1, 1.0, 3.0), (1, 2.0, 5.0), (1, 3.0, 7.0), (1, 9.0, None)],
        *[(2, 0.1, float(y)) for y in range(30)],
        *[(3, 1.0, 2.0), (3, 2.0, 2.0)],
    )
    fits = aggregates.aggregate_by(
        df, ["g"], r=aggregates.pearson("x", "y"), **aggregates.linear_fit("x", "y")
    )
    linear, constant_x, constant_y = collect_sorted_tuples(fits)
    assert linear == pytest.approx((1, 1, 2, 1))
    assert constant_x == (2, None, None, None)
    assert constant_y == (3, None, 0, 2)


def test_pivot_handles_special_characters_and_column_name_collisions(frame):
    df = frame(
        "k int, c string, v int",
        (1, "a.`b", 1),
        (1, "a.`b", 2),
        (1, "K", 5),
        (2, "A.`B", 4),
        (3, None, 6),
    )
    pivoted_df = aggregates.pivot_mean(df, ["k"], "c", "v")
    assert pivoted_df.columns == ["k", "A.`B", "K (2)", "a.`b (2)"]
    assert collect_sorted_tuples(pivoted_df) == [
        (1, None, 5, 1.5),
        (2, 4, None, None),
        (3, None, None, None),
    ]


def test_audits_count_constraint_violations(frame):
    df = frame(
        "id int, code string",
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (7, "🎓🎓🎓"),
        (None, None),
        (None, None),
    )
    assert collect_sorted_tuples(constraints.audit_unique(df, "t", ["id"])) == [
        ("t", "id", "unique", 1, 2)
    ]
    assert collect_sorted_tuples(constraints.audit_unique(df, "t", ["id", "code"])) == [
        ("t", "id,code", "unique", 1, 1)
    ]
    assert collect_sorted_tuples(constraints.audit_not_null(df, "t", ["code"])) == [
        ("t", "code", "not_null", 6, 2)
    ]
    foreign_key_audit = constraints.audit_foreign_keys(
        df, "t", "id", frame("p int", (7,))
    )
    assert collect_sorted_tuples(foreign_key_audit) == [
        ("t", "id", "foreign_key", 3, 1)
    ]
    type_audit = constraints.audit_types(df, "t", {"code": 3, "id": (1, 6)})
    assert collect_sorted_tuples(type_audit) == [
        ("t", "code", "length", 0),
        ("t", "id", "range", 1),
    ]
