"""Tests for lookups, joins, dimension change detection and projections."""

from datetime import date, datetime

import pytest
from pyspark.sql import Row

from campusmart.operators import joins
from campusmart.operators.ordering import KeyRanges
from campusmart.operators.projections import conform_to_schema, add_load_metadata
from campusmart.schemas import INT, TEXT, schema
from tests.support import (
    measured_work,
    collect_sorted_tuples,
    session_without_broadcasts,
)


def test_lookup_keeps_all_rows_and_fills_unmatched_with_default(frame):
    df = frame("k long", (1,), (1,), (2,), (3,), (None,))
    lookup_df = frame("k long, v int", (1, 10), (2, None), (None, 99))
    assert collect_sorted_tuples(joins.lookup(df, lookup_df, "k", {"v": 3})) == [
        (None, 3),
        (1, 10),
        (1, 10),
        (2, 3),
        (3, 3),
    ]


def test_lookup_in_history_shuffles_large_batch_and_history_once(spark):
    session = session_without_broadcasts(spark)
    batch_df = session.range(1000)
    history_df = session.range(0, 2000, 2).selectExpr("id", "-id AS v")
    with measured_work(spark) as metrics:
        actual = collect_sorted_tuples(
            joins.lookup_in_history(batch_df, history_df, ["id"])
        )
    assert actual == [(n, None if n % 2 else -n) for n in range(1000)]
    assert metrics["shuffled"] <= 2000


def test_lookup_chain_uses_default_when_any_lookup_misses(frame):
    lookups = [
        (frame("k long, code string", (1, "a"), (2, "b")), "k"),
        (frame("code string, key int", ("a", 7)), "code"),
    ]
    result_df = joins.lookup_chain(
        frame("k long", (1,), (2,), (3,)), lookups, {"key": 1}
    )
    assert collect_sorted_tuples(result_df, "k", "key") == [(1, 7), (2, 1), (3, 1)]


def test_lookup_by_name_uses_last_value_even_if_null(frame):
    lookup_rows = ("One", "A", 1), ("\tOne ", "B", 2), ("Two", None, 3), (None, "C", 4)
    lookup_df = frame("name string, rating string, line int", *lookup_rows)
    df = frame("name string", (" One",), ("Two",), ("one",), (None,))
    result_df = joins.lookup_by_name(
        df, lookup_df, "name", "rating", "none", order_by="line"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, "none"),
        ("One", "B"),
        ("Two", None),
        ("one", "none"),
    ]


def test_enrich_external_compares_keys_as_strings_and_prefers_master_columns(frame):
    master_df = frame("code string, name string", ("8", "ours"), ("08", "padded"))
    external_df = frame("code int, name string, wage int", (8, "theirs", 5))
    assert collect_sorted_tuples(
        joins.enrich_external(master_df, external_df, "code")
    ) == [("08", "padded", None), ("8", "ours", 5)]


def test_inner_joins_drop_orphan_rows(frame):
    fact_df = frame("k long, v int", (1, 5), (2, 6))
    dimension_df = frame("k long, name string", (1, "a"))
    assert collect_sorted_tuples(
        joins.join_transactions(fact_df, dimension_df, "k")
    ) == [(1, 5, "a")]
    assert collect_sorted_tuples(joins.star_join(fact_df, {"k": dimension_df})) == [
        (1, 5, "a")
    ]


@pytest.mark.parametrize("hot", [{}, {5: 4}], ids=["even", "a hot key"])
def test_range_partitioned_join_matches_plain_inner_and_right_joins(
    frame, monkeypatch, hot
):
    monkeypatch.setattr(joins, "_tasks_of_hot_keys", lambda _: hot)
    detail_df = frame(
        "id long, k long", *enumerate([None, -9, 3, 4, 8, 8, 99, *[5] * 40])
    )
    header_df = frame(
        "k long, name string",
        (None, "n"),
        (-9, "a"),
        (3, "b"),
        (5, "c"),
        (7, "d"),
        (8, "e"),
        (8, "f"),
    )
    for how in ("inner", "right"):
        joined_df = joins.join_transactions(
            detail_df, header_df, "k", "id", KeyRanges(["k"], [Row(k=3), Row(k=8)]), how
        )
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            detail_df.join(header_df, "k", how)
        )


def test_detects_new_and_changed_members(frame):
    existing_df = frame(
        "k long, status string", (1, "a"), (2, "a"), (3, None), (4, None)
    )
    source_df = frame(
        "k long, status string", (1, "a"), (2, None), (3, None), (4, "a"), (5, "a")
    )
    assert collect_sorted_tuples(
        joins.find_new_members(source_df, existing_df, "k"), "k"
    ) == [(5,)]
    assert collect_sorted_tuples(
        joins.changed_members(source_df, existing_df, "k", ["status"]), "k"
    ) == [(2,), (4,)]


def test_as_of_join_uses_half_open_intervals(frame):
    change_date = date(2026, 3, 1)
    versions_df = frame(
        "k long, version int, since date, until date",
        (1, 1, None, change_date),
        (1, 2, change_date, None),
    )
    df = frame(
        "k long, day date", (1, date(2026, 2, 28)), (1, change_date), (2, change_date)
    )
    joined_df = joins.join_as_of(df, versions_df, "k", "day", "since", "until")
    assert collect_sorted_tuples(joined_df, "k", "version") == [
        (1, 1),
        (1, 2),
        (2, None),
    ]


def test_reindex_fills_missing_and_drops_unlisted_categories(frame):
    df = frame("tier string, n int", ("low", 1), ("other", 2), (None, 3))
    assert collect_sorted_tuples(joins.reindex(df, "tier", ["high", "low"])) == [
        (1, "high", None),
        (2, "low", 1),
    ]


def test_conform_to_schema_selects_renames_and_casts(frame):
    conformed_df = conform_to_schema(
        frame("x string, y long, z int", ("7", 8, 9)),
        schema(b=TEXT, a=INT),
        {"x": "a", "y": "b"},
    )
    assert (conformed_df.columns, collect_sorted_tuples(conformed_df)) == (
        ["b", "a"],
        [("8", 7)],
    )


def test_load_timestamp_preserves_wall_clock_time(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    run_time = datetime(2026, 8, 1, 2, 30)
    assert collect_sorted_tuples(
        add_load_metadata(session.range(1), "at", run_time, unit=1)
    ) == [(0, run_time, 1)]
