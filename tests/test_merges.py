"""Tests for slowly changing dimension (SCD) merges and insert-or-ignore."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from campusmart.operators.merges import (
    OPEN_END_DATE,
    SCDType1,
    SCDType2,
    get_current_rows,
    insert_or_ignore,
)
from campusmart.sources.scratch import save
from tests.support import collect_sorted_tuples

JAN, FEB, MAR, APR = (date(2026, month, 1) for month in (1, 2, 3, 4))

TYPE1_FULL = SCDType1("id", "sk")
TYPE1_PARTIAL = SCDType1("id", "sk", ["status"])
TYPE2 = SCDType2("id", "sk", ["status"])
MEMBER_COLUMNS = "sk", "id", "status", "name"
VERSION_COLUMNS = *MEMBER_COLUMNS, "tgl_efektif", "tgl_kadaluarsa", "is_current"


@pytest.fixture
def loads(frame):
    return lambda *rows: frame(
        "id long, status string, name string, load_date date", *rows
    )


@pytest.fixture
def loaded(loads):
    """Return a factory that builds a dimension with members 10 and 30, initially loaded in January."""
    return lambda scd: save(
        scd.first_load(loads((30, "a", "x", JAN), (10, "a", "y", JAN))), "dimension"
    ).rows


def test_scd1_overwrites_with_null_and_preserves_surrogate_keys(loads, loaded):
    merged_df = TYPE1_FULL.merge(
        loaded(TYPE1_FULL), loads((30, None, "z", FEB), (20, "b", "n", FEB))
    )
    assert collect_sorted_tuples(merged_df, *MEMBER_COLUMNS) == [
        (1, 10, "a", "y"),
        (2, 30, None, "z"),
        (3, 20, "b", "n"),
    ]


def test_scd1_insert_only_columns_keep_initial_value(loads, loaded):
    updates_df = loads(
        (30, "b", "z", FEB),
        (50, "b", None, FEB),
        (50, "c", "late", MAR),
        (5, "d", "last", MAR),
    )
    merged_df = TYPE1_PARTIAL.merge(loaded(TYPE1_PARTIAL), updates_df)
    assert collect_sorted_tuples(merged_df, *MEMBER_COLUMNS) == [
        (1, 10, "a", "y"),
        (2, 30, "b", "x"),
        (3, 50, "c", None),
        (4, 5, "d", "last"),
    ]


def test_scd2_creates_version_only_when_tracked_column_changes(loads, loaded):
    updates_df = loads(
        (10, "a", "renamed", FEB),
        (30, None, "x", FEB),
        (30, None, "w", MAR),
        (30, "a", "v", APR),
    )
    assert collect_sorted_tuples(
        TYPE2.merge(loaded(TYPE2), updates_df), *VERSION_COLUMNS
    ) == [
        (1, 10, "a", "y", JAN, OPEN_END_DATE, 1),
        (2, 30, "a", "x", JAN, FEB, 0),
        (3, 30, None, "x", FEB, APR, 0),
        (4, 30, "a", "v", APR, OPEN_END_DATE, 1),
    ]


@pytest.mark.parametrize("kind", [TYPE1_FULL, TYPE1_PARTIAL, TYPE2])
def test_repeated_or_empty_load_is_noop(loads, loaded, kind):
    updates_df = loads((30, "c", "z", MAR), (40, "a", "n", MAR))
    merged_df = save(kind.merge(loaded(kind), updates_df), "dimension").rows
    assert collect_sorted_tuples(
        kind.merge(merged_df, updates_df)
    ) == collect_sorted_tuples(merged_df)
    assert kind.merge(merged_df, loads()) is merged_df


@pytest.mark.parametrize("kind", [TYPE1_FULL, TYPE1_PARTIAL, TYPE2])
def test_backdated_update_is_applied(loads, loaded, kind):
    merged_df = kind.merge(loaded(kind), loads((30, "b", "x", date(2025, 12, 31))))
    assert collect_sorted_tuples(get_current_rows(merged_df), "id", "status") == [
        (10, "a"),
        (30, "b"),
    ]


@pytest.mark.parametrize("kind", [TYPE1_FULL, TYPE2])
def test_duplicate_natural_key_in_load_raises(loads, loaded, kind):
    with pytest.raises((PySparkException, Py4JJavaError), match="Duplicate key"):
        kind.merge(loaded(kind), loads((30, "b", "x", FEB), (30, "c", "x", FEB)))


def test_ignored_row_does_not_block_later_insert_with_same_key(frame):
    existing_df = frame("k int, n int, v int", (1, 1, 1))
    batch_df = frame(
        "k int, n int, v int", (1, 2, 2), (2, 3, None), (2, 5, 5), (2, 4, 0)
    )
    assert collect_sorted_tuples(
        insert_or_ignore(existing_df, batch_df, "k", ["v"], ["n"])
    ) == [(2, 4, 0)]
    assert insert_or_ignore(existing_df, batch_df, None, ["v"], ["n"]).count() == 3
