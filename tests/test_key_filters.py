"""Tests that key filters produce no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from campusmart.operators import key_filters
from campusmart.operators.key_filters import KeyFilter, prefilter_by_keys
from campusmart.operators.merges import insert_or_ignore
from campusmart.sources.scratch import save
from campusmart.sources.stored import SORTED_PAGE_ROWS, StoredTable
from tests.support import measured_work, collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a sorted table of the even numbers below two million, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    numbers_df = session.range(0, 2_000_000, 2)
    table = StoredTable(
        session,
        str(tmp_path_factory.mktemp("numbers")),
        numbers_df.schema,
        sort_by=["id"],
    )
    table.full_refresh(numbers_df)
    return table.read()


def test_small_key_set_reads_only_matching_pages(spark, frame, stored):
    filtered_df = prefilter_by_keys(
        stored, frame("id long", (4,), (8,), (None,), (1_000_001,), (1_999_000,)), "id"
    )
    with measured_work(spark) as metrics:
        assert collect_sorted_tuples(filtered_df) == [(4,), (8,), (1_999_000,)]
    assert metrics["read"] <= 4 * SORTED_PAGE_ROWS


def test_sparse_batch_shuffle_scales_with_batch_size_and_drops_no_rows(spark, stored):
    batch_df = stored.sparkSession.range(0, 2_000_000, 199).withColumn("n", F.lit(1))
    with measured_work(spark) as metrics:
        inserted = collect_sorted_tuples(
            insert_or_ignore(stored, batch_df, "id", [], ["n"]), "id"
        )
    assert inserted == list(zip(range(199, 2_000_000, 398)))
    # The shuffle covers the batch, the stored rows that match half of its keys, and the partial filters.
    assert metrics["shuffled"] < 2.5 * batch_df.count()


@pytest.mark.parametrize(
    "max_blocks", [1, 30], ids=["no Bloom filter", "an overfull one"]
)
def test_batch_exceeding_filter_capacity_has_no_false_negatives(
    stored, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", max_blocks)
    batch_df = stored.filter("id % 700 = 0")
    assert (
        prefilter_by_keys(stored, batch_df, "id").filter("id % 700 = 0").count()
        == batch_df.count()
    )


@pytest.mark.parametrize(
    ("stored_type", "batch_type", "keys"),
    [
        ("long", "long", [None, -(2**63), -1, 2**63 - 1]),
        ("long", "int", [-5, 7]),
        ("string", "string", [None, ""]),
    ],
)
@pytest.mark.parametrize("is_small", [True, False], ids=["listed keys", "Bloom filter"])
def test_prefilter_handles_boundary_null_and_string_keys(
    frame, monkeypatch, is_small, stored_type, batch_type, keys
):
    monkeypatch.setattr(key_filters, "fits_broadcast", lambda _: is_small)
    df = frame(f"k {stored_type}", *zip(keys)).union(
        frame("k int", (99,)).select(F.col("k").cast(stored_type))
    )
    assert collect_sorted_tuples(
        prefilter_by_keys(df, frame(f"k {batch_type}", *zip(keys)), "k")
    ) == list(zip(keys))
    assert prefilter_by_keys(df, frame(f"k {batch_type}"), "k").isEmpty()


def test_range_filter_matches_all_keys_in_each_range(spark, frame):
    filtered_df = KeyFilter(frame("id long", (-1,), (5,)), "id", range_bits=2).narrow(
        spark.range(-50, 50)
    )
    assert collect_sorted_tuples(filtered_df) == list(
        zip([*range(-4, 0), *range(20, 24)])
    )


def test_insert_or_ignore_does_not_collect_keys_to_driver(spark):
    batch_df = save(spark.range(1_000_000).withColumn("n", F.lit(1)), "offered").rows
    with measured_work(spark) as metrics:
        assert collect_sorted_tuples(
            insert_or_ignore(batch_df.filter("id <> 7"), batch_df, "id", [], ["n"]),
            "id",
        ) == [(7,)]
    assert metrics["returned"] < 4_000_000
