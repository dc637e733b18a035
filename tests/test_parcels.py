"""Test that batched (parcel) joins return the same rows as plain joins with fewer, smaller shuffles."""

import pytest

from campusmart import session
from campusmart.operators import joins, ordering, parcels
from campusmart.operators.joins import (
    compute_join_ranges,
    join_transactions,
    lookup_all,
    lookup_chain,
)
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.load import build_warehouse
from campusmart.plans.warehouse.model import FACTS, Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.sources.catalog import Sources
from tests.support import (
    measured_work,
    collect_sorted_tuples,
    session_without_broadcasts,
)


@pytest.fixture
def large(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_KEY_BYTES", 0)
    return session_without_broadcasts(spark)


def make_lookup_tables(spark, size: int) -> dict:
    return {
        key: spark.range(0, size, 1, 1).selectExpr(
            f"id AS {key}", f"id + 1 AS key_{key}"
        )
        for key in "abc"
    }


@pytest.mark.parametrize("task_rows", [100, 10**6], ids=["several grids", "one grid"])
def test_lookups_handle_null_unmatched_duplicate_and_skewed_keys(
    large, monkeypatch, task_rows
):
    monkeypatch.setattr(joins, "LOOKUP_TASK_ROWS", task_rows)
    monkeypatch.setattr(parcels, "CHUNK_ROWS", 50)
    key_exprs = (
        f"if(id % 2 = 0, 3, nullif(pmod(xxhash64(id, '{key}'), 420), 7)) AS {key}"
        for key in "abc"
    )
    df = large.range(0, 900, 1, 2).selectExpr(
        "id", *key_exprs, "if(id % 3 = 0, NULL, concat('é', id % 5)) AS note"
    )
    tables = make_lookup_tables(large, 400)
    tables["a"] = tables["a"].union(large.sql("VALUES (NULL, 1L), (3L, NULL)"))
    tables["c"] = tables["c"].filter("c < 2")
    expected = lookup_chain(df, [(table, key) for key, table in tables.items()])
    assert collect_sorted_tuples(
        lookup_all(df, tables, "id"), *expected.columns
    ) == collect_sorted_tuples(expected)


def test_lookup_all_shuffles_fewer_bytes_than_chained_joins(spark, large):
    df = large.range(0, 100_000, 1, 1).selectExpr(
        "id", *(f"pmod(xxhash64(id, '{key}'), 999) {key}" for key in "abc")
    )
    tables = make_lookup_tables(large, 999)
    checksum_expr = "bit_xor(xxhash64(id, key_a, key_b, key_c))"
    with measured_work(spark) as baseline_metrics:
        expected = (
            lookup_chain(df, [(table, key) for key, table in tables.items()])
            .selectExpr(checksum_expr)
            .first()
        )
    with measured_work(spark) as metrics:
        assert (
            lookup_all(df, tables, "id").selectExpr(checksum_expr).first() == expected
        )
    assert metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 4


def test_header_detail_join_handles_skewed_key(large, monkeypatch):
    monkeypatch.setattr(session, "SORTED_TASK_ROWS", 5000)
    monkeypatch.setattr(session, "MIN_TASK_ROWS", 1000)
    key_expr = "if(id % 2 = 0, 4, nullif(id % 700, 9)) AS key"
    mark_expr = "decimal(nullif(id % 5, 0)) AS mark"
    detail = large.range(0, 20_000, 1, 2).selectExpr("id", key_expr, mark_expr)
    header = large.range(0, 602, 1, 2).selectExpr(
        "nullif(id % 600, 11) AS key", "string(id) AS name"
    )
    joined = join_transactions(
        detail,
        header,
        "key",
        "id",
        compute_join_ranges("key", detail, header),
        in_parcels=True,
    )
    assert collect_sorted_tuples(
        joined, "key", "id", "mark", "name"
    ) == collect_sorted_tuples(detail.join(header, "key"))


def test_large_and_small_table_code_paths_build_identical_facts(
    large, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        session, "SORTED_TASK_ROWS", Sources(large, awkward_dir)["krs"].count() // 2
    )
    before = warehouse.snapshot()
    build_warehouse(
        FullExtract(Sources(large, awkward_dir)),
        Warehouse(large, warehouse.folder),
        RUN_TIME,
        FACTS,
    )
    for name in FACTS:
        assert warehouse.snapshot().folders(name) != before.folders(name)
        assert collect_sorted_tuples(warehouse[name]) == collect_sorted_tuples(
            before[name]
        )
