"""Tests that updates to a bucketed table read and rewrite only the affected buckets."""

from dataclasses import replace
from posixpath import dirname

import pytest
from pyspark.sql import functions as F

from campusmart.plans.changes import MASTER_SNAPSHOT_DATE
from campusmart.plans.warehouse.extracts import ChangeExtracts, FullExtract
from campusmart.plans.warehouse.load import build_warehouse
from campusmart.plans.warehouse.model import DIMENSIONS, MASTER_TABLES, Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.schemas import LONG, MASTER_KEYS, schema
from campusmart.sources import bucketed
from campusmart.sources.bucketed import BucketedTable
from campusmart.sources.catalog import Sources
from tests.support import measured_work, collect_sorted_tuples, write_sources

MEMBERS, BUCKET_ROWS = 40_000, 2000


@pytest.mark.parametrize(
    ("name", "column", "keys"),
    [
        ("dim_mahasiswa", "status_mhs", 2),
        ("dim_dosen", "nama_dosen", 1),
        ("dim_mata_kuliah", "nama_mk", 1),
    ],
)
def test_single_member_update_rewrites_one_bucket_without_shuffle(
    spark, tmp_path, monkeypatch, name, column, keys
):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", BUCKET_ROWS)
    source_table = MASTER_TABLES[name]
    members = [
        {MASTER_KEYS[source_table]: member_id, column: "old"}
        for member_id in range(MEMBERS)
    ]
    change_metadata = {
        "id_perubahan": 1,
        "tgl_ekstrak": MASTER_SNAPSHOT_DATE,
        "nama_tabel": source_table,
    }
    change_log = [
        change_metadata | members[7] | {column: "new"},
        change_metadata | members[8],
    ]
    sources = Sources(
        spark,
        write_sources(
            tmp_path / "source", perubahan_master=change_log, **{source_table: members}
        ),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    build_warehouse(FullExtract(sources), warehouse, RUN_TIME, [name])

    with measured_work(spark) as metrics:
        build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME, [name])
    dim_table = warehouse.snapshot().table(name)
    assert (
        dim_table.buckets == MEMBERS // BUCKET_ROWS
        and len(dim_table.superseded_folders()) == 1
    )
    assert metrics["read"] < 3.5 * BUCKET_ROWS and metrics["shuffled"] < 50
    assert dim_table.read().filter(F.col(DIMENSIONS[name].key) == 7).count() == keys
    assert collect_sorted_tuples(dim_table.read().groupBy(column).count()) == [
        ("new", 1),
        ("old", MEMBERS + keys - 2),
    ]
    assert dim_table.greatest == MEMBERS + keys - 1


def test_shuffles_only_matching_rows_when_keys_cannot_be_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = BucketedTable(
        session,
        str(tmp_path),
        schema(id=LONG, mark=LONG),
        key="id",
        serial="id",
        least_buckets=4,
    )
    table.full_refresh(session.range(200_000).selectExpr("id", "0 AS mark"))
    keys = session.range(0, 210_000, 100)

    with measured_work(session) as metrics:
        assert table.rows_of(keys).count() == 2000
        table.rewrite(
            keys,
            lambda existing_df: existing_df.join(keys, "id", "left_anti").union(
                keys.selectExpr("id", "1")
            ),
        )
    assert metrics["shuffled"] < 8 * 2100
    totals = (
        table.read()
        .groupBy("mark")
        .agg(F.count("*"), F.count_distinct("id"), F.count_if(F.expr("id % 100 = 0")))
    )
    assert collect_sorted_tuples(totals) == [
        (0, 198_000, 198_000, 0),
        (1, 2100, 2100, 2100),
    ]


def test_bucket_count_increases_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 10)
    table = BucketedTable(
        spark, str(tmp_path), schema(id=LONG), key="id", serial="id", least_buckets=2
    )
    bucket_counts = []
    for batch_df in (spark.range(10), spark.range(10, 120), spark.range(120, 125)):
        table.rewrite(batch_df, batch_df.union)
        bucket_counts.append(table.buckets)
    assert bucket_counts == [2, 2, 13] and table.greatest == 124
    assert collect_sorted_tuples(table.read()) == list(zip(range(125)))
    assert collect_sorted_tuples(
        table.rows_of(spark.range(5, 200, 58).selectExpr("int(id)"))
    ) == [(5,), (63,), (121,)]


def test_added_since_reads_only_rewritten_buckets(spark, tmp_path):
    table_schema = schema(member=LONG, number=LONG)
    table = BucketedTable(
        spark,
        f"{tmp_path}/table",
        table_schema,
        key="member",
        serial="number",
        least_buckets=8,
    )
    table.full_refresh(spark.range(1, 101).selectExpr("id AS member", "id AS number"))
    snapshot = replace(table, as_of=table.versions())
    assert table.added_since(snapshot).isEmpty()

    new_member_df = spark.sql("SELECT 500L AS member, 101L AS number")
    table.rewrite(
        new_member_df.select("member"),
        lambda existing_df: existing_df.union(new_member_df),
    )
    added_df = table.added_since(snapshot)
    assert (
        collect_sorted_tuples(added_df) == [(500, 101)]
        and len(set(map(dirname, added_df.inputFiles()))) == 1
    )


def test_rewrite_can_delete_all_rows_in_bucket(spark, tmp_path):
    table = BucketedTable(
        spark,
        f"{tmp_path}/table",
        schema(id=LONG),
        key="id",
        serial="id",
        least_buckets=8,
    )
    table.full_refresh(spark.range(40))
    table.rewrite(spark.range(40), lambda existing_df: existing_df.filter("id = 7"))
    assert collect_sorted_tuples(table.read()) == [(7,)]
