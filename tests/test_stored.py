"""Test stored tables, scratch storage and retries."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campusmart.schemas import LONG, schema
from campusmart.sources import files, stored
from campusmart.sources.retry import with_retries
from campusmart.sources.scratch import save, saved_passes, get_shared_folder
from campusmart.sources.stored import StoredTable
from tests.support import collect_sorted_tuples

TABLE_SCHEMA = schema(id=LONG, part=LONG)


@pytest.fixture
def rows(frame):
    return lambda *values: frame(TABLE_SCHEMA, *values)


def test_full_refresh_overwrites_unless_input_is_empty_or_write_fails(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    assert table.full_refresh(rows((1, 1))) == 1
    previous_df = table.read()

    assert table.full_refresh(rows()) == 0
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.full_refresh(rows((2, 1), (3, 0)).withColumn("id", F.expr("id div part")))
    assert collect_sorted_tuples(table.read()) == [(1, 1)]

    table.full_refresh(table.read().withColumn("id", F.col("id") + 1))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(previous_df),
    ) == ([(2, 1)], [(1, 1)])
    table.full_refresh(rows(), allow_empty=True)
    assert collect_sorted_tuples(table.read()) == []


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA)
    labels = ["a.1", "a.1", "a.2", None, None]
    assert [
        table.append_rows(rows((row_id, 0)), label)
        for row_id, label in enumerate(labels)
    ] == [1, 0, 1, 1, 1]
    assert collect_sorted_tuples(table.read(), "id") == [(0,), (2,), (3,), (4,)]


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA, partition_by="part")
    table.full_refresh(rows((1, 2**40), (2, -1), (3, None)))
    original_files = set(table.read().inputFiles())
    table.replace_partitions(rows((4, -1), (5, 7)))
    table.append_rows(rows((6, 7)))
    assert collect_sorted_tuples(table.read()) == [
        (1, 2**40),
        (3, None),
        (4, -1),
        (5, 7),
        (6, 7),
    ]
    assert {file for file in original_files if "part=-1" not in file} <= set(
        table.read().inputFiles()
    )


def test_replace_partitions_clears_listed_partitions_without_new_rows(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA, partition_by="part")
    table.full_refresh(rows((1, 1), (2, 2), (3, None)))
    table.replace_partitions(rows((1, 5)), also=[1, None])
    assert collect_sorted_tuples(table.read()) == [(1, 5), (2, 2)]


def test_patch_overwrites_listed_partitions_and_appends_to_others(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA, partition_by="part")
    table.full_refresh(rows((1, 1), (2, 2), (3, None)))
    table.patch(rows((4, 1), (5, 2)), replaced=[1, None])
    assert collect_sorted_tuples(table.read()) == [(2, 2), (4, 1), (5, 2)]
    assert collect_sorted_tuples(table.read([2, 9])) == [(2, 2), (5, 2)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=__HIVE_DEFAULT_PARTITION__",
    ]


def test_sorted_table_is_compacted_after_max_appends(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA, sort_by=["id"])
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.append_rows(rows((batch_id, 0)), f"batch-{batch_id}")
    assert (
        collect_sorted_tuples(table.read(), "id") == list(zip(range(5)))
        and len(table.live_folders()) == 2
    )


def test_saved_passes_keeps_only_latest_checkpoint(spark):
    df = spark.range(3)
    with saved_passes("doubling") as checkpoint:
        for _ in range(3):
            df = checkpoint(df.withColumn("id", F.col("id") * 2)).rows
            assert len(files.glob(spark, f"{get_shared_folder(spark)}/doubling-*")) == 1
        assert collect_sorted_tuples(df) == [(0,), (8,), (16,)]
    assert not files.glob(spark, f"{get_shared_folder(spark)}/doubling-*")


def test_save_writes_to_shared_folder(spark):
    saved = save(spark.range(4), "numbers", top=F.max("id"))
    assert (saved.row_count, saved.totals, saved.rows.count()) == (4, {"top": 3}, 4)
    assert all(
        Path(get_shared_folder(spark)).name in file for file in saved.rows.inputFiles()
    )


@pytest.mark.parametrize("failures", [2, 3])
def test_failing_step_is_retried_at_most_twice(failures):
    outcomes = [OSError("unreachable")] * failures + ["done"]

    def flaky_step() -> str:
        if isinstance(outcome := outcomes.pop(0), OSError):
            raise outcome
        return outcome

    if failures == 2:
        assert with_retries(flaky_step, "step") == "done"
    else:
        with pytest.raises(OSError, match="unreachable"):
            with_retries(flaky_step, "step")
