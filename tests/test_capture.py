"""Tests that checksum tree diffs match a full comparison and shuffle only the rows in changed leaves."""

import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campusmart.operators import checksums
from campusmart.operators.checksums import LEAF_ROWS, ChecksumTree, diff_rows
from campusmart.sources.scratch import save
from tests.support import measured_work, collect_sorted_tuples

ROW_SCHEMA = "id long, a string, b string"


def diff_with_hash_tree(before, after):
    tree = ChecksumTree.fitted_to(before, "id")
    leaves = tree.differing_leaves(
        *(save(tree.nodes(df), "nodes").rows for df in (before, after))
    )
    return leaves and diff_rows(leaves.narrow(before), leaves.narrow(after), "id")


def test_tree_diff_matches_full_comparison(frame):
    rng = random.Random(0)
    old = {
        key: (rng.choice("xy"), None)
        for key in [-(2**63), *rng.sample(range(-9000, 9000), 3000), 2**63 - 1]
    }
    deleted_id, swapped_id, padded_id, emptied_id, *_ = old
    new = old | {
        swapped_id: old[swapped_id][::-1],
        padded_id: (f"{old[padded_id][0]} ", None),
        emptied_id: (old[emptied_id][0], ""),
    }
    new[2**40] = new.pop(deleted_id)
    before, after = (
        frame(ROW_SCHEMA, *((key, *values) for key, values in rows.items()))
        for rows in (old, new)
    )
    expected = [
        (deleted_id, *old[deleted_id], "deleted", []),
        (swapped_id, *new[swapped_id], "updated", ["a", "b"]),
        (padded_id, *new[padded_id], "updated", ["a"]),
        (emptied_id, *new[emptied_id], "updated", ["b"]),
        (2**40, *old[deleted_id], "inserted", []),
    ]
    assert (
        collect_sorted_tuples(diff_with_hash_tree(before, after))
        == collect_sorted_tuples(diff_rows(before, after, "id"))
        == sorted(expected)
    )
    assert diff_with_hash_tree(before, before.repartition(5)) is None


def test_shuffles_only_rows_in_changed_leaves(spark):
    before = spark.range(200_000).selectExpr(
        "id * 1009 + if(id % 2 = 0, 0, shiftleft(1L, 50)) AS id", "id AS a"
    )
    changes = diff_with_hash_tree(
        before, before.withColumn("a", F.expr("if(a % 20001 = 0, -1, a)"))
    )
    with measured_work(spark) as metrics:
        assert len(changes.collect()) == 10
    assert metrics["shuffled"] < 3 * 10 * LEAF_ROWS


@pytest.mark.parametrize(
    ("key", "message"), [(1, "Duplicate key"), (None, "Null in the key")]
)
def test_duplicate_or_null_key_raises(frame, key, message):
    before = frame(ROW_SCHEMA, (1, "a", "b"))
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        diff_with_hash_tree(
            before, before.union(frame(ROW_SCHEMA, *[(key, "a", "b")] * 2))
        ).collect()


def test_checksum_detects_single_byte_and_microsecond_differences(spark):
    text = "abcdefghijklmnopqrstuvwx"
    texts = [
        None,
        *(
            text[:size] + suffix
            for size in range(len(text))
            for suffix in ("", "\0", "é", f"-{text[size + 1 :]}")
        ),
    ]
    timestamps_df = spark.range(2).select(F.timestamp_micros("id").alias("at"))
    df = (
        spark.tvf.explode(F.lit(texts))
        .crossJoin(timestamps_df)
        .withColumn("id", F.lit(1))
    )
    tree = ChecksumTree("id", 0, "salt")
    hash_inputs = [
        column
        for field in df.schema
        for column in checksums._get_hash_inputs(field, tree.salt)
    ]
    assert df.select(F.xxhash64(*hash_inputs)).distinct().count() == 2 * len(texts)
    earlier, later = (
        df.filter(F.isnull("col") & (F.unix_micros("at") == micros))
        for micros in (0, 1)
    )
    assert collect_sorted_tuples(tree.nodes(earlier)) != collect_sorted_tuples(
        tree.nodes(later)
    )
