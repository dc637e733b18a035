"""The Feistel shuffle is an invertible permutation that distributes rows evenly across shards."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from campusmart.llm import sharding
from campusmart.llm.sharding import (
    FeistelPermutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    get_final_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    indices, positions, restored = zip(
        *collect_sorted_tuples(
            permuted_df.withColumn("undone", permutation.backward(F.col("place")))
        )
    )
    assert sorted(positions) == list(range(size)) and restored == indices


def reference_feistel_walk(index: int, size: int, seed: int) -> int:
    height = math.ceil(math.sqrt(size))
    moduli = height, math.ceil(size / height)
    while True:
        halves = list(divmod(index, moduli[1]))
        for round_index in range(6):
            # Spark hashes values sequentially, using each hash as the seed for the next.
            digest, side = 42, round_index % 2
            for value, num_bytes in (
                (seed, 4),
                (round_index, 4),
                (halves[1 - side], 8),
            ):
                digest = xxhash.xxh64_intdigest(
                    value.to_bytes(num_bytes, "little"), digest
                )
            halves[side] = (halves[side] + digest - (digest >> 63 << 64)) % moduli[side]
        if (index := halves[0] * moduli[1] + halves[1]) < size:
            return index


@pytest.mark.parametrize("size", [3, 17, 1001])
def test_shards_and_slots_match_reference_feistel_walk(spark, size):
    sharded_df = shuffle_into_shards(
        spark.range(size).select((F.col("id") * 7).alias("doc_id")), 4, seed=5
    )
    expected = [
        (index * 7, *divmod(reference_feistel_walk(index, size, 5), 4))
        for index in range(size)
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "slot", "shard") == expected


def test_long_cycle_walk_fallback_matches_fast_path(spark, monkeypatch):
    permutation = FeistelPermutation(10_001, seed=3)
    default_position = permutation.forward(F.col("id"))
    monkeypatch.setattr(sharding, "_SHORT_WALK", 0)
    assert (
        spark.range(10_001)
        .where(default_position != permutation.forward(F.col("id")))
        .isEmpty()
    )


def test_permutation_scales_to_trillion_rows_without_lookup_table(spark):
    permutation = FeistelPermutation(10**12 + 1, seed=3)
    permuted_df = spark.range(0, 10**12, 10**9).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    assert permuted_df.where(
        (permutation.backward(F.col("place")) != F.col("id"))
        | (F.col("place") > 10**12)
    ).isEmpty()


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    docs_df = spark.range(60_003).select(
        (F.col("id") * F.col("id") - 50).alias("doc_id")
    )
    sharded_df = shuffle_into_shards(docs_df, 16, seed=1)
    rows = collect_sorted_tuples(sharded_df)
    _, row_numbers, shards, slots = np.array(rows).T
    assert row_numbers.tolist() == sorted(slots * 16 + shards) == list(range(60_003))
    assert (
        abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.02
        and abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.02
    )
    assert rows == collect_sorted_tuples(
        shuffle_into_shards(docs_df.repartition(5), 16, seed=1)
    )
    assert rows != collect_sorted_tuples(shuffle_into_shards(docs_df, 16, seed=2))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_final_plan(sharded_df)
    )


@pytest.mark.parametrize(
    ("hot_id", "hot_text"), [("NULL", "string(id)"), ("7", "'copy'")]
)
def test_row_numbering_spreads_skewed_id_across_partitions(spark, hot_id, hot_text):
    columns = (
        f"if(id % 2 = 0, {hot_id}, id) AS doc_id",
        f"if(id % 2 = 0, {hot_text}, 'other') AS text",
    )
    docs_df = spark.range(200_000).selectExpr(*columns)
    sharded_df = shuffle_into_shards(docs_df, 16)
    sharded_table = (
        sharded_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .sort_by("row_number")
    )
    assert sharded_table["row_number"].to_pylist() == list(range(200_000))
    assert (np.diff(sharded_table["doc_id"].fill_null(200_000)) >= 0).all()
    assert np.bincount(sharded_table["task"]).max() < 50_000
    assert sharded_df.exceptAll(
        shuffle_into_shards(docs_df.repartition(5), 16)
    ).isEmpty()


def test_edge_case_and_duplicate_rows_get_unique_slots(frame):
    docs_df = frame(
        TEXT_SCHEMA,
        *enumerate(EDGE_CASE_TEXTS),
        (1, "x" * 10**6),
        (7, "twin"),
        (7, "twin"),
        (None, "last"),
    )
    sharded_df = shuffle_into_shards(with_conflicting_columns(docs_df), 4)
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == sorted(
        (position % 4, position // 4) for position in range(10)
    )
    assert collect_sorted_tuples(
        sharded_df.where("row_number = 9"), "text", "_range"
    ) == [("last", "extra")]
    assert shuffle_into_shards(frame(TEXT_SCHEMA), 4).collect() == []


def test_shard_files_contain_sorted_contiguous_slots(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100).toDF("doc_id"), 2),
        f"{tmp_path}/shards",
        rows_per_file=30,
    )
    (file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(30, 50))
