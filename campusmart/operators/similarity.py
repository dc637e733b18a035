"""An exact similarity join for strings within edit distance 2, using blocking to avoid a cross join.

Each reference string is split into six segments. Two edits affect at most two of them, so any match contains the other
four unchanged, at known offsets (the pigeonhole filter of Li et al., "Pass-Join", VLDB 2011). The blocking key is a
hash of these four segments, and only strings in the same block are compared. The cost per string is linear in its
length. Names that share a template cause skewed blocks; these are split recursively on the two excluded segments
until they are small enough.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by, union_all
from campusmart.operators.joins import join_many_to_one
from campusmart.sources.scratch import save

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 6


def find_fuzzy_matches(
    query_df: DataFrame, reference_df: DataFrame, max_pairs_per_text: int = 50
) -> DataFrame:
    """Return all query (``wanted``) and reference (``listed``) string pairs within two edits, with their ``distance``.

    Each input must have a single string column. A block is split further if it would produce more than
    ``max_pairs_per_text`` candidate pairs per string; this only affects performance, never the result.
    """
    query_df, reference_df = _with_hash_id(query_df, "wanted"), _with_hash_id(
        reference_df, "listed"
    )
    probe_df, index_df = (
        df.select(
            F.lit(0).alias("block"),
            f"{side}_id",
            F.col(side).alias("rest"),
            F.lit(None).alias("size"),
        )
        for side, df in (("wanted", query_df), ("listed", reference_df))
    )
    candidates = []
    while True:
        probe_df, index_df = _generate_blocking_keys(
            probe_df, _build_edit_patterns()
        ), _generate_blocking_keys(index_df, _build_unedited_patterns())
        oversized = save(
            _find_oversized_blocks(probe_df, index_df, max_pairs_per_text),
            "crowded-blocks",
        )
        small_block_probes = (
            probe_df.join(oversized.rows, "block", "left_anti")
            if oversized.row_count
            else probe_df
        )
        # Force a sort-merge join: Spark estimates one row per string after the explode and would broadcast them all.
        candidates.append(
            join_many_to_one(
                small_block_probes, index_df.hint("merge"), "block"
            ).select("wanted_id", "listed_id")
        )
        if not oversized.row_count:
            break
        probe_df, index_df = (
            save(
                join_many_to_one(df, oversized.rows, "block", "left_semi"),
                "crowded-texts",
            ).rows
            for df in (probe_df, index_df)
        )

    pairs = (
        union_all(candidates)
        .distinct()
        .join(query_df, "wanted_id")
        .join(reference_df, "listed_id")
    )
    distances = pairs.select(
        "wanted",
        "listed",
        F.levenshtein("wanted", "listed", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances.filter(F.col("distance") >= 0)


def _with_hash_id(df: DataFrame, side: str) -> DataFrame:
    """Deduplicate the non-null strings and add a hash id. A collision only adds a candidate, which is verified later."""
    return save(
        df.toDF(side).dropna().distinct().withColumn(f"{side}_id", F.xxhash64(side)),
        side,
    ).rows


def _build_unedited_patterns() -> list[tuple[int, int, int, int]]:
    """Return the patterns for unedited strings. A pattern holds two segments to exclude and each one's length delta."""
    return [
        (first, second, 0, 0) for first, second in combinations(range(_NUM_SEGMENTS), 2)
    ]


def _build_edit_patterns() -> list[tuple[int, int, int, int]]:
    one_edit_each = [
        (*segments, *deltas)
        for segments in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in product((-1, 0, 1), repeat=2)
    ]
    both_in_first = [
        (first, first + 1, delta, 0)
        for first in range(_NUM_SEGMENTS - 1)
        for delta in (-2, 2)
    ]
    both_in_last = [
        (_NUM_SEGMENTS - 2, _NUM_SEGMENTS - 1, 0, delta) for delta in (-2, 2)
    ]
    return one_edit_each + both_in_first + both_in_last


def _generate_blocking_keys(
    df: DataFrame, patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Return one row per string and pattern, with a refined blocking key in ``block``.

    ``rest`` holds the excluded segments, and ``size`` is their length in a matching reference string.
    """
    exploded = df.selectExpr(
        "*",
        f"inline(array{tuple(patterns)}) AS (first, second, first_growth, second_growth)",
    )
    first_delta = F.col("first_growth")
    total_delta = F.col("first_growth") + F.col("second_growth")
    with_length = exploded.withColumn("whole", F.length("rest") - total_delta)
    with_length = with_length.filter(
        (F.col("whole") >= 0) & (F.col("whole") == F.coalesce("size", "whole"))
    )

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment * F.col("whole").cast("long") / _NUM_SEGMENTS).cast(
            "int"
        )

    def substring(start: Column, end: Column) -> Column:
        return F.substr("rest", start + 1, end - start)

    spans = with_length.withColumns(
        {
            "start_1": segment_offset(F.col("first")),
            "end_1": segment_offset(F.col("first") + 1) + first_delta,
            "start_2": segment_offset(F.col("second")) + first_delta,
            "end_2": segment_offset(F.col("second") + 1) + total_delta,
        }
    )
    start_1, end_1, start_2, end_2 = map(
        F.col, ("start_1", "end_1", "start_2", "end_2")
    )
    key_parts = (
        substring(F.lit(0), start_1),
        substring(end_1, start_2),
        substring(end_2, F.length("rest")),
    )
    block_columns = {
        "block": F.xxhash64("block", "whole", "first", "second", *key_parts),
        "rest": F.concat(substring(start_1, end_1), substring(start_2, end_2)),
        "size": (end_1 - start_1) + (end_2 - start_2) - total_delta,
    }
    return (
        spans.filter((start_1 <= end_1) & (start_2 <= end_2))
        .withColumns(block_columns)
        .select(df.columns)
    )


def _find_oversized_blocks(
    probe_df: DataFrame, index_df: DataFrame, max_pairs_per_text: int
) -> DataFrame:
    """Return the blocks that would produce too many candidate pairs and can still be split.

    A ``rest`` of two characters or fewer cannot be split further, but the alphabet size then bounds the block size.
    """
    large_blocks = aggregate_by(
        index_df.filter(F.col("size") > MAX_EDIT_DISTANCE),
        ["block"],
        entries=F.count("*"),
    )
    large_blocks = save(
        large_blocks.filter(F.col("entries") > max_pairs_per_text), "full-blocks"
    ).rows
    matched_probes = join_many_to_one(probe_df, large_blocks, "block", "left_semi")
    block_sizes = aggregate_by(
        matched_probes, ["block"], probes=F.count("*").cast("double")
    ).join(large_blocks, "block")
    pair_count = F.col("probes") * F.col("entries")
    text_count = F.col("probes") + F.col("entries")
    return block_sizes.filter(pair_count > text_count * max_pairs_per_text).select(
        "block"
    )
