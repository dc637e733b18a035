"""Prefilter a large stored table by the keys of a batch, before any shuffle.

Two filters are combined, and neither ever drops a row whose key is in the batch:

* A few key range predicates are pushed down to the Parquet scan. If the table is sorted by key, files and pages
  outside those ranges are skipped using their statistics and never decoded.
* A split-block Bloom filter drops nearly all remaining rows in the scan task, regardless of key distribution. It is an
  ordinary DataFrame of blocks, a few bytes per key, so it can be broadcast even when the keys themselves are far too
  large. Small key sets are broadcast directly instead.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from campusmart.operators.joins import join_many_to_one
from campusmart.session import fits_broadcast

MAX_RANGES = 64

# A file below the broadcast threshold can still hold millions of keys, so cap how many are collected to the driver.
MAX_LISTED_KEYS = 100_000

# A block is eight longs, and a key sets one bit in each. This many keys gives a false positive rate of 1 in 1,000.
KEYS_PER_BLOCK = 32

# Caps the broadcast size at about 100 MB.
MAX_BLOCKS = 1 << 20

_WORDS = range(8)
_SLICE_BITS = 12


def sort_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Partition and sort rows for writing so ``KeyFilter`` can skip data. Add a second key to spread a skewed one."""
    return (
        rows.repartition(1) if fits_broadcast(rows) else rows.repartitionByRange(*keys)
    ).sortWithinPartitions(*keys)


class KeyFilter:
    """A filter built from the keys in one column of a batch, including null.

    The batch is read up to four times, so materialize it first if it is expensive to compute.
    With ``range_bits``, a batch value n matches every key k with ``k >> range_bits == n``.
    """

    def __init__(self, batch: DataFrame, key: str, range_bits: int = 0) -> None:
        self._key = key
        self._range_bits = range_bits
        self._keys = batch.select(key).toDF("_key")
        self._type = self._keys.schema[0].dataType
        self._listed: DataFrame | None = None
        self._ranges: list[tuple[int, int]] | None = None
        if (
            fits_broadcast(self._keys)
            and self._keys.coalesce(1).count() <= MAX_LISTED_KEYS
        ):
            self._list_keys()
        else:
            self._survey_keys()

    def ranges(self, key: str) -> Column:
        """Return a predicate of at most ``MAX_RANGES`` ranges that covers every key in the batch."""
        if self._ranges is None:
            return F.lit(True)
        predicates = [
            f"`{key}` >= {lower}L AND `{key}` <= {upper}L"
            for lower, upper in self._ranges
        ]
        return F.expr(
            " OR ".join(
                [*predicates, f"`{key}` IS NULL" if self._has_null else "false"]
            )
        )

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose key may be in the batch, without a shuffle.

        The result can contain false positives, so an exact join must follow. If the batch would saturate even the
        largest Bloom filter, only the range predicates are applied.
        """
        return self._prober()(stored.filter(self.ranges(self._key)), "left_semi")

    def split(self, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the stored rows into possible matches and definite non-matches. Each is a scan without a shuffle."""
        probe = self._prober()
        return probe(stored, "left_semi"), probe(stored, "left_anti")

    def _prober(self) -> Callable[[DataFrame, str], DataFrame]:
        """Return a function that semi- or anti-joins a DataFrame with the broadcast filter."""
        key_sql = (
            f"shiftright(`{self._key}`, {self._range_bits})"
            if self._range_bits
            else f"`{self._key}`"
        )
        key_sql = f"try_cast({key_sql} AS {self._type.simpleString()})"
        if self._listed is not None:
            return lambda rows, how: rows.join(
                F.broadcast(self._listed), F.expr(f"{key_sql} <=> _key"), how
            )
        num_blocks = max(1, ceil(self._distinct / KEYS_PER_BLOCK))
        if num_blocks > 4 * MAX_BLOCKS:
            return lambda rows, how: rows.filter(F.lit(how == "left_semi"))
        num_blocks = min(num_blocks, MAX_BLOCKS)
        words = (
            F.expr(f"bit_or({_bit_mask_sql(word)})").alias(f"_word_{word}")
            for word in _WORDS
        )
        bloom = (
            _with_hash_and_block(self._keys, "_key", num_blocks)
            .groupBy(F.col("_block").alias("_of"))
            .agg(*words)
        )
        all_bits_set = F.expr(
            " AND ".join(
                [
                    "_block = _of",
                    *(f"_word_{word} & {_bit_mask_sql(word)} <> 0" for word in _WORDS),
                ]
            )
        )
        return (
            lambda rows, how: _with_hash_and_block(rows, key_sql, num_blocks)
            .join(F.broadcast(bloom), all_bits_set, how)
            .select(rows.columns)
        )

    def _list_keys(self) -> None:
        distinct_keys = self._keys.coalesce(1).distinct().toArrow()
        self._listed = self._keys.sparkSession.createDataFrame(
            distinct_keys, self._keys.schema
        )
        self._distinct, self._has_null = (
            len(distinct_keys),
            distinct_keys["_key"].null_count > 0,
        )
        if isinstance(self._type, IntegralType):
            sorted_keys = np.sort(distinct_keys["_key"].drop_null().to_numpy())
            self._cover(slices=sorted_keys, firsts=sorted_keys, lasts=sorted_keys)

    def _survey_keys(self) -> None:
        """Estimate the distinct key count and compute the min and max key in a few thousand equal-width buckets."""
        agg_exprs = (
            "approx_count_distinct(_key)",
            "min(_key)",
            "max(_key)",
            "count_if(_key IS NULL) > 0",
        )
        self._distinct, min_key, max_key, self._has_null = self._keys.selectExpr(
            *agg_exprs
        ).first()
        if isinstance(self._type, IntegralType):
            has_few_keys = self._distinct < 1 << _SLICE_BITS
            bucket_id = F.shiftright(
                "_key",
                (
                    0
                    if has_few_keys
                    else max(0, (max_key - min_key).bit_length() - _SLICE_BITS)
                ),
            )
            buckets = (
                self._keys.dropna()
                .groupBy(bucket_id.alias("slice"))
                .agg(F.min("_key"), F.max("_key"))
            )
            self._cover(
                *(
                    column.to_numpy()
                    for column in buckets.toArrow().sort_by("slice").columns
                )
            )

    def _cover(self, slices: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> None:
        """Merge the sorted, non-empty buckets in ``slices`` into key ranges, splitting at the widest gaps.

        Each range adds a comparison per row, so a gap is used only if it is large relative to the sum of narrower gaps.
        """
        gaps = np.diff(slices.astype(np.uint64))
        gap_order = np.argsort(gaps)
        is_large_gap = gaps[gap_order] > np.maximum(
            np.cumsum(gaps[gap_order]) // MAX_RANGES, 1
        )
        split_points = np.sort(gap_order[is_large_gap][1 - MAX_RANGES :]) + 1
        bits = self._range_bits
        bounds = (
            zip(
                np.split(firsts, split_points),
                np.split(lasts, split_points),
                strict=True,
            )
            if len(slices)
            else ()
        )
        self._ranges = [
            (int(mins[0]) << bits, ((int(maxes[-1]) + 1) << bits) - 1)
            for mins, maxes in bounds
        ]


def prefilter_by_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key may be in the batch, possibly including false positives."""
    return KeyFilter(batch, key).narrow(stored)


def semi_join_on_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return exactly the stored rows whose key is in the batch. Most other rows are filtered out before the join."""
    return join_many_to_one(
        prefilter_by_keys(stored, batch, key), batch.select(key), key, "left_semi"
    )


def anti_join_on_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key is null or not in the batch. Most skip the shuffle and keep their order."""
    batch_keys = batch.select(key)
    if fits_broadcast(batch_keys):
        return stored.join(batch_keys, key, "left_anti").select(stored.columns)
    candidates, unmatched = KeyFilter(batch_keys, key).split(stored)
    return unmatched.unionByName(candidates.join(batch_keys, key, "left_anti"))


def _with_hash_and_block(rows: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"xxhash64({key}) AS _hash",
        f"pmod(xxhash64({key}, 1), {num_blocks}) AS _block",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))"
