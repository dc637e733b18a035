"""Order-dependent operations: row numbering, running sums, top-N and sampling.

Spark processes each window partition in a single task. Row numbering and running sums therefore range-partition the
sort key into similarly sized ranges, compute within each range, and add an offset for the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from campusmart.functions.draws import random_uniform
from campusmart.session import estimate_size_bytes, tasks_for

SAMPLES_PER_RANGE = 60

# If the key columns are estimated to be smaller than this, skip the count and use a single range.
SMALL_KEY_BYTES = 64 * 1024


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning of a sort key. ``starts`` holds the ascending lower bounds of all ranges but the first.

    The bounds are literals, so range assignment is deterministic across task retries.
    """

    keys: Sequence[str]
    starts: Sequence[Row]

    @classmethod
    def balanced(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        how_many: Callable[[SparkSession, int], int] = tasks_for,
    ) -> Self:
        """Build similarly sized ranges for any key distribution by sampling a few keys per range."""
        if row_count is None:
            if estimate_size_bytes(rows.select(*keys)) < SMALL_KEY_BYTES:
                return cls(keys, [])
            row_count = rows.count()
        num_ranges = how_many(rows.sparkSession, row_count)
        if num_ranges == 1:
            return cls(keys, [])
        fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count)
        sample = sorted(rows.select(*keys).dropna().sample(fraction, seed=0).collect())
        return cls(
            keys,
            [
                sample[len(sample) * i // num_ranges]
                for i in range(1, num_ranges)
                if sample
            ],
        )

    def __len__(self) -> int:
        return len(self.starts) + 1

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's 0-based range ID, found by binary search. A null in the key raises an error."""
        null_error = F.when(
            reduce(or_, map(F.isnull, self.keys)),
            F.raise_error(f"Null in the key {self.keys}"),
        )
        search_exprs = (
            [self.search(rows.select(*self.keys).schema)] if self.starts else []
        )
        return rows.withColumn(name, F.coalesce(null_error, *search_exprs, F.lit(0)))

    def search(self, key_schema: StructType) -> Column:
        """Return a binary search expression for the range ID. Requires at least two ranges. Nulls sort first."""
        starts = F.array(*(F.struct(*map(F.lit, start)) for start in self.starts)).cast(
            ArrayType(key_schema)
        )
        strides = F.lit(
            [2**power for power in reversed(range(len(self.starts).bit_length()))]
        )

        def search_step(range_id: Column, stride: Column) -> Column:
            in_upper_half = F.struct(*self.keys) >= F.get(starts, range_id + stride - 1)
            return F.when(in_upper_half, range_id + stride).otherwise(range_id)

        return F.aggregate(strides, F.lit(0), search_step)


def assign_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    keys: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from 1 in ascending ``order_by`` order. A null or duplicate key raises an error.

    The keys are first counted, sampled and then counted per range. If the rows are expensive to compute, either
    materialize them first or pass a cheaper DataFrame with exactly the same keys as ``keys``.
    """
    keys = rows if keys is None else keys
    ranges = KeyRanges.balanced(keys, order_by, row_count)
    range_counts = (
        dict(ranges.assign(keys, "_range").groupBy("_range").count().collect())
        if ranges.starts
        else {}
    )
    offsets = list(
        accumulate(
            (range_counts.get(range_id, 0) for range_id in range(len(ranges) - 1)),
            initial=0,
        )
    )

    window = Window.partitionBy("_range").orderBy(*order_by)
    partitioned = ranges.assign(rows, "_range").repartitionById(len(ranges), "_range")
    ranked = partitioned.withColumns(
        {"_place": F.row_number().over(window), "_rank": F.rank().over(window)}
    )
    row_number = F.get(F.lit(offsets).cast("array<long>"), F.col("_range")) + F.col(
        "_place"
    )
    validated_number = F.when(F.col("_rank") == F.col("_place"), row_number).otherwise(
        duplicate_key_error(order_by)
    )
    return ranked.withColumn(name, validated_number).drop("_range", "_place", "_rank")


def duplicate_key_error(keys: Sequence[str]) -> Column:
    """Return an expression that fails the job with a duplicate key error showing the current row's key."""
    return F.raise_error(
        F.concat(F.lit("Duplicate key "), F.struct(*keys).cast("string"))
    )


def add_running_sums(
    rows: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    scopes: Mapping[str, Sequence[str]],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``<scope>_<value>``, the inclusive running sum of each non-null value column within each scope.

    ``order_by`` must be non-null and unique, and each scope's keys must be a prefix of it. The rows are shuffled
    once into equally sized ranges, so a large group is summed across several tasks. The input is read three times,
    so materialize it first.
    """
    ranges = KeyRanges.balanced(rows, order_by, row_count)
    with_range_id = ranges.assign(rows, "_range")
    boundary_rows = with_range_id.filter(
        F.col(order_by[0]).isin([start[0] for start in ranges.starts])
    )
    result = with_range_id.repartitionById(len(ranges), "_range")
    for scope, keys in scopes.items():
        partition_cols = ["_range", *keys]
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by[len(keys) :])
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_ranges = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_sums = F.struct(
            *(F.sum(F.sum(c)).over(preceding_ranges).alias(c) for c in value_cols)
        )
        offsets = boundary_rows.groupBy(*partition_cols).agg(
            preceding_sums.alias("_carried")
        )

        # Only a range's first group can start in an earlier range, so at most one row per range is broadcast.
        carryover = F.broadcast(
            offsets.filter(F.col("_carried")[value_cols[0]].isNotNull())
        )
        sums = {
            f"{scope}_{c}": F.sum(c).over(window)
            + F.coalesce(F.col("_carried")[c], F.lit(0))
            for c in value_cols
        }
        result = (
            result.join(carryover, partition_cols, "left")
            .withColumns(sums)
            .drop("_carried")
        )
    return result.drop("_range")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in column ``name``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its top ``n`` per group.
    """
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= n)


def sample_per_group(
    rows: DataFrame, keys: Sequence[str], row_id: str, n: int, seed: int
) -> DataFrame:
    """Return a deterministic sample, without replacement, of up to ``n`` rows from each group."""
    return top_n_per_group(
        rows, keys, [random_uniform(row_id, seed, "sample"), row_id], n, "_place"
    ).drop("_place")


def sort_report(
    rows: DataFrame, order_by: Sequence[Column | str], hidden: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows, then drop the ``hidden`` columns that are only needed for sorting."""
    return (rows.orderBy(*order_by) if order_by else rows).drop(*hidden)


def preview_top_n(
    rows: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows with their ``position`` and a ``remaining_rows`` count, avoiding a full sort."""
    remaining = rows.agg(F.greatest(F.count("*") - n, F.lit(0))).scalar()
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .select(position.alias("position"), "*", remaining.alias("remaining_rows"))
    )
