"""Deterministic random sampling.

Values are derived from a hash of the seed and the row ID, so they are stable across partitionings and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_uniform(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform random number in [0, 1). Different salts give independent values."""
    row_hash = F.xxhash64(F.lit(seed), F.lit(salt), row_id)
    return F.shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def random_int(
    row_id: Column | str, low: Column | int, high: Column | int, seed: int, salt: str
) -> Column:
    """Return a uniform random integer from ``low`` to ``high``, inclusive."""
    return low + F.floor(random_uniform(row_id, seed, salt) * (high - low + 1))


def sample_distinct_ints(
    row_id: Column | str, count: Column, size: Column, seed: int, salt: str
) -> Column:
    """Sample ``count`` distinct integers from [0, size) with Floyd's algorithm, as a sorted array.

    ``size`` must be positive. If ``count`` exceeds it, the whole range is returned.
    """

    def add_sample(acc: Column, high: Column) -> Column:
        candidate = random_int(F.struct(row_id, high.alias("top")), 0, high, seed, salt)
        return F.array_append(
            acc, F.when(F.array_contains(acc, candidate), high).otherwise(candidate)
        )

    upper_bounds = F.sequence(F.greatest(size - count, F.lit(0)), size - 1).cast(
        "array<long>"
    )
    return F.sort_array(
        F.aggregate(upper_bounds, F.array().cast("array<long>"), add_sample)
    )


def weighted_choice(
    row_id: Column | str, weights: Mapping[str, float | Column], seed: int, salt: str
) -> Column:
    """Pick a label with probability proportional to its weight. Weights may be columns and need not sum to 1."""
    cum_weights = list(accumulate(F.lit(weight) for weight in weights.values()))
    draw = random_uniform(row_id, seed, salt) * cum_weights[-1]
    return F.coalesce(
        *(
            F.when(draw < bound, label)
            for label, bound in zip(weights, cum_weights, strict=True)
        )
    )
