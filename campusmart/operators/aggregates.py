"""Grouped aggregations. Each uses map-side partial aggregation before the shuffle, so hot keys add no extra cost."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.functions.numbers import round_quotient

# Maps column names to aggregate functions, such as sum, that can be reapplied to their own partial results.
type Folds = Mapping[str, Callable[[str], Column]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Return one row per group with the named aggregates, or exactly one row if ``keys`` is empty."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_columns(
    rows: DataFrame, keys: Sequence[str], agg_funcs: Folds
) -> DataFrame:
    """Return one row per group, aggregating each column in ``agg_funcs`` with its function."""
    return aggregate_by(
        rows, keys, **{name: agg_func(name) for name, agg_func in agg_funcs.items()}
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key."""
    return _pick_one_per_key(rows, keys, order_by, F.max)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key."""
    return _pick_one_per_key(rows, keys, order_by, F.min)


def _pick_one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*rows.columns)


def count_distinct_per_group(
    rows: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the exact number of distinct non-null values in each group."""
    return rows.groupBy(*keys).agg(F.count_distinct(column).alias(output_col))


def count_set_bits(bitmap_col: str) -> Column:
    """Return an aggregate expression that counts the set bits in a column of longs."""
    return F.coalesce(F.sum(F.bit_count(bitmap_col)), F.lit(0))


def distinct_ratio(
    rows: DataFrame,
    keys: Sequence[str],
    entity_col: str,
    condition: Column,
    bitmap_col: str | None = None,
) -> DataFrame:
    """Count each group's distinct ``entities`` and those ``matching`` the condition on at least one row.

    Also returns the matching ``percentage``, rounded to 2 decimal places. Grouping by entity first avoids the row
    expansion caused by two distinct counts in one aggregation. If ``bitmap_col`` is given, ``entity_col`` identifies a
    bucket of 64 entities, and each row represents those whose bit is set in the bitmap.
    """
    bitmap = F.col(bitmap_col) if bitmap_col else F.lit(1).cast("long")
    per_entity_df = aggregate_by(
        rows,
        [*keys, entity_col],
        _seen=F.bit_or(bitmap),
        _matches=F.bit_or(F.when(condition, bitmap)),
    )
    counts_df = aggregate_by(
        per_entity_df,
        keys,
        entities=count_set_bits("_seen"),
        matching=count_set_bits("_matches"),
    )
    return counts_df.withColumn(
        "percentage", round_quotient(F.col("matching") * 10_000, F.col("entities"), 2)
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, ordered by ``table_name``."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_all(count_dfs).orderBy("table_name")


def collect_sorted_list(
    rows: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Collect each group's values into an ascending array, which must fit in a single row."""
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(output_col)
    )


def _is_non_constant(value: Column) -> Column:
    """Check that min < max, since rounding error can give a constant column a tiny nonzero variance."""
    return F.min(value) < F.max(value)


def _complete_pairs(x: str, y: str) -> tuple[Column, Column]:
    both_non_null = F.col(x).isNotNull() & F.col(y).isNotNull()
    return F.when(both_non_null, F.col(x).cast("double")), F.when(
        both_non_null, F.col(y).cast("double")
    )


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of non-null pairs. It is null if either column is constant."""
    xs, ys = _complete_pairs(x, y)
    return F.when(
        _is_non_constant(xs) & _is_non_constant(ys),
        F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)),
    )


def linear_fit(x: str, y: str) -> dict[str, Column]:
    """Return ``slope`` and ``intercept`` aggregates for the least-squares fit of y on x, null if x is constant."""
    xs, ys = _complete_pairs(x, y)
    return {
        "slope": F.when(_is_non_constant(xs), F.regr_slope(ys, xs)),
        "intercept": F.when(_is_non_constant(xs), F.regr_intercept(ys, xs)),
    }


def pivot_mean(
    rows: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot the mean of ``value_col`` into one column per non-null string in ``pivot_col``. Empty cells are null.

    Raises ``ValueError`` if there are more distinct values than ``spark.sql.pivotMaxValues``. Column names that differ
    only in case would collide in a stored table, so they get a numeric suffix.
    """
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = sorted(
        value
        for (value,) in rows.select(pivot_col).dropna().distinct().take(max_values + 1)
    )
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values, too many to make columns of"
        )

    pivot_df = rows.withColumn(
        pivot_col,
        F.array_position(F.lit(pivot_values).cast("array<string>"), F.col(pivot_col)),
    )
    pivot_df = (
        pivot_df.groupBy(*keys)
        .pivot(pivot_col, list(range(1, len(pivot_values) + 1)))
        .agg(F.avg(value_col))
    )
    column_names: dict[str, str] = {}
    for base_name in (*keys, *pivot_values):
        name, suffix = base_name, 1
        while name.lower() in column_names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        column_names[name.lower()] = name
    return pivot_df.toDF(*column_names.values())
