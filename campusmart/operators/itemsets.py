"""Exact frequent itemset mining with Apriori (Agrawal and Srikant, "Fast algorithms for mining association rules").

Candidates are generated only from frequent itemsets. For each item in a small basket, the greater items are shuffled to
that item's partition. All itemsets starting with the item are generated and counted there, so infrequent candidates are
never shuffled. Skewed items are salted across several partitions, and their partial counts are summed.

Two optimisations keep large baskets from causing a combinatorial explosion, and neither affects the counts:

* The largest baskets, fewer than the minimum support, are excluded from candidate generation, since they cannot make an
  itemset frequent on their own. A per-item bitmask records which of them contain the item and completes the counts.
* Every other large basket is split into tiles that are joined in separate tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.operators.aggregates import (
    collect_sorted_list,
    aggregate_columns,
    aggregate_by,
    union_all,
)
from campusmart.operators.joins import join_many_to_one
from campusmart.session import sorting_tasks_for, tasks_for
from campusmart.sources.scratch import MaterializedResult, save

_MASK_BITS = 63
_SLICES_PER_TASK = 4

# Columns that a candidate inherits from the frequent itemset it extends.
_INHERITED_COLUMNS = ("slices", "mask", "expected_share")


def frequent_itemsets(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    min_support: int,
    max_items: int,
    tile_size: int = 32,
) -> DataFrame:
    """Return every itemset of 2 to ``max_items`` sorted ``items`` in at least ``min_support`` ``baskets``, with its ``lift``.

    Lift is the itemset's relative support divided by the product of its individual items' relative supports.
    """
    basket_items, basket_item_count, _ = save(
        df.select(*basket_keys, F.col(item_column).alias("item")).distinct(),
        "basket-items",
    )
    sizes = save(
        aggregate_by(basket_items, basket_keys, size=F.count("*")), "basket-sizes"
    )
    basket_items = _with_tiles_and_bit(
        basket_items,
        sizes.rows,
        basket_keys,
        min(min_support - 1, _MASK_BITS),
        tile_size,
    )

    item_counts = aggregate_by(
        basket_items,
        ["item"],
        baskets=F.count("*"),
        mask=F.coalesce(F.bit_or("bit"), F.lit(0)),
    )
    frequent_items = item_counts.filter(F.col("baskets") >= min_support).withColumn(
        "share", F.col("baskets") / sizes.row_count
    )
    frequent_items = save(frequent_items, "frequent-items").rows

    item_lists = _collect_basket_items(
        basket_items.filter(F.col("tiles") == 1), basket_keys
    )
    num_tasks = max(
        estimate(df.sparkSession, int(item_lists.totals["pairs"] or 0))
        for estimate in (tasks_for, sorting_tasks_for)
    )
    num_slices = F.least(
        F.ceil(F.col("baskets") * num_tasks * _SLICES_PER_TASK / basket_item_count),
        F.lit(num_tasks),
    )
    frequent = frequent_items.select("item", num_slices, "mask", "share").toDF(
        "item_1", *_INHERITED_COLUMNS
    )
    small_basket_sets = _partition_by_first_item(item_lists.rows, frequent, num_tasks)
    levels = []
    large_basket_sets = basket_items.filter("tiles > 1 AND bit IS NULL").select(
        *basket_keys, "tiles", F.col("item").alias("item_1")
    )
    for k in range(2, max_items + 1):
        item_columns = [f"item_{position}" for position in range(1, k + 1)]
        replicated = _assign_to_tasks(
            frequent, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)), num_tasks
        )
        prefixes = replicated.select("task", *item_columns[:-1], *_INHERITED_COLUMNS)
        pruned = join_many_to_one(
            large_basket_sets,
            frequent.select(item_columns[:-1]),
            item_columns[:-1],
            "left_semi",
        )
        large_basket_sets = _extend_by_self_join(
            save(pruned, "occurrences"), basket_keys, item_columns
        )
        small_basket_sets = _extend_within_task(
            small_basket_sets, prefixes, item_columns
        )
        counts = _count_by_task(
            small_basket_sets, large_basket_sets, prefixes, item_columns, num_tasks
        )
        frequent = save(
            _filter_by_min_support(counts, frequent_items, item_columns, min_support),
            "frequent-sets",
        ).rows
        lift = F.col("baskets") / sizes.row_count / F.col("expected_share")
        levels.append(
            frequent.select(
                F.array(*item_columns).alias("items"), "baskets", lift.alias("lift")
            )
        )
    return union_all(levels)


def _with_tiles_and_bit(
    basket_items: DataFrame,
    sizes: DataFrame,
    basket_keys: Sequence[str],
    max_excluded: int,
    tile_size: int,
) -> DataFrame:
    """Add each basket's number of ``tiles``, and its mask ``bit`` if it is excluded from candidate generation."""
    large_baskets = sizes.filter(F.col("size") > tile_size)
    by_size = [F.desc("size"), *basket_keys]
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.row_number().over(Window.orderBy(*by_size)) - 1,
    )
    excluded = (
        large_baskets.orderBy(*by_size)
        .limit(max_excluded)
        .select(*basket_keys, bit.alias("bit"))
    )
    large_baskets = save(
        large_baskets.join(excluded, list(basket_keys), "left"), "large-baskets"
    ).rows
    joined = join_many_to_one(basket_items, large_baskets, basket_keys, "left")
    return joined.withColumn(
        "tiles", F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    ).drop("size")


def _extend_by_self_join(
    itemsets: MaterializedResult,
    basket_keys: Sequence[str],
    item_columns: Sequence[str],
) -> DataFrame:
    """Extend each itemset with the greater last item of every itemset that has the same basket and prefix.

    A candidate is kept only if all its other subsets are also among the basket's frequent itemsets. All of these joins
    run within the tile's partition, so pruned candidates are never shuffled.
    """
    *prefix, last_item, new_item = item_columns
    num_tasks = tasks_for(itemsets.rows.sparkSession, itemsets.row_count)
    tile_keys = ["task", *basket_keys, "tile"]

    def partition_by_tile(tile: Column) -> DataFrame:
        task = F.pmod(F.hash(*basket_keys, "tile"), F.lit(num_tasks))
        return (
            itemsets.rows.withColumn("tile", tile)
            .withColumn("task", task)
            .repartitionById(num_tasks, "task")
        )

    replicated = partition_by_tile(
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).select(*tile_keys, *prefix, last_item)

    def get_subsets(names: Sequence[str]) -> DataFrame:
        return replicated.toDF(*tile_keys, *names).hint("merge")

    candidates = partition_by_tile(F.pmod(F.xxhash64(last_item), F.col("tiles"))).join(
        get_subsets([*prefix, new_item]), [*tile_keys, *prefix]
    )
    candidates = candidates.filter(F.col(last_item) < F.col(new_item))
    for omitted in prefix:
        subset_columns = [column for column in item_columns if column != omitted]
        candidates = candidates.join(
            get_subsets(subset_columns), [*tile_keys, *subset_columns], "left_semi"
        )
    return candidates.drop("task", "tile")


def _collect_basket_items(
    basket_items: DataFrame, basket_keys: Sequence[str]
) -> MaterializedResult:
    """Collect each basket's sorted ``items``, with a ``salt`` hashed from the basket key."""
    non_null = basket_items.dropna(subset=list(basket_keys))
    item_lists = collect_sorted_list(non_null, basket_keys, "item", "items").select(
        "items", F.hash(*basket_keys).alias("salt")
    )
    return save(
        item_lists, "baskets", pairs=F.expr("sum(size(items) / 2 * (size(items) - 1))")
    )


def _partition_by_first_item(
    item_lists: DataFrame, frequent: DataFrame, num_tasks: int
) -> DataFrame:
    """Explode baskets and partition by salted ``item_1``. The greater items are those in ``rest`` after index ``place``."""
    first_items = item_lists.select(
        "*", F.posexplode("items").alias("at", "item_1")
    ).filter("at + 1 < size(items)")
    suffixes = first_items.selectExpr(
        "item_1", "salt", "slice(items, at + 2, size(items)) AS rest"
    )
    # Safe to broadcast: there are at most a few skewed items per task.
    skewed_items = F.broadcast(
        frequent.filter(F.col("slices") > 1).select("item_1", "slices")
    )
    partitioned = _assign_to_tasks(
        suffixes.join(skewed_items, "item_1", "left"),
        F.pmod("salt", F.coalesce("slices", F.lit(1))),
        num_tasks,
    )
    return partitioned.select("task", "item_1", "rest", F.lit(-1).alias("place"))


def _assign_to_tasks(
    itemsets: DataFrame, slice_index: Column, num_tasks: int
) -> DataFrame:
    """Repartition itemsets by a ``task`` ID derived from their first item and slice index."""
    task = F.pmod(
        F.hash("item_1").cast("long") + F.col("slice"), F.lit(num_tasks)
    ).cast("int")
    return (
        itemsets.withColumn("slice", slice_index)
        .withColumn("task", task)
        .repartitionById(num_tasks, "task")
    )


def _extend_within_task(
    itemsets: DataFrame, frequent: DataFrame, item_columns: Sequence[str]
) -> DataFrame:
    """Extend each frequent itemset with every greater item in its basket, without a shuffle."""
    join_keys = ["task", *item_columns[:-1]]
    pruned = itemsets.join(frequent.select(join_keys).hint("shuffle_hash"), join_keys)
    suffixes = pruned.withColumn(
        "rest", F.slice("rest", F.col("place") + 2, F.size("rest"))
    ).drop("place")
    return suffixes.select(
        "*", F.posexplode_outer("rest").alias("place", item_columns[-1])
    ).filter(F.isnotnull("place"))


def _count_by_task(
    small_basket_sets: DataFrame,
    large_basket_sets: DataFrame,
    prefixes: DataFrame,
    item_columns: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Count each itemset's ``baskets`` per task. Large baskets are counted in the task of its first slice."""
    small_counts = aggregate_by(
        small_basket_sets, ["task", *item_columns], small=F.count("*")
    )
    large_counts = _assign_to_tasks(
        aggregate_by(large_basket_sets, item_columns, large=F.count("*")),
        F.lit(0),
        num_tasks,
    )
    small_counts, large_counts = (
        df.join(prefixes.hint("shuffle_hash"), ["task", *item_columns[:-1]])
        for df in (small_counts, large_counts)
    )
    joined = small_counts.join(
        large_counts.hint("shuffle_hash"),
        ["task", *item_columns, *_INHERITED_COLUMNS],
        "full",
    )
    return joined.withColumn(
        "baskets", F.expr("coalesce(small, 0) + coalesce(large, 0)")
    )


def _filter_by_min_support(
    task_counts: DataFrame,
    frequent_items: DataFrame,
    item_columns: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Keep the itemsets that reach the minimum support after adding the excluded baskets from the bitmasks."""
    aggregations = {"baskets": F.sum, **dict.fromkeys(_INHERITED_COLUMNS, F.max)}
    support = F.col("baskets") + F.bit_count("mask")
    candidates = aggregate_columns(
        task_counts.filter((F.col("slices") > 1) | (support >= min_support)),
        item_columns,
        aggregations,
    )
    new_items = frequent_items.select("item", "share", "mask").toDF(
        item_columns[-1], "share", "added_mask"
    )
    itemsets = join_many_to_one(candidates, new_items, item_columns[-1]).withColumns(
        {
            "mask": F.expr("mask & added_mask"),
            "expected_share": F.expr("expected_share * share"),
        }
    )
    return itemsets.select(
        *item_columns, *_INHERITED_COLUMNS, support.alias("baskets")
    ).filter(F.col("baskets") >= min_support)
