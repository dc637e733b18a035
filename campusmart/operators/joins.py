"""Many-to-one joins against tables in which each key is unique or nearly unique.

Nothing here forces a broadcast. Spark broadcasts a side when its size is below the session's threshold, and shuffles
otherwise; ``join_many_to_one`` ensures that a skewed key is then split across many tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from math import ceil, prod
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.functions.text import strip
from campusmart.operators.aggregates import last_per_key, union_all
from campusmart.operators.ordering import KeyRanges
from campusmart.operators.parcels import RowBatchCodec
from campusmart.operators.projections import fill_defaults
from campusmart.session import (
    fits_broadcast,
    get_shuffle_partitions,
    sorting_tasks_for,
    tasks_for,
)

# Target number of input rows per ``lookup_all`` task, and the maximum number of lookup rows it holds in memory.
LOOKUP_TASK_ROWS = 2_000_000

_ROWS_PER_SAMPLED_KEY = 1000


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    residual: Column | None = None,
) -> DataFrame:
    """Null-safe join on same-named keys that lets adaptive query execution (AQE) split skewed keys in ``left``.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no later step relies on
    the join's partitioning. A plain equi-join loses this optimization when an aggregate or window on the same key
    precedes or follows it. Null-safe keys are hashed differently from plain ones, so this join always gets its own
    shuffles. Two consecutive null-safe joins on one key would share a shuffle again: combine the small sides first.

    Skew is measured in compressed bytes, and identical rows compress to almost nothing. If ``left`` may consist
    mostly of duplicates, collapse them first or keep a unique ID among the columns used downstream.
    """
    aliases = {key: f"_one_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if residual is not None:
        conditions.append(residual)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left-join ``table``, which must be unique on the join key, preserving the row count.

    Null keys never match. Columns in ``defaults`` get their default when there is no match or the value is null.
    """
    joined = join_many_to_one(rows, table.filter(F.col(on).isNotNull()), on, "left")
    return fill_defaults(joined, defaults) if defaults else joined


def lookup_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], spread_by: str
) -> DataFrame:
    """Run ``lookup`` against several narrow tables, keyed by join column, shuffling ``rows`` only once.

    This is a hypercube join: tasks form a grid with one axis per table. Each row goes to the cell its keys hash to,
    and each table slice is replicated to every cell that may need it. Skewed cells are salted by the row ID column
    ``spread_by``. Extra shuffles are needed only when the table slices do not fit in one task together. All inputs
    are read several times, so materialize expensive ones first.
    """
    row_counts = {
        on: table.count() for on, table in tables.items() if not fits_broadcast(table)
    }
    min_cells = (
        ceil(max(rows.count(), *row_counts.values()) / LOOKUP_TASK_ROWS)
        if row_counts
        else 1
    )
    num_cells = max(min_cells, rows.sparkSession.sparkContext.defaultParallelism)
    joined = rows
    pending = sorted(row_counts, key=row_counts.get)
    while pending:
        grids = (
            _grid({on: row_counts[on] for on in pending[:n]}, num_cells)
            for n in range(len(pending), 0, -1)
        )
        slices = next(
            grid
            for grid in grids
            if sum(row_counts[on] / grid[on] for on in grid) <= LOOKUP_TASK_ROWS
        )
        joined, pending = (
            _lookup_in_grid(joined, rows, tables, slices, spread_by),
            pending[len(slices) :],
        )
    return lookup_chain(
        joined, [(table, on) for on, table in tables.items() if on not in row_counts]
    )


def _grid(row_counts: Mapping[str, int], cells: int) -> dict[str, int]:
    """Return the number of slices per table that gives similar slice sizes and at least ``cells`` grid cells."""
    slices = dict.fromkeys(row_counts, 1)
    while prod(slices.values()) < cells:
        slices[max(slices, key=lambda on: row_counts[on] / slices[on])] += 1
    return slices


def _lookup_in_grid(
    rows: DataFrame,
    keys_df: DataFrame,
    tables: Mapping[str, DataFrame],
    slices: Mapping[str, int],
    spread_by: str,
) -> DataFrame:
    """Run one hypercube join, allocating tasks to each cell in proportion to its row count.

    ``keys_df`` has the same join keys as ``rows`` and is cheaper to read.
    """
    strides = {on: prod(list(slices.values())[:axis]) for axis, on in enumerate(slices)}
    slice_ids = {
        on: F.pmod(F.xxhash64(on, F.lit(on)), F.lit(count)).cast("int")
        for on, count in slices.items()
    }
    cell_id = sum(slice_ids[on] * strides[on] for on in slices)
    num_cells = prod(slices.values())
    cell_counts = dict(keys_df.groupBy(cell_id).count().collect())
    avg_cell_rows = max(1, sum(cell_counts.values()) / num_cells)
    tasks_per_cell = [
        max(1, round(cell_counts.get(i, 0) / avg_cell_rows)) for i in range(num_cells)
    ]
    offsets = F.lit(list(accumulate(tasks_per_cell, initial=0)))

    def replicate_table(on: str) -> RowBatchCodec:
        table = (
            tables[on]
            .withColumn(on, F.col(on).try_cast(rows.schema[on].dataType))
            .dropna(subset=on)
        )
        all_cells = F.sequence(F.lit(0), F.lit(num_cells - 1))
        target_cells = F.filter(
            all_cells,
            lambda cell: F.floor(cell / strides[on]) % slices[on] == F.col("task"),
        )
        task_ids = F.flatten(
            F.transform(
                target_cells,
                lambda cell: F.sequence(offsets[cell], offsets[cell + 1] - 1),
            )
        )
        return RowBatchCodec.of(
            table.withColumn("_task", slice_ids[on]), "_task"
        ).copied_to(task_ids)

    task_id = offsets[cell_id] + F.pmod(
        F.hash(spread_by), offsets[cell_id + 1] - offsets[cell_id]
    )
    row_batches = RowBatchCodec.of(rows.withColumn("_task", task_id), "_task")
    return row_batches.join(
        [(replicate_table(on), [on]) for on in slices], sum(tasks_per_cell), "left"
    )


def lookup_in_history(
    batch: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a batch to a much larger table with unique keys, using null-safe equality.

    A left join cannot broadcast its left side, so for a small batch the history is first semi-joined to the batch's
    keys, which needs a scan but no shuffle. The rebalance hint stops the two joins from sharing their shuffles. For a
    large batch the semi join would itself shuffle both sides, so it is skipped.
    """
    if not fits_broadcast(batch):
        return join_many_to_one(batch, history.hint("merge"), on, "left")
    matched_history = join_many_to_one(
        history, batch.select(*on).distinct(), on, "left_semi"
    )
    return join_many_to_one(batch, matched_history.hint("rebalance"), on, "left")


def lookup_chain(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, str]],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Apply (table, key) lookups in order, each on the previous result. A miss at any step yields the defaults."""
    for table, on in lookups:
        rows = lookup(rows, table, on)
    return fill_defaults(rows, defaults) if defaults else rows


def lookup_by_name(
    rows: DataFrame, table: DataFrame, on: str, value: str, default: Any, order_by: str
) -> DataFrame:
    """Strip the name column ``on`` and look up ``value`` by a case-sensitive match on the stripped name.

    ``table`` is deduplicated by keeping the row with the greatest ``order_by``, even if its value is null. Only
    unmatched names get the default.
    """
    latest = last_per_key(
        table.select(strip(on).alias(on), order_by, value), [on], [order_by]
    )
    joined = lookup(
        rows.withColumn(on, strip(on)),
        latest.select(on, value, F.lit(True).alias("_listed")),
        on,
    )
    return joined.withColumn(
        value, F.when(F.col("_listed"), F.col(value)).otherwise(default)
    ).drop("_listed")


def flag_members(
    rows: DataFrame, members: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in ``members``, which must have unique keys."""
    return lookup(
        rows, members.select(on, F.lit(True).alias(flag_col)), on, {flag_col: False}
    )


def denormalize(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Add the parent's columns to its child rows. On a column name conflict, keep the child's column."""
    return lookup(
        child, parent.drop(*(name for name in child.columns if name != on)), on
    )


def enrich_external(master: DataFrame, external: DataFrame, on: str) -> DataFrame:
    """Add the columns of an external file whose join key may have a different type. Keys are cast to strings."""
    string_key = F.col(on).cast("string")
    return denormalize(
        master.withColumn(on, string_key), external.withColumn(on, string_key), on
    )


def compute_join_ranges(on: str, *tables: DataFrame) -> KeyRanges:
    """Split the join key into ranges whose combined rows one task can sort. The keys are read twice."""
    return KeyRanges.balanced(
        union_all(df.select(on) for df in tables), [on], how_many=sorting_tasks_for
    )


def join_transactions(
    detail: DataFrame,
    header: DataFrame,
    on: str,
    spread_by: str | None = None,
    ranges: KeyRanges | None = None,
    how: str = "inner",
    in_parcels: bool = False,
) -> DataFrame:
    """Join each detail row to its header. By default, details without a header are dropped.

    If one header may have very many details, pass the detail ID column as ``spread_by``. Hot keys are then salted
    by that column and their header is replicated for each salt, regardless of the session's AQE settings. A ``right``
    join also keeps unmatched headers, including unmatched replicas.

    With ``ranges``, each task joins one key range. This bounds its memory and co-locates rows with nearby keys,
    which improves compression in the shuffle and in the output files. For an inner join whose columns are all used,
    ``in_parcels`` greatly reduces the shuffle size further by sending rows as Parquet-encoded batches.
    """
    join_keys, salt = [on], F.lit(0)
    if hot_keys := _tasks_of_hot_keys(detail.select(on)) if spread_by else {}:
        tasks_by_key = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        num_salts = F.when(
            F.col(on).isin(*hot_keys), F.element_at(tasks_by_key, F.col(on))
        ).otherwise(1)
        detail = detail.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        header = header.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys, salt = [on, "_salt"], F.col("_salt")
    if ranges and ranges.starts:
        detail, header = (
            _with_task_id(df, on, ranges, salt) for df in (detail, header)
        )
        if in_parcels:
            headers = RowBatchCodec.of(header.dropna(subset=on), "_task")
            return (
                RowBatchCodec.of(detail, "_task")
                .join([(headers, join_keys)], len(ranges), how)
                .drop(*join_keys[1:])
            )
        detail, header = (
            df.repartitionById(len(ranges), "_task").hint("merge")
            for df in (detail, header)
        )
        join_keys = [*join_keys, "_task"]
    return detail.join(header, join_keys, how).drop(*join_keys[1:])


def _with_task_id(
    rows: DataFrame, on: str, ranges: KeyRanges, salt: Column
) -> DataFrame:
    """Add ``_task``, the key's range ID offset by the salt. The binary search is unrolled to allow codegen."""
    starts = F.lit([start for (start,) in ranges.starts])
    range_id = F.col("_task")
    rows = rows.withColumn("_task", F.lit(0))
    for power in reversed(range(len(ranges.starts).bit_length())):
        in_upper_half = F.col(on) >= F.get(starts, range_id + (2**power - 1))
        rows = rows.withColumn(
            "_task", F.when(in_upper_half, range_id + 2**power).otherwise(range_id)
        )
    # Make the task ID non-nullable, or Spark would repeat the range search to filter out nulls.
    return rows.withColumn(
        "_task", F.coalesce((range_id + salt) % len(ranges), F.lit(0))
    )


def _tasks_of_hot_keys(keys_df: DataFrame) -> dict[Any, int]:
    """Return the task count for each key that needs more than one, estimated from a sample that only affects the plan.

    At most one key per shuffle partition is collected, since any rarer key has fewer rows than an average task.
    """
    spark = keys_df.sparkSession
    if fits_broadcast(keys_df):
        return {}
    sampled = keys_df.dropna().sample(1 / _ROWS_PER_SAMPLED_KEY, seed=0).toDF("key")
    top_keys = (
        sampled.groupBy("key")
        .count()
        .orderBy(F.desc("count"))
        .take(get_shuffle_partitions(spark))
    )
    return {
        key: tasks
        for key, count in top_keys
        if (tasks := tasks_for(spark, count * _ROWS_PER_SAMPLED_KEY)) > 1
    }


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join a fact table to ``dimensions``, a mapping from surrogate key column to dimension table."""
    for key, dimension in dimensions.items():
        fact = join_many_to_one(fact, dimension, key)
    return fact


def find_new_members(
    source: DataFrame, existing: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``existing``."""
    return join_many_to_one(
        source,
        existing.select(key if isinstance(key, str) else list(key)),
        key,
        "left_anti",
    )


def changed_members(
    source: DataFrame, existing: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is in ``existing`` with different ``tracked`` values, compared null-safely."""
    previous = existing.select(key, F.struct(*tracked).alias("_before"))
    return join_many_to_one(
        source, previous, key, "left_semi", F.struct(*tracked) != F.col("_before")
    )


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    as_of: str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Left-join the version whose half-open validity period contains the ``as_of`` date. Null means unbounded."""
    has_started = F.col(valid_from).isNull() | (F.col(valid_from) <= F.col(as_of))
    not_expired = F.col(valid_to).isNull() | (F.col(as_of) < F.col(valid_to))
    return join_many_to_one(rows, versions, on, "left", has_started & not_expired)


def reindex(rows: DataFrame, key: str, categories: Sequence[str]) -> DataFrame:
    """Return one row per category with a 1-based ``position``. Missing ones get nulls; unlisted keys are dropped."""
    index_entries = (
        F.struct(F.lit(position).alias("position"), F.lit(category).alias(key))
        for position, category in enumerate(categories, start=1)
    )
    index_df = rows.sparkSession.tvf.inline(F.array(*index_entries))
    return index_df.join(rows.filter(F.col(key).isin(*categories)), key, "left").select(
        "position", *rows.columns
    )
