"""Deterministic shuffling and sharding using a keyed Feistel permutation of the global row numbers.

The permutation follows Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). Row numbers map to cells of
a nearly square grid, and each round shifts one coordinate by a hash of the other. The grid is slightly larger than the
row count, so out-of-range values are re-encrypted until they are back in range (cycle walking). No random sort is
needed, and the row number for any slot can be computed without reading the data. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.llm.columns import id_nulls_last, int_divide
from campusmart.llm.rows import AliasedColumns
from campusmart.operators.ordering import KeyRanges
from campusmart.sources.scratch import save

_ROUNDS = 6
_SHORT_WALK = 2


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers in ``[0, size)``, keyed by ``seed``."""

    size: int
    seed: int

    def forward(self, number: Column) -> Column:
        """Map a row number to its position in the shuffled order."""
        return self._walk(number, lambda cell: self._encipher(cell, range(_ROUNDS), 1))

    def backward(self, place: Column) -> Column:
        """Map a position in the shuffled order back to its row number."""
        return self._walk(
            place, lambda cell: self._encipher(cell, range(_ROUNDS)[::-1], -1)
        )

    @property
    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _encipher(self, cell: Column, rounds: range, direction: int) -> Column:
        width = self._grid[1]
        coords = [int_divide(cell, width), cell % width]
        for round_idx in rounds:
            axis = round_idx % 2
            modulus = F.lit(self._grid[round_idx % 2])
            shift = F.pmod(
                F.xxhash64(F.lit(self.seed), F.lit(round_idx), coords[1 - axis]),
                modulus,
            )
            coords[axis] = F.pmod(coords[axis] + direction * shift, modulus)
        return coords[0] * width + coords[1]

    def _walk(self, start: Column, step: Callable[[Column], Column]) -> Column:
        """Apply ``step`` until the value is in range (cycle walking).

        Nearly all walks are short. A walk never revisits an unused cell, so the unused cell count bounds the rest.
        """
        num_unused_cells = self._grid[0] * self._grid[1] - self.size

        def step_if_out_of_range(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(step(cell))

        def walk_until_in_range(cell: Column, max_steps: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(F.array_repeat(cell, max_steps), cell, step_if_out_of_range)
            )

        return F.aggregate(
            F.lit([_SHORT_WALK, num_unused_cells]),
            step(start.cast("long")),
            walk_until_in_range,
        )


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (from 0, by ``doc_id``), ``shard`` and ``slot``, which has no gaps within a shard.

    The row with number n gets the place p = ``FeistelPermutation(row count, seed).forward(n)``, and with it shard
    ``p % shards`` and slot ``p // shards``. Row counts of shards differ by one at most. The input is read four times.

    No column but the id is looked into, so null, empty and long texts are rows like any other. Rows without an id
    are numbered last, and rows that share one by a hash of their values; each repeated row gets a slot of its own.
    However many rows share an id, they are spread over the tasks. Columns with a result's name are replaced, all
    others are kept, and no rows give no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    aliased = AliasedColumns(docs)
    numbered_df, row_count = _assign_row_numbers(aliased)
    permuted_df = numbered_df.withColumn(
        "_place", FeistelPermutation(row_count, seed).forward(F.col("row_number"))
    )
    slot = int_divide(F.col("_place"), num_shards)
    return aliased.restore(
        permuted_df,
        "row_number",
        shard=(F.col("_place") % num_shards).cast("int"),
        slot=slot,
    )


def _assign_row_numbers(aliased: AliasedColumns) -> tuple[DataFrame, int]:
    """Assign global row numbers by numbering rows within balanced id ranges and adding each range's offset."""
    df = aliased.rows.withColumns(
        {"_id": id_nulls_last(aliased["doc_id"]), "_row": aliased.fingerprint()}
    )
    id_ranges = KeyRanges.balanced(df, ["_id"])
    if len(set(id_ranges.starts)) < len(id_ranges.starts):
        # A skewed id spans whole ranges and must be split. A materialized unique id breaks ties between identical rows.
        saved = save(
            df.withColumn("_copy", F.monotonically_increasing_id()), "rows-to-number"
        )
        df, id_ranges = saved.rows, KeyRanges.balanced(
            saved.rows, ["_id", "_row", "_copy"], saved.row_count
        )
    ranged_df = id_ranges.assign(df, "_range")
    range_sizes = dict(ranged_df.groupBy("_range").count().collect())
    range_offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(len(id_ranges))),
            initial=0,
        )
    )

    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy("_id", "_row")) - 1
    )
    global_index = (
        F.get(F.lit(range_offsets).cast("array<long>"), F.col("_range")) + local_index
    )
    return (
        ranged_df.repartitionById(len(id_ranges), "_range").withColumn(
            "row_number", global_index
        ),
        range_offsets[-1],
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset with one ``shard=<shard>/part=<part>`` partition per slot range, sorted by slot."""
    parts_df = sharded_df.withColumn("part", int_divide(F.col("slot"), rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
