"""Pack document pieces into training sequences with best-fit vector bin packing.

Each sequence is a bin with three capacities. A piece of n tokens uses n tokens, one document slot and n^2 of the
attention budget. Pieces are placed longest first. Among the open sequences with room in all three dimensions, each
piece goes to the tightest fit, measured by a weighted norm or dot product of the residual capacities. These heuristics
are from Panigrahy et al., "Heuristics for vector bin packing" (2011).

Best-fit is sequential, so pieces are hash-partitioned into pools of bounded size, which are packed in parallel.
Every pool follows the corpus's length distribution regardless of input order, and leaves about one sequence
partially filled.
"""

from dataclasses import astuple, dataclass
from enum import StrEnum
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.llm.rows import AliasedColumns, add_library_to_worker_path
from campusmart.schemas import LONG, schema
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import save


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on ``tokens``, ``documents`` (piece count) and ``attention`` (sum of squared lengths)."""

    tokens: int
    documents: int
    attention: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every capacity must be at least 1")


class FitHeuristic(StrEnum):
    """Heuristic for scoring the capacity left after placing a piece. Residuals and demands are capacity fractions."""

    RESIDUAL_NORM = "the weighted sum of the squared residuals"
    DOT_PRODUCT = "the weighted sum of each residual times the piece's own demand"


@dataclass(frozen=True)
class FitConfig:
    """Settings for choosing a sequence. Set ``weights`` by the relative scarcity of tokens, documents and attention."""

    rule: FitHeuristic = FitHeuristic.RESIDUAL_NORM
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if len(self.weights) != 3 or not all(
            0 <= weight < float("inf") for weight in self.weights
        ):
            raise ValueError("There must be three finite weights that are not negative")

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score the remaining capacity of each candidate sequence (one per column). Lower is a better fit."""
        return np.dot(
            self.weights,
            residuals
            * (residuals if self.rule is FitHeuristic.RESIDUAL_NORM else demand),
        )


def pack_best_fit(
    pieces: DataFrame,
    capacity: SequenceCapacity,
    config: FitConfig = FitConfig(),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Only the ``length`` column is interpreted, and pieces are never split. No sequence exceeds any capacity, and ties
    go to the sequence opened first. Sequence IDs are not consecutive. Duplicate rows are placed separately, and even a
    corpus of identical rows is spread across all pools. Raises ``ValueError`` if a length is null, below 1 or too large
    for an empty sequence. Existing ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved.
    Empty input gives empty output.
    """
    spark = pieces.sparkSession
    aliased = AliasedColumns(pieces)
    length = aliased["length"].cast("long")
    is_valid = F.when(
        length.between(1, capacity.tokens), length * length <= capacity.attention
    ).otherwise(False)
    saved = save(aliased.rows, "pieces", misfits=F.count_if(~is_valid))
    if saved.totals["misfits"]:
        raise ValueError(
            f"{saved.totals['misfits']} pieces have no length that fits into {capacity}"
        )

    # The row index in the saved files distinguishes duplicate rows and is stable across task retries.
    hashed_df = saved.rows.withColumns(
        {
            "_length": length,
            "_draw": F.xxhash64(aliased.fingerprint(), "_metadata.row_index"),
        }
    )
    num_pools = max(1, ceil(saved.row_count / pool_pieces))
    pooled_df = hashed_df.withColumn(
        "_pool", F.pmod("_draw", F.lit(num_pools)).cast("int")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("_length", "descending"), ("_draw", "ascending")])
        local_ids, offsets = assign_to_sequences(
            pool["_length"].to_numpy(), capacity, config
        )
        sequence_ids = pool["_pool"][0].as_py() << 32 | local_ids
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    add_library_to_worker_path(spark)
    partitioned_df = pooled_df.repartitionById(
        min(num_pools, get_shuffle_partitions(spark)), "_pool"
    )
    packed_df = partitioned_df.groupBy("_pool").applyInArrow(
        pack_pool, schema(pooled_df.schema, sequence_id=LONG, offset=LONG)
    )
    return aliased.restore(packed_df, "sequence_id", "offset")


def assign_to_sequences(
    lengths: np.ndarray, capacity: SequenceCapacity, config: FitConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return each one's zero-based sequence index and offset."""
    limits = np.array(astuple(capacity))[:, None]
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])[..., None]
    residuals = np.repeat(limits, len(lengths), axis=1)
    num_open = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, demand in enumerate(demands):
        best = num_open
        if len(candidates := np.flatnonzero(residuals[0, :num_open] >= lengths[i])):
            remaining = residuals.take(candidates, axis=1) - demand
            if (feasible := remaining.min(axis=0) >= 0).any():
                best = candidates[
                    np.where(
                        feasible,
                        config.slack(remaining / limits, demand / limits),
                        np.inf,
                    ).argmin()
                ]
        sequence_ids[i], offsets[i] = best, capacity.tokens - residuals[0, best]
        residuals[:, best] -= demand[:, 0]
        num_open = max(num_open, best + 1)
    return sequence_ids, offsets
