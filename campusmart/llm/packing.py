"""Packing of tokenised documents into fixed-length sequences, solved as a cutting-stock problem.

``tokenize_and_split`` splits only documents longer than one sequence. ``place_pieces`` builds a histogram of piece
lengths, plans packing patterns from that histogram alone, then ranks the pieces of each length and assigns them to
pattern slots by rank. ``assemble_sequences`` builds the padded sequences.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmart.llm.arrays import counts_to_offsets, ranges, to_binary
from campusmart.llm.columns import int_divide
from campusmart.llm.cutting_stock import Pattern, plan_patterns
from campusmart.llm.rows import AliasedColumns, map_text_batches
from campusmart.llm.tokenizing import encoder_for
from campusmart.operators.aggregates import aggregate_by
from campusmart.session import tasks_for
from campusmart.sources.scratch import save

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("_size", "_first_rank", "_stop_rank", "_first_sequence", "_copies"), pa.int64()
    )
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    sequence_length: int,
    end_id: int,
    rest_first: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the token ids into full sequences and a remainder.

    The remainder comes last, or first if ``rest_first`` is set. Returns one row per piece with ``doc_id``, ``start``
    (its token offset in the document), ``length``, ``doc_tokens``, and ``ids`` as little-endian uint32 values. A null
    or empty text yields one piece containing only ``end_id``. Each row is split independently, even if its id is null
    or duplicated. Other columns are ignored. Empty input returns an empty result.
    """
    aliased = AliasedColumns(docs)
    texts = aliased.rows.select(
        aliased["doc_id"].cast("long").alias("doc_id"),
        aliased["text"].cast("string").alias("text"),
    )
    return map_text_batches(
        texts,
        partial(_split_batch, tokenizer, sequence_length, end_id, rest_first),
        _PIECES_SCHEMA,
    )


def _split_batch(
    tokenizer: str,
    sequence_length: int,
    end_id: int,
    rest_first: bool,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    ids, offsets = encoder_for(tokenizer).encode(docs["text"])
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    split_points = ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
    if rest_first:
        split_points -= -doc_tokens[doc_indices] % sequence_length
    starts = np.maximum(split_points, 0)
    lengths = (
        np.minimum(split_points + sequence_length, doc_tokens[doc_indices]) - starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary(
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                counts_to_offsets(lengths),
            ),
        }
    )


def place_pieces(
    pieces: DataFrame, sequence_length: int, length_classes: int = 512
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and have no gaps.

    For planning, each ``length`` is rounded up to one of ``length_classes`` bins. This bounds the size of the linear
    program and of the collected and broadcast data, at a cost of less than one bin width of padding per piece.

    Pieces of equal length are ranked by row hash, so the result does not depend on partitioning, and each duplicate
    row gets its own slot. A length that is null or outside 1 to ``sequence_length`` raises ``ValueError``. Existing
    columns with an output column's name are overwritten and all others are preserved. Empty input returns an empty
    result.
    """
    spark = pieces.sparkSession
    aliased = AliasedColumns(pieces)
    capacity = min(length_classes, sequence_length)
    length = aliased["length"].cast("long")
    size = F.when(
        length.between(1, sequence_length),
        int_divide(length * capacity - 1, sequence_length) + 1,
    )
    saved = save(
        aliased.rows.withColumns({"_size": size, "_draw": aliased.fingerprint()}),
        "pieces",
    )
    demand = dict(saved.rows.groupBy("_size").count().collect())
    if None in demand:
        raise ValueError(
            f"{demand[None]} pieces have no length from 1 to {sequence_length}"
        )

    placements = _build_placements(spark, plan_patterns(demand, capacity))
    assigned = _with_rank_in_size(saved.rows, tasks_for(spark, saved.row_count)).join(
        F.broadcast(placements), "_size"
    )
    assigned = assigned.filter(
        (F.col("_first_rank") <= F.col("_rank"))
        & (F.col("_rank") < F.col("_stop_rank"))
    )
    sequence_id = F.col("_first_sequence") + int_divide(
        F.col("_rank") - F.col("_first_rank"), F.col("_copies")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("_size"), "_rank"
    )
    placed = assigned.withColumn("sequence_id", sequence_id)
    return aliased.restore(
        placed, "sequence_id", offset=F.sum(length).over(sequence_window) - length
    )


def _with_rank_in_size(pieces: DataFrame, n_tasks: int) -> DataFrame:
    """Add ``_rank`` within ``_size``, ordered by ``_draw``. Partitioning on that hash's leading bits avoids skew."""
    sliced = pieces.withColumn(
        "_slice", F.shiftright("_draw", 63 - n_tasks.bit_length())
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("_size").orderBy("_slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("_size", "_slice")
        .count()
        .select("_size", "_slice", preceding_count.alias("_before"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("_size", "_slice").orderBy("_draw")) - 1
    )
    return sliced.join(slice_offsets, ["_size", "_slice"]).withColumn(
        "_rank", F.col("_before") + rank_in_slice
    )


def _build_placements(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Return one row per pattern and size, with its assigned rank range and the pattern's first sequence id."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for size, copies in Counter(pattern).items():
            values = (
                size,
                next_rank[size],
                next_rank[size] + n_sequences * copies,
                first_sequence,
                copies,
            )
            placements.append(dict(zip(_PLACEMENTS_SCHEMA.names, values, strict=True)))
            next_rank[size] += n_sequences * copies
        first_sequence += n_sequences
    return spark.createDataFrame(pa.Table.from_pylist(placements, _PLACEMENTS_SCHEMA))


def assemble_sequences(
    placed: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` excluding padding, and ordered ``pieces``."""
    piece_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = aggregate_by(
        placed,
        ["sequence_id"],
        n_tokens=F.sum("length"),
        pieces=F.sort_array(F.collect_list(piece_struct)),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
