"""Deduplication of repeated runs of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum. Boundaries depend only on
nearby lines, so a passage is split at the same places regardless of its offset. Chunks are first counted by hash. Only
those with a duplicate hash are read again and compared byte for byte.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.llm.columns import id_nulls_last, let, total, remove_lines
from campusmart.llm.rows import AliasedColumns, SaltedRows
from campusmart.operators.aggregates import aggregate_by
from campusmart.sources.scratch import save

_ROW_KEY = ["_id", "_row"]


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence by ``doc_id`` and then by position.

    Chunks are duplicates if they are byte-identical. Adds ``removed_chunks`` (zero-based ``start`` and ``length``, in
    lines) and ``n_removed_lines``. A chunk has at least ``min_lines`` non-blank lines and ``2 * min_lines - 1`` on
    average; the rolling hash covers ``window`` non-blank lines.

    Every row is returned, even if all of its text is removed. Null and empty texts and those with too few lines are
    unchanged, and long texts are processed whole. Rows with a null id sort last, and rows that share an id are ordered
    by a hash of their values; identical rows count as one and get the same result. Existing columns with an output
    column's name are overwritten and all others are preserved. Empty input returns an empty result.
    """
    if min_lines < 2 or window < 1:
        raise ValueError(
            "A chunk needs at least two lines, and the rolling hash at least one"
        )
    aliased = AliasedColumns(docs)
    keys = dict(
        zip(
            _ROW_KEY,
            (id_nulls_last(aliased["doc_id"]), aliased.fingerprint()),
            strict=True,
        )
    )
    lines = F.split(aliased["text"], "\n")
    candidates = _find_candidate_chunks(
        aliased.rows.withColumns(keys), lines, min_lines, window
    )

    # Comparison and removal reuse one shuffle. Its key covers all columns, so both branches request the same data.
    shuffled = aliased.rows.repartition(*keys.values()).withColumns(keys)
    joined = shuffled.join(candidates.hint("shuffle_hash"), _ROW_KEY, "left")
    annotated = joined.join(
        _find_first_occurrences(joined, lines).hint("shuffle_hash"), _ROW_KEY, "left"
    )

    duplicate_indices = F.array_except(
        F.transform("_suspects", lambda _, index: index),
        F.coalesce("_firsts", F.array()),
    )
    annotated = annotated.withColumn(
        "_removed",
        F.transform(duplicate_indices, lambda index: F.get("_suspects", index)),
    )
    line_numbers = F.flatten(
        F.transform(
            "_removed",
            lambda chunk: F.sequence(chunk.start, chunk.start + chunk.length - 1),
        )
    )
    return aliased.restore(
        annotated,
        text=remove_lines(aliased["text"], line_numbers),
        removed_chunks=F.coalesce("_removed", F.array()),
        n_removed_lines=F.coalesce(total("_removed.length"), F.lit(0)),
    )


def content_defined_chunks(
    lines: Column, min_lines: int = 2, window: int = 2
) -> Column:
    """Split an array of lines into chunks (``start``, ``length``), or return null if too few lines are non-blank.

    Blank lines are excluded from the rolling hash, and belong to a chunk only if they lie inside it.
    """

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(line_hash: Column, index: Column) -> Column:
            previous = (
                _rotate_left(F.coalesce(F.get(hashes, index - lag), F.lit(0)), lag)
                for lag in range(1, window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), previous, line_hash)

        return F.transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(stop: Column) -> Column:
            neighbours = (
                stop - 1 + sign * distance
                for distance in range(1, min_lines)
                for sign in (-1, 1)
            )
            is_local_min = reduce(
                and_,
                (
                    F.get(rolling_hashes, stop - 1) < F.get(rolling_hashes, i)
                    for i in neighbours
                ),
            )
            return (stop == F.size(rolling_hashes)) | (
                is_local_min & (stop + min_lines <= F.size(rolling_hashes))
            )

        return F.filter(
            F.sequence(F.lit(min_lines), F.size(rolling_hashes)), is_boundary
        )

    def build_chunks(non_blank_indices: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            def build_chunk(stop: Column, index: Column) -> Column:
                start = F.get(
                    non_blank_indices,
                    F.coalesce(F.get(boundaries, index - 1), F.lit(0)),
                )
                return F.struct(
                    start.alias("start"),
                    (F.get(non_blank_indices, stop - 1) - start + 1).alias("length"),
                )

            return F.transform(boundaries, build_chunk)

        hashes = F.transform(
            non_blank_indices, lambda index: F.xxhash64(F.get(lines, index))
        )
        return F.when(
            F.size(non_blank_indices) >= min_lines,
            let(let(let(hashes, compute_rolling_hashes), find_boundaries), split_at),
        )

    line_indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(r"\S"), index)
    )
    return let(F.filter(line_indices, lambda index: index.isNotNull()), build_chunks)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return F.concat_ws("\n", F.slice(lines, chunk.start + 1, chunk.length))


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _find_candidate_chunks(
    rows: DataFrame, lines: Column, min_lines: int, window: int
) -> DataFrame:
    """Return each document's ``_suspects``: its chunks, in order, whose hash occurs more than once in the corpus."""

    def hash_chunks(doc_lines: Column) -> Column:
        def with_hash(chunk: Column) -> Column:
            return F.struct(
                chunk.alias("chunk"),
                _chunk_hash(_chunk_text(doc_lines, chunk)).alias("hash"),
            )

        return F.transform(
            content_defined_chunks(doc_lines, min_lines, window), with_hash
        )

    chunks = save(
        rows.select(*_ROW_KEY, F.inline(let(lines, hash_chunks))), "line-chunks"
    ).rows
    by_hash = SaltedRows(chunks, ["hash"], spread_by="_row")
    candidates = by_hash.join(
        by_hash.groups(times=F.count("*")).filter(F.col("times") > 1), "left_semi"
    )
    return save(
        aggregate_by(
            candidates, _ROW_KEY, _suspects=F.sort_array(F.collect_set("chunk"))
        ),
        "suspect-chunks",
    ).rows


def _find_first_occurrences(docs: DataFrame, lines: Column) -> DataFrame:
    """Return each document's ``_firsts``: the indices in ``_suspects`` of chunks with no identical earlier chunk."""
    contents = let(
        lines,
        lambda doc_lines: F.transform(
            "_suspects", lambda chunk: _chunk_text(doc_lines, chunk).cast("binary")
        ),
    )
    chunks = docs.filter(F.isnotnull("_suspects")).select(
        *_ROW_KEY, F.posexplode(contents).alias("place", "content")
    )
    first_occurrences = aggregate_by(
        chunks, ["content"], first=F.min(F.struct(*_ROW_KEY, "place"))
    ).select("first.*")
    return aggregate_by(first_occurrences, _ROW_KEY, _firsts=F.collect_list("place"))
