"""Parse text files into records that may span multiple lines, reading the input splits of each file in parallel.

A task cannot know whether its split starts inside a quoted value, so parsing takes two passes with a prefix scan between:

1. Each task runs the scanner over its split from every possible start state and reports the resulting transitions.
2. The driver composes these transitions, one row per split, in file order to resolve each split's actual start state.
3. Each task parses its split from that state. Only fragments of records that cross a split boundary are shuffled.

The result is the same as reading each file sequentially, regardless of split size.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from campusmart.operators.aggregates import aggregate_by
from campusmart.sources.scanners import Scanner

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRANSITION_TYPE = pa.struct(
    {"state": pa.int32(), "ends_record": pa.bool_(), "has_rest": pa.bool_()}
)
_SPLIT_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "first_line": pa.binary(),
        "steps": pa.list_(_TRANSITION_TYPE),
    }
)
_RECORD_SCHEMA = pa.schema(
    {"file_no": pa.int32(), "place": pa.int64(), "record": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema([*_RECORD_SCHEMA, ("begun_in", pa.int64())])


class _SplitStart(NamedTuple):
    """A split's initial scanner state and, if it starts mid-record, the offset of the split where that record began."""

    file_no: int
    state: int
    begun_in: int | None


# Split start states keyed by (file, byte offset). Each takes a few dozen bytes, less than Spark uses to plan the scan.
_SplitStarts = Broadcast[Mapping[tuple[str, int], tuple]]


class FramedText:
    """The UTF-8 files at a path, after the first pass. Raises ``ValueError`` if a file ends mid-record.

    ``first_lines`` maps each non-empty file, in file number order, to the record that ends on its first line, or to
    None if there is no such record.
    """

    def __init__(self, spark: SparkSession, path: str, scanner: Scanner) -> None:
        self._scanner = scanner
        self._lines = _read_lines_with_fixed_splits(spark, path)
        self.first_lines: dict[str, str | None] = {}
        entries = {}
        split_scans = self._lines.mapInArrow(
            partial(_scan_split_transitions, scanner),
            from_arrow_schema(_SPLIT_SCAN_SCHEMA),
        ).collect()
        for file, (first_split, *other_splits) in groupby(
            sorted(split_scans), attrgetter("file")
        ):
            split_start = _SplitStart(len(self.first_lines), 0, None)
            for split in (first_split, *other_splits):
                entries[file, split.start] = tuple(split_start)
                state, ends_record, has_remainder = split.steps[split_start.state]
                if ends_record or split_start.begun_in is None:
                    split_start = split_start._replace(
                        begun_in=split.start if has_remainder else None
                    )
                split_start = split_start._replace(state=state)
            if split_start.state or split_start.begun_in is not None:
                raise ValueError(f"{unquote(file)} ends inside a {scanner.record}")
            self.first_lines[unquote(file)] = (
                first_split.first_line
                and first_split.first_line.decode(errors="replace")
            )
        self._entries = spark.sparkContext.broadcast(entries)
        self._has_crossings = any(
            origin_offset is not None for *_, origin_offset in entries.values()
        )

    def records(self) -> DataFrame:
        """Return each non-blank ``record`` with its ``file_no`` and ``place``, a per-file sort key starting at 0."""

        def scan(extract_fn, arrow_schema: pa.Schema) -> DataFrame:
            df = self._lines.mapInArrow(
                partial(extract_fn, self._scanner, self._entries),
                from_arrow_schema(arrow_schema),
            )
            return df.withColumn("record", F.col("record").cast("string"))

        complete_df = scan(_extract_complete_records, _RECORD_SCHEMA)
        if not self._has_crossings:
            return complete_df
        joined_fragments = F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "record")))["record"], ""
        )
        reassembled_df = aggregate_by(
            scan(_extract_boundary_fragments, _FRAGMENT_SCHEMA),
            ["file_no", "begun_in"],
            place=F.min("place"),
            record=joined_fragments,
        )
        return complete_df.unionByName(reassembled_df.drop("begun_in"))


def _read_lines_with_fixed_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with split boundaries that stay fixed across passes.

    Spark sizes splits by the cores currently available. Reusing the plan's RDD pins them even if executors are added
    or removed.
    """
    split_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("start")
    lines_jdf = (
        spark.read.text(path, lineSep="\n")
        .select(*split_columns, F.col("value").cast("binary").alias("line"))
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()), spark
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Yield each split in a task with its text, in chunks of whole lines."""

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], bytes]]:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("file", "start")
        )
        for start, stop in pairwise(sorted({0, *chain(*run_ends)})):
            lines = batch["line"][start:stop].to_numpy(zero_copy_only=False)
            yield (
                batch["file"][start].as_py(),
                batch["start"][start].as_py(),
            ), b"\n".join([*lines, b""])

    for split, group in groupby(
        chain.from_iterable(map(iter_chunks, batches)), itemgetter(0)
    ):
        yield split, map(itemgetter(1), group)


def _scan_split_transitions(
    scanner: Scanner, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _iter_splits(batches):
        first_chunk, first_line = next(chunks), None
        if not start:
            *complete_segments, _ = scanner.cut(
                first_chunk[: first_chunk.index(b"\n") + 1], 0
            )[0]
            first_line = complete_segments[0] if complete_segments else None
        transitions = [
            (state, False, False) for state in range(scanner.states if start else 1)
        ]
        for chunk in chain([first_chunk], chunks):
            chunk_transitions = {}
            for state in {state for state, _, _ in transitions}:
                segments, next_state = scanner.cut(chunk, state)
                chunk_transitions[state] = (
                    next_state,
                    len(segments) > 1,
                    bool(scanner.records_among(segments[-1:])),
                )
            for start_state, (state, had_record_end, had_remainder) in enumerate(
                transitions
            ):
                next_state, has_record_end, has_remainder = chunk_transitions[state]
                transitions[start_state] = (
                    next_state,
                    had_record_end or has_record_end,
                    has_remainder or (had_remainder and not has_record_end),
                )
        yield pa.record_batch(
            [[file], [start], [first_line or None], [transitions]],
            schema=_SPLIT_SCAN_SCHEMA,
        )


def _iter_segments(
    scanner: Scanner, chunks: Iterable[bytes], state: int
) -> Iterator[tuple[list[bytes], bool]]:
    """Yield a split's complete segments in batches flagged True, then its trailing remainder flagged False."""
    buffer = []
    for chunk in chunks:
        (*complete_segments, remainder), state = scanner.cut(chunk, state)
        if complete_segments:
            complete_segments[0], buffer = b"".join([*buffer, complete_segments[0]]), []
            yield complete_segments, True
        buffer.append(remainder)
    yield [b"".join(buffer)], False


def _extract_complete_records(
    scanner: Scanner, entries: _SplitStarts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches):
        split_start = _SplitStart(*entries.value[split])
        position = split[1]
        skip_count = int(split_start.begun_in is not None)
        for segments, is_complete in _iter_segments(scanner, chunks, split_start.state):
            records = (
                scanner.records_among(segments[skip_count:]) if is_complete else []
            )
            positions = pa.arange(position, position + len(records))
            yield pa.record_batch(
                [[split_start.file_no] * len(records), positions, records],
                schema=_RECORD_SCHEMA,
            )
            position, skip_count = position + len(records), 0


def _extract_boundary_fragments(
    scanner: Scanner, entries: _SplitStarts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches):
        (file_no, state, origin_offset), position = entries.value[split], split[1]
        for segments, is_complete in _iter_segments(scanner, chunks, state):
            if origin_offset is not None:
                yield pa.record_batch(
                    [[file_no], [position], [segments.pop(0)], [origin_offset]],
                    schema=_FRAGMENT_SCHEMA,
                )
                origin_offset = None
            records = scanner.records_among(segments)
            if records and not is_complete:
                yield pa.record_batch(
                    [[file_no], [position], records, [split[1]]],
                    schema=_FRAGMENT_SCHEMA,
                )
            position += len(records)
