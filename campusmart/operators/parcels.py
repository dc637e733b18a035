"""Join large, narrow DataFrames by shuffling their rows as Parquet-encoded batches.

Shuffle data is row-oriented, so even compressed, a row of a few IDs takes three times as much space as in Parquet.
Here each task encodes the rows for each target task as one Parquet blob. Spark partitions and shuffles the blobs,
and Arrow joins the rows within each task.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from campusmart.operators.aggregates import union_all

# Pickle this module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task serializes or joins at a time.
CHUNK_ROWS = 500_000

_BATCH_ROWS = 10_000
_JOIN_TYPES = {"inner": "inner", "left": "left outer"}


class RowBatchCodec(NamedTuple):
    """Serialized rows with schema ``columns``. ``packed`` pairs each Parquet blob (``parcel``) with its ``task`` ID."""

    packed: DataFrame
    columns: StructType

    @classmethod
    def of(cls, rows: DataFrame, task: str) -> Self:
        """Serialize rows into batches grouped by the non-null integer column ``task``, which is dropped."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_tables(pa.table(batch) for batch in batches):
                sorted_chunk = chunk.sort_by(task)
                runs, payload = pc.run_end_encode(
                    sorted_chunk[task].combine_chunks()
                ), sorted_chunk.drop_columns(task)
                blobs = [
                    _serialize_table(payload[start:stop])
                    for start, stop in pairwise([0, *runs.run_ends.to_pylist()])
                ]
                yield pa.record_batch({"task": runs.values, "parcel": blobs})

        return cls(
            rows.mapInArrow(serialize_batches, "task int, parcel binary"),
            rows.drop(task).schema,
        )

    def copied_to(self, tasks: Column) -> Self:
        """Replicate each batch to every task ID in ``tasks``, an array expression over its ``task`` column."""
        return self._replace(packed=self.packed.withColumn("task", F.explode(tasks)))

    def join(
        self, tables: Sequence[tuple[Self, Sequence[str]]], tasks: int, how: str
    ) -> DataFrame:
        """Run an ``inner`` or ``left`` join to each (table, keys) pair within each task. Null keys never match.

        Each task holds its partition of ``tables`` (the build side) in memory. The rows of ``self`` (the probe side)
        are streamed, so there can be any number of them.
        """
        sides = [*(table for table, _ in tables), self]
        join_keys = [list(on) for _, on in tables]
        column_types = {
            field.name: field.dataType
            for side in (self, *sides)
            for field in side.columns
        }
        output_schema = StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )
        side_schemas = [to_arrow_schema(side.columns.toNullable()) for side in sides]
        arrow_schema = to_arrow_schema(output_schema)

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            build_tables = [schema.empty_table() for schema in side_schemas[:-1]]
            for side, records in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("side"),
            ):
                decoded_tables = (
                    _deserialize_table(row["parcel"]).cast(side_schemas[side])
                    for row in records
                )
                if side < len(build_tables):
                    build_tables[side] = pa.concat_tables(decoded_tables)
                    continue
                for chunk in _coalesce_tables(decoded_tables):
                    for table, on in zip(build_tables, join_keys, strict=True):
                        chunk = chunk.join(
                            table, on, join_type=_JOIN_TYPES[how], use_threads=False
                        )
                    yield from chunk.select(arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches(_BATCH_ROWS)

        unioned = union_all(
            side.packed.withColumn("side", F.lit(i)) for i, side in enumerate(sides)
        )
        return (
            unioned.repartitionById(tasks, "task")
            .sortWithinPartitions("side")
            .mapInArrow(join_partition, output_schema)
        )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += len(table)
        if row_count >= CHUNK_ROWS:
            yield pa.concat_tables(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_tables(buffer)


def _serialize_table(rows: pa.Table) -> bytes:
    """Serialize an Arrow table to Parquet bytes.

    Integers use byte stream split encoding because their high bytes rarely differ. Other columns use a dictionary.
    """
    int_cols = [field.name for field in rows.schema if pa.types.is_integer(field.type)]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[name for name in rows.column_names if name not in int_cols],
        column_encoding=dict.fromkeys(int_cols, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
