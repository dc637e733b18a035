"""Helpers for reading file streams and processing each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campusmart.schemas import SOURCE_SCHEMAS


def read_source_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the source table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start or resume a query. ``every`` is the trigger interval, e.g. '1 minute'; if None, stop once caught up."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/progress").start()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and a label that is stable across replays."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
