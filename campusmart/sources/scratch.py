"""Scratch space on shared storage, used to materialize DataFrames and truncate their lineage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, they survive executor
loss and give Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campusmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to the temporary subfolder this process created in it.
_app_temp_folders: dict[str, str] = {}


class MaterializedResult(NamedTuple):
    """A DataFrame read back from the shared folder, with the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    totals: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.create_temp_folder(spark, tempfile.gettempdir(), "campusmart")
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Data written there is retained until the application exits."""
    parent = get_shared_folder(spark)
    if parent not in _app_temp_folders:
        _app_temp_folders[parent] = files.create_temp_folder(
            spark, parent, "campusmart"
        )
    return f"{_app_temp_folders[parent]}/{purpose}-{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    page_row_limit: int | None = None,
    compact: bool = False,
    **totals: Column,
) -> tuple[int, dict[str, Any]]:
    """Write Parquet to a new folder and return the row count and ``totals`` aggregates, observed in the same pass.

    ``compact`` enables delta encoding of IDs and zstd compression, which roughly halves the size of a key table.
    """
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in totals.items())
    writer = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs).write
    if page_row_limit:
        writer = writer.option("parquet.page.row.count.limit", page_row_limit)
    if compact:
        writer = writer.option("compression", "zstd").option(
            "parquet.writer.version", "v2"
        )
    writer.parquet(folder, partitionBy=partition_by)
    metrics = dict(observation.get)
    return metrics.pop("_rows"), metrics


def save(
    rows: DataFrame, purpose: str, compact: bool = False, **totals: Column
) -> MaterializedResult:
    """Materialize a DataFrame so that downstream steps read the result instead of recomputing it."""
    return _materialize_to(
        new_scratch_path(rows.sparkSession, purpose), rows, compact, **totals
    )


@contextmanager
def saved_for_block(
    rows: DataFrame, purpose: str, **totals: Column
) -> Iterator[MaterializedResult]:
    """Like ``save``, but release the files on context exit so that they do not accumulate in long-running jobs."""
    spark = rows.sparkSession
    with files.folder_for_block(spark, get_shared_folder(spark), purpose) as folder:
        yield _materialize_to(f"{folder}/rows", rows, **totals)


@contextmanager
def saved_passes(purpose: str) -> Iterator[Callable[..., MaterializedResult]]:
    """Yield a ``save`` function for loops. Each result is released once the next is written, and the last on exit."""
    with ExitStack() as stack:

        def save_iteration(rows: DataFrame, **totals: Column) -> MaterializedResult:
            with stack.pop_all():
                return stack.enter_context(saved_for_block(rows, purpose, **totals))

        yield save_iteration


def _materialize_to(
    folder: str, rows: DataFrame, compact: bool = False, **totals: Column
) -> MaterializedResult:
    row_count, metrics = write_with_metrics(rows, folder, compact=compact, **totals)
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(folder), row_count, metrics
    )
