"""Test helpers for building small source tables and comparing results against DuckDB."""

import csv
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from campusmart.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = [
    name for name in SOURCE_SCHEMAS if name not in ("provinsi", "fakultas")
]

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def write_sources(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table as Parquet. Omitted tables are empty, and missing values are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(SOURCE_SCHEMAS[name])
        )
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run in the block. The counter is populated on exit.

    ``read``, ``written`` and ``shuffled`` count input, output and shuffle write records. ``shuffled_bytes`` is the
    shuffle write size, ``returned`` is the task result size in bytes, and ``widest`` is the maximum tasks per stage.
    """
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setJobGroup(job_group, "measured work")
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=attempt.inputRecords(),
            written=attempt.outputRecords(),
            shuffled=attempt.shuffleWriteRecords(),
        )
        metrics.update(
            shuffled_bytes=attempt.shuffleWriteBytes(), returned=attempt.resultSize()
        )
        metrics["widest"] = max(metrics["widest"], attempt.numCompleteTasks())


def session_with_split_size(spark: SparkSession, split_bytes: str) -> SparkSession:
    """Create a session that limits file scan partitions to ``split_bytes``."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def list_paths_recursively(directory: str | Path) -> set[Path]:
    """Return all paths under a directory, for checking whether a step wrote any output."""
    return set(Path(directory).rglob("*"))


def read_csv_rows(export_path: str) -> list[list[str]]:
    """Parse a CSV file, or the only CSV file in a directory, with Python's ``csv`` module."""
    local_path = Path(export_path.removeprefix("file:"))
    (csv_path,) = local_path.glob("*.csv") if local_path.is_dir() else [local_path]
    with csv_path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, with a 1e-9 tolerance for doubles."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        assert result.dtypes == [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        expected_rows = sorted(expected.fetchall(), key=_sort_key)
    actual_rows = collect_sorted_tuples(result)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{source_dir}: {len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{source_dir}: {actual_row} instead of {expected_row}"


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type.lower(), duckdb_type.lower())


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
