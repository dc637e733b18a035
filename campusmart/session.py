"""Spark session defaults, partition sizing and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 100_000_000

# A task needs a few hundred MB of memory to sort, join and group this many narrow rows.
SORTED_TASK_ROWS = 1_000_000

_MOST_SORTING_TASKS = 4096
_SIDE_JOBS = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("campusmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already configured on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, adjusted so that tasks get neither too few nor too many rows."""
    target_tasks = max(get_shuffle_partitions(spark), ceil(row_count / MAX_TASK_ROWS))
    return max(1, min(target_tasks, ceil(row_count / MIN_TASK_ROWS)))


def sorting_tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort the rows in memory, even with few shuffle partitions.

    If more than one task is needed, the count is at least the default parallelism so that all cores are used.
    """
    required_tasks = min(
        ceil(row_count / SORTED_TASK_ROWS),
        max(_MOST_SORTING_TASKS, get_shuffle_partitions(spark)),
    )
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcasts. It is based on file sizes and inflated after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def single_partition_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the DataFrame is small enough to broadcast, so grouping needs no shuffle."""
    return rows.coalesce(1) if fits_broadcast(rows) else rows


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a background job with its arguments. A job may wait on any earlier job.

    On exit, wait for all jobs to finish. Unless the block itself raised, re-raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_SIDE_JOBS) as pool:

        def submit_job(job: Callable, *args) -> Future:
            futures.append(
                future := pool.submit(inheritable_thread_target(spark)(job), *args)
            )
            return future

        yield submit_job
    for future in futures:
        future.result()


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently and return results by item. Failures are raised after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
