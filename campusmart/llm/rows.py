"""DataFrame helpers shared by the corpus operators: column aliasing, salted joins and Python worker utilities."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.llm.words import slices
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.session import get_shuffle_partitions

MIN_SALTS = 64


class AliasedColumns:
    """Renames input columns to positional aliases so they cannot collide with an operator's temporary columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._names = rows.columns
        self.rows = rows.toDF(*(f"_carried_{i}" for i in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"The column {name} is missing from {self._names}")
        return F.col(self.rows.columns[self._names.index(name)])

    def fingerprint(self) -> Column:
        """Return a hash of the full row, used to distinguish and order rows with the same id."""
        unhashable_cols = {
            name
            for name, dtype in self.rows.dtypes
            if "map<" in dtype or "variant" in dtype
        }
        values = [
            F.col(name).cast("string") if name in unhashable_cols else F.col(name)
            for name in self.rows.columns
        ]
        return F.xxhash64(*values, *map(F.isnull, values))

    def restore(self, rows: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
        """Restore the original column names and append the output columns, replacing same-named inputs in place."""
        output_cols = {name: F.col(name) for name in kept} | computed
        columns, cols_to_append = [], dict(output_cols)
        for name, alias in zip(self._names, self.rows.columns, strict=True):
            if name.lower() not in output_cols:
                columns.append(F.col(alias).alias(name))
            elif name.lower() in cols_to_append:
                columns.append(cols_to_append.pop(name.lower()).alias(name.lower()))
        return rows.select(
            *columns, *(value.alias(name) for name, value in cols_to_append.items())
        )


class SaltedRows:
    """Joins rows to their group's aggregates, using salting to handle skewed keys.

    Each row gets a salt by hashing ``spread_by``, with one salt per shuffle partition (at least ``MIN_SALTS``). A
    group's aggregates are replicated only for the salts that occur in it, so a hot key can spread across the whole
    cluster while small groups add almost no overhead. Null keys also form a group.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Column | str
    ) -> None:
        n_salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
        self._rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
        self._keys = list(keys)

    def groups(self, **aggregations: Column) -> DataFrame:
        """Aggregate to one row per group with a map-side combine. Filter or extend the result, then call ``join``."""
        return aggregate_by(
            self._rows, self._keys, **aggregations, _salts=F.collect_set("_salt")
        )

    def join(self, groups_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``groups_df`` on the group keys and salt."""
        replicated_df = groups_df.withColumn("_salt", F.explode("_salts")).drop(
            "_salts"
        )
        return join_many_to_one(
            self._rows, replicated_df, [*self._keys, "_salt"], how
        ).drop("_salt")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's driver-side path to the workers' ``PYTHONPATH``. Remote executors need ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches, sliced by ``text`` size so that its intermediate arrays fit in CPU cache."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield func(batch[row_slice])

    add_library_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)
