"""Tables hash-bucketed by key, so that lookups and updates only touch the buckets containing the requested keys."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.operators.key_filters import KeyFilter, prefilter_by_keys
from campusmart.operators.projections import conform_to_schema
from campusmart.session import fits_broadcast, single_partition_if_small
from campusmart.sources.stored import WriteMode, StoredTable

# Target number of rows per bucket.
BUCKET_ROWS = 500_000

# Rebucket when buckets exceed this multiple of their target size; compact when they average this many files.
_TOLERANCE = 4


@dataclass(frozen=True, kw_only=True)
class BucketedTable(StoredTable):
    """A stored table with one directory per hash bucket of ``key`` and at least ``least_buckets`` buckets.

    Each write records the bucket count and the maximum of the ``serial`` column as metadata, so neither needs a scan.
    """

    key: str
    serial: str
    least_buckets: int = 1
    partition_by: str = "bucket"

    @property
    def buckets(self) -> int:
        """The current number of buckets."""
        return self.note().get("buckets", self.least_buckets)

    @property
    def greatest(self) -> int:
        """The high-water mark of the ``serial`` column, or 0 if no rows have been written."""
        return self.note().get("greatest", 0)

    def sized_for(self, row_count: int) -> Self:
        """Return a copy configured with enough buckets for ``row_count`` rows, applied on the next full refresh."""
        return replace(
            self, least_buckets=max(self.least_buckets, ceil(row_count / BUCKET_ROWS))
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the single-column ``keys_df``, reading only their buckets. Materialize the keys first."""
        keys_df = keys_df.toDF(self.key)
        stored_df = self.read(self._buckets_of(keys_df))
        return (
            stored_df
            if fits_broadcast(keys_df)
            else prefilter_by_keys(stored_df, keys_df, self.key)
        ).join(keys_df, self.key, "left_semi")

    def added_since(self, snapshot: Self) -> DataFrame:
        """Return the rows whose ``serial`` is above the high-water mark of ``snapshot``.

        Assumes at most one write since the snapshot. Only the buckets from that write are read.
        """
        new_versions = (
            [] if self.greatest == snapshot.greatest else self.live_versions()[-1:]
        )
        return (
            replace(self, as_of=new_versions)
            .read()
            .filter(F.col(self.serial) > snapshot.greatest)
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> int:
        """Apply ``transform`` to the buckets containing the single-column ``keys_df`` and overwrite them.

        The transform may update, delete and insert rows for those keys. Other rows are copied to their new file
        within a task, without a shuffle. If the keys are too large to broadcast, a Bloom filter lets those rows
        bypass the transform.
        """
        rows_per_bucket = self.note().get("rows_per_bucket", 0)
        if not self.live_versions() or rows_per_bucket > _TOLERANCE * BUCKET_ROWS:
            resized_table = self.sized_for(
                rows_per_bucket * self.buckets + keys_df.count()
            )
            return resized_table.full_refresh(
                transform(self.read()), label, allow_empty=True
            )
        affected_buckets = self._buckets_of(keys_df.toDF(self.key))
        stored_df = self.read(affected_buckets)
        needs_compaction = len(stored_df.inputFiles()) >= _TOLERANCE * len(
            affected_buckets
        )
        if needs_compaction or fits_broadcast(keys_df):
            rows = transform(stored_df)
        else:
            candidate_df, unaffected_df = KeyFilter(
                keys_df.toDF(self.key), self.key
            ).split(stored_df)
            rows = unaffected_df.unionByName(
                conform_to_schema(transform(candidate_df), self.schema).repartition(
                    self._bucket(self.buckets)
                )
            )
        return self._write(
            rows,
            WriteMode.REPLACE_PARTITIONS,
            label,
            bool(affected_buckets),
            affected_buckets,
            gather=needs_compaction,
        )

    def _buckets_of(self, keys_df: DataFrame) -> list[int]:
        if (buckets := self.buckets) == 1:
            return [0]
        return [
            bucket
            for (bucket,) in single_partition_if_small(keys_df)
            .select(self._bucket(buckets))
            .distinct()
            .collect()
        ]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)),
            F.lit(buckets),
        )

    def _store(
        self, rows: DataFrame, folder: str, mode: WriteMode, replaced: int, gather: bool
    ) -> tuple[int, dict]:
        buckets = self.least_buckets if mode == WriteMode.REPLACE else self.buckets
        bucketed_df = rows.withColumn(self.partition_by, self._bucket(buckets))
        row_count, metrics = self._write_files(
            bucketed_df, folder, gather and buckets > 1, greatest=F.max(self.serial)
        )
        max_serial = max(self.greatest, metrics["greatest"] or 0)
        rows_per_bucket = row_count // (replaced or buckets)
        return row_count, {
            "buckets": buckets,
            "greatest": max_serial,
            "rows_per_bucket": rows_per_bucket,
        }
