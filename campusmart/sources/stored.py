"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old data before the new data is durable. Instead, each write goes to a new
version folder and becomes visible only once an empty commit marker is created in it::

    fact_krs/version=00000001/_COMMITTED.replace.first-load
    fact_krs/version=00000002/                                 a failed write, ignored
    fact_krs/version=00000003/_COMMITTED.replace.second-load

Nothing is ever deleted, so readers see a consistent snapshot during a load. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from posixpath import basename, dirname
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from campusmart.operators.key_filters import sort_by_keys
from campusmart.operators.projections import conform_to_schema
from campusmart.session import run_concurrently
from campusmart.sources import files
from campusmart.sources.scratch import write_with_metrics

# Sorted tables use small Parquet pages because a key lookup decodes an entire page.
SORTED_PAGE_ROWS = 2000

# Sorted tables and patched partitions are compacted after this many appends.
MAX_APPENDS = 32

_MARKER = "_COMMITTED"
_NOTE = "_note.json"
_REPLACES = "_REPLACES"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Partitions = Collection[int | None]


class WriteMode(StrEnum):
    """How a version is applied to the existing data."""

    REPLACE = "replace"
    APPEND = "append"
    REPLACE_PARTITIONS = "partitions"
    PATCH = "patch"


class Version(NamedTuple):
    """A committed write and the label of the load that produced it."""

    folder: str
    mode: str
    label: str


def list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions under a path, oldest first."""
    markers = files.glob(spark, f"{path}/version=*/{_MARKER}.*")
    return [
        Version(dirname(marker), *basename(marker).split(".", 2)[1:])
        for marker in markers
    ]


def versions_since_last_refresh(versions: Sequence[Version]) -> list[Version]:
    """Return the live versions: the latest full refresh and all versions after it."""
    start = max(
        (
            index
            for index, version in enumerate(versions)
            if version.mode == WriteMode.REPLACE
        ),
        default=0,
    )
    return list(versions[start:])


def next_version_folder(spark: SparkSession, path: str) -> str:
    """Return the next version folder, numbered after all existing ones, committed or not."""
    version_numbers = [
        int(folder.rpartition("=")[2])
        for folder in files.glob(spark, f"{path}/version=*")
    ]
    return f"{path}/version={max(version_numbers, default=0) + 1:08d}"


def commit(
    spark: SparkSession,
    folder: str,
    mode: WriteMode = WriteMode.REPLACE,
    label: str | None = None,
) -> None:
    """Create the commit marker that makes a fully written version visible to readers."""
    files.touch(spark, f"{folder}/{_MARKER}.{mode}.{label or 'unlabelled'}")


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table with a declared schema, optionally partitioned by one column.

    Each write returns the number of rows written, and empty writes are no-ops. ``label`` is an idempotency key: a write
    is skipped if its label is already committed, which makes restarts and replays safe.

    ``sort_by`` keeps the files sorted for use with a ``KeyFilter``. ``as_of`` pins reads to the given versions (time
    travel), ignoring all other commits. Enable ``compact`` for large key tables to reduce file size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    as_of: Sequence[Version] | None = None
    compact: bool = False

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list_committed_versions(self.spark, self.path)

    def labelled(self, label: str) -> Version | None:
        """Return the committed version with this label, or None."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def has_label(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self.labelled(label) is not None

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the table snapshot."""
        return versions_since_last_refresh(
            self.versions() if self.as_of is None else self.as_of
        )

    def note(self) -> dict[str, Any]:
        """Return the latest version's metadata, which was committed atomically with its data."""
        paths = [f"{version.folder}/{_NOTE}" for version in self.live_versions()[-1:]]
        return (
            json.loads(files.read_text(self.spark, *paths))
            if paths and files.exists(self.spark, *paths)
            else {}
        )

    def partition_folders(self) -> dict[int | None, list[str]]:
        """Map each partition value to its live data folders. Requires an integer partition column."""
        live_folders: dict[int | None, list[str]] = {}
        for version in self.live_versions():
            pattern = f"{version.folder}/{self.partition_by}=*"
            markers = (
                files.glob(self.spark, f"{pattern}/{_REPLACES}")
                if version.mode == WriteMode.PATCH
                else ()
            )
            for folder in files.glob(self.spark, pattern):
                value = (
                    None
                    if folder.endswith(_NULL_PARTITION)
                    else int(folder.rpartition("=")[2])
                )
                is_overwrite = (
                    version.mode == WriteMode.REPLACE_PARTITIONS
                    or f"{folder}/{_REPLACES}" in markers
                )
                live_folders[value] = (
                    [folder] if is_overwrite else [*live_folders.get(value, ()), folder]
                )
        return live_folders

    def crowded_partitions(self) -> list[int | None]:
        """Return the partitions with so many appends that the next patch should compact them."""
        if len(self.live_versions()) <= MAX_APPENDS:
            return []
        return [
            value
            for value, folders in self.partition_folders().items()
            if len(folders) > MAX_APPENDS
        ]

    def needed_versions(self) -> list[Version]:
        """Return the live versions, minus those whose partitions were all overwritten. The snapshot is the same."""
        versions = self.live_versions()
        if self.partition_by is None or len(versions) < 2:
            return versions
        in_use = {
            basename(dirname(folder))
            for folders in self.partition_folders().values()
            for folder in folders
        }
        return [
            *(
                version
                for version in versions[:-1]
                if basename(version.folder) in in_use
            ),
            versions[-1],
        ]

    def live_folders(self, partitions: Partitions | None = None) -> list[str]:
        """Return the live data folders of the whole table or of the given partitions."""
        versions = self.live_versions()
        if partitions is None and all(
            version.mode in (WriteMode.REPLACE, WriteMode.APPEND)
            for version in versions
        ):
            return [version.folder for version in versions]
        live = self.partition_folders()
        return [
            folder
            for value in (live if partitions is None else set(partitions))
            for folder in live.get(value, ())
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders of overwritten data and failed writes. Expire them only when no write is in progress."""
        if self.partition_by is None:
            pattern = "version=*"
            live = [
                files.qualify_path(self.spark, folder) for folder in self.live_folders()
            ]
        else:
            pattern = f"version=*/{{{self.partition_by}=*,_temporary}}"
            live = self.live_folders(self.partition_folders())
        return sorted(set(files.glob(self.spark, f"{self.path}/{pattern}")) - set(live))

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. With ``partitions``, list and read only their files."""
        folders = self.live_folders(partitions)
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def full_refresh(
        self,
        rows: DataFrame,
        label: str | None = None,
        allow_empty: bool = False,
        note: Mapping | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite the table. Empty input truncates it only if ``allow_empty`` is set.

        Pass ``gather=False`` to skip the rebalance shuffle when each task has enough rows per partition for a file.
        """
        return self._write(
            rows, WriteMode.REPLACE, label, allow_empty, note=note, gather=gather
        )

    def append_rows(self, rows: DataFrame, label: str | None = None) -> int:
        """Append rows. A sorted table is periodically compacted instead, by rewriting it with the new rows."""
        if self.sort_by and len(self.live_versions()) > MAX_APPENDS:
            return self.full_refresh(
                self.read().unionByName(conform_to_schema(rows, self.schema)), label
            )
        return self._write(rows, WriteMode.APPEND, label)

    def replace_partitions(
        self,
        rows: DataFrame,
        label: str | None = None,
        also: Partitions = (),
        note: Mapping | None = None,
    ) -> int:
        """Overwrite the partitions present in ``rows`` or listed in ``also``, leaving all others untouched."""
        return self._write(
            rows, WriteMode.REPLACE_PARTITIONS, label, bool(also), also, note
        )

    def patch(
        self,
        rows: DataFrame,
        replaced: Partitions,
        label: str | None = None,
        gather: bool = True,
    ) -> int:
        """Atomically truncate the ``replaced`` partitions and append the rows, which may belong to any partition.

        Pass ``gather=False`` to skip the rebalance shuffle when each task already covers only a few partitions.
        """
        return self._write(
            rows, WriteMode.PATCH, label, bool(replaced), replaced, gather=gather
        )

    def _write(
        self,
        rows: DataFrame,
        mode: WriteMode,
        label: str | None,
        allow_empty: bool = False,
        replaced: Partitions = (),
        note: Mapping | None = None,
        gather: bool = True,
    ) -> int:
        if label is not None and self.has_label(label):
            return 0
        folder = next_version_folder(self.spark, self.path)
        row_count, layout = self._store(
            conform_to_schema(rows, self.schema), folder, mode, len(replaced), gather
        )
        if replaced:
            self._mark_replaced(folder, mode, replaced)
        if metadata := {**(note or {}), **layout}:
            files.write_text(self.spark, f"{folder}/{_NOTE}", json.dumps(metadata))
        if row_count or allow_empty:
            commit(self.spark, folder, mode, label)
        return row_count

    def _mark_replaced(
        self, folder: str, mode: WriteMode, replaced: Partitions
    ) -> None:
        """Write a marker in each replaced partition. Partitions with new rows only need one in patch mode."""
        names = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in replaced
        }
        if mode != WriteMode.PATCH:
            names -= set(
                map(basename, files.glob(self.spark, f"{folder}/{self.partition_by}=*"))
            )
        run_concurrently(
            self.spark,
            lambda name: files.touch(self.spark, f"{folder}/{name}/{_REPLACES}"),
            names,
        )

    def _store(
        self, rows: DataFrame, folder: str, mode: WriteMode, replaced: int, gather: bool
    ) -> tuple[int, dict]:
        """Write a version's data files and return the row count and the layout metadata that readers need."""
        return self._write_files(rows, folder, gather)

    def _write_files(
        self, rows: DataFrame, folder: str, gather: bool, **totals: Column
    ) -> tuple[int, dict]:
        if self.partition_by and gather:
            # Rebalance so that tasks do not each write a small file to every partition.
            rows = rows.hint("rebalance", self.partition_by)
        if self.sort_by and self.partition_by:
            rows = rows.sortWithinPartitions(self.partition_by, *self.sort_by)
        elif self.sort_by:
            rows = sort_by_keys(rows, *self.sort_by)
        page_row_limit = SORTED_PAGE_ROWS if self.sort_by else None
        return write_with_metrics(
            rows, folder, self.partition_by, page_row_limit, self.compact, **totals
        )
