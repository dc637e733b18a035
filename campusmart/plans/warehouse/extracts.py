"""Inputs to a warehouse load: a full extract of the master tables, or incremental extracts from the change log."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import union_all
from campusmart.operators.joins import find_new_members
from campusmart.operators.merges import LOAD_DATE
from campusmart.plans import changes
from campusmart.plans.records import get_latest_wages_by_province
from campusmart.plans.warehouse.bookkeeping import PROCESSED_CHANGE_SCHEMA
from campusmart.schemas import MASTER_KEYS, member_schema
from campusmart.sources.catalog import SourceOverlay, Sources
from campusmart.sources.scratch import MaterializedResult, save


def _read_master_table(sources: Sources | SourceOverlay, table: str) -> DataFrame:
    return (
        get_latest_wages_by_province(sources[table])
        if table == "ump_provinsi"
        else sources[table]
    )


@dataclass(frozen=True)
class FullExtract:
    """A full snapshot of the master tables, applied as a single load."""

    sources: Sources | SourceOverlay
    load_date: date = changes.MASTER_SNAPSHOT_DATE

    @property
    def label(self) -> str:
        """A label that identifies this extract."""
        return f"full-{self.load_date}"

    def may_change(self, table: str) -> bool:
        """Return whether the extract may contain rows for a master table."""
        return True

    def loads(self, table: str) -> DataFrame:
        """Return one row per member, with the load date added."""
        return self.latest(table).withColumn(LOAD_DATE, F.lit(self.load_date))

    def latest(self, table: str) -> DataFrame:
        """Return the master table as stored in the source."""
        return _read_master_table(self.sources, table)

    def wage_load_date(self) -> date | None:
        """Return the load date for the provinces."""
        return self.load_date


@dataclass(frozen=True)
class ChangeExtracts:
    """The change log extracts dated from ``first`` to ``last``. Both bounds are optional and inclusive.

    Each extract is loaded under its own date. If ``as_one_load_on`` is set, only each member's latest row is loaded,
    under that date, and intermediate states are discarded. Rows listed in a table's processed changes (``loaded``)
    are skipped; all other rows are loaded, even if they arrive late.
    """

    sources: Sources | SourceOverlay
    first: date | None = None
    last: date | None = None
    as_one_load_on: date | None = None
    loaded: Mapping[str, DataFrame] = field(default_factory=dict)
    saved_rows: MaterializedResult | None = None

    @property
    def label(self) -> str:
        """A label that identifies the load mode and date range."""
        mode = f"latest-{self.as_one_load_on}" if self.as_one_load_on else "each"
        return f"{mode}-from-{self.first or 'start'}-to-{self.last or 'end'}"

    def with_saved_rows(self) -> Self:
        """Materialize the new rows for reuse, checking only the processed changes within the log's ID range."""
        change_log = self._log(self.first)
        tables, min_id, max_id, all_have_ids = change_log.selectExpr(
            "collect_set(nama_tabel)",
            "min(id_perubahan)",
            "max(id_perubahan)",
            "count(id_perubahan) = count(*)",
        ).first()
        in_range = F.col("id_perubahan").between(min_id, max_id) | F.lit(
            not all_have_ids
        )
        pruned = replace(
            self,
            loaded={
                table: processed.filter(in_range)
                for table, processed in self.loaded.items()
            },
        )
        if not (
            new_dfs := [
                pruned.new_rows(table) for table in MASTER_KEYS if table in tables
            ]
        ):
            return replace(
                self,
                saved_rows=MaterializedResult(
                    change_log.limit(0).withColumn("row_hash", F.lit(0)),
                    0,
                    {"tables": []},
                ),
            )
        return replace(
            self,
            saved_rows=save(
                union_all(new_dfs), "new-log-rows", tables=F.collect_set("nama_tabel")
            ),
        )

    def may_change(self, table: str) -> bool:
        """Return whether the extracts may contain new rows for a master table."""
        return self.saved_rows is None or table in self.saved_rows.totals["tables"]

    def loads(self, table: str) -> DataFrame:
        """Return one row per member and load date."""
        if self.as_one_load_on:
            return changes.get_latest_logged_states(
                self.new_rows(table), table
            ).withColumn(LOAD_DATE, F.lit(self.as_one_load_on))
        states = changes.get_logged_states(self.new_rows(table), table)
        return states.drop("id_perubahan").withColumnRenamed("tgl_ekstrak", LOAD_DATE)

    def latest(self, table: str) -> DataFrame:
        """Return the master table with all changes up to the last extract applied."""
        return changes.apply_change_log(
            _read_master_table(self.sources, table), self._log(since=None), table
        )

    def wage_load_date(self) -> date | None:
        """Return the load date of the latest wage revision, which reloads all provinces, or None if there is none."""
        (revision_date,) = (
            changes.filter_change_log(self.new_rows("ump_provinsi"), "ump_provinsi")
            .agg(F.max("tgl_ekstrak"))
            .first()
        )
        return revision_date and (self.as_one_load_on or revision_date)

    def new_rows(self, table: str) -> DataFrame:
        """Return a table's unprocessed change log rows, with the columns needed to record them as processed."""
        if self.saved_rows is not None:
            return self.saved_rows.rows.filter(F.col("nama_tabel") == table)
        row_json = F.to_json(F.struct("tgl_ekstrak", *member_schema(table).names))
        rows = (
            self._log(self.first)
            .filter(F.col("nama_tabel") == table)
            .withColumn("row_hash", F.xxhash64(row_json))
        )
        return (
            find_new_members(rows, self.loaded[table], PROCESSED_CHANGE_SCHEMA.names)
            if table in self.loaded
            else rows
        )

    def _log(self, since: date | None) -> DataFrame:
        change_log = self.sources["perubahan_master"]
        if since:
            change_log = change_log.filter(F.col("tgl_ekstrak") >= since)
        return (
            change_log.filter(F.col("tgl_ekstrak") <= self.last)
            if self.last
            else change_log
        )


type Extract = FullExtract | ChangeExtracts
