"""Load the warehouse: merge the dimensions, rebuild the facts against them, and publish all tables atomically."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.constraints import raise_on_violations
from campusmart.operators.joins import find_new_members
from campusmart.operators.merges import FIRST_LOAD_DATE
from campusmart.plans.warehouse.dimensions import member_ids, stage_dimension_rows
from campusmart.plans.warehouse.extracts import ChangeExtracts, Extract, FullExtract
from campusmart.plans.warehouse.facts import Facts
from campusmart.plans.warehouse.model import (
    DIMENSIONS,
    FACTS,
    GROWING_DIMENSIONS,
    CHANGE_LOG_TABLES,
    LoadRules,
    Snapshot,
    StarSchema,
    Warehouse,
)
from campusmart.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from campusmart.session import (
    fits_broadcast,
    run_concurrently,
    sorting_tasks_for,
    temporary_settings,
)
from campusmart.sources.bucketed import BucketedTable
from campusmart.sources.catalog import SourceOverlay, Sources
from campusmart.sources.retry import with_retries
from campusmart.sources.scratch import save
from campusmart.sources.stored import StoredTable

# Students, lecturers and courses depend on the programme keys. Tables in the same stage are loaded concurrently.
DIMENSION_STAGES = (
    ("dim_waktu", "dim_prodi", "dim_demografi_ekonomi"),
    GROWING_DIMENSIONS,
)

# Maps each source table containing student data to the table whose ID links its rows to a student.
PERSONAL_DATA_SOURCES = {
    **dict.fromkeys(
        ("mahasiswa", "perubahan_master", "pendaftaran", "krs"), "mahasiswa"
    ),
    "nilai_mahasiswa": "krs",
}

# Writes a labelled version of a table and returns the number of rows written.
type Step = Callable[[StoredTable, str], int]

_ENROLLMENT_FACTS = ("fact_krs", "fact_kelulusan")

# A sort-only task can hold this many times as many rows as a task that also joins and aggregates.
_NO_JOIN_CAPACITY_FACTOR = 3

_log = logging.getLogger(__name__)


def build_warehouse(
    extract: Extract,
    warehouse: Warehouse,
    run_time: datetime,
    tables: Collection[str] = tuple(WAREHOUSE_SCHEMAS),
    rules: LoadRules = LoadRules(),
    gate: Callable[[StarSchema], DataFrame] | None = None,
) -> dict[str, int]:
    """Load an extract into some or all tables of a new or existing warehouse. Return the rows written per table.

    A table with empty input is left unchanged. If a step exhausts its retries, the run raises an error and readers
    continue to see the previous run. A run is identified by its arguments and the source file fingerprint:
    restarting with the same ones reuses the tables already written and loads the rest.

    ``gate`` is an optional audit that runs on the new tables before they are published. If it reports a violation,
    the run raises ``ConstraintViolation``.
    """
    load = WarehouseLoad(extract, warehouse, run_time, tables, rules)
    if load.is_finished:
        _log.info("This load has finished before, from the same source files")
    else:
        load.merge_dimensions()
        load.rebuild_facts()
        if gate:
            raise_on_violations(gate(load.draft))
        load.publish()
    return {name: load.written.get(name, 0) for name in tables}


def exclude_erased_students(
    sources: Sources | SourceOverlay, snapshot: Snapshot
) -> SourceOverlay:
    """Return the sources without the rows of students who have been erased from the warehouse."""

    def drop_erased_rows(table: str, id_table: str) -> DataFrame:
        return find_new_members(
            sources[table],
            snapshot[f"erased/{id_table}"],
            SOURCE_SCHEMAS[id_table].names[0],
        )

    affected = {
        table: id_table
        for table, id_table in PERSONAL_DATA_SOURCES.items()
        if f"erased/{id_table}" in snapshot
    }
    return SourceOverlay(
        sources,
        {
            table: partial(drop_erased_rows, table, id_table)
            for table, id_table in affected.items()
        },
    )


def make_overwrite_step(
    build_df: Callable[[], DataFrame], allow_empty: bool = False
) -> Step:
    """Return a step that overwrites a table. Empty input leaves it unchanged unless ``allow_empty`` is set."""
    return lambda table, label: table.full_refresh(build_df(), label, allow_empty)


def make_append_step(df: DataFrame) -> Step:
    """Return a step that appends rows to a table."""
    return lambda table, label: table.append_rows(df, label)


def _get_split_size_config(materialized_df: DataFrame | None) -> dict[str, str]:
    """Return Spark settings that keep each input split small enough to sort by term in memory."""
    if materialized_df is None or fits_broadcast(materialized_df):
        return {}
    num_tasks = sorting_tasks_for(
        materialized_df.sparkSession,
        materialized_df.count() // _NO_JOIN_CAPACITY_FACTOR,
    )
    return {"spark.sql.files.minPartitionNum": str(num_tasks)} if num_tasks > 1 else {}


class WarehouseLoad:
    """The phases of one ``build_warehouse`` run. Writes go to a ``draft`` snapshot that is hidden until published."""

    def __init__(
        self,
        extract: Extract,
        warehouse: Warehouse,
        run_time: datetime,
        tables: Collection[str] = tuple(WAREHOUSE_SCHEMAS),
        rules: LoadRules = LoadRules(),
        kind: str = "load",
    ) -> None:
        if unknown := set(tables) - set(WAREHOUSE_SCHEMAS):
            raise ValueError(f"Not warehouse tables: {sorted(unknown)}")
        fingerprint = with_retries(
            lambda: extract.sources.fingerprint, "Listing the source files"
        )
        run_hash = hashlib.sha256(
            repr((extract.label, fingerprint, run_time, sorted(tables), rules)).encode()
        ).hexdigest()
        self.name = f"{kind}-{run_time:%Y%m%dT%H%M%S}-{run_hash[:16]}"
        self.before = warehouse.snapshot()
        self.draft = warehouse.snapshot()
        self.written: dict[str, int] = {}
        self.spark = warehouse.spark
        self._run_time = run_time
        self._tables = tables
        self._rules = rules
        self.draft.takes_increments, self.draft.capture = False, None
        extract = replace(
            extract, sources=exclude_erased_students(extract.sources, self.before)
        )
        if isinstance(extract, ChangeExtracts):
            control_tables = {
                table: f"receipts/{name}" for name, table in CHANGE_LOG_TABLES.items()
            }
            extract = replace(
                extract,
                loaded={
                    table: self.before[name]
                    for table, name in control_tables.items()
                    if name in self.before
                },
            )
        self.extract = extract

    @property
    def is_finished(self) -> bool:
        """Whether this run has already been published."""
        return self.name in self.before.runs

    def merge_dimensions(self) -> None:
        """Merge the extract into the dimensions and record each loaded change log row as processed."""
        for stage in DIMENSION_STAGES:
            self.merge_together(*stage)

    def merge_together(self, *dimensions: str) -> None:
        """Merge dimensions of the same stage concurrently. The previous stage must already be merged."""
        names = [
            name
            for name in dimensions
            if name in self._tables and self.extract.may_change(CHANGE_LOG_TABLES[name])
        ]
        steps = {name: partial(self._merge, name) for name in names}
        for name in names:
            if isinstance(self.extract, ChangeExtracts):
                steps[f"receipts/{name}"] = make_append_step(
                    self.extract.new_rows(CHANGE_LOG_TABLES[name])
                )
            elif (
                f"receipts/{name}" in self.draft
                and not member_ids(name, self.extract).isEmpty()
            ):
                # A full extract reverts the logged changes, so clear the processed changes to allow replaying the log.
                self.draft.forget(f"receipts/{name}")
        self.write(steps)

    def rebuild_facts(self) -> None:
        """Rebuild the facts from all transactions, looking up surrogate keys in the draft's dimensions."""
        builder = Facts(
            self.extract, self.draft, self._rules, traced=self.draft.takes_increments
        )
        names = [name for name in FACTS if name in self._tables]
        needs_rebuild = [
            name in names and not self.draft.has_written(name, self.name)
            for name in _ENROLLMENT_FACTS
        ]
        if any(needs_rebuild):
            enrollment_count = with_retries(
                lambda: self.extract.sources["krs"].count(), "Counting the enrolments"
            )
            builder = replace(
                builder, in_parcels=sorting_tasks_for(self.spark, enrollment_count) > 1
            )
        if all(needs_rebuild):
            builder = with_retries(
                builder.with_saved_enrollments, "Keying the enrolments"
            )

        def rebuild_fact(name: str, table: StoredTable, label: str) -> int:
            # There are few term partitions, so a large fact produces well-sized files without an extra shuffle.
            is_small = fits_broadcast(self.extract.sources[FACTS[name]])
            return table.full_refresh(
                builder.table(name, self._run_time),
                label,
                builder.traced,
                gather=is_small,
            )

        with temporary_settings(
            self.spark, _get_split_size_config(builder.saved_enrollments)
        ):
            self.write({name: partial(rebuild_fact, name) for name in names})

    def write(self, steps: Mapping[str, Step]) -> None:
        """Run each table's write step against the draft, concurrently and with retries."""

        def write_table(name: str) -> int:
            row_count = with_retries(
                partial(self.draft.write, name, self.name, steps[name]),
                f"Loading {name}",
            )
            _log.info("%s: %d rows written", name, row_count)
            return row_count

        self.written |= run_concurrently(self.spark, write_table, steps)

    def publish(self) -> None:
        """Commit the draft, making it visible to readers."""
        self.draft.publish(self.name)

    def _merge(self, name: str, table: BucketedTable, label: str) -> int:
        """Upsert the staged members, reading only their buckets and rewriting only the buckets that change."""
        scd = DIMENSIONS[name]
        star = {"dim_prodi": self._programs()} if name in GROWING_DIMENSIONS else {}
        staged = stage_dimension_rows(name, self.extract, star, self._rules)
        if isinstance(self.extract, FullExtract) and name not in self.before:
            natural_keys = member_ids(name, self.extract)
            row_count = natural_keys.count() if name in GROWING_DIMENSIONS else None
            return table.sized_for(row_count or 0).full_refresh(
                scd.first_load(staged, natural_keys, row_count), label
            )
        if name in GROWING_DIMENSIONS:
            staged = save(staged, "offered-members").rows
            existing = table.rows_of(staged.select(scd.key))
        else:
            existing = table.read()
        merge_plan = scd.plan(existing, staged, table.greatest)
        return (
            table.rewrite(merge_plan.members, merge_plan.apply, label)
            if merge_plan
            else 0
        )

    def _programs(self) -> DataFrame:
        """Return the programmes, nulling the first load date of those from earlier runs, which always count as older."""
        programs = self.draft["dim_prodi"]
        if "dim_prodi" not in self.before:
            return programs
        is_new = (
            F.col("sk_prodi") > self.before["dim_prodi"].agg(F.max("sk_prodi")).scalar()
        )
        return programs.withColumn(
            FIRST_LOAD_DATE, F.when(is_new, F.col(FIRST_LOAD_DATE))
        )
