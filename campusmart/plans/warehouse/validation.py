"""Load only the rows that satisfy the constraints of the registrar's database.

Source files enforce no constraints, and a regular load assigns the fallback key to orphaned rows. This load validates
parent tables first, so a rejection cascades to every row that references the rejected row. The warehouse is built from
the valid rows, and the rejected rows are quarantined alongside it.
"""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from operator import call

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import union_all
from campusmart.operators.constraints import (
    REJECTION_REASONS,
    ConstraintViolation,
    with_rejection_reason,
)
from campusmart.plans.quality.audits import SCHEMA_CONSTRAINTS
from campusmart.plans.warehouse.bookkeeping import VALIDATION_REPORT_SCHEMA
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.facts import get_current_keys
from campusmart.plans.warehouse.load import WarehouseLoad, make_overwrite_step
from campusmart.plans.warehouse.model import (
    FACTS,
    MASTER_TABLES,
    LoadRules,
    Snapshot,
    Warehouse,
)
from campusmart.session import run_concurrently
from campusmart.sources.catalog import (
    REFERENCE_COLUMN_MAPPINGS,
    SourceOverlay,
    Sources,
    extract_reference_table,
)
from campusmart.sources.retry import with_retries
from campusmart.sources.scratch import MaterializedResult, save

_log = logging.getLogger(__name__)


def load_validated(
    extract: FullExtract,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Load the warehouse from the valid rows, and return each table's ``row_count`` by ``reason`` (null if valid).

    Rejected rows are published in the same run as ``rejected/<table>``, with all their columns and the rejection
    reason. If ``strict`` is set, any rejected row raises ``ConstraintViolation`` instead, before anything is written to
    the warehouse. Primary keys are assumed to be unique.
    """
    load = WarehouseLoad(
        extract,
        warehouse,
        run_time,
        rules=rules,
        kind="strict" if strict else "validated",
    )
    if not load.is_finished:
        validated = ValidatedSources(load.extract.sources)
        rejection_messages = [
            f"{table}: {n} rows refused for {reason}"
            for table, reason, n in validated.counts()
            if reason
        ]
        if rejection_messages and strict:
            raise ConstraintViolation("\n".join(rejection_messages))
        for message in rejection_messages:
            _log.warning(message)

        load.extract = replace(load.extract, sources=validated.accepted)
        load.merge_dimensions()
        output_builders = {
            f"rejected/{table}": partial(validated.rejected, table)
            for table in SCHEMA_CONSTRAINTS
        }
        output_builders["validation_report"] = validated.report
        steps = {
            name: make_overwrite_step(build_df, allow_empty=True)
            for name, build_df in output_builders.items()
        }
        run_concurrently(
            load.spark, call, [load.rebuild_facts, partial(load.write, steps)]
        )
        load.publish()
    return warehouse["validation_report"]


class ValidatedSources:
    """Source tables, each validated once. ``accepted`` is a drop-in replacement for the sources with only valid rows."""

    def __init__(self, sources: Sources | SourceOverlay) -> None:
        self._sources, self._screened = sources, {}
        reference_readers = {
            name: lambda name=name: extract_reference_table(
                self._sound("referensi"), name
            )
            for name in REFERENCE_COLUMN_MAPPINGS
        }
        self.accepted = SourceOverlay(
            sources,
            {table: partial(self._sound, table) for table in SCHEMA_CONSTRAINTS}
            | reference_readers,
        )

        sorter = TopologicalSorter()
        for table, constraints in SCHEMA_CONSTRAINTS.items():
            sorter.add(
                table,
                *(
                    "referensi" if parent in REFERENCE_COLUMN_MAPPINGS else parent
                    for parent, _ in constraints.references.values()
                ),
            )
        sorter.prepare()
        while ready_tables := sorter.get_ready():
            self._screened |= run_concurrently(
                sources.spark, self._screen, ready_tables
            )
            sorter.done(*ready_tables)

    def rejected(self, table: str) -> DataFrame:
        """Return a table's rejected rows with their ``reason``."""
        return self._screened[table].rows.filter(F.isnotnull("reason"))

    def counts(self) -> list[tuple[str, str | None, int]]:
        """Return row counts by table and rejection reason. The reason is None for valid rows."""
        counts = []
        for table, (_, row_count, rejected_counts) in self._screened.items():
            counts.append((table, None, row_count - sum(rejected_counts.values())))
            counts += [(table, reason, n) for reason, n in rejected_counts.items() if n]
        return counts

    def report(self) -> DataFrame:
        """Return the row counts as a DataFrame."""
        arrow_table = pa.table(
            list(zip(*self.counts(), strict=True)), VALIDATION_REPORT_SCHEMA.names
        )
        return self._sources.spark.createDataFrame(
            arrow_table, VALIDATION_REPORT_SCHEMA
        ).coalesce(1)

    def _sound(self, table: str) -> DataFrame:
        return self._screened[table].rows.filter(F.isnull("reason")).drop("reason")

    def _screen(self, table: str) -> MaterializedResult:
        constraints = SCHEMA_CONSTRAINTS[table]
        unique_constraints = dict(constraints.unique)
        (primary_key,) = unique_constraints.pop("primary_key")
        validated_df = with_rejection_reason(
            self._sources[table],
            replace(constraints, unique=unique_constraints),
            self.accepted,
            primary_key,
        )
        counts = {
            reason: F.count_if(F.col("reason") == reason)
            for reason in REJECTION_REASONS
        }
        return with_retries(
            partial(save, validated_df, f"screened-{table}", **counts),
            f"Checking {table}",
        )


def get_row_outcomes(sources: Sources, snapshot: Snapshot) -> DataFrame:
    """Return the outcome of each validated row: its ``reason`` if rejected, otherwise its ``warehouse_key``.

    The warehouse key is the surrogate key for a dimension member, or the fact row's student key for a transaction.
    """
    target_by_source = {
        source: name for name, source in (MASTER_TABLES | FACTS).items()
    }

    def get_table_outcomes(table: str) -> DataFrame:
        source_df = sources[table]
        primary_key = sources[table].columns[0]
        natural_key = F.col(primary_key)
        target_table = target_by_source.get(table)
        if table == "referensi":
            natural_key = F.when(F.col("jenis") == "provinsi", F.col("kode"))
            target_table = target_by_source["provinsi"]
        if target_table in FACTS:
            key_mapping = snapshot[target_table].select(
                f"{primary_key}_sumber", "sk_mahasiswa"
            )
        else:
            key_mapping = get_current_keys(snapshot, target_table, primary_key)
        with_reasons = source_df.join(
            snapshot[f"rejected/{table}"].select(primary_key, "reason"),
            primary_key,
            "left",
        )
        # Primary keys are unique, so neither join is skewed and both can share one shuffle.
        with_keys = with_reasons.withColumn("known_as", natural_key).join(
            key_mapping.toDF("known_as", "key"), "known_as", "left"
        )
        warehouse_key = F.when(F.isnull("reason"), F.col("key")).alias("warehouse_key")
        return with_keys.select(
            F.lit(table).alias("table_name"),
            F.col(primary_key).alias("source_id"),
            "reason",
            warehouse_key,
        )

    return union_all(map(get_table_outcomes, SCHEMA_CONSTRAINTS))
