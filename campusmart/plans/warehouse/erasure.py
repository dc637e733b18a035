"""Erase students from the warehouse: their dimension attributes, fact rows and control table records.

A single run redacts every version of the students and rewrites the term partitions that contain their facts. It also
adds their student and enrollment IDs to suppression lists that filter every later load, so a source that still contains
them cannot reintroduce them.

The library never deletes stored files. Superseded files are no longer reachable through the warehouse but still
contain the erased rows, so erasure is complete only after the returned directories have been deleted.
"""

import uuid
from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import union_all
from campusmart.operators.joins import flag_members, join_many_to_one, find_new_members
from campusmart.operators.key_filters import anti_join_on_key
from campusmart.operators.merges import IS_CURRENT, VALID_FROM, VALID_TO
from campusmart.plans.warehouse.load import Step, make_append_step
from campusmart.plans.warehouse.model import (
    FACT_PARTITION_COLUMN,
    FACTS,
    FALLBACK_KEY,
    Snapshot,
    Warehouse,
)
from campusmart.session import fits_broadcast, run_concurrently
from campusmart.sources.bucketed import BucketedTable
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import MaterializedResult, save
from campusmart.sources.stored import StoredTable

# Columns left unredacted in an erased student's versions, so that no key is lost or reused.
RETAINED_COLUMNS = ("sk_mahasiswa", "id_mhs_sumber", VALID_FROM, VALID_TO, IS_CURRENT)


def erase_students(
    student_ids: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    fallback_key: int | None = FALLBACK_KEY,
) -> list[str]:
    """Erase the students in the single-column ``student_ids`` and return the directories to delete to complete the erasure.

    Duplicate, unknown and already erased IDs are ignored, so an interrupted erasure can safely be retried. If an erased
    student's surrogate key is ``fallback_key``, ``sources`` separates their facts from those of unknown students, which are kept.
    """
    snapshot = warehouse.snapshot()
    pending_ids = save(
        find_new_members(
            student_ids.toDF("id_mhs"), snapshot["erased/mahasiswa"], "id_mhs"
        ),
        "listed-students",
    ).rows
    versions = (
        snapshot.table("dim_mahasiswa")
        .rows_of(pending_ids)
        .selectExpr("id_mhs_sumber AS id_mhs", "sk_mahasiswa")
    )
    if (saved_versions := save(versions, "erased-versions")).row_count:
        run_id = f"erasure-{uuid.uuid4().hex}"
        steps = _build_erasure_steps(
            snapshot, saved_versions.rows, sources, fallback_key
        )
        run_concurrently(
            warehouse.spark,
            call,
            [
                partial(snapshot.write, name, run_id, step)
                for name, step in steps.items()
            ],
        )
        snapshot.publish(run_id)
    return [
        folder
        for name in snapshot
        for folder in snapshot.table(name).superseded_folders()
    ]


def _build_erasure_steps(
    snapshot: Snapshot, versions: DataFrame, sources: Sources, fallback_key: int | None
) -> dict[str, Step]:
    students = versions.select("id_mhs").distinct()
    has_fallback_key = F.col("sk_mahasiswa").eqNullSafe(fallback_key)
    non_fallback_keys = versions.filter(~has_fallback_key)
    source_rows = {
        source: join_many_to_one(sources[source], students, "id_mhs", "left_semi")
        for source in ("pendaftaran", "krs")
    }
    source_rows["nilai_mahasiswa"] = join_many_to_one(
        sources["nilai_mahasiswa"], source_rows["krs"], "id_krs", "left_semi"
    )

    def find_facts_to_erase(name: str) -> MaterializedResult:
        fact = snapshot.table(name).read()
        id_col = fact.columns[0]
        if "id_mhs" in fact.columns:
            matched = join_many_to_one(fact, students, "id_mhs", "left_semi")
        else:
            source_ids = (
                source_rows[FACTS[name]]
                .select(id_col.removesuffix("_sumber"))
                .toDF(id_col)
            )
            flagged = flag_members(fact, non_fallback_keys, "sk_mahasiswa", "by_key")
            candidates = flagged.filter(F.col("by_key") | has_fallback_key)
            matched = flag_members(candidates, source_ids, id_col, "by_source").filter(
                "by_key OR by_source"
            )
        to_erase = matched.select(
            id_col, FACT_PARTITION_COLUMN, has_fallback_key.alias("on_fallback")
        )
        return save(
            to_erase,
            "erased-facts",
            terms=F.collect_set(F.struct(FACT_PARTITION_COLUMN)),
        )

    def drop_erased_facts(fact: DataFrame, erased: DataFrame) -> DataFrame:
        """Anti-join on student keys, which are far fewer than fact IDs; only fallback-key rows are matched by fact ID."""
        if "id_mhs" in fact.columns:
            return anti_join_on_key(fact, students, "id_mhs")
        retained_fallback_rows = fact.filter(has_fallback_key).join(
            erased.filter("on_fallback"), fact.columns[0], "left_anti"
        )
        return anti_join_on_key(
            fact.filter(~has_fallback_key), non_fallback_keys, "sk_mahasiswa"
        ).unionByName(retained_fallback_rows)

    erased_facts = run_concurrently(versions.sparkSession, find_facts_to_erase, FACTS)
    enrollments = (
        source_rows["krs"]
        .select("id_krs")
        .union(erased_facts["fact_krs"].rows.select("id_krs_sumber"))
        .distinct()
    )
    steps = {
        name: partial(_delete_facts, erased, drop_erased_facts)
        for name, erased in erased_facts.items()
        if erased.row_count
    }
    for name in snapshot:
        if name.partition("/")[0] in ("waiting", "captured", "rejected"):
            columns = snapshot.table(name).schema.names
            if key_dfs := [
                ids for ids in (students, enrollments) if ids.columns[0] in columns
            ]:
                steps[name] = partial(_delete_rows, key_dfs[0])
    if "member_terms" in snapshot:
        steps["member_terms"] = partial(
            _delete_rows,
            students.selectExpr("'id_mhs' AS member", "id_mhs AS member_id"),
        )
        steps["student_profiles"] = partial(_delete_profiles, students)
        fact_ids = [
            erased.rows.select(F.lit(name), erased.rows.columns[0])
            for name, erased in erased_facts.items()
        ]
        steps["fact_changes"] = partial(
            _delete_rows,
            union_all(ids.toDF("table_name", "source_id") for ids in fact_ids),
        )
    return steps | {
        "dim_mahasiswa": partial(_redact_student_versions, students),
        "erased/mahasiswa": make_append_step(students),
        "erased/krs": make_append_step(enrollments),
    }


def _redact_student_versions(
    students: DataFrame, table: BucketedTable, label: str
) -> int:
    def redact(existing: DataFrame) -> DataFrame:
        redacted_cols = {
            name: F.when(~F.col("erased"), F.col(name))
            for name in existing.columns
            if name not in RETAINED_COLUMNS
        }
        return flag_members(
            existing, students.toDF(table.key), table.key, "erased"
        ).withColumns(redacted_cols)

    return table.rewrite(students, redact, label)


def _delete_facts(
    erased: MaterializedResult,
    remaining: Callable[[DataFrame, DataFrame], DataFrame],
    table: StoredTable,
    label: str,
) -> int:
    affected_terms = [term for (term,) in erased.totals["terms"]]
    existing = table.read(affected_terms)
    return table.patch(
        remaining(existing, erased.rows),
        affected_terms,
        label,
        gather=fits_broadcast(existing),
    )


def _delete_profiles(students: DataFrame, table: BucketedTable, label: str) -> int:
    return table.rewrite(
        students, lambda existing: existing.join(students, "id_mhs", "left_anti"), label
    )


def _delete_rows(keys: DataFrame, table: StoredTable, label: str) -> int:
    return table.full_refresh(
        find_new_members(table.read(), keys, keys.columns), label, allow_empty=True
    )
