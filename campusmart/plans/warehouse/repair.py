"""Repair enrollment facts that were assigned the fallback key because of late-arriving dimension members."""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by, union_all
from campusmart.operators.joins import join_many_to_one, find_new_members
from campusmart.operators.merges import get_current_rows
from campusmart.plans.warehouse.facts import read_affected_partitions
from campusmart.plans.warehouse.model import (
    DIMENSIONS,
    FACT_PARTITION_COLUMN,
    FALLBACK_KEY,
    MASTER_TABLES,
    StarSchema,
    Warehouse,
)
from campusmart.schemas import MASTER_KEYS
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save

# Maps each repairable foreign key of the fact table to its dimension.
REPAIRABLE_KEYS = {
    "sk_mahasiswa": "dim_mahasiswa",
    "sk_mk": "dim_mata_kuliah",
    "sk_dosen": "dim_dosen",
    "sk_waktu": "dim_waktu",
}
_MEMBER_KEY_COLUMNS = ["key_column", "source_id"]


def repair_enrollment_keys(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Update ``fact_krs`` with the surrogate keys of late-arriving members, and return all fallback keys found.

    Only the few rows that have the fallback key are looked up again, and only the term partitions with a changed row
    are rewritten, so this is much cheaper than a reload.
    """
    snapshot = warehouse.snapshot()
    snapshot.takes_increments = False
    fact = snapshot["fact_krs"]
    candidates = save(fact.filter(_has_fallback_key()), "rows-on-fallback").rows
    fallback_keys = save(
        find_fallback_keys(candidates, sources, snapshot),
        "stand-in-keys",
        repaired=F.count_if("repaired"),
    )
    if fallback_keys.totals["repaired"]:
        repairable_rows = candidates.join(
            fallback_keys.rows.filter("repaired"), "id_krs_sumber", "left_semi"
        )
        partitions, partition_rows = read_affected_partitions(
            fact,
            repairable_rows.unionByName(
                apply_repairs(repairable_rows, fallback_keys.rows)
            ),
            FACT_PARTITION_COLUMN,
        )
        updated_rows = apply_repairs(partition_rows, fallback_keys.rows)
        run_id = f"repair-{uuid.uuid4().hex}"
        snapshot.write(
            "fact_krs",
            run_id,
            lambda table, label: table.replace_partitions(
                updated_rows, label, partitions
            ),
        )
        snapshot.publish(run_id)
    return fallback_keys.rows.drop("new_program_key")


def find_fallback_keys(
    fact: DataFrame, sources: Sources, star: StarSchema
) -> DataFrame:
    """Return one row per fact row and foreign key that fell back for a missing member, with the key it resolves to now."""
    with_source_ids = fact.filter(_has_fallback_key()).join(
        sources["krs"], F.col("id_krs") == F.col("id_krs_sumber")
    )
    source_ids = {
        key: F.when(F.col(key) == FALLBACK_KEY, _source_id(dimension))
        for key, dimension in REPAIRABLE_KEYS.items()
    }
    candidates = (
        with_source_ids.withColumns(source_ids)
        .unpivot("id_krs_sumber", list(REPAIRABLE_KEYS), *_MEMBER_KEY_COLUMNS)
        .dropna()
    )

    # The fallback key is the real surrogate key of one member per dimension, so this broadcast has at most four rows.
    fallback_members = F.broadcast(
        union_all(_fallback_key_member(key, sources, star) for key in REPAIRABLE_KEYS)
    )
    current_keys = union_all(_current_member_keys(key, star) for key in REPAIRABLE_KEYS)
    return join_many_to_one(
        find_new_members(candidates, fallback_members, _MEMBER_KEY_COLUMNS),
        current_keys,
        _MEMBER_KEY_COLUMNS,
        "left",
    ).select(
        "id_krs_sumber",
        *_MEMBER_KEY_COLUMNS,
        F.col("new_key").isNotNull().alias("repaired"),
        F.coalesce("new_key", F.lit(FALLBACK_KEY)).alias("new_key"),
        "new_program_key",
    )


def apply_repairs(fact: DataFrame, fallback_keys: DataFrame) -> DataFrame:
    """Return the fact rows with repaired keys. Repairing a course also updates its program key; measures are unchanged."""
    new_keys = {
        key: F.max(F.when(F.col("key_column") == key, F.col("new_key")))
        for key in REPAIRABLE_KEYS
    }
    new_keys["sk_prodi"] = F.max("new_program_key")
    repairs_per_row = aggregate_by(
        fallback_keys.filter("repaired"),
        ["id_krs_sumber"],
        **{f"new_{k}": v for k, v in new_keys.items()},
    )
    joined = fact.filter(_has_fallback_key()).join(
        repairs_per_row, "id_krs_sumber", "left"
    )
    repaired = joined.withColumns(
        {key: F.coalesce(f"new_{key}", key) for key in new_keys}
    ).select(fact.columns)
    return fact.filter(~_has_fallback_key()).unionByName(repaired)


def _has_fallback_key() -> Column:
    return reduce(or_, (F.col(key).eqNullSafe(FALLBACK_KEY) for key in REPAIRABLE_KEYS))


def _source_id(dimension: str) -> Column:
    return F.col(MASTER_KEYS[MASTER_TABLES[dimension]])


def _fallback_key_member(key: str, sources: Sources, star: StarSchema) -> DataFrame:
    """Return the master table member whose real surrogate key equals the fallback key."""
    dimension = REPAIRABLE_KEYS[key]
    fallback_member = (
        star[dimension]
        .filter(F.col(key) == FALLBACK_KEY)
        .select(F.lit(key), DIMENSIONS[dimension].key)
    )
    master = sources[MASTER_TABLES[dimension]]
    return (
        fallback_member.toDF(*_MEMBER_KEY_COLUMNS)
        .join(master, F.col("source_id") == _source_id(dimension))
        .select(_MEMBER_KEY_COLUMNS)
    )


def _current_member_keys(key: str, star: StarSchema) -> DataFrame:
    """Return each member's current surrogate key, plus the program key for courses."""
    program_key = F.col("sk_prodi") if key == "sk_mk" else F.lit(None).cast("long")
    members = get_current_rows(star[REPAIRABLE_KEYS[key]]).select(
        F.lit(key), DIMENSIONS[REPAIRABLE_KEYS[key]].key, key, program_key
    )
    return members.toDF(*_MEMBER_KEY_COLUMNS, "new_key", "new_program_key")
