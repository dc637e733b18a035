"""Detection of dimension values that are stale because the merge updates them only on a status change, or never."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by
from campusmart.plans.changes import (
    STATE_ORDER,
    get_logged_states,
    build_state_history,
    with_previous_status,
)
from campusmart.schemas import MASTER_KEYS

STUDENT_DRIFT_COLUMNS = ("nama_mhs", "kode_provinsi_asal", "id_prodi")
COURSE_DRIFT_COLUMNS = ("kode_mk", "jenis_mk", "id_prodi")


def detect_student_drift(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the attributes where a student's latest state differs from the one that opened the current SCD version."""
    logged_states = get_logged_states(
        changes, "mahasiswa", "status_mhs", *STUDENT_DRIFT_COLUMNS
    )
    states = with_previous_status(build_state_history(students, logged_states))
    stored_state = F.max_by(
        F.struct(*STUDENT_DRIFT_COLUMNS), F.when(F.col("opens"), F.struct(*STATE_ORDER))
    )
    return _find_column_differences(
        states, "mahasiswa", STUDENT_DRIFT_COLUMNS, stored_state
    )


def detect_course_drift(courses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the attributes where a course's latest state differs from its initial state."""
    states = build_state_history(
        courses, get_logged_states(changes, "mata_kuliah", *COURSE_DRIFT_COLUMNS)
    )
    stored_state = F.min_by(F.struct(*COURSE_DRIFT_COLUMNS), F.struct(*STATE_ORDER))
    return _find_column_differences(
        states, "mata_kuliah", COURSE_DRIFT_COLUMNS, stored_state
    )


def _find_column_differences(
    states: DataFrame, table: str, columns: Sequence[str], stored_state: Column
) -> DataFrame:
    key = MASTER_KEYS[table]
    per_key = aggregate_by(
        states,
        [key],
        stored=stored_state,
        latest=F.max_by(F.struct(*columns), F.struct(*STATE_ORDER)),
    )
    value_pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("stored")[name].cast("string").alias("stored_value"),
            F.col("latest")[name].cast("string").alias("latest_value"),
        )
        for name in columns
    )
    id_cols = F.lit(table).alias("table_name"), F.col(key).alias("source_id")
    unpivoted = per_key.select(*id_cols, F.inline(F.array(*value_pairs)))
    return unpivoted.filter(~F.col("stored_value").eqNullSafe(F.col("latest_value")))
