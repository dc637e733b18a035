"""Validation and quarantine of grades before loading."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import MAX_POINTS, MAX_SCORE
from campusmart.operators.joins import flag_members, lookup
from campusmart.schemas import MASTER_KEYS
from campusmart.sources.catalog import Sources
from campusmart.sources.stored import StoredTable

# Maps each quarantine reason to the master table that is missing the key referenced by the grade's enrollment.
MISSING_REFERENCE_TABLES = {
    "no_student": "mahasiswa",
    "no_course": "mata_kuliah",
    "no_term": "tahun_akademik",
    "no_lecturer": "dosen",
}


class GradeValidationResult(NamedTuple):
    """The stored valid grades, and the stored invalid grades with their quarantine ``reasons``."""

    accepted: DataFrame
    quarantined: DataFrame


def _is_out_of_range(column: str, maximum: int) -> Column:
    return ~F.col(column).between(0, maximum)


def with_quarantine_reasons(grades: DataFrame, sources: Sources) -> DataFrame:
    """Add a ``reasons`` array of every check a grade fails. Null grade values and duplicate grades are allowed."""
    enrollments = sources["krs"]
    for table in MISSING_REFERENCE_TABLES.values():
        enrollments = flag_members(
            enrollments, sources[table], MASTER_KEYS[table], f"in_{table}"
        )
    violations = {
        "no_enrollment": F.isnull("in_mahasiswa"),
        **{
            reason: ~F.col(f"in_{table}")
            for reason, table in MISSING_REFERENCE_TABLES.items()
        },
        "before_enrollment": F.col("tgl_input") < F.col("tanggal_krs"),
        "score_range": _is_out_of_range("nilai_angka", MAX_SCORE),
        "points_range": _is_out_of_range("bobot_nilai", MAX_POINTS),
        "gpa_range": _is_out_of_range("ip_semester", MAX_POINTS)
        | _is_out_of_range("ipk_kumulatif", MAX_POINTS),
    }
    reasons = F.array_remove(
        F.array(
            *(
                F.when(condition, reason).otherwise("")
                for reason, condition in violations.items()
            )
        ),
        "",
    )
    return lookup(grades, enrollments, "id_krs").select(
        *grades.columns, reasons.alias("reasons")
    )


def validate_and_store_grades(
    grades: DataFrame, sources: Sources, path: str
) -> GradeValidationResult:
    """Validate the grades and write them to the ``outcome=accepted`` and ``outcome=quarantined`` partitions.

    Both partitions are written in one pass and published in one commit, so every grade is always in exactly one.
    """
    outcome = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    validated = with_quarantine_reasons(grades, sources).withColumn("outcome", outcome)
    table = StoredTable(
        grades.sparkSession, path, validated.schema, partition_by="outcome"
    )
    table.full_refresh(validated, allow_empty=True)
    stored = table.read()
    return GradeValidationResult(
        accepted=stored.filter(F.col("outcome") == "accepted").select(grades.columns),
        quarantined=stored.filter(F.col("outcome") == "quarantined").drop("outcome"),
    )
