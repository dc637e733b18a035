"""Entry points for running student analyses on a directory of source tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.functions.draws import DEFAULT_SEED
from campusmart.operators.merges import get_current_rows
from campusmart.plans.changes import (
    CLOSING_DATE,
    MASTER_SNAPSHOT_DATE,
    get_latest_logged_states,
    get_logged_states,
    build_state_history,
)
from campusmart.plans.records import graded, get_latest_gpa
from campusmart.plans.students import cohorts, generation, progress, registry, status
from campusmart.plans.warehouse.model import Warehouse
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import new_scratch_path
from campusmart.sources.stored import StoredTable

_log = logging.getLogger(__name__)


def _states(sources: Sources, *extra_cols: str) -> DataFrame:
    logged_states = get_logged_states(
        sources["perubahan_master"], "mahasiswa", "status_mhs", *extra_cols
    )
    return build_state_history(sources["mahasiswa"], logged_states)


def student_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new students, status changes and rows that create no new version, per extract."""
    return status.count_status_transitions(_states(Sources(spark, source_dir)))


def pending_student_versions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run the student load, returning students whose latest change log row would create a new SCD Type 2 version.

    Without ``warehouse_dir``, compare against the master snapshot that a new warehouse would start from.
    """
    sources = Sources(spark, source_dir)
    if warehouse_dir is None:
        current_students = sources["mahasiswa"]
    else:
        current_versions = get_current_rows(
            Warehouse(spark, warehouse_dir)["dim_mahasiswa"]
        )
        current_students = current_versions.withColumnRenamed("id_mhs_sumber", "id_mhs")
    return status.find_pending_versions(
        get_latest_logged_states(sources["perubahan_master"], "mahasiswa"),
        current_students,
    )


def student_headcount_by_month(
    spark: SparkSession,
    source_dir: str,
    first: date = MASTER_SNAPSHOT_DATE,
    last: date = CLOSING_DATE,
) -> DataFrame:
    """Count students by program and status as of the first day of each month."""
    return status.compute_monthly_headcount(
        _states(Sources(spark, source_dir), "id_prodi"), first, last
    )


def grades_as_of_student_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each grade to the student version that was valid on its entry date (point-in-time join)."""
    sources = Sources(spark, source_dir)
    return status.join_grades_to_student_version(
        sources["nilai_mahasiswa"], sources["krs"], _states(sources)
    )


def student_term_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a periodic snapshot of each student's course load, results and cumulative credits per term."""
    sources = Sources(spark, source_dir)
    snapshot = progress.term_snapshot(
        sources["krs"],
        sources["nilai_mahasiswa"],
        sources["mata_kuliah"],
        sources["tahun_akademik"],
    )
    table = StoredTable(
        spark, output_dir or new_scratch_path(spark, "term-snapshot"), snapshot.schema
    )
    table.full_refresh(snapshot)
    return table.read()


def student_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each student's credits and GPA from their best attempts, plus failed courses not yet passed."""
    sources = Sources(spark, source_dir)
    return progress.build_transcripts(
        sources["mahasiswa"],
        sources["krs"],
        sources["nilai_mahasiswa"],
        sources["mata_kuliah"],
    )


def course_retakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize retake outcomes for each course a student failed on the first attempt."""
    sources = Sources(spark, source_dir)
    return progress.summarize_retakes(
        sources["krs"], sources["nilai_mahasiswa"], sources["tahun_akademik"]
    )


def study_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each student's enrollment history."""
    sources = Sources(spark, source_dir)
    return progress.breaks(sources["krs"], sources["tahun_akademik"])


def cohort_graduation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute graduation, on-time graduation and dropout metrics by program and entry year."""
    sources = Sources(spark, source_dir)
    return cohorts.compute_graduation_rates(sources["mahasiswa"], sources["krs"])


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fraction of each cohort enrolled in each year since entry."""
    sources = Sources(spark, source_dir)
    return cohorts.retention(
        sources["mahasiswa"], sources["krs"], sources["tahun_akademik"]
    )


def cohort_top_students(
    spark: SparkSession, source_dir: str, max_rank: int = 3
) -> DataFrame:
    """Return the top-ranked students in each cohort by latest GPA."""
    sources = Sources(spark, source_dir)
    return cohorts.rank_top_students(
        sources["mahasiswa"],
        get_latest_gpa(sources["nilai_mahasiswa"], sources["krs"]),
        max_rank,
    )


def admission_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the application-to-graduation funnel by term and admission route."""
    sources = Sources(spark, source_dir)
    return cohorts.build_admission_funnel(
        sources["pendaftaran"], sources["krs"], sources["mahasiswa"]
    )


def feeder_school_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize student outcomes by feeder school, with each school's accreditation rating."""
    sources = Sources(spark, source_dir)
    gpas = get_latest_gpa(sources["nilai_mahasiswa"], sources["krs"])
    return cohorts.summarize_feeder_schools(
        sources["mahasiswa"], gpas, sources["akreditasi_sma"]
    )


def student_entry_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first term of each student's entry year."""
    sources = Sources(spark, source_dir)
    return registry.get_entry_term(sources["mahasiswa"], sources["tahun_akademik"])


def first_eligible_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the terms in each student's study plan. The number of terms depends on the student's status."""
    sources = Sources(spark, source_dir)
    term_count = registry.get_planned_term_count(F.col("status_mhs"))
    return registry.get_first_eligible_terms(
        sources["mahasiswa"], sources["tahun_akademik"], term_count
    )


def nominal_registration_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each enrollment's nominal registration date from its term."""
    sources = Sources(spark, source_dir)
    return registry.compute_nominal_dates(sources["krs"], sources["tahun_akademik"])


def issue_standard_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate standard student and lecturer numbers, and standard course codes and titles."""
    sources = Sources(spark, source_dir)
    return registry.generate_standard_codes(
        sources["mahasiswa"],
        sources["dosen"],
        sources["mata_kuliah"],
        sources["program_studi"],
    )


def sample_students_per_cohort(
    spark: SparkSession, source_dir: str, per_cohort: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic audit sample, stratified by program and entry year."""
    return registry.sample_cohorts(
        Sources(spark, source_dir)["mahasiswa"], per_cohort, seed
    )


def assign_weighted_labels(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each student a seeded random admission route and status, for scenario analysis or data masking."""
    return registry.generate_scenario_labels(
        Sources(spark, source_dir)["mahasiswa"], seed
    )


def generate_study_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Write synthetic enrollments and grades for all students, then read them back and return them joined."""
    output_tables = Sources(
        spark, output_dir or new_scratch_path(spark, "study-records")
    )
    row_counts = generation.write_study_records(
        Sources(spark, source_dir), seed, run_date, output_tables.folder
    )
    for name, row_count in row_counts.items():
        _log.info("%s: %d rows stored", name, row_count)
    grade_cols = (
        "nilai_angka",
        "nilai_huruf",
        "bobot_nilai",
        "ip_semester",
        "ipk_kumulatif",
    )
    return graded(output_tables["nilai_mahasiswa"], output_tables["krs"]).select(
        "id_mhs", "id_ta", "id_mk", "id_dosen", *grade_cols
    )
