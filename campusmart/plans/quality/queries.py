"""Queries that run data quality checks on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from campusmart.operators.aggregates import table_row_counts
from campusmart.plans.quality import audits, drift, matching
from campusmart.plans.quality.quarantine import validate_and_store_grades
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import new_scratch_path


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of each operational table, as a first sanity check after an extract."""
    sources = Sources(spark, source_dir)
    return table_row_counts({name: sources[name] for name in audits.OPERATIONAL_TABLES})


def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicates for each primary key, unique code and business key."""
    return audits.check_unique_keys(Sources(spark, source_dir))


def audit_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report nulls in each required column of the operational tables and their change log rows."""
    return audits.check_required_columns(Sources(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orphaned rows for each foreign key."""
    return audits.check_foreign_keys(Sources(spark, source_dir))


def audit_value_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report strings longer than the source schema allows and grades that are out of range."""
    return audits.check_value_limits(Sources(spark, source_dir))


def audit_all_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the uniqueness, not-null, foreign key and value limit audits together, scanning each source table once."""
    return audits.check_all_constraints(Sources(spark, source_dir))


def quarantine_grades(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid grades to separate partitions and return the invalid ones with all their reasons."""
    sources = Sources(spark, source_dir)
    output_path = output_dir or new_scratch_path(spark, "screened-grades")
    result = validate_and_store_grades(sources["nilai_mahasiswa"], sources, output_path)
    return result.quarantined.select("id_nilai", "id_krs", "reasons")


def audit_dimension_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report student and course dimension values that are out of date with the source."""
    sources = Sources(spark, source_dir)
    changes = sources["perubahan_master"]
    return drift.detect_student_drift(sources["mahasiswa"], changes).unionByName(
        drift.detect_course_drift(sources["mata_kuliah"], changes)
    )


def suggest_school_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the closest reference school for each school name with no match in the accreditation lookup."""
    sources = Sources(spark, source_dir)
    return matching.fuzzy_match_schools(sources["mahasiswa"], sources["akreditasi_sma"])


def duplicate_student_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clusters of student records that belong to the same person."""
    return matching.find_duplicate_students(Sources(spark, source_dir)["mahasiswa"])
