"""Academic record transformations shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import (
    APPROVED,
    DEFAULT_CREDITS,
    MAX_POINTS,
    MAX_SCORE,
    UNACCREDITED_SCHOOL,
    is_valid_grade,
)
from campusmart.operators.aggregates import count_distinct_per_group, last_per_key
from campusmart.operators.joins import (
    enrich_external,
    join_transactions,
    lookup,
    lookup_by_name,
)

# IDs are not chronological. Use these sort keys to order grades by entry date and terms by academic calendar.
ENTRY_ORDER = ("tgl_input", "id_nilai")
TERM_ORDER = ("tahun_mulai", "semester", "id_ta")

# Reference year for the minimum wage used in tiers and analyses.
WAGE_YEAR = 2026


def approved(enrollments: DataFrame) -> DataFrame:
    """Filter to approved enrollments, excluding pending and cancelled ones."""
    return enrollments.filter(F.col("status_krs") == APPROVED)


def graded(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Join grades to their enrollments, dropping grades with no matching enrollment."""
    return join_transactions(grades, enrollments, "id_krs", spread_by="id_nilai")


def final_grades(grades: DataFrame, *grade_cols: str) -> DataFrame:
    """Return ``grade_cols`` from each enrollment's latest grade, which supersedes all earlier ones."""
    return last_per_key(
        grades.select("id_krs", *ENTRY_ORDER, *grade_cols), ["id_krs"], ENTRY_ORDER
    )


def join_final_grades(
    grades: DataFrame, enrollments: DataFrame, *grade_cols: str
) -> DataFrame:
    """Join each graded enrollment to its final grade. The join has no key skew and reuses the deduplication shuffle."""
    return join_transactions(final_grades(grades, *grade_cols), enrollments, "id_krs")


def filter_valid_scores(grades: DataFrame) -> DataFrame:
    """Drop grades whose score is missing or out of range."""
    return grades.filter(is_valid_grade(F.col("nilai_angka"), MAX_SCORE))


def scores(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Join grades with a valid score to their enrollments, without deduplicating per enrollment."""
    return graded(filter_valid_scores(grades), enrollments)


def get_latest_gpa(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return each student's latest valid cumulative GPA as ``gpa``."""
    valid_grades = graded(
        grades.filter(is_valid_grade(F.col("ipk_kumulatif"), MAX_POINTS)), enrollments
    )
    gpas = valid_grades.select(
        "id_mhs", *ENTRY_ORDER, F.col("ipk_kumulatif").alias("gpa")
    )
    return last_per_key(gpas, ["id_mhs"], ENTRY_ORDER).select("id_mhs", "gpa")


def count_enrolled_terms(enrollments: DataFrame) -> DataFrame:
    """Count distinct ``terms`` per student. Cancelled and ungraded enrollments count because the term still elapsed."""
    return count_distinct_per_group(enrollments, ["id_mhs"], "id_ta", "terms")


def with_credits(df: DataFrame, courses: DataFrame, *extra_cols: str) -> DataFrame:
    """Add course credits as ``sks``, plus any ``extra_cols`` from ``courses``. Unknown courses get the default credits."""
    return lookup(
        df,
        courses.select("id_mk", "sks", *extra_cols),
        "id_mk",
        {"sks": DEFAULT_CREDITS},
    )


def get_latest_wages_by_province(raw_wages: DataFrame) -> DataFrame:
    """Deduplicate the wage file by province code, keeping the last row and dropping null codes."""
    valid_wages = raw_wages.filter(F.col("kode_provinsi").isNotNull())
    return last_per_key(valid_wages, ["kode_provinsi"], ["no_baris"]).drop("no_baris")


def with_home_wage(students: DataFrame, raw_wages: DataFrame) -> DataFrame:
    """Add the home province's minimum ``wage`` in millions of rupiah, or null if the province is not listed."""
    wage = (F.col(f"ump_{WAGE_YEAR}") / 1e6).alias("wage")
    wages = get_latest_wages_by_province(raw_wages).select(
        F.col("kode_provinsi").alias("kode_provinsi_asal"), wage
    )
    return enrich_external(students, wages, "kode_provinsi_asal")


def with_school_rating(
    df: DataFrame, schools: DataFrame, default_rating: str = UNACCREDITED_SCHOOL
) -> DataFrame:
    """Trim ``nama_sma_asal`` and add the ministry's ``akreditasi`` rating, since self-reported ratings are unreliable."""
    school_ratings = schools.withColumnRenamed("nama_sekolah", "nama_sma_asal")
    return lookup_by_name(
        df,
        school_ratings,
        "nama_sma_asal",
        "akreditasi",
        default_rating,
        order_by="no_baris",
    )
