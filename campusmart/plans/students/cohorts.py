"""Student outcomes aggregated by cohort (program and entry year), admission route and feeder school."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmart.functions.academic import (
    DROPPED_OUT,
    GRADUATED,
    ON_TIME_GRADUATION_TERMS,
)
from campusmart.functions.numbers import exact_mean, round_quotient
from campusmart.functions.text import normalize_text, strip
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.operators.projections import fill_defaults
from campusmart.plans.records import approved, count_enrolled_terms, with_school_rating

COHORT_KEYS = ["id_prodi", "tahun_masuk"]


def compute_graduation_rates(
    students: DataFrame,
    enrollments: DataFrame,
    max_terms: int = ON_TIME_GRADUATION_TERMS,
) -> DataFrame:
    """Compute graduate, on-time graduate and dropout counts and the median terms to graduate for each cohort.

    The median is exact. Its aggregation buffer holds one count per distinct value rather than one entry per student.
    """
    outcomes = students.join(
        count_enrolled_terms(enrollments), "id_mhs", "left"
    ).withColumn("status", normalize_text("status_mhs"))
    is_graduated = F.col("status") == GRADUATED
    on_time_count = F.count_if(is_graduated & (F.col("terms") <= max_terms))
    return aggregate_by(
        fill_defaults(outcomes, {"terms": 0}),
        COHORT_KEYS,
        students=F.count("*"),
        graduated=F.count_if(is_graduated),
        on_time=on_time_count,
        dropped_out=F.count_if(F.col("status") == DROPPED_OUT),
        on_time_pct=round_quotient(on_time_count * 10_000, F.count("*"), 2),
        median_terms=F.median(F.when(is_graduated, F.col("terms"))),
    )


def retention(
    students: DataFrame, enrollments: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute retention per cohort and year since entry, with counts of students enrolled and continuing from the prior year."""
    year = F.col("tahun_mulai")
    active_years = (
        join_many_to_one(approved(enrollments), terms, "id_ta")
        .select("id_mhs", year)
        .distinct()
    )
    active_years = active_years.withColumn(
        "continues",
        F.lag(year).over(Window.partitionBy("id_mhs").orderBy(year)) == year - 1,
    )
    counts = aggregate_by(
        active_years.join(students, "id_mhs"),
        [*COHORT_KEYS, "tahun_mulai"],
        enrolled=F.count("*"),
        continued=F.count_if("continues"),
    )

    all_years = terms.agg(F.collect_set(year)).scalar()
    cohort_years = aggregate_by(
        students, COHORT_KEYS, cohort_size=F.count("*")
    ).withColumn("years", all_years)
    cohort_years = cohort_years.withColumn("tahun_mulai", F.explode("years")).filter(
        year >= F.col("tahun_masuk")
    )
    filled = fill_defaults(
        cohort_years.join(counts, [*COHORT_KEYS, "tahun_mulai"], "left"),
        {"enrolled": 0, "continued": 0},
    )
    return filled.select(
        *COHORT_KEYS,
        (year - F.col("tahun_masuk")).alias("years_since_entry"),
        "cohort_size",
        "enrolled",
        "continued",
        (F.col("enrolled") / F.col("cohort_size")).alias("retention"),
    )


def rank_top_students(students: DataFrame, gpas: DataFrame, max_rank: int) -> DataFrame:
    """Return the students ranked up to ``max_rank`` by GPA in each cohort. Ties share a rank.

    Ranks are computed on the cohort's GPA histogram (at most 4,000 distinct values) to avoid sorting student rows.
    """
    student_gpas = students.join(gpas, "id_mhs").select("id_mhs", *COHORT_KEYS, "gpa")
    cohort_window = Window.partitionBy(*COHORT_KEYS)
    higher_gpa_count = F.sum("tied").over(cohort_window.orderBy(F.desc("gpa"))) - F.col(
        "tied"
    )
    gpa_ranks = aggregate_by(
        student_gpas, [*COHORT_KEYS, "gpa"], tied=F.count("*")
    ).select(
        *COHORT_KEYS,
        "gpa",
        (higher_gpa_count + 1).alias("place"),
        F.sum("tied").over(cohort_window).alias("ranked_students"),
    )
    gpa_ranks = gpa_ranks.filter(F.col("place") <= max_rank).withColumn(
        "place", F.col("place").cast("int")
    )
    return join_many_to_one(student_gpas, gpa_ranks, [*COHORT_KEYS, "gpa"])


def build_admission_funnel(
    applications: DataFrame, enrollments: DataFrame, students: DataFrame
) -> DataFrame:
    """Count applications, applicants, and accepted, enrolled and graduated applicants per term and normalized route."""
    applicants = aggregate_by(
        applications.withColumn("route", normalize_text("jalur_masuk")),
        ["id_ta", "route", "id_mhs"],
        applications=F.count("*"),
        is_accepted=F.bool_or("status_diterima"),
    )
    enrolled_students = (
        approved(enrollments)
        .select("id_mhs")
        .distinct()
        .join(students, "id_mhs", "left")
    )
    outcomes = enrolled_students.select(
        "id_mhs",
        normalize_text("status_mhs").eqNullSafe(GRADUATED).alias("has_graduated"),
    )
    is_accepted = F.col("is_accepted")
    return aggregate_by(
        lookup(applicants, outcomes, "id_mhs"),
        ["id_ta", "route"],
        applications=F.sum("applications"),
        applicants=F.count("*"),
        accepted=F.count_if(is_accepted),
        enrolled=F.count_if(is_accepted & F.col("has_graduated").isNotNull()),
        graduated=F.count_if(is_accepted & F.col("has_graduated")),
    )


def summarize_feeder_schools(
    students: DataFrame, gpas: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return each feeder school's accreditation rating, its student, graduate and dropout counts, and mean GPA."""
    normalized = students.select(
        "id_mhs",
        strip("nama_sma_asal").alias("nama_sma_asal"),
        normalize_text("status_mhs").alias("status"),
    )
    measures = {
        "students": F.count("*"),
        "graduated": F.count_if(F.col("status") == GRADUATED),
        "dropped_out": F.count_if(F.col("status") == DROPPED_OUT),
        "mean_gpa": exact_mean("gpa", 3),
    }
    alumni = normalized.filter(F.col("nama_sma_asal") != "").join(
        gpas, "id_mhs", "left"
    )
    school_stats = with_school_rating(
        aggregate_by(alumni, ["nama_sma_asal"], **measures), schools
    )
    return school_stats.select(
        F.col("nama_sma_asal").alias("school_name"), "akreditasi", *measures
    )
