"""Registrar reports: entry terms, study plans, standard codes, audit samples and scenario labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.functions import codes
from campusmart.functions.academic import term_date
from campusmart.functions.draws import weighted_choice
from campusmart.functions.text import map_labels
from campusmart.operators.aggregates import first_per_key, aggregate_by, union_all
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.operators.ordering import assign_row_numbers, sample_per_group
from campusmart.plans.records import TERM_ORDER
from campusmart.plans.students.cohorts import COHORT_KEYS

# Number of terms in a study plan by status (exact match), with a default for any other status.
PLANNED_TERMS = {"Lulus": 9, "DO": 4}
DEFAULT_PLANNED_TERMS = 6

# Sampling weights for scenario labels. Status weights apply to students who entered before RECENT_ENTRY_YEAR;
# all other students are labeled active.
ROUTE_WEIGHTS = {"SNBP": 0.30, "SNBT": 0.40, "Mandiri": 0.25, "Beasiswa": 0.05}
STATUS_WEIGHTS = {"Aktif": 0.50, "Lulus": 0.40, "DO": 0.05, "Cuti": 0.05}
RECENT_ENTRY_YEAR = 2022


def get_entry_term(students: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the first (odd) semester of each student's entry year, or null if none exists. Ties go to the lowest term ID."""
    odd_terms = first_per_key(
        terms.filter(F.col("semester") == 1), ["tahun_mulai"], ["id_ta"]
    )
    entry_terms = odd_terms.select(
        F.col("tahun_mulai").alias("tahun_masuk"), "id_ta", "kode_ta"
    )
    return lookup(students.select("id_mhs", "tahun_masuk"), entry_terms, "tahun_masuk")


def get_planned_term_count(status: Column) -> Column:
    """Return the number of terms in the study plan for the given student status."""
    return F.coalesce(map_labels(status, PLANNED_TERMS), F.lit(DEFAULT_PLANNED_TERMS))


def get_first_eligible_terms(
    students: DataFrame, terms: DataFrame, n: Column | int, *extra_cols: str
) -> DataFrame:
    """Return each student's first ``n`` terms starting in or after their entry year, numbered chronologically.

    Terms are numbered once and each entry year is mapped to its first eligible term. A student's terms are offsets
    from that number, which avoids cross joining students with terms. ``extra_cols`` may come from either input.
    """
    calendar = assign_row_numbers(terms, TERM_ORDER, "term_seq")
    term_years = calendar.select(F.col("tahun_mulai").alias("tahun_masuk"), "term_seq")
    years = students.select("tahun_masuk").unionByName(
        term_years, allowMissingColumns=True
    )
    year_desc_window = Window.orderBy(F.desc("tahun_masuk"))
    first_terms = aggregate_by(
        years, ["tahun_masuk"], first=F.min(F.min("term_seq")).over(year_desc_window)
    )

    study_plans = join_many_to_one(
        students.withColumn("wanted", F.lit(n)), first_terms.dropna(), "tahun_masuk"
    )
    exploded = study_plans.filter(F.col("wanted") > 0).withColumn(
        "term_no", F.explode(F.sequence(F.lit(1), "wanted"))
    )
    student_terms = exploded.withColumn(
        "term_seq", F.col("first") + F.col("term_no") - 1
    )
    return join_many_to_one(student_terms, calendar, "term_seq").select(
        "id_mhs", "id_ta", "term_no", *extra_cols
    )


def compute_nominal_dates(enrollments: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each enrollment's nominal registration date and the number of days from it to the actual date."""
    nominal_date = term_date(
        F.col("tahun_mulai"), F.col("semester"), F.dayofmonth("tanggal_krs")
    )
    with_dates = lookup(enrollments, terms, "id_ta").withColumn(
        "nominal_date", nominal_date
    )
    return with_dates.select(
        "id_krs",
        "nominal_date",
        F.datediff("tanggal_krs", "nominal_date").alias("days_after"),
    )


def generate_standard_codes(
    students: DataFrame, lecturers: DataFrame, courses: DataFrame, programs: DataFrame
) -> DataFrame:
    """Generate a standard ``code`` for every student, lecturer and course, and a standard ``title`` for each course."""

    def select_codes(
        df: DataFrame, kind: str, id_col: str, code: Column, title: Column | None = None
    ) -> DataFrame:
        return df.select(F.lit(kind), id_col, code, F.lit(title)).toDF(
            "kind", "source_id", "code", "title"
        )

    program_code = F.col("kode_prodi")
    student_code = codes.student_number(
        F.col("tahun_masuk"), F.col("id_prodi"), F.col("id_mhs")
    )
    course_cols = codes.course_code(program_code, F.col("id_mk")), codes.course_title(
        F.col("nama_mk"), program_code
    )
    return union_all(
        [
            select_codes(students, "student", "id_mhs", student_code),
            select_codes(
                lecturers,
                "lecturer",
                "id_dosen",
                codes.lecturer_number(F.col("id_dosen")),
            ),
            select_codes(
                lookup(courses, programs, "id_prodi"), "course", "id_mk", *course_cols
            ),
        ]
    )


def sample_cohorts(students: DataFrame, per_cohort: int, seed: int) -> DataFrame:
    """Return a deterministic sample of students from each cohort, with the cohort size."""
    cohort_students = students.select("id_mhs", *COHORT_KEYS)
    sampled = sample_per_group(cohort_students, COHORT_KEYS, "id_mhs", per_cohort, seed)
    cohort_sizes = aggregate_by(cohort_students, COHORT_KEYS, group_size=F.count("*"))
    return sampled.join(cohort_sizes, COHORT_KEYS).select(
        *cohort_students.columns, "group_size"
    )


def generate_scenario_labels(students: DataFrame, seed: int) -> DataFrame:
    """Assign each student a weighted random admission ``route`` and ``status``, independent of their actual values."""
    is_recent = F.col("tahun_masuk") >= RECENT_ENTRY_YEAR
    status_weights = {
        status: F.when(is_recent, float(status == "Aktif")).otherwise(weight)
        for status, weight in STATUS_WEIGHTS.items()
    }
    return students.select(
        "id_mhs",
        "tahun_masuk",
        weighted_choice("id_mhs", ROUTE_WEIGHTS, seed, "route").alias("route"),
        weighted_choice("id_mhs", status_weights, seed, "status").alias("status"),
    )
