"""Per-student academic progress, derived from approved enrollments and final grades.

Window functions run after aggregation, on one row per known term, so window partitions stay small for every student.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.functions.academic import PASSING_POINTS, SEMESTER_LABELS
from campusmart.functions.numbers import to_fixed_point
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import (
    join_many_to_one,
    compute_join_ranges,
    join_transactions,
)
from campusmart.operators.ordering import assign_row_numbers
from campusmart.operators.projections import fill_defaults
from campusmart.plans.records import (
    ENTRY_ORDER,
    TERM_ORDER,
    approved,
    join_final_grades,
    with_credits,
)


def _is_passing() -> Column:
    return F.col("points") >= PASSING_POINTS


def _sum_passed_credits() -> Column:
    return F.sum(F.when(_is_passing(), F.col("sks")).otherwise(0))


def _weighted_mean_points() -> Column:
    """Return the credit-weighted mean of non-null grade points, or null if their total credits are not positive."""
    credits = F.sum(F.when(F.col("points").isNotNull(), F.col("sks")))
    return F.when(
        credits > 0, F.sum(to_fixed_point("points", 1) * F.col("sks")) / (10 * credits)
    )


def _get_course_attempts(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Deduplicate approved enrollments to one row per student, term and course, with the latest grade's ``points``."""
    approved_enrollments = approved(enrollments)
    grade_points = grades.select("id_krs", *ENTRY_ORDER, "bobot_nilai")
    joined = join_transactions(
        grade_points,
        approved_enrollments,
        "id_krs",
        "id_nilai",
        compute_join_ranges("id_krs", grade_points, approved_enrollments),
        how="right",
    )
    latest_grade = F.max(F.struct(*ENTRY_ORDER, "bobot_nilai"))
    return aggregate_by(
        joined, ["id_mhs", "id_ta", "id_mk"], points=latest_grade["bobot_nilai"]
    )


def term_snapshot(
    enrollments: DataFrame, grades: DataFrame, courses: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute each student's course load, results and cumulative credits earned for each known term."""
    term_totals = aggregate_by(
        with_credits(_get_course_attempts(enrollments, grades), courses),
        ["id_mhs", "id_ta"],
        courses=F.count("*"),
        credits_taken=F.sum("sks"),
        credits_passed=_sum_passed_credits(),
        term_gpa=_weighted_mean_points(),
    )
    cumulative_credits = F.sum("credits_passed").over(
        Window.partitionBy("id_mhs").orderBy(*TERM_ORDER)
    )
    return join_many_to_one(term_totals, terms, "id_ta").select(
        *term_totals.columns, cumulative_credits.alias("credits_to_date")
    )


def build_transcripts(
    students: DataFrame, enrollments: DataFrame, grades: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute each student's totals from their best attempt per course, and list failed courses not yet passed."""
    attempts = join_final_grades(grades, approved(enrollments), "bobot_nilai").dropna(
        subset="bobot_nilai"
    )
    best_attempts = aggregate_by(
        attempts, ["id_mhs", "id_mk"], points=F.max("bobot_nilai")
    )
    totals = aggregate_by(
        with_credits(best_attempts, courses),
        ["id_mhs"],
        courses=F.count("*"),
        credits_earned=_sum_passed_credits(),
        gpa=_weighted_mean_points(),
        failed_courses=F.sort_array(
            F.collect_list(F.when(~_is_passing(), F.col("id_mk")))
        ),
    )
    transcripts = students.select("id_mhs").join(totals, "id_mhs", "left")
    return fill_defaults(
        transcripts, {"courses": 0, "credits_earned": 0, "failed_courses": []}
    )


def summarize_retakes(
    enrollments: DataFrame, grades: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the attempt count and first passing attempt for each student and course failed on the first attempt."""
    attempts = join_many_to_one(
        _get_course_attempts(enrollments, grades).dropna(subset="points"),
        terms,
        "id_ta",
    )
    attempt_window = Window.partitionBy("id_mhs", "id_mk").orderBy(*TERM_ORDER)
    numbered_attempts = attempts.withColumns(
        {
            "attempt": F.row_number().over(attempt_window),
            "passed_at_once": F.first(_is_passing()).over(attempt_window),
        }
    )
    passing_attempt = F.when(_is_passing(), F.col("attempt"))
    return aggregate_by(
        numbered_attempts.filter(~F.col("passed_at_once")),
        ["id_mhs", "id_mk"],
        first_term=F.min_by("id_ta", "attempt"),
        attempts=F.count("*"),
        passing_attempt=F.min(passing_attempt),
        passing_term=F.min_by("id_ta", passing_attempt),
        best_points=F.max("points"),
    )


def breaks(enrollments: DataFrame, terms: DataFrame) -> DataFrame:
    """Find gaps between each student's attended regular terms, with the length of the preceding streak (gaps and islands)."""
    regular_terms = assign_row_numbers(
        terms.filter(F.col("semester").isin(*SEMESTER_LABELS)), TERM_ORDER, "term_no"
    )
    attended_terms = join_many_to_one(
        approved(enrollments).select("id_mhs", "id_ta").distinct(),
        regular_terms,
        "id_ta",
    )

    student_window = Window.partitionBy("id_mhs").orderBy("term_no")
    term_no = F.col("term_no")
    is_streak_start = ~F.lag(term_no).over(student_window).eqNullSafe(term_no - 1)
    term_gaps = attended_terms.withColumn(
        "run_start", F.when(is_streak_start, term_no)
    ).select(
        "id_mhs",
        F.col("id_ta").alias("last_term"),
        F.lead("id_ta").over(student_window).alias("return_term"),
        (F.lead(term_no).over(student_window) - term_no - 1)
        .cast("int")
        .alias("terms_missed"),
        (term_no - F.max("run_start").over(student_window) + 1)
        .cast("int")
        .alias("terms_before"),
    )
    return term_gaps.filter(F.col("terms_missed") > 0)
