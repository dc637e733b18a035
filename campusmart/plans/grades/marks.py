"""Recompute letter grades, grade points and GPAs from the raw grade records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import score_to_grade
from campusmart.functions.numbers import to_fixed_point, round_quotient
from campusmart.operators.joins import lookup
from campusmart.operators.ordering import add_running_sums
from campusmart.plans.records import TERM_ORDER, graded, with_credits
from campusmart.sources.scratch import save

# Sentinel greater than any real year, so that unknown terms sort last.
_UNKNOWN_YEAR = 2**31


def regrade_to_standard_scale(grades: DataFrame) -> DataFrame:
    """Map each score to a standard-scale letter and grade points, flagging points that differ from the lecturer's."""
    regraded = grades.withColumns(score_to_grade(F.col("nilai_angka")))
    points_changed = ~F.col("points").eqNullSafe(F.col("bobot_nilai"))
    return regraded.select(
        "id_nilai", "letter", "points", points_changed.alias("points_changed")
    )


def compute_running_gpas(
    grades: DataFrame, enrollments: DataFrame, courses: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the student's running credit-weighted term GPA and cumulative GPA for each grade.

    Failed courses, retakes and repeated grades are all included, and null grade points count as 0.
    """
    calendar = terms.select("id_ta", F.col("tahun_mulai").cast("long"), "semester")
    enriched_enrollments = lookup(
        with_credits(enrollments, courses),
        calendar,
        "id_ta",
        {"tahun_mulai": _UNKNOWN_YEAR, "semester": 0},
    )
    sort_keys = ["id_mhs", *TERM_ORDER, "id_nilai"]
    weighted_points = F.coalesce(to_fixed_point("bobot_nilai", 2), F.lit(0)) * F.col(
        "sks"
    )
    weighted_grades = graded(grades, enriched_enrollments).select(
        *sort_keys, weighted_points.alias("points"), "sks"
    )

    partition_keys = {"term": sort_keys[:-1], "cumulative": sort_keys[:1]}
    materialized = save(weighted_grades, "weighted-grades")
    running_sums = add_running_sums(
        materialized.rows,
        sort_keys,
        ["points", "sks"],
        partition_keys,
        materialized.row_count,
    )
    gpa_columns = (
        round_quotient(
            F.col(f"{scope}_points"), F.greatest(f"{scope}_sks", F.lit(1)), 2
        ).alias(f"{scope}_gpa")
        for scope in partition_keys
    )
    return running_sums.select("id_nilai", "id_mhs", "id_ta", *gpa_columns)
