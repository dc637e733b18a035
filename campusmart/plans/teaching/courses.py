"""Course outcome analyses, based on the final grades of approved enrollments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import PASSING_POINTS
from campusmart.functions.numbers import exact_share
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.ordering import top_n_per_group
from campusmart.plans.records import approved, final_grades, join_final_grades

# Letter grades from highest to lowest. Lecturers assign them on their own grading curves.
LETTER_GRADES = ("A", "AB", "B", "BC", "C", "D", "E")


def rank_hardest_courses(
    enrollments: DataFrame,
    grades: DataFrame,
    courses: DataFrame,
    top_n: int,
    min_graded: int,
) -> DataFrame:
    """Return each program's ``top_n`` courses by failure rate, among those with at least ``min_graded`` graded enrollments."""
    course_stats = aggregate_by(
        join_final_grades(grades, approved(enrollments), "bobot_nilai"),
        ["id_mk"],
        graded=F.count("bobot_nilai"),
        failed=F.count_if(F.col("bobot_nilai") < PASSING_POINTS),
    )
    eligible = course_stats.filter(F.col("graded") >= max(min_graded, 1)).join(
        courses, "id_mk"
    )
    order_by = [
        exact_share(F.col("failed"), F.col("graded")).desc(),
        F.desc("graded"),
        "id_mk",
    ]
    return top_n_per_group(eligible, ["id_prodi"], order_by, top_n, "place").select(
        "id_prodi",
        "place",
        "id_mk",
        "graded",
        "failed",
        (F.col("failed") / F.col("graded")).alias("fail_rate"),
    )


def pivot_letter_grades(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Count enrollments per course and term, with one column per final letter grade plus ``n_other`` and ``n_ungraded``."""
    enrollment_grades = approved(enrollments).join(
        final_grades(grades, "nilai_huruf"), "id_krs", "left"
    )
    letter_col = F.rtrim("nilai_huruf")
    return aggregate_by(
        enrollment_grades,
        ["id_mk", "id_ta"],
        **{
            f"n_{letter.lower()}": F.count_if(letter_col == letter)
            for letter in LETTER_GRADES
        },
        n_other=F.count("id_nilai") - F.count_if(letter_col.isin(*LETTER_GRADES)),
        n_ungraded=F.count_if(F.isnull("id_nilai")),
    )
