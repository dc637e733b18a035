"""The university's business rules for terms, grades, graduation and economic tiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusmart.functions.numbers import nan_to_null
from campusmart.functions.text import normalize_text, map_labels
from campusmart.schemas import POINTS

# Enrollment statuses, followed by normalized (stripped and lowercased) student statuses.
APPROVED = "Disetujui"
CANCELLED = "Dibatalkan"
GRADUATED = "lulus"
DROPPED_OUT = "do"

PASSING_POINTS = 1
ON_TIME_GRADUATION_TERMS = 8
DEFAULT_CREDITS = 3
MAX_SCORE = 100
MAX_POINTS = 4

# Default rating for schools missing from the ministry's lists.
UNACCREDITED_SCHOOL = "Tidak Terakreditasi"

# Labels for the odd and even semesters. Short terms have no label.
SEMESTER_LABELS = {1: "Ganjil", 2: "Genap"}

# Economic tiers, highest first, with their monthly minimum wage thresholds in rupiah, followed by the fallback tier.
WAGE_TIERS = {"Tinggi": 3_500_000, "Menengah": 2_500_000}
LOWEST_WAGE_TIER = "Rendah"

# The standard grading scale, highest first: (minimum score, letter, grade points).
GRADE_SCALE = (
    (85, "A", 4.0),
    (80, "A-", 3.7),
    (75, "B+", 3.3),
    (70, "B", 3.0),
    (65, "B-", 2.7),
    (60, "C+", 2.3),
    (55, "C", 2.0),
    (45, "D", 1.0),
    (0, "E", 0.0),
)

# Registration is in August for the odd semester and in February otherwise, and closes on the 20th.
ODD_TERM_MONTH = 8
OTHER_TERM_MONTH = 2
LAST_REGISTRATION_DAY = 20


def term_attributes(year: Column, semester: Column) -> dict[str, Column]:
    """Return a term's descriptive columns, such as the period label 'Semester Ganjil 2020/2021'."""
    label = map_labels(semester, SEMESTER_LABELS)
    academic_year = F.concat(
        year.cast("string"), F.lit("/"), (year.cast("long") + 1).cast("string")
    )
    return {
        "label_semester": label,
        "kuartal": 2 * semester - 1,
        "tahun_ajaran": academic_year,
        "periode_label": F.concat(F.lit("Semester "), label, F.lit(" "), academic_year),
    }


def term_date(year: Column, semester: Column, day: Column) -> Column:
    """Return the nominal registration date, or null if the year is outside 1 to 9999.

    The date always falls in the academic year's starting year, so the even term is dated before the odd one.
    Never use it to sort terms.
    """
    month = F.when(semester == 1, ODD_TERM_MONTH).otherwise(OTHER_TERM_MONTH)
    return F.when(
        year.between(1, 9999),
        F.make_date(year, month, F.least(day, F.lit(LAST_REGISTRATION_DAY))),
    )


def wage_tier(wage: Column, tiers: Mapping[str, int] = WAGE_TIERS) -> Column:
    """Return the highest tier whose threshold the wage meets. A null wage maps to the lowest tier."""
    return F.coalesce(
        *(F.when(wage >= min_wage, tier) for tier, min_wage in tiers.items()),
        F.lit(LOWEST_WAGE_TIER),
    )


def score_to_grade(score: Column) -> dict[str, Column]:
    """Map a score to its ``letter`` and ``points`` on the standard scale. Missing or negative scores give null."""
    score = nan_to_null(score)
    return {
        "letter": F.coalesce(
            *(F.when(score >= cutoff, letter) for cutoff, letter, _ in GRADE_SCALE)
        ),
        "points": F.coalesce(
            *(
                F.when(score >= cutoff, F.lit(points).cast(POINTS))
                for cutoff, _, points in GRADE_SCALE
            )
        ),
    }


def is_valid_grade(grade: Column, maximum: int) -> Column:
    """Check that a grade is in (0, maximum]. Zero is a sentinel for a missing grade."""
    return (grade > 0) & (grade <= maximum)


def pass_flag(points: Column, minimum: float = PASSING_POINTS) -> Column:
    """Return 1 if the grade points meet the minimum, otherwise 0. Null and NaN count as failing."""
    return F.when((points >= minimum) & ~F.isnan(points), 1).otherwise(0)


def on_time_flag(
    terms: Column, status: Column, max_terms: int = ON_TIME_GRADUATION_TERMS
) -> Column:
    """Return 1 for a graduate who enrolled in at most ``max_terms`` terms, otherwise 0."""
    return F.when(
        (terms <= max_terms) & (normalize_text(status) == GRADUATED), 1
    ).otherwise(0)
