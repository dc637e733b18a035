"""Standard formats for student numbers, lecturer numbers, course codes and course titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusmart.functions.text import zero_pad

STUDENT_NUMBER_PREFIX = "A"
LECTURER_NUMBER_BASE = 1_000_000_000


def student_number(
    entry_year: Column, program_id: Column, student_id: Column
) -> Column:
    """Format a student number, e.g. A21030042 for student 42, who entered program 3 in 2021."""
    year = F.pmod(entry_year, F.lit(100))
    return F.concat(
        F.lit(STUDENT_NUMBER_PREFIX),
        zero_pad(year, 2),
        zero_pad(program_id, 2),
        zero_pad(student_id, 4),
    )


def lecturer_number(lecturer_id: Column) -> Column:
    """Format a lecturer number, e.g. 1000000042 for lecturer 42. Uses decimals so 64-bit IDs cannot overflow."""
    return zero_pad(lecturer_id.cast("decimal(20,0)") + LECTURER_NUMBER_BASE, 10)


def course_code(program_code: Column, course_id: Column) -> Column:
    """Format a course code, e.g. BIO042 for course 42 of program BIO2."""
    return F.concat(F.substring(program_code, 1, 3), zero_pad(course_id, 3))


def course_title(name: Column, program_code: Column) -> Column:
    """Like 'Genetika (BIO2)'."""
    return F.concat(name, F.lit(" ("), program_code, F.lit(")"))
