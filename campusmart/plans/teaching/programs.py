"""Course and lecturer listings and enrollment rollups for study programs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import CANCELLED
from campusmart.operators.aggregates import collect_sorted_list, aggregate_by
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.operators.ordering import assign_row_numbers
from campusmart.operators.projections import fill_defaults
from campusmart.plans.records import with_credits


def members(programs: DataFrame, courses: DataFrame, lecturers: DataFrame) -> DataFrame:
    """Return each program with sorted arrays of all its course and lecturer IDs.

    Each array is a single value and must fit in a task's memory. Use ``paginate_program_members`` if it might not.
    """
    course_lists = collect_sorted_list(courses, ["id_prodi"], "id_mk", "course_ids")
    lecturer_lists = collect_sorted_list(
        lecturers, ["id_prodi"], "id_dosen", "lecturer_ids"
    )
    with_courses = programs.select("id_prodi", "nama_prodi").join(
        course_lists, "id_prodi", "left"
    )
    return fill_defaults(
        with_courses.join(lecturer_lists, "id_prodi", "left"),
        {"course_ids": [], "lecturer_ids": []},
    )


def paginate_program_members(
    programs: DataFrame, courses: DataFrame, lecturers: DataFrame, page_size: int
) -> DataFrame:
    """Split each program's course and lecturer IDs into numbered pages, so no row or task has to hold a whole program."""
    group_keys = ["id_prodi", "kind"]
    course_ids = courses.select(
        "id_prodi", F.lit("course").alias("kind"), F.col("id_mk").alias("member")
    )
    lecturer_ids = lecturers.select(
        "id_prodi", F.lit("lecturer").alias("kind"), F.col("id_dosen").alias("member")
    )
    numbered = assign_row_numbers(
        course_ids.unionByName(lecturer_ids), [*group_keys, "member"], "number"
    )
    with_offsets = join_many_to_one(
        numbered, aggregate_by(numbered, group_keys, first=F.min("number")), group_keys
    )
    with_page_numbers = with_offsets.withColumn(
        "page_no", F.expr(f"(number - first) div {page_size:d} + 1")
    )
    pages = collect_sorted_list(
        with_page_numbers, [*group_keys, "page_no"], "member", "member_ids"
    )
    return join_many_to_one(pages, programs.select("id_prodi"), "id_prodi", "left_semi")


def rollup_enrollments(
    enrollments: DataFrame, courses: DataFrame, programs: DataFrame, terms: DataFrame
) -> DataFrame:
    """Roll up enrollments, credits and exact distinct student counts by faculty, program and year.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with null keys. Rows are
    pre-aggregated per student, program and year, so the rollup expands those rows rather than every enrollment.
    """
    term_years = terms.select("id_ta", F.col("tahun_mulai").alias("tahun_akademik"))
    additive_measures = {
        "enrollments": F.count("id_krs"),
        "cancelled": F.count_if(F.col("status_krs") == CANCELLED),
        "credits": F.sum("sks"),
    }
    enriched = lookup(
        with_credits(enrollments, courses, "id_prodi"), term_years, "id_ta"
    )
    per_student = aggregate_by(
        enriched, ["id_prodi", "tahun_akademik", "id_mhs"], **additive_measures
    )
    rollup_keys = ["id_fakultas", "id_prodi", "tahun_akademik"]
    grouped = lookup(
        per_student, programs.select("id_prodi", "id_fakultas"), "id_prodi"
    ).rollup(*rollup_keys)
    return grouped.agg(
        (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in additive_measures),
        F.count_distinct("id_mhs").alias("students"),
    ).select("depth", *rollup_keys, *additive_measures, "students")
