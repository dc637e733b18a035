"""Lecturer workload, grading backlog and grading bias, based on approved enrollments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.numbers import to_fixed_point
from campusmart.operators.aggregates import count_distinct_per_group, aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.plans.records import (
    approved,
    join_final_grades,
    filter_valid_scores,
    with_credits,
)
from campusmart.sources.scratch import save

_LECTURER_TERM_KEYS = ["id_dosen", "id_ta"]


def compute_grading_backlog(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Summarize enrollments without grade points per lecturer and term, including their earliest filing date."""
    graded_ids = (
        grades.dropna(subset="bobot_nilai")
        .select("id_krs", F.lit(True).alias("marked"))
        .distinct()
    )
    is_ungraded = F.isnull("marked")
    backlog = aggregate_by(
        approved(enrollments).join(graded_ids, "id_krs", "left"),
        _LECTURER_TERM_KEYS,
        enrollments=F.count("*"),
        unmarked=F.count_if(is_ungraded),
        students_waiting=F.count_distinct(F.when(is_ungraded, F.col("id_mhs"))),
        oldest_filed=F.min(F.when(is_ungraded, F.col("tanggal_krs"))),
    )
    return backlog.filter(F.col("unmarked") > 0)


def compute_workload(
    enrollments: DataFrame, lecturers: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute courses, students and student credits per known lecturer and term, along with the program median.

    The median is exact. Its aggregation buffer holds one count per distinct workload, not one entry per lecturer.
    """
    approved_enrollments = approved(enrollments)
    classes = with_credits(
        count_distinct_per_group(
            approved_enrollments, [*_LECTURER_TERM_KEYS, "id_mk"], "id_mhs", "seats"
        ),
        courses,
    )
    workloads = aggregate_by(
        classes,
        _LECTURER_TERM_KEYS,
        courses=F.count("*"),
        student_credits=F.sum(F.expr("seats * sks")),
    )
    workloads = workloads.join(
        count_distinct_per_group(
            approved_enrollments, _LECTURER_TERM_KEYS, "id_mhs", "students"
        ),
        _LECTURER_TERM_KEYS,
    )
    workloads = save(
        join_many_to_one(
            workloads, lecturers.select("id_dosen", "id_prodi"), "id_dosen"
        ),
        "loads",
    ).rows
    medians = aggregate_by(
        workloads, ["id_prodi", "id_ta"], program_median=F.median("student_credits")
    )
    return join_many_to_one(workloads, medians, ["id_prodi", "id_ta"]).select(
        *_LECTURER_TERM_KEYS,
        "id_prodi",
        "courses",
        "students",
        "student_credits",
        "program_median"
    )


def compute_grading_bias(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Compare each lecturer's mean final score with the peer mean for the same courses and terms.

    The peer mean is derived by subtracting the lecturer's totals from the course totals, avoiding an enrollment self-join.
    """
    offering_keys = ["id_mk", "id_ta"]
    final_scores = filter_valid_scores(
        join_final_grades(grades, approved(enrollments), "nilai_angka")
    )
    class_totals = aggregate_by(
        final_scores,
        [*offering_keys, "id_dosen"],
        n=F.count("*"),
        total=F.sum(to_fixed_point("nilai_angka", 2)),
    )
    offering_totals = aggregate_by(
        class_totals, offering_keys, all_n=F.sum("n"), all_total=F.sum("total")
    )
    classes_with_peers = join_many_to_one(
        class_totals, offering_totals, offering_keys
    ).filter(F.col("all_n") > F.col("n"))
    peer_score = (F.col("all_total") - F.col("total")) / (F.col("all_n") - F.col("n"))
    return aggregate_by(
        classes_with_peers,
        ["id_dosen"],
        compared=F.sum("n"),
        own_mean=F.sum("total") / (100 * F.sum("n")),
        peer_mean=F.sum(peer_score * F.col("n")) / (100 * F.sum("n")),
    )
