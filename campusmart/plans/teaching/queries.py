"""Entry points that run the teaching analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from campusmart.plans.teaching import courses, lecturers, programs, timetabling
from campusmart.sources.catalog import Sources


def grading_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize approved enrollments that are still ungraded, per lecturer and term."""
    sources = Sources(spark, source_dir)
    return lecturers.compute_grading_backlog(sources["krs"], sources["nilai_mahasiswa"])


def lecturer_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lecturer's workload per term, along with the program median."""
    sources = Sources(spark, source_dir)
    return lecturers.compute_workload(
        sources["krs"], sources["dosen"], sources["mata_kuliah"]
    )


def lecturer_grading_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each lecturer's mean score with the peer mean for the same courses and terms."""
    sources = Sources(spark, source_dir)
    return lecturers.compute_grading_bias(sources["krs"], sources["nilai_mahasiswa"])


def hardest_courses(
    spark: SparkSession, source_dir: str, places: int = 5, min_graded: int = 20
) -> DataFrame:
    """Return the courses with the highest failure rate in each program."""
    sources = Sources(spark, source_dir)
    return courses.rank_hardest_courses(
        sources["krs"],
        sources["nilai_mahasiswa"],
        sources["mata_kuliah"],
        places,
        min_graded,
    )


def grade_distribution_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count final letter grades per course and term, pivoted to one column per letter."""
    sources = Sources(spark, source_dir)
    return courses.pivot_letter_grades(sources["krs"], sources["nilai_mahasiswa"])


def program_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each program's course and lecturer IDs as two arrays."""
    sources = Sources(spark, source_dir)
    return programs.members(
        sources["program_studi"], sources["mata_kuliah"], sources["dosen"]
    )


def program_member_pages(
    spark: SparkSession, source_dir: str, page_size: int = 100
) -> DataFrame:
    """Return each program's course and lecturer IDs, paginated to support programs of any size."""
    sources = Sources(spark, source_dir)
    return programs.paginate_program_members(
        sources["program_studi"], sources["mata_kuliah"], sources["dosen"], page_size
    )


def enrollment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate enrollments, credits and distinct students by faculty, program and year, with subtotals."""
    sources = Sources(spark, source_dir)
    return programs.rollup_enrollments(
        sources["krs"],
        sources["mata_kuliah"],
        sources["program_studi"],
        sources["tahun_akademik"],
    )


def course_bundles(
    spark: SparkSession, source_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Return the pairs and triples of courses that students frequently take in the same term."""
    return timetabling.find_frequent_course_sets(
        Sources(spark, source_dir)["krs"], min_baskets
    )


def exam_scheduling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each term's classes into groups with no students in common, so their exams can be scheduled independently."""
    return timetabling.find_exam_groups(Sources(spark, source_dir)["krs"])
