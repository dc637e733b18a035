"""Grade jobs that run on a directory of source tables.

The incremental jobs first load the rows dated before ``cutoff`` and then the later ones. They write their table to
``output_dir``, or to a scratch directory if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.functions.numbers import exact_sum
from campusmart.operators.aggregates import aggregate_by, union_all
from campusmart.operators.joins import lookup
from campusmart.operators.ordering import preview_top_n
from campusmart.plans.changes import MASTER_SNAPSHOT_DATE
from campusmart.plans.grades import marks
from campusmart.plans.grades.ledgers import (
    EnrollmentKeysTable,
    FinalGradesTable,
    FirstGradesTable,
)
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import new_scratch_path
from campusmart.sources.stored import StoredTable


def running_gpa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the running term GPA and cumulative GPA for each grade from grade points and credits."""
    sources = Sources(spark, source_dir)
    return marks.compute_running_gpas(
        sources["nilai_mahasiswa"],
        sources["krs"],
        sources["mata_kuliah"],
        sources["tahun_akademik"],
    )


def regrade_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regrade every score on the standard nine-step scale, flagging points that differ from the lecturer's curve."""
    return marks.regrade_to_standard_scale(
        Sources(spark, source_dir)["nilai_mahasiswa"]
    )


def preview_top_grades(
    spark: SparkSession, source_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` grades by score, newest first on ties, with the count of remaining rows."""
    sort_keys = [F.desc_nulls_last("nilai_angka"), F.desc("tgl_input"), "id_nilai"]
    top_grades = preview_top_n(
        Sources(spark, source_dir)["nilai_mahasiswa"], sort_keys, limit
    )
    return top_grades.select(
        "position", "id_nilai", "id_krs", "nilai_angka", "remaining_rows"
    )


def append_grade_batches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MASTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Append the pre-cutoff grades, an empty batch and the remaining grades, and summarize the table after each."""
    grades = Sources(spark, source_dir)["nilai_mahasiswa"]
    table = StoredTable(
        spark, output_dir or new_scratch_path(spark, "grades"), grades.schema
    )
    is_before_cutoff = F.col("tgl_input") < cutoff
    summaries = []
    for batch_no, batch_filter in enumerate(
        (is_before_cutoff, F.lit(False), ~is_before_cutoff), start=1
    ):
        rows_added = table.append_rows(grades.filter(batch_filter))
        aggregations = {
            "rows_total": F.count("*"),
            "score_sum": exact_sum("nilai_angka", 2),
        }
        summaries.append(
            aggregate_by(
                table.read(),
                [],
                batch_no=F.lit(batch_no),
                rows_added=F.lit(rows_added).cast("long"),
                **aggregations
            )
        )
    return union_all(summaries)


def insert_or_ignore_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MASTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Insert the pre-cutoff grades and then all grades, keeping only each enrolment's first complete grade."""
    grades = Sources(spark, source_dir)["nilai_mahasiswa"]
    target = FirstGradesTable(
        spark, output_dir or new_scratch_path(spark, "first-grades")
    )
    target.offer(grades.filter(F.col("tgl_input") < cutoff), batch_no=1)
    target.offer(grades, batch_no=2)
    return target.table.read().select(
        "id_krs", "id_nilai", "nilai_angka", "bobot_nilai", "batch_no"
    )


def merge_late_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MASTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Upsert late-arriving grades into the final grades table and return merge statistics per term."""
    sources = Sources(spark, source_dir)
    grades = sources["nilai_mahasiswa"]
    is_before_cutoff = F.col("tgl_input") < cutoff
    target = FinalGradesTable(
        spark, output_dir or new_scratch_path(spark, "final-grades")
    )
    target.load(grades.filter(is_before_cutoff), sources["krs"])
    upserted = target.merge(grades.filter(~is_before_cutoff), sources["krs"])

    change_counts = aggregate_by(
        upserted,
        ["id_ta"],
        inserted=F.count_if("is_new"),
        replaced=F.count_if(~F.col("is_new")),
    )
    totals = aggregate_by(
        target.table.read(),
        ["id_ta"],
        rows_after=F.count("*"),
        score_sum=exact_sum("nilai_angka", 2),
    )
    report = lookup(totals, change_counts, "id_ta", {"inserted": 0, "replaced": 0})
    rows_before = (F.col("rows_after") - F.col("inserted")).alias("rows_before")
    return report.select(
        "id_ta", rows_before, "inserted", "replaced", "rows_after", "score_sum"
    )


def assign_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MASTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Assign surrogate keys to the pre-cutoff enrolments and then to the rest, and return the key mapping."""
    enrollments = Sources(spark, source_dir)["krs"]
    target = EnrollmentKeysTable(
        spark, output_dir or new_scratch_path(spark, "enrollment-keys")
    )
    target.register(enrollments.filter(F.col("tanggal_krs") < cutoff), load_no=1)
    target.register(enrollments, load_no=2)
    return target.table.read()
