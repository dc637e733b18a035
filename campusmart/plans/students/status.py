"""Student status history analyses, built from dated student states."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.text import normalize_text
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import changed_members, join_as_of, find_new_members
from campusmart.operators.merges import IS_CURRENT, VALID_FROM, VALID_TO
from campusmart.plans.changes import (
    state_history_window,
    build_status_history,
    with_previous_status,
)
from campusmart.plans.records import graded


def count_status_transitions(states: DataFrame) -> DataFrame:
    """Count new, changed and unchanged students per extract date, old status and new status."""
    change_type = (
        F.when(F.col("is_first"), "new")
        .when(F.col("opens"), "changed")
        .otherwise("unchanged")
    )
    logged_states = with_previous_status(states).filter("is_logged")
    transitions = logged_states.select(
        "tgl_ekstrak",
        change_type.alias("kind"),
        "old_status",
        F.col("status_mhs").alias("new_status"),
    )
    return aggregate_by(transitions, transitions.columns, students=F.count("*"))


def find_pending_versions(latest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the students whose ``latest`` row would create an SCD2 version, labeled ``new`` or ``changed``."""
    new_students = find_new_members(latest, loaded, "id_mhs").withColumn(
        "kind", F.lit("new")
    )
    changed_students = changed_members(
        latest, loaded, "id_mhs", ["status_mhs"]
    ).withColumn("kind", F.lit("changed"))
    return new_students.unionByName(changed_students).select(
        "id_mhs", "kind", "status_mhs"
    )


def compute_monthly_headcount(
    states: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count students per program and normalized status in monthly snapshots from ``start_date`` through ``end_date``."""
    periods = states.select(
        F.when(F.col("is_logged"), F.col("tgl_ekstrak")).alias("since"),
        F.lead("tgl_ekstrak").over(state_history_window("id_mhs")).alias("until"),
        "id_prodi",
        normalize_text("status_mhs").alias("status"),
    )
    period_counts = aggregate_by(periods, periods.columns, students=F.count("*"))
    snapshot_dates = F.sequence(
        F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    )
    exploded = period_counts.withColumn("snapshot_date", F.explode(snapshot_dates))
    as_of = F.col("snapshot_date")
    in_effect = exploded.filter(
        (F.isnull("since") | (F.col("since") <= as_of))
        & (F.isnull("until") | (as_of < F.col("until")))
    )
    return aggregate_by(
        in_effect, ["snapshot_date", "id_prodi", "status"], students=F.sum("students")
    )


def join_grades_to_student_version(
    grades: DataFrame, enrollments: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each grade to the student version in effect on the date the grade was entered.

    A grade that predates the student's first version is matched to that version and flagged ``backdated``.
    """
    versions = build_status_history(states).withColumns(
        {
            "since": F.when(F.col("version_no") > 1, F.col(VALID_FROM)),
            "until": F.when(F.col(IS_CURRENT) == 0, F.col(VALID_TO)),
        }
    )
    joined = join_as_of(
        graded(grades, enrollments), versions, "id_mhs", "tgl_input", "since", "until"
    )
    is_backdated = F.col("tgl_input") < F.col(VALID_FROM)
    return joined.select(
        "id_nilai",
        "id_mhs",
        "version_no",
        "status_mhs",
        VALID_FROM,
        is_backdated.alias("backdated"),
    )
