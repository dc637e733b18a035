"""Tests for incrementally loaded grade tables and the quarantine of invalid grades."""

from datetime import date
from pathlib import Path

import pytest

from campusmart.plans.grades.ledgers import (
    EnrollmentKeysTable,
    FinalGradesTable,
    FirstGradesTable,
)
from campusmart.plans.quality.quarantine import validate_and_store_grades
from campusmart.schemas import SOURCE_SCHEMAS
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save
from tests.support import measured_work, collect_sorted_tuples


@pytest.fixture
def grades(frame):
    """Return a factory that builds grades with null scores from (grade ID, enrollment ID, entry month) tuples."""

    def build_grades(*rows):
        grade_rows = (
            (grade_id, enrollment_id, *[None] * 5, date(2026, month, 1))
            for grade_id, enrollment_id, month in rows
        )
        return frame(SOURCE_SCHEMAS["nilai_mahasiswa"], *grade_rows)

    return build_grades


def test_late_arriving_grades_rewrite_only_affected_partitions(
    spark, frame, grades, tmp_path
):
    enrollments_df = frame(
        "id_krs long, id_ta long", (1, 10), (2, 20), (3, 20), (4, 20)
    )
    final_grades = FinalGradesTable(spark, str(tmp_path))
    final_grades.load(grades((1, 1, 3), (2, 2, 3), (3, 3, 3)), enrollments_df)
    unaffected_files = {
        file for file in final_grades.table.read().inputFiles() if "id_ta=10" in file
    }

    late_grades_df = grades((9, 1, 2), (0, 2, 4), (5, 4, 1), (6, 99, 5))
    assert collect_sorted_tuples(
        final_grades.merge(late_grades_df, enrollments_df), "id_krs", "is_new"
    ) == [(2, False), (4, True)]
    assert collect_sorted_tuples(final_grades.table.read(), "id_krs", "id_nilai") == [
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 5),
    ]
    assert {
        file for file in final_grades.table.read().inputFiles() if "id_ta=10" in file
    } == unaffected_files

    paths_before_replay = set(Path(tmp_path).rglob("*"))
    assert final_grades.merge(late_grades_df, enrollments_df).count() == 0
    assert set(Path(tmp_path).rglob("*")) == paths_before_replay


def test_batch_inserts_are_idempotent(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    first_grades = FirstGradesTable(spark, f"{tmp_path}/grades")
    enrollment_keys = EnrollmentKeysTable(spark, f"{tmp_path}/keys")
    assert [
        first_grades.offer(sources["nilai_mahasiswa"], batch_id) > 0
        for batch_id in (1, 2)
    ] == [True, False]
    assert [
        enrollment_keys.register(sources["krs"], batch_id) for batch_id in (1, 2)
    ] == [sources["krs"].count(), 0]


def test_each_grade_is_either_accepted_or_quarantined_unmodified(
    spark, awkward_dir, tmp_path
):
    sources = Sources(spark, awkward_dir)
    accepted_df, quarantined_df = validate_and_store_grades(
        sources["nilai_mahasiswa"], sources, str(tmp_path)
    )
    assert accepted_df.count() and quarantined_df.count()
    assert collect_sorted_tuples(
        accepted_df.unionByName(quarantined_df.drop("reasons"))
    ) == collect_sorted_tuples(sources["nilai_mahasiswa"])


def test_assigns_surrogate_keys_to_many_ids_in_small_file_without_collecting_to_driver(
    spark, tmp_path
):
    enrollments_df = save(spark.range(1_000_000).toDF("id_krs"), "enrollments").rows
    enrollment_keys = EnrollmentKeysTable(spark, str(tmp_path))
    enrollment_keys.register(enrollments_df.filter("id_krs < 900000"), 1)
    with measured_work(spark) as metrics:
        assert enrollment_keys.register(enrollments_df, 2) == 100_000
    assert metrics["returned"] < 4_000_000
    assert (
        enrollment_keys.table.read().filter("sk_krs = id_krs + 1").count() == 1_000_000
    )
