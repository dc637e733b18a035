"""Test that streaming feeds process each row exactly once despite restarts and out-of-order data."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from campusmart.plans.changes import (
    get_logged_states,
    build_state_history,
    build_status_history,
)
from campusmart.plans.kpi.sql import KPI_GPA_TREND
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.facts import Facts
from campusmart.schemas import SOURCE_SCHEMAS
from campusmart.sources import stored
from campusmart.sources.catalog import Sources
from campusmart.streaming.feeds import read_source_stream
from campusmart.streaming.gpa_trend import GpaTrendFeed
from campusmart.streaming.grade_fact import GradeFactFeed
from campusmart.streaming.grade_turnaround import GradeTurnaroundFeed
from campusmart.streaming.student_history import StudentHistoryFeed
from campusmart.streaming.weekly_enrollments import WeeklyEnrollmentsFeed
from tests.support import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def sources(spark, awkward_dir) -> Sources:
    return Sources(spark, awkward_dir)


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    """Return a function that streams a source table as two micro-batches in random row order."""

    def create_stream(table: str):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
        (tmp_path / table).mkdir()
        for part in range(2):
            pq.write_table(
                rows.take(shuffled_indices[part::2]),
                tmp_path / table / f"{part}.parquet",
            )
        return read_source_stream(
            spark, f"{tmp_path}/{table}", table, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a runner that crashes a feed after every batch commit and restarts it until it catches up."""
    original_commit = stored.commit

    def commit_and_crash(spark, folder, mode, label):
        original_commit(spark, folder, mode, label)
        if label.startswith("batch"):
            raise OSError("made-up crash")

    def run(start_query) -> None:
        monkeypatch.setattr(stored, "commit", commit_and_crash)
        crashes = 0
        while True:
            try:
                start_query().awaitTermination()
                break
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                crashes += 1
                assert crashes <= 6
        assert crashes >= 2

    return run


def test_grade_feed_matches_batch_loaded_fact_after_replay(
    spark, sources, warehouse, arrivals, tmp_path
):
    feed = GradeFactFeed(spark, f"{tmp_path}/feed")
    grades = arrivals("nilai_mahasiswa")
    enrollments = feed.prepare(Facts(FullExtract(sources), warehouse))
    feed.start(grades, enrollments).awaitTermination()
    # Delete the last batch's checkpoint commit file to simulate a crash right after the batch was written.
    for commit_file in Path(feed.folder, "progress", "commits").glob("*1*"):
        commit_file.unlink()
    feed.start(grades, enrollments).awaitTermination()
    assert collect_sorted_tuples(
        feed.result().drop("tgl_load")
    ) == collect_sorted_tuples(warehouse["fact_kelulusan"].drop("tgl_load"))


def test_gpa_trend_feed_matches_batch_kpi(
    spark, sources, warehouse, arrivals, run_with_crashes, tmp_path
):
    feed = GpaTrendFeed(spark, f"{tmp_path}/feed")
    grades = arrivals("nilai_mahasiswa")
    enrollments = feed.prepare(Facts(FullExtract(sources), warehouse))
    run_with_crashes(lambda: feed.start(grades, enrollments))
    assert_matches_sql(feed.result(), KPI_GPA_TREND, sources.folder)


def test_history_feed_matches_history_built_from_full_change_log(
    spark, sources, arrivals, run_with_crashes, tmp_path
):
    feed = StudentHistoryFeed(spark, f"{tmp_path}/feed")
    changes = arrivals("perubahan_master")
    run_with_crashes(lambda: feed.start(changes, sources["mahasiswa"]))
    logged_states = get_logged_states(
        sources["perubahan_master"], "mahasiswa", "status_mhs"
    )
    assert collect_sorted_tuples(feed.result()) == collect_sorted_tuples(
        build_status_history(build_state_history(sources["mahasiswa"], logged_states))
    )


def test_weekly_feed_deduplicates_submissions(
    spark, sources, arrivals, run_with_crashes, tmp_path
):
    feed = WeeklyEnrollmentsFeed(spark, f"{tmp_path}/feed")
    enrollments = arrivals("krs")
    run_with_crashes(lambda: feed.start(enrollments, sources["mata_kuliah"]))

    program_by_course = dict(
        collect_sorted_tuples(sources["mata_kuliah"], "id_mk", "id_prodi")
    )
    submissions = set(sources["krs"].drop("id_krs").collect())
    expected = Counter(
        (
            row.tanggal_krs - timedelta(row.tanggal_krs.weekday()),
            row.id_ta,
            program_by_course.get(row.id_mk),
        )
        for row in submissions
    )
    assert len(submissions) < sources["krs"].count()
    assert {row[:3]: row.submissions for row in feed.result().collect()} == expected


def test_weekly_feed_counts_late_arriving_rows(spark, frame, sources, tmp_path):
    feed = WeeklyEnrollmentsFeed(spark, f"{tmp_path}/feed")
    for row_id, enrollment_date in enumerate(
        [date(2026, 6, 1), date(2026, 5, 20), date(2024, 1, 1)]
    ):
        batch_df = frame(
            SOURCE_SCHEMAS["krs"], (row_id, 1, 1, 1, 1, enrollment_date, "Pending")
        )
        batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        feed.start(
            read_source_stream(spark, f"{tmp_path}/inbox", "krs"),
            sources["mata_kuliah"],
        ).awaitTermination()
    assert feed.result().count() == 3


def test_turnaround_feed_joins_grades_that_arrive_before_enrollments(
    spark, sources, arrivals, run_with_crashes, tmp_path
):
    feed = GradeTurnaroundFeed(spark, f"{tmp_path}/feed")
    streams = (arrivals("krs"), arrivals("nilai_mahasiswa"))
    run_with_crashes(lambda: feed.start(*streams))

    enrollment_dates = dict(
        collect_sorted_tuples(sources["krs"], "id_krs", "tanggal_krs")
    )
    grades = collect_sorted_tuples(
        sources["nilai_mahasiswa"], "id_nilai", "id_krs", "tgl_input"
    )
    turnarounds = [
        (grade_id, (grade_date - enrollment_dates[enrollment_id]).days)
        for grade_id, enrollment_id, grade_date in grades
        if enrollment_id in enrollment_dates
    ]
    assert collect_sorted_tuples(feed.result(), "id_nilai", "days_to_grade") == [
        row for row in turnarounds if 0 <= row[1] <= 180
    ]


def count_rows_on_disk(folder: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def test_history_batch_writes_only_changed_students(spark, frame, sources, tmp_path):
    feed = StudentHistoryFeed(spark, str(tmp_path))
    log_schema = SOURCE_SCHEMAS["perubahan_master"]
    row_counts = []
    base_change = dict.fromkeys(log_schema.names) | {
        "nama_tabel": "mahasiswa",
        "tgl_ekstrak": date(2026, 3, 1),
    }
    for batch_id, student in enumerate([-1, -2, -3, -4, -5, -1]):
        change = base_change | {
            "id_perubahan": batch_id,
            "id_mhs": student * 10**15,
            "status_mhs": str(batch_id),
        }
        feed.merge(
            frame(log_schema, change.values()),
            sources["mahasiswa"],
            f"batch-{batch_id}",
        )
        row_counts.append(count_rows_on_disk(feed.folder))
    assert row_counts == [2, 4, 6, 8, 10, 12]

    history = collect_sorted_tuples(feed.result())
    feed.compact()
    assert collect_sorted_tuples(feed.result()) == history and [
        status for _, _, status, *_ in history
    ] == list("43215")


def test_turnaround_batch_does_not_rewrite_pending_grades(spark, frame, tmp_path):
    feed = GradeTurnaroundFeed(spark, str(tmp_path))
    event_date = date(2026, 3, 1)
    row_counts = []
    for batch_id in range(5):
        grades = frame(
            "id_nilai long, id_krs long, tgl_input date",
            (batch_id, batch_id, event_date),
        )
        feed.match(frame(SOURCE_SCHEMAS["krs"]), grades, f"batch-{batch_id}")
        row_counts.append(count_rows_on_disk(feed.folder))
    assert row_counts == [1, 2, 3, 4, 5]
    feed.match(
        frame(SOURCE_SCHEMAS["krs"], (2, 1, 1, 1, 1, event_date, "Pending")),
        grades.limit(0),
        "last",
    )
    assert collect_sorted_tuples(feed.result(), "id_nilai", "days_to_grade") == [(2, 0)]
