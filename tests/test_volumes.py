"""Tests for shuffle volume and parallelism of large jobs when the transaction tables are too big to broadcast."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusmart import session
from campusmart.operators import ordering
from campusmart.plans.kpi.queries import report_gpa_overall
from campusmart.plans.kpi.sql import REPORT_GPA_OVERALL
from campusmart.plans.students.queries import course_retakes
from campusmart.plans.students.sql import COURSE_RETAKES
from campusmart.plans.warehouse.erasure import erase_students
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.load import make_append_step, build_warehouse
from campusmart.plans.warehouse.model import FACTS, Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.plans.warehouse.validation import get_row_outcomes
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save
from campusmart.streaming.gpa_trend import GpaTrendFeed
from tests.support import (
    assert_matches_sql,
    measured_work,
    collect_sorted_tuples,
    session_without_broadcasts,
    write_sources,
)

STUDENTS, TERMS = 400, 25
ROW_COUNT = STUDENTS * TERMS


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    """Return sources with one graded enrollment per student and term."""
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    enrollment_fields = {"id_mk": 1, "id_dosen": 1, "status_krs": "Disetujui"}
    grade_fields = {"ipk_kumulatif": Decimal("3.125"), "tgl_input": date(2025, 1, 1)}
    source_dir = write_sources(
        tmp_path_factory.mktemp("volumes"),
        tahun_akademik=[
            {"id_ta": term, "tahun_mulai": 2000 + term, "semester": 1}
            for term in range(TERMS)
        ],
        mahasiswa=[{"id_mhs": student} for student in range(STUDENTS)],
        krs=[
            {
                "id_krs": n,
                "id_mhs": n % STUDENTS,
                "id_ta": n // STUDENTS,
                **enrollment_fields,
            }
            for n in range(ROW_COUNT)
        ],
        nilai_mahasiswa=[
            {"id_nilai": n, "id_krs": n, "bobot_nilai": Decimal(n % 3), **grade_fields}
            for n in range(ROW_COUNT)
        ],
    )
    return Sources(low_threshold_spark, source_dir)


@pytest.fixture(scope="module")
def loaded(sources, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(sources.spark, str(tmp_path_factory.mktemp("loaded")))
    build_warehouse(FullExtract(sources), warehouse, RUN_TIME)
    return warehouse


@pytest.fixture
def own(loaded, tmp_path) -> Warehouse:
    return Warehouse(
        loaded.spark, shutil.copytree(loaded.folder, f"{tmp_path}/warehouse")
    )


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Lower the per-task sort row limit and return the number of tasks that grades and enrollments then need."""
    monkeypatch.setattr(session, "SORTED_TASK_ROWS", ROW_COUNT // 20)
    monkeypatch.setattr(ordering, "SMALL_KEY_BYTES", 0)
    return 40


def test_erasure_does_not_shuffle_retained_facts(spark, sources, own):
    with measured_work(spark) as metrics:
        erase_students(own.spark.range(0, STUDENTS, 40), sources, own)
    assert collect_sorted_tuples(own["fact_krs"], "id_krs_sumber") == [
        (n,) for n in range(ROW_COUNT) if n % 40
    ]
    assert collect_sorted_tuples(own["fact_kelulusan"], "id_nilai_sumber") == [
        (n,) for n in range(ROW_COUNT) if n % 40
    ]
    assert metrics["shuffled"] < 1.5 * ROW_COUNT


def test_large_facts_are_written_without_extra_shuffle(
    spark, sources, loaded, own, small_tasks
):
    with measured_work(spark) as metrics:
        build_warehouse(FullExtract(sources), own, RUN_TIME, FACTS)
    assert all(
        collect_sorted_tuples(own[name]) == collect_sorted_tuples(loaded[name])
        for name in FACTS
    )
    # Grades and enrollments shuffle once each for their join; enrollments also shuffle to join students and count terms.
    assert metrics["shuffled"] < 4.5 * ROW_COUNT


def test_course_retakes_parallelism_scales_with_row_count(spark, sources, small_tasks):
    with measured_work(spark) as metrics:
        assert_matches_sql(
            course_retakes(sources.spark, sources.folder),
            COURSE_RETAKES,
            sources.folder,
        )
    assert metrics["widest"] >= small_tasks


def test_row_outcomes_shuffle_each_id_and_fact_once(spark, sources, own):
    no_broadcast_spark = session_without_broadcasts(spark)
    no_broadcast_sources = Sources(no_broadcast_spark, sources.folder)
    snapshot = Warehouse(no_broadcast_spark, own.folder).snapshot()
    rejected_df = (
        no_broadcast_sources["krs"]
        .filter("id_krs = 0")
        .withColumn("reason", F.lit("range"))
    )
    snapshot.write("rejected/krs", "refusal", make_append_step(rejected_df))
    outcomes_df = get_row_outcomes(no_broadcast_sources, snapshot)
    with measured_work(spark) as metrics:
        keys = collect_sorted_tuples(
            outcomes_df.filter("table_name = 'krs'"), "source_id", "warehouse_key"
        )
    assert keys == [(n, n % STUDENTS + 1 if n else None) for n in range(ROW_COUNT)]
    assert metrics["shuffled"] < 2.5 * ROW_COUNT


def test_grade_totals_parallelism_scales_with_row_count(spark, sources, small_tasks):
    no_broadcast_spark = session_without_broadcasts(spark)
    no_broadcast_spark.conf.set("spark.sql.shuffle.partitions", small_tasks)
    with measured_work(spark) as metrics:
        assert_matches_sql(
            report_gpa_overall(no_broadcast_spark, sources.folder),
            REPORT_GPA_OVERALL,
            sources.folder,
        )
    assert metrics["widest"] >= small_tasks


def test_gpa_trend_looks_up_students_once_per_batch(spark, tmp_path):
    no_broadcast_spark = session_without_broadcasts(spark)
    period_exprs = (
        "2020 AS tahun_akademik",
        "'Ganjil' AS label_semester",
        "'Ganjil 2020' AS periode_label",
    )
    batch_df = no_broadcast_spark.range(ROW_COUNT).selectExpr(
        "id AS sk_mahasiswa", "3.125 AS ipk_kumulatif", *period_exprs
    )
    feed = GpaTrendFeed(no_broadcast_spark, str(tmp_path))
    feed.add(batch_df, "first")
    with measured_work(spark) as metrics:
        feed.add(batch_df, "second")
    assert collect_sorted_tuples(
        feed.result(), "rata_rata_ipk", "jumlah_mahasiswa"
    ) == [(3.125, ROW_COUNT)]
    assert metrics["shuffled"] < 4 * ROW_COUNT
