"""Tests for the student and teaching queries on a small dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from campusmart.plans.students import queries as students
from campusmart.plans.teaching import queries as teaching
from tests.support import collect_sorted_tuples, write_sources

ANA, BUDI, CITRA = 1, 2, 3
ALGEBRA, BIOLOGY = 10, 20
STRICT, LENIENT = 100, 200

# (enrollment, student, course, term, lecturer, status, grades), with grades as (score, points) in entry order.
RECORDS = [
    (1, ANA, ALGEBRA, 1, STRICT, "Disetujui", [(30, "0.0")]),
    (2, ANA, BIOLOGY, 1, STRICT, "Disetujui", [(50, "1.0"), (70, "3.0")]),
    (3, ANA, ALGEBRA, 4, LENIENT, "Disetujui", [(90, "4.0")]),
    (4, BUDI, ALGEBRA, 1, LENIENT, "Disetujui", [(40, "0.5")]),
    (5, BUDI, BIOLOGY, 1, STRICT, "Disetujui", []),
    (6, BUDI, ALGEBRA, 3, STRICT, "Dibatalkan", []),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a query runner. Terms 1 to 4 are the semesters of 2020 and 2021; algebra has 3 credits and biology 2."""
    krs_columns = "id_krs", "id_mhs", "id_mk", "id_ta", "id_dosen", "status_krs"
    statuses = {ANA: " Lulus", BUDI: "DO", CITRA: "Aktif"}
    applications = [
        (ANA, "SNBT", True),
        (ANA, "snbt ", False),
        (BUDI, "SNBT", True),
        (CITRA, "SNBT", False),
    ]
    source_dir = write_sources(
        tmp_path_factory.mktemp("by-hand"),
        program_studi=[
            {"id_prodi": 7, "nama_prodi": "Sains"},
            {"id_prodi": 8, "nama_prodi": "Seni"},
        ],
        tahun_akademik=[
            {"id_ta": n + 1, "tahun_mulai": 2020 + n // 2, "semester": 1 + n % 2}
            for n in range(4)
        ],
        mata_kuliah=[
            {"id_mk": ALGEBRA, "sks": 3, "id_prodi": 7},
            {"id_mk": BIOLOGY, "sks": 2, "id_prodi": 7},
        ],
        dosen=[{"id_dosen": lecturer, "id_prodi": 7} for lecturer in (STRICT, LENIENT)],
        mahasiswa=[
            {"id_mhs": n, "id_prodi": 7, "tahun_masuk": 2020, "status_mhs": statuses[n]}
            for n in statuses
        ],
        pendaftaran=[
            {
                "id_pendaftaran": n,
                "id_mhs": student,
                "id_ta": 1,
                "jalur_masuk": route,
                "status_diterima": accepted,
            }
            for n, (student, route, accepted) in enumerate(applications)
        ],
        krs=[
            dict(zip(krs_columns, record[:6]), tanggal_krs=date(2020, 8, record[0]))
            for record in RECORDS
        ],
        nilai_mahasiswa=[
            {
                "id_nilai": 10 * enrollment_id - grade_index,
                "id_krs": enrollment_id,
                "nilai_angka": Decimal(score),
                "bobot_nilai": Decimal(points),
                "tgl_input": date(2022, 1, 1 + grade_index),
            }
            for enrollment_id, *_, grades in RECORDS
            for grade_index, (score, points) in enumerate(grades)
        ],
    )
    return lambda query: collect_sorted_tuples(query(spark, source_dir))


def test_transcripts_use_latest_grade_and_best_attempt(result):
    assert result(students.student_transcripts) == [
        (ANA, 2, 5, (4 * 3 + 3 * 2) / 5, []),
        (BUDI, 1, 0, 0.5, [ALGEBRA]),
        (CITRA, 0, 0, None, []),
    ]


def test_term_snapshot_counts_ungraded_courses_only_in_course_load(result):
    assert result(students.student_term_snapshot) == [
        (ANA, 1, 2, 5, 2, 3 * 2 / 5, 2),
        (ANA, 4, 1, 3, 3, 4.0, 5),
        (BUDI, 1, 2, 5, 0, 0.5, 0),
    ]


def test_course_retakes_track_failed_first_attempts(result):
    assert result(students.course_retakes) == [
        (ANA, ALGEBRA, 1, 2, 2, 4, 4),
        (BUDI, ALGEBRA, 1, 1, None, None, 0.5),
    ]


def test_study_breaks_ignore_cancelled_enrollments(result):
    assert result(students.study_breaks) == [(ANA, 1, 4, 2, 1)]


def test_cohort_rates_use_all_entrants_as_denominator(result):
    assert result(students.cohort_graduation_rate) == [
        (7, 2020, 3, 1, 1, 1, 33.33, 2.0)
    ]
    assert result(students.cohort_retention) == [
        (7, 2020, 0, 3, 2, 0, 2 / 3),
        (7, 2020, 1, 3, 1, 1, 1 / 3),
    ]


def test_admission_funnel_counts_distinct_applicants(result):
    assert result(students.admission_funnel) == [(1, "snbt", 4, 3, 2, 2, 1)]


def test_grading_backlog_excludes_zero_point_grades_and_cancelled_enrollments(result):
    assert result(teaching.grading_backlog) == [(STRICT, 1, 3, 1, 1, date(2020, 8, 5))]


def test_lecturer_workload_includes_term_median(result):
    assert result(teaching.lecturer_workload) == [
        (STRICT, 1, 7, 2, 2, 3 + 2 + 2, 5.0),
        (LENIENT, 1, 7, 1, 1, 3, 5.0),
        (LENIENT, 4, 7, 1, 1, 3, 3.0),
    ]


def test_grading_bias_requires_peer_in_same_course_and_term(result):
    assert result(teaching.lecturer_grading_bias) == [
        (STRICT, 1, 30.0, 40.0),
        (LENIENT, 1, 40.0, 30.0),
    ]


def test_program_without_members_has_empty_arrays(result):
    science = (7, "Sains", [ALGEBRA, BIOLOGY], [STRICT, LENIENT])
    art = (8, "Seni", [], [])
    assert result(teaching.program_members) == [science, art]
