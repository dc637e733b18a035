"""Tests for fact table business rules, using a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from campusmart.plans.kpi.indicators import on_time_ratio
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.facts import Facts
from campusmart.plans.warehouse.model import LoadRules
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.plans.warehouse.unstored import VirtualStar
from campusmart.sources.catalog import Sources
from tests.support import collect_sorted_tuples, write_sources

ON_TIME = 101
ONE_TERM_OVER = 102
ACTIVE = 103
FAILING = 104
UNKNOWN = 999


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> VirtualStar:
    """Build a star schema in which four students in program 10 take course 7 from program 20.

    Each of these enrollments uses the student ID as its enrollment ID. Cancelled enrollments bring one graduate to
    eight terms and another to nine. Enrollment 999 has no match in any dimension.
    """
    statuses = {
        ON_TIME: " LULUS ",
        ONE_TERM_OVER: "Lulus",
        ACTIVE: "Aktif",
        FAILING: "Lulus",
    }
    enrollments = [
        {
            "id_krs": student_id,
            "id_mhs": student_id,
            "id_mk": 7,
            "id_ta": 2,
            "id_dosen": 1,
        }
        for student_id in statuses
    ]
    cancelled_enrollments = [
        {
            "id_krs": student_id * 100 + term,
            "id_mhs": student_id,
            "id_mk": 7,
            "id_ta": term,
            "status_krs": "Dibatalkan",
        }
        for student_id, last_term in ((ON_TIME, 9), (ONE_TERM_OVER, 10))
        for term in range(3, last_term + 1)
    ]
    orphan_enrollment = dict.fromkeys(
        ("id_krs", "id_mhs", "id_mk", "id_ta", "id_dosen"), UNKNOWN
    )
    source_dir = write_sources(
        tmp_path_factory.mktemp("by-hand"),
        program_studi=[
            {"id_prodi": 10, "nama_prodi": "Hukum"},
            {"id_prodi": 20, "nama_prodi": "Kimia"},
        ],
        tahun_akademik=[
            {"id_ta": term, "tahun_mulai": 2020, "semester": term} for term in (1, 2)
        ],
        mata_kuliah=[
            {"id_mk": 6, "sks": 2, "id_prodi": 10},
            {"id_mk": 7, "sks": 4, "id_prodi": 20},
        ],
        mahasiswa=[
            {"id_mhs": student_id, "id_prodi": 10, "status_mhs": status}
            for student_id, status in statuses.items()
        ],
        pendaftaran=[
            {"id_pendaftaran": student_id, "id_mhs": student_id, "id_ta": 2}
            for student_id in (ACTIVE, UNKNOWN)
        ],
        krs=[*enrollments, *cancelled_enrollments, orphan_enrollment],
        nilai_mahasiswa=[
            {
                "id_nilai": student_id,
                "id_krs": student_id,
                "bobot_nilai": Decimal("0.9" if student_id == FAILING else "1.0"),
            }
            for student_id in statuses
        ],
    )
    return VirtualStar(FullExtract(Sources(spark, source_dir)))


def test_cancelled_terms_count_toward_on_time_graduation_limit(star):
    flags = dict(
        collect_sorted_tuples(
            star["fact_kelulusan"], "id_nilai_sumber", "tepat_waktu_flag"
        )
    )
    assert flags == {ON_TIME: 1, ONE_TERM_OVER: 0, ACTIVE: 0, FAILING: 1}
    nine_term_fact = Facts(star.extract, star, LoadRules(on_time_terms=9)).fact_grade(
        RUN_TIME
    )
    assert (
        dict(
            collect_sorted_tuples(nine_term_fact, "id_nilai_sumber", "tepat_waktu_flag")
        )[ONE_TERM_OVER]
        == 1
    )


def test_on_time_ratio_counts_only_passing_students(star):
    assert collect_sorted_tuples(on_time_ratio(star)) == [
        ("Kimia", None, 2020, 3, 1, 33.33)
    ]


def test_enrollments_use_course_program_and_fallback_key_for_unknown_members(star):
    fact = (
        Facts(star.extract, star)
        .fact_enrollment(RUN_TIME)
        .filter(f"id_krs_sumber IN ({ACTIVE}, {UNKNOWN})")
    )
    columns = (
        "id_krs_sumber",
        "sk_waktu",
        "sk_mahasiswa",
        "sk_mk",
        "sk_prodi",
        "sks_diambil",
    )
    assert collect_sorted_tuples(fact, *columns) == [
        (ACTIVE, 2, 3, 2, 2, 4),
        (UNKNOWN, 1, 1, 1, 1, 3),
    ]


def test_admissions_use_student_program_and_exclude_unknown_students(star):
    fact = Facts(star.extract, star).fact_admission(RUN_TIME)
    assert collect_sorted_tuples(
        fact, "id_pendaftaran_sumber", "sk_mahasiswa", "sk_prodi"
    ) == [(ACTIVE, 3, 1)]
