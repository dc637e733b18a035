"""Tests that generated study records satisfy their business rules and expected distributions."""

from collections import Counter
from math import sqrt

import pytest

from campusmart.plans.grades.marks import (
    regrade_to_standard_scale,
    compute_running_gpas,
)
from campusmart.plans.students.generation import study_records
from campusmart.plans.students.queries import generate_study_records
from campusmart.plans.students.registry import compute_nominal_dates
from campusmart.sources.catalog import Sources
from tests.support import collect_sorted_tuples, write_sources

LETTER_GRADES = ("A", "A-", "B+", "B", "B-", "C+", "C", "D", "E")
STATUSES = ("Lulus", "DO", "Aktif", "lulus")


def masters(step: int) -> dict[str, list[dict]]:
    """Build master data: program 1 has 12 courses and 3 lecturers, program 2 has 3 courses, program 3 has neither."""
    students = [
        {
            "id_mhs": student_id,
            "id_prodi": 1 + student_id % 3,
            "status_mhs": STATUSES[student_id % 4],
            "tahun_masuk": 2022,
            "akreditasi_sma_asal": "A " if student_id % 5 < 2 else None,
        }
        for student_id in range(1800)
    ]
    tables = {
        "mahasiswa": students,
        "tahun_akademik": [
            {"id_ta": n, "tahun_mulai": 2021 + n // 2, "semester": 1 + n % 2}
            for n in range(14)
        ],
        "mata_kuliah": [
            {"id_mk": n, "id_prodi": 1 if n < 12 else 2 if n < 15 else 9, "sks": n % 4}
            for n in range(20)
        ],
        "dosen": [{"id_dosen": n, "id_prodi": 1 if n > 6 else 9} for n in range(10)],
    }
    return {name: rows[::step] for name, rows in tables.items()}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    return write_sources(tmp_path_factory.mktemp("masters"), **masters(1)), str(
        tmp_path_factory.mktemp("records")
    )


@pytest.fixture(scope="module")
def records(spark, folders) -> list:
    return generate_study_records(spark, *folders).collect()


def assert_matches_distribution(values, weights: dict) -> None:
    counts = Counter(values)
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        assert abs(counts[value] - counts.total() * probability) <= 4.5 * sqrt(
            counts.total() * probability * (1 - probability)
        )


def test_terms_courses_and_lecturers_are_sampled_uniformly(records):
    term_counts = Counter(
        student_id for student_id, _ in {(row.id_mhs, row.id_ta) for row in records}
    )
    for status_index, expected_counts in enumerate(
        [(7, 8, 9), (1, 2, 3, 4), (2, 3, 4), (4, 5, 6)]
    ):
        assert_matches_distribution(
            (term_counts[student_id] for student_id in range(status_index, 1800, 4)),
            dict.fromkeys(expected_counts, 1),
        )
    assert (
        len({row[:3] for row in records}) == len(records)
        and min(row.id_ta for row in records) == 2
    )

    programs = [
        (12, (7, 8, 9), (5, 6, 7)),
        (None, range(5), (3,)),
        (15, range(5), (5, 6, 7)),
    ]
    for program_index, (num_courses, lecturer_ids, course_loads) in enumerate(programs):
        program_rows = [row for row in records if row.id_mhs % 3 == program_index]
        assert_matches_distribution(
            (row.id_mk for row in program_rows),
            dict.fromkeys(range(num_courses) if num_courses else (12, 13, 14), 1),
        )
        assert_matches_distribution(
            (row.id_dosen for row in program_rows), dict.fromkeys(lecturer_ids, 1)
        )
        assert_matches_distribution(
            Counter(row[:2] for row in program_rows).values(),
            dict.fromkeys(course_loads, 1),
        )


def test_letter_grade_distribution_depends_on_school_accreditation(records):
    for is_a_accredited, weights in [
        (True, (20, 18, 18, 16, 10, 7, 5, 4, 2)),
        (False, (8, 10, 14, 18, 16, 12, 10, 8, 4)),
    ]:
        letters = (
            row.nilai_huruf
            for row in records
            if (row.id_mhs % 5 < 2) == is_a_accredited
        )
        assert_matches_distribution(
            letters, dict(zip(LETTER_GRADES, weights, strict=True))
        )
    scores = [row.nilai_angka for row in records if row.nilai_huruf == "B"]
    assert (min(scores), max(scores)) == (70, 74)


def test_generated_tables_are_consistent_with_other_jobs(spark, folders, records):
    master_tables, generated_tables = (Sources(spark, folder) for folder in folders)
    grades_df = generated_tables["nilai_mahasiswa"]
    enrollments_df = generated_tables["krs"]
    assert (
        len(set(collect_sorted_tuples(enrollments_df, "id_krs")))
        == len(set(collect_sorted_tuples(grades_df, "id_nilai")))
        == len(records)
    )
    assert collect_sorted_tuples(
        regrade_to_standard_scale(grades_df), "id_nilai", "letter", "points"
    ) == collect_sorted_tuples(grades_df, "id_nilai", *grades_df.columns[3:5])
    assert set(
        collect_sorted_tuples(
            compute_nominal_dates(enrollments_df, master_tables["tahun_akademik"]),
            "days_after",
        )
    ) == {(0,)}

    computed_df = compute_running_gpas(
        grades_df,
        enrollments_df,
        master_tables["mata_kuliah"],
        master_tables["tahun_akademik"],
    )
    reported_df = grades_df.selectExpr(
        "id_nilai", "double(ip_semester)", "double(ipk_kumulatif)"
    )
    assert collect_sorted_tuples(
        computed_df, "id_nilai", "term_gpa", "cumulative_gpa"
    ) == collect_sorted_tuples(reported_df)


def test_records_do_not_depend_on_row_order(spark, records, tmp_path):
    result_df = study_records(
        Sources(spark, write_sources(tmp_path, **masters(-1))), seed=42
    )
    assert collect_sorted_tuples(result_df, *records[0].asDict()) == sorted(records)


def test_handles_edge_case_and_empty_master_data(spark, awkward_dir, empty_dir):
    assert generate_study_records(spark, awkward_dir).count() > 0
    assert generate_study_records(spark, empty_dir).count() == 0
