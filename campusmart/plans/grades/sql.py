"""DuckDB reference queries for the grade jobs."""

from campusmart.plans.sql import FINAL_GRADES, divide_half_up_sql


def _running_gpa_sql(window: str) -> str:
    return divide_half_up_sql(
        f"sum(points * credits) OVER {window}",
        f"greatest(sum(credits) OVER {window}, 1)",
        2,
    )


RUNNING_GPA = f"""
SELECT id_nilai, id_mhs, id_ta, {_running_gpa_sql("term")} AS term_gpa, {_running_gpa_sql("career")} AS cumulative_gpa
FROM (
    SELECT id_nilai, id_mhs, id_ta, tahun_mulai, semester, coalesce(bobot_nilai, 0) AS points,
           coalesce(sks, 3) AS credits
    FROM nilai_mahasiswa JOIN krs USING (id_krs)
    LEFT JOIN mata_kuliah USING (id_mk) LEFT JOIN tahun_akademik USING (id_ta)
)
WINDOW term AS (PARTITION BY id_mhs, id_ta ORDER BY id_nilai),
       career AS (PARTITION BY id_mhs ORDER BY tahun_mulai NULLS LAST, semester, id_ta, id_nilai)
"""

REGRADE_SCORES = """
WITH scale (low, high, letter, points) AS (
    VALUES (85, 1000, 'A', 4.0), (80, 85, 'A-', 3.7), (75, 80, 'B+', 3.3), (70, 75, 'B', 3.0), (65, 70, 'B-', 2.7),
           (60, 65, 'C+', 2.3), (55, 60, 'C', 2.0), (45, 55, 'D', 1.0), (0, 45, 'E', 0.0)
)
SELECT id_nilai, letter, points::DECIMAL(3, 1) AS points, points IS DISTINCT FROM bobot_nilai AS points_changed
FROM nilai_mahasiswa LEFT JOIN scale ON nilai_angka >= low AND nilai_angka < high
"""

PREVIEW_TOP_GRADES = """
SELECT row_number() OVER (ORDER BY nilai_angka DESC NULLS LAST, tgl_input DESC, id_nilai)::INT AS position,
       id_nilai, id_krs, nilai_angka, greatest(count(*) OVER () - 10, 0) AS remaining_rows
FROM nilai_mahasiswa QUALIFY position <= 10
"""

APPEND_GRADE_BATCHES = """
WITH batches AS (SELECT *, if(tgl_input < DATE '2026-01-01', 1, 3) AS batch FROM nilai_mahasiswa)
SELECT batch_no, count(*) FILTER (batch = batch_no) AS rows_added, count(batch) AS rows_total,
       coalesce(sum(nilai_angka), 0)::DOUBLE AS score_sum
FROM (VALUES (1), (2), (3)) numbers (batch_no) LEFT JOIN batches ON batch <= batch_no GROUP BY batch_no
"""

INSERT_OR_IGNORE_GRADES = """
SELECT id_krs, id_nilai, nilai_angka, bobot_nilai, if(tgl_input < DATE '2026-01-01', 1, 2) AS batch_no
FROM nilai_mahasiswa WHERE nilai_angka IS NOT NULL AND bobot_nilai IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_krs ORDER BY batch_no, id_nilai) = 1
"""

MERGE_LATE_GRADES = f"""
SELECT id_ta, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (NOT was_stored) AS inserted,
       count(*) FILTER (was_stored AND tgl_input >= DATE '2026-01-01') AS replaced, count(*) AS rows_after,
       coalesce(sum(nilai_angka), 0)::DOUBLE AS score_sum
FROM {FINAL_GRADES} JOIN krs USING (id_krs)
JOIN (SELECT id_krs, min(tgl_input) < DATE '2026-01-01' AS was_stored FROM nilai_mahasiswa GROUP BY 1) USING (id_krs)
GROUP BY id_ta
"""

ASSIGN_SURROGATE_KEYS = """
SELECT id_krs, row_number() OVER (ORDER BY load_no, id_krs) AS sk_krs, load_no
FROM (SELECT id_krs, if(tanggal_krs < DATE '2026-01-01', 1, 2) AS load_no FROM krs)
"""
