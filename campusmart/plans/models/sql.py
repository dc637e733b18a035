"""DuckDB SQL for the per-program wage/GPA regression, the only model with a closed-form solution per group."""

from campusmart.plans.sql import LATEST_GPA, WAGES, linear_fit_sql

STUDENT_WAGE_GPA_FIT = f"""
SELECT id_prodi, count(*) AS students, {linear_fit_sql("ump_2026 / 1e6", "gpa")}
FROM mahasiswa JOIN {LATEST_GPA} USING (id_mhs) JOIN {WAGES} ON code = kode_provinsi_asal
WHERE ump_2026 IS NOT NULL GROUP BY id_prodi
"""
