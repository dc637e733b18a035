"""DuckDB SQL definitions of the KPIs and reports."""

from campusmart.plans.sql import divide_half_up_sql, linear_fit_sql
from campusmart.plans.warehouse.sql import AFTER_ALL_LOADS, AFTER_FIRST_LOAD

_MEAN_GPA = (
    f"{divide_half_up_sql('sum(ipk_kumulatif)', 'count(*)', 3)} AS rata_rata_ipk"
)
_STUDENT_COUNT = "count(DISTINCT sk_mahasiswa)"
_ON_TIME_COUNT = f"{_STUDENT_COUNT} FILTER (tepat_waktu_flag = 1)"

# The four KPIs as CTEs over the warehouse tables.
KPI_TABLES = f"""
on_time AS (
    SELECT nama_prodi, jenjang, tahun_akademik, {_STUDENT_COUNT} AS total_mahasiswa_lulus, {_ON_TIME_COUNT} AS lulus_tepat_waktu,
           {divide_half_up_sql(f"100 * {_ON_TIME_COUNT}", _STUDENT_COUNT, 2)} AS rasio_tepat_waktu_pct
    FROM fact_kelulusan JOIN dim_prodi USING (sk_prodi) JOIN dim_waktu USING (sk_waktu)
    WHERE lulus_flag = 1 GROUP BY ALL
),
trend AS (
    SELECT tahun_akademik, label_semester, periode_label, {_MEAN_GPA}, min(ipk_kumulatif)::DOUBLE AS ipk_min,
           max(ipk_kumulatif)::DOUBLE AS ipk_max, {_STUDENT_COUNT} AS jumlah_mahasiswa
    FROM fact_kelulusan JOIN dim_waktu USING (sk_waktu) WHERE ipk_kumulatif IS NOT NULL GROUP BY ALL
),
by_wage AS (
    SELECT nama_provinsi, kategori_ekonomi, {divide_half_up_sql("ump_terbaru", "1000000", 2)} AS ump_juta, {_MEAN_GPA},
           {_STUDENT_COUNT} AS jumlah_mahasiswa, ump_terbaru
    FROM fact_kelulusan JOIN dim_demografi_ekonomi USING (sk_demografi) WHERE ipk_kumulatif IS NOT NULL GROUP BY ALL
),
by_school AS (
    SELECT akreditasi_sma_asal AS akreditasi_sma, nama_prodi, {_MEAN_GPA},
           {divide_half_up_sql("sum(nilai_angka)", "count(nilai_angka)", 2)} AS rata_rata_nilai, {_STUDENT_COUNT} AS jumlah_mahasiswa
    FROM fact_kelulusan JOIN dim_prodi USING (sk_prodi) JOIN dim_mahasiswa USING (sk_mahasiswa)
    WHERE ipk_kumulatif IS NOT NULL AND is_current = 1 GROUP BY ALL
)
"""

_ALL_KPI_ROWS = """(
    SELECT 1 AS kpi, nama_prodi AS group_1, jenjang AS group_2, tahun_akademik::VARCHAR AS group_3,
           rasio_tepat_waktu_pct AS measure, total_mahasiswa_lulus AS students, NULL::DOUBLE AS ipk_min,
           NULL::DOUBLE AS ipk_max, NULL::DOUBLE AS rata_rata_nilai
    FROM on_time
    UNION ALL
    SELECT 2, tahun_akademik::VARCHAR, label_semester, periode_label, rata_rata_ipk, jumlah_mahasiswa, ipk_min, ipk_max,
           NULL
    FROM trend
    UNION ALL
    SELECT 3, nama_provinsi, kategori_ekonomi, ump_terbaru::VARCHAR, rata_rata_ipk, jumlah_mahasiswa, NULL, NULL, NULL
    FROM by_wage
    UNION ALL
    SELECT 4, akreditasi_sma, nama_prodi, NULL, rata_rata_ipk, jumlah_mahasiswa, NULL, NULL, rata_rata_nilai
    FROM by_school
)"""

# Query suffixes that select the union of all four KPIs, with either all metrics or only the main ones.
KPI_FIGURES = f"{KPI_TABLES} SELECT * FROM {_ALL_KPI_ROWS}"
KPI_OVERVIEW = f"{KPI_TABLES} SELECT * EXCLUDE (ipk_min, ipk_max, rata_rata_nilai) FROM {_ALL_KPI_ROWS}"

RESTATE_KPI_FILES = f"""
SELECT kpi, group_1, group_2, group_3, max(measure) FILTER (NOT reloaded) AS measure_before,
       max(students) FILTER (NOT reloaded) AS students_before, max(measure) FILTER (reloaded) AS measure_after,
       max(students) FILTER (reloaded) AS students_after,
       CASE WHEN bool_and(reloaded) THEN 'added' WHEN NOT bool_or(reloaded) THEN 'removed'
            WHEN count(DISTINCT (measure, students)) > 1 THEN 'changed' ELSE 'same' END AS change
FROM (
    SELECT *, false AS reloaded FROM ({AFTER_FIRST_LOAD}, {KPI_OVERVIEW})
    UNION ALL SELECT *, true FROM ({AFTER_ALL_LOADS}, {KPI_OVERVIEW})
)
GROUP BY 1, 2, 3, 4
"""

_REPORT_CTES = f"""{AFTER_FIRST_LOAD}, {KPI_TABLES},
ratings (position, akreditasi_sma, label) AS (
    VALUES (1, 'A', 'Akreditasi A'), (2, 'B', 'Akreditasi B'), (3, 'C', 'Akreditasi C'),
           (4, 'TT', 'Tidak Terakreditasi')
),
tiers (position, kategori_ekonomi) AS (VALUES (1, 'Tinggi'), (2, 'Menengah'), (3, 'Rendah')),
ratio_by_program AS (
    SELECT nama_prodi, mean AS rasio_tepat_waktu_pct, row_number() OVER (ORDER BY mean, nama_prodi)::INT AS position
    FROM (SELECT nama_prodi, sum(round(rasio_tepat_waktu_pct * 100)) / (100 * count(*)) AS mean FROM on_time GROUP BY 1)
),
ratio_by_year AS (SELECT tahun_akademik, avg(rasio_tepat_waktu_pct) AS rasio_tepat_waktu_pct FROM on_time GROUP BY 1),
gpa_by_year AS (
    SELECT tahun_akademik, avg(trend.rata_rata_ipk) AS rata_rata_ipk, min(ipk_min) AS ipk_min, max(ipk_max) AS ipk_max,
           sum(jumlah_mahasiswa)::BIGINT AS jumlah_mahasiswa, avg(avg(trend.rata_rata_ipk)) OVER () AS overall_ipk
    FROM trend GROUP BY 1
),
gpa_overall AS (SELECT count(*) AS years, avg(rata_rata_ipk) AS overall_ipk FROM gpa_by_year),
wage_correlation AS (SELECT count(*) AS provinces, {linear_fit_sql("ump_juta", "rata_rata_ipk")} FROM by_wage),
wage_trend_line AS (
    SELECT n::INT AS point_no, low + (high - low) * n / 99 AS ump_juta, intercept + slope * ump_juta AS fitted_ipk
    FROM (
        SELECT slope, intercept,
               (SELECT min(ump_juta) FROM by_wage) AS low, (SELECT max(ump_juta) FROM by_wage) AS high,
               unnest(range(100)) AS n
        FROM wage_correlation WHERE slope IS NOT NULL
    )
),
gpa_by_tier AS (
    SELECT position, kategori_ekonomi, avg(rata_rata_ipk) AS rata_rata_ipk,
           sum(jumlah_mahasiswa)::BIGINT AS jumlah_mahasiswa
    FROM tiers LEFT JOIN by_wage USING (kategori_ekonomi) GROUP BY ALL
),
gpa_by_accreditation AS (
    SELECT position, akreditasi_sma, avg(rata_rata_ipk) AS rata_rata_ipk
    FROM ratings LEFT JOIN by_school USING (akreditasi_sma) GROUP BY ALL
),
gpa_matrix AS (
    SELECT position, akreditasi_sma, label, nama_prodi, rata_rata_ipk
    FROM (
        SELECT *,
               unnest((SELECT list(DISTINCT nama_prodi) FROM by_school JOIN ratings USING (akreditasi_sma))) nama_prodi
        FROM ratings
    )
    LEFT JOIN by_school USING (akreditasi_sma, nama_prodi)
)
"""

KPI_ON_TIME_RATIO = f"{_REPORT_CTES} SELECT * FROM on_time"
KPI_GPA_TREND = f"{_REPORT_CTES} SELECT * FROM trend"
KPI_GPA_BY_WAGE = f"{_REPORT_CTES} SELECT * EXCLUDE (ump_terbaru) FROM by_wage"
KPI_GPA_BY_SCHOOL = f"{_REPORT_CTES} SELECT * FROM by_school"
REPORT_RATIO_BY_PROGRAM = f"{_REPORT_CTES} SELECT * FROM ratio_by_program"
REPORT_RATIO_BY_YEAR = f"{_REPORT_CTES} SELECT * FROM ratio_by_year"
REPORT_GPA_BY_YEAR = f"{_REPORT_CTES} SELECT * FROM gpa_by_year"
REPORT_GPA_OVERALL = f"{_REPORT_CTES} SELECT * FROM gpa_overall"
REPORT_WAGE_CORRELATION = f"{_REPORT_CTES} SELECT * FROM wage_correlation"
REPORT_WAGE_TREND_LINE = f"{_REPORT_CTES} SELECT * FROM wage_trend_line"
REPORT_GPA_BY_TIER = f"{_REPORT_CTES} SELECT * FROM gpa_by_tier"
REPORT_GPA_BY_ACCREDITATION = f"{_REPORT_CTES} SELECT * FROM gpa_by_accreditation"
REPORT_GPA_MATRIX = f"{_REPORT_CTES} SELECT * FROM gpa_matrix"

PUBLISH_KPI_REPORTS = f"""{_REPORT_CTES}
SELECT 'ratio_by_program' AS report, nama_prodi AS item, rasio_tepat_waktu_pct AS measure FROM ratio_by_program
UNION ALL SELECT 'ratio_by_year', tahun_akademik::VARCHAR, rasio_tepat_waktu_pct FROM ratio_by_year
UNION ALL SELECT 'gpa_by_year', tahun_akademik::VARCHAR, rata_rata_ipk FROM gpa_by_year
UNION ALL SELECT 'gpa_overall', NULL, overall_ipk FROM gpa_overall
UNION ALL SELECT 'wage_correlation', NULL, pearson_r FROM wage_correlation
UNION ALL SELECT 'wage_trend_line', point_no::VARCHAR, fitted_ipk FROM wage_trend_line
UNION ALL SELECT 'gpa_by_tier', kategori_ekonomi, rata_rata_ipk FROM gpa_by_tier
UNION ALL SELECT 'gpa_by_accreditation', akreditasi_sma, rata_rata_ipk FROM gpa_by_accreditation
UNION ALL SELECT 'gpa_matrix', akreditasi_sma || '|' || nama_prodi, rata_rata_ipk FROM gpa_matrix
"""
