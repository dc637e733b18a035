"""DuckDB SQL implementations of the student analyses."""

from campusmart.plans.sql import (
    APPROVED_ENROLLMENTS,
    FINAL_GRADES,
    LATEST_GPA,
    SCHOOL_RATING,
    SCHOOLS,
    STUDENT_STATES,
    TERMS_ENROLLED,
    normalize_text_sql,
    divide_half_up_sql,
    strip_sql,
)

_NORMALIZED_STATUS = normalize_text_sql("status_mhs")

_COURSE_ATTEMPTS = f"""(
    SELECT id_mhs, id_ta, id_mk, tahun_mulai, semester, bobot_nilai AS points
    FROM {APPROVED_ENROLLMENTS} JOIN tahun_akademik USING (id_ta) LEFT JOIN nilai_mahasiswa USING (id_krs)
    QUALIFY row_number() OVER (PARTITION BY id_mhs, id_ta, id_mk ORDER BY tgl_input DESC NULLS LAST, id_nilai DESC) = 1
)"""

_CREDITS = "coalesce(sks, 3)"
_CREDITS_PASSED = f"coalesce(sum({_CREDITS}) FILTER (points >= 1), 0)::BIGINT"
_GRADED_CREDITS = f"sum({_CREDITS}) FILTER (points IS NOT NULL)"
_WEIGHTED_MEAN_POINTS = f"CASE WHEN {_GRADED_CREDITS} > 0 THEN sum(points * {_CREDITS})::DOUBLE / {_GRADED_CREDITS} END"

STUDENT_STATUS_TRANSITIONS = f"""
SELECT day AS tgl_ekstrak, CASE WHEN state_no = 1 THEN 'new' WHEN opens THEN 'changed' ELSE 'unchanged' END AS kind,
       old_status, status_mhs AS new_status, count(*) AS students
FROM {STUDENT_STATES} WHERE phase = 1 GROUP BY ALL
"""

PENDING_STUDENT_VERSIONS = f"""
SELECT s.id_mhs, if(m.id_mhs IS NULL, 'new', 'changed') AS kind, s.status_mhs
FROM (SELECT * FROM {STUDENT_STATES} QUALIFY state_no = max(state_no) OVER (PARTITION BY id_mhs)) s
LEFT JOIN mahasiswa m ON m.id_mhs = s.id_mhs
WHERE m.id_mhs IS NULL OR m.status_mhs IS DISTINCT FROM s.status_mhs
"""

STUDENT_HEADCOUNT_BY_MONTH = f"""
SELECT snapshot_date, id_prodi, {_NORMALIZED_STATUS} AS status, count(*) AS students
FROM (
    SELECT * FROM (SELECT make_date(2026, unnest(range(1, 9)), 1) AS snapshot_date)
    JOIN {STUDENT_STATES} ON phase = 0 OR day <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id_mhs ORDER BY state_no DESC) = 1
)
GROUP BY ALL
"""

GRADES_AS_OF_STUDENT_VERSION = f"""
WITH versions AS (
    SELECT id_mhs, row_number() OVER (PARTITION BY id_mhs ORDER BY state_no)::INT AS version_no, status_mhs, day
    FROM {STUDENT_STATES} WHERE opens
)
SELECT id_nilai, k.id_mhs, version_no, status_mhs, day AS tgl_efektif, day > tgl_input AS backdated
FROM nilai_mahasiswa JOIN krs k USING (id_krs)
LEFT JOIN versions v ON v.id_mhs = k.id_mhs AND (day <= tgl_input OR version_no = 1)
QUALIFY row_number() OVER (PARTITION BY id_nilai ORDER BY version_no DESC) = 1
"""

STUDENT_TERM_SNAPSHOT = f"""
SELECT id_mhs, id_ta, count(*) AS courses, sum({_CREDITS})::BIGINT AS credits_taken,
       {_CREDITS_PASSED} AS credits_passed, {_WEIGHTED_MEAN_POINTS} AS term_gpa,
       sum({_CREDITS_PASSED}) OVER (PARTITION BY id_mhs ORDER BY tahun_mulai, semester, id_ta)::BIGINT
           AS credits_to_date
FROM {_COURSE_ATTEMPTS} LEFT JOIN mata_kuliah USING (id_mk) GROUP BY id_mhs, id_ta, tahun_mulai, semester
"""

STUDENT_TRANSCRIPTS = f"""
WITH results AS (
    SELECT id_mhs, id_mk, max(bobot_nilai) AS points FROM {APPROVED_ENROLLMENTS} JOIN {FINAL_GRADES} USING (id_krs) GROUP BY ALL
)
SELECT id_mhs, count(points) AS courses, {_CREDITS_PASSED} AS credits_earned, {_WEIGHTED_MEAN_POINTS} AS gpa,
       coalesce(list(id_mk ORDER BY id_mk) FILTER (points < 1), []) AS failed_courses
FROM mahasiswa LEFT JOIN results USING (id_mhs) LEFT JOIN mata_kuliah USING (id_mk) GROUP BY id_mhs
"""

COURSE_RETAKES = f"""
SELECT id_mhs, id_mk, arg_min(id_ta, n) AS first_term, count(*) AS attempts,
       min(n) FILTER (points >= 1)::INT AS passing_attempt, arg_min(id_ta, n) FILTER (points >= 1) AS passing_term,
       max(points) AS best_points
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_mhs, id_mk ORDER BY tahun_mulai, semester, id_ta) AS n
    FROM {_COURSE_ATTEMPTS} WHERE points IS NOT NULL
)
GROUP BY id_mhs, id_mk HAVING arg_min(points, n) < 1
"""

STUDY_BREAKS = f"""
WITH regular AS (
    SELECT id_ta, row_number() OVER (ORDER BY tahun_mulai, semester, id_ta) AS n
    FROM tahun_akademik WHERE semester IN (1, 2)
),
attended AS (
    SELECT *, n - row_number() OVER (PARTITION BY id_mhs ORDER BY n) AS run
    FROM (SELECT DISTINCT id_mhs, id_ta, n FROM {APPROVED_ENROLLMENTS} JOIN regular USING (id_ta))
)
SELECT id_mhs, arg_max(id_ta, n) AS last_term, lead(arg_min(id_ta, n)) OVER w AS return_term,
       (lead(min(n)) OVER w - max(n) - 1)::INT AS terms_missed, count(*)::INT AS terms_before
FROM attended GROUP BY id_mhs, run WINDOW w AS (PARTITION BY id_mhs ORDER BY run) QUALIFY return_term IS NOT NULL
"""

COHORT_GRADUATION_RATE = f"""
SELECT id_prodi, tahun_masuk, count(*) AS students, count(*) FILTER (status = 'lulus') AS graduated,
       count(*) FILTER (status = 'lulus' AND n <= 8) AS on_time, count(*) FILTER (status = 'do') AS dropped_out,
       {divide_half_up_sql("100 * on_time", "students", 2)} AS on_time_pct,
       median(n) FILTER (status = 'lulus')::DOUBLE AS median_terms
FROM (SELECT *, {_NORMALIZED_STATUS} AS status, coalesce(terms, 0) AS n FROM mahasiswa LEFT JOIN {TERMS_ENROLLED} USING (id_mhs))
GROUP BY id_prodi, tahun_masuk
"""

COHORT_RETENTION = f"""
WITH active AS (SELECT DISTINCT id_mhs, tahun_mulai FROM {APPROVED_ENROLLMENTS} JOIN tahun_akademik USING (id_ta))
SELECT id_prodi, tahun_masuk, y.tahun_mulai - tahun_masuk AS years_since_entry, count(*) AS cohort_size,
       count(a.id_mhs) AS enrolled, count(b.id_mhs) AS continued, count(a.id_mhs) / count(*) AS retention
FROM mahasiswa m JOIN (SELECT DISTINCT tahun_mulai FROM tahun_akademik) y ON y.tahun_mulai >= tahun_masuk
LEFT JOIN active a ON a.id_mhs = m.id_mhs AND a.tahun_mulai = y.tahun_mulai
LEFT JOIN active b ON b.id_mhs = a.id_mhs AND b.tahun_mulai = a.tahun_mulai - 1
GROUP BY ALL
"""

COHORT_TOP_STUDENTS = f"""
SELECT id_mhs, id_prodi, tahun_masuk, gpa,
       rank() OVER (PARTITION BY id_prodi, tahun_masuk ORDER BY gpa DESC)::INT AS place,
       count(*) OVER (PARTITION BY id_prodi, tahun_masuk) AS ranked_students
FROM mahasiswa JOIN {LATEST_GPA} USING (id_mhs) QUALIFY place <= 3
"""

ADMISSION_FUNNEL = f"""
SELECT id_ta, {normalize_text_sql("jalur_masuk")} AS route, count(*) AS applications, count(DISTINCT id_mhs) AS applicants,
       count(DISTINCT id_mhs) FILTER (status_diterima) AS accepted,
       count(DISTINCT id_mhs) FILTER (status_diterima AND studies) AS enrolled,
       count(DISTINCT id_mhs) FILTER (status_diterima AND studies AND finished) AS graduated
FROM (
    SELECT *, id_mhs IN (SELECT id_mhs FROM {APPROVED_ENROLLMENTS}) AS studies,
           id_mhs IN (SELECT id_mhs FROM mahasiswa WHERE {_NORMALIZED_STATUS} = 'lulus') AS finished
    FROM pendaftaran
)
GROUP BY ALL
"""

FEEDER_SCHOOL_RESULTS = f"""
SELECT school_name, {SCHOOL_RATING} AS akreditasi, count(*) AS students,
       count(*) FILTER (status = 'lulus') AS graduated,
       count(*) FILTER (status = 'do') AS dropped_out, avg(gpa) AS mean_gpa
FROM (SELECT id_mhs, {strip_sql("nama_sma_asal")} AS school_name, {_NORMALIZED_STATUS} AS status FROM mahasiswa)
LEFT JOIN {LATEST_GPA} USING (id_mhs) LEFT JOIN {SCHOOLS} ON school = school_name
WHERE school_name <> '' GROUP BY ALL
"""

STUDENT_ENTRY_TERM = """
SELECT id_mhs, tahun_masuk, min(id_ta) AS id_ta, arg_min(kode_ta, id_ta) AS kode_ta
FROM mahasiswa LEFT JOIN tahun_akademik ON tahun_mulai = tahun_masuk AND semester = 1 GROUP BY ALL
"""

FIRST_ELIGIBLE_TERMS = """
SELECT id_mhs, id_ta, row_number() OVER (PARTITION BY id_mhs ORDER BY tahun_mulai, semester, id_ta)::INT AS term_no
FROM mahasiswa JOIN tahun_akademik ON tahun_mulai >= tahun_masuk
QUALIFY term_no <= CASE status_mhs WHEN 'Lulus' THEN 9 WHEN 'DO' THEN 4 ELSE 6 END
"""

NOMINAL_REGISTRATION_DATES = """
SELECT id_krs, make_date(tahun_mulai, if(semester = 1, 8, 2), least(day(tanggal_krs), 20)) AS nominal_date,
       (tanggal_krs - nominal_date)::INT AS days_after
FROM krs LEFT JOIN (SELECT * FROM tahun_akademik WHERE tahun_mulai BETWEEN 1 AND 9999) USING (id_ta)
"""

ISSUE_STANDARD_CODES = """
SELECT 'student' AS kind, id_mhs AS source_id,
       printf('A%02d%02d%04d', (tahun_masuk % 100 + 100) % 100, id_prodi, id_mhs) AS code, NULL::VARCHAR AS title
FROM mahasiswa
UNION ALL SELECT 'lecturer', id_dosen, format('{:010d}', id_dosen::HUGEINT + 1000000000), NULL FROM dosen
UNION ALL SELECT 'course', id_mk, left(kode_prodi, 3) || printf('%03d', id_mk), nama_mk || ' (' || kode_prodi || ')'
FROM mata_kuliah LEFT JOIN program_studi USING (id_prodi)
"""
