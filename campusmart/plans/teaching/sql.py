"""DuckDB SQL implementations of the teaching analyses."""

from campusmart.plans.sql import APPROVED_ENROLLMENTS, FINAL_GRADES

GRADING_BACKLOG = f"""
SELECT id_dosen, id_ta, count(*) AS enrollments, count(*) FILTER (waits) AS unmarked,
       count(DISTINCT id_mhs) FILTER (waits) AS students_waiting, min(tanggal_krs) FILTER (waits) AS oldest_filed
FROM (
    SELECT *, id_krs NOT IN (SELECT id_krs FROM nilai_mahasiswa WHERE bobot_nilai IS NOT NULL) AS waits FROM {APPROVED_ENROLLMENTS}
)
GROUP BY id_dosen, id_ta HAVING unmarked > 0
"""

LECTURER_WORKLOAD = f"""
SELECT *, median(student_credits) OVER (PARTITION BY id_prodi, id_ta)::DOUBLE AS program_median
FROM (
    SELECT id_dosen, id_ta, dosen.id_prodi, count(DISTINCT id_mk) AS courses, count(DISTINCT id_mhs) AS students,
           sum(coalesce(sks, 3))::BIGINT AS student_credits
    FROM (SELECT DISTINCT id_dosen, id_ta, id_mk, id_mhs FROM {APPROVED_ENROLLMENTS})
    JOIN dosen USING (id_dosen) LEFT JOIN mata_kuliah USING (id_mk) GROUP BY ALL
)
"""

LECTURER_GRADING_BIAS = f"""
SELECT id_dosen, count(*) AS compared, avg(nilai_angka) AS own_mean, avg(peer_total::DOUBLE / peers) AS peer_mean
FROM (
    SELECT id_dosen, nilai_angka, count(*) OVER course - count(*) OVER own AS peers,
           sum(nilai_angka) OVER course - sum(nilai_angka) OVER own AS peer_total
    FROM {APPROVED_ENROLLMENTS} JOIN {FINAL_GRADES} USING (id_krs) WHERE nilai_angka > 0 AND nilai_angka <= 100
    WINDOW course AS (PARTITION BY id_mk, id_ta), own AS (PARTITION BY id_mk, id_ta, id_dosen)
)
WHERE peers > 0 GROUP BY id_dosen
"""

HARDEST_COURSES = f"""
SELECT id_prodi,
       row_number() OVER (PARTITION BY id_prodi ORDER BY failed / graded DESC, graded DESC, id_mk)::INT AS place,
       id_mk, graded, failed, failed / graded AS fail_rate
FROM (
    SELECT id_prodi, id_mk, count(bobot_nilai) AS graded, count(*) FILTER (bobot_nilai < 1) AS failed
    FROM {APPROVED_ENROLLMENTS} JOIN {FINAL_GRADES} USING (id_krs) JOIN mata_kuliah USING (id_mk) GROUP BY ALL
)
WHERE graded >= 20 QUALIFY place <= 5
"""

GRADE_DISTRIBUTION_MATRIX = f"""
SELECT id_mk, id_ta, count(*) FILTER (letter = 'A') AS n_a, count(*) FILTER (letter = 'AB') AS n_ab,
       count(*) FILTER (letter = 'B') AS n_b, count(*) FILTER (letter = 'BC') AS n_bc,
       count(*) FILTER (letter = 'C') AS n_c, count(*) FILTER (letter = 'D') AS n_d,
       count(*) FILTER (letter = 'E') AS n_e,
       count(id_nilai) FILTER (letter IS NULL OR letter NOT IN ('A', 'AB', 'B', 'BC', 'C', 'D', 'E')) AS n_other,
       count(*) FILTER (id_nilai IS NULL) AS n_ungraded
FROM (SELECT *, rtrim(nilai_huruf, ' ') AS letter FROM {APPROVED_ENROLLMENTS} LEFT JOIN {FINAL_GRADES} USING (id_krs))
GROUP BY id_mk, id_ta
"""

PROGRAM_MEMBERS = """
SELECT id_prodi, nama_prodi,
       ARRAY(SELECT id_mk FROM mata_kuliah c WHERE c.id_prodi = p.id_prodi ORDER BY id_mk) AS course_ids,
       ARRAY(SELECT id_dosen FROM dosen d WHERE d.id_prodi = p.id_prodi ORDER BY id_dosen) AS lecturer_ids
FROM program_studi p
"""

PROGRAM_MEMBER_PAGES = """
SELECT id_prodi, kind, (place - 1) // 100 + 1 AS page_no, list(member ORDER BY member) AS member_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_prodi, kind ORDER BY member) AS place
    FROM (
        SELECT id_prodi, 'course' AS kind, id_mk AS member FROM mata_kuliah
        UNION ALL SELECT id_prodi, 'lecturer', id_dosen FROM dosen
    )
    SEMI JOIN program_studi USING (id_prodi)
)
GROUP BY ALL
"""

ENROLLMENT_ROLLUP = """
SELECT (3 - grouping(id_fakultas) - grouping(id_prodi) - grouping(tahun_mulai))::INT AS depth, id_fakultas, id_prodi,
       tahun_mulai AS tahun_akademik, count(*) AS enrollments, count(*) FILTER (status_krs = 'Dibatalkan') AS cancelled,
       sum(coalesce(sks, 3))::BIGINT AS credits, count(DISTINCT id_mhs) AS students
FROM krs LEFT JOIN mata_kuliah USING (id_mk) LEFT JOIN program_studi USING (id_prodi)
LEFT JOIN tahun_akademik USING (id_ta)
GROUP BY ROLLUP (id_fakultas, id_prodi, tahun_mulai) HAVING count(*) > 0
"""

COURSE_BUNDLES = f"""
WITH items AS (SELECT DISTINCT id_mhs, id_ta, id_mk FROM {APPROVED_ENROLLMENTS}),
everything AS (SELECT count(DISTINCT (id_mhs, id_ta)) FROM items),
singles AS (SELECT id_mk, count(*) / (FROM everything) AS share FROM items GROUP BY 1),
pairs AS (
    SELECT id_mhs, id_ta, a.id_mk AS course_1, b.id_mk AS course_2
    FROM items a JOIN items b USING (id_mhs, id_ta) WHERE a.id_mk < b.id_mk
),
bundles AS (
    SELECT course_1, course_2, NULL AS course_3, count(*) AS baskets FROM pairs GROUP BY 1, 2
    UNION ALL SELECT course_1, course_2, id_mk, count(*)
    FROM pairs JOIN items USING (id_mhs, id_ta) WHERE course_2 < id_mk GROUP BY 1, 2, 3
)
SELECT bundles.*,
       baskets / (FROM everything) / (a.share * b.share * coalesce(c.share, 1)) AS lift
FROM bundles JOIN singles a ON a.id_mk = course_1 JOIN singles b ON b.id_mk = course_2
LEFT JOIN singles c ON c.id_mk = course_3 WHERE baskets >= 20
"""

EXAM_SCHEDULING_GROUPS = f"""
WITH RECURSIVE seats AS (SELECT *, min(id_krs) OVER (PARTITION BY id_ta, id_mk, id_dosen) AS class FROM {APPROVED_ENROLLMENTS}),
links AS (SELECT DISTINCT a.class AS one, b.class AS other FROM seats a JOIN seats b USING (id_mhs, id_ta)),
lowest (class, group_id) USING KEY (class) AS (
    SELECT DISTINCT class, class FROM seats
    UNION ALL
    SELECT other, min(changed.group_id) FROM lowest changed JOIN links ON one = changed.class
    JOIN recurring.lowest known ON known.class = other WHERE changed.group_id < known.group_id GROUP BY other
),
grouped AS (SELECT * FROM seats JOIN lowest USING (class))
SELECT DISTINCT id_ta, id_mk, id_dosen, group_id, group_classes, group_students
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT class) AS group_classes, count(DISTINCT id_mhs) AS group_students
    FROM grouped GROUP BY 1
) USING (group_id)
"""
