"""DuckDB SQL definitions of the warehouse tables, computed directly from the full history without merges."""

from campusmart.plans.quality.audits import SCHEMA_CONSTRAINTS
from campusmart.plans.sql import (
    SCHOOL_RATING,
    SCHOOLS,
    STUDENT_STATES,
    TERMS_ENROLLED,
    WAGES,
    normalize_text_sql,
    states,
    strip_sql,
)
from campusmart.schemas import WAREHOUSE_SCHEMAS


def _first_and_last_state_sql(table: str, key: str, columns: str) -> str:
    """Build a subquery returning each member's surrogate key ``sk``, first state ``f`` and last state ``l``."""
    return f"""(
        SELECT {key} AS id, first(s ORDER BY phase, day) AS f, last(s ORDER BY phase, day) AS l,
               row_number() OVER (ORDER BY min((phase, day)), {key}) AS sk
        FROM {states(table, key, columns)} s GROUP BY {key}
    )"""


_PROGRAMS = _first_and_last_state_sql(
    "program_studi",
    "id_prodi",
    "kode_prodi, nama_prodi, jenjang, id_fakultas, akreditasi_prodi",
)
_TERMS = _first_and_last_state_sql(
    "tahun_akademik", "id_ta", "kode_ta, tahun_mulai, semester"
)
_COURSES = _first_and_last_state_sql(
    "mata_kuliah", "id_mk", "kode_mk, nama_mk, sks, semester_ke, id_prodi, jenis_mk"
)
_LECTURERS = _first_and_last_state_sql(
    "dosen",
    "id_dosen",
    "nidn, nama_dosen, id_prodi, jabatan_akademik, pendidikan_terakhir, status_aktif",
)

_WAREHOUSE_CTES = f"""
programs AS {_PROGRAMS},
courses AS {_COURSES},
student_states AS {STUDENT_STATES},
dim_waktu AS (
    SELECT sk AS sk_waktu, id AS id_ta_sumber, l.kode_ta, l.tahun_mulai AS tahun_akademik, l.semester,
           CASE l.semester WHEN 1 THEN 'Ganjil' WHEN 2 THEN 'Genap' END AS label_semester,
           2 * f.semester - 1 AS kuartal, f.tahun_mulai || '/' || (f.tahun_mulai + 1) AS tahun_ajaran,
           'Semester ' || label_semester || ' ' || l.tahun_mulai || '/' || (l.tahun_mulai + 1) AS periode_label
    FROM {_TERMS}
),
dim_prodi AS (
    SELECT sk AS sk_prodi, id AS id_prodi_sumber, f.kode_prodi, l.nama_prodi, f.jenjang, kode AS kode_fakultas,
           nama AS nama_fakultas, coalesce(rtrim(l.akreditasi_prodi, ' '), 'B') AS akreditasi_prodi
    FROM programs LEFT JOIN referensi ON jenis = 'fakultas' AND id_ref = f.id_fakultas
),
wage_revisions AS (
    SELECT kode_provinsi::VARCHAR AS code, ump_2026, tgl_ekstrak FROM perubahan_master
    WHERE nama_tabel = 'ump_provinsi' AND kode_provinsi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kode_provinsi ORDER BY tgl_ekstrak DESC, id_perubahan DESC) = 1
),
dim_demografi_ekonomi AS (
    SELECT row_number() OVER (ORDER BY kode) AS sk_demografi, kode AS kode_provinsi, nama AS nama_provinsi,
           ump_2023, ump_2024, ump_2025, wage AS ump_2026, first_wage AS ump_terbaru, 2026 AS tahun_ump_terbaru,
           CASE WHEN wage >= 3500000 THEN 'Tinggi' WHEN wage >= 2500000 THEN 'Menengah' ELSE 'Rendah' END
               AS kategori_ekonomi,
           'BPS Indonesia' AS sumber_data,
           coalesce((SELECT max(tgl_ekstrak) FROM wage_revisions), DATE '2026-01-01') AS tgl_update_dw
    FROM (
        SELECT kode, nama, ump_2023, ump_2024, ump_2025, coalesce(w.ump_2026, 0) AS first_wage,
               coalesce(if(r.code IS NULL, w.ump_2026, r.ump_2026), 0) AS wage
        FROM referensi LEFT JOIN {WAGES} w ON w.code = kode LEFT JOIN wage_revisions r ON r.code = kode
        WHERE jenis = 'provinsi'
    )
),
dim_mahasiswa AS (
    SELECT row_number() OVER (ORDER BY phase, day, id_mhs) AS sk_mahasiswa, id_mhs AS id_mhs_sumber, nim, nama_mhs,
           jenis_kelamin, kode_provinsi_asal, {strip_sql("s.nama_sma_asal")} AS nama_sma_asal,
           {SCHOOL_RATING} AS akreditasi_sma_asal, p.sk AS sk_prodi, tahun_masuk, status_mhs, day AS tgl_efektif,
           lead(day, 1, DATE '9999-12-31') OVER w AS tgl_kadaluarsa, (lead(day) OVER w IS NULL)::INT AS is_current
    FROM student_states s
    LEFT JOIN {SCHOOLS} ON school = {strip_sql("s.nama_sma_asal")}
    LEFT JOIN programs p ON p.id = s.id_prodi AND (p.f.phase, p.f.day) <= (s.phase, s.day)
    WHERE opens WINDOW w AS (PARTITION BY id_mhs ORDER BY phase, day)
),
dim_dosen AS (
    SELECT d.sk AS sk_dosen, d.id AS id_dosen_sumber, d.l.nidn, d.l.nama_dosen, d.l.jabatan_akademik,
           d.l.pendidikan_terakhir, coalesce(p.sk, 1) AS sk_prodi, coalesce(d.l.status_aktif::INT, 0) AS status_aktif,
           d.l.day AS tgl_update_dw
    FROM {_LECTURERS} d LEFT JOIN programs p ON p.id = d.l.id_prodi AND (p.f.phase, p.f.day) <= (d.l.phase, d.l.day)
),
dim_mata_kuliah AS (
    SELECT c.sk AS sk_mk, c.id AS id_mk_sumber, c.f.kode_mk, c.l.nama_mk, c.l.sks, c.l.semester_ke, c.f.jenis_mk,
           coalesce(p.sk, 1) AS sk_prodi
    FROM courses c LEFT JOIN programs p ON p.id = c.f.id_prodi AND (p.f.phase, p.f.day) <= (c.f.phase, c.f.day)
),
students AS (
    SELECT s.id_mhs, sk_mahasiswa, coalesce(p.sk, 1) AS own_program, sk_demografi,
           {normalize_text_sql("s.status_mhs")} = 'lulus' AND terms <= 8 AS on_time
    FROM (SELECT * FROM student_states QUALIFY state_no = max(state_no) OVER (PARTITION BY id_mhs)) s
    JOIN dim_mahasiswa ON id_mhs_sumber = s.id_mhs AND is_current = 1
    LEFT JOIN programs p ON p.id = s.id_prodi
    LEFT JOIN dim_demografi_ekonomi ON kode_provinsi = s.kode_provinsi_asal
    LEFT JOIN {TERMS_ENROLLED} t ON t.id_mhs = s.id_mhs
),
keyed AS (
    SELECT id_krs, status_krs, coalesce(sk_waktu, 1) AS sk_waktu, coalesce(sk_mahasiswa, 1) AS sk_mahasiswa,
           coalesce(sk_mk, 1) AS sk_mk, coalesce(sk_dosen, 1) AS sk_dosen, coalesce(c.sk_prodi, 1) AS sk_prodi,
           coalesce(sk_demografi, 1) AS sk_demografi, coalesce(sks, 3) AS sks, coalesce(on_time::INT, 0) AS on_time
    FROM krs LEFT JOIN students USING (id_mhs) LEFT JOIN dim_waktu ON id_ta_sumber = id_ta
    LEFT JOIN dim_mata_kuliah c ON id_mk_sumber = id_mk LEFT JOIN dim_dosen ON id_dosen_sumber = id_dosen
),
fact_pendaftaran AS (
    SELECT id_pendaftaran AS id_pendaftaran_sumber, coalesce(sk_waktu, 1) AS sk_waktu, sk_mahasiswa,
           own_program AS sk_prodi, coalesce(sk_demografi, 1) AS sk_demografi, jalur_masuk,
           status_diterima::INT AS status_diterima, 1 AS jumlah_pendaftar, TIMESTAMP '2026-08-01' AS tgl_load
    FROM pendaftaran JOIN students USING (id_mhs) LEFT JOIN dim_waktu ON id_ta_sumber = id_ta
),
fact_krs AS (
    SELECT id_krs AS id_krs_sumber, sk_waktu, sk_mahasiswa, sk_mk, sk_dosen, sk_prodi, sks AS sks_diambil, status_krs,
           1 AS jumlah_krs, TIMESTAMP '2026-08-01' AS tgl_load
    FROM keyed
),
fact_kelulusan AS (
    SELECT id_nilai AS id_nilai_sumber, sk_waktu, sk_mahasiswa, sk_mk, sk_dosen, sk_prodi, sk_demografi,
           nullif(nilai_angka, 0) AS nilai_angka, rtrim(nilai_huruf, ' ') AS nilai_huruf,
           coalesce(n.bobot_nilai, 0)::DECIMAL(3, 1) AS bobot_nilai, nullif(ip_semester, 0) AS ip_semester,
           nullif(ipk_kumulatif, 0) AS ipk_kumulatif, sks AS sks_mk,
           coalesce(n.bobot_nilai >= 1, false)::INT AS lulus_flag, on_time AS tepat_waktu_flag,
           TIMESTAMP '2026-08-01' AS tgl_load
    FROM nilai_mahasiswa n JOIN keyed USING (id_krs)
)
"""

# WITH clauses that define all nine tables: one after all extracts, the other after the initial load only.
AFTER_ALL_LOADS = f"WITH {_WAREHOUSE_CTES}"
AFTER_FIRST_LOAD = f"WITH perubahan_master AS (SELECT * FROM main.perubahan_master WHERE false), {_WAREHOUSE_CTES}"

_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum(list_sum([*COLUMNS('^sk_')])), 0)::BIGINT AS key_sum FROM {name}"""
    for name in WAREHOUSE_SCHEMAS
)

LOAD_WAREHOUSE = f"{AFTER_FIRST_LOAD} {_CONTROL_TOTALS}"
RELOAD_WAREHOUSE = f"{AFTER_ALL_LOADS} {_CONTROL_TOTALS}"
LOAD_DIM_TERM = f"{AFTER_ALL_LOADS} SELECT * FROM dim_waktu"
LOAD_DIM_PROGRAM = f"{AFTER_ALL_LOADS} SELECT * FROM dim_prodi"
LOAD_DIM_REGION_ECONOMY = f"{AFTER_ALL_LOADS} SELECT * FROM dim_demografi_ekonomi"
LOAD_DIM_STUDENT = f"{AFTER_ALL_LOADS} SELECT * FROM dim_mahasiswa"
LOAD_DIM_LECTURER = f"{AFTER_ALL_LOADS} SELECT * FROM dim_dosen"
LOAD_DIM_COURSE = f"{AFTER_ALL_LOADS} SELECT * FROM dim_mata_kuliah"
LOAD_FACT_ADMISSION = f"{AFTER_FIRST_LOAD} SELECT * FROM fact_pendaftaran"
LOAD_FACT_ENROLLMENT = f"{AFTER_FIRST_LOAD} SELECT * FROM fact_krs"
LOAD_FACT_GRADE = f"{AFTER_FIRST_LOAD} SELECT * FROM fact_kelulusan"

EXPORT_GRADE_STAR = f"""{AFTER_FIRST_LOAD}
SELECT id_nilai_sumber, tahun_akademik, semester, nim, nama_mk, nama_dosen, nama_prodi, nama_provinsi, nilai_angka,
       lulus_flag
FROM fact_kelulusan JOIN dim_prodi USING (sk_prodi) JOIN dim_waktu USING (sk_waktu)
JOIN dim_mahasiswa USING (sk_mahasiswa) JOIN dim_mata_kuliah USING (sk_mk) JOIN dim_dosen USING (sk_dosen)
JOIN dim_demografi_ekonomi USING (sk_demografi)
"""

REPAIR_LATE_MEMBER_KEYS = f"""{AFTER_ALL_LOADS}
SELECT id_krs AS id_krs_sumber, key_column, source_id, sk IS NOT NULL AS repaired, coalesce(sk, 1) AS new_key
FROM (
    SELECT id_krs, 'sk_mahasiswa' AS key_column, id_mhs AS source_id, sk_mahasiswa AS sk
    FROM krs ANTI JOIN mahasiswa USING (id_mhs) LEFT JOIN dim_mahasiswa ON id_mhs_sumber = id_mhs AND is_current = 1
    UNION ALL SELECT id_krs, 'sk_mk', id_mk, sk_mk
    FROM krs ANTI JOIN mata_kuliah USING (id_mk) LEFT JOIN dim_mata_kuliah ON id_mk_sumber = id_mk
    UNION ALL SELECT id_krs, 'sk_dosen', id_dosen, sk_dosen
    FROM krs ANTI JOIN dosen USING (id_dosen) LEFT JOIN dim_dosen ON id_dosen_sumber = id_dosen
    UNION ALL SELECT id_krs, 'sk_waktu', id_ta, sk_waktu
    FROM krs ANTI JOIN tahun_akademik USING (id_ta) LEFT JOIN dim_waktu ON id_ta_sumber = id_ta
)
"""

_KEY_CHECKS = [
    (
        name,
        column,
        (
            "primary_key"
            if position == 0
            else "foreign_key" if column.startswith("sk_") else "one_current_row"
        ),
    )
    for name, schema in WAREHOUSE_SCHEMAS.items()
    for position, column in enumerate(schema.names)
    if position < 2 or column.startswith("sk_")
]

# Merges preserve key integrity. The only violations are initial-load facts whose student version has since expired.
AUDIT_WAREHOUSE_KEYS = f"""{AFTER_ALL_LOADS},
booked AS (
    SELECT 'fact_pendaftaran' AS table_name, id_mhs FROM pendaftaran SEMI JOIN mahasiswa USING (id_mhs)
    UNION ALL SELECT 'fact_krs', id_mhs FROM krs
    UNION ALL SELECT 'fact_kelulusan', id_mhs FROM nilai_mahasiswa JOIN krs USING (id_krs)
),
stale AS (
    SELECT table_name, 'sk_mahasiswa' AS column_name, count(*) AS n
    FROM booked LEFT JOIN (SELECT id_mhs, row_number() OVER (ORDER BY id_mhs) AS sk FROM mahasiswa) USING (id_mhs)
    JOIN dim_mahasiswa ON sk_mahasiswa = coalesce(sk, 1) AND is_current = 0 GROUP BY ALL
)
SELECT table_name, column_name, rule, coalesce(n, 0) AS violations
FROM (VALUES {", ".join(map(str, _KEY_CHECKS))}) checks (table_name, column_name, rule)
LEFT JOIN stale USING (table_name, column_name)
"""

RESUME_WAREHOUSE_LOAD = """
WITH latest AS (
    SELECT id_mhs, status_mhs FROM perubahan_master WHERE nama_tabel = 'mahasiswa' AND id_mhs IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_mhs ORDER BY tgl_ekstrak DESC, id_perubahan DESC) = 1
),
versions AS (
    SELECT row_number() OVER (ORDER BY day, id_mhs) AS sk_mahasiswa, id_mhs AS id_mhs_sumber, day AS tgl_efektif,
           (day = max(day) OVER (PARTITION BY id_mhs))::INT AS is_current
    FROM (
        SELECT id_mhs, DATE '2026-01-01' AS day FROM mahasiswa
        UNION ALL SELECT id_mhs, DATE '2026-08-01' FROM latest ANTI JOIN mahasiswa USING (id_mhs, status_mhs)
    )
),
booked AS (
    SELECT coalesce(sk_mahasiswa, 1) AS sk, count(*) AS n
    FROM krs LEFT JOIN versions ON id_mhs_sumber = id_mhs AND is_current = 1 GROUP BY 1
)
SELECT versions.*, coalesce(n, 0) AS enrollments FROM versions LEFT JOIN booked ON sk = sk_mahasiswa
"""

ERASE_STUDENT_RECORDS = f"""{AFTER_ALL_LOADS},
listed AS (
    SELECT id_mhs_sumber AS id_mhs FROM dim_mahasiswa
    WHERE is_current = 1 AND tahun_masuk < 2019 AND status_mhs IN ('Lulus', 'DO')
),
booked AS (
    SELECT 1 AS fact, id_mhs, sk_mahasiswa
    FROM fact_pendaftaran JOIN pendaftaran ON id_pendaftaran = id_pendaftaran_sumber
    UNION ALL SELECT 2, id_mhs, sk_mahasiswa FROM keyed JOIN krs USING (id_krs)
    UNION ALL SELECT 3, id_mhs, sk_mahasiswa FROM keyed JOIN krs USING (id_krs) JOIN nilai_mahasiswa USING (id_krs)
)
SELECT sk_mahasiswa, id_mhs_sumber, if(erased, NULL, nim) AS nim, if(erased, NULL, nama_mhs) AS nama_mhs,
       if(erased, NULL, status_mhs) AS status_mhs, is_current, erased, count(*) FILTER (fact = 1) AS admissions,
       count(*) FILTER (fact = 2) AS enrollments, count(*) FILTER (fact = 3) AS grades
FROM (SELECT *, id_mhs_sumber IN (FROM listed) AS erased FROM dim_mahasiswa)
LEFT JOIN (FROM booked ANTI JOIN listed USING (id_mhs)) USING (sk_mahasiswa)
GROUP BY ALL
"""

_ACCEPTED_KEYS = {
    "provinsi": "SELECT kode FROM referensi WHERE jenis = 'provinsi'",
    "fakultas": "SELECT id_ref FROM referensi WHERE jenis = 'fakultas'",
}


def _screened(table: str) -> str:
    """Build two CTEs: the table with each row's rejection reason, and its valid rows under the original table name."""
    constraints = SCHEMA_CONSTRAINTS[table]
    (primary_key,), unique_columns = constraints.unique[
        "primary_key"
    ], constraints.unique.get("unique", constraints.unique["primary_key"])
    orphan_conditions = (
        f"{column} IS NOT NULL AND {column} NOT IN ({_ACCEPTED_KEYS.get(parent, f'SELECT {key} FROM {parent}')})"
        for column, (parent, key) in constraints.references.items()
    )
    return f"""
    screened_{table} AS MATERIALIZED (
        SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY fault, {", ".join(unique_columns)} ORDER BY {primary_key}) > 1,
                                     'unique', NULL)) AS reason
        FROM (
            SELECT *, CASE WHEN {" OR ".join(f"{column} IS NULL" for column in constraints.required)} THEN 'not_null'
                           WHEN {" OR ".join(f"length({name}) > {max_length}" for name, max_length in constraints.limits.items())}
                           THEN 'length' WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'foreign_key' END AS fault
            FROM main.{table}
        )
    ),
    {table} AS (SELECT * EXCLUDE (fault, reason) FROM screened_{table} WHERE reason IS NULL)"""


# For each validated table: its primary key, the surrogate key to report, and the join clause to its warehouse table.
_OUTCOME_LOOKUPS = {
    "referensi": (
        "id_ref",
        "sk_demografi",
        "dim_demografi_ekonomi ON jenis = 'provinsi' AND kode = kode_provinsi",
    ),
    "program_studi": (
        "id_prodi",
        "sk_prodi",
        "dim_prodi ON id_prodi = id_prodi_sumber",
    ),
    "tahun_akademik": ("id_ta", "sk_waktu", "dim_waktu ON id_ta = id_ta_sumber"),
    "dosen": ("id_dosen", "sk_dosen", "dim_dosen ON id_dosen = id_dosen_sumber"),
    "mata_kuliah": ("id_mk", "sk_mk", "dim_mata_kuliah ON id_mk = id_mk_sumber"),
    "mahasiswa": ("id_mhs", "sk_mahasiswa", "dim_mahasiswa ON id_mhs = id_mhs_sumber"),
    "pendaftaran": (
        "id_pendaftaran",
        "sk_mahasiswa",
        "fact_pendaftaran ON id_pendaftaran = id_pendaftaran_sumber",
    ),
    "krs": ("id_krs", "sk_mahasiswa", "fact_krs ON id_krs = id_krs_sumber"),
    "nilai_mahasiswa": (
        "id_nilai",
        "sk_mahasiswa",
        "fact_kelulusan ON id_nilai = id_nilai_sumber",
    ),
}
_ALL_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {primary_key} AS source_id, reason, if(reason IS NULL, {surrogate_key}, NULL) AS warehouse_key
        FROM screened_{table} LEFT JOIN {join_clause}"""
    for table, (primary_key, surrogate_key, join_clause) in _OUTCOME_LOOKUPS.items()
)

LOAD_VALIDATED_WAREHOUSE = f"""
WITH {", ".join(map(_screened, SCHEMA_CONSTRAINTS))} FROM ({AFTER_FIRST_LOAD} {_ALL_OUTCOMES})
"""
