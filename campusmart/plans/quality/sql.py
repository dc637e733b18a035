"""DuckDB SQL implementations of the data quality checks."""

from campusmart.plans.quality import audits
from campusmart.plans.sql import STUDENT_STATES, normalize_text_sql, states, strip_sql
from campusmart.schemas import SOURCE_SCHEMAS

_PARENT_KEY_QUERIES = {
    "provinsi": "SELECT kode FROM referensi WHERE jenis = 'provinsi'",
    "fakultas": "SELECT id_ref FROM referensi WHERE jenis = 'fakultas'",
}


def _select_rule_labels_sql(table: str, column: str, rule: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule"
    )


def _unique_check_sql(table: str, columns: tuple[str, ...], rule: str) -> str:
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"""{_select_rule_labels_sql(table, ",".join(columns), rule)}, count(*) FILTER (n > 1) AS violations,
        coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
        FROM (SELECT count(*) AS n FROM {table} WHERE {not_null_filter} GROUP BY {", ".join(columns)})"""


def _limit_check_sql(table: str, column: str, limit: int | tuple[int, int]) -> str:
    if isinstance(limit, tuple):
        rule = "range"
        violation_filter = f"{column} < {limit[0]} OR {column} > {limit[1]}"
    else:
        rule = "length"
        violation_filter = f"length({column}) > {limit}"
    return f"{_select_rule_labels_sql(table, column, rule)}, count(*) AS violations FROM {table} WHERE {violation_filter}"


SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in audits.OPERATIONAL_TABLES
)

AUDIT_UNIQUE_KEYS = " UNION ALL ".join(
    [
        _unique_check_sql(table, (SOURCE_SCHEMAS[table].names[0],), "primary_key")
        for table in audits.OPERATIONAL_TABLES
    ]
    + [
        _unique_check_sql(table, columns, "unique")
        for table, columns in audits.UNIQUE_CODES.items()
    ]
    + [
        _unique_check_sql(table, columns, "business_key")
        for table, columns in audits.BUSINESS_KEYS.items()
    ]
)

AUDIT_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""{_select_rule_labels_sql(label, column, "not_null")}, count(*) AS rows_checked, count(*) - count({column}) AS violations
        FROM {from_clause}"""
    for table, label, from_clause in [
        *((table, table, table) for table in audits.OPERATIONAL_TABLES),
        *(
            (t, f"perubahan_master.{t}", f"perubahan_master WHERE nama_tabel = '{t}'")
            for t in audits.AUDITED_CHANGE_LOG_TABLES
        ),
    ]
    for column in SOURCE_SCHEMAS[table].names
    if column not in audits.OPTIONAL_COLUMNS.get(table, ())
)

AUDIT_FOREIGN_KEYS = " UNION ALL ".join(
    f"""{_select_rule_labels_sql(table, column, "foreign_key")}, count({column}) AS violations, count(DISTINCT {column}) AS missing_keys
        FROM {table} WHERE {column} NOT IN ({_PARENT_KEY_QUERIES.get(parent, f"SELECT {parent}.{column} FROM {parent}")})"""
    for table, column, parent in audits.FOREIGN_KEYS
)

AUDIT_VALUE_LIMITS = " UNION ALL ".join(
    _limit_check_sql(table, column, limit)
    for table, limits in audits.VALUE_LIMITS.items()
    for column, limit in limits.items()
)

AUDIT_ALL_CONSTRAINTS = f"""
SELECT table_name, column_name, rule, violations, surplus_rows, missing_keys
FROM (
    ({AUDIT_UNIQUE_KEYS}) UNION ALL BY NAME ({AUDIT_REQUIRED_COLUMNS})
    UNION ALL BY NAME ({AUDIT_FOREIGN_KEYS}) UNION ALL BY NAME ({AUDIT_VALUE_LIMITS})
)
WHERE table_name NOT LIKE 'perubahan_master.%'
"""

QUARANTINE_GRADES = """
SELECT * FROM (
    SELECT id_nilai, n.id_krs, list_filter([
        CASE WHEN k.id_krs IS NULL THEN 'no_enrollment' END,
        CASE WHEN k.id_krs IS NOT NULL AND id_mhs NOT IN (SELECT id_mhs FROM mahasiswa) THEN 'no_student' END,
        CASE WHEN k.id_krs IS NOT NULL AND id_mk NOT IN (SELECT id_mk FROM mata_kuliah) THEN 'no_course' END,
        CASE WHEN k.id_krs IS NOT NULL AND id_ta NOT IN (SELECT id_ta FROM tahun_akademik) THEN 'no_term' END,
        CASE WHEN k.id_krs IS NOT NULL AND id_dosen NOT IN (SELECT id_dosen FROM dosen) THEN 'no_lecturer' END,
        CASE WHEN tgl_input < tanggal_krs THEN 'before_enrollment' END,
        CASE WHEN nilai_angka NOT BETWEEN 0 AND 100 THEN 'score_range' END,
        CASE WHEN bobot_nilai NOT BETWEEN 0 AND 4 THEN 'points_range' END,
        CASE WHEN ip_semester NOT BETWEEN 0 AND 4 OR ipk_kumulatif NOT BETWEEN 0 AND 4 THEN 'gpa_range' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM nilai_mahasiswa n LEFT JOIN krs k ON k.id_krs = n.id_krs
) WHERE len(reasons) > 0
"""


def _drift_check_sql(table: str, cte_name: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, id AS source_id, '{column}' AS column_name,
                   kept.{column}::VARCHAR AS stored_value, latest.{column}::VARCHAR AS latest_value
            FROM {cte_name} WHERE kept.{column} IS DISTINCT FROM latest.{column}"""
        for column in columns
    )


AUDIT_DIMENSION_DRIFT = f"""
WITH students AS (
    SELECT id_mhs AS id, arg_max(s, state_no) FILTER (opens) AS kept, arg_max(s, state_no) AS latest
    FROM {STUDENT_STATES} s GROUP BY id_mhs
),
courses AS (
    SELECT id_mk AS id, first(s ORDER BY phase, day) AS kept, last(s ORDER BY phase, day) AS latest
    FROM {states("mata_kuliah", "id_mk", "kode_mk, jenis_mk, id_prodi")} s GROUP BY id_mk
)
{_drift_check_sql("mahasiswa", "students", ("nama_mhs", "kode_provinsi_asal", "id_prodi"))}
UNION ALL {_drift_check_sql("mata_kuliah", "courses", ("kode_mk", "jenis_mk", "id_prodi"))}
"""

SUGGEST_SCHOOL_MATCHES = f"""
WITH listed AS (SELECT {strip_sql("nama_sekolah")} AS name, no_baris, akreditasi FROM akreditasi_sma WHERE name <> ''),
unlisted AS (
    SELECT school_name, count(*) AS students FROM (SELECT {strip_sql("nama_sma_asal")} AS school_name FROM mahasiswa)
    WHERE school_name <> '' AND school_name NOT IN (SELECT name FROM listed) GROUP BY 1
),
texts AS (SELECT lower(name) AS text FROM listed UNION SELECT lower(school_name) FROM unlisted),
-- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
letters AS (SELECT text, unnest(string_split(text, '')) AS letter, unnest(range(length(text))) AS place FROM texts),
narrowed AS (
    SELECT text, string_agg(chr(code::INT), '' ORDER BY place) AS bytes
    FROM (SELECT *, dense_rank() OVER (ORDER BY letter) AS code FROM letters) GROUP BY text
),
nearest AS (
    SELECT school_name, name AS suggestion, levenshtein(a.bytes, b.bytes)::INT AS distance, akreditasi
    FROM unlisted JOIN narrowed a ON a.text = lower(school_name)
    JOIN narrowed b ON abs(length(a.text) - length(b.text)) <= 2 JOIN listed ON b.text = lower(name)
    QUALIFY row_number() OVER (PARTITION BY school_name ORDER BY distance, no_baris DESC) = 1 AND distance <= 2
)
SELECT * FROM unlisted LEFT JOIN nearest USING (school_name)
"""

DUPLICATE_STUDENT_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT a.id_mhs AS one, b.id_mhs AS other FROM mahasiswa a JOIN mahasiswa b USING (nim)
    UNION SELECT a.id_mhs, b.id_mhs
    FROM mahasiswa a JOIN mahasiswa b ON a.tgl_lahir = b.tgl_lahir AND {normalize_text_sql("a.nama_mhs")} = {normalize_text_sql("b.nama_mhs")}
),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT one AS id_mhs, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY one HAVING count(*) > 1
"""
