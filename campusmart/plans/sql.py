"""DuckDB SQL fragments shared by each package's ``sql`` module. Source tables must be registered as views of the same name."""

_WHITE_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims and lowercases ``expr``."""
    return f"lower({strip_sql(expr)})"


def divide_half_up_sql(dividend: str, divisor: str, decimal_places: int) -> str:
    """Return SQL for exact division, rounded half away from zero."""
    scale = 10**decimal_places
    scaled_dividend = f"CAST(CAST({dividend} AS DECIMAL(30, 3)) * {scale} AS HUGEINT)"
    return f"(sign({scaled_dividend}) * ((2 * abs({scaled_dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))::DOUBLE / {scale}"


def states(table: str, key: str, columns: str) -> str:
    """Return a subquery for a master table's state history.

    Phase 0 is the initial snapshot, dated 2026-01-01. Phase 1 is the latest change log row per key and extract date.
    """
    return f"""(
        SELECT 0 AS phase, DATE '2026-01-01' AS day, {key}, {columns} FROM {table}
        UNION ALL
        SELECT 1, tgl_ekstrak, {key}, {columns} FROM perubahan_master
        WHERE nama_tabel = '{table}' AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}, tgl_ekstrak ORDER BY id_perubahan DESC) = 1
    )"""


STUDENT_STATES = f"""(
    SELECT *, lag(status_mhs) OVER w AS old_status, row_number() OVER w AS state_no,
           row_number() OVER w = 1 OR status_mhs IS DISTINCT FROM lag(status_mhs) OVER w AS opens
    FROM {states("mahasiswa", "id_mhs", '''nim, nama_mhs, jenis_kelamin, kode_provinsi_asal, nama_sma_asal, id_prodi,
                                           tahun_masuk, status_mhs''')}
    WINDOW w AS (PARTITION BY id_mhs ORDER BY phase, day)
)"""

APPROVED_ENROLLMENTS = "(SELECT * FROM krs WHERE status_krs = 'Disetujui')"

FINAL_GRADES = """(
    SELECT * FROM nilai_mahasiswa
    QUALIFY row_number() OVER (PARTITION BY id_krs ORDER BY tgl_input DESC, id_nilai DESC) = 1
)"""

VALID_SCORES = "(SELECT * FROM nilai_mahasiswa JOIN krs USING (id_krs) WHERE nilai_angka > 0 AND nilai_angka <= 100)"

LATEST_GPA = """(
    SELECT id_mhs, ipk_kumulatif AS gpa FROM nilai_mahasiswa JOIN krs USING (id_krs)
    WHERE ipk_kumulatif > 0 AND ipk_kumulatif <= 4
    QUALIFY row_number() OVER (PARTITION BY id_mhs ORDER BY tgl_input DESC, id_nilai DESC) = 1
)"""

TERMS_ENROLLED = (
    "(SELECT id_mhs, count(DISTINCT id_ta) AS terms FROM krs GROUP BY id_mhs)"
)

SCHOOLS = f"""(
    SELECT {strip_sql("nama_sekolah")} AS school, akreditasi FROM akreditasi_sma WHERE nama_sekolah IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school ORDER BY no_baris DESC) = 1
)"""

SCHOOL_RATING = (
    "CASE WHEN school IS NULL THEN 'Tidak Terakreditasi' ELSE akreditasi END"
)

WAGES = """(
    SELECT kode_provinsi::VARCHAR AS code, ump_2023, ump_2024, ump_2025, ump_2026 FROM ump_provinsi
    QUALIFY row_number() OVER (PARTITION BY kode_provinsi ORDER BY no_baris DESC) = 1
)"""


def linear_fit_sql(x: str, y: str) -> str:
    """Return SQL for ``pearson_r``, ``slope`` and ``intercept``. All are null if ``x`` is constant, ``pearson_r`` also if ``y`` is."""
    return f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({y}, {x}) END AS pearson_r,
        CASE WHEN min({x}) < max({x}) THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN min({x}) < max({x}) THEN regr_intercept({y}, {x}) END AS intercept"""
