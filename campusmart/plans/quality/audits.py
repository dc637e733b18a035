"""Audits of the source files against the operational schema's constraints."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import MAX_POINTS, MAX_SCORE
from campusmart.operators.aggregates import union_all
from campusmart.operators.constraints import (
    Constraints,
    audit_foreign_keys,
    audit_not_null,
    audit_tables,
    audit_types,
    audit_unique,
)
from campusmart.schemas import SOURCE_SCHEMAS
from campusmart.sources.catalog import Sources

# The first column of each table is its primary key.
OPERATIONAL_TABLES = (
    "referensi",
    "program_studi",
    "tahun_akademik",
    "dosen",
    "mata_kuliah",
    "mahasiswa",
    "pendaftaran",
    "krs",
    "nilai_mahasiswa",
)

UNIQUE_CODES = {
    "referensi": ("jenis", "kode"),
    "program_studi": ("kode_prodi",),
    "tahun_akademik": ("kode_ta",),
    "dosen": ("nidn",),
    "mata_kuliah": ("kode_mk",),
    "mahasiswa": ("nim",),
}

# Not enforced by any source system, but a duplicate usually means that a record was entered twice.
BUSINESS_KEYS = {
    "krs": ("id_mhs", "id_mk", "id_ta"),
    "nilai_mahasiswa": ("id_krs",),
    "ump_provinsi": ("kode_provinsi",),
    "akreditasi_sma": ("nama_sekolah",),
}

# All other columns of the operational tables are required.
OPTIONAL_COLUMNS = {
    "dosen": ("jabatan_akademik", "pendidikan_terakhir", "tgl_masuk"),
    "mahasiswa": (
        "tgl_lahir",
        "kode_provinsi_asal",
        "nama_sma_asal",
        "akreditasi_sma_asal",
    ),
    "nilai_mahasiswa": (
        "nilai_angka",
        "nilai_huruf",
        "bobot_nilai",
        "ip_semester",
        "ipk_kumulatif",
    ),
}

# Master tables that grow over time. Their change log rows are checked for the same required columns.
AUDITED_CHANGE_LOG_TABLES = ("mahasiswa", "dosen", "mata_kuliah")

# (child table, foreign key column, parent table). Each key references the parent's first column.
FOREIGN_KEYS = (
    ("program_studi", "id_fakultas", "fakultas"),
    ("dosen", "id_prodi", "program_studi"),
    ("mata_kuliah", "id_prodi", "program_studi"),
    ("mahasiswa", "kode_provinsi_asal", "provinsi"),
    ("mahasiswa", "id_prodi", "program_studi"),
    ("pendaftaran", "id_mhs", "mahasiswa"),
    ("pendaftaran", "id_ta", "tahun_akademik"),
    ("krs", "id_mhs", "mahasiswa"),
    ("krs", "id_mk", "mata_kuliah"),
    ("krs", "id_ta", "tahun_akademik"),
    ("krs", "id_dosen", "dosen"),
    ("nilai_mahasiswa", "id_krs", "krs"),
)

# Maximum length of each string column and valid range of each numeric grade column.
VALUE_LIMITS = {
    "referensi": {"kode": 10, "nama": 100},
    "program_studi": {
        "kode_prodi": 10,
        "nama_prodi": 100,
        "jenjang": 5,
        "akreditasi_prodi": 2,
    },
    "tahun_akademik": {"kode_ta": 20},
    "dosen": {
        "nidn": 20,
        "nama_dosen": 100,
        "jabatan_akademik": 50,
        "pendidikan_terakhir": 5,
    },
    "mata_kuliah": {"kode_mk": 15, "nama_mk": 100, "jenis_mk": 20},
    "mahasiswa": {
        "nim": 20,
        "nama_mhs": 100,
        "jenis_kelamin": 1,
        "kode_provinsi_asal": 10,
        "nama_sma_asal": 150,
        "akreditasi_sma_asal": 2,
        "status_mhs": 20,
    },
    "pendaftaran": {"jalur_masuk": 30},
    "krs": {"status_krs": 20},
    "nilai_mahasiswa": {
        "nilai_angka": (0, MAX_SCORE),
        "nilai_huruf": 2,
        "bobot_nilai": (0, MAX_POINTS),
        "ip_semester": (0, MAX_POINTS),
        "ipk_kumulatif": (0, MAX_POINTS),
    },
}


def _get_required_columns(table: str) -> list[str]:
    return [
        name
        for name in SOURCE_SCHEMAS[table].names
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


# Constraints enforced by the registrar's database: all of the above except business keys and value ranges.
SCHEMA_CONSTRAINTS = {
    table: Constraints(
        required=_get_required_columns(table),
        limits={
            column: limit
            for column, limit in VALUE_LIMITS[table].items()
            if isinstance(limit, int)
        },
        references={
            column: (parent, SOURCE_SCHEMAS[parent].names[0])
            for child, column, parent in FOREIGN_KEYS
            if child == table
        },
        unique={"primary_key": SOURCE_SCHEMAS[table].names[:1]}
        | ({"unique": UNIQUE_CODES[table]} if table in UNIQUE_CODES else {}),
    )
    for table in OPERATIONAL_TABLES
}


def check_schema_constraints(sources: Sources) -> DataFrame:
    """Report violations of the constraints enforced by the registrar's database, scanning each table once."""
    return audit_tables(sources, SCHEMA_CONSTRAINTS)


def check_all_constraints(sources: Sources) -> DataFrame:
    """Run the four audits below on all tables except the change log, scanning each table once."""
    constraints = {
        table: replace(base, limits=VALUE_LIMITS[table])
        for table, base in SCHEMA_CONSTRAINTS.items()
    }
    for table, columns in BUSINESS_KEYS.items():
        base = constraints.get(table, Constraints())
        constraints[table] = replace(
            base, unique={**base.unique, "business_key": columns}
        )
    return audit_tables(sources, constraints)


def check_unique_keys(sources: Sources) -> DataFrame:
    """Report duplicate primary keys, unique codes and business keys."""
    rules = {
        "primary_key": {
            table: SOURCE_SCHEMAS[table].names[:1] for table in OPERATIONAL_TABLES
        },
        "unique": UNIQUE_CODES,
        "business_key": BUSINESS_KEYS,
    }
    return union_all(
        audit_unique(sources[table], table, columns, rule)
        for rule, keys in rules.items()
        for table, columns in keys.items()
    )


def check_required_columns(sources: Sources) -> DataFrame:
    """Report nulls in required columns of the operational tables and their change log rows."""
    change_log = sources["perubahan_master"]
    findings = [
        audit_not_null(sources[table], table, _get_required_columns(table))
        for table in OPERATIONAL_TABLES
    ]
    findings += [
        audit_not_null(
            change_log.filter(F.col("nama_tabel") == table),
            f"perubahan_master.{table}",
            _get_required_columns(table),
        )
        for table in AUDITED_CHANGE_LOG_TABLES
    ]
    return union_all(findings)


def check_foreign_keys(sources: Sources) -> DataFrame:
    """Report orphaned foreign keys, whose rows the loads would drop or assign to the fallback key."""
    return union_all(
        audit_foreign_keys(
            sources[table],
            table,
            column,
            sources[parent].select(SOURCE_SCHEMAS[parent].names[0]),
        )
        for table, column, parent in FOREIGN_KEYS
    )


def check_value_limits(sources: Sources) -> DataFrame:
    """Report strings that exceed their maximum length and grades that are out of range."""
    return union_all(
        audit_types(sources[table], table, limits)
        for table, limits in VALUE_LIMITS.items()
    )
