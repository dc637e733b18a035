"""Declared schemas of the operational tables and of the warehouse.

Table and column names are Indonesian, as in the registrar's systems; the README has a glossary.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TEXTS = ArrayType(TEXT)
BYTES = BinaryType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
SCORE = DecimalType(5, 2)
POINTS = DecimalType(3, 1)
GPA = DecimalType(4, 3)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build an all-nullable schema from ``bases`` followed by ``columns``. Duplicates keep their first position."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE_SCHEMAS = {
    "referensi": schema(id_ref=LONG, jenis=TEXT, kode=TEXT, nama=TEXT),
    "provinsi": schema(kode_provinsi=TEXT, nama_provinsi=TEXT),
    "fakultas": schema(id_fakultas=LONG, kode_fakultas=TEXT, nama_fakultas=TEXT),
    "program_studi": schema(
        id_prodi=LONG,
        kode_prodi=TEXT,
        nama_prodi=TEXT,
        jenjang=TEXT,
        id_fakultas=LONG,
        akreditasi_prodi=TEXT,
    ),
    "tahun_akademik": schema(id_ta=LONG, kode_ta=TEXT, tahun_mulai=INT, semester=INT),
    "ump_provinsi": schema(
        no_baris=LONG,
        kode_provinsi=INT,
        nama_provinsi=TEXT,
        ump_2023=LONG,
        ump_2024=LONG,
        ump_2025=LONG,
        ump_2026=LONG,
    ),
    "akreditasi_sma": schema(
        no_baris=LONG, berkas=TEXT, nama_sekolah=TEXT, akreditasi=TEXT
    ),
    "dosen": schema(
        id_dosen=LONG,
        nidn=TEXT,
        nama_dosen=TEXT,
        id_prodi=LONG,
        jabatan_akademik=TEXT,
        pendidikan_terakhir=TEXT,
        tgl_masuk=DATE,
        status_aktif=BOOLEAN,
    ),
    "mata_kuliah": schema(
        id_mk=LONG,
        kode_mk=TEXT,
        nama_mk=TEXT,
        sks=INT,
        semester_ke=INT,
        id_prodi=LONG,
        jenis_mk=TEXT,
    ),
    "mahasiswa": schema(
        id_mhs=LONG,
        nim=TEXT,
        nama_mhs=TEXT,
        jenis_kelamin=TEXT,
        tgl_lahir=DATE,
        kode_provinsi_asal=TEXT,
        nama_sma_asal=TEXT,
        akreditasi_sma_asal=TEXT,
        id_prodi=LONG,
        tahun_masuk=INT,
        status_mhs=TEXT,
    ),
    "pendaftaran": schema(
        id_pendaftaran=LONG,
        id_mhs=LONG,
        id_ta=LONG,
        jalur_masuk=TEXT,
        tanggal_daftar=DATE,
        status_diterima=BOOLEAN,
    ),
    "krs": schema(
        id_krs=LONG,
        id_mhs=LONG,
        id_mk=LONG,
        id_ta=LONG,
        id_dosen=LONG,
        tanggal_krs=DATE,
        status_krs=TEXT,
    ),
    "nilai_mahasiswa": schema(
        id_nilai=LONG,
        id_krs=LONG,
        nilai_angka=SCORE,
        nilai_huruf=TEXT,
        bobot_nilai=POINTS,
        ip_semester=GPA,
        ipk_kumulatif=GPA,
        tgl_input=DATE,
    ),
}

# Master tables whose updates arrive through the change log, mapped to their key columns.
MASTER_KEYS = {
    "mahasiswa": "id_mhs",
    "dosen": "id_dosen",
    "mata_kuliah": "id_mk",
    "program_studi": "id_prodi",
    "tahun_akademik": "id_ta",
    "ump_provinsi": "kode_provinsi",
}


def member_schema(table: str) -> StructType:
    """Return a source table's schema without the line number column added when reading external files."""
    return StructType(
        [field for field in SOURCE_SCHEMAS[table] if field.name != "no_baris"]
    )


SOURCE_SCHEMAS["perubahan_master"] = schema(
    schema(id_perubahan=LONG, tgl_ekstrak=DATE, nama_tabel=TEXT),
    *map(member_schema, MASTER_KEYS)
)

WAREHOUSE_SCHEMAS = {
    "dim_waktu": schema(
        sk_waktu=LONG,
        id_ta_sumber=LONG,
        kode_ta=TEXT,
        tahun_akademik=INT,
        semester=INT,
        label_semester=TEXT,
        kuartal=INT,
        tahun_ajaran=TEXT,
        periode_label=TEXT,
    ),
    "dim_prodi": schema(
        sk_prodi=LONG,
        id_prodi_sumber=LONG,
        kode_prodi=TEXT,
        nama_prodi=TEXT,
        jenjang=TEXT,
        kode_fakultas=TEXT,
        nama_fakultas=TEXT,
        akreditasi_prodi=TEXT,
    ),
    "dim_demografi_ekonomi": schema(
        sk_demografi=LONG,
        kode_provinsi=TEXT,
        nama_provinsi=TEXT,
        ump_2023=LONG,
        ump_2024=LONG,
        ump_2025=LONG,
        ump_2026=LONG,
        ump_terbaru=LONG,
        tahun_ump_terbaru=INT,
        kategori_ekonomi=TEXT,
        sumber_data=TEXT,
        tgl_update_dw=DATE,
    ),
    "dim_mahasiswa": schema(
        sk_mahasiswa=LONG,
        id_mhs_sumber=LONG,
        nim=TEXT,
        nama_mhs=TEXT,
        jenis_kelamin=TEXT,
        kode_provinsi_asal=TEXT,
        nama_sma_asal=TEXT,
        akreditasi_sma_asal=TEXT,
        sk_prodi=LONG,
        tahun_masuk=INT,
        status_mhs=TEXT,
        tgl_efektif=DATE,
        tgl_kadaluarsa=DATE,
        is_current=INT,
    ),
    "dim_dosen": schema(
        sk_dosen=LONG,
        id_dosen_sumber=LONG,
        nidn=TEXT,
        nama_dosen=TEXT,
        jabatan_akademik=TEXT,
        pendidikan_terakhir=TEXT,
        sk_prodi=LONG,
        status_aktif=INT,
        tgl_update_dw=DATE,
    ),
    "dim_mata_kuliah": schema(
        sk_mk=LONG,
        id_mk_sumber=LONG,
        kode_mk=TEXT,
        nama_mk=TEXT,
        sks=INT,
        semester_ke=INT,
        jenis_mk=TEXT,
        sk_prodi=LONG,
    ),
    "fact_pendaftaran": schema(
        id_pendaftaran_sumber=LONG,
        sk_waktu=LONG,
        sk_mahasiswa=LONG,
        sk_prodi=LONG,
        sk_demografi=LONG,
        jalur_masuk=TEXT,
        status_diterima=INT,
        jumlah_pendaftar=INT,
        tgl_load=TIMESTAMP,
    ),
    "fact_krs": schema(
        id_krs_sumber=LONG,
        sk_waktu=LONG,
        sk_mahasiswa=LONG,
        sk_mk=LONG,
        sk_dosen=LONG,
        sk_prodi=LONG,
        sks_diambil=INT,
        status_krs=TEXT,
        jumlah_krs=INT,
        tgl_load=TIMESTAMP,
    ),
    "fact_kelulusan": schema(
        id_nilai_sumber=LONG,
        sk_waktu=LONG,
        sk_mahasiswa=LONG,
        sk_mk=LONG,
        sk_dosen=LONG,
        sk_prodi=LONG,
        sk_demografi=LONG,
        nilai_angka=SCORE,
        nilai_huruf=TEXT,
        bobot_nilai=POINTS,
        ip_semester=GPA,
        ipk_kumulatif=GPA,
        sks_mk=INT,
        lulus_flag=INT,
        tepat_waktu_flag=INT,
        tgl_load=TIMESTAMP,
    ),
}

# Fact rows inserted or updated by an incremental load.
FACT_CHANGES_SCHEMA = schema(
    table_name=TEXT,
    source_id=LONG,
    action=TEXT,
    changed_columns=TEXTS,
    sk_waktu=LONG,
    sk_mahasiswa=LONG,
    sk_prodi=LONG,
)
