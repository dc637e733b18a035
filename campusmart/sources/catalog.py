"""Catalog of the operational tables and external files used as job inputs."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.operators.ordering import assign_row_numbers
from campusmart.operators.projections import conform_to_schema
from campusmart.schemas import LONG, SOURCE_SCHEMAS, TEXT, schema
from campusmart.sources import files
from campusmart.sources.csv_files import read_csv
from campusmart.sources.database import Database, extract_table
from campusmart.sources.scratch import save
from campusmart.sources.stored import StoredTable
from campusmart.sources.wages import LINE_ORDER, read_wages_wide
from campusmart.sources.workbooks import read_workbooks

# Tables in the registrar's database. Wages and school ratings come from files.
DATABASE_TABLES = (
    "provinsi",
    "fakultas",
    "program_studi",
    "tahun_akademik",
    "dosen",
    "mata_kuliah",
    "mahasiswa",
    "pendaftaran",
    "krs",
    "nilai_mahasiswa",
)

# Maps the headers of the ministry's school workbooks to column names.
SCHOOL_HEADER_MAPPING = {"Nama Sekolah": "nama_sekolah", "Akreditasi": "akreditasi"}

# Maps the columns of the combined ``referensi`` table to those of the province and faculty tables.
REFERENCE_COLUMN_MAPPINGS = {
    "provinsi": {"kode": "kode_provinsi", "nama": "nama_provinsi"},
    "fakultas": {
        "id_ref": "id_fakultas",
        "kode": "kode_fakultas",
        "nama": "nama_fakultas",
    },
}


@dataclass(frozen=True)
class Sources:
    """A directory of source tables, each read with its declared schema: ``sources["krs"]``.

    A table is ``<name>.parquet``, ``<name>.csv`` or a staged database extract ``<name>``; the school ratings may
    also be ``akreditasi_sma.xlsx``. Provinces and faculties are either two tables or the combined ``referensi``.
    ``wage_csv`` and ``school_workbooks`` point to external files or directories stored elsewhere. File listings
    are cached, so create a new ``Sources`` after the files change.
    """

    spark: SparkSession
    folder: str
    wage_csv: str | None = None
    school_workbooks: str | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._open(name)
            if df is None:
                df = self._derive_list(name)
            self._opened[name] = df
        return self._opened[name]

    @cached_property
    def fingerprint(self) -> str:
        """A fingerprint that changes when a source file is added, removed or modified. Only file metadata is read."""
        table_glob = f"{self.folder}/{{{','.join(SOURCE_SCHEMAS)}}}*"
        paths = [table_glob, *filter(None, (self.wage_csv, self.school_workbooks))]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        hash_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        (visible_files_hash,) = (
            files_df.coalesce(self.spark.sparkContext.defaultParallelism)
            .agg(hash_expr)
            .first()
        )
        # Spark's listing skips names that start with an underscore or a dot, but workbooks are read under any name.
        workbook_path = self.school_workbooks or f"{self.folder}/akreditasi_sma.xlsx"
        return repr(
            [
                visible_files_hash,
                *(
                    files.list_file_statuses(self.spark, pattern)
                    for pattern in (workbook_path, f"{workbook_path}/[_.]*")
                ),
            ]
        )

    def _open(self, name: str) -> DataFrame | None:
        spark = self.spark
        path = f"{self.folder}/{name}"
        table_schema = SOURCE_SCHEMAS[name]
        if name == "ump_provinsi" and self.wage_csv:
            return read_wage_lines(spark, self.wage_csv)
        if name == "akreditasi_sma" and self.school_workbooks:
            return read_school_lines(spark, self.school_workbooks)
        if files.exists(spark, f"{path}.parquet"):
            return spark.read.schema(table_schema).parquet(f"{path}.parquet")
        if files.exists(spark, csv_path := f"{path}.csv"):
            return (
                read_wage_lines(spark, csv_path)
                if name == "ump_provinsi"
                else read_csv(spark, csv_path, table_schema)
            )
        if name == "akreditasi_sma" and files.exists(spark, f"{path}.xlsx"):
            return read_school_lines(spark, f"{path}.xlsx")
        staged_table = StoredTable(spark, path, table_schema)
        return staged_table.read() if staged_table.versions() else None

    def _derive_list(self, name: str) -> DataFrame:
        if (
            name in REFERENCE_COLUMN_MAPPINGS
            and (reference_df := self._open("referensi")) is not None
        ):
            return extract_reference_table(reference_df, name)
        if name == "referensi":
            return _union_reference_tables(self["provinsi"], self["fakultas"])
        raise FileNotFoundError(f"There is no table {name} in {self.folder}")


@dataclass(frozen=True)
class SourceOverlay:
    """Sources with per-table overrides. ``tables`` maps a table name to a loader that is called on each access."""

    base: "Sources | Overlay"
    tables: Mapping[str, Callable[[], DataFrame]]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]() if name in self.tables else self.base[name]

    @property
    def spark(self) -> SparkSession:
        return self.base.spark

    @property
    def fingerprint(self) -> str:
        return self.base.fingerprint


def extract_reference_table(reference_df: DataFrame, name: str) -> DataFrame:
    """Extract the province or faculty table from the combined reference table."""
    return conform_to_schema(
        reference_df.filter(F.col("jenis") == name),
        SOURCE_SCHEMAS[name],
        REFERENCE_COLUMN_MAPPINGS[name],
    )


def _union_reference_tables(
    provinces_df: DataFrame, faculties_df: DataFrame
) -> DataFrame:
    """Union provinces and faculties into one table. Provinces have no source ID, so they get negative synthetic IDs."""
    synthetic_id = -1 - F.monotonically_increasing_id()
    reference_df = faculties_df.select(
        "id_fakultas", F.lit("fakultas"), "kode_fakultas", "nama_fakultas"
    ).union(
        provinces_df.select(
            synthetic_id, F.lit("provinsi"), "kode_provinsi", "nama_provinsi"
        )
    )
    return reference_df.toDF(*SOURCE_SCHEMAS["referensi"].names)


def stage_database(
    spark: SparkSession,
    database: Database,
    folder: str,
    tables: Iterable[str] = DATABASE_TABLES,
) -> None:
    """Extract database tables to a directory that ``Sources`` can read, partitioning reads by numeric ID if present."""
    for name in tables:
        table_schema = SOURCE_SCHEMAS[name]
        partition_column = (
            table_schema[0].name if table_schema[0].dataType == LONG else None
        )
        extract_table(
            spark,
            database,
            name,
            f"{folder}/{name}",
            table_schema,
            split_by=partition_column,
        )


def read_school_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read school ratings from all workbooks at a path, with each row's source file (``berkas``) and ``row_no``."""
    df = read_workbooks(
        spark, path, schema(**dict.fromkeys(SCHOOL_HEADER_MAPPING, TEXT))
    )
    return df.withColumnsRenamed({"workbook": "berkas", **SCHOOL_HEADER_MAPPING})


def read_school_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the workbooks as the ``akreditasi_sma`` table, numbering rows by file name and then by row position.

    External files correct a record by repeating it on a later line, so line order must be preserved.
    """
    materialized = save(read_school_workbooks(spark, path), "school-lines")
    numbered_df = assign_row_numbers(
        materialized.rows,
        ["berkas", "row_no"],
        "no_baris",
        row_count=materialized.row_count,
    )
    return conform_to_schema(numbered_df, SOURCE_SCHEMAS["akreditasi_sma"])


def read_wage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the minimum-wage files as the ``ump_provinsi`` table, numbered in line order, keeping extra year columns."""
    wages_df = assign_row_numbers(
        read_wages_wide(spark, path), LINE_ORDER, "no_baris"
    ).drop(*LINE_ORDER)
    declared_schema = SOURCE_SCHEMAS["ump_provinsi"]
    missing_columns = {
        name: F.lit(None)
        for name in declared_schema.names
        if name not in wages_df.columns
    }
    return conform_to_schema(
        wages_df.withColumns(missing_columns), schema(declared_schema, wages_df.schema)
    )
