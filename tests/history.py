"""Uniform synthetic history of any length, for measuring how a job's cost scales with history size."""

from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from campusmart.schemas import SOURCE_SCHEMAS
from campusmart.session import run_concurrently
from campusmart.sources.catalog import Sources
from tests.support import SOURCE_TABLES

STUDENTS_PER_TERM = 100
ENROLLMENTS_PER_TERM = 20_000


def write_history(spark: SparkSession, output_dir: Path, num_terms: int) -> Sources:
    """Write source tables with a distinct set of students per term and one grade per enrollment."""
    term_expr = f"id div {ENROLLMENTS_PER_TERM}"
    enrollment_exprs = {
        "id_ta": term_expr,
        "id_mhs": f"{term_expr} * {STUDENTS_PER_TERM} + id % {STUDENTS_PER_TERM}",
        "id_mk": "id % 7",
    }
    table_specs = {
        "tahun_akademik": (num_terms, {"tahun_mulai": "2000 + id", "semester": "1"}),
        "mata_kuliah": (7, {}),
        "mahasiswa": (num_terms * STUDENTS_PER_TERM, {"status_mhs": "'Aktif'"}),
        "krs": (num_terms * ENROLLMENTS_PER_TERM, enrollment_exprs),
        "nilai_mahasiswa": (
            num_terms * ENROLLMENTS_PER_TERM,
            {"id_krs": "id", "ipk_kumulatif": "3"},
        ),
    }

    def write_table(name: str) -> None:
        row_count, exprs = table_specs.get(name, (0, {}))
        exprs = exprs | {SOURCE_SCHEMAS[name].names[0]: "id"}
        columns = (
            F.expr(exprs.get(field.name, "NULL")).cast(field.dataType)
            for field in SOURCE_SCHEMAS[name]
        )
        df = (
            spark.range(0, row_count, 1, 1)
            .select(*columns)
            .toDF(*SOURCE_SCHEMAS[name].names)
        )
        df.write.parquet(f"{output_dir}/{name}.parquet")

    run_concurrently(spark, write_table, SOURCE_TABLES)
    return Sources(spark, str(output_dir))
