"""Entry points that load the warehouse from a directory of source tables.

Each query builds a new warehouse in ``output_dir`` (a scratch directory by default) and returns the stored result.
"""

from collections.abc import Collection
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by, union_all
from campusmart.operators.joins import flag_members, lookup
from campusmart.operators.merges import get_current_rows
from campusmart.plans.changes import CLOSING_DATE
from campusmart.plans.warehouse.erasure import erase_students
from campusmart.plans.warehouse.extracts import ChangeExtracts, FullExtract
from campusmart.plans.warehouse.integrity import audit_star
from campusmart.plans.warehouse.load import WarehouseLoad, build_warehouse
from campusmart.plans.warehouse.model import DIMENSIONS, FACTS, Warehouse
from campusmart.plans.warehouse.repair import repair_enrollment_keys
from campusmart.plans.warehouse.star_export import (
    export_wide_grades,
    denormalize_grades_from_sources,
)
from campusmart.plans.warehouse.validation import load_validated, get_row_outcomes
from campusmart.schemas import WAREHOUSE_SCHEMAS
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import new_scratch_path

RUN_TIME = datetime.combine(CLOSING_DATE, time.min)

# Retention cutoff: records of graduates and dropouts who entered before this year are erased.
FIRST_RETAINED_COHORT = 2019

_ENROLLMENT_DIMENSIONS = (
    "dim_waktu",
    "dim_prodi",
    "dim_mahasiswa",
    "dim_dosen",
    "dim_mata_kuliah",
)


def _run_initial_load(
    sources: Sources, output_dir: str | None, tables: Collection[str]
) -> Warehouse:
    warehouse = Warehouse(
        sources.spark, output_dir or new_scratch_path(sources.spark, "warehouse")
    )
    build_warehouse(FullExtract(sources), warehouse, RUN_TIME, tables)
    return warehouse


def _run_all_loads(
    sources: Sources, output_dir: str | None, tables: Collection[str]
) -> Warehouse:
    warehouse = _run_initial_load(sources, output_dir, tables)
    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME, tables)
    return warehouse


def _control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the control totals with ``key_sum`` cast to long. Overflow raises an error regardless of ANSI mode."""
    overflow_error = F.raise_error(
        "key_sum does not fit in a long: use Warehouse.control_totals"
    )
    return warehouse.control_totals().withColumn(
        "key_sum", F.coalesce(F.col("key_sum").try_cast("long"), overflow_error)
    )


def load_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all nine tables from the master and transaction tables, and return their control totals."""
    return _control_totals(
        _run_initial_load(Sources(spark, source_dir), output_dir, WAREHOUSE_SCHEMAS)
    )


def reload_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load, reload with all change extracts, and return the control totals."""
    return _control_totals(
        _run_all_loads(Sources(spark, source_dir), output_dir, WAREHOUSE_SCHEMAS)
    )


def resume_warehouse_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a second load after the dimension merges, resume it, and count enrollments per student version."""
    sources = Sources(spark, source_dir)
    warehouse = _run_initial_load(sources, output_dir, WAREHOUSE_SCHEMAS)
    latest_changes = ChangeExtracts(sources, as_one_load_on=CLOSING_DATE)
    WarehouseLoad(latest_changes, warehouse, RUN_TIME).merge_dimensions()
    build_warehouse(latest_changes, warehouse, RUN_TIME)

    versions = warehouse["dim_mahasiswa"].select(
        "sk_mahasiswa", "id_mhs_sumber", "tgl_efektif", "is_current"
    )
    enrollment_counts = aggregate_by(
        warehouse["fact_krs"], ["sk_mahasiswa"], enrollments=F.count("*")
    )
    return lookup(versions, enrollment_counts, "sk_mahasiswa", {"enrollments": 0})


def load_validated_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only rows that satisfy the source constraints, and return each row's rejection reason or warehouse key."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    load_validated(FullExtract(sources), warehouse, RUN_TIME)
    return get_row_outcomes(sources, warehouse.snapshot())


def erase_student_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase former students past the retention cutoff, and return the remaining fact counts per student version."""
    sources = Sources(spark, source_dir)
    warehouse = _run_all_loads(sources, output_dir, WAREHOUSE_SCHEMAS)
    is_expired = (F.col("tahun_masuk") < FIRST_RETAINED_COHORT) & F.col(
        "status_mhs"
    ).isin("Lulus", "DO")
    expired_students = get_current_rows(warehouse["dim_mahasiswa"]).filter(is_expired)
    erase_students(expired_students.select("id_mhs_sumber"), sources, warehouse)

    snapshot = warehouse.snapshot()
    fact_by_column = dict(
        zip(("admissions", "enrollments", "grades"), FACTS, strict=True)
    )
    student_columns = (
        "sk_mahasiswa",
        "id_mhs_sumber",
        "nim",
        "nama_mhs",
        "status_mhs",
        "is_current",
    )
    erased_ids = snapshot["erased/mahasiswa"].toDF("id_mhs_sumber")
    versions = flag_members(
        snapshot["dim_mahasiswa"].select(*student_columns),
        erased_ids,
        "id_mhs_sumber",
        "erased",
    )
    facts = union_all(
        snapshot[name].select("sk_mahasiswa", F.lit(name).alias("fact"))
        for name in FACTS
    )
    counts = {
        column: F.count_if(F.col("fact") == name)
        for column, name in fact_by_column.items()
    }
    return lookup(
        versions,
        aggregate_by(facts, ["sk_mahasiswa"], **counts),
        "sk_mahasiswa",
        dict.fromkeys(counts, 0),
    )


def audit_warehouse_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load, apply the change extracts to the dimensions only, and audit key integrity."""
    sources = Sources(spark, source_dir)
    warehouse = _run_initial_load(sources, output_dir, WAREHOUSE_SCHEMAS)
    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME, DIMENSIONS)
    return audit_star(warehouse.snapshot())


def load_dim_term(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the term dimension from all extracts. Quarter and year span keep their initial values (SCD Type 0)."""
    return _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_waktu"]
    ).published("dim_waktu")


def load_dim_program(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the program dimension from all extracts. Only name and accreditation are overwritten (SCD Type 1)."""
    return _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_prodi"]
    ).published("dim_prodi")


def load_dim_region_economy(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the province dimension with all wage revisions, which update the economic tier but not ``ump_terbaru``."""
    warehouse = _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_demografi_ekonomi"]
    )
    return warehouse.published("dim_demografi_ekonomi")


def load_dim_student(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the student dimension from all extracts, adding a version for each status change (SCD Type 2)."""
    return _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_prodi", "dim_mahasiswa"]
    ).published("dim_mahasiswa")


def load_dim_lecturer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lecturer dimension from all extracts. Attributes are overwritten (SCD Type 1); the key is stable."""
    return _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_prodi", "dim_dosen"]
    ).published("dim_dosen")


def load_dim_course(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the course dimension from all extracts. Only title, credits and planned term are overwritten (SCD Type 1)."""
    warehouse = _run_all_loads(
        Sources(spark, source_dir), output_dir, ["dim_prodi", "dim_mata_kuliah"]
    )
    return warehouse.published("dim_mata_kuliah")


def load_fact_admission(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the admission fact table against an initial load of its four dimensions."""
    tables = [
        "dim_waktu",
        "dim_prodi",
        "dim_demografi_ekonomi",
        "dim_mahasiswa",
        "fact_pendaftaran",
    ]
    return _run_initial_load(Sources(spark, source_dir), output_dir, tables)[
        "fact_pendaftaran"
    ]


def load_fact_enrollment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the enrollment fact table against an initial load of its five dimensions."""
    return _run_initial_load(
        Sources(spark, source_dir), output_dir, [*_ENROLLMENT_DIMENSIONS, "fact_krs"]
    )["fact_krs"]


def load_fact_grade(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the grade fact table against an initial load of all six dimensions."""
    return _run_initial_load(
        Sources(spark, source_dir), output_dir, [*DIMENSIONS, "fact_kelulusan"]
    )["fact_kelulusan"]


def repair_late_member_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the enrollment facts, apply all change extracts to the dimensions, and repair late-arriving members' keys."""
    sources = Sources(spark, source_dir)
    warehouse = _run_initial_load(
        sources, output_dir, [*_ENROLLMENT_DIMENSIONS, "fact_krs"]
    )
    build_warehouse(
        ChangeExtracts(sources), warehouse, RUN_TIME, _ENROLLMENT_DIMENSIONS
    )
    return repair_enrollment_keys(sources, warehouse)


def export_grade_star(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all grades denormalized with their term, student, course, lecturer, program and province attributes."""
    wide_grades = denormalize_grades_from_sources(Sources(spark, source_dir))
    return export_wide_grades(
        wide_grades, output_dir or new_scratch_path(spark, "grade-star")
    )
