"""Tests for single-scan constraint checks and the rejection of invalid rows or entire loads."""

from datetime import date

import pytest

from campusmart.operators.constraints import (
    Constraints,
    ConstraintViolation,
    audit_tables,
    with_rejection_reason,
)
from campusmart.plans.quality.audits import SCHEMA_CONSTRAINTS, check_schema_constraints
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.integrity import audit_star
from campusmart.plans.warehouse.load import build_warehouse
from campusmart.plans.warehouse.model import Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.plans.warehouse.validation import load_validated
from campusmart.schemas import BOOLEAN, DATE, SOURCE_SCHEMAS, TEXT
from campusmart.sources.catalog import Sources
from tests.support import (
    list_paths_recursively,
    measured_work,
    collect_sorted_tuples,
    write_sources,
)


def make_valid_row(table: str, **overrides) -> dict:
    """Return a row that satisfies all constraints, with its primary key and all foreign keys defaulting to 1."""
    defaults = {TEXT: "1", DATE: date(2025, 1, 1), BOOLEAN: True}
    return {
        field.name: defaults.get(field.dataType, 1) for field in SOURCE_SCHEMAS[table]
    } | overrides


@pytest.fixture
def extract(spark, tmp_path_factory):
    """Return a factory for extracts with one valid row per table, plus extra rows given as column overrides."""

    def build(**extra_rows: list[dict]) -> FullExtract:
        tables = {
            name: [
                make_valid_row(name, **overrides)
                for overrides in [{}, *extra_rows.get(name, ())]
            ]
            for name in SCHEMA_CONSTRAINTS
        }
        ref_types = enumerate(("fakultas", "provinsi"), start=1)
        tables["referensi"] = [
            make_valid_row("referensi", id_ref=ref_id, jenis=ref_type)
            for ref_id, ref_type in ref_types
        ]
        return FullExtract(
            Sources(spark, write_sources(tmp_path_factory.mktemp("extract"), **tables))
        )

    return build


def test_constraint_checks_scan_each_table_once(spark, sample_dir):
    sources = Sources(spark, sample_dir)
    with measured_work(spark) as metrics:
        checks = check_schema_constraints(sources).collect()
    # Provinces and faculties are two extra logical tables in ``referensi``. Spark also counts the checks as input rows.
    tables = [*SCHEMA_CONSTRAINTS, "referensi", "referensi"]
    assert metrics["read"] == sum(sources[table].count() for table in tables) + len(
        checks
    )


def test_audit_supports_more_rules_than_fit_in_one_bitmask(spark):
    df = spark.range(70).selectExpr(
        *(f"if(id < {i}, NULL, id) AS c{i}" for i in range(70))
    )
    audit_df = audit_tables({"t": df}, {"t": Constraints(required=df.columns)})
    assert dict(collect_sorted_tuples(audit_df, "column_name", "violations")) == {
        f"c{i}": i for i in range(70)
    }


def test_first_violation_is_reported_and_unique_check_ignores_rejected_rows(frame):
    constraints = Constraints(
        ["code"], {"code": 2}, {"parent": ("parents", "id")}, {"unique": ["code"]}
    )
    values = [(None, 9), ("abc", 9), ("a", 9), ("a", 1), ("a", None), ("A", None)]
    df = frame(
        "id long, code string, parent long",
        *((row_id, *row) for row_id, row in enumerate(values)),
    )
    validated_df = with_rejection_reason(
        df, constraints, {"parents": frame("id long", (1,))}, "id"
    )
    assert [row[-1] for row in collect_sorted_tuples(validated_df)] == [
        "not_null",
        "length",
        "foreign_key",
        None,
        "unique",
        None,
    ]


def test_rejections_cascade_and_failed_strict_load_publishes_nothing(
    spark, extract, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_extract = extract(
        mahasiswa=[{"id_mhs": 2}],
        krs=[{"id_krs": 2, "id_mhs": 2}],
        nilai_mahasiswa=[{"id_nilai": 2, "id_krs": 2}],
    )
    report_df = load_validated(invalid_extract, warehouse, RUN_TIME)
    expected_rejections = [
        ("krs", "foreign_key", 1),
        ("mahasiswa", "unique", 1),
        ("nilai_mahasiswa", "foreign_key", 1),
    ]
    assert (
        collect_sorted_tuples(report_df.dropna()) == expected_rejections
        and report_df.filter("reason IS NULL").count() == 9
    )
    assert collect_sorted_tuples(warehouse["rejected/krs"]) == [
        (*make_valid_row("krs", id_krs=2, id_mhs=2).values(), "foreign_key")
    ]
    assert collect_sorted_tuples(warehouse.control_totals(), "row_count") == [(1,)] * 9

    paths_before = list_paths_recursively(tmp_path)
    with pytest.raises(
        ConstraintViolation, match="mahasiswa: 1 rows refused for unique"
    ):
        load_validated(invalid_extract, warehouse, RUN_TIME, strict=True)
    assert list_paths_recursively(tmp_path) == paths_before
    load_validated(extract(), warehouse, RUN_TIME, strict=True)
    assert warehouse["rejected/krs"].isEmpty()


def test_failed_quality_gate_keeps_previous_snapshot_visible(spark, extract, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(extract(), warehouse, RUN_TIME, gate=audit_star)
    with pytest.raises(
        ConstraintViolation, match="fact_krs.id_krs_sumber breaks primary_key 1 times"
    ):
        build_warehouse(
            extract(krs=[{}]), warehouse, RUN_TIME, ["fact_krs"], gate=audit_star
        )
    assert warehouse["fact_krs"].count() == 1
