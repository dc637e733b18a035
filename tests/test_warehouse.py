"""Tests for warehouse loads across multiple runs: ordering, idempotency, failures, restarts and repairs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from campusmart.plans.kpi.indicators import gpa_by_school
from campusmart.plans.warehouse import sql
from campusmart.plans.warehouse.extracts import ChangeExtracts, FullExtract
from campusmart.plans.warehouse.load import build_warehouse, make_overwrite_step
from campusmart.plans.warehouse.model import DIMENSIONS, Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME, load_dim_term
from campusmart.plans.warehouse.repair import repair_enrollment_keys
from campusmart.plans.warehouse.star_export import (
    export_wide_grades,
    denormalize_grades,
)
from campusmart.schemas import WAREHOUSE_SCHEMAS
from campusmart.sources import files, stored
from campusmart.sources.catalog import Sources
from tests.awkward import EXTRACT_DATES
from tests.support import (
    assert_matches_sql,
    list_paths_recursively,
    collect_sorted_tuples,
    write_sources,
)

LATER_RUN_TIME = datetime(2026, 9, 1)


@pytest.fixture
def sources(spark, awkward_dir) -> Sources:
    return Sources(spark, awkward_dir)


def assert_tables_match_sql(
    warehouse: Warehouse,
    with_clause: str,
    source_dir: str,
    table_names=tuple(WAREHOUSE_SCHEMAS),
) -> None:
    for name in table_names:
        assert_matches_sql(
            warehouse.published(name), f"{with_clause} SELECT * FROM {name}", source_dir
        )


def test_loading_extracts_incrementally_matches_single_load(warehouse, sources):
    for extract_date in EXTRACT_DATES:
        build_warehouse(
            ChangeExtracts(sources, extract_date, extract_date),
            warehouse,
            RUN_TIME,
            DIMENSIONS,
        )
    assert_tables_match_sql(warehouse, sql.AFTER_ALL_LOADS, sources.folder, DIMENSIONS)

    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME)
    assert_tables_match_sql(warehouse, sql.AFTER_ALL_LOADS, sources.folder)


def test_reloading_same_master_data_preserves_control_totals(warehouse, sources):
    totals_before = collect_sorted_tuples(warehouse.control_totals())
    build_warehouse(
        FullExtract(sources, LATER_RUN_TIME.date()), warehouse, LATER_RUN_TIME
    )
    assert collect_sorted_tuples(warehouse.control_totals()) == totals_before
    assert collect_sorted_tuples(
        warehouse["fact_krs"].select("tgl_load").distinct()
    ) == [(LATER_RUN_TIME,)]


def test_empty_inputs_leave_all_tables_unchanged(spark, warehouse, sources, empty_dir):
    rows_written = build_warehouse(
        FullExtract(Sources(spark, empty_dir), LATER_RUN_TIME.date()),
        warehouse,
        LATER_RUN_TIME,
    )
    assert set(rows_written.values()) == {0}
    assert_tables_match_sql(warehouse, sql.AFTER_FIRST_LOAD, sources.folder)


def test_run_failing_at_any_stage_publishes_nothing_and_resumes(
    warehouse, sources, monkeypatch
):
    def collect_published_state() -> list:
        return [
            collect_sorted_tuples(df)
            for df in (
                *map(warehouse.published, WAREHOUSE_SCHEMAS),
                gpa_by_school(warehouse),
            )
        ]

    state_before = collect_published_state()
    original_commit = stored.commit
    for failing_table in ("dim_prodi", "dim_dosen", "fact_kelulusan"):
        attempts = []

        def commit_or_fail(
            spark, folder, *args, failing_table=failing_table, attempts=attempts
        ):
            if folder.startswith(f"{warehouse.folder}/{failing_table}/"):
                attempts.append(folder)
                raise OSError("made-up outage")
            original_commit(spark, folder, *args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up outage"
        ):
            patch.setattr(stored, "commit", commit_or_fail)
            build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME)
        assert len(attempts) == 3
        assert collect_published_state() == state_before

    rows_written = build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME)
    assert [name for name, row_count in rows_written.items() if row_count] == [
        "fact_kelulusan"
    ]
    assert_tables_match_sql(warehouse, sql.AFTER_ALL_LOADS, sources.folder)

    paths_after_load = list_paths_recursively(warehouse.folder)
    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME)
    assert list_paths_recursively(warehouse.folder) == paths_after_load


def test_changed_source_is_reloaded_despite_identical_run_parameters(spark, tmp_path):
    for term_count in (1, 3):
        source_dir = write_sources(
            tmp_path / "source",
            tahun_akademik=[{"id_ta": term} for term in range(term_count)],
        )
        assert (
            load_dim_term(spark, source_dir, f"{tmp_path}/warehouse").count()
            == term_count
        )


def test_publish_from_stale_snapshot_fails(spark, tmp_path):
    first_snapshot, second_snapshot = (
        Warehouse(spark, str(tmp_path)).snapshot() for _ in range(2)
    )
    first_snapshot.publish("one")
    with pytest.raises(RuntimeError, match="Another run"):
        second_snapshot.publish("other")


def test_only_one_concurrent_publish_succeeds(spark, tmp_path, monkeypatch):
    def rename_unchecked(spark, path: str, target: str) -> None:
        """Rename without checking the target, simulating a race where another process creates it after the check."""
        file_system, source_path = files._locate(spark, path)
        file_system.rename(source_path, files._locate(spark, target)[1])

    warehouse = Warehouse(spark, str(tmp_path))
    first_snapshot = warehouse.snapshot()
    second_snapshot = warehouse.snapshot()
    monkeypatch.setattr(files, "rename", rename_unchecked)
    first_snapshot.publish("one")
    with pytest.raises(RuntimeError, match="Another run"):
        second_snapshot.publish("other")
    assert warehouse.snapshot().runs == ["one"]


def test_key_sum_does_not_overflow_beyond_long_range(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    snapshot = warehouse.snapshot()
    null_columns = dict.fromkeys(warehouse["dim_waktu"].columns, F.lit(None))
    terms_df = spark.range(4).withColumns(null_columns | {"sk_waktu": F.lit(2**62)})
    snapshot.write("dim_waktu", "large", make_overwrite_step(lambda: terms_df))
    snapshot.publish("large")
    assert (
        dict(
            collect_sorted_tuples(warehouse.control_totals(), "table_name", "key_sum")
        )["dim_waktu"]
        == 2**64
    )


def test_repair_only_updates_keys_of_late_arriving_dimension_members(
    warehouse, sources
):
    unchanged_columns = (
        "id_krs_sumber",
        "sks_diambil",
        "status_krs",
        "jumlah_krs",
        "tgl_load",
    )
    rows_before = collect_sorted_tuples(warehouse["fact_krs"], *unchanged_columns)
    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME, DIMENSIONS)
    assert repair_enrollment_keys(sources, warehouse).filter("repaired").count() > 0

    # Expect the same keys as a reload, except that students from the initial load keep their first version's key.
    expected_sql = f"""{sql.AFTER_ALL_LOADS}
        SELECT id_krs_sumber, sk_waktu, coalesce(first_key, sk_mahasiswa) AS sk_mahasiswa, sk_mk, sk_dosen, sk_prodi
        FROM fact_krs JOIN krs ON id_krs = id_krs_sumber
        LEFT JOIN (SELECT id_mhs, row_number() OVER (ORDER BY id_mhs) AS first_key FROM mahasiswa) USING (id_mhs)"""
    assert_matches_sql(
        warehouse["fact_krs"].drop(*unchanged_columns[1:]), expected_sql, sources.folder
    )
    assert (
        collect_sorted_tuples(warehouse["fact_krs"], *unchanged_columns) == rows_before
    )
    assert repair_enrollment_keys(sources, warehouse).filter("repaired").count() == 0


def test_kpi_4_drops_students_whose_facts_reference_expired_version(warehouse, sources):
    def count_students() -> int:
        return sum(
            student_count
            for (student_count,) in collect_sorted_tuples(
                gpa_by_school(warehouse), "jumlah_mahasiswa"
            )
        )

    count_before = count_students()
    build_warehouse(ChangeExtracts(sources), warehouse, RUN_TIME, ["dim_mahasiswa"])
    assert count_students() < count_before


def test_star_export_replaces_previous_export_for_all_readers(
    spark, warehouse, sources, tmp_path
):
    for _ in range(2):
        exported_df = export_wide_grades(
            denormalize_grades(warehouse), f"{tmp_path}/star"
        )
    assert_matches_sql(exported_df, sql.EXPORT_GRADE_STAR, sources.folder)
    assert spark.read.parquet(f"{tmp_path}/star").count() == exported_df.count()
    assert all("/current/tahun_akademik=" in file for file in exported_df.inputFiles())


def test_unknown_table_raises_value_error(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="dim_other"):
        build_warehouse(
            FullExtract(sources),
            Warehouse(spark, str(tmp_path)),
            RUN_TIME,
            ["dim_other"],
        )
