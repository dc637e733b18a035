"""End-to-end tests for the CLI commands, from database and file sources through to reports."""

import os

import pytest

from campusmart.cli import main
from campusmart.plans.quality import queries as quality
from campusmart.plans.quality.sql import AUDIT_UNIQUE_KEYS
from campusmart.plans.students.queries import pending_student_versions
from campusmart.plans.warehouse.model import Warehouse
from campusmart.plans.warehouse.sql import (
    LOAD_DIM_STUDENT,
    LOAD_DIM_TERM,
    LOAD_WAREHOUSE,
)
from campusmart.sources.catalog import DATABASE_TABLES, Sources
from campusmart.sources.csv_files import get_latest_export_path, write_csv
from campusmart.streaming.weekly_enrollments import WeeklyEnrollmentsFeed
from tests.support import (
    assert_matches_sql,
    read_csv_rows,
    collect_sorted_tuples,
    write_sources,
)


def run(command: str, *extra_args: str) -> None:
    main([*command.split(), *extra_args])


def test_reads_csv_sources_with_separate_province_and_faculty_tables(
    spark, sample_dir, tmp_path
):
    sources = Sources(spark, sample_dir)
    for name in (*DATABASE_TABLES, "akreditasi_sma"):
        write_csv(sources[name], f"{tmp_path}/{name}.csv")
    write_csv(sources["ump_provinsi"].drop("no_baris"), f"{tmp_path}/ump_provinsi.csv")
    assert_matches_sql(
        quality.audit_unique_keys(spark, str(tmp_path)), AUDIT_UNIQUE_KEYS, sample_dir
    )


def test_missing_source_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table krs"):
        run(f"query study_breaks --source {tmp_path}")


def test_loads_single_dimension_one_extract_at_a_time(spark, awkward_dir, tmp_path):
    load_command = (
        f"load --source {awkward_dir} --warehouse {tmp_path} --tables dim_waktu"
    )
    run(f"{load_command} --run-time 2026-01-01")
    run(f"{load_command} --changes each --last 2026-02-01")
    run(f"{load_command} --changes each --first 2026-02-02")
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).published("dim_waktu"),
        LOAD_DIM_TERM,
        awkward_dir,
    )


def test_extracts_older_than_initial_load_are_applied_once(spark, sample_dir, tmp_path):
    load_command = f"load --source {sample_dir} --warehouse {tmp_path} --tables dim_prodi dim_mahasiswa"
    expected_sql = f"SELECT * EXCLUDE (tgl_efektif) FROM ({LOAD_DIM_STUDENT})"
    run(load_command)
    assert pending_student_versions(spark, sample_dir, str(tmp_path)).count() > 0
    for _ in range(2):
        run(f"{load_command} --changes each")
        assert_matches_sql(
            Warehouse(spark, str(tmp_path))["dim_mahasiswa"].drop("tgl_efektif"),
            expected_sql,
            sample_dir,
        )
    assert pending_student_versions(spark, sample_dir, str(tmp_path)).count() == 0


def test_load_rules_are_configurable(spark, tmp_path):
    source = write_sources(
        tmp_path / "source",
        referensi=[{"id_ref": 1, "jenis": "provinsi", "kode": "11"}],
        mahasiswa=[{"id_mhs": 5, "status_mhs": "Lulus"}],
        krs=[{"id_krs": term, "id_mhs": 5, "id_ta": term} for term in range(9)],
        nilai_mahasiswa=[{"id_nilai": 1, "id_krs": 1}],
    )
    (tmp_path / "wages.csv").write_text("ump_2027,kode_provinsi\n3600000,11\n")
    rule_args = "--fallback-key -1 --default-credits 2 --unlisted-school TT --on-time-terms 9 --wage-year 2027"
    run(
        f"load --source {source} --warehouse {tmp_path}/dw --wage-csv {tmp_path}/wages.csv {rule_args}"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/dw")
    assert collect_sorted_tuples(
        warehouse["fact_kelulusan"], "sk_waktu", "sks_mk", "tepat_waktu_flag"
    ) == [(-1, 2, 1)]
    assert collect_sorted_tuples(warehouse["dim_mahasiswa"], "akreditasi_sma_asal") == [
        ("TT",)
    ]
    assert collect_sorted_tuples(
        warehouse["dim_demografi_ekonomi"], "tahun_ump_terbaru", "kategori_ekonomi"
    ) == [(2027, "Tinggi")]


def test_sql_command_exports_query_result(spark, warehouse, tmp_path):
    run(
        f"sql --warehouse {warehouse.folder} --output {tmp_path}/out",
        "SELECT count(*) AS terms FROM dim_waktu",
    )
    assert read_csv_rows(get_latest_export_path(spark, f"{tmp_path}/out")) == [
        ["terms"],
        ["15"],
    ]


def test_check_fails_when_facts_lag_student_dimension(warehouse, awkward_dir):
    run(f"check --warehouse {warehouse.folder}")
    run(
        f"load --source {awkward_dir} --warehouse {warehouse.folder} --changes each --tables dim_mahasiswa"
    )
    with pytest.raises(SystemExit, match="fact_krs.sk_mahasiswa breaks foreign_key"):
        run(f"check --warehouse {warehouse.folder}")


def test_incremental_load_inserts_pending_grade_when_enrollment_arrives(
    spark, tmp_path
):
    first_source = write_sources(
        tmp_path / "first", nilai_mahasiswa=[{"id_nilai": 4, "id_krs": 1}]
    )
    later_source = write_sources(tmp_path / "later", krs=[{"id_krs": 1}])
    run(f"increment --source {first_source} --warehouse {tmp_path}/dw --start")
    run(f"increment --source {later_source} --warehouse {tmp_path}/dw")
    fact_dirs = Warehouse(spark, f"{tmp_path}/dw").snapshot().folders("fact_kelulusan")
    assert collect_sorted_tuples(spark.read.parquet(*fact_dirs), "id_nilai_sumber") == [
        (4,)
    ]


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    run(f"query append_grade_batches --source {awkward_dir} --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    appended_df = spark.read.parquet(f"{tmp_path}/work").drop("version")
    assert collect_sorted_tuples(appended_df) == collect_sorted_tuples(
        Sources(spark, awkward_dir)["nilai_mahasiswa"]
    )


def test_stream_command_processes_available_data_and_stops(
    spark, awkward_dir, tmp_path
):
    Sources(spark, awkward_dir)["krs"].write.parquet(f"{tmp_path}/inbox/krs")
    run(
        f"stream weekly-enrollments --source {awkward_dir} --inbox {tmp_path}/inbox --output {tmp_path}/feed"
    )
    assert WeeklyEnrollmentsFeed(spark, f"{tmp_path}/feed").result().count() > 0


def test_student_capture_validation_kpi_export_and_erasure(spark, tmp_path, capsys):
    source = write_sources(
        tmp_path / "source", mahasiswa=[{"id_mhs": 7, "nama_mhs": "Ana"}]
    )
    path_args = f"--source {source} --warehouse {tmp_path}/dw"
    warehouse = Warehouse(spark, f"{tmp_path}/dw")
    run(f"capture {path_args}")
    with pytest.raises(SystemExit, match="mahasiswa: 1 rows refused for not_null"):
        run(f"load-valid {path_args} --strict")
    with pytest.raises(SystemExit, match="mahasiswa.nim breaks not_null 1 times"):
        run(f"load {path_args} --tables dim_waktu --gate source")
    assert len(warehouse.snapshot().runs) == 1

    run(
        f"kpis --warehouse {warehouse.folder} --summaries {tmp_path}/terms --output {tmp_path}/kpi"
    )
    assert len(list(tmp_path.glob("kpi/*.csv"))) == 4

    (tmp_path / "list.csv").write_text("id_mhs\n7\n")
    run(f"erase {path_args} --students {tmp_path}/list.csv")
    assert "captured/mahasiswa/version=00000001" in capsys.readouterr().out
    assert (
        collect_sorted_tuples(warehouse["dim_mahasiswa"], "nama_mhs") == [(None,)]
        and warehouse["captured/mahasiswa"].isEmpty()
    )
