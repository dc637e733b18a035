"""Tests that fact tables use less storage than Parquet files written with Spark's defaults."""

from pathlib import Path

from campusmart.plans.warehouse.model import Warehouse


def test_fact_table_is_under_half_the_size_of_default_parquet(spark, tmp_path):
    def get_parquet_size(directory: str) -> int:
        return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))

    table = Warehouse(spark, f"{tmp_path}/warehouse").table("fact_krs")
    value_exprs = {"id_krs_sumber": "id", "sk_waktu": "1", "sk_mahasiswa": "id div 6"}
    select_exprs = (
        f"CAST({value_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in table.read().dtypes
    )
    df = spark.range(0, 50_000, 1, 1).selectExpr(*select_exprs)
    table.full_refresh(df)
    df.write.parquet(f"{tmp_path}/plain")
    assert table.read().count() == 50_000 and df.exceptAll(table.read()).isEmpty()
    assert get_parquet_size(table.path) < get_parquet_size(f"{tmp_path}/plain") / 2
