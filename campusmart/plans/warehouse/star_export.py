"""Export grades and their dimension attributes as one denormalized table for reporting tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.joins import lookup, star_join
from campusmart.plans.warehouse.facts import build_grade_rows
from campusmart.plans.warehouse.model import DIMENSIONS, MASTER_TABLES, StarSchema
from campusmart.sources.catalog import Sources
from campusmart.sources.publishing import publication

# Join the large, growing dimensions first, so their shuffles do not include the small dimensions' attributes.
_DIMENSION_ATTRIBUTES = {
    "dim_mahasiswa": ("nim",),
    "dim_mata_kuliah": ("nama_mk",),
    "dim_dosen": ("nama_dosen",),
    "dim_prodi": ("nama_prodi",),
    "dim_demografi_ekonomi": ("nama_provinsi",),
    "dim_waktu": ("tahun_akademik", "semester"),
}
_ATTRIBUTE_COLUMNS = (
    "tahun_akademik",
    "semester",
    "nim",
    "nama_mk",
    "nama_dosen",
    "nama_prodi",
    "nama_provinsi",
)
_EXPORT_COLUMNS = ("id_nilai_sumber", *_ATTRIBUTE_COLUMNS, "nilai_angka", "lulus_flag")


def denormalize_grades(star: StarSchema) -> DataFrame:
    """Return one row per stored grade fact row, with surrogate keys replaced by dimension attributes."""
    surrogate_keys = {
        name: DIMENSIONS[name].surrogate for name in _DIMENSION_ATTRIBUTES
    }
    dimensions = {
        key: star[name].select(key, *_DIMENSION_ATTRIBUTES[name])
        for name, key in surrogate_keys.items()
    }
    return star_join(star["fact_kelulusan"], dimensions).select(*_EXPORT_COLUMNS)


def denormalize_grades_from_sources(sources: Sources) -> DataFrame:
    """Return the same rows as ``denormalize_grades`` after an initial load, without generating surrogate keys.

    Each member is looked up once by its natural key. An unknown member defaults to the one with the lowest ID, which
    would have been assigned the fallback key.
    """

    def read_master_with_attributes(dimension: str) -> DataFrame:
        master = sources[MASTER_TABLES[dimension]].withColumnRenamed(
            "tahun_mulai", "tahun_akademik"
        )
        return master.withColumn(dimension, F.struct(*_DIMENSION_ATTRIBUTES[dimension]))

    regions = read_master_with_attributes("dim_demografi_ekonomi").withColumnRenamed(
        "kode_provinsi", "kode_provinsi_asal"
    )
    lookup_tables = {
        "id_mhs": lookup(
            read_master_with_attributes("dim_mahasiswa"), regions, "kode_provinsi_asal"
        ),
        "id_mk": lookup(
            read_master_with_attributes("dim_mata_kuliah"),
            read_master_with_attributes("dim_prodi"),
            "id_prodi",
        ),
        "id_dosen": read_master_with_attributes("dim_dosen"),
        "id_ta": read_master_with_attributes("dim_waktu"),
    }
    grades = build_grade_rows(sources["nilai_mahasiswa"], sources["krs"])
    for join_key, lookup_df in lookup_tables.items():
        grades = lookup(
            grades,
            lookup_df.select(
                join_key,
                *(name for name in _DIMENSION_ATTRIBUTES if name in lookup_df.columns),
            ),
            join_key,
        )

    masters = {
        name: read_master_with_attributes(name) for name in _DIMENSION_ATTRIBUTES
    }
    defaults = {
        name: master.agg(F.min_by(name, master.columns[0])).scalar()
        for name, master in masters.items()
    }
    with_defaults = grades.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in _DIMENSION_ATTRIBUTES}
    )
    return with_defaults.select(
        "*", *(f"{name}.*" for name in _DIMENSION_ATTRIBUTES)
    ).select(*_EXPORT_COLUMNS)


def export_wide_grades(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``df`` to ``<output_dir>/current``, partitioned by academic year, replacing the previous export."""
    spark = df.sparkSession
    with publication(spark, output_dir) as staging_dir:
        df.hint("rebalance", "tahun_akademik").write.parquet(
            f"{staging_dir}/current", partitionBy="tahun_akademik"
        )
    return (
        spark.read.schema(df.schema).parquet(f"{output_dir}/current").select(df.columns)
    )
