"""Transform dated master data into staging rows for each dimension's merge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmart.functions.academic import (
    UNACCREDITED_SCHOOL,
    term_attributes,
    wage_tier,
)
from campusmart.functions.text import to_flag
from campusmart.operators.joins import denormalize, enrich_external, lookup
from campusmart.operators.merges import (
    FIRST_LOAD_DATE,
    IS_CURRENT,
    LOAD_DATE,
    VALID_FROM,
    VALID_TO,
)
from campusmart.operators.projections import conform_to_schema, fill_defaults
from campusmart.plans.records import WAGE_YEAR, with_school_rating
from campusmart.plans.warehouse.extracts import Extract, FullExtract
from campusmart.plans.warehouse.model import (
    DIMENSIONS,
    FALLBACK_KEY,
    MASTER_TABLES,
    LoadRules,
    StarSchema,
)
from campusmart.schemas import DATE, WAREHOUSE_SCHEMAS, schema

DEFAULT_PROGRAM_RATING = "B"
WAGE_PUBLISHER = "BPS Indonesia"

# Values that source systems use to mark a lecturer as active.
ACTIVE_FLAG_VALUES = ("true", "1", "aktif")


def build_dim_term(terms: DataFrame) -> DataFrame:
    """Build term staging rows with labels and quarter."""
    with_attributes = terms.withColumns(
        term_attributes(F.col("tahun_mulai"), F.col("semester"))
    )
    return _select_staging_columns(
        with_attributes, "dim_waktu", id_ta="id_ta_sumber", tahun_mulai="tahun_akademik"
    )


def build_dim_program(programs: DataFrame, faculties: DataFrame) -> DataFrame:
    """Build program staging rows with faculty attributes and a trimmed accreditation rating."""
    with_faculty = denormalize(programs, faculties, "id_fakultas")
    trimmed = with_faculty.withColumn("akreditasi_prodi", F.rtrim("akreditasi_prodi"))
    with_defaults = fill_defaults(trimmed, {"akreditasi_prodi": DEFAULT_PROGRAM_RATING})
    return _select_staging_columns(
        with_defaults, "dim_prodi", id_prodi="id_prodi_sumber"
    )


def build_dim_region_economy(
    provinces: DataFrame,
    wages: DataFrame,
    load_date: date | None,
    wage_year: int = WAGE_YEAR,
) -> DataFrame:
    """Build province staging rows with minimum wages and wage tier.

    A missing wage for ``wage_year`` defaults to 0, the lowest tier. Returns no rows if ``load_date`` is None.
    """
    latest_wage_col = f"ump_{wage_year}"
    with_wages = fill_defaults(
        enrich_external(provinces, wages, "kode_provinsi"), {latest_wage_col: 0}
    )
    with_attributes = with_wages.withColumns(
        {
            "ump_terbaru": F.col(latest_wage_col),
            "tahun_ump_terbaru": F.lit(wage_year),
            "kategori_ekonomi": wage_tier(F.col(latest_wage_col)),
            "sumber_data": F.lit(WAGE_PUBLISHER),
            "tgl_update_dw": F.lit(load_date),
            LOAD_DATE: F.lit(load_date),
        }
    )
    return _select_staging_columns(
        with_attributes.filter(F.col(LOAD_DATE).isNotNull()), "dim_demografi_ekonomi"
    )


def build_dim_student(
    students: DataFrame,
    schools: DataFrame,
    dim_prodi: DataFrame,
    default_school_rating: str = UNACCREDITED_SCHOOL,
) -> DataFrame:
    """Build student staging rows with the former school's rating and the program surrogate key (null if unmatched)."""
    with_rating = with_school_rating(
        students.drop("akreditasi_sma_asal"), schools, default_school_rating
    )
    with_program = _with_program_key(with_rating, dim_prodi, missing=None)
    return _select_staging_columns(
        with_program,
        "dim_mahasiswa",
        id_mhs="id_mhs_sumber",
        akreditasi="akreditasi_sma_asal",
    )


def build_dim_lecturer(
    lecturers: DataFrame, dim_prodi: DataFrame, fallback_key: int | None = FALLBACK_KEY
) -> DataFrame:
    """Build lecturer staging rows with the program surrogate key, an active flag and the load date."""
    enriched = _with_program_key(
        lecturers, dim_prodi, missing=fallback_key
    ).withColumns(
        {
            "status_aktif": to_flag(F.col("status_aktif"), ACTIVE_FLAG_VALUES),
            "tgl_update_dw": F.col(LOAD_DATE),
        }
    )
    return _select_staging_columns(enriched, "dim_dosen", id_dosen="id_dosen_sumber")


def build_dim_course(
    courses: DataFrame, dim_prodi: DataFrame, fallback_key: int | None = FALLBACK_KEY
) -> DataFrame:
    """Build course staging rows with the owning program's surrogate key."""
    return _select_staging_columns(
        _with_program_key(courses, dim_prodi, missing=fallback_key),
        "dim_mata_kuliah",
        id_mk="id_mk_sumber",
    )


def stage_dimension_rows(
    name: str, extract: Extract, star: StarSchema, rules: LoadRules = LoadRules()
) -> DataFrame:
    """Build a dimension's staging rows from the extract, looking up program surrogate keys in ``star``."""
    sources = extract.sources
    match name:
        case "dim_waktu":
            return build_dim_term(extract.loads("tahun_akademik"))
        case "dim_prodi":
            return build_dim_program(
                extract.loads("program_studi"), sources["fakultas"]
            )
        case "dim_demografi_ekonomi":
            wages = extract.latest("ump_provinsi")
            return build_dim_region_economy(
                sources["provinsi"], wages, extract.wage_load_date(), rules.wage_year
            )
        case "dim_mahasiswa":
            students = extract.loads("mahasiswa")
            return build_dim_student(
                students,
                sources["akreditasi_sma"],
                star["dim_prodi"],
                rules.unlisted_school,
            )
        case "dim_dosen":
            return build_dim_lecturer(
                extract.loads("dosen"), star["dim_prodi"], rules.fallback_key
            )
        case "dim_mata_kuliah":
            return build_dim_course(
                extract.loads("mata_kuliah"), star["dim_prodi"], rules.fallback_key
            )
    raise KeyError(name)


def member_ids(name: str, extract: FullExtract) -> DataFrame:
    """Return only the natural keys and load date of the rows from ``stage_dimension_rows``, avoiding its joins."""
    master = extract.sources[MASTER_TABLES[name]]
    return master.select(master.columns[0], F.lit(extract.load_date)).toDF(
        DIMENSIONS[name].key, LOAD_DATE
    )


def _with_program_key(
    df: DataFrame, dim_prodi: DataFrame, missing: int | None
) -> DataFrame:
    """Look up ``sk_prodi`` as of each row's load date, using ``missing`` for programs that are unknown or loaded later.

    A program with a null first load date is treated as predating all of these loads.
    """
    programs = dim_prodi.select(
        F.col("id_prodi_sumber").alias("id_prodi"), "sk_prodi", FIRST_LOAD_DATE
    )
    existed_at_load = F.isnull(FIRST_LOAD_DATE) | (
        F.col(FIRST_LOAD_DATE) <= F.col(LOAD_DATE)
    )
    program_key = F.coalesce(F.when(existed_at_load, F.col("sk_prodi")), F.lit(missing))
    return lookup(df, programs, "id_prodi").withColumn("sk_prodi", program_key)


def _select_staging_columns(df: DataFrame, name: str, **renames: str) -> DataFrame:
    """Select the dimension's columns and the load date, excluding the columns that the merge generates."""
    generated_cols = (DIMENSIONS[name].surrogate, VALID_FROM, VALID_TO, IS_CURRENT)
    staging_schema = StructType(
        [field for field in WAREHOUSE_SCHEMAS[name] if field.name not in generated_cols]
    )
    return conform_to_schema(df, schema(staging_schema, **{LOAD_DATE: DATE}), renames)
