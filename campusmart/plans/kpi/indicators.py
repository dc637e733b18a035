"""The four KPIs, each computed from the grade fact table and its dimensions.

Means are taken over grades, so students with more courses carry more weight. All rounding is exact and half up. The
fact table is pre-aggregated before any dimension join: per student, or per 64-student bitmap word where students are
only counted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmart.functions.numbers import to_fixed_point, round_quotient
from campusmart.operators.aggregates import (
    Folds,
    count_set_bits,
    distinct_ratio,
    aggregate_columns,
    aggregate_by,
)
from campusmart.operators.distinct_sets import BITS, WORD
from campusmart.operators.joins import star_join
from campusmart.operators.merges import get_current_rows
from campusmart.plans.warehouse.model import StarSchema
from campusmart.plans.warehouse.unstored import (
    grade_totals,
    aggregate_with_student_bitmaps,
)
from campusmart.schemas import DOUBLE, INT, LONG, TEXT, schema
from campusmart.sources.csv_files import read_export, write_csv_file

PERIOD_COLUMNS = ("tahun_akademik", "label_semester", "periode_label")

_GPA_AGGREGATIONS = {"gpa_units": F.sum, "gpas": F.sum}


def filter_grades(
    fact: DataFrame, passed: bool = False, has_gpa: bool = False
) -> DataFrame:
    """Filter the fact table to passing grades, grades with a cumulative GPA, or both."""
    if passed:
        fact = fact.filter(F.col("lulus_flag") == 1)
    return fact.filter(F.col("ipk_kumulatif").isNotNull()) if has_gpa else fact


def build_gpa_measures() -> dict[str, Column]:
    """Build fixed-point GPA and score measures, each with a count column. All are null for a grade without a GPA."""
    gpa = to_fixed_point("ipk_kumulatif", 3)
    score = F.when(gpa.isNotNull(), to_fixed_point("nilai_angka", 2))
    measures = {
        "gpa_units": gpa,
        "least_gpa": gpa,
        "greatest_gpa": gpa,
        "score_units": score,
    }
    return measures | {
        "gpas": F.when(gpa.isNotNull(), 1),
        "scores": F.when(score.isNotNull(), 1),
    }


def _with_gpa_measures(grades: DataFrame) -> DataFrame:
    return filter_grades(grades, has_gpa=True).withColumns(build_gpa_measures())


def _reaggregate_totals(
    totals: DataFrame, group_keys: Sequence[str], aggregations: Folds
) -> DataFrame:
    """Re-aggregate the totals by ``group_keys``, merging bitmaps so each known student sets one bit in ``BITS``."""
    masked_totals = totals.withColumn(BITS, F.when(F.isnotnull(WORD), F.col(BITS)))
    return aggregate_columns(
        masked_totals, [*group_keys, WORD], {BITS: F.bit_or, **aggregations}
    )


def _mean_gpa() -> Column:
    return round_quotient(F.sum("gpa_units"), F.sum("gpas"), 3)


def on_time_ratio(star: StarSchema) -> DataFrame:
    """Compute the share of on-time graduates among students who passed a course, per programme and year.

    This is not a cohort graduation rate: a graduate counts in every year and programme with a passed course.
    """
    dimensions = {
        "sk_prodi": star["dim_prodi"].select("sk_prodi", "nama_prodi", "jenjang"),
        "sk_waktu": star["dim_waktu"].select("sk_waktu", "tahun_akademik"),
    }
    grain = [*dimensions, "tepat_waktu_flag"]
    totals = aggregate_with_student_bitmaps(
        star, grain, partial(filter_grades, passed=True), {"lulus_flag": F.sum}
    )
    joined = star_join(totals, dimensions)
    group_keys = ["nama_prodi", "jenjang", "tahun_akademik"]
    return distinct_ratio(
        joined, group_keys, WORD, F.col("tepat_waktu_flag") == 1, BITS
    ).withColumnsRenamed(
        {
            "entities": "total_mahasiswa_lulus",
            "matching": "lulus_tepat_waktu",
            "percentage": "rasio_tepat_waktu_pct",
        }
    )


def gpa_trend(star: StarSchema) -> DataFrame:
    """Compute the mean, min and max cumulative GPA and student count per term, with ``semester`` as a sort key."""
    aggregations = _GPA_AGGREGATIONS | {"least_gpa": F.min, "greatest_gpa": F.max}
    totals = aggregate_with_student_bitmaps(
        star, ["sk_waktu"], _with_gpa_measures, aggregations
    )
    joined = star_join(
        totals,
        {"sk_waktu": star["dim_waktu"].select("sk_waktu", "semester", *PERIOD_COLUMNS)},
    )
    return aggregate_by(
        _reaggregate_totals(joined, PERIOD_COLUMNS, aggregations | {"semester": F.min}),
        PERIOD_COLUMNS,
        rata_rata_ipk=_mean_gpa(),
        ipk_min=F.min("least_gpa") / 1000,
        ipk_max=F.max("greatest_gpa") / 1000,
        jumlah_mahasiswa=count_set_bits(BITS),
        semester=F.min("semester"),
    )


def gpa_by_wage(star: StarSchema) -> DataFrame:
    """Compute the mean cumulative GPA per home province, with its minimum wage.

    The wage is given in rupiah (``ump_terbaru``) and in millions of rupiah (``ump_juta``).
    """
    province_columns = ["nama_provinsi", "kategori_ekonomi", "ump_terbaru"]
    regions = star["dim_demografi_ekonomi"].select("sk_demografi", *province_columns)
    totals = aggregate_with_student_bitmaps(
        star, ["sk_demografi"], _with_gpa_measures, _GPA_AGGREGATIONS
    )
    return aggregate_by(
        _reaggregate_totals(
            star_join(totals, {"sk_demografi": regions}),
            province_columns,
            _GPA_AGGREGATIONS,
        ),
        province_columns,
        rata_rata_ipk=_mean_gpa(),
        jumlah_mahasiswa=count_set_bits(BITS),
    ).withColumn("ump_juta", round_quotient(F.col("ump_terbaru"), F.lit(10_000), 2))


def gpa_by_school(star: StarSchema) -> DataFrame:
    """Compute the mean cumulative GPA and score by high school accreditation rating and programme name.

    Only current student versions are included, so the fact table must be rebuilt whenever the student dimension is
    loaded.
    """
    rating = F.col("akreditasi_sma_asal").alias("akreditasi_sma")
    students = get_current_rows(star["dim_mahasiswa"]).select("sk_mahasiswa", rating)
    aggregations = _GPA_AGGREGATIONS | {"score_units": F.sum, "scores": F.sum}
    totals = grade_totals(
        star, ["sk_mahasiswa", "sk_prodi"], _with_gpa_measures, aggregations
    )
    joined = star_join(
        totals, {"sk_prodi": star["dim_prodi"].select("sk_prodi", "nama_prodi")}
    )
    # Each student has few aggregated rows, so a plain join is not skewed, and the distinct count reuses its partitioning.
    return aggregate_by(
        joined.join(students, "sk_mahasiswa"),
        ["akreditasi_sma", "nama_prodi"],
        rata_rata_ipk=_mean_gpa(),
        rata_rata_nilai=round_quotient(F.sum("score_units"), F.sum("scores"), 2),
        jumlah_mahasiswa=F.count_distinct("sk_mahasiswa"),
    )


@dataclass(frozen=True)
class Kpi:
    """A KPI definition with the file name, schema and sort order of its CSV export.

    In ``order_by``, a leading minus means descending; the trailing columns are only tie-breakers.
    """

    name: str
    compute: Callable[[StarSchema], DataFrame]
    file_name: str
    columns: StructType
    order_by: tuple[str, ...]

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write the computed KPI to ``output_dir`` as a new, sorted CSV file with a header."""
        sort_keys = [
            F.desc(key[1:]) if key.startswith("-") else F.asc(key)
            for key in self.order_by
        ]
        excluded_columns = [
            name for name in df.columns if name not in self.columns.names
        ]
        write_csv_file(
            df.select(*self.columns.names, *excluded_columns),
            f"{output_dir}/{self.file_name}",
            sort_keys,
            excluded_columns,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the CSV file last published to ``output_dir``."""
        return read_export(spark, f"{output_dir}/{self.file_name}", self.columns)


ON_TIME_RATIO = Kpi(
    "kpi_on_time_ratio",
    on_time_ratio,
    file_name="kpi1_rasio_kelulusan.csv",
    columns=schema(
        nama_prodi=TEXT,
        jenjang=TEXT,
        tahun_akademik=INT,
        total_mahasiswa_lulus=LONG,
        lulus_tepat_waktu=LONG,
        rasio_tepat_waktu_pct=DOUBLE,
    ),
    order_by=("tahun_akademik", "-rasio_tepat_waktu_pct", "nama_prodi", "jenjang"),
)
GPA_TREND = Kpi(
    "kpi_gpa_trend",
    gpa_trend,
    file_name="kpi2_tren_ipk.csv",
    columns=schema(
        tahun_akademik=INT,
        label_semester=TEXT,
        periode_label=TEXT,
        rata_rata_ipk=DOUBLE,
        ipk_min=DOUBLE,
        ipk_max=DOUBLE,
        jumlah_mahasiswa=LONG,
    ),
    order_by=("tahun_akademik", "semester", "periode_label"),
)
GPA_BY_WAGE = Kpi(
    "kpi_gpa_by_wage",
    gpa_by_wage,
    file_name="kpi3_korelasi_ump_ipk.csv",
    columns=schema(
        nama_provinsi=TEXT,
        kategori_ekonomi=TEXT,
        ump_juta=DOUBLE,
        rata_rata_ipk=DOUBLE,
        jumlah_mahasiswa=LONG,
    ),
    order_by=("-ump_terbaru", "nama_provinsi", "kategori_ekonomi"),
)
GPA_BY_SCHOOL = Kpi(
    "kpi_gpa_by_school",
    gpa_by_school,
    file_name="kpi4_korelasi_akreditasi_ipk.csv",
    columns=schema(
        akreditasi_sma=TEXT,
        nama_prodi=TEXT,
        rata_rata_ipk=DOUBLE,
        rata_rata_nilai=DOUBLE,
        jumlah_mahasiswa=LONG,
    ),
    order_by=("akreditasi_sma", "-rata_rata_ipk", "nama_prodi"),
)
KPIS = (ON_TIME_RATIO, GPA_TREND, GPA_BY_WAGE, GPA_BY_SCHOOL)
