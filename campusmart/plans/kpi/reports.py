"""Report tables for the KPI charts.

They are built from the rounded KPI rows, one per programme, term or province, so the charts match the published
figures. Means are unweighted and student counts are summed, so a student enrolled in two terms is counted twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmart.functions.academic import LOWEST_WAGE_TIER, WAGE_TIERS
from campusmart.functions.numbers import exact_mean
from campusmart.functions.text import map_labels
from campusmart.operators.aggregates import (
    linear_fit,
    pearson,
    pivot_mean,
    aggregate_by,
)
from campusmart.operators.joins import reindex

TREND_LINE_POINTS = 100

# Labels for the charted school accreditation ratings, in display order. Schools missing from the reference data
# have the rating 'Tidak Terakreditasi' instead of 'TT', and are not shown.
RATING_LABELS = {
    "A": "Akreditasi A",
    "B": "Akreditasi B",
    "C": "Akreditasi C",
    "TT": "Tidak Terakreditasi",
}


def ratio_by_program(on_time_ratio: DataFrame) -> DataFrame:
    """Return the mean on-time percentage per programme name, with its ascending rank in ``position``."""
    means = aggregate_by(
        on_time_ratio,
        ["nama_prodi"],
        rasio_tepat_waktu_pct=exact_mean("rasio_tepat_waktu_pct", 2),
    )
    return means.withColumn(
        "position",
        F.row_number().over(Window.orderBy("rasio_tepat_waktu_pct", "nama_prodi")),
    )


def ratio_by_year(on_time_ratio: DataFrame) -> DataFrame:
    """Return the mean on-time percentage per academic year."""
    return aggregate_by(
        on_time_ratio,
        ["tahun_akademik"],
        rasio_tepat_waktu_pct=exact_mean("rasio_tepat_waktu_pct", 2),
    )


def _aggregate_gpa_by_year(gpa_trend: DataFrame) -> DataFrame:
    return aggregate_by(
        gpa_trend,
        ["tahun_akademik"],
        rata_rata_ipk=exact_mean("rata_rata_ipk", 3),
        ipk_min=F.min("ipk_min"),
        ipk_max=F.max("ipk_max"),
        jumlah_mahasiswa=F.sum("jumlah_mahasiswa"),
    )


def gpa_by_year(gpa_trend: DataFrame) -> DataFrame:
    """Return the mean, min and max GPA and student count per year, with the mean across all years."""
    return _aggregate_gpa_by_year(gpa_trend).withColumn(
        "overall_ipk", F.avg("rata_rata_ipk").over(Window.partitionBy())
    )


def gpa_overall(gpa_trend: DataFrame) -> DataFrame:
    """Return a single row with the mean of the yearly mean GPAs."""
    return aggregate_by(
        _aggregate_gpa_by_year(gpa_trend),
        [],
        years=F.count("*"),
        overall_ipk=F.avg("rata_rata_ipk"),
    )


def wage_correlation(gpa_by_wage: DataFrame) -> DataFrame:
    """Return a single row with the Pearson correlation and least-squares fit of provincial mean GPA on minimum wage."""
    xy_columns = ("ump_juta", "rata_rata_ipk")
    return aggregate_by(
        gpa_by_wage,
        [],
        provinces=F.count("*"),
        pearson_r=pearson(*xy_columns),
        **linear_fit(*xy_columns)
    )


def wage_trend_line(
    gpa_by_wage: DataFrame, num_points: int = TREND_LINE_POINTS
) -> DataFrame:
    """Evaluate the regression line at evenly spaced wages from min to max. The result is empty unless wages differ."""
    coefficients = linear_fit("ump_juta", "rata_rata_ipk")
    line = aggregate_by(
        gpa_by_wage, [], low=F.min("ump_juta"), high=F.max("ump_juta"), **coefficients
    ).dropna()
    wage = F.col("low") + (F.col("high") - F.col("low")) * F.col("point_no") / (
        num_points - 1
    )
    return line.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    ).select(
        "point_no",
        wage.alias("ump_juta"),
        (F.col("intercept") + F.col("slope") * wage).alias("fitted_ipk"),
    )


def gpa_by_tier(gpa_by_wage: DataFrame) -> DataFrame:
    """Return the mean GPA and student count per economic tier, highest tier first."""
    tiers = aggregate_by(
        gpa_by_wage,
        ["kategori_ekonomi"],
        rata_rata_ipk=exact_mean("rata_rata_ipk", 3),
        jumlah_mahasiswa=F.sum("jumlah_mahasiswa"),
    )
    return reindex(tiers, "kategori_ekonomi", [*WAGE_TIERS, LOWEST_WAGE_TIER])


def gpa_by_accreditation(gpa_by_school: DataFrame) -> DataFrame:
    """Return the mean GPA per school accreditation rating, best rating first."""
    ratings = aggregate_by(
        gpa_by_school, ["akreditasi_sma"], rata_rata_ipk=exact_mean("rata_rata_ipk", 3)
    )
    return reindex(ratings, "akreditasi_sma", list(RATING_LABELS))


def _filter_charted_ratings(gpa_by_school: DataFrame) -> DataFrame:
    return gpa_by_school.filter(F.col("akreditasi_sma").isin(*RATING_LABELS))


def gpa_matrix(gpa_by_school: DataFrame) -> DataFrame:
    """Return the rating-by-programme GPA matrix in long format, with null for cells without grades."""
    by_program = (
        _filter_charted_ratings(gpa_by_school)
        .groupBy("nama_prodi")
        .pivot("akreditasi_sma", list(RATING_LABELS))
    )
    matrix = by_program.avg("rata_rata_ipk")
    cells = matrix.unpivot(
        "nama_prodi", list(RATING_LABELS), "akreditasi_sma", "rata_rata_ipk"
    )
    return cells.select(
        F.array_position(F.lit(list(RATING_LABELS)), F.col("akreditasi_sma"))
        .cast("int")
        .alias("position"),
        "akreditasi_sma",
        map_labels("akreditasi_sma", RATING_LABELS).alias("label"),
        "nama_prodi",
        "rata_rata_ipk",
    )


def pivot_gpa_matrix(gpa_by_school: DataFrame) -> DataFrame:
    """Return the GPA matrix in wide format: four labelled rating rows with one column per programme name."""
    labelled = _filter_charted_ratings(gpa_by_school).withColumn(
        "label", map_labels("akreditasi_sma", RATING_LABELS)
    )
    cells = reindex(labelled, "label", list(RATING_LABELS.values()))
    return pivot_mean(cells, ["position", "label"], "nama_prodi", "rata_rata_ipk")
