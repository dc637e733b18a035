"""KPIs and reports computed directly from a directory of source tables, without persisting the initial load.

Export queries write to ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from campusmart.plans.kpi import reports
from campusmart.plans.kpi.indicators import (
    GPA_BY_SCHOOL,
    GPA_BY_WAGE,
    GPA_TREND,
    ON_TIME_RATIO,
    Kpi,
)
from campusmart.plans.warehouse.extracts import ChangeExtracts, FullExtract
from campusmart.plans.warehouse.load import build_warehouse
from campusmart.plans.warehouse.model import DIMENSIONS, Warehouse
from campusmart.plans.warehouse.queries import RUN_TIME
from campusmart.plans.warehouse.unstored import VirtualStar
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save, new_scratch_path


def _compute_kpi(kpi: Kpi, spark: SparkSession, source_dir: str) -> DataFrame:
    key_only_dimensions = () if kpi is GPA_BY_SCHOOL else ("dim_mahasiswa",)
    return kpi.compute(
        VirtualStar(FullExtract(Sources(spark, source_dir)), key_only_dimensions)
    )


def report_ratio_by_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean on-time percentage per programme name, ranked."""
    return reports.ratio_by_program(_compute_kpi(ON_TIME_RATIO, spark, source_dir))


def report_ratio_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean on-time percentage per academic year."""
    return reports.ratio_by_year(_compute_kpi(ON_TIME_RATIO, spark, source_dir))


def report_gpa_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean, min and max GPA and student count per year."""
    return reports.gpa_by_year(_compute_kpi(GPA_TREND, spark, source_dir))


def report_gpa_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean of the yearly mean GPAs, used as the trend chart's baseline."""
    return reports.gpa_overall(_compute_kpi(GPA_TREND, spark, source_dir))


def report_wage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the correlation between mean GPA and minimum wage across provinces."""
    return reports.wage_correlation(_compute_kpi(GPA_BY_WAGE, spark, source_dir))


def report_wage_trend_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return points for plotting the regression line of mean GPA on minimum wage."""
    return reports.wage_trend_line(_compute_kpi(GPA_BY_WAGE, spark, source_dir))


def report_gpa_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean GPA and student count per economic tier."""
    return reports.gpa_by_tier(_compute_kpi(GPA_BY_WAGE, spark, source_dir))


def report_gpa_by_accreditation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean GPA per school accreditation rating."""
    return reports.gpa_by_accreditation(_compute_kpi(GPA_BY_SCHOOL, spark, source_dir))
