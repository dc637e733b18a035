"""Queries that run approximate aggregations and models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campusmart.functions.draws import DEFAULT_SEED
from campusmart.plans.models import estimates, fits, predictions
from campusmart.plans.records import get_latest_gpa, scores
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import new_scratch_path
from campusmart.sources.stored import StoredTable

# Start date of the academic year that predictions target by default.
CURRENT_YEAR_START = date(2025, 8, 1)


def approx_student_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per program and term, then merge them to estimate distinct students at every grain."""
    sources = Sources(spark, source_dir)
    sketches = estimates.student_sketches(sources["krs"], sources["mata_kuliah"])
    table = StoredTable(
        spark,
        output_dir or new_scratch_path(spark, "student-sketches"),
        sketches.schema,
    )
    table.full_refresh(sketches, allow_empty=True)
    return estimates.estimate_student_counts(table.read())


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per program and term."""
    sources = Sources(spark, source_dir)
    return estimates.estimate_score_quantiles(
        sources["nilai_mahasiswa"], sources["krs"], sources["mata_kuliah"]
    )


def approx_gpa_trend(
    spark: SparkSession,
    source_dir: str,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean GPA per term from a random sample of grades."""
    sources = Sources(spark, source_dir)
    return estimates.estimate_gpa_trend(
        sources["nilai_mahasiswa"], sources["krs"], fraction, seed
    )


def student_wage_gpa_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress student-level GPA on home province minimum wage, per program."""
    sources = Sources(spark, source_dir)
    gpas = get_latest_gpa(sources["nilai_mahasiswa"], sources["krs"])
    return fits.fit_gpa_on_wage_by_program(
        sources["mahasiswa"], gpas, sources["ump_provinsi"]
    )


def fit_gpa_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress student GPA jointly on home province minimum wage and high school accreditation."""
    sources = Sources(spark, source_dir)
    gpas = get_latest_gpa(sources["nilai_mahasiswa"], sources["krs"])
    return fits.fit_gpa_regression(
        sources["mahasiswa"], gpas, sources["ump_provinsi"], sources["akreditasi_sma"]
    )


def adjusted_course_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each course's difficulty, controlling for the ability of the students who take it."""
    sources = Sources(spark, source_dir)
    return fits.estimate_course_difficulty(
        scores(sources["nilai_mahasiswa"], sources["krs"])
    )


def segment_students(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster students into study profiles by mean score, score standard deviation and course load."""
    sources = Sources(spark, source_dir)
    return fits.cluster_study_profiles(
        scores(sources["nilai_mahasiswa"], sources["krs"]), segments
    )


def predict_course_scores(
    spark: SparkSession, source_dir: str, cutoff: date = CURRENT_YEAR_START
) -> DataFrame:
    """Predict the score of each current enrollment, for advising and early warning."""
    sources = Sources(spark, source_dir)
    return predictions.predict_enrollment_scores(
        sources["nilai_mahasiswa"], sources["krs"], cutoff
    )


def predict_dropout(
    spark: SparkSession, source_dir: str, last_training_year: int = 2020
) -> DataFrame:
    """Predict dropout risk for later cohorts from first-term features, using a model trained on completed cohorts."""
    sources = Sources(spark, source_dir)
    features = predictions.build_first_term_features(
        sources["mahasiswa"],
        sources["krs"],
        sources["nilai_mahasiswa"],
        sources["mata_kuliah"],
        sources["pendaftaran"],
    )
    return predictions.score_dropout_risk(
        sources["mahasiswa"], features, last_training_year
    )


def forecast_course_demand(
    spark: SparkSession, source_dir: str, year: int = CURRENT_YEAR_START.year
) -> DataFrame:
    """Forecast each course's enrollments for an academic year from prior years."""
    sources = Sources(spark, source_dir)
    return predictions.forecast_enrollments(
        sources["krs"], sources["mata_kuliah"], sources["tahun_akademik"], year
    )
