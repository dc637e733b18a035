"""Approximate aggregations that trade a small, known error for much less computation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.draws import random_uniform
from campusmart.functions.numbers import exact_mean
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.plans.records import graded, scores

# 2**14 registers give a sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (10, 50, 90)

# The grains of a cube over program and term, indexed by Spark's grouping ID.
GRAINS = ("program_term", "program", "term", "all")

_PROGRAM_TERM_KEYS = ["id_prodi", "id_ta"]


def _join_course_program(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    return join_many_to_one(enrollments, courses.select("id_mk", "id_prodi"), "id_mk")


def student_sketches(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the exact enrollment count and a HyperLogLog ``sketch`` of student IDs per program and term."""
    return aggregate_by(
        _join_course_program(enrollments, courses),
        _PROGRAM_TERM_KEYS,
        enrollments=F.count("id_krs"),
        sketch=F.hll_sketch_agg("id_mhs", SKETCH_BITS),
    )


def estimate_student_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct student counts at every grain by merging the sketches, without rescanning enrollments."""
    merged = sketches.cube(*_PROGRAM_TERM_KEYS).agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("enrollments").alias("enrollments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )
    return merged.select("grain", *_PROGRAM_TERM_KEYS, "enrollments", "students")


def estimate_score_quantiles(
    grades: DataFrame, enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the score count and approximate score percentiles per program and term."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = aggregate_by(
        scores(grades, _join_course_program(enrollments, courses)),
        _PROGRAM_TERM_KEYS,
        scores=F.count("*"),
        quantiles=F.percentile_approx(
            F.col("nilai_angka").cast("double"), probabilities, QUANTILE_ACCURACY
        ),
    )
    quantiles = (
        F.col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    return summaries.select(*_PROGRAM_TERM_KEYS, "scores", *quantiles)


def estimate_gpa_trend(
    grades: DataFrame, enrollments: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Estimate the mean cumulative GPA per term from a reproducible random sample of grades, taken before the join."""
    sample = grades.filter(
        (F.col("ipk_kumulatif") != 0)
        & (random_uniform("id_nilai", seed, "gpa-trend") < fraction)
    )
    mean = exact_mean("ipk_kumulatif", 3)
    return aggregate_by(
        graded(sample, enrollments), ["id_ta"], sampled=F.count("*"), mean_gpa=mean
    )
