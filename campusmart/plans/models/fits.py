"""Models relating grades to home province minimum wage, high school accreditation, course and study profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.numbers import to_fixed_point
from campusmart.operators.aggregates import linear_fit, pearson, aggregate_by
from campusmart.operators.clustering import k_means
from campusmart.operators.effects import estimate_column_effects
from campusmart.operators.regression import fit_least_squares
from campusmart.plans.records import with_home_wage, with_school_rating

# Ratings encoded as dummy variables. All other ratings, including null, form the reference category.
MODELLED_RATINGS = ("A", "B", "C")

# Regularization strength: each effect is shrunk as if it had this many extra scores equal to the mean.
EFFECT_PENALTY = 10


def _with_wage_and_gpa(
    students: DataFrame, gpas: DataFrame, raw_wages: DataFrame
) -> DataFrame:
    return (
        with_home_wage(students, raw_wages).dropna(subset="wage").join(gpas, "id_mhs")
    )


def fit_gpa_on_wage_by_program(
    students: DataFrame, gpas: DataFrame, raw_wages: DataFrame
) -> DataFrame:
    """Compute the correlation and least-squares fit of student-level GPA on home province wage, per program."""
    return aggregate_by(
        _with_wage_and_gpa(students, gpas, raw_wages),
        ["id_prodi"],
        students=F.count("*"),
        pearson_r=pearson("wage", "gpa"),
        **linear_fit("wage", "gpa"),
    )


def fit_gpa_regression(
    students: DataFrame, gpas: DataFrame, raw_wages: DataFrame, schools: DataFrame
) -> DataFrame:
    """Fit a multiple linear regression of student GPA on home province wage and high school accreditation."""
    observations = with_school_rating(
        _with_wage_and_gpa(students, gpas, raw_wages), schools
    )
    rating = F.col("akreditasi")
    dummies = {
        f"rating_{name.lower()}": rating.eqNullSafe(name).cast("int")
        for name in MODELLED_RATINGS
    }
    fit = fit_least_squares(
        observations,
        {"intercept": F.lit(1), "wage": F.col("wage"), **dummies},
        F.col("gpa"),
    )
    return fit.withColumnRenamed("observations", "students")


def estimate_course_difficulty(scores: DataFrame) -> DataFrame:
    """Return each course's unadjusted mean score and the expected score of an average student (lower is harder)."""
    effects = estimate_column_effects(
        scores, "id_mhs", "id_mk", "nilai_angka", EFFECT_PENALTY
    )
    return effects.withColumnRenamed("observations", "scores")


def cluster_study_profiles(scores: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster students with k-means on mean score, score standard deviation and course load.

    The features are derived from integer sums, so they are exactly reproducible across runs.
    """
    scaled_score = to_fixed_point("nilai_angka", 2)
    totals = aggregate_by(
        scores,
        ["id_mhs"],
        n=F.count("*"),
        total=F.sum(scaled_score),
        squares=F.sum((scaled_score * scaled_score).cast("decimal(18,0)")),
        terms=F.count_distinct("id_ta"),
    )
    n = F.col("n")
    total = F.col("total").cast("decimal(18,0)")
    features = {
        "mean_score": F.col("total") / (100 * n),
        "score_spread": F.sqrt(F.col("squares") * n - total * total) / (100 * n),
        "scores_per_term": n / F.col("terms"),
    }
    return k_means(
        totals.withColumns(features).select("id_mhs", *features),
        "id_mhs",
        list(features),
        num_clusters,
    )
