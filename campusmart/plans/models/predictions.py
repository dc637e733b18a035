"""Predictive models for advising and staffing. Each is trained on past data only, so it can be backtested."""

from datetime import date
from math import log, sqrt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.functions.academic import (
    APPROVED,
    DROPPED_OUT,
    GRADUATED,
    MAX_SCORE,
    PASSING_POINTS,
    is_valid_grade,
)
from campusmart.functions.numbers import exact_mean, to_fixed_point
from campusmart.functions.text import normalize_text
from campusmart.operators.aggregates import first_per_key, aggregate_by
from campusmart.operators.joins import join_many_to_one, lookup, lookup_chain
from campusmart.plans.records import approved, graded, scores, with_credits
from campusmart.sources.scratch import save

# Course and student effects are shrunk toward zero as if each had this many extra scores with a zero residual.
PRIOR_SCORE_COUNT = 2

# Candidate yearly decay factors for exponential smoothing of demand. A factor of 0 uses only the previous year.
DEMAND_DECAY_FACTORS = (0.0, 0.3, 0.5, 0.7, 0.9)


def predict_enrollment_scores(
    grades: DataFrame, enrollments: DataFrame, cutoff: date
) -> DataFrame:
    """Return a ``predicted_score`` for each enrollment on or after ``cutoff``, trained on scores entered before it.

    The prediction is the global mean plus the course effect plus the student effect net of course effects. The effect
    is zero for a course or student with no earlier scores.
    """
    history = scores(grades.filter(F.col("tgl_input") < cutoff), enrollments).select(
        "id_mhs", "id_mk", "nilai_angka"
    )
    training = save(history, "training-scores", mean=exact_mean("nilai_angka", 2))
    mean = training.totals["mean"] or MAX_SCORE / 2

    residual = F.col("nilai_angka").cast("double") - mean
    smoothed_count = F.count("*") + PRIOR_SCORE_COUNT
    course_effects = aggregate_by(
        training.rows, ["id_mk"], course_effect=F.sum(residual) / smoothed_count
    )
    student_effects = aggregate_by(
        lookup(training.rows, course_effects, "id_mk"),
        ["id_mhs"],
        student_effect=F.sum(residual - F.col("course_effect")) / smoothed_count,
    )

    lookups = [(course_effects, "id_mk"), (student_effects, "id_mhs")]
    default_effects = {"course_effect": 0.0, "student_effect": 0.0}
    current = lookup_chain(
        enrollments.filter(F.col("tanggal_krs") >= cutoff), lookups, default_effects
    )
    score = F.col("course_effect") + F.col("student_effect") + mean
    clamped_score = F.greatest(F.least(score, F.lit(float(MAX_SCORE))), F.lit(0.0))
    return current.select(
        "id_krs", "id_mhs", "id_mk", clamped_score.alias("predicted_score")
    )


def build_first_term_features(
    students: DataFrame,
    enrollments: DataFrame,
    grades: DataFrame,
    courses: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Build numeric features for every student using only their applications and first term."""
    enrollment_dates = enrollments.select("id_mhs", "tanggal_krs", "id_krs", "id_ta")
    first_terms = first_per_key(
        enrollment_dates, ["id_mhs"], ["tanggal_krs", "id_krs"]
    ).select("id_mhs", "id_ta")
    first_term_df = save(
        join_many_to_one(enrollments, first_terms, first_terms.columns, "left_semi"),
        "first-terms",
    ).rows

    valid_score = F.when(
        is_valid_grade(F.col("nilai_angka"), MAX_SCORE), F.col("nilai_angka")
    )
    grade_stats = aggregate_by(
        graded(grades, first_term_df),
        ["id_mhs"],
        score_level=exact_mean(valid_score, 2),
        failed_share=F.avg((F.col("bobot_nilai") < PASSING_POINTS).cast("int")),
    )
    per_course = aggregate_by(
        first_term_df,
        ["id_mhs", "id_mk"],
        n=F.count("*"),
        open=F.count_if(F.col("status_krs") != APPROVED),
    )
    course_load = aggregate_by(
        with_credits(per_course, courses),
        ["id_mhs"],
        credits=F.sum("sks"),
        unapproved_share=F.sum("open") / F.sum("n"),
    )
    rejection_rates = aggregate_by(
        applications,
        ["id_mhs"],
        rejected_share=F.avg((~F.col("status_diterima")).cast("int")),
    )
    features = (
        students.select("id_mhs")
        .join(grade_stats, "id_mhs", "left")
        .join(course_load, "id_mhs", "left")
    )
    return features.join(rejection_rates, "id_mhs", "left").withColumn(
        "is_unscored", F.isnull("score_level").cast("int")
    )


def score_dropout_risk(
    students: DataFrame, features: DataFrame, last_training_year: int
) -> DataFrame:
    """Predict dropout ``risk`` with logistic regression for students who entered after ``last_training_year``.

    The model is trained on earlier students who graduated or dropped out. Missing features are imputed with the
    training mean. If the training set lacks either class, every student gets its Laplace-smoothed dropout rate.
    """
    feature_cols = features.drop("id_mhs").columns
    status = normalize_text("status_mhs")
    is_training_cohort = F.col("tahun_masuk") <= last_training_year
    label = F.when(
        is_training_cohort & status.isin(DROPPED_OUT, GRADUATED),
        (status == DROPPED_OUT).cast("double"),
    )
    labeled = students.select("id_mhs", "tahun_masuk", label.alias("label")).join(
        features, "id_mhs"
    )

    has_label = F.col("label").isNotNull()
    means = {
        name: F.coalesce(F.avg(F.when(has_label, F.col(name))), F.lit(0.0))
        for name in feature_cols
    }
    saved = save(
        labeled,
        "profiles",
        examples=F.count("label"),
        dropouts=F.count_if(F.col("label") == 1),
        **means,
    )
    imputed = saved.rows.withColumns(
        {name: F.coalesce(name, F.lit(saved.totals[name])) for name in feature_cols}
    )

    num_examples = saved.totals["examples"]
    num_dropouts = saved.totals["dropouts"]
    risk = F.lit((num_dropouts + 1) / (num_examples + 2))
    if 0 < num_dropouts < num_examples:
        training = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(imputed.filter(has_label))
        # Set the lasso penalty at the noise threshold to drop features that a small training set cannot support.
        dropout_rate = num_dropouts / num_examples
        l1_penalty = sqrt(
            2
            * log(len(feature_cols))
            * dropout_rate
            * (1 - dropout_rate)
            / num_examples
        )
        model = LogisticRegression(regParam=l1_penalty, elasticNetParam=1.0).fit(
            training
        )
        weights = model.coefficients.toArray().tolist()
        weighted_features = (
            F.col(name) * weight
            for name, weight in zip(feature_cols, weights, strict=True)
        )
        risk = 1 / (1 + F.exp(-sum(weighted_features, start=F.lit(model.intercept))))
    return imputed.filter(~is_training_cohort).select(
        "id_mhs", "tahun_masuk", risk.alias("risk")
    )


def forecast_enrollments(
    enrollments: DataFrame, courses: DataFrame, terms: DataFrame, year: int
) -> DataFrame:
    """Return each course's ``forecast`` of approved enrollments in ``year``, with prior-year and actual demand.

    A single year is mostly noise for a small course, so the forecast is the course's exponentially smoothed share of
    past demand, scaled to the prior year's total. The decay factor is selected by backtesting on the prior year.
    """
    per_term = aggregate_by(
        approved(enrollments), ["id_mk", "id_ta"], demand=F.count("*")
    )

    def demand_in(target_year: int) -> Column:
        return F.sum(
            F.when(F.col("tahun_mulai") == target_year, F.col("demand")).otherwise(0)
        )

    def smoothed_demand(target_year: int, decay: float) -> Column:
        age = target_year - 1 - F.col("tahun_mulai").cast("long")
        return F.sum(
            F.when(age >= 0, F.col("demand") * F.pow(decay, age)).otherwise(0.0)
        )

    backtest_aggs = {
        f"trial_{i}": smoothed_demand(year - 1, decay)
        for i, decay in enumerate(DEMAND_DECAY_FACTORS)
    }
    forecast_aggs = {
        f"final_{i}": smoothed_demand(year, decay)
        for i, decay in enumerate(DEMAND_DECAY_FACTORS)
    }
    course_demand = courses.select("id_mk").join(
        join_many_to_one(per_term, terms, "id_ta"), "id_mk", "left"
    )
    observed_aggs = {
        "last_demand": demand_in(year - 1),
        "actual_demand": demand_in(year),
    }
    per_course = aggregate_by(
        course_demand, ["id_mk"], **observed_aggs, **backtest_aggs, **forecast_aggs
    )
    history = save(
        per_course,
        "demand",
        **{name: F.sum(name) for name in backtest_aggs | forecast_aggs},
    )

    def forecast(prefix: str, index: int) -> Column:
        smoothed_total = history.totals[f"{prefix}_{index}"]
        prior_year_total = history.totals[f"{prefix}_0"]
        return F.col(f"{prefix}_{index}") * (
            prior_year_total / smoothed_total if smoothed_total else 0.0
        )

    decay_indices = range(len(DEMAND_DECAY_FACTORS))
    abs_errors = (
        F.abs(forecast("trial", i) - F.col("last_demand")) for i in decay_indices
    )
    total_errors = history.rows.agg(
        *(F.coalesce(F.sum(to_fixed_point(error, 3)), F.lit(0)) for error in abs_errors)
    ).first()
    best_index = min(decay_indices, key=total_errors.__getitem__)
    return history.rows.select(
        "id_mk",
        "last_demand",
        "actual_demand",
        forecast("final", best_index).alias("forecast"),
    )
