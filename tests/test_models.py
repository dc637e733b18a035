"""Test approximation error bounds, model fits against NumPy, and predictions on held-out data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from campusmart.operators.clustering import k_means
from campusmart.operators.effects import estimate_column_effects
from campusmart.operators.regression import fit_least_squares
from campusmart.plans import sql
from campusmart.plans.models import predictions, queries
from campusmart.plans.students import queries as students
from campusmart.plans.students.registry import ROUTE_WEIGHTS, STATUS_WEIGHTS
from campusmart.sources.catalog import Sources
from tests.support import connect_duckdb, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(folder: str, statement: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).df()


def area_under_curve(risk: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (risk.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def reference_ridge_effects(
    rows: pd.Series, columns: pd.Series, values: pd.Series, penalty: float
) -> dict:
    """Return the overall mean plus each column's effect by solving the dense normal equations."""
    row_codes, row_levels = pd.factorize(rows)
    column_codes, column_levels = pd.factorize(columns)
    size = len(row_levels) + len(column_levels)
    factor_indices = (row_codes, column_codes + len(row_levels))
    gram = penalty * np.eye(size)
    moments = np.zeros(size)
    for left_indices in factor_indices:
        np.add.at(moments, left_indices, (values - values.mean()).to_numpy())
        for right_indices in factor_indices:
            np.add.at(gram, (left_indices, right_indices), 1)
    return dict(
        zip(
            column_levels,
            values.mean() + np.linalg.solve(gram, moments)[len(row_levels) :],
            strict=True,
        )
    )


def test_student_counts_are_within_five_percent(spark, folder):
    with connect_duckdb(folder) as connection:
        exact = connection.sql(
            """SELECT id_prodi, id_ta, count(*), count(DISTINCT id_mhs) FROM krs JOIN mata_kuliah USING (id_mk)
               GROUP BY CUBE (id_prodi, id_ta)"""
        ).fetchall()
    estimated = {
        (row.id_prodi, row.id_ta): row
        for row in queries.approx_student_counts(spark, folder).collect()
    }
    assert len(estimated) == len(exact)
    for program, term, enrollment_count, student_count in exact:
        row = estimated[program, term]
        grain = "_".join(
            name
            for name, value in (("program", program), ("term", term))
            if value is not None
        )
        assert (row.grain, row.enrollments) == (grain or "all", enrollment_count)
        assert abs(row.students - student_count) <= max(3, 0.05 * student_count)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    scores = query_duckdb(
        folder,
        f"SELECT id_prodi, id_ta, nilai_angka FROM {sql.VALID_SCORES} JOIN mata_kuliah USING (id_mk)",
    )
    groups = {
        key: group.to_numpy()
        for key, group in scores.groupby(["id_prodi", "id_ta"]).nilai_angka
    }
    estimated = queries.approx_score_quantiles(spark, folder).collect()
    assert {row[:2]: row.scores for row in estimated} == {
        key: len(group) for key, group in groups.items()
    }
    for program, term, n, *quantiles in estimated:
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            below = (groups[program, term] < quantile).sum()
            at_or_below = (groups[program, term] <= quantile).sum()
            assert below < at_or_below
            assert below <= (probability + 0.01) * n + 1
            assert at_or_below >= (probability - 0.01) * n - 1


def test_sampled_gpa_trend_approximates_exact_trend(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT id_ta, count(*) AS n, avg(ipk_kumulatif) AS level, stddev_pop(ipk_kumulatif) AS spread
           FROM nilai_mahasiswa JOIN krs USING (id_krs) WHERE ipk_kumulatif <> 0 GROUP BY 1 HAVING n >= 200""",
    )
    merged = exact.merge(queries.approx_gpa_trend(spark, folder).toPandas())
    assert len(merged) == len(exact) > 0
    assert (abs(merged.sampled - merged.n / 10) <= 1.5 * np.sqrt(merged.n)).all()
    assert (
        abs(merged.mean_gpa - merged.level) <= 20 * merged.spread / np.sqrt(merged.n)
    ).all()


def test_cohort_samples_have_expected_size_and_are_unbiased(spark, folder):
    ranked = query_duckdb(
        folder,
        """SELECT id_mhs, id_prodi, tahun_masuk, count(*) OVER cohort AS group_size,
                  (row_number() OVER (cohort ORDER BY id_mhs) - 0.5) / group_size AS place
           FROM mahasiswa WINDOW cohort AS (PARTITION BY id_prodi, tahun_masuk)""",
    )
    sampled = (
        students.sample_students_per_cohort(spark, folder).toPandas().merge(ranked)
    )
    cohort_cols = ["id_prodi", "tahun_masuk"]
    assert sampled.id_mhs.is_unique
    assert (
        sampled.groupby(cohort_cols)
        .size()
        .equals(ranked.groupby(cohort_cols).size().clip(upper=10))
    )
    assert abs(sampled.place.mean() - 0.5) <= 1.5 / math.sqrt(len(sampled))


def test_scenario_label_frequencies_match_weights(spark, folder):
    labels = students.assign_weighted_labels(spark, folder).toPandas()
    assert set(labels.status[labels.tahun_masuk >= 2022]) == {"Aktif"}
    for assigned, weights in (
        (labels.route, ROUTE_WEIGHTS),
        (labels.status[labels.tahun_masuk < 2022], STATUS_WEIGHTS),
    ):
        counts, n = Counter(assigned), len(assigned)
        assert set(counts) <= set(weights)
        assert all(
            abs(counts[label] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
            for label, p in weights.items()
        )


def test_gpa_regression_matches_numpy(spark, sample_dir):
    observations = query_duckdb(
        sample_dir,
        f"""SELECT gpa, ump_2026 / 1e6 AS wage, akreditasi
            FROM mahasiswa JOIN {sql.LATEST_GPA} USING (id_mhs) JOIN {sql.WAGES} ON code = kode_provinsi_asal
            LEFT JOIN {sql.SCHOOLS} ON school = {sql.strip_sql("nama_sma_asal")} WHERE wage IS NOT NULL""",
    )
    design = np.column_stack(
        [
            np.ones(len(observations)),
            observations.wage,
            *(observations.akreditasi == rating for rating in "ABC"),
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design, observations.gpa)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(observations) - 5)
    )

    fit = queries.fit_gpa_drivers(spark, sample_dir).toPandas()
    assert list(fit.feature) == [
        "intercept",
        "wage",
        "rating_a",
        "rating_b",
        "rating_c",
    ]
    assert list(fit.coefficient) == pytest.approx(coefficients, rel=1e-9)
    assert list(fit.std_error) == pytest.approx(std_errors, rel=1e-9)
    assert set(fit.students) == {len(observations)}


@pytest.mark.parametrize(("rows", "third"), [(50, "0.1 * id + 0.3"), (3, "id * id")])
def test_fit_is_null_for_collinear_features_or_too_few_rows(spark, rows, third):
    fit = fit_least_squares(
        spark.range(rows),
        {"a": F.lit(1), "b": F.col("id"), "c": F.expr(third)},
        F.sqrt("id"),
    )
    assert collect_sorted_tuples(fit) == [(name, None, None, rows) for name in "abc"]


def test_course_difficulty_matches_exact_ridge_solution(spark, folder):
    scores = query_duckdb(
        folder, f"SELECT id_mhs, id_mk, nilai_angka FROM {sql.VALID_SCORES}"
    )
    actual = (
        queries.adjusted_course_difficulty(spark, folder).toPandas().set_index("id_mk")
    )
    by_course = scores.groupby("id_mk").nilai_angka
    assert actual.scores.to_dict() == by_course.size().to_dict()
    assert actual.raw_mean.to_dict() == pytest.approx(
        by_course.mean().to_dict(), abs=1e-9
    )
    expected = reference_ridge_effects(
        scores.id_mhs, scores.id_mk, scores.nilai_angka, 10
    )
    assert actual.adjusted_mean.to_dict() == pytest.approx(expected, abs=1e-7)


def test_effects_handle_skewed_level_spanning_multiple_slices(spark):
    rng = np.random.default_rng(8)
    rows = np.concatenate([np.arange(2_200), rng.integers(0, 2_200, 4_000)])
    columns = np.concatenate([np.zeros(2_200, dtype=int), rng.integers(1, 40, 4_000)])
    data = pd.DataFrame(
        {"r": rows, "c": columns, "v": rng.normal(rows / 100 + columns, 5)}
    )
    actual = dict(
        estimate_column_effects(spark.createDataFrame(data), "r", "c", "v", 10)
        .select("c", "adjusted_mean")
        .collect()
    )
    assert actual == pytest.approx(
        reference_ridge_effects(data.r, data.c, data.v, 10), abs=1e-7
    )


def test_segments_converge_with_low_inertia(spark, folder):
    features = ["mean_score", "score_spread", "scores_per_term"]
    expected = query_duckdb(
        folder,
        f"""SELECT *, ntile(5) OVER (ORDER BY mean_score, id_mhs) AS band FROM (
                SELECT id_mhs, avg(nilai_angka) AS mean_score, stddev_pop(nilai_angka) AS score_spread,
                       count(*) / count(DISTINCT id_ta) AS scores_per_term
                FROM {sql.VALID_SCORES} GROUP BY 1
            ) ORDER BY id_mhs""",
    )
    actual = queries.segment_students(spark, folder).orderBy("id_mhs").toPandas()
    assert np.allclose(actual[features], expected[features], rtol=1e-9)

    points = (expected[features] - expected[features].mean()) / expected[features].std(
        ddof=0
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(actual.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == actual.segment).mean() >= 0.95
    assert compute_inertia(actual.segment) <= compute_inertia(expected.band)


def test_k_means_is_deterministic_and_has_no_empty_clusters_when_most_points_are_equal(
    spark,
):
    df = spark.range(1_000).selectExpr(
        "id", "if(id < 900, 0.0D, sqrt(id - 900)) AS x", "0.1D AS constant"
    )
    segments = collect_sorted_tuples(
        k_means(df, "id", ["x", "constant"], 5), "id", "segment"
    )
    assert {segment for _, segment in segments} == {0, 1, 2, 3, 4}
    assert (
        collect_sorted_tuples(
            k_means(df.repartition(3), "id", ["x", "constant"], 5), "id", "segment"
        )
        == segments
    )


def test_score_predictions_match_baseline_accuracy_on_held_out_grades(
    spark, sample_dir
):
    held_out = query_duckdb(
        sample_dir,
        f"""WITH earlier AS (
                SELECT *, avg(nilai_angka) OVER (PARTITION BY id_mk) AS course_mean
                FROM {sql.VALID_SCORES} WHERE tgl_input < '2025-08-01'
            )
            SELECT id_krs, nilai_angka,
                   coalesce(course_mean, (SELECT avg(nilai_angka) FROM earlier)) + coalesce(lead, 0) AS baseline
            FROM {sql.VALID_SCORES} LEFT JOIN (SELECT DISTINCT id_mk, course_mean FROM earlier) USING (id_mk)
            LEFT JOIN (SELECT id_mhs, avg(nilai_angka - course_mean) AS lead FROM earlier GROUP BY 1) USING (id_mhs)
            WHERE tgl_input >= '2025-08-01' AND tanggal_krs >= '2025-08-01'""",
    )
    predicted = queries.predict_course_scores(spark, sample_dir).toPandas()
    assert sorted(predicted.id_krs) == sorted(
        query_duckdb(sample_dir, "FROM krs WHERE tanggal_krs >= '2025-08-01'").id_krs
    )
    assert predicted.predicted_score.between(0, 100).all()
    merged = held_out.merge(predicted)
    assert len(merged) >= 1_000
    error, baseline_error = (
        np.linalg.norm(merged[name] - merged.nilai_angka)
        for name in ("predicted_score", "baseline")
    )
    assert error <= 1.05 * baseline_error


def test_dropout_risk_auc_is_comparable_to_first_term_score_baseline(spark, sample_dir):
    held_out = query_duckdb(
        sample_dir,
        f"""SELECT id_mhs, {sql.normalize_text_sql("status_mhs")} AS outcome, avg(nilai_angka) AS level
            FROM mahasiswa JOIN {sql.VALID_SCORES} USING (id_mhs)
            SEMI JOIN (SELECT id_mhs, first(id_ta ORDER BY tanggal_krs, id_krs) AS id_ta FROM krs GROUP BY 1)
                USING (id_mhs, id_ta)
            WHERE tahun_masuk > 2020 AND outcome IN ('do', 'lulus') GROUP BY ALL""",
    )
    predicted = queries.predict_dropout(spark, sample_dir).toPandas()
    assert sorted(predicted.id_mhs) == sorted(
        query_duckdb(sample_dir, "FROM mahasiswa WHERE tahun_masuk > 2020").id_mhs
    )
    assert predicted.risk.between(0, 1).all()
    merged = held_out.merge(predicted)
    is_dropout = merged.outcome == "do"
    assert (
        area_under_curve(merged.risk, is_dropout)
        >= area_under_curve(-merged.level, is_dropout) - 0.05
    )


def test_demand_forecast_is_no_worse_than_previous_year_baseline(spark, sample_dir):
    demand = query_duckdb(
        sample_dir,
        f"""SELECT id_mk, count(*) FILTER (tahun_mulai = 2024) AS last_demand,
                   count(*) FILTER (tahun_mulai = 2025) AS actual_demand
            FROM mata_kuliah LEFT JOIN ({sql.APPROVED_ENROLLMENTS} JOIN tahun_akademik USING (id_ta)) USING (id_mk) GROUP BY 1""",
    )
    merged = queries.forecast_course_demand(spark, sample_dir).toPandas().merge(demand)
    assert len(merged) == len(demand)
    assert (merged.forecast >= 0).all()
    assert (
        abs(merged.forecast - merged.actual_demand).mean()
        <= abs(merged.last_demand - merged.actual_demand).mean()
    )


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    student_df = sources["mahasiswa"]
    enrollments = sources["krs"]
    grades = sources["nilai_mahasiswa"]
    courses = sources["mata_kuliah"]
    terms = sources["tahun_akademik"]
    cutoff = queries.CURRENT_YEAR_START
    features = predictions.build_first_term_features(
        student_df, enrollments, grades, courses, sources["pendaftaran"]
    )

    def collect_predictions(student_df, grades, terms) -> list[dict]:
        results = (
            predictions.predict_enrollment_scores(grades, enrollments, cutoff).select(
                "id_krs", "predicted_score"
            ),
            predictions.score_dropout_risk(student_df, features, 2020).select(
                "id_mhs", "risk"
            ),
            predictions.forecast_enrollments(enrollments, courses, terms, 2025).select(
                "id_mk", "forecast"
            ),
        )
        return [dict(result.collect()) for result in results]

    masked_predictions = collect_predictions(
        student_df.withColumn(
            "status_mhs", F.expr("if(tahun_masuk > 2020, 'DO', status_mhs)")
        ),
        grades.where(F.col("tgl_input") < cutoff),
        terms.where("tahun_mulai < 2025"),
    )
    for actual, expected in zip(
        collect_predictions(student_df, grades, terms), masked_predictions, strict=True
    ):
        assert actual
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_student_counts,
        queries.adjusted_course_difficulty,
        queries.segment_students,
        queries.predict_course_scores,
        queries.predict_dropout,
        queries.forecast_course_demand,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
