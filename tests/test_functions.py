"""Tests for column expressions against hand-computed expected values."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusmart.functions import academic, codes, draws, numbers, text

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each case (a single value or a tuple of arguments)."""

    def evaluate_cases(expression, *cases):
        arguments = (case if isinstance(case, tuple) else (case,) for case in cases)
        return list(
            spark.range(1)
            .select(*(expression(*map(F.lit, values)) for values in arguments))
            .first()
        )

    return evaluate_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = "\t\xa0 a  b\u3000\r\n", " \n", "\u200ba", None
    assert evaluate(text.strip, *cases) == ["a  b", "", "\u200ba", None]


def test_strip_handles_long_internal_whitespace(evaluate):
    long_text = "a" + " " * 500_000 + "b"
    assert evaluate(text.strip, f" {long_text} ") == [long_text]


def test_to_flag_is_case_insensitive_and_does_not_trim(evaluate):
    cases = "TRUE", "Aktif", " true", None, True, False
    assert evaluate(
        lambda value: text.to_flag(value, ("true", "1", "aktif")), *cases
    ) == [1, 1, 0, 0, 1, 0]
    assert evaluate(text.to_flag, *cases) == [1, 0, 0, 0, 1, 0]


def test_zero_pad_never_truncates_and_keeps_leading_sign(evaluate):
    assert evaluate(
        lambda number: text.zero_pad(number, 4), 7, -7, 123456, -(2**63)
    ) == [
        "0007",
        "-007",
        "123456",
        str(-(2**63)),
    ]


def test_quotients_round_half_away_from_zero(evaluate):
    rounded = evaluate(
        lambda units, divisor: numbers.round_quotient(units, divisor, 2),
        (2500, 8),
        (-2500, 8),
        (2499, 8),
        (1, 0),
    )
    assert rounded == [3.13, -3.13, 3.12, None]


def test_exact_share_distinguishes_ratios_beyond_double_precision(evaluate):
    n = 10**11
    assert (n - 1) / n == n / (n + 1)
    smaller, greater = evaluate(numbers.exact_share, (n - 1, n), (n, n + 1))
    assert smaller < greater


def test_zero_and_nan_scores_become_null(evaluate):
    assert evaluate(numbers.zero_to_null, 0.0, NAN, None, 80.0, -1.0) == [
        None,
        None,
        None,
        80.0,
        -1.0,
    ]


def test_pass_flag_treats_missing_grade_points_as_failing(evaluate):
    assert evaluate(academic.pass_flag, 1.0, 0.9, None, NAN) == [1, 0, 0, 0]


def test_on_time_flag_requires_graduation_within_eight_terms(evaluate):
    assert evaluate(
        academic.on_time_flag, (8, " LULUS "), (9, "Lulus"), (4, "Aktif"), (4, None)
    ) == [1, 0, 0, 0]


def test_wage_tier_lower_bounds_are_inclusive(evaluate):
    tiers = evaluate(
        academic.wage_tier, 2_499_999, 2_500_000, 3_499_999, 3_500_000, None
    )
    assert tiers == ["Rendah", "Menengah", "Menengah", "Tinggi", "Rendah"]


def test_short_terms_have_null_labels(evaluate):
    regular_term, short_term = evaluate(
        lambda *term: F.struct(*academic.term_attributes(*term).values()),
        (2020, 2),
        (2020, 3),
    )
    assert tuple(regular_term) == ("Genap", 3, "2020/2021", "Semester Genap 2020/2021")
    assert tuple(short_term) == (None, 5, "2020/2021", None)


def test_score_to_grade_uses_inclusive_lower_bounds(evaluate):
    cases = 85.0, 84.99, 45.0, 44.99, 0.0, 120.0, -0.01, NAN
    letters = evaluate(lambda score: academic.score_to_grade(score)["letter"], *cases)
    assert letters == ["A", "A-", "D", "E", "E", "A", None, None]
    assert evaluate(lambda score: academic.score_to_grade(score)["points"], 80.0) == [
        Decimal("3.7")
    ]


def test_term_dates_fall_in_start_year(evaluate):
    dates = evaluate(
        academic.term_date, (2020, 1, 31), (2020, 2, 5), (0, 1, 5), (10_000, 1, 5)
    )
    assert dates == [date(2020, 8, 20), date(2020, 2, 5), None, None]


def test_standard_code_formats(evaluate):
    assert evaluate(codes.student_number, (2021, 3, 42), (-1, 123, 98765)) == [
        "A21030042",
        "A9912398765",
    ]
    assert evaluate(codes.lecturer_number, 42, 2**63 - 1) == [
        "1000000042",
        str(2**63 - 1 + 10**9),
    ]
    assert evaluate(codes.course_code, ("BIO2", 42), ("B", 1234), (None, 1)) == [
        "BIO042",
        "B1234",
        None,
    ]
    assert evaluate(codes.course_title, ("Genetika", "BIO2")) == ["Genetika (BIO2)"]


def test_weighted_choices_match_weights_and_are_independent(spark):
    n, weights = 40_000, {"a": 3, "never": 0, "b": 1}
    first, second = (
        draws.weighted_choice("id", weights, 42, salt) for salt in ("first", "second")
    )
    counts = Counter(map(tuple, spark.range(n).select(first, second).collect()))
    assert set(counts) == {("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")}
    for (first_label, second_label), count in counts.items():
        probability = weights[first_label] * weights[second_label] / 16
        assert abs(count - n * probability) < 5 * math.sqrt(
            n * probability * (1 - probability)
        )
