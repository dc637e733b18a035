"""Tests for KPI files and reports."""

import pytest

from campusmart.plans.kpi import reports
from campusmart.plans.kpi.indicators import GPA_TREND
from tests.support import collect_sorted_tuples


def test_gpa_by_year_uses_unweighted_means_and_sums(frame):
    trend_df = frame(
        GPA_TREND.columns,
        (2020, "Ganjil", None, 2.0, 1.0, 3.0, 10),
        (2020, "Genap", None, 4.0, 2.0, 4.0, 30),
        (2021, None, None, 1.0, 1.0, 1.0, 500),
    )
    assert collect_sorted_tuples(reports.gpa_by_year(trend_df)) == [
        (2020, 3.0, 1.0, 4.0, 40, 2.0),
        (2021, 1.0, 1.0, 1.0, 500, 2.0),
    ]


def test_ratio_by_program_breaks_ties_by_name(frame):
    ratios_df = frame(
        "nama_prodi string, rasio_tepat_waktu_pct double",
        ("b", 0.15),
        ("a", 0.1),
        ("a", 0.2),
    )
    assert collect_sorted_tuples(reports.ratio_by_program(ratios_df)) == [
        ("a", 0.15, 1),
        ("b", 0.15, 2),
    ]


def test_wage_trend_line_requires_two_wages_and_includes_endpoints(frame):
    points_df = frame("ump_juta double, rata_rata_ipk double", (2.0, 3.0), (4.0, 3.5))
    trend_line = collect_sorted_tuples(reports.wage_trend_line(points_df))
    assert (len(trend_line), trend_line[0], trend_line[-1]) == (
        100,
        pytest.approx((0, 2.0, 3.0)),
        pytest.approx((99, 4.0, 3.5)),
    )
    assert reports.wage_trend_line(points_df.limit(1)).count() == 0
