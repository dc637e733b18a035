"""Test every query that has reference SQL against DuckDB on typical, edge-case and empty tables."""

from importlib import import_module

import pytest

from campusmart.plans.listing import QUERY_PACKAGES, discover_queries
from campusmart.session import run_concurrently
from tests.support import assert_matches_sql

CASES = [
    pytest.param(query, sql, id=name)
    for package in QUERY_PACKAGES
    for name, query in discover_queries(
        import_module(f"campusmart.plans.{package}.queries")
    ).items()
    if (
        sql := getattr(
            import_module(f"campusmart.plans.{package}.sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, sample_dir, awkward_dir, empty_dir, query, sql):
    folders = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark,
        lambda folder: assert_matches_sql(query(spark, folder), sql, folder),
        folders,
    )
