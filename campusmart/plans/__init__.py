"""Warehouse jobs and analyses, composed from the operators.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a directory of source tables,
and a ``sql`` module with independent DuckDB reference queries for the tests.
"""
