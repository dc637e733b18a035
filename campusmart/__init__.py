"""A dimensional warehouse for university records, built from PySpark DataFrames."""

__version__ = "0.1.0"
