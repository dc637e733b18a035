"""Approximate aggregations, statistical models and predictions."""
