"""Ordinary least squares with standard errors, for a small number of features over any number of rows."""

from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> DataFrame:
    """Return one row per ``feature`` with its ``coefficient``, classical ``std_error`` and ``observations`` count.

    Values are rounded to six decimals, rows with nulls are dropped, and the cross products are summed exactly in one
    pass. The normal equations are then solved in rational arithmetic, so perfect collinearity is detected reliably.
    In that case, or if there are no more rows than features, the estimates are null.
    """
    variables = [*features.values(), target]
    decimal_cols = [
        variable.cast("decimal(16,6)").alias(f"v{i}")
        for i, variable in enumerate(variables)
    ]
    indices = range(len(decimal_cols))
    products = {
        (i, j): F.sum(F.col(f"v{i}") * F.col(f"v{j}"))
        for i, j in combinations_with_replacement(indices, 2)
    }
    observations, *totals = (
        df.select(*decimal_cols).dropna().agg(F.count("*"), *products.values()).first()
    )

    estimates = [(None, None)] * len(features)
    if observations > len(features):
        sums = dict(zip(products, map(Fraction, totals), strict=True))
        if swept := _apply_sweep_operator(
            [[sums[min(i, j), max(i, j)] for j in indices] for i in indices]
        ):
            residual_variance = swept[-1][-1] / (observations - len(features))
            estimates = [
                (float(swept[i][-1]), sqrt(-swept[i][i] * residual_variance))
                for i in indices[:-1]
            ]

    result_rows = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(coefficient).cast("double").alias("coefficient"),
            F.lit(std_error).cast("double").alias("std_error"),
            F.lit(observations).cast("long").alias("observations"),
        )
        for name, (coefficient, std_error) in zip(features, estimates, strict=True)
    )
    return df.sparkSession.tvf.inline(F.array(*result_rows))


def _apply_sweep_operator(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """Apply the sweep operator to all but the last pivot. Return None if the features are linearly dependent.

    In the result, the last column holds the coefficients followed by the residual sum of squares, and the top-left
    block is the negated inverse of the features' cross-product matrix.
    """
    for k in range(len(matrix) - 1):
        pivot, pivot_row = matrix[k][k], matrix[k]
        if pivot == 0:
            return None
        matrix = [
            [value - row[k] * pivot_row[j] / pivot for j, value in enumerate(row)]
            for row in matrix
        ]
        for j, value in enumerate(pivot_row):
            matrix[j][k] = matrix[k][j] = value / pivot
        matrix[k][k] = -1 / pivot
    return matrix
