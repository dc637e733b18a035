"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def id_nulls_last(row_id: Column | str) -> Column:
    """Return the id as a sort and join key, replacing null with ``MAX_ID`` so that it sorts last."""
    return F.coalesce(row_id, F.lit(MAX_ID))


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full range of a long."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column | str) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if ``line_indices`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
