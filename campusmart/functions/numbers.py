"""Exact fixed-point arithmetic for grades.

Grades are summed as scaled integers. Unlike floating-point sums, these do not depend on row order. They also scale to
trillions of rows, whereas the sum of a low-precision decimal overflows after about ten billion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_fixed_point(value: Column | str, scale: int) -> Column:
    """Convert a number with at most ``scale`` decimal places to a scaled integer, e.g. 3.25 to 325 at scale 2."""
    column = F.col(value) if isinstance(value, str) else value
    return F.rint(column.cast("double") * 10**scale).cast("long")


def round_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return ``dividend / divisor`` as a double, rounded half away from zero to ``scale`` decimal places.

    ``dividend`` is a fixed-point integer at that scale. The result is null unless the divisor is positive.
    """
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0,
        F.call_function("div", 2 * dividend + rounding_offset, 2 * divisor) / 10**scale,
    )


def exact_sum(value: Column | str, scale: int) -> Column:
    """Aggregate values with ``scale`` decimal places into their sum as a double, or 0 if there are none."""
    return F.coalesce(F.sum(to_fixed_point(value, scale)), F.lit(0)) / 10**scale


def exact_mean(value: Column | str, scale: int) -> Column:
    """Aggregate values with ``scale`` decimal places into their unrounded mean. Equal means give identical doubles."""
    return F.try_divide(F.sum(to_fixed_point(value, scale)), F.count(value) * 10**scale)


def exact_share(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` to 24 decimal places, enough to order any two ratios of counts below a trillion."""
    return part.cast("decimal(38,24)") / whole.cast("decimal(14,0)")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.when(~F.isnan(value), value)


def zero_to_null(value: Column) -> Column:
    """Replace zero and NaN with null, since both are sentinels for a missing grade."""
    return F.when((value != 0) & ~F.isnan(value), value)
