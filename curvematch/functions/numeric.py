"""Floating-point conventions shared by every operator.

Spark sorts NaN above infinity and propagates it through sums, so NaN is converted to null before a value
is compared or aggregated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit, nanvl, rint, when

from curvematch.functions.sql_text import quoted

# A point matches a curve if it is within this multiple of the largest deviation seen in training.
TOLERANCE_FACTOR = math.sqrt(2)

# Reported deviations are rounded to six decimal places.
DEVIATION_SCALE = 1e6

# Relative tolerance for treating two sums as tied. Partial sums are merged in nondeterministic order, so even
# identical curves can differ in the last bits.
TIE_MARGIN = 5e-13


def column(value: Column | str) -> Column:
    """Resolve a column by its literal name, which may contain dots or spaces. A Column is returned unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    return nanvl(column(value), expr("double(NULL)"))


def canonicalize(value: Column | str) -> Column:
    """Normalize a value for comparison and grouping: NaN becomes null and -0 becomes 0."""
    return nan_to_null(value) + 0.0


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(column(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), column(value))


def nan_to_null_columns(*names: str) -> dict[str, Column]:
    """Build a `DataFrame.withColumns` mapping that converts NaN to null in the named columns."""
    return {name: nan_to_null(name) for name in names}


def residual(observed: Column | str, expected: Column | str) -> Column:
    """Return observed minus expected, or null if either is missing or both are the same infinity."""
    return nan_to_null(column(observed) - column(expected))


def square(value: Column | str) -> Column:
    return column(value) * column(value)


def round_deviation(deviation: Column | str) -> Column:
    """Scale, round half to even, and scale back. `round` and `bround` convert to decimal and differ on ties."""
    return rint(column(deviation) * DEVIATION_SCALE) / DEVIATION_SCALE


def interpolate(left: Column, right: Column, fraction: Column) -> Column:
    """Linearly interpolate from `left` to `right` by `fraction`. Return null unless both endpoints are finite."""
    return when(is_finite(left) & is_finite(right), left + (right - left) * fraction)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    quotient = call_function("div", column(value), lit(divisor))
    return quotient - (column(value) % divisor < 0).cast("int")
