"""Numeric expressions and aggregates that return null instead of raising when undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def is_rise(change: Column) -> Column:
    """Return 1 for a strictly positive change and 0 otherwise, including for null."""
    return when(change > 0, 1).otherwise(0)


def flush_to_zero(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace near-zero values with 0 to remove floating-point cancellation error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether the group has multiple distinct values. Exact, unlike a variance test."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: the sample standard deviation; exactly 0 for a constant, null for one value."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def pearson(a: Column, b: Column) -> Column:
    """Aggregate: the correlation over rows where both are non-null; null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    both_vary = has_multiple_values(when(b.isNotNull(), a)) & has_multiple_values(
        when(a.isNotNull(), b)
    )
    corr = try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b)))
    return when(both_vary, when(F.abs(corr) > 1, signum(corr)).otherwise(corr))
