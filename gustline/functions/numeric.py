"""Numeric expressions that return null for undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    nanvl,
    rint,
    stddev_samp,
    try_divide,
    when,
)


def finite(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    # Modulo infinity leaves finite numbers unchanged and turns the rest into NaN. Unlike a CASE, it
    # references `value` only once, so nested calls don't blow up the expression tree.
    return nanvl(value % math.inf, lit(None))


def safe_divide(dividend: Column | float, divisor: Column) -> Column:
    """Divide, returning null on division by zero or overflow."""
    return finite(try_divide(lit(dividend), finite(divisor)))


def to_hundredths(value: Column) -> Column:
    """Round to two decimals in binary floating point: multiply by 100, round half to even, then divide by 100."""
    return rint(value * 100) / 100


def z_score(value: Column, average: Column, std: Column) -> Column:
    """Return the z-score, falling back to 0 (the mean) if it is undefined."""
    return coalesce(safe_divide(value - average, std), lit(0.0))


def sample_std(value: Column) -> Column:
    """Aggregate to the sample standard deviation. Constant values give exactly 0, regardless of partitioning."""
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def mean(value: Column, weight: Column | None = None) -> Column:
    """Aggregate to the mean of the non-null values, optionally weighted."""
    if weight is None:
        return avg(value)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def mean_absolute_error(error: Column, weight: Column | None = None) -> Column:
    """Aggregate to the mean absolute error, optionally weighted."""
    return mean(F.abs(error), weight)


def mean_squared_error(error: Column, weight: Column | None = None) -> Column:
    """Aggregate to the mean squared error, optionally weighted."""
    return mean(error * error, weight)
