"""Numeric expressions that handle missing values and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def round_half_even(value: Column | str, decimals: int = 0) -> Column:
    """Round half to even, like NumPy and pandas. Spark's SQL `round` rounds half away from zero."""
    value = F.col(value) if isinstance(value, str) else value
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_change(current: Column, baseline: Column) -> Column:
    """Return the percentage change from `baseline` to `current`."""
    return F.try_divide(current - baseline, baseline) * 100


def relative_change(current: Column | str, baseline: Column | str) -> Column:
    """Return `current / baseline - 1`, or null if `baseline` is 0."""
    return F.try_divide(current, baseline) - 1
