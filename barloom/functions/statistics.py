"""Aggregate expressions with exact results for short and constant series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group is non-constant. Variance can be nonzero from rounding error alone."""
    return F.min(value) < F.max(value)


def median(value: str) -> Column:
    """Return the exact median. Sorting outperforms `F.median` on small groups, like one stock."""
    sorted_values = F.sort_array(F.collect_list(F.col(value).cast("double")))
    count = F.count(value)
    return (
        F.get(sorted_values, F.floor((count - 1) / 2))
        + F.get(sorted_values, F.floor(count / 2))
    ) / 2


def _safe_dispersion(value: str, min_count: int, statistic: Column) -> Column:
    """Return null for fewer than `min_count` values, 0 if all are equal, otherwise `statistic`."""
    return F.when(
        F.count(value) >= min_count,
        F.when(has_multiple_values(value), statistic).otherwise(0.0),
    )


def sample_std(value: str) -> Column:
    """Return the sample standard deviation."""
    return _safe_dispersion(value, 2, F.stddev_samp(value))


def sample_skewness(value: str) -> Column:
    """Return the bias-corrected skewness G1. Spark's built-in is the population statistic."""
    n = F.count(value).cast("double")
    return _safe_dispersion(value, 3, F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2))


def sample_kurtosis(value: str) -> Column:
    """Return bias-corrected excess kurtosis G2. Spark's built-in is the population statistic."""
    n = F.count(value).cast("double")
    corrected = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return _safe_dispersion(value, 4, corrected)


def pearson(left: str, right: str) -> Column:
    """Correlate two non-null columns. Return null if either is constant, where `corr` fails."""
    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(has_multiple_values(left) & has_multiple_values(right), correlation)
