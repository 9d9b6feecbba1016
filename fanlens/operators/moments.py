"""Tests repeated without one account, and p-values adjusted for the number of tests.

The count, mean and sum of squared deviations of a cohort follow from those of the whole
cohort when an account leaves it, so no repeat reads the cohort again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.student_t import welch

# Standard errors below this, and squared deviations this small beside those of the whole
# cohort, are rounding noise.
NOISE = 1e-12


def without_one(n: Column, mean: Column, squares: Column, x: Column) -> tuple[Column, Column, Column]:
    """Count, mean and squared deviations of a group after the value ``x`` has left it."""
    left = n - 1
    new_mean = F.when(left > 0, mean - F.try_divide(x - mean, left))
    rest = squares - (x - mean) * (x - new_mean)
    return left, new_mean, F.when(rest > NOISE * squares, rest).otherwise(0.0)


def p_without_one() -> Column:
    """p-value of a cohort against the baseline without an account whose share is ``share``.

    Needs the cohort's moments and the baseline's as ``*_cu``.  NULL where fewer than two
    accounts are left or the standard error is noise.
    """
    n, mean, squares = without_one(F.col("n"), F.col("mean"), F.col("var_pop") * F.col("n"), F.col("share"))
    variance = F.when(n > 1, F.try_divide(squares, n - 1))
    error = F.sqrt(F.try_divide(variance, n) + F.try_divide("var_samp_cu", "n_cu"))
    _, p = welch(mean, variance, n, F.col("mean_cu"), F.col("var_samp_cu"), F.col("n_cu"))
    return F.when(error >= NOISE, p)


def adjust_for_tests(tests: DataFrame, p: str, name: str) -> DataFrame:
    """Add ``name``, the p-value adjusted for all tests by Benjamini and Hochberg's rule.

    ``tests`` has one row per test, few enough for one task; rows with a NULL p are no tests.
    """
    every, at_most, from_here = (Window.partitionBy(), Window.orderBy(p).rangeBetween(
        Window.unboundedPreceding, Window.currentRow), Window.orderBy(p).rangeBetween(
        Window.currentRow, Window.unboundedFollowing))
    scaled = tests.withColumn(name, F.when(F.col(p).isNotNull(), F.col(p) * (
        F.count(p).over(every) / F.count(p).over(at_most))))
    return scaled.withColumn(name, F.when(F.col(p).isNotNull(), F.least(
        F.min(name).over(from_here), F.lit(1.0))))
