"""Welch's unequal-variance t-test as column arithmetic.

The two-sided tail of Student's t distribution with ``nu`` degrees of freedom
is ``I_x(nu/2, 1/2)`` with ``x = nu / (nu + t^2)`` (Abramowitz & Stegun 26.7.1),
where ``I`` is the regularised incomplete beta function.  Spark SQL has no
t distribution, so the incomplete beta is taken from Apache Commons Math,
which ships with Spark, through ``try_reflect``.  It runs only on the
per-feature-value result rows, never on fan or account rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``; NULL when any argument is NULL."""
    call = F.try_reflect(F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
                         x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def two_sided_p(t: Column, nu: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t with ``nu`` degrees of freedom."""
    x = nu / (nu + t * t)
    return regularized_beta(x, nu / F.lit(2.0), F.lit(0.5))


def welch(mean_1: Column, var_1: Column, n_1: Column,
          mean_2: Column, var_2: Column, n_2: Column) -> tuple[Column, Column]:
    """t statistic of ``mean_1 - mean_2`` and its two-sided p-value.

    ``var_*`` are sample variances (divisor n - 1).  Both results are NULL
    when either group has fewer than two observations or the standard error
    is zero.
    """
    a = var_1 / n_1
    b = var_2 / n_2
    se2 = a + b
    ok = (n_1 >= 2) & (n_2 >= 2) & se2.isNotNull() & (se2 > 0)
    t = F.when(ok, (mean_1 - mean_2) / F.sqrt(se2))
    nu = F.when(ok, (se2 * se2) / (a * a / (n_1 - 1) + b * b / (n_2 - 1)))
    return t, two_sided_p(t, nu)
