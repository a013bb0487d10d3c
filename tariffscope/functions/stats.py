"""Student's t tail probability.

Spark SQL has no t distribution, so the two-sided p-value is computed from the
regularised incomplete beta function, ``p = I_x(dof / 2, 1 / 2)`` with
``x = dof / (dof + t^2)``, evaluated by a continued fraction (modified Lentz).
It is applied as a vectorised pandas UDF to already aggregated rows (one per
test), never to raw data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    # Continued fraction for I_x(a, b), convergent for x < (a + 1) / (a + b + 2).
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    result = d
    for m in range(1, 10_000):
        m2 = 2 * m
        even = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + even * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + even / c
        c = c if abs(c) > _TINY else _TINY
        result *= d * c
        odd = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + odd * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + odd / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        result *= step
        if abs(step - 1.0) < _EPS:
            break
    return result


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for ``a, b > 0`` and ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``dof`` (possibly fractional) degrees."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    x = dof / (dof + t * t)
    return min(1.0, max(0.0, regularized_incomplete_beta(dof / 2.0, 0.5, x)))


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    values = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
              for a, b in zip(t, dof)]
    return pd.Series(values, dtype="float64")


def t_test_p_value(t: Column | str, dof: Column | str) -> Column:
    """Column of two-sided Student-t p-values (NULL where t or dof is NULL)."""
    tc = F.col(t) if isinstance(t, str) else t
    dc = F.col(dof) if isinstance(dof, str) else dof
    return _t_p_udf(tc, dc)
