"""Tariff arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffscope.functions.numeric import nan_to_null

# Per-call minute rules used across the project:
#   none             - duration as recorded; NULL/NaN add nothing
#   ceil_min1        - whole minutes rounded up, at least one per call (NULL/NaN bill 1)
#   ceil_zero_to_one - whole minutes rounded up, a ceiling of exactly 0 bills 1;
#                      negative calls keep their ceiling and NULL/NaN add nothing
ROUNDING_RULES = ("none", "ceil_min1", "ceil_zero_to_one")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billable_minutes(duration: Column | str, rule: str = "none") -> Column:
    """Minutes one call contributes under ``rule`` (see ``ROUNDING_RULES``).

    ``none`` yields a double that may be NULL; the two ceiling rules yield bigint.
    """
    d = nan_to_null(_col(duration))
    if rule == "none":
        return d
    if rule == "ceil_min1":
        return F.greatest(F.ceil(F.coalesce(d, F.lit(0.0))), F.lit(1).cast("bigint"))
    if rule == "ceil_zero_to_one":
        c = F.ceil(d)
        return F.when(c == 0, F.lit(1).cast("bigint")).otherwise(c)
    raise ValueError(f"unknown rounding rule {rule!r}; expected one of {ROUNDING_RULES}")


def overage(used: Column | str, included: Column | str, unit: float | int = 1) -> Column:
    """``max((used - included) / unit, 0)``; ``unit=1024`` turns MB into GB, kept fractional."""
    diff = _col(used) - _col(included)
    if unit != 1:
        diff = diff / F.lit(float(unit))
    return F.greatest(diff, F.lit(0))


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Round half to even after scaling, the way NumPy rounds money and shares."""
    scale = float(10 ** digits)
    return F.rint(_col(value) * scale) / scale


def round_half_up(value: Column | str, digits: int = 4) -> Column:
    """SQL ``ROUND``: halves away from zero."""
    return F.round(_col(value), digits)
