"""Numeric cleaning and exact summation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used to sum measured usage: sums do not depend on row order or
# partitioning, so bills are the same whatever the cluster layout.
EXACT_SUM_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """Turn floating NaN into NULL so that aggregates and ``coalesce`` skip it."""
    v = _col(value)
    return F.nanvl(v, F.lit(None).cast("double"))


def coerce_numeric(value: Column | str, default: float | None = 0.0) -> Column:
    """Parse any value as a double; unparseable text and NaN become ``default``.

    ``default=None`` keeps them as NULL, for callers that drop such rows.
    """
    parsed = nan_to_null(_col(value).try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def exact_sum(value: Column | str) -> Column:
    """Sum a double measure exactly (as a decimal) and return a double; NULL/NaN add 0."""
    v = nan_to_null(_col(value)).cast(EXACT_SUM_TYPE)
    return F.coalesce(F.sum(v), F.lit(0).cast(EXACT_SUM_TYPE)).cast("double")


def usage_total(minutes: Column | str = "minutes", messages: Column | str = "messages",
                mb_used: Column | str = "mb_used") -> Column:
    """Minutes plus messages plus megabytes, deliberately without unit conversion."""
    return _col(minutes) + _col(messages) + _col(mb_used)
