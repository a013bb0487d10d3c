"""Column-level functions: built-in Spark expressions only, so every call stays
inside whole-stage code generation."""

from tariffscope.functions.billing import (
    ROUNDING_RULES,
    billable_minutes,
    overage,
    round_half_even,
    round_half_up,
)
from tariffscope.functions.dates import (
    DATE_TEXT_PATTERN,
    month_index,
    month_of_index,
    month_of_year,
    parse_date,
    valid_date,
    valid_date_text,
    year_month,
)
from tariffscope.functions.numeric import coerce_numeric, exact_sum, nan_to_null, usage_total

__all__ = [
    "DATE_TEXT_PATTERN", "ROUNDING_RULES", "billable_minutes", "coerce_numeric",
    "exact_sum", "month_index", "month_of_index", "month_of_year", "nan_to_null", "overage",
    "parse_date", "round_half_even", "round_half_up", "usage_total",
    "valid_date", "valid_date_text", "year_month",
]
