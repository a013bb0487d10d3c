"""Date text handling.

Usage records carry their date as export text. A record belongs to a month only
when the text is a real calendar date written ``YYYY-MM-DD``, optionally followed
by `` HH:MM:SS`` with a valid time; anything else (blank, ``N/A``, ``2018-02-30``,
surrounding spaces) has no month. The checks are pure column expressions, so
they run in generated code and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of date text: a date, optionally a space and a 24-hour time.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date_text(text: Column | str) -> Column:
    """True when ``text`` is a valid ``YYYY-MM-DD[ HH:MM:SS]`` value; NULL text is False."""
    t = _col(text)
    shaped = t.rlike(DATE_TEXT_PATTERN)
    real_day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real_day, F.lit(False))


def year_month(text: Column | str) -> Column:
    """``YYYY-MM`` of valid date text, else NULL."""
    t = _col(text)
    return F.when(valid_date_text(t), F.substring(t, 1, 7))


def month_of_year(text: Column | str) -> Column:
    """Calendar month number 1 to 12 of valid date text (years merge), else NULL."""
    t = _col(text)
    return F.when(valid_date_text(t), F.substring(t, 6, 2).cast("int"))


def month_index(month: Column | str, base_year: int = 2018) -> Column:
    """Running month number of a ``YYYY-MM`` key: ``base_year``-01 is 1."""
    m = _col(month)
    year = F.substring(m, 1, 4).cast("int")
    num = F.substring(m, 6, 2).cast("int")
    return (year - F.lit(base_year)) * 12 + num


def month_of_index(index: Column | str, base_year: int = 2018) -> Column:
    """The ``YYYY-MM`` key of a running month number; undoes ``month_index``."""
    n = _col(index) - 1
    return F.format_string("%04d-%02d", (F.floor(n / 12) + base_year).cast("int"), (F.pmod(n, F.lit(12)) + 1).cast("int"))


def valid_date(text: Column | str) -> Column:
    """The calendar day of valid date text, time of day ignored, else NULL."""
    t = _col(text)
    return F.when(valid_date_text(t), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Parse date text with ``fmt``. Bad input becomes NULL, or fails the job when strict."""
    t = _col(text)
    if strict:
        return F.to_date(t, fmt)
    return F.try_to_date(t, fmt)
