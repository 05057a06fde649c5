"""Validation and normalisation rules for staged text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare DOI: '10.', 4 to 9 digits, optional '.digits' groups, '/', then one
# or more characters none of which is white space.
BARE_DOI_PATTERN = r"^10\.[0-9]{4,9}(\.[0-9]+)*/(?U)\S+\z"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_calendar_date(text: Column) -> Column:
    """True when ``text`` is exactly ``YYYY-MM-DD`` and names a real Gregorian
    day in year 0001 or later.  Pure arithmetic, so no parser leniency and no
    ANSI errors."""
    shaped = text.rlike(_ISO_DATE)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(leap, 29).otherwise(28))
    )
    valid = (year >= 1) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= month_days)
    return F.coalesce(shaped & valid, F.lit(False))


def is_bare_doi(doi: Column) -> Column:
    return F.coalesce(doi.rlike(BARE_DOI_PATTERN), F.lit(False))


def title_key(title: Column) -> Column:
    """Lower-cased title with white-space runs collapsed and outer white space
    removed, so case and spacing do not matter."""
    collapsed = F.regexp_replace(F.lower(title), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def title_words(title: Column) -> Column:
    """Distinct words of a lower-cased title: maximal runs of Unicode letters
    and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"([\p{L}\p{N}]+)"), 1))
