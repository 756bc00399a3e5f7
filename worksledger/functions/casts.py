"""Lenient casts for source strings. Invalid values become null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column

# Without this check, Spark's numeric casts would also accept strings such as "NaN", "1d" and "0x1p3".
NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *\z"
ISO_DATE_PATTERN = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[Tt Z+-]|\z)"
US_DATE_PATTERN = r"\A *([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4}) *\z"


def lenient_cast(text: ColumnOrName, numeric_type: str) -> Column:
    """Trim a numeric string and cast it to ``numeric_type``. Decimals round half away from zero."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast(numeric_type))


def to_money(text: ColumnOrName) -> Column:
    return lenient_cast(text, "decimal(18,2)")


def to_percent(text: ColumnOrName) -> Column:
    return lenient_cast(text, "decimal(7,3)")


def to_long(text: ColumnOrName) -> Column:
    """Cast a numeric string to bigint, truncating any fractional part."""
    return lenient_cast(text, "decimal(38,19)").try_cast("bigint")


def to_int(text: ColumnOrName) -> Column:
    return to_long(text).try_cast("int")


def to_double(text: ColumnOrName) -> Column:
    value = lenient_cast(text, "double")
    return F.when(is_finite(value), value)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def strip_thousands_separators(text: ColumnOrName) -> Column:
    """Remove comma thousands separators from a numeric string."""
    return F.replace(text, F.lit(","))


def parse_grouped_int(text: ColumnOrName) -> Column:
    """Parse an integer such as ``1,234`` as bigint. Return null for fractional or non-numeric input."""
    digits = F.trim(strip_thousands_separators(text))
    return F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring any time zone."""
    return F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date")


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a date in strict MM/dd/yyyy format."""
    text = as_column(text)
    return F.when(
        text.rlike(US_DATE_PATTERN),
        F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )
