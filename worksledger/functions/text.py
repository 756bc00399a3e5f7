"""Text cleaning, normalization and matching functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column

WHITESPACE = " \t\n\v\f\r"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return as_column(text).isNotNull() & (F.trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    return ~has_text(text)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def strip_whitespace(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for register searches: trim, then collapse whitespace and uppercase."""
    return F.upper(_collapse_whitespace(F.trim(name)))


def comparable_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison: collapse whitespace, then trim and uppercase."""
    return F.upper(F.trim(_collapse_whitespace(text)))


def normalize_header(label: ColumnOrName) -> Column:
    """Normalize a column header to space-separated lowercase words of a-z and 0-9."""
    # Uppercase first to expand letters such as the sharp s, which lower() leaves unchanged.
    return F.lower(F.trim(F.regexp_replace(F.upper(label), "[^A-Z0-9]+", " ")))


def contains_any(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return true if the text contains any of the terms, ignoring case."""
    lowered = F.lower(text)
    return reduce(or_, [lowered.contains(term.lower()) for term in terms], F.lit(False))


def ends_with_any(text: ColumnOrName, suffixes: Sequence[str]) -> Column:
    """Return true if the text ends with any of the suffixes, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        or_, [lowered.endswith(suffix.lower()) for suffix in suffixes], F.lit(False)
    )


def file_basename(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def content_hash(content: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of binary content or UTF-8 encoded text."""
    return F.sha2(content, 256)


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(as_column(content).cast("string"))


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _collapse_whitespace(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\s+", " ")
