"""Helpers for ten-digit PSGC place codes, in which digits below the place's own level are zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column

# Length of the code prefix that identifies the ancestor at each level.
NATION = 0
REGION = 2
PROVINCE = 5
TOWN = 7
CODE_WIDTH = 10


def pad_code(code: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes are not truncated, so validation catches them."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def normalize_code(cell: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """Undo spreadsheet numeric coercion by stripping a trailing ``.0`` and restoring leading zeros."""
    return pad_code(F.regexp_replace(cell, r"\.0\z", ""), width)


def is_valid_code(code: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """True for exactly ``width`` digits; false for anything else, null included."""
    return F.coalesce(as_column(code).rlike(rf"\A[0-9]{{{width}}}\z"), F.lit(False))


def ancestor_code(code: ColumnOrName, level: int) -> Column:
    """Return the code of the nation, region, province or town that contains the place."""
    return F.rpad(F.substring(code, 1, level), CODE_WIDTH, "0")


def parent_code(code: ColumnOrName) -> Column:
    """Return the nearest ancestor other than the place itself, or null for the nation and invalid codes."""
    code = as_column(code)
    ancestors = [
        F.nullif(ancestor_code(code, level), code)
        for level in (TOWN, PROVINCE, REGION, NATION)
    ]
    return F.when(is_valid_code(code), F.coalesce(*ancestors))
