"""Column expressions. All use only Spark built-in functions and never raise on invalid data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]


def first_matching_label(
    conditions: dict[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
