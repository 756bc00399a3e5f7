"""Sum, ratio and division helpers that handle empty input and zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(28,2)"


def coalesce_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate to an exact sum, or null if there are no values. Re-aggregating preserves the decimal type."""
    return F.sum(amount).cast(MONEY_TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def failure_percentage(failed: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage of rows that failed, or 0 if there are no rows."""
    return coalesce_zero(ratio(as_column(failed) * 100.0, total))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ceil_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding up. Return null unless both operands are positive."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.when(
        (dividend > 0) & (divisor > 0), integer_divide(dividend - 1, divisor) + 1
    )
