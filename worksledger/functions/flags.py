"""Boolean column expressions for data quality flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column
from worksledger.rules import DEFAULT_RULES, Rules


def flag_zero(value: ColumnOrName) -> Column:
    """Return true if the value is 0. Unlike the other flags, this returns null for null input."""
    return as_column(value) == 0


def flag_out_of_range(value: ColumnOrName, limits: Sequence[float]) -> Column:
    return F.coalesce(~as_column(value).between(*limits), F.lit(False))


def flag_exceeds(value: ColumnOrName, limit: ColumnOrName) -> Column:
    return F.coalesce(as_column(value) > as_column(limit), F.lit(False))


def has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def is_inside_country(rules: Rules = DEFAULT_RULES) -> Column:
    """Return true if ``latitude`` and ``longitude`` are in the country's bounding box. NaN counts as outside."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return latitude.between(*rules.latitude_range) & longitude.between(
        *rules.longitude_range
    )


def flag_outside_country(rules: Rules = DEFAULT_RULES) -> Column:
    """Flag points outside the bounding box. Rows with a null coordinate are not flagged."""
    return has_coordinates() & ~is_inside_country(rules)
