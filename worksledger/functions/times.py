"""UTC date functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
