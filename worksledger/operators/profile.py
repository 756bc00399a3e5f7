"""Exact counts of rows, nulls and distinct values for every column of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: name, 1-based position, ``row_count``, ``null_count`` and ``distinct_count``.

    The table is scanned once and unpivoted to (position, value) pairs, which are partially aggregated
    before the shuffle. All NaNs count as one value, as do 0.0 and -0.0. An empty table yields counts of 0.
    """
    unpivoted_df = df.select(
        F.posexplode(F.array(*[_as_text(df[name], dtype) for name, dtype in df.dtypes]))
    )
    value_counts = unpivoted_df.toDF("index", "value").groupBy("index", "value").count()
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        "id", F.lit(None).cast("string"), F.lit(0)
    )
    index = F.col("index").cast("int")
    return (
        value_counts.union(zero_counts)
        .groupBy("index")
        .agg(
            F.get(F.lit(df.columns), index).alias("column_name"),
            (index + 1).alias("column_position"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        .drop("index")
    )


def _as_text(value: Column, dtype: str) -> Column:
    """Cast values to strings that are equal if and only if the original values are.

    Timestamps use epoch microseconds because local times are ambiguous when daylight saving time ends.
    """
    if dtype == "timestamp":
        value = F.unix_micros(value)
    elif dtype in ("float", "double"):
        value = value + 0.0
    return value.cast("string")
