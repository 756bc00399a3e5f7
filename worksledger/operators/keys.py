"""Select, deduplicate and profile rows by key. Each operator reduces rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName
from worksledger.functions.numbers import coalesce_zero
from worksledger.functions.text import has_text

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``KEY_HASH``, to use as a sort key ahead of ``keys`` when sorting only to group rows.

    Spark sorts fastest on the first eight bytes of the leading column, and ids often share that prefix.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*keys))


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(has_text(key))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-blank values of ``key``."""
    return drop_blank_keys(df, key).select(key).distinct()


def anti_join_on_key(secondary: DataFrame, primary: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``secondary`` whose key is non-blank and missing from ``primary``."""
    return drop_blank_keys(secondary, key).join(
        distinct_keys(primary, key), key, "left_anti"
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    For small ``n``, Spark applies the limit in each input partition before the shuffle, so a
    skewed key contributes only ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the entire first row per key, including any null values."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting descending by the ``order`` columns."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def require_unique(df: DataFrame, keys: Sequence[str], error_prefix: str) -> DataFrame:
    """Fail at execution time if a row has duplicate ``keys`` or its last key column is blank.

    If the rows are already partitioned by these keys, the check adds no shuffle or extra pass.
    """
    is_valid = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))) == 1
    ) & has_text(keys[-1])
    error_message = F.concat(
        F.lit(f"{error_prefix}: blank or repeated key "),
        F.coalesce(keys[-1], F.lit("null")),
    )
    return (
        df.withColumn("_sound", is_valid)
        .filter(F.assert_true("_sound", error_message).isNull())
        .drop("_sound")
    )


def collapse_to_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with ``columns`` from its first row (including nulls) and the named aggregates."""
    first_row = F.min_by(F.struct(*columns), F.struct(*order)).alias("first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(first_row, *agg_exprs)
        .select(*keys, "first.*", *aggregates)
    )


def has_conflicting_values(*columns: str) -> Column:
    """Return an aggregate that is true if any column has more than one distinct non-null value."""
    return F.coalesce(
        reduce(or_, [F.min(name) != F.max(name) for name in columns]), F.lit(False)
    )


def count_duplicates(key: str) -> Column:
    """Return an aggregate that counts rows beyond the first per key, treating null keys as one group."""
    return (
        F.count("*")
        - F.count_distinct(key)
        - F.least(F.count_if(F.col(key).isNull()), F.lit(1))
    )


def profile_key(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return a one-row breakdown of the row count into null keys, blank keys, distinct keys and duplicates.

    ``repeated_rows`` counts extra copies of a ``row_id``, and ``top_key`` is the most frequent
    non-blank key.
    """
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("rows"), F.count_distinct(row_id).alias("originals")
    )
    row_count = F.col("rows")
    is_valid_key = has_text(key)

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, row_count)))

    return key_counts.agg(
        coalesce_zero(F.sum(row_count)).alias("total_rows"),
        count_rows_where(F.col(key).isNull()).alias("null_keys"),
        count_rows_where(F.trim(key) == "").alias("blank_keys"),
        F.count_if(is_valid_key).alias("distinct_keys"),
        (count_rows_where(is_valid_key) - F.count_if(is_valid_key)).alias(
            "surplus_rows"
        ),
        coalesce_zero(F.sum(row_count - F.col("originals"))).alias("repeated_rows"),
        F.min_by(key, F.when(is_valid_key, F.struct(-row_count, key))).alias("top_key"),
        coalesce_zero(F.max(F.when(is_valid_key, row_count))).alias("top_key_rows"),
    )
