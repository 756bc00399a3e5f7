"""Skew-tolerant row numbers, running totals, medians and consecutive runs per group.

A window function processes each group in a single task. These operators instead range-partition
rows by group and sort key into *slices*, so a large group spans many tasks. Each slice is processed
independently, and one summary row per group and slice propagates results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName
from worksledger.functions.numbers import coalesce_zero
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

# Maximum number of rows per group to sort in a single task.
MAX_WINDOW_ROWS = 200_000


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    sliced_df = _with_slices(df, keys, order_by)
    slice_stats = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("rows"), F.min("_row").alias("start")
    )
    offsets = slice_stats.select(
        *keys,
        "_slice",
        (_sum_preceding_slices("rows", keys) + 1 - F.col("start")).alias("_offset"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    return (
        join_group_aggregates(sliced_df, offsets, [*keys, "_slice"])
        .withColumn("position", F.col("_row") + F.col("_offset"))
        .drop("_slice", "_row", "_offset")
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount_col: str,
) -> DataFrame:
    """Add the ``running_total`` of ``amount_col``, including the current row, and ``group_total``."""
    sliced_df = _with_slices(df, keys, order_by)
    slice_stats = sliced_df.groupBy(*keys, "_slice").agg(
        coalesce_zero(F.sum(amount_col)).alias("total")
    )
    offsets = slice_stats.select(
        *keys,
        "_slice",
        _sum_preceding_slices("total", keys).alias("_offset"),
        F.sum("total").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    slice_running_total = coalesce_zero(
        F.sum(amount_col).over(Window.partitionBy(*keys, "_slice").orderBy("_row"))
    )
    return (
        join_group_aggregates(sliced_df, offsets, [*keys, "_slice"])
        .withColumn("running_total", slice_running_total + F.col("_offset"))
        .drop("_slice", "_row", "_offset")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and count (``group_size``) of the non-null values in each group."""
    non_null_df = df.filter(F.isnotnull(value_col)).select(
        *keys, value_col, F.xxhash64(*df.columns).alias("tie_break")
    )
    median_rows = with_group_position(non_null_df, keys, [value_col]).filter(
        is_median_row()
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max("group_size").alias("group_size")
    )


def is_median_row() -> Column:
    """Match the middle one or two rows of each group in the output of ``with_group_position``."""
    return (2 * F.col("position") - F.col("group_size")).between(0, 2)


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return one row per consecutive run of equal ``value_cols`` in a group, using null-safe equality.

    Exact duplicates are dropped, and ``order_by`` must uniquely order each group's remaining rows.
    Each run has a 1-based ``run_number``, a ``run_rows`` count and the given ``aggregates``, such as
    ``first_of_run``. ``next_start`` is the first ``order_by`` column of the row following the run,
    or null for a group's last run.

    Only groups larger than ``max_window_rows`` incur the cost of slicing; the rest need a single shuffle.
    """
    agg_exprs = [
        F.count("*").alias("run_rows"),
        last_of_run("_next").alias("next_start"),
        *aggregates,
    ]

    def aggregate_runs(numbered_df: DataFrame) -> DataFrame:
        return numbered_df.groupBy(*keys, "run_number", *value_cols).agg(*agg_exprs)

    def compute_unsliced_runs(small_groups_df: DataFrame) -> DataFrame:
        return aggregate_runs(
            _number_runs(
                small_groups_df.repartition(*keys).distinct(),
                keys,
                order_by,
                value_cols,
            )
        )

    hot_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > max_window_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return compute_unsliced_runs(df)
    hot_keys = materialize(hot_keys)
    sliced_df = _number_runs_in_slices(
        join_group_aggregates(df, hot_keys, keys, "left_semi").distinct(),
        keys,
        order_by,
        value_cols,
    )
    return compute_unsliced_runs(
        join_group_aggregates(df, hot_keys, keys, "left_anti")
    ).unionByName(aggregate_runs(sliced_df))


def first_of_run(column: ColumnOrName) -> Column:
    """Build a ``consecutive_runs`` aggregate that returns a run's first value, even if it is null."""
    return F.min_by(column, "_row")


def last_of_run(column: ColumnOrName) -> Column:
    return F.max_by(column, "_row")


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_slice``, the range partition ID, and ``_row``, which is consecutive within a slice.

    A hash of the full row breaks ties so that skewed values are also spread across slices. Range
    boundaries are sampled, so the result is materialized to keep repeated reads consistent.
    """
    sorted_df = df.repartitionByRange(
        *keys, *order_by, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*keys, *order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _sum_preceding_slices(amount_col: ColumnOrName, keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(amount_col).over(preceding_window))


def _number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.struct(*value_cols)
    helper_cols = {
        "_starts": ~value.eqNullSafe(F.lag(value).over(window)),
        "_next": F.lead(order_by[0]).over(window),
    }
    if "_row" not in df.columns:
        helper_cols["_row"] = F.row_number().over(window)
    return (
        df.withColumns(helper_cols)
        .withColumn("run_number", F.count_if("_starts").over(running_window))
        .drop("_starts")
    )


def _number_runs_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    numbered_df = _number_runs(
        _with_slices(df, keys, order_by), [*keys, "_slice"], order_by, value_cols
    )
    slice_stats = numbered_df.groupBy(*keys, "_slice").agg(
        F.max("run_number").alias("runs"),
        F.min(order_by[0]).alias("start"),
        F.min_by(F.struct(*value_cols), "_row").alias("opening"),
        F.max_by(F.struct(*value_cols), "_row").alias("closing"),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(slice_window)).cast("int")
    )
    offsets = slice_stats.withColumn("continues", continues_run).select(
        *keys,
        "_slice",
        (
            _sum_preceding_slices(F.col("runs") - F.col("continues"), keys)
            - F.col("continues")
        ).alias("_offset"),
        F.lead("start").over(slice_window).alias("_next_slice"),
    )
    return join_group_aggregates(numbered_df, offsets, [*keys, "_slice"]).select(
        *df.columns,
        "_row",
        F.coalesce("_next", "_next_slice").alias("_next"),
        (F.col("run_number") + F.col("_offset")).alias("run_number"),
    )
