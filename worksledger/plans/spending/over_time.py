"""Workload over time.

Each contract becomes a start event and an end event, regardless of duration. Large groups are pre-aggregated
by day or month before windowing, so window size is bounded by the date range, not by the contract count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import MONEY_TOTAL, coalesce_zero
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.plans.spending.by_contractor import with_named_contractor
from worksledger.scratch import materialize

# Last day covered by the loaded feed. Used as the end date for ongoing contracts that have none.
AS_OF = date(2026, 6, 30)

# Maximum number of distinct values that ``freqItems`` can track.
MAX_LARGE_CONTRACTORS = 10_000


def running_periods(contracts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return contracts with a valid active period, from ``start_date`` to ``end_date`` inclusive."""
    end_date = F.coalesce(
        "completion_date", F.when(F.col("status") == "On-Going", F.lit(as_of))
    )
    periods = contracts.withColumns(
        {"end_date": end_date, "budget": coalesce_zero("reported_budget")}
    )
    return periods.filter("end_date >= start_date")


def peak_loads(contracts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each contractor's peak concurrent contract count, the first date of that peak, and its budget.

    Daily pre-aggregation costs an extra shuffle, so it is applied only to skewed keys: contractors that may
    exceed one partition's share of the contracts. All other contracts are shuffled once, unaggregated.
    """
    contractor_periods = with_named_contractor(running_periods(contracts, as_of))
    periods = materialize(
        contractor_periods.select("contractor", "budget", "start_date", "end_date")
    )
    num_partitions = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = periods.freqItems(
        ["contractor"], 1 / min(num_partitions, MAX_LARGE_CONTRACTORS)
    ).first()[0]
    is_skewed = F.col("contractor").isin(skewed_keys)

    sum_exprs = [
        F.sum(name).alias(name) for name in ("started", "change", "budget_change")
    ]
    skewed_deltas = (
        _workload_deltas(periods.filter(is_skewed))
        .groupBy("contractor", "day")
        .agg(*sum_exprs)
    )
    # Pin the partition count: rows double after this shuffle, so partitions coalesced by AQE would be too large.
    non_skewed_deltas = _workload_deltas(
        periods.filter(~is_skewed).repartition(num_partitions, "contractor")
    )
    return _aggregate_peaks(skewed_deltas).unionByName(
        _aggregate_peaks(non_skewed_deltas)
    )


def monthly_workload(contracts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Count active and started contracts per region and month, with their budgets prorated by day."""
    event_months = _months_with_events(running_periods(contracts, as_of))

    # Forward-fill each event month's closing state until the next month with events.
    fill_until = F.when(
        F.col("running_after") > 0, F.add_months("next_eventful", -1)
    ).otherwise(F.col("month"))
    month_offset = F.explode(
        F.sequence(F.lit(0), F.months_between(fill_until, "month").cast("int"))
    )
    month_start = F.add_months("month", "months_on")

    def zero_unless_event_month(col_name: str) -> Column:
        return F.when(F.col("months_on") == 0, F.col(col_name)).otherwise(0)

    budget_at_closing_rate = _times_days(
        F.col("rate_after"), F.day(F.last_day(month_start))
    )
    return event_months.withColumn("months_on", month_offset).select(
        "reported_region",
        month_start.alias("month_start"),
        (F.col("running_after") + zero_unless_event_month("ended")).alias(
            "active_contracts"
        ),
        zero_unless_event_month("started").alias("started_contracts"),
        (budget_at_closing_rate - zero_unless_event_month("overstated"))
        .cast("double")
        .alias("spread_budget"),
    )


def _start_end_events(start: Column, end: Column) -> Column:
    """Explode each contract into start and end events, each with a ``day`` and a ``change`` in the active count."""
    events = [
        F.struct(day.alias("day"), F.lit(change).alias("change"))
        for day, change in ((start, 1), (end, -1))
    ]
    return F.inline(F.array(*events))


def _workload_deltas(periods: DataFrame) -> DataFrame:
    """Emit a positive workload delta on each contract's start date and a negative one the day after it ends."""
    events = periods.select(
        "contractor",
        "budget",
        _start_end_events(start=F.col("start_date"), end=F.date_add("end_date", 1)),
    )
    change = F.col("change")
    return events.withColumns(
        {"started": (change > 0).cast("int"), "budget_change": change * F.col("budget")}
    )


def _aggregate_peaks(deltas: DataFrame) -> DataFrame:
    # A range frame includes all rows for the current day, so it works on both raw and pre-aggregated deltas.
    window = (
        Window.partitionBy("contractor")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        "running": F.sum("change").over(window),
        "running_budget": F.sum("budget_change").over(window),
    }
    peak_sort_key = F.struct(-F.col("running"), "day")
    return (
        deltas.withColumns(running_totals)
        .groupBy("contractor")
        .agg(
            F.sum("started").alias("contracts"),
            F.max("running").alias("peak_contracts"),
            F.min_by("day", peak_sort_key).alias("peak_date"),
            F.min_by("running_budget", peak_sort_key)
            .cast(MONEY_TOTAL)
            .alias("peak_budget"),
        )
    )


def _months_with_events(periods: DataFrame) -> DataFrame:
    """Aggregate start and end events by region and month, with the closing active count and daily rate.

    ``overstated`` is the error from applying the closing rate to the whole month. Rates are decimals
    so that a contract's end event exactly cancels its start event.
    """
    duration_days = (F.datediff("end_date", "start_date") + 1).cast("decimal(7,0)")
    daily_rate = F.col("budget").cast("decimal(24,8)") / duration_days
    is_start = F.col("change") > 0
    rate_change = F.when(is_start, daily_rate).otherwise(-daily_rate)
    days_before_change = F.day("day") - is_start.cast("int")
    window = Window.partitionBy("reported_region").orderBy("month")
    return (
        periods.select(
            "*", _start_end_events(start=F.col("start_date"), end=F.col("end_date"))
        )
        .withColumn("month", F.trunc("day", "month"))
        .groupBy("reported_region", "month")
        .agg(
            F.count_if(is_start).alias("started"),
            F.count_if(~is_start).alias("ended"),
            F.sum(_times_days(rate_change, days_before_change)).alias("overstated"),
            F.sum(F.sum("change")).over(window).alias("running_after"),
            F.sum(F.sum(rate_change)).over(window).alias("rate_after"),
            F.lead("month").over(window).alias("next_eventful"),
        )
    )


def _times_days(daily_rate: Column, num_days: Column) -> Column:
    # A low-precision multiplier lets the decimal product retain most of its scale.
    return daily_rate * num_days.cast("decimal(2,0)")


@job
def contractor_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contractor's peak number of concurrent contracts, for comparison with its capacity."""
    return peak_loads(read_current_contracts(spark, data_dir))


@job
def active_contracts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's monthly workload by prorating contracts over their active periods."""
    return monthly_workload(read_current_contracts(spark, data_dir))
