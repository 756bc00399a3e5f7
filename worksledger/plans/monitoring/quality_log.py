"""Quality log reports: latest results, failure rate spikes and failure streaks. Duplicate rows count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import failure_percentage
from worksledger.functions.times import utc_day_number
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.ordered import consecutive_runs, first_of_run
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table

TABLE_KEYS = ["table_schema", "table_name"]
CHECK_KEYS = [*TABLE_KEYS, "check_name"]
RUN_ORDER = ["checked_at", "run_id"]


def get_latest_reports(log: DataFrame) -> DataFrame:
    """Return the checks from each table's latest run, each with its report position and previous result."""
    run_sort_key = F.struct(*RUN_ORDER)
    latest_runs = log.groupBy(*TABLE_KEYS).agg(
        F.max_by("run_id", run_sort_key).alias("run_id")
    )
    latest = materialize(
        join_group_aggregates(
            log, materialize(latest_runs), [*TABLE_KEYS, "run_id"], "left_semi"
        ).distinct()
    )
    earlier = join_group_aggregates(
        log, latest.select(*CHECK_KEYS, run_sort_key.alias("latest")), CHECK_KEYS
    ).filter(run_sort_key < F.col("latest"))
    previous = earlier.groupBy(*CHECK_KEYS).agg(
        F.max_by("status", run_sort_key).alias("previous_status"),
        F.max_by("failed_rows", run_sort_key).alias("previous_failed_rows"),
    )
    position = F.row_number().over(
        Window.partitionBy(*TABLE_KEYS).orderBy("severity", "check_name")
    )
    result_columns = [
        "run_id",
        "severity",
        "status",
        "failed_rows",
        "total_rows",
        "previous_status",
        "previous_failed_rows",
    ]
    return latest.join(previous, CHECK_KEYS, "left").select(
        *CHECK_KEYS, position.alias("report_position"), *result_columns
    )


def find_failure_rate_spikes(
    log: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Return results whose failure rate exceeds ``factor`` times the rate over the preceding ``baseline_days``."""
    results = log.select(
        *CHECK_KEYS, *RUN_ORDER, "failed_rows", "total_rows"
    ).distinct()
    results = results.withColumn("day", utc_day_number("checked_at"))
    baseline_window = (
        Window.partitionBy(*CHECK_KEYS).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    baselines = results.groupBy(*CHECK_KEYS, "day").agg(
        F.sum(F.count("*")).over(baseline_window).alias("baseline_runs"),
        F.sum(F.sum(_as_decimal("failed_rows")))
        .over(baseline_window)
        .alias("baseline_failed"),
        F.sum(F.sum(_as_decimal("total_rows")))
        .over(baseline_window)
        .alias("baseline_total"),
    )
    is_spike = (
        _as_decimal("failed_rows") * F.col("baseline_total")
        > _as_decimal("total_rows") * F.col("baseline_failed") * factor
    )
    return (
        join_group_aggregates(results, baselines, [*CHECK_KEYS, "day"])
        .filter((F.col("total_rows") > 0) & (F.col("baseline_total") > 0) & is_spike)
        .select(
            "run_id",
            "check_name",
            "table_name",
            "checked_at",
            failure_percentage("failed_rows", "total_rows").alias("percentage"),
            failure_percentage("baseline_failed", "baseline_total").alias(
                "baseline_percentage"
            ),
            "baseline_runs",
        )
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per check, with the time of the next non-failing result."""
    results = log.select(
        *CHECK_KEYS,
        *RUN_ORDER,
        "failed_rows",
        (F.col("status") == "FAIL").alias("failing"),
    )
    aggregations = [
        first_of_run("run_id").alias("first_run_id"),
        F.min("checked_at").alias("started_at"),
        F.max("checked_at").alias("last_failed_at"),
        F.max("failed_rows").alias("worst_failed_rows"),
    ]
    streaks = consecutive_runs(
        results, CHECK_KEYS, RUN_ORDER, ["failing"], aggregations
    ).filter("failing")
    return streaks.select(
        "first_run_id",
        "check_name",
        *TABLE_KEYS,
        "started_at",
        "last_failed_at",
        F.col("run_rows").alias("runs"),
        "worst_failed_rows",
        F.col("next_start").alias("recovered_at"),
    )


def _as_decimal(count_column: str) -> Column:
    """Cast a count to decimal so rates can be compared by cross-multiplication without overflow."""
    return F.col(count_column).cast("decimal(19,0)")


@job
def latest_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's latest quality check results alongside each check's previous result."""
    return get_latest_reports(read_table(spark, data_dir, "check_history"))


@job
def check_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs where a check's failure rate was more than twice its rate over the previous four weeks."""
    return find_failure_rate_spikes(read_table(spark, data_dir, "check_history"))


@job
def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failure streak in the quality log, with its length, peak failed row count and recovery time."""
    return find_failure_streaks(read_table(spark, data_dir, "check_history"))
