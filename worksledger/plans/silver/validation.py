"""Data quality checks on contracts, with results recorded in the quality log."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.operators import quality
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.quality import FLAG, STOP, Check, row_check
from worksledger.plans import layers
from worksledger.plans.silver.contracts import count_expected_contracts, read_feeds
from worksledger.plans.silver.places import MATCHED
from worksledger.plans.silver.projects import read_projects_candidate, review_flags
from worksledger.run import Run
from worksledger.sources.tables import read_table
from worksledger.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def contract_checks() -> list[Check]:
    """Return the checks that apply to any contract DataFrame with review flag columns."""
    return [
        row_check("not_null", "contract_id", F.isnull("contract_id"), STOP),
        quality.unique_check("contract_id"),
        row_check("between_0_and_100", "progress", "progress_out_of_range_flag", FLAG),
        row_check(
            "inside_philippines_bounds",
            "latitude,longitude",
            "coordinate_outside_philippines_flag",
            FLAG,
        ),
        row_check(
            "not_more_than_reported_budget",
            "amount_paid",
            "amount_paid_over_budget_flag",
            FLAG,
        ),
        row_check("zero_requires_review", "amount_paid", "amount_paid_zero_flag", FLAG),
    ]


def project_checks(expected_rows: int) -> list[Check]:
    return [
        *contract_checks(),
        row_check(
            "matched_to_current_place",
            "psgc_code",
            F.col("psgc_match_status") != MATCHED,
            FLAG,
        ),
        quality.row_count_check("bronze_to_silver_reconciliation", expected_rows),
    ]


def to_log_entries(
    results: DataFrame, table: Table, run_id: Column, mode: str, checked_at: Column
) -> DataFrame:
    """Convert check results to the quality log schema."""
    result_cols = [
        "column_name",
        "check_name",
        "failed_rows",
        "total_rows",
        "percentage",
        "severity",
        "status",
    ]
    return results.select(
        run_id.alias("run_id"),
        F.lit(mode).alias("run_mode"),
        F.lit(table.layer).alias("table_schema"),
        F.lit(table.name).alias("table_name"),
        *result_cols,
        checked_at.alias("checked_at"),
    )


def validate_projects(warehouse: Warehouse, run: Run, expected_rows: int) -> DataFrame:
    """Validate the published project table and return the report.

    ``expected_rows`` is the number of contracts in the feeds. Results are appended to the quality log
    and logged before a failure is raised, so they remain available for debugging.
    """
    table = layers.PROJECTS.of(run)
    results = quality.evaluate_checks(
        warehouse.read(table), project_checks(expected_rows)
    )
    entries = to_log_entries(
        results, table, F.lit(run.run_id), run.mode, F.current_timestamp()
    )
    report = quality.sort_report(
        warehouse.append(layers.QUALITY_LOG, entries).select(*results.columns)
    )
    _log_report(report, table)
    quality.raise_on_failure(report)
    return report


def check_each_load(records: DataFrame) -> DataFrame:
    """Check every load of the contract feed in a single pass, and return the quality log entries."""
    flagged = records.withColumns(review_flags())
    results = quality.evaluate_checks(
        flagged, contract_checks(), by=["run_id"], loaded_at=F.max("load_ts")
    )
    return to_log_entries(
        results, layers.CONTRACT_RECORDS, F.col("run_id"), "full", F.col("loaded_at")
    )


def _log_report(report: DataFrame, table: Table) -> None:
    results = report.collect()
    template = (
        "{severity:5} {check_name:32} {status} {failed_rows} of {total_rows} rows"
    )
    level = (
        logging.INFO
        if all(result.status == "PASS" for result in results)
        else logging.WARNING
    )
    logger.log(
        level,
        "quality of %s:\n%s",
        table,
        "\n".join(template.format(**result.asDict()) for result in results),
    )


@job
def validate_silver(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the project table if it is missing, run its eight checks, log the results, and raise on a FAIL."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    if warehouse.exists(layers.PROJECTS):
        return validate_projects(
            warehouse, run, count_expected_contracts(*read_feeds(spark, data_dir))
        )
    candidate = read_projects_candidate(spark, data_dir, run)
    candidate.publish(warehouse, run)
    return validate_projects(warehouse, run, candidate.gate.expected_rows)


@job
def check_history_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check every contract load not yet in the quality log, append the results, and return the log."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_table(spark, data_dir, "contract_records")
    if warehouse.exists(layers.QUALITY_LOG):
        log_entries = warehouse.read(layers.QUALITY_LOG).filter(
            F.col("table_name") == layers.CONTRACT_RECORDS.name
        )
        records = join_group_aggregates(
            records, log_entries.select("run_id").distinct(), ["run_id"], "left_anti"
        )
    else:
        warehouse.append(
            layers.QUALITY_LOG, read_table(spark, data_dir, "check_history")
        )
    warehouse.append(layers.QUALITY_LOG, check_each_load(records))
    return warehouse.read(layers.QUALITY_LOG)
