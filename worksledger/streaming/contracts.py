"""Streaming views of the primary (contract) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.text import is_blank
from worksledger.functions.times import utc_date
from worksledger.plans.silver.contracts import current_contracts
from worksledger.plans.silver.projects import review_flags
from worksledger.sources.tables import stream_table
from worksledger.sources.warehouse import Table, Warehouse
from worksledger.streaming.sinks import (
    LIVE,
    KeyedTable,
    append_micro_batch,
    process_available_micro_batches,
)

LIVE_CONTRACTS = Table(LIVE, "current_contracts")
QUARANTINED_RECORDS = Table(LIVE, "quarantined_records")
DAILY_CHECKS = Table(LIVE, "daily_checks")


def track_current_contracts(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest record for each contract and quarantine records with a blank ``contract_id``.

    The table ranks records by load time, so a late-arriving record never overwrites a newer one and
    no streaming state is needed.
    """
    contracts_table = KeyedTable(
        warehouse, LIVE_CONTRACTS, ["contract_id"], precedence=["load_ts", "record_id"]
    )

    def write_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        contracts_table.upsert(current_contracts(micro_batch), micro_batch_id)
        append_micro_batch(
            warehouse,
            QUARANTINED_RECORDS,
            micro_batch.filter(is_blank("contract_id")),
            micro_batch_id,
        )

    process_available_micro_batches(
        records, warehouse, LIVE_CONTRACTS, write_micro_batch
    )
    return contracts_table.read()


def track_daily_checks(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain the distinct record count and the failure count for each quality check, per UTC load date."""
    flags = review_flags()
    failure_conditions = {
        "blank_ids": is_blank("contract_id"),
        "bad_progress": flags["progress_out_of_range_flag"],
        "outside_bounds": flags["coordinate_outside_philippines_flag"],
        "overpaid": flags["amount_paid_over_budget_flag"],
        "zero_paid": flags["amount_paid_zero_flag"],
    }
    counts = (
        records.withColumns({"load_date": utc_date("load_ts"), **failure_conditions})
        .select("record_id", "load_date", *failure_conditions)
        .dropDuplicates(["record_id"])
        .groupBy("load_date")
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(name).alias(name) for name in failure_conditions],
        )
    )
    return KeyedTable(warehouse, DAILY_CHECKS, ["load_date"]).follow(counts)


@job
def stream_current_contracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the current contracts table from a stream with late-arriving and duplicate records."""
    records = stream_table(spark, data_dir, "contract_records")
    return track_current_contracts(records, Warehouse(spark, warehouse_dir)).select(
        "contract_id",
        "record_id",
        "status",
        "reported_budget",
        "amount_paid",
        "progress",
        "contractor",
        "load_ts",
    )


@job
def stream_daily_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the contract feed's data quality per load date as records arrive."""
    return track_daily_checks(
        stream_table(spark, data_dir, "contract_records"),
        Warehouse(spark, warehouse_dir),
    )
