"""Contract change tracking: current-table upserts, version history and snapshot diffs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.times import utc_date
from worksledger.operators.ordered import consecutive_runs, first_of_run, last_of_run
from worksledger.operators.quality import QualityGate
from worksledger.plans.bronze.feeds import prepare_contracts
from worksledger.plans.layers import CURRENT_CONTRACTS
from worksledger.plans.silver.contracts import (
    CONTRACT_KEYS,
    with_contract_key,
    current_contracts,
    read_current_contracts,
)
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.sources.feeds import CONTRACTS
from worksledger.sources.landing import open_landing
from worksledger.sources.tables import read_table
from worksledger.sources.warehouse import Warehouse

YEAR_END = datetime(2026, 1, 1, tzinfo=UTC)

VERSION_ORDER = ["load_ts", "record_id"]
STORED_COLUMNS = [*(field.column for field in CONTRACTS.fields), "load_ts", "run_id"]
VERSIONED_FIELDS = ["status", "reported_budget", "amount_paid", "progress"]
COMPARED_FIELDS = "amount_paid category completion_date contractor progress reported_budget start_date status".split()


def upsert_contracts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert records into the current contracts table and return it with each row's ``action``.

    A row is only updated by a strictly later ``load_ts``, so the upsert is idempotent.
    """
    existing = warehouse.read(CURRENT_CONTRACTS)
    incoming = current_contracts(records).select(*existing.columns)
    joined = incoming.join(
        existing.select("contract_id", F.col("load_ts").alias("stored_ts")),
        "contract_id",
        "left",
    )
    action = first_matching_label(
        {
            "INSERTED": F.isnull("stored_ts"),
            "UPDATED": F.col("load_ts") > F.col("stored_ts"),
        }
    )
    changes = materialize(
        joined.select(*existing.columns, action.alias("action")).filter(
            F.isnotnull("action")
        )
    )
    merged = existing.join(changes, "contract_id", "left_anti").unionByName(
        changes.drop("action")
    )
    warehouse.publish(CURRENT_CONTRACTS, merged, QualityGate("contract_id"))
    actions = changes.select("contract_id", "action")
    return (
        warehouse.read(CURRENT_CONTRACTS)
        .join(actions, "contract_id", "left")
        .fillna("KEPT", ["action"])
    )


def build_contract_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contract's status, budget, amount paid and progress."""
    observations = with_contract_key(records).select(
        *CONTRACT_KEYS, *VERSION_ORDER, *VERSIONED_FIELDS
    )
    valid_from = F.min("load_ts").alias("valid_from")
    return consecutive_runs(
        observations, CONTRACT_KEYS, VERSION_ORDER, VERSIONED_FIELDS, [valid_from]
    ).select(
        "contract_id",
        F.col("run_number").cast("int").alias("version"),
        *VERSIONED_FIELDS,
        "valid_from",
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("sightings"),
    )


def find_changes_since(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return contracts that are new or differ from their last state before ``cutoff``.

    Both snapshots are computed in one aggregation, so the records are read and shuffled once.
    """
    state = F.struct(*COMPARED_FIELDS)
    sort_key = F.struct(*VERSION_ORDER)
    state_before_cutoff = F.max_by(state, F.when(F.col("load_ts") < cutoff, sort_key))
    snapshots = (
        with_contract_key(records)
        .groupBy(*CONTRACT_KEYS)
        .agg(state_before_cutoff.alias("old"), F.max_by(state, sort_key).alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_FIELDS
    ]
    return snapshots.filter(~old.eqNullSafe(new)).select(
        "contract_id",
        first_matching_label({"NEW": old.isNull()}, "CHANGED").alias("change_type"),
        F.when(old.isNotNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        (new["reported_budget"] - old["reported_budget"]).alias("budget_change"),
    )


def find_stalled_contracts(records: DataFrame, min_days: int = 90) -> DataFrame:
    """Return ongoing, unfinished contracts whose reported progress is unchanged for at least ``min_days``."""
    progress_reports = with_contract_key(records).filter(F.isnotnull("progress"))
    is_ongoing = (F.col("status") == "On-Going").alias("ongoing")
    progress_runs = consecutive_runs(
        progress_reports.select(
            *CONTRACT_KEYS, *VERSION_ORDER, "progress", "amount_paid", is_ongoing
        ),
        CONTRACT_KEYS,
        VERSION_ORDER,
        ["progress"],
        aggregates=[
            utc_date(F.min("load_ts")).alias("stalled_since"),
            utc_date(F.max("load_ts")).alias("last_seen"),
            last_of_run("ongoing").alias("ongoing"),
            (last_of_run("amount_paid") - first_of_run("amount_paid")).alias(
                "paid_during_stall"
            ),
        ],
    )
    stalled_days = F.datediff("last_seen", "stalled_since")
    unfinished = progress_runs.filter(
        "next_start is null and ongoing and progress < 100"
    )
    return unfinished.filter(stalled_days >= min_days).select(
        "contract_id",
        "progress",
        "stalled_since",
        "last_seen",
        stalled_days.alias("stalled_days"),
        F.col("run_rows").alias("sightings"),
        "paid_during_stall",
    )


@job
def contract_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all valid landed batches into the current contracts table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(CURRENT_CONTRACTS):
        initial_contracts = read_current_contracts(spark, data_dir).select(
            *STORED_COLUMNS
        )
        warehouse.publish(
            CURRENT_CONTRACTS, initial_contracts, QualityGate("contract_id")
        )
    merged = upsert_contracts(
        warehouse, prepare_contracts(open_landing(spark, data_dir), Run()).rows
    )
    return merged.select(
        "contract_id",
        "action",
        *VERSIONED_FIELDS,
        "contractor",
        "completion_date",
        "load_ts",
        "run_id",
    )


@job
def contract_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each contract's daily records into numbered versions with validity periods."""
    return build_contract_history(read_table(spark, data_dir, "contract_records"))


@job
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contracts that are new or changed since the end of 2025, and the fields that changed."""
    return find_changes_since(read_table(spark, data_dir, "contract_records"), YEAR_END)


@job
def stalled_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ongoing contracts with no progress for at least 90 days, and the amount paid in that period."""
    return find_stalled_contracts(read_table(spark, data_dir, "contract_records"))
