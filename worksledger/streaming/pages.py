"""Process feed pages as they land, without waiting for their download batch to complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.operators.frames import with_computed
from worksledger.plans.audits.batches import pages_expected
from worksledger.plans.audits.pages import audit_envelope, is_ok, lacks_fields
from worksledger.scratch import cached
from worksledger.settings import json_parsing_conf
from worksledger.sources.feeds import (
    CONTRACTS,
    FLOOD,
    body_with_quoted_numbers,
    parse_contracts,
)
from worksledger.sources.landing import Landing, open_landing
from worksledger.sources.warehouse import Table, Warehouse
from worksledger.streaming.sinks import (
    LIVE,
    KeyedTable,
    append_micro_batch,
    process_available_micro_batches,
    get_source_log_dir,
)

INGESTED_RECORDS = Table(LIVE, "ingested_records")
QUARANTINED_PAGES = Table(LIVE, "quarantined_pages")
PAGE_ARRIVALS = Table(LIVE, "page_arrivals")
BATCH_STATES = Table(LIVE, "batch_states")

# A download is late if its last page lands more than this long after it started.
ON_TIME_INTERVAL = "interval 1 hour"


def ingest_pages(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Append typed records from valid contract pages and quarantine invalid pages with a rejection reason."""
    page_cols = ["file_path", "run_id", "page_number", "landed_at"]
    is_valid = F.isnull("reason")
    reason = F.when(~is_ok(), F.col("verdict")).when(
        lacks_fields(CONTRACTS), "MISSING_RECORD_FIELDS"
    )

    def write_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        pages = landing.with_bodies(micro_batch).withColumn(
            "id_key", F.lit(CONTRACTS.id_key)
        )
        audited_df = with_computed(
            audit_envelope(pages, CONTRACTS, body_with_quoted_numbers(CONTRACTS)),
            "reason",
            reason,
        )
        audited_df = audited_df.withColumn(
            "refusal", F.when(~is_valid, F.struct("body", "reason"))
        )
        with cached(
            parse_contracts(audited_df, is_valid, [*page_cols, "refusal"])
        ) as parsed_df:
            records = parsed_df.filter(F.isnotnull("position"))
            rejected_df = parsed_df.filter(F.isnotnull("refusal"))
            append_micro_batch(
                warehouse, INGESTED_RECORDS, records.drop("refusal"), micro_batch_id
            )
            append_micro_batch(
                warehouse,
                QUARANTINED_PAGES,
                rejected_df.select(*page_cols, "refusal.*"),
                micro_batch_id,
            )

    page_stream = landing.page_stream(
        CONTRACTS.kind, get_source_log_dir(warehouse, INGESTED_RECORDS)
    )
    with json_parsing_conf(landing.spark):
        process_available_micro_batches(
            page_stream, warehouse, INGESTED_RECORDS, write_micro_batch
        )
    return warehouse.read(INGESTED_RECORDS)


def batch_states(page_arrivals: DataFrame) -> DataFrame:
    """Compute each download's progress from page arrivals that include ``pages_expected`` and ``started_at``.

    The first missing page is either page 1 or directly follows a landed page. Each landed page ``n`` is
    therefore exploded to ``n``, ``n + 1`` and 1, which avoids generating a download's full page range.
    """
    batch_cols = ["run_id", "started_at", "pages_expected"]
    page_number = F.col("page_number").cast("bigint")
    is_expected = F.col("number").between(1, F.col("pages_expected"))
    landed_at = F.when(
        is_expected & (F.col("number") == page_number), F.col("landed_at")
    )
    progress = (
        page_arrivals.withColumn(
            "number",
            F.explode(
                F.array_distinct(F.array(page_number, page_number + 1, F.lit(1)))
            ),
        )
        .groupBy(*batch_cols, "number")
        .agg(F.count(landed_at).alias("pages"), F.max(landed_at).alias("landed_at"))
        .groupBy(*batch_cols)
        .agg(
            F.sum("pages").alias("pages_landed"),
            F.min(F.when(is_expected & (F.col("pages") == 0), F.col("number")))
            .cast("int")
            .alias("first_missing_page"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    is_complete = F.isnull("first_missing_page")
    is_on_time = F.col("landed_at") <= F.col("started_at") + F.expr(ON_TIME_INTERVAL)
    return progress.select(
        "run_id",
        "pages_expected",
        "pages_landed",
        "first_missing_page",
        F.when(is_complete, F.col("landed_at")).alias("completed_at"),
        first_matching_label(
            {"INCOMPLETE": ~is_complete, "COMPLETE": is_on_time}, "LATE"
        ).alias("batch_state"),
    )


def track_batches(
    pages: DataFrame, batches: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the state of each download with a valid total and at least one page. Page bodies are never read."""
    expected_batches = batches.select(
        "run_id", "started_at", pages_expected().alias("pages_expected")
    ).dropna()
    states_table = KeyedTable(warehouse, BATCH_STATES, ["run_id"])

    def write_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        updated_runs = (
            append_micro_batch(warehouse, PAGE_ARRIVALS, micro_batch, micro_batch_id)
            .select("run_id")
            .distinct()
        )
        # Run IDs are prefixed with a timestamp, so this filter skips files that contain only older downloads.
        recent_pages = warehouse.read(PAGE_ARRIVALS).filter(
            F.col("run_id") >= updated_runs.agg(F.min("run_id")).first()[0]
        )
        states_table.upsert(
            batch_states(
                recent_pages.join(
                    expected_batches.join(updated_runs, "run_id"), "run_id"
                )
            ),
            micro_batch_id,
        )

    process_available_micro_batches(
        pages.select("run_id", "page_number", "landed_at"),
        warehouse,
        BATCH_STATES,
        write_micro_batch,
    )
    return states_table.read()


@job
def stream_page_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest contract pages as they land, quarantining invalid pages without blocking the rest."""
    records = ingest_pages(
        open_landing(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    contract_cols = [
        "contract_id",
        "status",
        "reported_budget",
        "amount_paid",
        "progress",
        "start_date",
    ]
    return records.select(
        "run_id", "page_number", "position", *contract_cols, "landed_at"
    )


@job
def stream_batch_completion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track flood downloads as their pages land, classifying each as complete, late or incomplete."""
    landing = open_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    pages = landing.page_stream(FLOOD.kind, get_source_log_dir(warehouse, BATCH_STATES))
    return track_batches(pages, landing.batches(FLOOD.kind), warehouse)
