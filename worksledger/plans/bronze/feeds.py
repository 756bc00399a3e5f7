"""Bronze loads for the two paginated feeds. Each batch is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.casts import to_long
from worksledger.operators.frames import with_computed
from worksledger.operators.joins import join_deliveries
from worksledger.plans import layers
from worksledger.plans.audits import PASS
from worksledger.plans.audits.batches import (
    audit_layer_schema,
    audit_numbered_pages,
    audit_offset_pages,
    numbered_page_metadata,
    offset_page_metadata,
)
from worksledger.plans.audits.manifests import (
    build_batch_manifests,
    manifest_page_metadata,
)
from worksledger.plans.audits.pages import (
    audit_record_ids,
    is_ok,
    lacks_fields,
    page_fingerprint,
)
from worksledger.plans.bronze.load import (
    AuditedLoad,
    is_passed,
    source_labels,
    stage_files,
)
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.settings import json_parsing_conf
from worksledger.sources.feeds import (
    CONTRACTS,
    FLOOD,
    Feed,
    parse_components,
    parse_contracts,
    with_id_key,
)
from worksledger.sources.landing import Landing, open_landing
from worksledger.sources.warehouse import Warehouse


def prepare_contracts(
    landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> AuditedLoad:
    """Audit the contract batches and prepare typed records from those that pass."""
    batches, pages = select_downloads(landing, CONTRACTS, run)
    has_null_id = F.exists("ids", lambda record_id: record_id.isNull())
    with json_parsing_conf(landing.spark):
        pages_with_metadata = _with_page_metadata(
            batches, pages, CONTRACTS, has_null_id, numbered_page_metadata()
        )
        page_metadata, rows = stage_files(
            parse_contracts(pages_with_metadata, is_ok(), ["facts"])
        )
    pagination_audit = audit_numbered_pages(
        batches, page_metadata, run.sample_pages, rules
    )
    audited = (
        batches.drop("source_total")
        .join(pagination_audit, "run_id")
        .withColumn("field_hash", F.lit(None).cast("string"))
    )
    verdicts = _compute_batch_verdicts(audited, page_metadata)
    return AuditedLoad(
        kind=CONTRACTS.kind,
        table=layers.CONTRACT_RECORDS,
        verdicts=verdicts,
        rows=_filter_accepted_rows(rows, verdicts).withColumns(
            source_labels(CONTRACTS.kind, landing, rules)
        ),
        manifests=build_batch_manifests(verdicts.filter(is_passed()), page_metadata),
        invalid={"null_ids": F.isnull("contract_id")},
    )


def prepare_components(
    landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> AuditedLoad:
    """Audit the flood batches, layer schema first, and prepare typed features from those that pass."""
    batches, pages = select_downloads(landing, FLOOD, run)
    has_null_id = F.exists("ids", lambda record_id: to_long(record_id).isNull())
    with json_parsing_conf(landing.spark):
        pages_with_metadata = _with_page_metadata(
            batches, pages, FLOOD, has_null_id, offset_page_metadata()
        )
        page_metadata, rows = stage_files(
            parse_components(pages_with_metadata, is_ok(), ["facts"])
        )
        pagination_audit = audit_offset_pages(
            batches, page_metadata, run.sample_pages, rules
        ).withColumnRenamed("verdict", "paging")
        audited = batches.join(audit_layer_schema(batches), "run_id").join(
            pagination_audit, "run_id"
        )
        verdicts = _compute_batch_verdicts(
            audited.withColumn("verdict", _chain_verdict(F.col("paging"))),
            page_metadata,
        )
    return AuditedLoad(
        kind=FLOOD.kind,
        table=layers.FLOOD_COMPONENTS,
        verdicts=verdicts,
        rows=_filter_accepted_rows(rows, verdicts).withColumns(
            source_labels(FLOOD.kind, landing, rules)
        ),
        manifests=build_batch_manifests(verdicts.filter(is_passed()), page_metadata),
        invalid={"null_ids": F.isnull("object_id")},
    )


def select_downloads(
    landing: Landing, feed: Feed, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Return the batches and pages for the run mode. A sample run takes the first pages of every batch."""
    batches = landing.batches(feed.kind)
    pages = landing.pages(feed.kind)
    if run.is_sample:
        batches = batches.withColumn("run_mode", F.lit(run.mode))
        pages = pages.filter(F.col("page_number").between(1, run.sample_pages))
    return batches.filter(F.col("run_mode") == run.mode), pages


def _with_page_metadata(
    batches: DataFrame,
    pages: DataFrame,
    feed: Feed,
    has_null_id: Column,
    pagination_columns: list[Column],
) -> DataFrame:
    """Parse the pages and add a ``facts`` struct with the metadata needed by audits and manifests."""
    metadata = F.struct(
        *manifest_page_metadata(),
        *pagination_columns,
        lacks_fields(feed).alias("lacks_fields"),
        has_null_id.alias("lacks_id"),
        page_fingerprint().alias("fingerprint"),
    )
    return with_computed(
        audit_record_ids(with_id_key(pages, batches, feed), feed), "facts", metadata
    )


def _compute_batch_verdicts(audited: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Compute each batch's final verdict. Pagination failures take precedence over record failures."""
    record_verdict = first_matching_label(
        {
            "MISSING_RECORD_FIELDS": F.bool_or("lacks_fields"),
            "REPEATED_PAGE": F.count_distinct("fingerprint") < F.count("fingerprint"),
            "NULL_ID": F.bool_or("lacks_id"),
        },
        PASS,
    )
    audit_results = audited.join(
        page_metadata.groupBy("run_id").agg(record_verdict.alias("on_records")),
        "run_id",
        "left",
    )
    verdict_columns = {
        "delivery": F.col("run_id"),
        "verdict": _chain_verdict(F.col("on_records")),
        "records": F.col("records_received"),
    }
    return materialize(
        audit_results.withColumns(verdict_columns).drop("layer_metadata")
    )


def _chain_verdict(next_verdict: Column) -> Column:
    return F.when(is_passed(), next_verdict).otherwise(F.col("verdict"))


def _filter_accepted_rows(staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return rows from accepted batches, with the batch's run id and start time as lineage."""
    columns = [
        "run_id",
        "page_number",
        *staged.drop("facts").columns,
        "load_ts",
        "source_file",
    ]
    rows = staged.select(
        "*", "facts.run_id", "facts.page_number", "facts.file_path", "facts.source_file"
    )
    accepted_batches = verdicts.filter(is_passed()).select(
        "run_id", F.col("started_at").alias("load_ts")
    )
    return join_deliveries(rows, accepted_batches, "run_id", verdicts.count()).select(
        *columns
    )


@job
def bronze_contracts_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the records from all valid contract batches to the typed Bronze table."""
    run = Run()
    table = prepare_contracts(open_landing(spark, data_dir), run).publish(
        Warehouse(spark, warehouse_dir), run
    )
    return table.drop("source_system", "source_url")


@job
def bronze_components_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the features from all valid flood batches to the typed Bronze table."""
    run = Run()
    table = prepare_components(open_landing(spark, data_dir), run).publish(
        Warehouse(spark, warehouse_dir), run
    )
    return table.drop("source_system", "source_url")
