"""Provenance manifests that record checksums of landed files so later changes can be detected.

Manifests are JSON Lines. Each delivery has one ``header`` line, followed by an ``entry`` line for each of
its files, in order. The layout is the same at any size, and no task holds a whole delivery in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.errors import MissingInputError
from worksledger.functions.numbers import coalesce_zero
from worksledger.functions.text import content_hash, file_basename
from worksledger.operators.frames import union_all
from worksledger.operators.joins import join_group_aggregates
from worksledger.plans.audits.batches import audit_layer_schema, numbered_page_metadata
from worksledger.plans.audits.pages import audit_envelope
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.settings import json_parsing_conf
from worksledger.sources.feeds import FEEDS, Feed
from worksledger.sources.files import discover_files, fingerprint_files
from worksledger.sources.landing import Landing, open_landing
from worksledger.sources.warehouse import Warehouse

BATCH_HEADER_COLUMNS = "source_kind run_mode source_total field_hash page_count records_received completed_at".split()
BATCH_ENTRY_COLUMNS = ["page_number", "source_file", "sha256", "records"]
BATCH_MANIFEST_SCHEMA = """
    line string, run_id string, source_kind string, run_mode string, source_total bigint, field_hash string,
    page_count bigint, records_received bigint, completed_at timestamp,
    page_number int, source_file string, sha256 string, records int"""


def manifest_page_metadata() -> list[Column | str]:
    """Return the columns that a manifest needs from each audited page."""
    return [
        "file_path",
        "run_id",
        "page_number",
        "landed_at",
        "record_count",
        file_basename("file_path").alias("source_file"),
        content_hash("body").alias("sha256"),
    ]


def build_batch_manifests(batches: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Build the manifest lines for each batch that has at least one page.

    ``batches`` provides ``source_kind``, ``run_mode``, the declared ``source_total`` and ``field_hash``.
    """
    totals = page_metadata.groupBy("run_id").agg(
        F.count("*").alias("page_count"),
        coalesce_zero(F.sum("record_count")).alias("records_received"),
        F.max("landed_at").alias("completed_at"),
    )
    headers = batches.select(
        "run_id", "source_kind", "run_mode", "source_total", "field_hash"
    ).join(totals, "run_id")
    pages = page_metadata.join(batches, "run_id", "left_semi").withColumnRenamed(
        "record_count", "records"
    )
    return _build_manifest_lines(
        headers,
        pages.select("run_id", *BATCH_ENTRY_COLUMNS),
        ["run_id"],
        ["page_number", "source_file"],
    )


def build_folder_manifests(fingerprints: DataFrame, run: Run) -> DataFrame:
    """Build the manifest lines for each folder of manually landed files, summing ``records`` if present."""
    folder_keys = ["source_kind", "folder"]
    record_aggs = (
        [F.sum("records").alias("records_received")]
        if "records" in fingerprints.columns
        else []
    )
    run_metadata = {
        "run_id": F.lit(run.run_id),
        "run_mode": F.lit(run.mode),
        "completed_at": F.current_timestamp(),
    }
    headers = (
        fingerprints.groupBy(*folder_keys)
        .agg(F.count("*").alias("file_count"), *record_aggs)
        .withColumns(run_metadata)
    )
    entries = fingerprints.select(
        *folder_keys, "file_path", "file_name", "size_bytes", "sha256"
    )
    return _build_manifest_lines(headers, entries, folder_keys, ["file_path"])


def read_batch_manifests(
    warehouse: Warehouse, kind: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the headers and entries of stored manifests, both keyed by the batch's ``run_id``."""
    lines = warehouse.read_manifests(kind, name, BATCH_MANIFEST_SCHEMA)
    headers, entries = (
        lines.filter(F.col("line") == line_type) for line_type in ("header", "entry")
    )
    return headers.select("run_id", *BATCH_HEADER_COLUMNS), entries.select(
        "run_id", *BATCH_ENTRY_COLUMNS
    )


def _build_manifest_lines(
    headers: DataFrame,
    entries: DataFrame,
    delivery_keys: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    lines = headers.select(F.lit("header").alias("line"), "*").unionByName(
        entries.select(F.lit("entry").alias("line"), "*"), allowMissingColumns=True
    )
    return lines.orderBy(*delivery_keys, F.col("line") == "entry", *sort_cols)


def _build_feed_manifests(landing: Landing, feed: Feed) -> DataFrame:
    audited = audit_envelope(landing.pages(feed.kind), feed)
    page_metadata = materialize(
        audited.select(*manifest_page_metadata(), *numbered_page_metadata())
    )
    # Contract batches declare their total on page 1; flood batches store it in the batch metadata.
    first_page_totals = (
        page_metadata.filter("page_number = 1")
        .groupBy("run_id")
        .agg(F.min("whole_total").alias("whole_total"))
    )
    batches = landing.batches(feed.kind)
    enriched_batches = (
        batches.join(audit_layer_schema(batches), "run_id")
        .join(first_page_totals, "run_id", "left")
        .withColumn("source_total", F.coalesce("source_total", "whole_total"))
    )
    return build_batch_manifests(
        materialize(enriched_batches.drop("layer_metadata")), page_metadata
    )


@job
def batch_manifests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a manifest for every batch, valid or not, and return one entry per page."""
    landing = open_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    entry_dfs = []
    for feed in FEEDS:
        with json_parsing_conf(spark):
            warehouse.write_manifests(
                feed.kind, run.run_id, _build_feed_manifests(landing, feed)
            )
        headers, entries = read_batch_manifests(warehouse, feed.kind, run.run_id)
        entry_dfs.append(entries.join(headers, "run_id"))
    columns = "run_id page_number source_kind run_mode source_file sha256 records records_received completed_at"
    return union_all(entry_dfs).select(*columns.split())


@job
def file_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Discover source files in all landing folders, write their manifests, and count duplicates by checksum."""
    files = materialize(
        fingerprint_files(discover_files(open_landing(spark, data_dir).files()))
    )
    if files.isEmpty():
        raise MissingInputError(f"there is no source file under {data_dir}")
    run = Run()
    Warehouse(spark, warehouse_dir).write_manifests(
        "files", run.run_id, build_folder_manifests(files, run)
    )
    copy_counts = files.groupBy("sha256").agg(F.count("*").alias("copies"))
    return join_group_aggregates(files, copy_counts, ["sha256"])
