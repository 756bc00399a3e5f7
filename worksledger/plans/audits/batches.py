"""Batch-level audits of downloads. Each page is reduced to a few metadata columns before aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import ColumnOrName, documents, first_matching_label
from worksledger.functions.documents import member
from worksledger.functions.numbers import ceil_divide, coalesce_zero
from worksledger.functions.text import content_hash
from worksledger.operators.frames import with_computed, with_document
from worksledger.plans.audits import PASS
from worksledger.plans.audits.pages import audit_envelope, is_ok
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.settings import reads_json
from worksledger.sources.feeds import CONTRACTS, FLOOD, layer_id_key
from worksledger.sources.landing import open_landing


def numbered_page_metadata() -> list[Column]:
    """Return the columns that ``audit_numbered_pages`` needs from each audited contract page."""
    pagination_path = "$.data.pagination"
    field_aliases = {
        "page": "echoed_page",
        "limit": "echoed_size",
        "totalCount": "total_count",
        "totalPages": "total_pages",
    }
    return [
        (is_ok() & documents.is_object("document", pagination_path)).alias("readable"),
        documents.integer_member("document", f"{pagination_path}.totalCount").alias(
            "whole_total"
        ),
        *[
            documents.number_member("document", f"{pagination_path}.{key}").alias(name)
            for key, name in field_aliases.items()
        ],
    ]


def offset_page_metadata() -> list[Column]:
    """Return the columns that ``audit_offset_pages`` needs from each audited flood page."""
    is_collection = documents.text_member("document", "$.type").eqNullSafe(
        "FeatureCollection"
    )
    return [(is_ok() & is_collection).alias("readable")]


def audit_numbered_pages(
    batches: DataFrame,
    page_metadata: DataFrame,
    sample_pages: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one verdict per contract batch, where each page echoes the request parameters and totals."""

    def get_first_page_value(col_name: str) -> Column:
        return F.min(
            F.when(F.col("readable") & (F.col("page_number") == 1), F.col(col_name))
        )

    def get_constant_value(col_name: str) -> Column:
        """Return the column's value if it is the same on every page, otherwise null."""
        return F.when(
            (F.count(col_name) == F.count("*")) & (F.min(col_name) == F.max(col_name)),
            F.min(col_name),
        )

    batch_stats = _aggregate_page_stats(
        batches.drop("source_total"),
        page_metadata,
        get_first_page_value("whole_total").alias("source_total"),
        get_first_page_value("total_pages").alias("declared_pages"),
        F.bool_and(F.col("echoed_page").eqNullSafe(F.col("page_number"))).alias(
            "pages_echoed"
        ),
        get_constant_value("echoed_size").alias("echoed_size"),
        (
            get_constant_value("total_count").isNull()
            | get_constant_value("total_pages").isNull()
        ).alias("totals_changed"),
    )
    required_pages = ceil_divide("source_total", F.col("page_size"))
    expected_pages = pages_expected(sample_pages)
    verdict = first_matching_label(
        {
            "UNREADABLE_PAGE": F.col("unreadable"),
            "BAD_TOTAL": required_pages.isNull(),
            "WRONG_ECHO": ~F.col("pages_echoed")
            | ~F.col("echoed_size").eqNullSafe(F.col("page_size")),
            "BAD_PAGE_COUNT": ~F.col("declared_pages").eqNullSafe(required_pages)
            | (expected_pages > rules.max_pages),
            "TOTAL_CHANGED": F.col("totals_changed"),
            "WRONG_PAGES": ~_has_contiguous_pages(expected_pages),
            "EMPTY_PAGE": F.col("fewest_records") == 0,
            "COUNT_MISMATCH": _has_total_mismatch(),
        },
        PASS,
    )
    return batch_stats.select(
        "run_id",
        "pages_landed",
        "records_received",
        "source_total",
        verdict.alias("verdict"),
    )


def audit_offset_pages(
    batches: DataFrame,
    page_metadata: DataFrame,
    sample_pages: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one verdict per flood batch, where the total count comes from a separate request."""
    expected_pages = pages_expected(sample_pages)
    verdict = first_matching_label(
        {
            "BAD_TOTAL": expected_pages.isNull() | (expected_pages > rules.max_pages),
            "UNREADABLE_PAGE": F.col("unreadable"),
            "WRONG_PAGES": ~_has_contiguous_pages(expected_pages),
            "EMPTY_PAGE": F.col("fewest_records") == 0,
            "OVERSIZED_PAGE": F.col("most_records") > F.col("page_size"),
            "COUNT_MISMATCH": _has_total_mismatch(),
        },
        PASS,
    )
    return _aggregate_page_stats(batches, page_metadata).select(
        "run_id",
        expected_pages.alias("pages_expected"),
        "pages_landed",
        "records_received",
        verdict.alias("verdict"),
    )


def audit_layer_schema(batches: DataFrame) -> DataFrame:
    """Validate the layer metadata and return one verdict per flood batch."""
    metadata = with_document(batches, "layer_metadata")
    fields = member("document", "$.fields", "array<variant>")
    field_names = F.array_compact(
        F.transform(fields, lambda field: documents.text_member(field, "$.name"))
    )
    required_fields = F.array_append(
        F.lit(FLOOD.required_keys("properties")), layer_id_key()
    )
    missing_fields = F.array_except(required_fields, "names")
    verdict = first_matching_label(
        {
            "INVALID": ~documents.is_object("document")
            | member("document", "$.error", "string").isNotNull(),
            "NO_PAGING": ~documents.boolean_member(
                "document", "$.advancedQueryCapabilities.supportsPagination"
            ).eqNullSafe(True),
            "PAGE_TOO_LARGE": coalesce_zero(
                member("document", "$.maxRecordCount", "double")
            )
            < F.col("page_size"),
            "NO_FIELD_LIST": layer_id_key().isNull() | F.isnull("names"),
            "MISSING_FIELDS": F.size(missing_fields) > 0,
        },
        PASS,
    )
    audited = with_computed(metadata, "names", field_names).withColumn(
        "verdict", verdict
    )
    return audited.select(
        "run_id",
        "verdict",
        F.when(
            F.col("verdict") == "MISSING_FIELDS",
            F.array_join(F.sort_array(missing_fields), ","),
        ).alias("missing_fields"),
        F.when(F.col("verdict") != "INVALID", schema_fingerprint("names")).alias(
            "field_hash"
        ),
        layer_id_key().alias("id_key"),
    )


def schema_fingerprint(field_names: ColumnOrName) -> Column:
    """Return an order-independent hash of the distinct field names."""
    return content_hash(F.array_join(F.sort_array(F.array_distinct(field_names)), "|"))


def pages_expected(sample_pages: int = 1) -> Column:
    """Return a batch's expected page count; null unless its total and page size are positive."""
    required_pages = ceil_divide("source_total", F.col("page_size"))
    return F.when(
        (F.col("run_mode") == "sample") & (required_pages > sample_pages), sample_pages
    ).otherwise(required_pages)


def _aggregate_page_stats(
    batches: DataFrame, page_metadata: DataFrame, *extra_aggs: Column
) -> DataFrame:
    record_count = F.when(F.col("readable"), F.col("record_count"))
    page_stats = page_metadata.groupBy("run_id").agg(
        F.count("*").alias("pages_landed"),
        F.count_distinct("page_number").alias("page_numbers"),
        F.min("page_number").alias("first_page"),
        F.max("page_number").alias("last_page"),
        F.bool_or(~F.col("readable")).alias("unreadable"),
        F.sum(record_count).alias("records_received"),
        F.min(record_count).alias("fewest_records"),
        F.max(record_count).alias("most_records"),
        *extra_aggs,
    )
    return batches.join(page_stats, "run_id", "left").fillna(
        0, ["pages_landed", "records_received"]
    )


def _has_contiguous_pages(expected_pages: Column) -> Column:
    counts_match = (F.col("pages_landed") == expected_pages) & (
        F.col("page_numbers") == expected_pages
    )
    return (
        counts_match
        & (F.col("first_page") == 1)
        & (F.col("last_page") == expected_pages)
    )


def _has_total_mismatch() -> Column:
    return (F.col("run_mode") == "full") & (
        F.col("records_received") != F.col("source_total")
    )


@job
@reads_json
def numbered_pages_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each contract batch is complete and that its totals are consistent across pages."""
    landing = open_landing(spark, data_dir)
    page_metadata = audit_envelope(landing.pages(CONTRACTS.kind), CONTRACTS).select(
        "*", *numbered_page_metadata()
    )
    return audit_numbered_pages(landing.batches(CONTRACTS.kind), page_metadata)


@job
@reads_json
def offset_pages_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all pages and features of each flood batch have landed."""
    landing = open_landing(spark, data_dir)
    page_metadata = audit_envelope(landing.pages(FLOOD.kind), FLOOD).select(
        "*", *offset_page_metadata()
    )
    return audit_offset_pages(landing.batches(FLOOD.kind), page_metadata)


@job
@reads_json
def layer_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each flood batch's layer still supports pagination and has all required fields."""
    return audit_layer_schema(open_landing(spark, data_dir).batches(FLOOD.kind)).drop(
        "id_key"
    )
