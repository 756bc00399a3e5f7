"""Page-level and record-level audits of feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.documents import member
from worksledger.functions.text import content_hash, has_text
from worksledger.operators.frames import labelled_union, with_computed, with_document
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize
from worksledger.settings import reads_json
from worksledger.sources.feeds import (
    FEEDS,
    Feed,
    body_with_quoted_numbers,
    named_id,
    with_id_key,
)
from worksledger.sources.landing import Landing, open_landing

# Keys-only record schema: each key maps to its nested keys if its value is an object, otherwise to null.
_RECORD_KEYS_SCHEMA = "map<string,map<string,struct<>>>"


def audit_envelope(
    pages: DataFrame, feed: Feed, body: Column | str = "body"
) -> DataFrame:
    """Parse each page once, and add its ``document``, ``verdict`` and ``record_count``.

    ``outlines`` holds the keys of each record. It is null unless the verdict is ``OK``, meaning
    the page is valid JSON with an array of objects at the feed's ``records_path``.
    """
    keys_per_record = member(
        "document", feed.records_path, f"array<{_RECORD_KEYS_SCHEMA}>"
    )
    parsed = with_computed(with_document(pages, body), "outlines", keys_per_record)
    is_object_array = F.forall("outlines", lambda record_keys: record_keys.isNotNull())
    verdict = first_matching_label(
        {
            "OK": is_object_array,
            "EMPTY_BODY": F.col("body") == "",
            "INVALID_JSON": F.isnull("document"),
            "MISSING_PATH": member("document", feed.records_path).isNull(),
            "NOT_A_LIST": F.isnull("outlines"),
        },
        "NON_OBJECT_ITEM",
    )
    valid_keys = F.when(is_ok(), F.col("outlines"))
    return with_computed(parsed, "verdict", verdict).withColumns(
        {"outlines": valid_keys, "record_count": F.array_size(valid_keys)}
    )


def is_ok() -> Column:
    return F.col("verdict") == "OK"


def field_problems(record_keys: Column, feed: Feed) -> Column:
    """Return a record's schema violations as ``(field, problem)`` pairs. Null-valued keys count as present."""

    def make_problem(field: Column, problem_type: str) -> Column:
        return F.struct(field.alias("field"), F.lit(problem_type).alias("problem"))

    def find_missing_fields(parent_key: str) -> Column:
        required_keys = F.lit(feed.required_keys(parent_key))
        if parent_key == feed.id_holder and not feed.id_key:
            required_keys = F.when(F.isnull("id_key"), required_keys).otherwise(
                F.array_append(required_keys, F.col("id_key"))
            )
        present_keys = F.map_keys(
            record_keys[parent_key] if parent_key else record_keys
        )
        prefix = F.lit(f"{parent_key}." if parent_key else "")
        return F.transform(
            F.array_except(required_keys, present_keys),
            lambda key: make_problem(F.concat(prefix, key), "MISSING"),
        )

    nested_problems = [
        F.when(
            record_keys[parent_key].isNotNull(),
            (
                find_missing_fields(parent_key)
                if feed.required_keys(parent_key)
                else F.array()
            ),
        )
        .when(
            F.map_contains_key(record_keys, parent_key),
            F.array(make_problem(F.lit(parent_key), "NOT_OBJECT")),
        )
        .otherwise(F.array())
        for parent_key in feed.objects
    ]
    return F.concat(find_missing_fields(""), *nested_problems)


def lacks_fields(feed: Feed) -> Column:
    """Return whether any record on an audited page is missing a required field."""
    return F.exists(
        "outlines", lambda record_keys: F.size(field_problems(record_keys, feed)) > 0
    )


def audit_required_fields(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record and required field flagged as ``MISSING`` or ``NOT_OBJECT``."""
    problems = F.transform(
        "outlines", lambda record_keys: field_problems(record_keys, feed)
    )
    records = audit_envelope(pages, feed).select(
        "file_path", F.posexplode(problems).alias("position", "problems")
    )
    return records.select("file_path", "position", F.inline("problems"))


def audit_record_ids(pages: DataFrame, feed: Feed) -> DataFrame:
    """Run ``audit_envelope`` on pages with an ``id_key`` and add their record ``ids`` as raw strings."""
    audited = audit_envelope(pages, feed, body_with_quoted_numbers(feed))
    if feed.id_key:
        ids = member(
            "document", feed.records_path, f"array<struct<{feed.id_key}:string>>"
        )[feed.id_key]
    else:
        records = member(
            "document",
            feed.records_path,
            f"array<struct<{feed.id_holder}:map<string,variant>>>",
        )
        ids = F.transform(records[feed.id_holder], named_id)
    return with_computed(audited, "ids", F.when(is_ok() & F.isnotnull("id_key"), ids))


def page_fingerprint() -> Column:
    """Hash a page's ``ids`` in order, ignoring formatting and all other fields."""
    return content_hash(F.array_join("ids", "\0", null_replacement="None"))


def detect_repeated_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return pages with the same ids, in the same order, as an earlier page in their batch."""
    fingerprints = audit_record_ids(pages, feed).filter(F.isnotnull("ids"))
    fingerprints = materialize(
        fingerprints.select(
            "run_id", "page_number", page_fingerprint().alias("fingerprint")
        )
    )
    group_keys = ["run_id", "fingerprint"]
    group_stats = fingerprints.groupBy(*group_keys).agg(
        F.min("page_number").alias("first_page"), F.count("*").alias("pages")
    )
    duplicates = join_group_aggregates(
        fingerprints, group_stats.filter("pages > 1"), group_keys
    ).filter("page_number > first_page")
    return duplicates.select("run_id", "page_number", "first_page", "fingerprint")


def detect_page_overlaps(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the record ids that occur on more than one page of a batch."""
    ids = audit_record_ids(pages, feed).select(
        "run_id", "page_number", F.explode("ids").alias("id")
    )
    grouped_ids = ids.filter(has_text("id")).groupBy(
        "run_id", F.trim("id").alias("record_key")
    )
    return grouped_ids.agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("page_number").alias("page_count"),
        F.min("page_number").alias("first_page"),
        F.max("page_number").alias("last_page"),
    ).filter("page_count > 1")


def union_feed_audits(audit_fn: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run ``audit_fn`` on each feed and union the results, with ``source_kind`` as the first column."""
    return labelled_union("source_kind", {feed.kind: audit_fn(feed) for feed in FEEDS})


def read_pages_with_id_key(landing: Landing, feed: Feed) -> DataFrame:
    return with_id_key(landing.pages(feed.kind), landing.batches(feed.kind), feed)


@job
@reads_json
def page_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed page is valid JSON with an array of records at the expected path."""
    landing = open_landing(spark, data_dir)
    columns = ["file_path", "run_id", "page_number", "verdict", "record_count"]
    return union_feed_audits(
        lambda feed: audit_envelope(landing.pages(feed.kind), feed).select(*columns)
    )


@job
@reads_json
def required_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed records missing a required key, which would look like a null value after casting."""
    landing = open_landing(spark, data_dir)
    return union_feed_audits(
        lambda feed: audit_required_fields(read_pages_with_id_key(landing, feed), feed)
    )


@job
@reads_json
def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate pages, where the source returned an earlier page instead of the requested one."""
    landing = open_landing(spark, data_dir)
    return union_feed_audits(
        lambda feed: detect_repeated_pages(read_pages_with_id_key(landing, feed), feed)
    )


@job
@reads_json
def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records found on multiple pages of a batch, indicating the source changed during pagination."""
    landing = open_landing(spark, data_dir)
    return union_feed_audits(
        lambda feed: detect_page_overlaps(read_pages_with_id_key(landing, feed), feed)
    )
