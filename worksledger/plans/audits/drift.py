"""Schema drift reports that compare actual feed data with what the loads expect."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.documents import json_type, member
from worksledger.functions.text import is_blank
from worksledger.plans.audits.pages import audit_envelope, union_feed_audits, is_ok
from worksledger.settings import reads_json
from worksledger.sources.feeds import Feed, explode_page_records, with_field_texts
from worksledger.sources.landing import open_landing


def count_cast_failures(pages: DataFrame, feed: Feed) -> DataFrame:
    """Count the blank values, successful casts and failed casts for each non-text field."""
    typed_feed = replace(
        feed, fields=tuple(field for field in feed.fields if not field.is_text)
    )
    records = with_field_texts(
        explode_page_records(audit_envelope(pages, feed).filter(is_ok()), feed, []),
        typed_feed,
    )
    field_aggs = [
        F.struct(
            F.lit(field.key).alias("field"),
            F.count_if(is_blank(field.text())).alias("empty_values"),
            F.count(field.convert(field.text())).alias("typed_values"),
        )
        for field in typed_feed.fields
    ]
    counts = records.agg(
        F.count("*").alias("records"), F.array(*field_aggs).alias("tallies")
    )
    failure_count = F.col("records") - F.col("empty_values") - F.col("typed_values")
    return (
        counts.select("records", F.inline("tallies"))
        .withColumn("lost_values", failure_count)
        .drop("records")
    )


def profile_json_fields(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the record count and the first and last landing times for each key and JSON type."""
    records = explode_page_records(
        audit_envelope(pages, feed).filter(is_ok()), feed, ["landed_at"]
    )
    field_map = member(
        "record",
        f"$.{feed.id_holder}" if feed.id_holder else "$",
        "map<string,variant>",
    )
    fields = records.select("landed_at", F.explode(field_map).alias("field", "value"))
    return fields.groupBy("field", json_type("value").alias("json_type")).agg(
        F.count("*").alias("record_count"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )


@job
@reads_json
def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values per field that lenient casts silently convert to null."""
    landing = open_landing(spark, data_dir)
    return union_feed_audits(
        lambda feed: count_cast_failures(landing.pages(feed.kind), feed)
    )


@job
@reads_json
def record_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's keys and JSON types and when they were seen, to detect schema drift."""
    landing = open_landing(spark, data_dir)
    return union_feed_audits(
        lambda feed: profile_json_fields(landing.pages(feed.kind), feed)
    )
