"""Consistency reports within and between the two contract feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import money_sum
from worksledger.functions.text import comparable_text, empty_to_null
from worksledger.operators.frames import labelled_union
from worksledger.operators.keys import (
    distinct_keys,
    drop_blank_keys,
    first_per_key,
    profile_key,
    anti_join_on_key,
)
from worksledger.plans.silver.contracts import (
    CONTRACT_KEYS,
    with_contract_key,
    current_contracts,
    read_feeds,
    read_merged_contracts,
)
from worksledger.sources.tables import read_table

# Maps each feed's table name to its row id column.
ROW_IDS = {"contract_records": "record_id", "flood_components": "object_id"}


def find_flood_only(records: DataFrame, components: DataFrame) -> DataFrame:
    """Return flood contracts missing from the primary feed, with any primary id that matches after normalization."""
    flood = (
        drop_blank_keys(components, "contract_id")
        .groupBy("contract_id")
        .agg(
            F.count_distinct("object_id").alias("component_count"),
            F.min("load_ts").alias("first_seen"),
        )
    )
    normalized_id = F.upper(F.trim("contract_id")).alias("loose_id")
    similar_ids = (
        distinct_keys(records, "contract_id")
        .groupBy(normalized_id)
        .agg(F.min("contract_id").alias("similar_id"))
    )
    unmatched = anti_join_on_key(flood, records, "contract_id").select(
        "*", normalized_id
    )
    return unmatched.join(similar_ids, "loose_id", "left").drop("loose_id")


def summarize_coverage(merged: DataFrame) -> DataFrame:
    """Aggregate contract, component and conflict counts and monetary totals by source and funding year."""
    return merged.groupBy("project_source", "infra_year").agg(
        F.count("*").alias("contracts"),
        F.sum("flood_record_count").alias("components"),
        F.count_if("flood_value_conflict_flag").alias("conflicts"),
        *[
            money_sum(name).alias(name)
            for name in ("reported_budget", "flood_abc", "flood_contract_cost")
        ],
    )


def find_disagreements(records: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row per contract and field where the two feeds have different non-empty values.

    Both feeds are deduplicated and joined on the same key, so each is shuffled only once.
    """
    field_exprs = {
        name: empty_to_null(comparable_text(name))
        for name in ("contractor", "deo", "reported_region")
    }
    field_exprs |= {
        name: F.col(name).cast("string")
        for name in ("infra_year", "start_date", "completion_date")
    }
    values = F.array(*field_exprs.values())
    primary = current_contracts(records, keep_hash=True).select(
        *CONTRACT_KEYS, values.alias("primary_value")
    )
    flood = first_per_key(with_contract_key(components), CONTRACT_KEYS, ["object_id"])
    return (
        primary.join(
            flood.select(*CONTRACT_KEYS, "object_id", values.alias("flood_value")),
            CONTRACT_KEYS,
        )
        .withColumn("field", F.lit(list(field_exprs)))
        .select(
            "contract_id",
            "object_id",
            F.inline(F.arrays_zip("field", "primary_value", "flood_value")),
        )
        .filter("primary_value != flood_value")
        .select("contract_id", "field", "object_id", "primary_value", "flood_value")
    )


@job
def flood_only_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contracts that appear only in the flood feed, with a suggested match for mistyped ids."""
    return find_flood_only(*read_feeds(spark, data_dir))


@job
def contract_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the contract id across all rows of both feeds, including rows that the merge drops."""
    profiles = {
        name: profile_key(
            read_table(spark, data_dir, name), "contract_id", ROW_IDS[name]
        )
        for name in ROW_IDS
    }
    return labelled_union("table_name", profiles)


@job
def source_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's contract counts and monetary totals by funding year."""
    return summarize_coverage(read_merged_contracts(spark, data_dir))


@job
def cross_source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicts between the feeds, which the merge hides by giving the primary feed precedence."""
    return find_disagreements(*read_feeds(spark, data_dir))
