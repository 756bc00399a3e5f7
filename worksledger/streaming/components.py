"""Streaming views of the flood feed.

Rows are deduplicated on ``object_id``, which is evenly distributed. Each task then partially aggregates
its rows before the shuffle by contract or town, and aggregation state stays small regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.times import utc_month
from worksledger.operators.keys import drop_blank_keys
from worksledger.plans.silver.places import read_boundaries, town_grid
from worksledger.plans.silver.projects import unmatched_reason
from worksledger.sources.tables import stream_table
from worksledger.sources.warehouse import Table, Warehouse
from worksledger.streaming.sinks import LIVE, KeyedTable

COMPONENT_CONFLICTS = Table(LIVE, "component_conflicts")
PLACE_COUNTS = Table(LIVE, "place_counts")


def track_conflicts(components: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert contracts whose components have conflicting amounts. Once detected, a conflict is never cleared."""
    amounts = drop_blank_keys(components, "contract_id").select(
        "object_id", "contract_id", "abc", "contract_cost"
    )
    amount_ranges = (
        amounts.dropDuplicates(["object_id"])
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("components"),
            F.min("object_id").alias("first_object_id"),
            F.min("abc").alias("min_abc"),
            F.max("abc").alias("max_abc"),
            F.min("contract_cost").alias("min_cost"),
            F.max("contract_cost").alias("max_cost"),
        )
    )
    conflicts = amount_ranges.filter("min_abc != max_abc or min_cost != max_cost")
    return KeyedTable(warehouse, COMPONENT_CONFLICTS, ["contract_id"]).follow(conflicts)


def track_place_counts(
    components: DataFrame, boundaries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain component counts per UTC month and town. Unmatched components are grouped by reason instead of town."""
    points = components.select(
        "object_id", "latitude", "longitude", "load_ts"
    ).dropDuplicates(["object_id"])
    geocoded_points = town_grid(boundaries).locate(
        points, "psgc_code", "place_match_count"
    )
    counts = geocoded_points.groupBy(
        F.coalesce(unmatched_reason(), "psgc_code").alias("place_key"),
        utc_month("load_ts").alias("month_start"),
    ).agg(F.count("*").alias("components"), F.max("load_ts").alias("last_load_ts"))
    return KeyedTable(warehouse, PLACE_COUNTS, ["place_key", "month_start"]).follow(
        counts
    )


@job
def stream_component_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag a contract as soon as its incoming components have conflicting approved budgets or costs."""
    return track_conflicts(
        stream_table(spark, data_dir, "flood_components"),
        Warehouse(spark, warehouse_dir),
    )


@job
def stream_place_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match incoming flood components to town boundaries and maintain monthly counts per town."""
    components = stream_table(spark, data_dir, "flood_components")
    return track_place_counts(
        components, read_boundaries(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
