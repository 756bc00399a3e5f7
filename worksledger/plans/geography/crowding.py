"""Spatial concentration of contracts: density grids, neighbour counts and proximity clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.flags import is_inside_country
from worksledger.functions.numbers import money_sum, coalesce_zero
from worksledger.functions.text import has_text
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.keys import top_per_key
from worksledger.operators.proximity import (
    BLOCK_KEYS,
    CROWD,
    POINT_COLUMNS,
    ProximityIndex,
    cluster_by_distance,
)
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table

NEARBY_METRES = 50.0


def count_neighbours(
    contracts: DataFrame, radius_metres: float = NEARBY_METRES, crowd: int = CROWD
) -> DataFrame:
    """Return each contract's total and same-category neighbour counts and its smallest neighbour id.

    Contracts with no neighbours within ``radius_metres`` are omitted.
    """
    contracts = materialize(
        contracts.filter(is_inside_country()).select(
            "contract_id", "category", *POINT_COLUMNS
        )
    )
    index = ProximityIndex.build(contracts, radius_metres, crowd)
    block_members = index.in_blocks(contracts)

    # A block's two smallest ids are enough to find its minimum after excluding any one id.
    smallest_ids = top_per_key(
        block_members, BLOCK_KEYS, ["contract_id"], 2, "rank"
    ).groupBy(*BLOCK_KEYS)
    smallest_ids = smallest_ids.agg(
        F.min("contract_id").alias("first"), F.max("contract_id").alias("second")
    )
    locations = contracts.groupBy(*POINT_COLUMNS).agg(
        F.min("contract_id").alias("own_first")
    )
    min_other_id = F.coalesce(
        F.nullif("first", "own_first"), F.nullif("second", "own_first")
    )
    neighbour_counts = (
        index.around(
            locations,
            join_group_aggregates(
                block_members.groupBy(*BLOCK_KEYS).count(), smallest_ids, BLOCK_KEYS
            ),
        )
        .groupBy(*POINT_COLUMNS, "own_first")
        .agg(
            (F.sum("count") - 1).alias("neighbours"),
            F.min(min_other_id).alias("other_first"),
        )
        .filter("neighbours > 0")
    )
    location_categories = contracts.select(*POINT_COLUMNS, "category").distinct()
    same_category_counts = (
        index.around(
            location_categories,
            block_members.groupBy(*BLOCK_KEYS, "category").count(),
            same=["category"],
        )
        .groupBy(*POINT_COLUMNS, "category")
        .agg((F.sum("count") - 1).alias("alike"))
        .filter("alike > 0")
    )
    return join_group_aggregates(
        join_group_aggregates(contracts, neighbour_counts, POINT_COLUMNS),
        same_category_counts,
        [*POINT_COLUMNS, "category"],
        "left",
    ).select(
        "contract_id",
        "neighbours",
        coalesce_zero("alike").alias("same_category_neighbours"),
        F.least(F.nullif("own_first", "contract_id"), "other_first").alias(
            "first_neighbour"
        ),
    )


def find_work_sites(
    components: DataFrame, radius_metres: float = NEARBY_METRES, crowd: int = CROWD
) -> DataFrame:
    """Cluster components transitively within ``radius_metres`` and return each with its site's id and counts."""
    points = materialize(
        components.filter(is_inside_country())
        .select("object_id", "contract_id", *POINT_COLUMNS)
        .distinct()
    )
    clustered = cluster_by_distance(points, radius_metres, crowd)
    sites = clustered.groupBy("cluster").agg(
        F.min("object_id").alias("site_id"),
        F.count("*").alias("site_components"),
        F.count_distinct(F.when(has_text("contract_id"), F.col("contract_id"))).alias(
            "site_contracts"
        ),
    )
    return join_group_aggregates(
        clustered.select("object_id", "cluster"), sites, ["cluster"]
    ).drop("cluster")


def build_density_grid(
    contracts: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate contract count, budget and top category per grid cell at each resolution (cells per degree)."""
    cell_keys = ["cells_per_degree", "cell_x", "cell_y"]
    resolution = F.col("cells_per_degree")
    category_totals = (
        contracts.filter(is_inside_country())
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .withColumn("cell_x", F.floor(F.col("longitude") * resolution).cast("int"))
        .withColumn("cell_y", F.floor(F.col("latitude") * resolution).cast("int"))
        .groupBy(*cell_keys, "category")
        .agg(
            F.count("*").alias("contracts"),
            money_sum("reported_budget").alias("reported_budget"),
        )
    )
    frequency_order = F.when(
        F.isnotnull("category"), F.struct(-F.col("contracts"), "category")
    )
    return category_totals.groupBy(*cell_keys).agg(
        F.sum("contracts").alias("contracts"),
        money_sum("reported_budget").alias("reported_budget"),
        F.min_by("category", frequency_order).alias("top_category"),
    )


@job
def colocated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's neighbours within 50 metres, a sign of reused coordinates or repeated work."""
    return count_neighbours(read_current_contracts(spark, data_dir))


@job
def work_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flood components into sites by single linkage at 50 metres, and count contracts per site."""
    return find_work_sites(read_table(spark, data_dir, "flood_components"))


@job
def contract_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract counts and budgets by grid cell at three zoom levels."""
    return build_density_grid(read_current_contracts(spark, data_dir))
