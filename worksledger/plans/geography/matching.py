"""Spatial matching of reported coordinates to towns and barangays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.codes import TOWN, ancestor_code
from worksledger.functions.flags import flag_outside_country
from worksledger.functions.text import comparable_text
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.spatial import (
    BoundaryGrid,
    is_finite_point,
    find_nearest_shape,
)
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.plans.silver.places import (
    current_shapes,
    read_boundaries,
    read_places,
    town_grid,
    town_shapes,
    with_place,
)
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table

# Level labels that the PSGC register uses for a barangay, the administrative unit below a town.
BARANGAY_LEVELS = ("barangay", "bgy")


def locate_records(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the number of towns covering each record's point, and the town code if the match is unique."""
    points = records.select("record_id", "latitude", "longitude").distinct()
    return (
        town_grid(boundaries)
        .locate(points, "psgc_code", "place_match_count")
        .drop("latitude", "longitude")
    )


def locate_in_barangays(
    contracts: DataFrame, boundaries: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the number of barangays covering each contract's point, and the barangay if the match is unique."""
    barangays = current_shapes(boundaries).filter(
        F.col("administrative_level").isin(*BARANGAY_LEVELS)
    )
    located = BoundaryGrid.build(barangays, "psgc_code").locate(
        contracts, "psgc_code", "match_count"
    )
    return with_place(located, places).select(
        "contract_id",
        "match_count",
        F.col("psgc_code").alias("barangay_code"),
        F.col("place_name").alias("barangay_name"),
        ancestor_code("psgc_code", TOWN).alias("town_code"),
    )


def suggest_nearest_towns(
    contracts: DataFrame, boundaries: DataFrame, max_degrees: float = 0.1
) -> DataFrame:
    """Return the nearest town within ``max_degrees``, if any, for each contract outside all town boundaries."""
    located = town_grid(boundaries).locate(
        contracts.filter(is_finite_point()), "psgc_code", "towns"
    )
    unmatched = materialize(
        located.filter("towns = 0").select("contract_id", "latitude", "longitude")
    )
    nearest = find_nearest_shape(
        unmatched, town_shapes(boundaries), "psgc_code", max_degrees
    )
    suggested = join_group_aggregates(
        unmatched, nearest, ["latitude", "longitude"], "left"
    )
    return suggested.select("contract_id", "nearest_code", "distance_degrees")


def find_place_mismatches(
    components: DataFrame, boundaries: DataFrame, places: DataFrame
) -> DataFrame:
    """Return components whose reported municipality differs from the matched town's current and former names."""
    reported_name = comparable_text("reported_municipality").alias("reported_name")
    points = components.select(
        "object_id", "contract_id", "latitude", "longitude", reported_name
    )
    place_names = places.select(
        "psgc_code",
        comparable_text("name").alias("located_name"),
        comparable_text("old_name").alias("former_name"),
    )
    located = (
        town_grid(boundaries)
        .locate(points, "psgc_code", "towns")
        .join(place_names, "psgc_code")
    )
    mismatches = located.filter(
        "reported_name not in ('', located_name) and reported_name is distinct from former_name"
    )
    return mismatches.select(
        "object_id", "contract_id", "psgc_code", "located_name", "reported_name"
    ).distinct()


def find_swapped_points(
    contracts: DataFrame, boundaries: DataFrame, places: DataFrame
) -> DataFrame:
    """Return out-of-country contracts that match exactly one town after swapping latitude and longitude."""
    swapped = contracts.filter(flag_outside_country()).select(
        "contract_id",
        F.col("longitude").alias("latitude"),
        F.col("latitude").alias("longitude"),
    )
    located = (
        town_grid(boundaries).locate(swapped, "psgc_code", "towns").filter("towns = 1")
    )
    return with_place(located, places).select(
        *swapped.columns, "psgc_code", "place_name"
    )


@job
def point_to_place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every point in the contract feed's history to the unique town that covers it."""
    return locate_records(
        read_table(spark, data_dir, "contract_records"),
        read_boundaries(spark, data_dir),
    )


@job
def barangay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current contract to its barangay among tens of thousands of boundary shapes."""
    contracts = read_current_contracts(spark, data_dir)
    return locate_in_barangays(
        contracts, read_boundaries(spark, data_dir), read_places(spark, data_dir)
    )


@job
def nearest_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest town for contracts just outside all town boundaries, such as at sea or in a lake."""
    return suggest_nearest_towns(
        read_current_contracts(spark, data_dir), read_boundaries(spark, data_dir)
    )


@job
def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected coordinates and a town for contracts with swapped latitude and longitude."""
    contracts = read_current_contracts(spark, data_dir)
    return find_swapped_points(
        contracts, read_boundaries(spark, data_dir), read_places(spark, data_dir)
    )


@job
def reported_place_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flood components whose coordinates fall in a town other than the reported municipality."""
    components = read_table(spark, data_dir, "flood_components")
    return find_place_mismatches(
        components, read_boundaries(spark, data_dir), read_places(spark, data_dir)
    )
