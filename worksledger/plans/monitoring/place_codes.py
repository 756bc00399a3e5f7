"""Reconciliation of the PSGC register, census counts, boundary shapes and code overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.codes import parent_code
from worksledger.functions.numbers import coalesce_zero
from worksledger.operators.conform import (
    apply_code_overrides,
    deduplicate_overrides,
    conform_to_master,
)
from worksledger.operators.graph import resolve_chains
from worksledger.plans.silver.places import read_places
from worksledger.sources.tables import read_table


def reconcile_population(census_counts: DataFrame, places: DataFrame) -> DataFrame:
    """Compare each census count with the sum over its child places and with the population in the register."""
    child_totals = census_counts.groupBy(
        parent_code("psgc_code").alias("psgc_code")
    ).agg(
        F.count("*").alias("child_count"),
        F.sum("population").alias("children_population"),
    )
    register = places.select(
        "psgc_code", F.col("population_2024").alias("register_population")
    )
    return (
        census_counts.join(child_totals, "psgc_code", "left")
        .join(register, "psgc_code", "left")
        .select(
            "psgc_code",
            "population",
            coalesce_zero("child_count").alias("child_count"),
            "children_population",
            (F.col("population") - F.col("children_population")).alias("children_gap"),
            "register_population",
            (F.col("population") - F.col("register_population")).alias("register_gap"),
        )
    )


def find_coverage_gaps(
    shapes: DataFrame, overrides: DataFrame, places: DataFrame
) -> DataFrame:
    """Return codes that don't have exactly one place and one shape after overrides are applied."""
    remapped_shapes = apply_code_overrides(
        shapes.filter(F.isnotnull("psgc_code")), overrides
    )
    shape_counts = remapped_shapes.groupBy("psgc_code").agg(
        F.count_distinct("source_feature_id").alias("shapes")
    )
    problem = first_matching_label(
        {
            "NO_SHAPE": F.isnull("shapes"),
            "NO_PLACE": F.isnull("geographic_level"),
            "SEVERAL_SHAPES": F.col("shapes") > 1,
        }
    )
    return (
        shape_counts.join(places, "psgc_code", "full")
        .filter(problem.isNotNull())
        .select(
            "psgc_code",
            problem.alias("problem"),
            coalesce_zero("shapes").alias("shape_count"),
            F.col("geographic_level").alias("place_level"),
        )
    )


def resolve_override_chains(overrides: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve each retired code's override chain to a current place, an unknown code or a cycle."""
    successors = (
        deduplicate_overrides(overrides)
        .select("old_psgc_code", "current_psgc_code")
        .toDF("node", "successor")
    )
    resolved = conform_to_master(
        resolve_chains(successors),
        places.select(F.col("psgc_code").alias("end")),
        "end",
    )
    return resolved.select(
        F.col("node").alias("old_psgc_code"),
        F.col("end").alias("final_code"),
        F.col("hops").cast("int").alias("hops"),
        first_matching_label(
            {"LOOP": F.isnull("end"), "RESOLVED": F.col("in_master")}, "UNKNOWN_CODE"
        ).alias("outcome"),
    )


@job
def population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each census count differs from the sum over its child places and from the register."""
    return reconcile_population(
        read_table(spark, data_dir, "population_counts"), read_places(spark, data_dir)
    )


@job
def boundary_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places without a shape and shapes without a place as candidates for new overrides."""
    shapes, overrides = (
        read_table(spark, data_dir, name)
        for name in ("boundary_shapes", "code_overrides")
    )
    return find_coverage_gaps(shapes, overrides, read_places(spark, data_dir))


@job
def override_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve code overrides transitively to detect cycles and chains that a single hop leaves unresolved."""
    return resolve_override_chains(
        read_table(spark, data_dir, "code_overrides"), read_places(spark, data_dir)
    )
