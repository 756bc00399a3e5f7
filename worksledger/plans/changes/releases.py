"""Impact analysis for newly landed national releases before they are adopted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.text import comparable_text
from worksledger.plans.bronze.files import prepare_boundaries, prepare_places
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.plans.silver.places import (
    conform_boundaries,
    read_boundaries,
    read_places,
    town_grid,
)
from worksledger.run import Run
from worksledger.sources.landing import RELEASE, open_landing
from worksledger.sources.tables import read_table


def compare_registers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the codes that were added, removed, moved to another level or renamed.

    ``new`` holds loaded workbook rows and is deduplicated to the first row per code. The comparison
    ignores differences in case and spacing.
    """
    name = comparable_text("name")
    level = comparable_text("geographic_level")
    before = old.select(
        "psgc_code", name.alias("name_before"), level.alias("level_before")
    )
    source_order = F.struct("file_path", "source_row_number")
    after = new.groupBy("psgc_code").agg(
        F.min_by(name, source_order).alias("name_after"),
        F.min_by(level, source_order).alias("level_after"),
    )
    change_type = first_matching_label(
        {
            "ADDED": F.isnull("name_before"),
            "REMOVED": F.isnull("name_after"),
            "LEVEL_CHANGED": F.col("level_before") != F.col("level_after"),
            "RENAMED": F.col("name_before") != F.col("name_after"),
        }
    )
    return (
        before.join(after, "psgc_code", "full")
        .select(
            "psgc_code",
            change_type.alias("change_type"),
            "name_before",
            "name_after",
            "level_before",
            "level_after",
        )
        .filter(F.isnotnull("change_type"))
    )


def compare_town_assignments(
    contracts: DataFrame, old_boundaries: DataFrame, new_boundaries: DataFrame
) -> DataFrame:
    """Return contracts that gain, lose or change their town assignment under the new boundaries."""
    points = contracts.select("contract_id", "latitude", "longitude")
    points = town_grid(old_boundaries).locate(points, "old_code", "old_match_count")
    points = town_grid(new_boundaries).locate(points, "new_code", "new_match_count")
    change_type = first_matching_label(
        {"GAINED": F.isnull("old_code"), "LOST": F.isnull("new_code")}, "MOVED"
    )
    return points.filter(~F.col("old_code").eqNullSafe(F.col("new_code"))).select(
        "contract_id",
        "old_code",
        "new_code",
        "old_match_count",
        "new_match_count",
        change_type.alias("change_type"),
    )


@job
def place_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the newly landed place register with the current one to identify required code overrides."""
    landed = prepare_places(open_landing(spark, data_dir, [RELEASE]), Run()).rows
    return compare_registers(read_table(spark, data_dir, "place_master"), landed)


@job
def boundary_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contracts whose town assignment would change under the newly landed boundaries."""
    landed = prepare_boundaries(open_landing(spark, data_dir, [RELEASE]), Run()).rows
    new_boundaries = conform_boundaries(
        landed,
        read_table(spark, data_dir, "code_overrides"),
        read_places(spark, data_dir),
    )
    return compare_town_assignments(
        read_current_contracts(spark, data_dir),
        read_boundaries(spark, data_dir),
        new_boundaries,
    )
