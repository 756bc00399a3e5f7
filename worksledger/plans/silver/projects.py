"""The project table: all contracts from both feeds, matched to towns, with data quality flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label, flags
from worksledger.operators.quality import QualityGate
from worksledger.plans import layers
from worksledger.plans.silver.candidate import Candidate
from worksledger.plans.silver.contracts import (
    count_expected_contracts,
    merge_feeds,
    read_feeds,
    read_merged_contracts,
)
from worksledger.plans.silver.places import (
    MATCHED,
    NOT_IN_REGISTER,
    read_boundaries,
    read_places,
    town_grid,
    with_place,
)
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.sources.warehouse import Warehouse


def review_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the data quality flag expressions, keyed by their column name in the project table."""
    return {
        "amount_paid_zero_flag": flags.flag_zero("amount_paid"),
        "progress_out_of_range_flag": flags.flag_out_of_range(
            "progress", rules.progress_range
        ),
        "coordinate_outside_philippines_flag": flags.flag_outside_country(rules),
        "amount_paid_over_budget_flag": flags.flag_exceeds(
            "amount_paid", "reported_budget"
        ),
    }


def unmatched_reason() -> Column:
    """Return the reason the spatial join found no unique town for a point, or null if it found one."""
    return first_matching_label(
        {
            "NO_COORDINATES": ~flags.has_coordinates(),
            "AMBIGUOUS_BOUNDARY": F.col("place_match_count") > 1,
            "NO_BOUNDARY_MATCH": F.col("place_match_count") == 0,
        }
    )


def match_projects_to_towns(
    contracts: DataFrame,
    boundaries: DataFrame,
    places: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add each merged contract's town, match status and review flags. No rows are dropped or corrected."""
    located = town_grid(boundaries, rules).locate(
        contracts, "psgc_code", "place_match_count"
    )
    status = F.coalesce(
        unmatched_reason(),
        first_matching_label({MATCHED: F.col("in_master")}, NOT_IN_REGISTER),
    )
    return with_place(located, places).select(
        *contracts.columns,
        "psgc_code",
        "place_name",
        "place_level",
        status.alias("psgc_match_status"),
        *[flag.alias(name) for name, flag in review_flags(rules).items()],
    )


def build_projects_candidate(
    records: DataFrame,
    components: DataFrame,
    boundaries: DataFrame,
    places: DataFrame,
    run: Run,
    rules: Rules = DEFAULT_RULES,
) -> Candidate:
    """Build the project table candidate from the two Bronze feeds and the Silver boundaries and places."""
    projects = match_projects_to_towns(
        merge_feeds(records, components, rules, verify_ids=True),
        boundaries,
        places,
        rules,
    )
    return Candidate(
        layers.PROJECTS,
        projects.withColumns(
            {
                "silver_load_ts": F.lit(run.started_at),
                "silver_run_id": F.lit(run.run_id),
            }
        ),
        QualityGate(
            "contract_id", expected_rows=count_expected_contracts(records, components)
        ),
    )


def read_projects_candidate(spark: SparkSession, data_dir: str, run: Run) -> Candidate:
    inputs = (
        *read_feeds(spark, data_dir),
        read_boundaries(spark, data_dir),
        read_places(spark, data_dir),
    )
    return build_projects_candidate(*inputs, run)


def read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects without materializing them, so reports benefit from column pruning."""
    return match_projects_to_towns(
        read_merged_contracts(spark, data_dir),
        read_boundaries(spark, data_dir),
        read_places(spark, data_dir),
    )


@job
def silver_projects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge both feeds, match each contract to a city or municipality, add review flags, and publish."""
    run = Run()
    projects = read_projects_candidate(spark, data_dir, run).publish(
        Warehouse(spark, warehouse_dir), run
    )
    return projects.drop("silver_load_ts", "silver_run_id")
