"""Supporting evidence and impact analysis for each code override."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import money_sum, coalesce_zero
from worksledger.functions.text import has_text
from worksledger.operators.conform import conform_to_master
from worksledger.operators.keys import drop_blank_keys, first_per_key
from worksledger.operators.spatial import BoundaryGrid
from worksledger.plans.silver.contracts import read_merged_contracts
from worksledger.plans.silver.places import conform_boundaries, read_places, town_shapes
from worksledger.sources.tables import read_table

OLD_CODE_COLUMN = "old_psgc_code"
DECISION_COLUMNS = ["current_psgc_code", "reason", "source_reference"]


def build_override_report(
    overrides: DataFrame, places: DataFrame, shapes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return one row per overridden code: citation, register status of both codes, and affected shapes and projects.

    A project counts toward every old code with a town shape covering its point. Unused overrides get zeros.
    """
    keyed_overrides = drop_blank_keys(overrides, OLD_CODE_COLUMN)
    evidence = first_per_key(
        keyed_overrides,
        [OLD_CODE_COLUMN],
        [F.asc_nulls_last(name) for name in DECISION_COLUMNS],
    )
    evidence = evidence.join(
        keyed_overrides.groupBy(OLD_CODE_COLUMN).agg(
            F.count("*").alias("override_rows")
        ),
        OLD_CODE_COLUMN,
    )
    for code_column, flag_column in (
        (OLD_CODE_COLUMN, "old_in_register"),
        ("current_psgc_code", "current_in_register"),
    ):
        register = places.select(F.col("psgc_code").alias(code_column))
        evidence = conform_to_master(evidence, register, code_column).withColumnRenamed(
            "in_master", flag_column
        )

    affected_shapes = shapes.join(
        keyed_overrides.select(F.col(OLD_CODE_COLUMN).alias("psgc_code")),
        "psgc_code",
        "left_semi",
    )
    shape_counts = affected_shapes.groupBy(
        F.col("psgc_code").alias(OLD_CODE_COLUMN)
    ).agg(F.count_distinct("source_feature_id").alias("shapes"))
    grid = BoundaryGrid.build(
        town_shapes(conform_boundaries(affected_shapes, overrides, places)),
        "source_psgc_code",
    )
    affected_projects = grid.covering(contracts, "codes").select(
        F.explode("codes").alias(OLD_CODE_COLUMN), "reported_budget"
    )
    project_totals = affected_projects.groupBy(OLD_CODE_COLUMN).agg(
        F.count("*").alias("projects"), money_sum("reported_budget").alias("budget")
    )
    return (
        evidence.join(shape_counts, OLD_CODE_COLUMN, "left")
        .join(project_totals, OLD_CODE_COLUMN, "left")
        .select(
            OLD_CODE_COLUMN,
            *DECISION_COLUMNS,
            "override_rows",
            has_text("source_reference").alias("cited"),
            "old_in_register",
            "current_in_register",
            coalesce_zero("shapes").alias("shapes"),
            coalesce_zero("projects").alias("projects"),
            coalesce_zero("budget").alias("reported_budget"),
        )
    )


@job
def override_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code override's citation, register status and affected projects."""
    overrides, shapes = (
        read_table(spark, data_dir, name)
        for name in ("code_overrides", "boundary_shapes")
    )
    return build_override_report(
        overrides,
        read_places(spark, data_dir),
        shapes,
        read_merged_contracts(spark, data_dir),
    )
