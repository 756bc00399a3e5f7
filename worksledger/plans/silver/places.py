"""Silver place, population and boundary tables, conformed to current PSGC codes.

The place register is joined without a broadcast hint. Spark broadcasts it while its files are under
the session's auto-broadcast threshold, and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.errors import MissingInputError
from worksledger.functions import first_matching_label
from worksledger.functions.codes import is_valid_code
from worksledger.functions.text import (
    clean_text,
    contains_any,
    is_blank,
    normalize_name,
)
from worksledger.operators.conform import apply_code_overrides, conform_to_master
from worksledger.operators.keys import drop_blank_keys
from worksledger.operators.quality import QualityGate
from worksledger.operators.spatial import BoundaryGrid
from worksledger.plans import layers
from worksledger.plans.silver.candidate import Candidate
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.sources.tables import read_table
from worksledger.sources.warehouse import Warehouse

MATCHED = "MATCHED"
NOT_IN_REGISTER = "NOT_IN_CURRENT_PSGC"


def conform_places(register: DataFrame) -> DataFrame:
    """Clean the register's text columns and add a normalized name for lookups. No rows are dropped."""
    optional_cols = [
        "correspondence_code",
        "old_name",
        "city_classification",
        "income_classification",
        "urban_rural",
    ]
    return register.select(
        "psgc_code",
        F.trim("name").alias("name"),
        F.lower(F.trim("geographic_level")).alias("geographic_level"),
        *[clean_text(name).alias(name) for name in optional_cols],
        "population_2024",
        normalize_name("name").alias("normalized_name"),
        F.col("run_id").alias("source_run_id"),
        "load_ts",
    )


def conform_population(counts: DataFrame, places: DataFrame) -> DataFrame:
    """Enrich census counts with place name and level. Unmatched codes are kept and flagged."""
    return with_place(counts, places).select(
        "psgc_code",
        "place_name",
        F.col("place_level").alias("geographic_level"),
        "population",
        "population_year",
        _match_status(),
        F.col("run_id").alias("source_run_id"),
        "load_ts",
    )


def conform_boundaries(
    shapes: DataFrame, overrides: DataFrame, places: DataFrame
) -> DataFrame:
    """Map each shape to its current code, and look up its name and level in the register."""
    return with_place(apply_code_overrides(shapes, overrides), places).select(
        "psgc_code",
        "source_psgc_code",
        "place_name",
        F.coalesce("place_level", F.lower("administrative_level")).alias(
            "administrative_level"
        ),
        "geometry_json",
        "properties_json",
        "source_psgc_version",
        "source_boundary_version",
        "code_override_reason",
        _match_status(),
        F.col("run_id").alias("source_run_id"),
        "load_ts",
    )


def with_place(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place_name``, ``place_level`` and ``in_master`` by joining on ``psgc_code``."""
    master = places.select("psgc_code", "name", "geographic_level").toDF(
        "psgc_code", "place_name", "place_level"
    )
    return conform_to_master(df, master, "psgc_code")


def current_shapes(boundaries: DataFrame) -> DataFrame:
    """Return the conformed shapes whose code is in the register."""
    return boundaries.filter(F.col("psgc_match_status") == MATCHED)


def town_shapes(boundaries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the conformed shapes of current cities and municipalities, for point-in-polygon matching."""
    return current_shapes(boundaries).filter(
        contains_any("administrative_level", rules.town_levels)
    )


def town_grid(boundaries: DataFrame, rules: Rules = DEFAULT_RULES) -> BoundaryGrid:
    """Build the spatial grid index for matching points to towns.

    Raises ``MissingInputError`` if there are no town shapes, which indicates bad boundary data.
    """
    grid = BoundaryGrid.build(
        town_shapes(boundaries, rules), "psgc_code", rules.map_cells_per_degree
    )
    if not grid.has_shapes:
        raise MissingInputError("no boundary shape is eligible for matching")
    return grid


def build_places_candidate(register: DataFrame) -> Candidate:
    violations = {
        "bad_codes": ~is_valid_code("psgc_code"),
        "empty_names": is_blank("name"),
    }
    return Candidate(
        layers.PLACES,
        conform_places(register),
        QualityGate("psgc_code", violations, register.count()),
    )


def build_population_candidate(counts: DataFrame, places: DataFrame) -> Candidate:
    gate = QualityGate(
        "psgc_code",
        {"negative_counts": F.col("population") < 0},
        counts.count(),
        may_be_blank=True,
    )
    return Candidate(layers.POPULATION, conform_population(counts, places), gate)


def build_boundaries_candidate(
    shapes: DataFrame, overrides: DataFrame, places: DataFrame
) -> Candidate:
    return Candidate(
        layers.BOUNDARIES,
        conform_boundaries(shapes, overrides, places),
        QualityGate(
            "psgc_code",
            {"null_geometry": F.isnull("geometry_json")},
            shapes.count(),
            may_be_blank=True,
        ),
        inputs={
            "code overrides": (
                drop_blank_keys(overrides, "old_psgc_code"),
                QualityGate("old_psgc_code"),
            )
        },
    )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_places(read_table(spark, data_dir, "place_master"))


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    shapes, overrides = (
        read_table(spark, data_dir, name)
        for name in ("boundary_shapes", "code_overrides")
    )
    return conform_boundaries(shapes, overrides, read_places(spark, data_dir))


def _match_status() -> Column:
    return first_matching_label({MATCHED: F.col("in_master")}, NOT_IN_REGISTER).alias(
        "psgc_match_status"
    )


@job
def silver_places(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the place register, and publish it if its codes are valid and unique."""
    candidate = build_places_candidate(read_table(spark, data_dir, "place_master"))
    return candidate.offer(Warehouse(spark, warehouse_dir), Run())


@job
def silver_population(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join census counts to the register, and publish them if codes are unique and no count is negative."""
    candidate = build_population_candidate(
        read_table(spark, data_dir, "population_counts"), read_places(spark, data_dir)
    )
    return candidate.offer(Warehouse(spark, warehouse_dir), Run())


@job
def silver_boundaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map boundary shapes to current codes, and publish them if the resulting codes are unique."""
    shapes, overrides = (
        read_table(spark, data_dir, name)
        for name in ("boundary_shapes", "code_overrides")
    )
    candidate = build_boundaries_candidate(
        shapes, overrides, read_places(spark, data_dir)
    )
    return candidate.offer(Warehouse(spark, warehouse_dir), Run())
