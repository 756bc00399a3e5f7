"""Profiling, adjacency, overlap detection, repair and simplification of boundary shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import geometry, let
from worksledger.functions.text import contains_any
from worksledger.operators.frames import with_computed
from worksledger.operators.overlay import compute_overlap_areas
from worksledger.operators.repair import find_invalid_shapes, repair_polygons
from worksledger.operators.simplify import simplified_ring_indexes
from worksledger.operators.spatial import (
    BoundaryGrid,
    distinct_shapes,
    parse_shape_edges,
)
from worksledger.plans.silver.places import read_boundaries, town_shapes
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table


def profile_shapes(shapes: DataFrame) -> DataFrame:
    """Return each shape's counts, bounding box and area. Shapes without polygons get zeros and null bounds."""

    def drop_empty(items: Column) -> Column:
        return F.filter(items, lambda item: F.size(item) > 0)

    def profile_ring(ring: Column, index: Column) -> Column:
        return let(
            F.filter(geometry.ring_edges(ring), geometry.has_length),
            lambda edges: F.struct(
                geometry.is_open(ring).cast("int").alias("open"),
                F.size(edges).alias("edges"),
                (
                    geometry.enclosed_area(edges) * F.when(index == 0, 1).otherwise(-1)
                ).alias("area"),
            ),
        )

    def sum_over_rings(field: str, data_type: str) -> Column:
        return F.aggregate(
            f"rings.{field}", F.lit(0).cast(data_type), lambda acc, value: acc + value
        )

    polygons = F.coalesce(
        drop_empty(F.transform(geometry.parse_polygons("geometry_json"), drop_empty)),
        F.array(),
    )
    parsed = with_computed(
        distinct_shapes(shapes, "source_feature_id"), "polygons", polygons
    )
    ring_stats = F.flatten(
        F.transform("polygons", lambda polygon: F.transform(polygon, profile_ring))
    )
    positions = F.flatten(F.flatten("polygons"))
    xs = F.transform(positions, lambda pos: pos[0])
    ys = F.transform(positions, lambda pos: pos[1])
    return with_computed(parsed, "rings", ring_stats).select(
        "source_feature_id",
        F.size("polygons").alias("polygon_count"),
        (F.size("rings") - F.size("polygons")).alias("hole_count"),
        sum_over_rings("open", "int").alias("open_rings"),
        sum_over_rings("edges", "bigint").alias("edge_count"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
        F.round(sum_over_rings("area", "double"), 9).alias("area_sq_degrees"),
    )


def find_neighbours(shapes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return pairs of places at the same administrative level that share edges, with the shared border length."""
    level = F.lower(F.trim("administrative_level"))
    normalized = shapes.filter(F.isnotnull("psgc_code")).withColumn(
        "shape_level",
        F.when(contains_any(level, rules.town_levels), "town").otherwise(level),
    )
    edges = parse_shape_edges(
        distinct_shapes(normalized, "shape_level", "psgc_code"),
        "shape_level",
        "psgc_code",
    )
    edge_keys = ["shape_level", "x1", "y1", "x2", "y2"]
    segments = edges.filter(geometry.has_length("edge")).select(
        "shape_level", "edge.*", "psgc_code"
    )
    segments = materialize(segments.distinct())
    shared = (
        segments.toDF(*edge_keys, "code_a")
        .join(segments.toDF(*edge_keys, "code_b"), edge_keys)
        .filter("code_a < code_b")
    )
    return shared.groupBy("shape_level", "code_a", "code_b").agg(
        F.count("*").alias("shared_edges"),
        F.sum(geometry.edge_length(F.struct("x1", "y1", "x2", "y2"))).alias(
            "border_degrees"
        ),
    )


def find_overlaps(shapes: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Return pairs of codes whose shapes overlap, with the intersection area in square degrees."""
    grid = BoundaryGrid.build(shapes, "psgc_code", cells_per_degree)
    return compute_overlap_areas(grid).withColumnRenamed("area", "overlap_sq_degrees")


def repair_shapes(shapes: DataFrame) -> DataFrame:
    """Return valid GeoJSON for each shape with non-zero area; ``repaired`` flags shapes whose rings changed.

    Only invalid shapes are rebuilt. Valid shapes keep their original GeoJSON string.
    """
    key = "source_feature_id"
    polygons = F.col("polygons")
    originals = distinct_shapes(shapes, key, "psgc_code")
    parsed = with_computed(
        originals, "polygons", geometry.parse_polygons("geometry_json")
    )
    parsed = materialize(parsed.filter(F.array_size(polygons) > 0))
    invalid_keys = materialize(find_invalid_shapes(parsed, key))
    invalid = parsed.join(invalid_keys, key, "left_semi")

    def to_geojson(geometry_type: str, coordinates: Column) -> Column:
        return F.to_json(
            F.struct(
                F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
            )
        )

    geojson = F.when(
        F.size(polygons) == 1, to_geojson("Polygon", polygons[0])
    ).otherwise(to_geojson("MultiPolygon", polygons))
    rebuilt = (
        materialize(repair_polygons(invalid, key))
        .filter(F.size(polygons) > 0)
        .withColumn("geometry_json", geojson)
    )
    repaired = invalid.select(key, "psgc_code", polygons.alias("given")).join(
        rebuilt, key
    )
    valid = parsed.join(invalid_keys, key, "left_anti").withColumns(
        {"repaired": F.lit(False), "lost_holes": F.lit(0)}
    )
    return valid.unionByName(
        repaired.withColumn("repaired", polygons != F.col("given")).drop("given")
    ).select(
        key,
        "psgc_code",
        "repaired",
        F.size(polygons).alias("polygon_count"),
        "lost_holes",
        "geometry_json",
    )


def simplify_shapes(shapes: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Close and simplify each ring, deviating from the original by at most ``tolerance`` degrees."""
    polygons = F.posexplode(geometry.parse_polygons("geometry_json")).alias(
        "polygon_index", "polygon"
    )
    rings = (
        distinct_shapes(shapes, "source_feature_id")
        .select("source_feature_id", polygons)
        .select(
            "source_feature_id",
            "polygon_index",
            F.posexplode("polygon").alias("ring_index", "given"),
        )
        .filter(F.size("given") > 0)
    )
    raw_ring, ring = F.col("given"), F.col("ring")
    closed_ring = F.when(
        geometry.is_open(raw_ring), F.array_append(raw_ring, raw_ring[0])
    ).otherwise(raw_ring)
    rings = with_computed(
        rings,
        "ring",
        F.transform(closed_ring, lambda position: F.slice(position, 1, 2)),
    )
    return rings.withColumn("kept", simplified_ring_indexes(ring, tolerance)).select(
        "source_feature_id",
        "polygon_index",
        "ring_index",
        F.size(ring).alias("positions_before"),
        F.size("kept").alias("positions_after"),
        F.to_json(F.transform("kept", lambda index: ring[index])).alias("ring_json"),
    )


@job
def boundary_geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the polygons, holes, edges, bounding box and area of every boundary to detect invalid geometry."""
    return profile_shapes(read_table(spark, data_dir, "boundary_shapes"))


@job
def boundary_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List adjacent places at each administrative level, with the length of their shared border."""
    return find_neighbours(read_table(spark, data_dir, "boundary_shapes"))


@job
def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlaps between town boundaries, where point matches are ambiguous."""
    return find_overlaps(town_shapes(read_boundaries(spark, data_dir)))


@job
def boundary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair self-intersecting, unclosed and otherwise invalid shapes, and drop empty ones."""
    return repair_shapes(read_table(spark, data_dir, "boundary_shapes"))


@job
def boundary_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify every boundary ring with a tolerance of 0.002 degrees to reduce map size."""
    return simplify_shapes(read_table(spark, data_dir, "boundary_shapes"))
