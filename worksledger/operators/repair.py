"""Detect invalid polygon geometry and rebuild it as valid polygons covering the same area.

The area is defined as in point-in-polygon matching: the union of the even-odd interiors of a shape's
polygons. Grid joins split edges at their intersections and identify the segments that separate
interior from exterior. Only ring assembly runs in Python, one shape at a time.
"""

from __future__ import annotations

import cmath
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.functions import geometry, let
from worksledger.functions.geometry import edge_ends, side_of
from worksledger.operators.spatial import CELL_KEYS, explode_edges, with_edge_cells
from worksledger.scratch import materialize

# A vertex within SNAP_DEGREES of an edge is treated as lying on it. Intersection points are rounded to a
# slightly finer precision, so that three edges through one point yield the same coordinates.
SNAP_DEGREES, CROSSING_DECIMALS = 1e-9, 10

_EDGE_ID = ["polygon_index", "edge_index"]


def find_invalid_shapes(
    shapes: DataFrame, key: str, cells_per_degree: int = 16
) -> DataFrame:
    """Return the unique ``key`` of each shape whose ``polygons`` may be invalid, using only built-in functions.

    Valid rings are closed, correctly oriented, correctly nested as shells or holes, share no vertices,
    and have no edge intersections except between consecutive edges at their common endpoint.
    """
    edges = explode_edges(shapes, key).filter(geometry.has_length("edge"))
    intersections = _candidate_edge_pairs(edges, key, cells_per_degree).filter(
        F.exists(_intersection_points(), F.isnotnull)
    )
    return (
        shapes.filter(~_is_well_formed())
        .select(key)
        .union(intersections.select(key))
        .distinct()
    )


def repair_polygons(
    shapes: DataFrame, key: str, cells_per_degree: int = 16
) -> DataFrame:
    """Return valid ``polygons`` for each shape, dropping shapes with no area. ``key`` must be unique.

    Rings are closed and simple, with counterclockwise shells and clockwise holes. ``lost_holes``
    counts the holes dropped because rounding left them outside every shell.
    """
    edges = materialize(explode_edges(shapes, key).filter(geometry.has_length("edge")))
    segments = materialize(_split_edges(edges, key, cells_per_degree))
    boundary_edges = _extract_boundary_edges(segments, key, cells_per_degree)

    @F.arrow_udf("struct<polygons:array<array<array<array<double>>>>,lost_holes:int>")
    def assemble_polygons_udf(outlines: pa.Array) -> pa.Array:
        edge_lists = (
            np.array(outline.values).view(complex).reshape(-1, 2).tolist()
            for outline in outlines
        )
        polygons_type = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
        return pa.array(
            map(_assemble_polygons, edge_lists),
            pa.struct({"polygons": polygons_type, "lost_holes": pa.int32()}),
        )

    sorted_edges = F.sort_array(
        F.collect_list(F.struct("source", F.array(*edge_ends("edge")).alias("ends")))
    )
    outlines_df = boundary_edges.groupBy(key).agg(
        F.flatten(sorted_edges["ends"]).alias("outline")
    )
    return outlines_df.select(
        key, assemble_polygons_udf("outline").alias("rebuilt")
    ).select(key, "rebuilt.*")


def _is_well_formed() -> Column:
    """Check ``polygons`` against every validity rule except edge intersections.

    Assuming no edges intersect, a single vertex is enough to test a ring's containment.
    """
    polygons = F.col("polygons")

    def remove_at(items: Column, index: Column) -> Column:
        return F.filter(items, lambda _, i: i != index)

    def contains_ring(rings: Column, ring: Column) -> Column:
        return geometry.covers(geometry.polygon_edges(rings), ring[0][0], ring[0][1])

    def is_valid_ring(
        polygon: Column, polygon_index: Column, ring: Column, ring_index: Column
    ) -> Column:
        area = let(geometry.ring_edges(ring), geometry.signed_area)
        is_nested = contains_ring(remove_at(polygon, ring_index), ring)
        is_outside_others = ~F.exists(
            remove_at(polygons, polygon_index), lambda other: contains_ring(other, ring)
        )
        return (
            F.when(
                (F.size(ring) < 4)
                | F.exists(ring, lambda position: F.size(position) != 2),
                False,
            )
            .when(geometry.is_open(ring), False)
            .when(ring_index == 0, (area > 0) & ~is_nested & is_outside_others)
            .otherwise((area < 0) & is_nested)
        )

    def is_valid_polygon(polygon: Column, polygon_index: Column) -> Column:
        return F.array_min(
            F.transform(
                polygon, lambda ring, i: is_valid_ring(polygon, polygon_index, ring, i)
            )
        )

    position_hashes = F.transform(
        F.flatten(F.flatten(polygons)), lambda position: F.xxhash64(position)
    )
    duplicate_count = let(
        position_hashes,
        lambda hashes: F.size(hashes) - F.size(F.array_distinct(hashes)),
    )
    all_valid = F.forall(
        F.transform(polygons, is_valid_polygon), lambda is_valid: is_valid
    )
    return F.coalesce(
        all_valid & (duplicate_count == F.size(F.flatten(polygons))), F.lit(False)
    )


def _candidate_edge_pairs(
    edges: DataFrame, key: str, cells_per_degree: int
) -> DataFrame:
    """Pair each ``edge`` with every ``other`` edge of its shape that it may intersect.

    The result is materialized so that the exact intersection test only runs on these candidates.
    """
    cell_edges = with_edge_cells(edges, cells_per_degree, SNAP_DEGREES)
    other_edges = cell_edges.select(key, *CELL_KEYS, F.col("edge").alias("other"))
    return materialize(
        cell_edges.join(other_edges, [key, *CELL_KEYS]).filter(_may_intersect())
    )


def _split_edges(edges: DataFrame, key: str, cells_per_degree: int) -> DataFrame:
    """Split edges at every intersection within a shape. Duplicate segments in a polygon cancel in pairs."""
    x1, y1, x2, y2 = edge_ends("edge")
    candidates = _candidate_edge_pairs(edges, key, cells_per_degree)
    intersections = candidates.select(
        key, *_EDGE_ID, F.explode(_intersection_points()).alias("cut")
    )
    split_points = (
        intersections.filter(F.isnotnull("cut"))
        .groupBy(key, *_EDGE_ID)
        .agg(F.collect_set("cut").alias("cuts"))
    )

    def make_vertex(x: Column, y: Column) -> Column:
        return F.struct(
            F.hypot(x - x1, y - y1).alias("along"), x.alias("x"), y.alias("y")
        )

    def build_segments(vertices: Column) -> Column:
        starts = F.array_prepend(vertices, make_vertex(x1, y1))
        ends = F.array_append(vertices, make_vertex(x2, y2))
        return F.zip_with(
            starts,
            ends,
            lambda a, b: geometry.make_edge(a["x"], a["y"], b["x"], b["y"]),
        )

    vertices = F.sort_array(
        F.transform("cuts", lambda point: make_vertex(point[0], point[1]))
    )
    segments = F.coalesce(
        F.transform(let(vertices, build_segments), geometry.upward), F.array("edge")
    )
    return (
        edges.join(split_points, [key, *_EDGE_ID], "left")
        .select(key, *_EDGE_ID, F.inline(segments))
        .groupBy(key, "polygon_index", "x1", "y1", "x2", "y2")
        .agg(F.min("edge_index").alias("edge_index"), F.count("*").alias("drawn"))
        .filter("drawn % 2 = 1 and (x1 != x2 or y1 != y2)")
        .select(key, *_EDGE_ID, F.struct("x1", "y1", "x2", "y2").alias("edge"))
    )


def _is_endpoint(x: Column, y: Column) -> Column:
    x1, y1, x2, y2 = edge_ends("edge")
    return ((x == x1) & (y == y1)) | ((x == x2) & (y == y2))


def _may_intersect() -> Column:
    """Cheaply rule out edges with disjoint bounding boxes, and non-collinear edges that share an endpoint."""
    x1, y1, x2, y2 = edge_ends("edge")
    u1, v1, u2, v2 = edge_ends("other")
    bbox_gap = F.greatest(
        v1 - y2,
        y1 - v2,
        F.least(u1, u2) - F.greatest(x1, x2),
        F.least(x1, x2) - F.greatest(u1, u2),
    )
    shares_endpoint = _is_endpoint(u1, v1) | _is_endpoint(u2, v2)
    cross_product = F.abs((x2 - x1) * (v2 - v1) - (y2 - y1) * (u2 - u1))
    non_collinear = cross_product > SNAP_DEGREES * geometry.edge_length("edge")
    return (
        (bbox_gap <= SNAP_DEGREES)
        & ~(shares_endpoint & non_collinear)
        & (F.col("edge") != F.col("other"))
    )


def _intersection_points() -> Column:
    """Return three nullable points where ``other`` meets the interior of ``edge``: its endpoints and a crossing."""
    edge, other = F.col("edge"), F.col("other")
    _, y1, _, y2 = edge_ends(edge)
    u1, v1, u2, v2 = edge_ends(other)

    def touch_point(x: Column, y: Column) -> Column:
        return F.when(
            ~_is_endpoint(x, y)
            & (geometry.distance_to_edge(edge, x, y) <= SNAP_DEGREES),
            F.array(x, y),
        )

    def is_straddled(line: Column, segment: Column) -> Column:
        a1, b1, a2, b2 = edge_ends(segment)
        sides = (side_of(line, a1, b1), side_of(line, a2, b2))
        tolerance = SNAP_DEGREES * geometry.edge_length(line)
        return (F.least(*sides) < -tolerance) & (F.greatest(*sides) > tolerance)

    # Interpolate along whichever edge sorts first, so that both edges get exactly the same point.
    a1, b1, a2, b2 = edge_ends(F.least(edge, other))
    start_side = side_of(F.greatest(edge, other), a1, b1)
    end_side = side_of(F.greatest(edge, other), a2, b2)
    fraction = start_side / (start_side - end_side)
    x, y = (
        F.round(start + fraction * (end - start), CROSSING_DECIMALS)
        for start, end in ((a1, a2), (b1, b2))
    )
    crossing = F.array(x, geometry.clamp(y, F.greatest(y1, v1), F.least(y2, v2)))
    return F.array(
        touch_point(u1, v1),
        touch_point(u2, v2),
        F.when(is_straddled(edge, other) & is_straddled(other, edge), crossing),
    )


def _extract_boundary_edges(
    segments: DataFrame, key: str, cells_per_degree: int
) -> DataFrame:
    """Return the segments with the shape's interior on exactly one side, oriented so it is on their left.

    Ray casting from a segment's midpoint finds the polygons covering its east side, or its north side
    if it is horizontal. Crossing the segment flips the parity of only the polygons it belongs to.
    """
    x1, y1, x2, y2 = edge_ends("edge")
    _, v1, _, v2 = edge_ends("other")
    mid_x, mid_y = (x1 + x2) / 2, (y1 + y2) / 2
    other_edges = segments.select(
        key, F.col("polygon_index").alias("owner"), F.col("edge").alias("other")
    )
    other_edges = other_edges.withColumn(
        "cell_y", F.explode(geometry.grid_span(v1, v2, cells_per_degree))
    )
    is_same_edge = F.col("edge") == F.col("other")
    segment_keys = [key, *_EDGE_ID, "x1", "y1", "x2", "y2"]
    sides_df = (
        segments.withColumn("cell_y", geometry.grid_cell(mid_y, cells_per_degree))
        .join(other_edges, [key, "cell_y"])
        .filter(
            is_same_edge
            | ((v1 <= mid_y) & (mid_y < v2) & (side_of("other", mid_x, mid_y) > 0))
        )
        .select("*", "edge.*")
        .groupBy(*segment_keys, "cell_y", "owner")
        .agg(
            (F.count_if(~is_same_edge) % 2).alias("near"),
            (F.count("*") % 2).alias("far"),
        )
        .groupBy(key, "cell_y", "x1", "y1", "x2", "y2")
        .agg(
            F.max("near").alias("near"),
            F.max("far").alias("far"),
            F.min(
                F.shiftleft(F.col("polygon_index").cast("bigint"), 32)
                + F.col("edge_index")
            ).alias("source"),
        )
        .withColumn("edge", F.struct("x1", "y1", "x2", "y2"))
    )
    interior_on_left = F.when(y1 == y2, F.col("near")).otherwise(F.col("far")) == 1
    oriented_edge = F.when(interior_on_left, F.col("edge")).otherwise(
        geometry.reverse_edge("edge")
    )
    return sides_df.filter("near != far").select(
        key, "source", oriented_edge.alias("edge")
    )


def _assemble_polygons(edges: list[list[complex]]) -> tuple[list, int]:
    """Build polygons from boundary edges, assigning each hole to its smallest enclosing shell.

    Return the polygons and the number of holes with no enclosing shell.
    """
    rings = [(_signed_area(ring), ring) for ring in _trace_rings(edges)]
    polygons = [[ring] for area, ring in rings if area > 0]
    orphan_holes = []
    for hole in (ring for area, ring in rings if area < 0):
        enclosing_polygons = [
            polygon
            for polygon in polygons
            if _contains_point(polygon[0], (hole[0] + hole[1]) / 2)
        ]
        min(
            enclosing_polygons,
            key=lambda polygon: _signed_area(polygon[0]),
            default=orphan_holes,
        ).append(hole)
    return [
        [[[point.real, point.imag] for point in ring] for ring in polygon]
        for polygon in polygons
    ], len(orphan_holes)


def _trace_rings(edges: list[list[complex]]) -> Iterator[list[complex]]:
    """Traverse the edges, taking the leftmost turn at each vertex, and yield each ring as it closes."""
    successors = defaultdict(list)
    unvisited = set(map(tuple, edges))
    for start, end in edges:
        successors[start].append(end)
    for start, end in edges:
        path = {start: 0}
        while (start, end) in unvisited:
            unvisited.remove((start, end))
            if end in path:
                cycle = [path.popitem()[0] for _ in range(len(path) - path[end])]
                yield [*reversed(cycle), end]
            path[end] = len(path)
            start, end = end, max(
                successors[end],
                key=lambda vertex: cmath.phase((vertex - end) / (end - start)),
                default=end,
            )


def _signed_area(ring: list[complex]) -> float:
    return (
        sum(((a - ring[0]).conjugate() * (b - ring[0])).imag for a, b in pairwise(ring))
        / 2
    )


def _contains_point(ring: list[complex], point: complex) -> bool:
    winding_angle = sum(
        cmath.phase((b - point) * (a - point).conjugate()) for a, b in pairwise(ring)
    )
    return abs(winding_angle) > cmath.pi
