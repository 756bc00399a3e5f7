"""Planar geometry on GeoJSON (x is longitude) and great-circle distances.

A position is ``array<double>``, a ring is an array of positions, and a polygon is an array of rings
with the exterior ring first. An edge is ``struct<x1, y1, x2, y2>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column, let
from worksledger.functions.casts import is_finite

EARTH_RADIUS_METRES = 6_371_000.0

# Coordinates are clamped to this limit so that an outlier vertex cannot explode the number of grid cells.
GRID_LIMIT_DEGREES = 360.0


def parse_polygons(geojson: ColumnOrName) -> Column:
    """Parse a Polygon or MultiPolygon into an array of polygons. Return null for other types or malformed input."""
    geojson = as_column(geojson)

    def parse_coordinates(schema: str) -> Column:
        return F.from_json(
            geojson, f"coordinates {schema}", {"allowSingleQuotes": "false"}
        )["coordinates"]

    def is_valid_position(position: Column) -> Column:
        return F.coalesce(
            is_finite(F.get(position, 0) + F.get(position, 1)), F.lit(False)
        )

    # Wrap the JSON in brackets so that trailing text is a syntax error instead of being ignored.
    geometry_type = F.get_json_object(
        F.concat(F.lit("["), geojson, F.lit("]")), "$[0].type"
    )
    polygon_schema = "array<array<array<double>>>"
    parsed = F.when(
        geometry_type == "Polygon", F.array(parse_coordinates(polygon_schema))
    ).when(
        geometry_type == "MultiPolygon", parse_coordinates(f"array<{polygon_schema}>")
    )
    return let(
        parsed,
        lambda polygons: F.when(
            F.forall(F.flatten(F.flatten(polygons)), is_valid_position), polygons
        ),
    )


def is_open(ring: Column) -> Column:
    """Return true if the first and last positions of a non-empty ring differ."""
    first, last = ring[0], F.element_at(ring, -1)
    return (first[0] != last[0]) | (first[1] != last[1])


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges in vertex order, including a closing edge that may have zero length."""

    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        return make_edge(start[0], start[1], end[0], end[1])

    return F.transform(ring, build_edge)


def polygon_edges(polygon: ColumnOrName) -> Column:
    """Return the edges of a polygon's exterior ring and holes, each oriented upward."""
    return F.transform(F.flatten(F.transform(polygon, ring_edges)), upward)


def make_edge(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def edge_ends(edge: ColumnOrName) -> tuple[Column, Column, Column, Column]:
    edge = as_column(edge)
    return edge["x1"], edge["y1"], edge["x2"], edge["y2"]


def reverse_edge(edge: ColumnOrName) -> Column:
    x1, y1, x2, y2 = edge_ends(edge)
    return make_edge(x2, y2, x1, y1)


def upward(edge: Column) -> Column:
    """Orient an edge from bottom to top, or from left to right if it is horizontal.

    Adjacent polygons then represent a shared edge identically and get the same floating-point
    results from it, so rounding cannot leave a gap between them.
    """
    x1, y1, x2, y2 = edge_ends(edge)
    return F.when((y1 < y2) | ((y1 == y2) & (x1 <= x2)), edge).otherwise(
        make_edge(x2, y2, x1, y1)
    )


def edge_length(edge: ColumnOrName) -> Column:
    x1, y1, x2, y2 = edge_ends(edge)
    dx, dy = x2 - x1, y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def has_length(edge: ColumnOrName) -> Column:
    x1, y1, x2, y2 = edge_ends(edge)
    return (x1 != x2) | (y1 != y2)


def side_of(edge: ColumnOrName, x: Column, y: Column) -> Column:
    """Return the cross product (twice the signed triangle area): positive left of the edge, negative right of it."""
    x1, y1, x2, y2 = edge_ends(edge)
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def signed_area(edges: ColumnOrName) -> Column:
    """Compute a ring's signed area with the shoelace formula. Counterclockwise rings are positive.

    The first vertex is used as the origin to preserve precision.
    """
    origin = F.get(edges, 0)
    return F.aggregate(
        edges,
        F.lit(0.0),
        lambda area, edge: area + side_of(edge, origin["x1"], origin["y1"]) / 2,
    )


def enclosed_area(edges: ColumnOrName) -> Column:
    return F.abs(signed_area(edges))


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Return true if the point is inside the polygon (even-odd rule) or on its boundary. Edges must point upward."""
    parity_bit, boundary_bit = 1, 2

    def cast_ray(state: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = edge_ends(edge)
        side = side_of(edge, x, y)
        return (
            F.when((y < y1) | (y > y2), state)
            .when((side > 0) & (y < y2), state.bitwiseXOR(parity_bit))
            .when(
                (side == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)),
                state.bitwiseOR(boundary_bit),
            )
            .otherwise(state)
        )

    return F.aggregate(edges, F.lit(0), cast_ray) != 0


def distance_to_edge(edge: ColumnOrName, x: Column, y: Column) -> Column:
    """Return the planar distance from a point to the nearest point on an edge."""
    x1, y1, x2, y2 = edge_ends(edge)
    dx, dy, px, py = x2 - x1, y2 - y1, x - x1, y - y1
    edge_fraction = clamp(
        F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0), F.lit(1.0)
    )
    offset_x = px - edge_fraction * dx
    offset_y = py - edge_fraction * dy
    return F.sqrt(offset_x * offset_x + offset_y * offset_y)


def clamp(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, low), high)


def grid_cell(coordinate: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid row or column index for a coordinate."""
    clamped = clamp(coordinate, F.lit(-GRID_LIMIT_DEGREES), F.lit(GRID_LIMIT_DEGREES))
    return F.floor(clamped * cells_per_degree)


def grid_span(
    coord1: Column,
    coord2: Column,
    cells_per_degree: float,
    margin: Column | float = 0.0,
) -> Column:
    """Return the grid row or column indices covering the range between two coordinates, padded by ``margin``."""
    return F.sequence(
        grid_cell(F.least(coord1, coord2) - margin, cells_per_degree),
        grid_cell(F.greatest(coord1, coord2) + margin, cells_per_degree),
    )


def great_circle_metres(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_half_dlon * sin_half_dlon)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
