"""Planar geometry helpers using exact rational arithmetic: slow, but free of rounding errors."""

from __future__ import annotations

import random
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, pairwise

Point = tuple[Fraction, Fraction]
Edge = tuple[Point, Point]


def random_polygons(rng: random.Random, size: int = 6) -> list:
    """Generate polygons with random vertices on a small grid, so they often cross, touch and overlap."""

    def make_ring() -> list:
        return [
            [rng.randint(0, size) / 8, rng.randint(0, size) / 8]
            for _ in range(rng.randint(3, 6))
        ]

    return [
        [make_ring() for _ in range(rng.randint(1, 2))]
        for _ in range(rng.randint(1, 2))
    ]


def ring_edges(*rings: list) -> Iterator[Edge]:
    for ring in rings:
        yield from pairwise((Fraction(x), Fraction(y)) for x, y in [*ring, *ring[:1]])


def side(edge: Edge, point: Point) -> Fraction:
    (x1, y1), (x2, y2) = edge
    return (x2 - x1) * (point[1] - y1) - (y2 - y1) * (point[0] - x1)


def is_on_edge(edge: Edge, point: Point) -> bool:
    return min(edge) <= point <= max(edge) and side(edge, point) == 0


def edges_cross(edge_a: Edge, edge_b: Edge) -> bool:
    return (
        side(edge_a, edge_b[0]) * side(edge_a, edge_b[1]) < 0
        and side(edge_b, edge_a[0]) * side(edge_b, edge_a[1]) < 0
    )


def crossings_at(edges: list[Edge], y: Fraction) -> list[Fraction]:
    return [
        x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in edges
        if (y1 > y) != (y2 > y)
    ]


def covers(polygons: list, x: float | Fraction, y: float | Fraction) -> bool:
    point = Fraction(x), Fraction(y)
    for edges in (list(ring_edges(*rings)) for rings in polygons):
        if sum(
            crossing_x > point[0] for crossing_x in crossings_at(edges, point[1])
        ) % 2 or any(is_on_edge(e, point) for e in edges):
            return True
    return False


def signed_area(ring: list) -> float:
    return float(sum(side(edge, (0, 0)) for edge in ring_edges(ring)) / 2)


def intersection_area(*geometries: list) -> float:
    """Return the area of the intersection of all the geometries."""
    edges = [
        edge
        for polygons in geometries
        for rings in polygons
        for edge in ring_edges(*rings)
    ]
    y_coords = {y for edge in edges for _, y in edge}
    for edge_a, edge_b in combinations(edges, 2):
        if edges_cross(edge_a, edge_b):
            start_side, end_side = (side(edge_b, endpoint) for endpoint in edge_a)
            y_coords.add(
                edge_a[0][1]
                + (edge_a[1][1] - edge_a[0][1]) * start_side / (start_side - end_side)
            )
    return float(
        sum(
            (east - west) * (top - bottom)
            for bottom, top in pairwise(sorted(y_coords))
            for west, east in pairwise(sorted(crossings_at(edges, (bottom + top) / 2)))
            if all(
                covers(polygons, (west + east) / 2, (bottom + top) / 2)
                for polygons in geometries
            )
        )
    )
