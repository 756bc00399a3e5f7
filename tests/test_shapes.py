import json
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import plane
from tests.compare import collect_rows, run_named_query, read_table_rows
from tests.samples import make_box, make_multi_polygon, polygon
from worksledger.functions.geometry import parse_polygons
from worksledger.operators.overlay import compute_overlap_areas
from worksledger.operators.repair import find_invalid_shapes
from worksledger.operators.spatial import BoundaryGrid
from worksledger.plans.geography.shapes import (
    boundary_overlaps,
    boundary_repair,
    boundary_simplify,
    repair_shapes,
    simplify_shapes,
)


def make_shapes_df(spark, geometries):
    rows = [(name, name, geometry) for name, geometry in geometries.items()]
    return spark.createDataFrame(
        rows, "source_feature_id string, psgc_code string, geometry_json string"
    )


def extract_polygons(geojson):
    geometry = json.loads(geojson)
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def total_signed_area(polygons):
    return sum(plane.signed_area(ring) for rings in polygons for ring in rings)


def assert_valid(polygons):
    for shell, *holes in polygons:
        assert plane.signed_area(shell) > 0 and all(
            plane.signed_area(hole) < 0 for hole in holes
        )
        assert all(
            ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
            for ring in (shell, *holes)
        )
        assert all(
            plane.covers([[shell]], *position) for hole in holes for position in hole
        )
    edges = [
        edge
        for rings in polygons
        for ring in rings
        for edge in plane.ring_edges(ring[:-1])
    ]
    assert len(set(map(frozenset, edges))) == len(edges)
    for left, right in combinations(edges, 2):
        assert not plane.edges_cross(left, right)
        assert not any(
            plane.is_on_edge(a, end) and end not in a
            for a, b in ((left, right), (right, left))
            for end in b
        )


def test_repair_fixes_common_geometry_errors(spark):
    square = make_box(0, 0, 2, 2)
    geometries = {
        "sound": polygon(square, make_box(0.5, 0.5, 1, 1)[::-1]),
        "clockwise": polygon(square[::-1]),
        "unclosed and doubled": polygon([square[0], *square[:-1]]),
        "spike": polygon([*square[:2], [3, 0], *square[1:]]),
        "bow tie": polygon([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]),
        "flat": polygon([[0, 0], [1, 1], [2, 2], [0, 0]]),
        "empty": polygon(),
        "unreadable": "{",
    }
    actual = {
        row.psgc_code: row
        for row in repair_shapes(make_shapes_df(spark, geometries)).collect()
    }
    assert {
        name: (row.repaired, row.polygon_count) for name, row in actual.items()
    } == {
        "sound": (False, 1),
        "clockwise": (True, 1),
        "unclosed and doubled": (True, 1),
        "spike": (True, 1),
        "bow tie": (True, 2),
    }
    assert json.loads(actual["sound"].geometry_json) == json.loads(geometries["sound"])
    assert extract_polygons(actual["spike"].geometry_json) == [[square]]


def test_only_invalid_shapes_are_selected_for_repair(spark):
    shell = make_box(0, 0, 8, 8)
    hole = make_box(1, 1, 7, 7)[::-1]
    island = make_box(2, 2, 3, 3)
    valid = {
        "plain": polygon(shell),
        "island in a lake": make_multi_polygon([shell, hole], [island]),
    }
    invalid = {
        "hole outside": polygon(island, make_box(9, 9, 10, 10)[::-1]),
        "hole in a hole": polygon(shell, hole, island[::-1]),
        "island on land": make_multi_polygon([shell], [island]),
        "crossing": polygon([[0, 0], [8, 0], [8, 8], [4, -1], [0, 8], [0, 0]]),
        "empty ring": polygon(shell, []),
        "empty polygon": make_multi_polygon([shell], []),
    }
    shapes_df = make_shapes_df(spark, valid | invalid).withColumn(
        "polygons", parse_polygons("geometry_json")
    )
    assert {
        row.psgc_code for row in find_invalid_shapes(shapes_df, "psgc_code").collect()
    } == invalid.keys()


def test_repair_makes_random_polygons_valid_and_preserves_coverage(spark):
    rng = random.Random(5)
    random_shapes = {str(i): plane.random_polygons(rng) for i in range(120)}
    shapes_df = make_shapes_df(
        spark,
        {
            name: make_multi_polygon(*polygons)
            for name, polygons in random_shapes.items()
        },
    )
    actual = {
        row.psgc_code: extract_polygons(row.geometry_json)
        for row in repair_shapes(shapes_df).collect()
    }
    for name, original in random_shapes.items():
        repaired = actual.get(name, [])
        assert_valid(repaired)
        assert total_signed_area(repaired) == pytest.approx(
            plane.intersection_area(original), abs=1e-9
        )
        points = [(rng.random(), rng.random()) for _ in range(20)]
        assert [plane.covers(repaired, *xy) for xy in points] == [
            plane.covers(original, *xy) for xy in points
        ]


def test_boundary_repair_preserves_valid_shapes(spark, tables):
    originals = {
        row["source_feature_id"]: row["geometry_json"]
        for row in read_table_rows(tables, "boundary_shapes")
    }
    profiles = {
        row["source_feature_id"]: row
        for row in run_named_query(tables, "boundary_geometry_profile")
    }
    actual = {
        row["source_feature_id"]: row
        for row in collect_rows(boundary_repair(spark, tables))
    }
    assert {
        feature_id
        for feature_id, profile in profiles.items()
        if profile["area_sq_degrees"]
    } <= actual.keys()
    assert all(profiles[feature_id]["edge_count"] >= 3 for feature_id in actual)
    for feature_id, row in actual.items():
        polygons = extract_polygons(row["geometry_json"])
        assert (
            row["repaired"] == (polygons != extract_polygons(originals[feature_id]))
            and not row["lost_holes"]
        )
        if row["repaired"] and profiles[feature_id]["edge_count"] < 10:
            assert_valid(polygons)


def collect_overlap_areas(spark, geometries):
    grid = BoundaryGrid.build(
        make_shapes_df(spark, geometries), "psgc_code", cells_per_degree=3
    )
    return {
        (row.code_a, row.code_b): row.area
        for row in compute_overlap_areas(grid).collect()
    }


def test_neighbours_and_enclaves_do_not_overlap(spark):
    enclave = [[120.1, 10.1], [120.4, 10.17], [120.23, 10.33]]
    geometries = {
        "host": polygon([[120, 10], [121.07, 10], [120, 11.03]], enclave),
        "enclave": polygon(enclave[::-1]),
        "neighbour": polygon([[121.07, 10], [121, 11], [120, 11.03]]),
    }
    assert collect_overlap_areas(spark, geometries) == {}


def test_overlap_areas_are_exact(spark):
    rng = random.Random(6)
    shapes = {code: plane.random_polygons(rng, size=9) for code in "abcd"}
    expected = {
        (a, b): plane.intersection_area(left, right)
        for (a, left), (b, right) in combinations(shapes.items(), 2)
    }
    actual = collect_overlap_areas(
        spark,
        {code: make_multi_polygon(*polygons) for code, polygons in shapes.items()},
    )
    assert actual == pytest.approx(
        {pair: area for pair, area in expected.items() if area}
    )


def test_boundary_overlaps_match_exact_areas(spark, tables):
    boundaries = {
        row["psgc_code"]: row["geometry_json"]
        for row in run_named_query(tables, "silver_boundaries")
    }
    pairs = collect_rows(boundary_overlaps(spark, tables).orderBy("overlap_sq_degrees"))
    for pair in (pairs[0], pairs[len(pairs) // 2], pairs[-1]):
        left, right = (
            extract_polygons(boundaries[pair[column]])
            for column in ("code_a", "code_b")
        )
        exact_area = plane.intersection_area(left, right)
        assert (
            pair["overlap_sq_degrees"] == pytest.approx(exact_area) and exact_area > 0
        )


def scanline_overlap_areas(boundaries, step=0.001):
    """Estimate the overlap area for each pair of codes from their intervals along horizontal scanlines."""
    intervals = defaultdict(list)
    for code, rings in (
        (code, rings)
        for code, polygons in boundaries
        for rings in polygons
        if any(rings)
    ):
        x1, y1, x2, y2 = np.vstack(
            [np.c_[ring, np.roll(ring, -1, axis=0)] for ring in rings if ring]
        ).T
        for scanline in range(int(y1.min() // step), int(y1.max() // step) + 1):
            y = (scanline + 0.4999) * step
            crosses = (y1 > y) != (y2 > y)
            xs = np.sort(
                x1[crosses]
                + (y - y1[crosses]) * (x2 - x1)[crosses] / (y2 - y1)[crosses]
            ).tolist()
            intervals[scanline] += [
                (west, east, code) for west, east in zip(xs[::2], xs[1::2])
            ]
    areas = Counter()
    for scanline in intervals.values():
        active = []
        for west, east, code in sorted(scanline):
            active = [(end, other) for end, other in active if end > west]
            areas.update(
                {
                    frozenset((code, other)): (min(end, east) - west) * step
                    for end, other in active
                }
            )
            active.append((east, code))
    return {tuple(sorted(pair)): area for pair, area in areas.items() if len(pair) == 2}


def test_all_significant_boundary_overlaps_are_reported(spark, tables):
    towns = {
        (row["psgc_code"], row["geometry_json"])
        for row in run_named_query(tables, "silver_boundaries")
        if row["psgc_match_status"] == "MATCHED"
        and re.search("city|municipality|town", row["administrative_level"])
    }
    # Skip the synthetic edge-case shapes: most cannot be parsed, and they lie far from all other shapes.
    boundaries = [
        (code, extract_polygons(geometry))
        for code, geometry in towns
        if not code.startswith("99999")
    ]
    expected = {
        pair: area
        for pair, area in scanline_overlap_areas(boundaries).items()
        if area >= 0.0001
    }
    actual = {
        (row.code_a, row.code_b): row.overlap_sq_degrees
        for row in boundary_overlaps(spark, tables).collect()
    }
    assert expected and {pair: actual.get(pair) for pair in expected} == pytest.approx(
        expected, rel=0.05, abs=0.00002
    )


def test_simplified_rings_stay_within_tolerance(spark):
    rng = np.random.default_rng(8)
    angles = np.linspace(0, 6.28, 800)
    ring = (
        np.c_[np.cos(angles), np.sin(angles)] * rng.normal(0.2, 0.001, (800, 1))
    ).tolist()
    [row] = simplify_shapes(make_shapes_df(spark, {"lake": polygon(ring)})).collect()
    retained_indices = [
        ring.index(position) for position in json.loads(row.ring_json)[:-1]
    ] + [len(ring)]
    assert retained_indices == sorted(retained_indices) and retained_indices[0] == 0
    assert (row.positions_before, row.positions_after) == (
        801,
        len(retained_indices),
    ) and len(retained_indices) < 400
    points = np.array([*ring, ring[0]])
    for start, end in pairwise(retained_indices):
        segment = np.linspace(points[start], points[end], 5000)
        assert all(
            np.hypot(*(segment - point).T).min() <= 0.002 + 1e-7
            for point in points[start:end]
        )


def test_tiny_rings_keep_four_positions_and_empty_rings_do_not_shift_indices(spark):
    geometry = make_multi_polygon([], [make_box(0, 0, 0.001, 0.001), [], [[5, 5]]])
    simplified_df = simplify_shapes(make_shapes_df(spark, {"speck": geometry})).drop(
        "source_feature_id", "ring_json"
    )
    assert sorted(map(tuple, simplified_df.collect())) == [(1, 0, 5, 4), (1, 2, 1, 1)]


def count_douglas_peucker_points(points, tolerance=0.002):
    """Count the points retained by Douglas-Peucker simplification, excluding the endpoints."""
    if len(points) < 3:
        return 0
    chord = points[-1] - points[0]
    offsets = points[1:-1] - points[0]
    distances = np.hypot(
        *(
            offsets
            - np.clip(offsets @ chord / (chord @ chord or 1), 0, 1)[:, None] * chord
        ).T
    )
    split = distances.argmax() + 1
    return (
        1
        + count_douglas_peucker_points(points[: split + 1])
        + count_douglas_peucker_points(points[split:])
        if distances.max() > tolerance
        else 0
    )


def test_every_boundary_ring_is_simplified(spark, tables):
    profiles = run_named_query(tables, "boundary_geometry_profile")
    rings = collect_rows(boundary_simplify(spark, tables))
    assert len(rings) == sum(
        profile["polygon_count"] + profile["hole_count"] for profile in profiles
    )
    for ring in rings:
        positions = json.loads(ring["ring_json"])
        assert positions[0] == positions[-1]
        assert (
            min(4, ring["positions_before"])
            <= len(positions)
            == ring["positions_after"]
            <= ring["positions_before"]
        )
    shapes = {
        row["source_feature_id"]: row["geometry_json"]
        for row in read_table_rows(tables, "boundary_shapes")
    }
    originals = [
        extract_polygons(shapes[row["source_feature_id"]])[row["polygon_index"]][
            row["ring_index"]
        ]
        for row in rings
    ]
    closed_rings = [
        np.array(ring + ring[:1] * (ring[0] != ring[-1]), float) for ring in originals
    ]
    reference_count = sum(
        min(len(ring), max(4, 2 + count_douglas_peucker_points(ring)))
        for ring in closed_rings
    )
    assert sum(ring["positions_after"] for ring in rings) <= 1.2 * reference_count
