import logging
import random

import pytest

from tests import plane
from tests.samples import make_box, make_multi_polygon, polygon
from worksledger.errors import MissingInputError
from worksledger.operators.spatial import BoundaryGrid, find_nearest_shape
from worksledger.plans.geography.matching import locate_in_barangays, locate_records
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.plans.silver.places import read_boundaries, read_places

SHAPES_SCHEMA = "code string, geometry_json string"
POINTS_SCHEMA = "longitude double, latitude double"


def locate(spark, shapes, points, cells_per_degree=16, **options):
    grid = BoundaryGrid.build(
        spark.createDataFrame(shapes, SHAPES_SCHEMA), "code", cells_per_degree
    )
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], f"number int, {POINTS_SCHEMA}"
    )
    located_df = grid.locate(points_df, "code", "matches", **options).orderBy("number")
    return [(row.matches, row.code) for row in located_df.collect()]


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    shapes = [
        ("west", polygon(make_box(-2, 0, 0, 2), make_box(-1.5, 0.5, -0.5, 1.5))),
        (
            "east",
            make_multi_polygon(
                [make_box(0, 0, 2, 2)[::-1]], [make_box(1, 1, 3, 3)[:-1]]
            ),
        ),
        ("east", polygon(make_box(1, 0, 2, 1))),
    ]
    expected = {
        (-1.75, 1.0): (1, "west"),
        (-1.0, 1.0): (0, None),
        (-1.5, 1.0): (1, "west"),
        (-2.0, 2.0): (1, "west"),
        (0.0, 1.0): (2, None),
        (1.5, 1.5): (1, "east"),
        (1.5, 0.5): (1, "east"),
        (1.0, 2.5): (1, "east"),
        (-3.0, 2.0): (0, None),
        (None, 1.0): (0, None),
        (float("nan"), 1.0): (0, None),
        (float("-inf"), 1.0): (0, None),
    }
    assert locate(spark, shapes, list(expected)) == list(expected.values())


@pytest.mark.parametrize(
    ("cells_per_degree", "broadcast_limit_bytes"), [(1, 10**8), (5, 0), (16, 10**8)]
)
def test_spatial_join_matches_exact_arithmetic_reference(
    spark, cells_per_degree, broadcast_limit_bytes
):
    rng = random.Random(cells_per_degree)
    shapes = {code: plane.random_polygons(rng, size=12) for code in "abcd"}
    points = [(x / 16, y / 16) for x in range(-1, 26) for y in range(-1, 26)]
    covering_codes = [
        [code for code, polygons in shapes.items() if plane.covers(polygons, *point)]
        for point in points
    ]
    rows = [(code, make_multi_polygon(*polygons)) for code, polygons in shapes.items()]
    actual = locate(
        spark,
        rows,
        points,
        cells_per_degree,
        broadcast_limit_bytes=broadcast_limit_bytes,
    )
    assert actual == [
        (len(codes), codes[0] if len(codes) == 1 else None) for codes in covering_codes
    ]


@pytest.mark.parametrize("corner", [(0, 0), (14.1, 121.1)])
def test_cell_count_scales_with_perimeter_for_outlier_vertex(spark, corner):
    ring = [[121, 14], [121.1, 14], list(corner), [121, 14.1]]
    grid = BoundaryGrid.build(
        spark.createDataFrame([("a", polygon(ring))], SHAPES_SCHEMA), "code"
    )
    manhattan_perimeter = sum(
        abs(x2 - x1) + abs(y2 - y1) for (x1, y1), (x2, y2) in plane.ring_edges(ring)
    )
    assert grid.cells.count() <= 2 * manhattan_perimeter * grid.cells_per_degree

    rng = random.Random(0)
    edge_points = [
        (121 + fraction * (corner[0] - 121), 14 + fraction * (corner[1] - 14))
        for fraction in (0, 0.001, 0.5, 0.9)
    ]
    points = [
        (x + rng.uniform(-0.1, 0.1), y + rng.uniform(-0.1, 0.1))
        for x, y in edge_points * 100
    ]
    actual = locate(spark, [("a", polygon(ring))], points, grid.cells_per_degree)
    assert [count for count, _ in actual] == [
        plane.covers([[ring]], *point) for point in points
    ]


def test_out_of_bounds_vertex_is_clamped_to_outermost_cells(spark):
    thin_triangle = polygon([[0, 0], [1e12, 0.25], [0, 0.5]])
    assert locate(
        spark, [("a", thin_triangle)], [(1e6, 0.25), (2e12, 0.25)], cells_per_degree=1
    ) == [(1, "a"), (0, None)]


def test_invalid_geometry_logs_warning_and_matches_no_points(spark, caplog):
    line = '{"type":"LineString","coordinates":[[0,0],[1,1]]}'
    shapes = [("line", line), ("cut", '{"type":"Pol'), ("empty", polygon())]
    with caplog.at_level(logging.WARNING):
        assert locate(spark, shapes, [(0.0, 0.0)]) == [(0, None)]
    assert "2 codes have unreadable or non-polygon geometry" in caplog.text


def test_town_boundaries_are_required_and_barangay_boundaries_are_optional(
    spark, tables
):
    contracts_df = read_current_contracts(spark, tables)
    empty_boundaries_df = read_boundaries(spark, tables).limit(0)
    with pytest.raises(MissingInputError):
        locate_records(contracts_df, empty_boundaries_df)
    located_df = locate_in_barangays(
        contracts_df, empty_boundaries_df, read_places(spark, tables)
    )
    assert located_df.groupBy("match_count", "barangay_code").count().collect() == [
        (0, None, contracts_df.count())
    ]


def test_nearest_shape_handles_holes_and_breaks_ties_by_code(spark):
    shapes = [
        ("b", polygon(make_box(0, 0, 1, 1), make_box(0.25, 0.25, 0.75, 0.75))),
        ("a", polygon(make_box(1.125, 0, 2, 1))),
    ]
    points = [
        (1.0625, 0.5),
        (0.5, 0.3),
        (0.5, 0.5),
        (-0.03, -0.04),
        (float("nan"), 0.0),
    ]
    nearest_df = find_nearest_shape(
        spark.createDataFrame(points, POINTS_SCHEMA),
        spark.createDataFrame(shapes, SHAPES_SCHEMA),
        "code",
        0.1,
    )
    assert {
        (row.longitude, row.latitude): (row.nearest_code, row.distance_degrees)
        for row in nearest_df.collect()
    } == {
        (1.0625, 0.5): ("a", 0.0625),
        (0.5, 0.3): ("b", pytest.approx(0.05)),
        (-0.03, -0.04): ("b", pytest.approx(0.05)),
    }
