"""Spatial joins between points and boundary shapes, implemented as equi-joins on grid cells."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.functions import geometry, let
from worksledger.functions.casts import is_finite
from worksledger.functions.numbers import coalesce_zero
from worksledger.operators.frames import repartition_across_cores, with_computed
from worksledger.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small
from worksledger.scratch import materialize

logger = logging.getLogger(__name__)

CELL_KEYS = ["cell_x", "cell_y"]

# Estimated broadcast size of one edge, and of one polygon excluding its edges.
EDGE_BYTES, PART_BYTES = 48, 96

# Distances within this tolerance are treated as equal.
TIE_TOLERANCE_DEGREES = 1e-9

# Larger than any coordinate, but small enough to multiply without overflow.
_FAR = 1e150


@dataclass(frozen=True)
class BoundaryGrid:
    """A spatial grid index that limits each point-in-polygon test to a few edges.

    ``cells`` has one row per cell. Its ``parts`` are the polygons that intersect the cell, each with its
    ``code`` and the ``edges`` needed for eastward ray casting from inside the cell. Row size depends
    on the boundary detail in that cell, not on the points; increase ``cells_per_degree`` for more
    detailed maps.
    """

    cells: DataFrame
    cells_per_degree: int
    size_bytes: int
    has_shapes: bool

    @classmethod
    def build(
        cls, shapes: DataFrame, code: str, cells_per_degree: int = 32
    ) -> BoundaryGrid:
        """Build the index from the ``geometry_json`` of ``shapes``, identified by their ``code``.

        Unparseable and non-polygon geometries match no points and are logged as a warning.
        """
        parts = _split_polygons_by_cell(
            _distinct_polygons(shapes, code), cells_per_degree
        )
        # Keep a row for each shape without a cell, so the same pass can count and report them.
        grid = materialize(
            parts.groupBy(
                *CELL_KEYS,
                "unreadable",
                F.when(F.isnull("cell_x"), F.col("code")).alias("idle_code"),
            ).agg(
                F.collect_list(F.struct("code", "edges")).alias("parts"),
                F.sum(F.array_size("edges") * EDGE_BYTES + PART_BYTES).alias(
                    "size_bytes"
                ),
            )
        )
        row_count, size_bytes, unreadable_count, example_code = grid.agg(
            F.count("*"),
            coalesce_zero(F.sum("size_bytes")),
            F.count_if("unreadable"),
            F.min(F.when(F.col("unreadable"), F.col("idle_code"))),
        ).first()
        if unreadable_count:
            logger.warning(
                "%d codes have unreadable or non-polygon geometry, such as %s",
                unreadable_count,
                example_code,
            )
        return cls(
            grid.filter(F.isnotnull("cell_x")).select(*CELL_KEYS, "parts"),
            cells_per_degree,
            size_bytes,
            row_count > 0,
        )

    def covering(
        self,
        points: DataFrame,
        codes_col: str,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ) -> DataFrame:
        """Add ``codes_col``, the distinct codes covering each point; the array may be null instead of empty.

        ``points`` has ``latitude`` and ``longitude`` and may be a streaming DataFrame. Shapes include
        their edges and vertices but not their holes, and non-finite points match nothing. Each point
        joins to at most one grid row, so there is no fan-out or aggregation; points are shuffled only
        if the grid is too large to broadcast.
        """
        x, y = F.col("longitude"), F.col("latitude")
        cell_x, cell_y = (
            F.when(is_finite_point(), geometry.grid_cell(axis, self.cells_per_degree))
            for axis in (x, y)
        )
        if self.size_bytes > broadcast_limit_bytes:
            # Salt the null join keys of non-finite points to avoid skew; they still match no row.
            cell_y = cell_y.otherwise(F.spark_partition_id())
        cells = broadcast_if_small(
            self.cells.toDF("_column", "_row", "_parts"),
            self.size_bytes,
            broadcast_limit_bytes,
        )
        joined = points.withColumns({"_column": cell_x, "_row": cell_y}).join(
            cells, ["_column", "_row"], "left"
        )
        covering_parts = F.filter(
            "_parts", lambda part: geometry.covers(part["edges"], x, y)
        )
        return with_computed(
            joined, codes_col, F.array_distinct(covering_parts["code"])
        ).select(*points.columns, codes_col)

    def locate(
        self,
        points: DataFrame,
        code: str,
        count: str,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ) -> DataFrame:
        """Add the ``count`` of codes that cover each point, and the ``code`` if exactly one matches."""
        return self.covering(points, "_codes", broadcast_limit_bytes).select(
            *points.columns,
            coalesce_zero(F.array_size("_codes")).alias(count),
            F.when(F.array_size("_codes") == 1, F.get("_codes", 0)).alias(code),
        )


def is_finite_point() -> Column:
    return is_finite("latitude") & is_finite("longitude")


def parse_shape_edges(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse ``geometry_json`` into one row per upward-oriented ``edge``, with its ``polygon_index``."""
    return explode_edges(
        with_computed(shapes, "polygons", geometry.parse_polygons("geometry_json")),
        *keep_cols,
    )


def explode_edges(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed ``polygons`` into one row per upward-oriented ``edge``, with its ``polygon_index``."""
    polygons = F.posexplode("polygons").alias("polygon_index", "polygon")
    edges = F.posexplode(geometry.polygon_edges("polygon")).alias("edge_index", "edge")
    return shapes.select(*keep_cols, polygons).select(
        *keep_cols, "polygon_index", edges
    )


def with_edge_cells(
    edges: DataFrame, cells_per_degree: float, margin: float = TIE_TOLERANCE_DEGREES
) -> DataFrame:
    """Explode each upward-oriented ``edge`` into one row per grid cell within ``margin`` of it."""
    _, y1, _, y2 = geometry.edge_ends("edge")
    entry_x, exit_x = _edge_x_range_in_row(F.col("edge"), cells_per_degree, margin)
    edges_by_row = edges.withColumn(
        "cell_y", F.explode(geometry.grid_span(y1, y2, cells_per_degree, margin))
    )
    return edges_by_row.withColumn(
        "cell_x",
        F.explode(geometry.grid_span(entry_x, exit_x, cells_per_degree, margin)),
    )


def find_nearest_shape(
    points: DataFrame, shapes: DataFrame, code: str, max_degrees: float
) -> DataFrame:
    """Find the nearest shape for each distinct point within ``max_degrees`` of a shape boundary.

    Returns ``latitude``, ``longitude``, ``nearest_code`` and the planar ``distance_degrees``. Ties
    are broken by the smallest code.
    """
    point_cols = ["latitude", "longitude"]
    x, y = F.col("longitude"), F.col("latitude")
    cells_per_degree = 1 / max_degrees
    edges = with_edge_cells(
        parse_shape_edges(distinct_shapes(shapes, code), code), cells_per_degree
    )
    point_cells = (
        repartition_across_cores(
            points.select(*point_cols).filter(is_finite_point()).distinct()
        )
        .withColumn(
            "cell_x", F.explode(geometry.grid_span(x, x, cells_per_degree, max_degrees))
        )
        .withColumn(
            "cell_y", F.explode(geometry.grid_span(y, y, cells_per_degree, max_degrees))
        )
    )
    distances = (
        point_cells.join(materialize(edges.select(*CELL_KEYS, code, "edge")), CELL_KEYS)
        .groupBy(*point_cols, code)
        .agg(F.min(geometry.distance_to_edge("edge", x, y)).alias("distance"))
        .withColumn("least", F.min("distance").over(Window.partitionBy(*point_cols)))
    )
    nearest = distances.filter(
        (F.col("least") <= max_degrees)
        & (F.col("distance") <= F.col("least") + TIE_TOLERANCE_DEGREES)
    )
    return nearest.groupBy(*point_cols).agg(
        F.min(code).alias("nearest_code"), F.min("least").alias("distance_degrees")
    )


def distinct_shapes(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Deduplicate on geometry and ``keep_cols``, then repartition across all cores for parsing."""
    return repartition_across_cores(
        shapes.select(*keep_cols, "geometry_json").distinct()
    )


def _distinct_polygons(shapes: DataFrame, code: str) -> DataFrame:
    parsed = with_computed(
        distinct_shapes(shapes, code),
        "polygons",
        geometry.parse_polygons("geometry_json"),
    )
    polygons = parsed.select(
        F.col(code).alias("code"),
        F.isnull("polygons").alias("unreadable"),
        F.explode_outer("polygons").alias("rings"),
    )
    return polygons.withColumn("edges", geometry.polygon_edges("rings")).drop("rings")


def _edge_x_range_in_row(
    edge: Column, cells_per_degree: float, margin: float
) -> tuple[Column, Column]:
    """Return the x values where an upward-oriented edge enters and exits grid row ``cell_y``, padded by ``margin``."""
    x1, y1, x2, y2 = geometry.edge_ends(edge)
    cell_y = F.col("cell_y")

    def interpolate_x(y: Column, end_y: Column, end_x: Column) -> Column:
        fraction = geometry.clamp(F.try_divide(y - y1, y2 - y1), F.lit(0.0), F.lit(1.0))
        ends_in_row = (y1 == y2) | (
            geometry.grid_cell(end_y, cells_per_degree) == cell_y
        )
        return F.when(ends_in_row, end_x).otherwise(x1 + fraction * (x2 - x1))

    return interpolate_x(cell_y / cells_per_degree - margin, y1, x1), interpolate_x(
        (cell_y + 1) / cells_per_degree + margin, y2, x2
    )


def _split_polygons_by_cell(polygons: DataFrame, cells_per_degree: int) -> DataFrame:
    """Split each polygon's edges by grid row, then by cell within each row.

    An edge is assigned only to the cells it crosses, so its cost scales with its length rather than its
    bounding box area. Rows are repartitioned so no single task generates all cells of a large polygon.

    Edges east of a cell affect only the parity of a ray's crossing count. Within the row, that parity
    flips at each y where the boundary passes between those edges and the cell's own. They are therefore
    replaced by synthetic vertical edges just east of the cell, extending upward from those y values.
    """
    cell_y, cell_x = F.col("cell_y"), F.col("cell_x")

    def to_cell(coordinate: Column) -> Column:
        return geometry.grid_cell(coordinate, cells_per_degree)

    def explode_range(min_field: str, max_field: str) -> Column:
        return F.explode_outer(
            F.sequence(
                F.array_min(f"edges.{min_field}"), F.array_max(f"edges.{max_field}")
            )
        )

    def with_row_bounds(edge: Column) -> Column:
        return F.struct(
            edge.alias("edge"),
            to_cell(edge["y1"]).alias("south"),
            to_cell(edge["y2"]).alias("north"),
        )

    def with_column_bounds(edge: Column) -> Column:
        return let(
            F.array(
                *_edge_x_range_in_row(
                    edge["edge"], cells_per_degree, TIE_TOLERANCE_DEGREES
                )
            ),
            lambda x_range: F.struct(
                *[edge[name].alias(name) for name in ("edge", "south", "north")],
                to_cell(F.array_min(x_range) - TIE_TOLERANCE_DEGREES).alias("west"),
                to_cell(F.array_max(x_range) + TIE_TOLERANCE_DEGREES).alias("east"),
            ),
        )

    def get_east_endpoint_ys(edge: Column) -> Column:
        x1, y1, x2, y2 = geometry.edge_ends(edge["edge"])
        endpoints = (edge["south"], x1, y1), (edge["north"], x2, y2)
        return F.array(
            *[
                F.when((end_row == cell_y) & (to_cell(x) > cell_x), y)
                for end_row, x, y in endpoints
            ]
        )

    def make_vertical_edge(start_y: Column) -> Column:
        x = (cell_x + 2) / cells_per_degree
        return geometry.make_edge(x, start_y, x, F.lit(_FAR))

    grid_rows = (
        polygons.withColumn("edges", F.transform("edges", with_row_bounds))
        .withColumn("cell_y", explode_range("south", "north"))
        .withColumn(
            "edges",
            F.filter(
                "edges", lambda edge: cell_y.between(edge["south"], edge["north"])
            ),
        )
    )
    has_odd_south_crossings = (
        F.size(F.filter("entries", lambda entry: entry > cell_x)) % 2 == 1
    )
    parity_flip_ys = F.array_append(
        F.flatten(F.transform("edges", get_east_endpoint_ys)),
        F.when(has_odd_south_crossings, -_FAR),
    )
    cells = (
        repartition_across_cores(grid_rows, "cell_y")
        .withColumn("edges", F.transform("edges", with_column_bounds))
        .withColumn(
            "entries", F.filter("edges", lambda edge: edge["south"] < cell_y)["west"]
        )
        .withColumn("cell_x", explode_range("west", "east"))
        .withColumn(
            "edges",
            F.filter("edges", lambda edge: cell_x.between(edge["west"], edge["east"])),
        )
    )
    cell_edges = with_computed(
        cells,
        "deciding",
        F.concat(
            "edges.edge",
            F.transform(F.array_compact(parity_flip_ys), make_vertical_edge),
        ),
    )
    return cell_edges.filter(cell_x.isNull() | (F.size("deciding") > 0)).withColumn(
        "edges", F.col("deciding")
    )
