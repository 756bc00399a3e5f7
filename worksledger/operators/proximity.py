"""Fixed-radius neighbour search without enumerating every pair of points.

Points are deduplicated by coordinates and compared individually only in sparse grid cells. Dense
cells are subdivided recursively, and a subcell entirely within a point's search radius is matched
as a unit. A *block* is either a single point or such a subcell. Callers aggregate their rows per
block, then join each point to the few blocks that exactly cover its neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.functions.geometry import (
    EARTH_RADIUS_METRES,
    clamp,
    great_circle_metres,
    grid_cell,
    grid_span,
)
from worksledger.operators.frames import repartition_across_cores, union_all
from worksledger.operators.graph import connected_components
from worksledger.scratch import materialize

POINT_COLUMNS = ["latitude", "longitude"]
_CELL_KEYS = ["cell_y", "cell_x"]
_TARGET_KEYS = ["cells_per_degree", "whole", *_CELL_KEYS]
BLOCK_KEYS = [*_TARGET_KEYS, "block_latitude", "block_longitude"]

# A cell with more than CROWD distinct points is split into SPLIT x SPLIT subcells.
CROWD, SPLIT = 128, 4

# Allows for rounding error in the distance to a cell's bounding box.
_TOLERANCE_METRES = 1e-6


@dataclass(frozen=True)
class ProximityIndex:
    """A hierarchical grid index whose base cells are a few times wider than the search radius.

    Within dense (``crowded``) cells, ``membership`` maps points to blocks and ``probes`` lists the
    subcells to search for each point. Elsewhere, both are derived from the coordinates.
    """

    metres: float
    crowded: DataFrame
    membership: list[DataFrame]
    probes: list[DataFrame]

    @classmethod
    def build(
        cls, points: DataFrame, radius_metres: float, max_cell_points: int = CROWD
    ) -> ProximityIndex:
        """Build the index. Points must be finite and away from the poles and the antimeridian."""

        def find_dense_cells(cell_points: DataFrame) -> DataFrame:
            return materialize(
                cell_points.groupBy(*_CELL_KEYS)
                .count()
                .filter(F.col("count") > max_cell_points)
            )

        cells_per_degree = _base_grid_resolution(radius_metres)
        cell_points = _with_grid_cells(
            points.select(*POINT_COLUMNS).distinct(), cells_per_degree
        )
        dense_cells = find_dense_cells(cell_points)
        index = cls(radius_metres, dense_cells, [], [])
        pending_probes = _explode_nearby_cells(cell_points, radius_metres)
        while not dense_cells.isEmpty():
            cells_per_degree *= SPLIT
            cell_points = materialize(
                _with_grid_cells(
                    cell_points.join(dense_cells, _CELL_KEYS, "left_semi"),
                    cells_per_degree,
                )
            )
            probes = materialize(
                _refine_probes(
                    pending_probes.join(dense_cells, _CELL_KEYS, "left_semi"),
                    cell_points,
                    radius_metres,
                )
            )
            index.probes.append(
                probes.withColumn("cells_per_degree", F.lit(cells_per_degree))
            )
            index.membership.append(
                _with_grid_level(cell_points, cells_per_degree, whole=True)
            )

            pending_probes = probes.filter("not whole")
            cell_points = cell_points.join(
                pending_probes.select(*_CELL_KEYS).distinct(), _CELL_KEYS
            )
            dense_cells = find_dense_cells(cell_points)
            index.membership.append(
                _with_grid_level(
                    cell_points.join(dense_cells, _CELL_KEYS, "left_anti"),
                    cells_per_degree,
                )
            )
        return index

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Return each row once per block containing its point, with the ``BLOCK_KEYS`` columns added."""
        sparse_df = _with_grid_cells(df, _base_grid_resolution(self.metres)).join(
            self.crowded, _CELL_KEYS, "left_anti"
        )
        block_coordinates = {
            f"block_{name}": F.when(~F.col("whole"), F.col(name))
            for name in POINT_COLUMNS
        }
        return self._on_all_levels(df, sparse_df, self.membership).withColumns(
            block_coordinates
        )

    def around(
        self, points: DataFrame, blocks: DataFrame, same: Sequence[str] = ()
    ) -> DataFrame:
        """Join each point to the blocks within its radius, including its own. ``same`` lists extra join keys."""
        coordinates = [
            F.col(name)
            for name in (*POINT_COLUMNS, "block_latitude", "block_longitude")
        ]
        probes = self._on_all_levels(
            points, _explode_nearby_cells(points, self.metres), self.probes
        )
        candidates = probes.join(materialize(blocks), [*_TARGET_KEYS, *same])
        in_latitude_range = F.abs(
            F.col("latitude") - F.col("block_latitude")
        ) <= _metres_to_degrees(self.metres + _TOLERANCE_METRES)
        return candidates.filter(
            F.col("whole")
            | (in_latitude_range & (great_circle_metres(*coordinates) <= self.metres))
        )

    def _on_all_levels(
        self, df: DataFrame, base_grid_df: DataFrame, finer_levels: list[DataFrame]
    ) -> DataFrame:
        base_level = _with_grid_level(base_grid_df, _base_grid_resolution(self.metres))
        return (
            base_level.unionByName(df.join(union_all(finer_levels), POINT_COLUMNS))
            if finer_levels
            else base_level
        )


def cluster_by_distance(
    points: DataFrame, radius_metres: float, max_cell_points: int = CROWD
) -> DataFrame:
    """Add a single-linkage ``cluster`` label, shared by points connected by hops of at most ``radius_metres``."""
    # At this resolution all points in a cell are within the radius of each other, so one node per cell suffices.
    cells_per_degree = math.ceil(math.sqrt(2) / _metres_to_degrees(radius_metres))
    cell_y = grid_cell("latitude", cells_per_degree)
    cell_x = grid_cell("longitude", cells_per_degree)
    points = points.withColumn("node", cell_y * (360 * cells_per_degree) + cell_x)
    distinct_points = points.select(*POINT_COLUMNS, "node").distinct()

    index = ProximityIndex.build(points, radius_metres, max_cell_points)
    blocks = (
        index.in_blocks(distinct_points)
        .select(*BLOCK_KEYS, F.col("node").alias("other"))
        .distinct()
    )
    edges = (
        index.around(distinct_points, blocks)
        .filter("node < other")
        .select("node", "other")
        .distinct()
    )
    labelled_df = points.join(connected_components(edges), "node", "left")
    return labelled_df.withColumn("cluster", F.coalesce("component", "node")).drop(
        "component", "node"
    )


def _metres_to_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_METRES)


def _base_grid_resolution(radius_metres: float) -> float:
    """Return the base grid's cells per degree: a power of two, so subcells align without rounding error."""
    return 2.0 ** math.floor(math.log2(1 / (4 * _metres_to_degrees(radius_metres))))


def _with_grid_cells(points: DataFrame, cells_per_degree: float) -> DataFrame:
    return points.withColumns(
        {
            key: grid_cell(axis, cells_per_degree)
            for key, axis in zip(_CELL_KEYS, POINT_COLUMNS)
        }
    )


def _explode_nearby_cells(points: DataFrame, radius_metres: float) -> DataFrame:
    latitude_margin = _metres_to_degrees(radius_metres)
    longitude_margin = latitude_margin / F.cos(
        F.radians(F.abs("latitude") + latitude_margin)
    )
    for key, axis, margin in zip(
        _CELL_KEYS, map(F.col, POINT_COLUMNS), (latitude_margin, longitude_margin)
    ):
        points = points.withColumn(
            key,
            F.explode(
                grid_span(axis, axis, _base_grid_resolution(radius_metres), margin)
            ),
        )
    return points


def _with_grid_level(
    df: DataFrame, cells_per_degree: float, whole: bool = False
) -> DataFrame:
    return df.withColumns(
        {"cells_per_degree": F.lit(cells_per_degree), "whole": F.lit(whole)}
    )


def _refine_probes(
    probes: DataFrame, points: DataFrame, radius_metres: float
) -> DataFrame:
    """Expand each probe to the subcells its radius overlaps, flagging fully covered ones as ``whole``."""
    probes = repartition_across_cores(probes, *POINT_COLUMNS)
    for key in _CELL_KEYS:
        probes = probes.withColumn(
            key, F.explode(F.sequence(F.col(key) * SPLIT, (F.col(key) + 1) * SPLIT - 1))
        )
    bounding_boxes = points.groupBy(*_CELL_KEYS).agg(
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
    latitude, longitude, south, north, west, east = map(
        F.col, [*POINT_COLUMNS, "south", "north", "west", "east"]
    )

    def distance_to(other_latitude: Column, other_longitude: Column) -> Column:
        return great_circle_metres(latitude, longitude, other_latitude, other_longitude)

    min_distance = distance_to(
        clamp(latitude, south, north), clamp(longitude, west, east)
    )
    farthest_longitude = F.when(longitude - west > east - longitude, west).otherwise(
        east
    )
    max_distance = F.greatest(
        distance_to(south, farthest_longitude), distance_to(north, farthest_longitude)
    )
    in_range_df = probes.join(materialize(bounding_boxes), _CELL_KEYS).filter(
        min_distance <= radius_metres + _TOLERANCE_METRES
    )
    return in_range_df.select(
        *POINT_COLUMNS,
        *_CELL_KEYS,
        (max_distance <= radius_metres - _TOLERANCE_METRES).alias("whole"),
    )
