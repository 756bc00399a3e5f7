"""Pairwise overlap areas between territories, computed per grid cell and then summed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.functions.geometry import edge_ends
from worksledger.operators.frames import spread
from worksledger.operators.spatial import BoundaryGrid

# In square degrees. Smaller overlaps within a cell are rounding error along a shared border.
AREA_EPSILON = 1e-13


def compute_overlap_areas(grid: BoundaryGrid) -> DataFrame:
    """Return the planar intersection ``area`` of each overlapping pair of codes, with ``code_a`` < ``code_b``."""
    cell_size = 1 / grid.cells_per_degree

    @F.pandas_udf("array<struct<code_a: string, code_b: string, area: double>>")
    def cell_overlaps_udf(
        codes: pd.Series, edge_counts: pd.Series, edges: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _compute_cell_overlaps(*cell, cell_size)
                for cell in zip(codes, edge_counts, edges)
            ],
            dtype=object,
        )

    def to_cell_coordinates(edge):
        corner = [F.col("cell_x") * cell_size, F.col("cell_y") * cell_size]
        return F.array(
            *[
                coordinate - origin
                for coordinate, origin in zip(edge_ends(edge), corner * 2)
            ]
        )

    multi_code_cells = spread(grid.cells).where(
        F.size(F.array_distinct("parts.code")) > 1
    )
    edge_counts = F.transform("parts.edges", lambda edges: F.size(edges))
    coordinates = F.flatten(F.transform(F.flatten("parts.edges"), to_cell_coordinates))
    cell_overlaps = multi_code_cells.select(
        F.inline(cell_overlaps_udf("parts.code", edge_counts, coordinates))
    )
    return cell_overlaps.groupBy("code_a", "code_b").agg(F.sum("area").alias("area"))


def _compute_cell_overlaps(
    codes: np.ndarray,
    edge_counts: np.ndarray,
    coordinates: np.ndarray,
    cell_size: float,
) -> list[dict]:
    """Compute pairwise overlap areas within one cell by trapezoidal decomposition.

    The cell is split into horizontal strips in which no edges end or cross. Adjacent edges in a strip
    bound a trapezoid, so its width at mid-height gives its exact area. The parity of the edges to
    its east determines which polygons cover it.
    """
    edges = coordinates.reshape(-1, 4)
    polygon_ids = np.repeat(np.arange(len(codes)), edge_counts)
    non_horizontal = edges[:, 1] < edges[:, 3]
    # The cell's left and right sides also bound trapezoids, but belong to no polygon.
    x1, y1, x2, y2 = np.vstack(
        [
            edges[non_horizontal],
            [0, 0, 0, cell_size],
            [cell_size, 0, cell_size, cell_size],
        ]
    ).T
    polygon_ids = np.append(polygon_ids[non_horizontal], [-1, -1])
    slope = (x2 - x1) / (y2 - y1)
    intercept = x1 - slope * y1

    with np.errstate(divide="ignore", invalid="ignore"):
        intersection_y = (intercept - intercept[:, None]) / (slope[:, None] - slope)
    on_edge = (y1 < intersection_y) & (intersection_y < y2)
    strip_bounds = np.unique(
        np.clip(
            np.concatenate([y1, y2, intersection_y[on_edge & on_edge.T]]), 0, cell_size
        )
    )
    mid_y = (strip_bounds[:-1] + strip_bounds[1:]) / 2

    strip_ids, edge_ids = np.nonzero((y1 <= mid_y[:, None]) & (mid_y[:, None] < y2))
    x = np.clip(
        x1[edge_ids] + slope[edge_ids] * (mid_y[strip_ids] - y1[edge_ids]), 0, cell_size
    )
    order = np.lexsort((-x, strip_ids))
    strip_ids = strip_ids[order]
    x = x[order]
    crosses = polygon_ids[edge_ids[order], None] == np.arange(len(codes))
    crossing_counts = np.cumsum(crosses, axis=0)
    inside = (
        crossing_counts
        - (crossing_counts - crosses)[np.searchsorted(strip_ids, strip_ids)]
    ) % 2
    area = np.maximum(x - np.append(x[1:], 0), 0) * np.diff(strip_bounds)[strip_ids]

    unique_codes = np.unique(codes)
    covered = inside @ (codes[:, None] == unique_codes) > 0
    overlaps = np.triu(covered.T * area @ covered, 1)
    return [
        {"code_a": unique_codes[a], "code_b": unique_codes[b], "area": overlaps[a, b]}
        for a, b in np.argwhere(overlaps > AREA_EPSILON)
    ]
