"""Douglas-Peucker simplification, applied to each ring independently."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A closed ring needs at least three vertices plus the closing position.
MIN_POSITIONS = 4


def simplified_ring_indexes(ring: Column, tolerance: float) -> Column:
    """Return the indexes to keep in a closed ring so no dropped position deviates by more than ``tolerance``."""

    @F.pandas_udf("array<int>")
    def simplify_udf(coordinates: pd.Series) -> pd.Series:
        return coordinates.map(
            lambda flat_ring: _douglas_peucker(
                flat_ring[0::2] + 1j * flat_ring[1::2], tolerance
            )
        )

    return simplify_udf(F.flatten(ring))


def _douglas_peucker(points: np.ndarray, tolerance: float) -> list[int]:
    """Return the indexes to keep by repeatedly splitting the span with the largest deviation.

    Points are represented as complex numbers.
    """
    if len(points) <= MIN_POSITIONS:
        return list(range(len(points)))
    span_heap: list[tuple[float, int, int, int]] = []

    def push_span(first: int, last: int) -> None:
        if last - first > 1:
            offsets = points[first + 1 : last] - points[first]
            chord = points[last] - points[first]
            distances = np.abs(
                offsets - (offsets / chord).real.clip(0, 1) * chord
                if chord
                else offsets
            )
            farthest = int(distances.argmax())
            heapq.heappush(
                span_heap, (-distances[farthest], first, first + 1 + farthest, last)
            )

    retained_indexes = [0, len(points) - 1]
    push_span(*retained_indexes)
    while span_heap and (
        -span_heap[0][0] > tolerance or len(retained_indexes) < MIN_POSITIONS
    ):
        _, first, farthest, last = heapq.heappop(span_heap)
        retained_indexes.append(farthest)
        push_span(first, farthest)
        push_span(farthest, last)
    return sorted(retained_indexes)
