"""Pivot-based partitioning of Jaccard space, and a similarity join for regions that fit in one task.

Follows Jacox and Samet (2008). A region is self-joined if its members are on side ``BOTH``;
otherwise its ``LEFT`` members are joined with its ``RIGHT`` members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from worksledger.llm.words import distinct

BOTH, LEFT, RIGHT = 0, 1, 2
NUM_PIVOTS = 8
# Minimum fraction of comparisons that a split must eliminate.
MIN_SPLIT_GAIN = 0.25
BLOCK_SETS = 512
MATRIX_CELLS = 2_000_000
# Well above floating-point rounding error, and well below any real difference between two distances.
TOLERANCE = 1e-11

Sets = Sequence[np.ndarray]


def split_region(
    distances: np.ndarray,
    sides: np.ndarray,
    threshold_pct: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition members by pivot distance, returning the member index, partition id and side of each assignment.

    Each member is assigned to the Voronoi cell of its nearest pivot, with ties broken randomly. By the
    triangle inequality it can have a match in another cell only if that cell's pivot is at most twice
    the join radius further away, so only then is it replicated to the window partition between the two
    cells. Every pair that can match is compared in exactly one partition.
    """
    nearest_cell = (distances + rng.random(distances.shape) * TOLERANCE).argmin(axis=1)
    excess_distance = distances - distances.min(axis=1, keepdims=True)
    member_idx, other_cell = np.nonzero(
        excess_distance <= 2 * (100 - threshold_pct) / 100 + 4 * TOLERANCE
    )
    nearest_cell = nearest_cell[member_idx]
    cell_sides = np.select(
        [nearest_cell == other_cell, nearest_cell < other_cell], [BOTH, LEFT], RIGHT
    )
    new_sides = np.where(
        sides[member_idx] == BOTH, cell_sides, sides[member_idx]
    ).astype(np.int8)
    return (
        member_idx,
        np.where(
            new_sides == RIGHT,
            other_cell * NUM_PIVOTS + nearest_cell,
            nearest_cell * NUM_PIVOTS + other_cell,
        ),
        new_sides,
    )


def join_region(
    sets: Sets, sides: np.ndarray, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each matching pair in a region once, in blocks of (row indices, column indices, match matrix).

    Regions are split as long as that saves comparisons. The remaining sets are so close together that
    window partitions would contain all of them, so they are compared with a block nested loop.
    """
    rng = np.random.default_rng(0)
    pending = [(np.arange(len(sets)), sides)]
    while pending:
        members, sides = pending.pop()
        if _pair_count(sides) > NUM_PIVOTS * len(members):
            pivots = select_sets(sets, rng.choice(members, NUM_PIVOTS, replace=False))
            member_idx, partition_ids, new_sides = split_region(
                jaccard_distances(select_sets(sets, members), pivots),
                sides,
                threshold_pct,
                rng,
            )
            partitions = [
                (
                    members[member_idx[partition_ids == pid]],
                    new_sides[partition_ids == pid],
                )
                for pid in distinct(partition_ids)
            ]
            if sum(
                _pair_count(partition_sides) for _, partition_sides in partitions
            ) <= (1 - MIN_SPLIT_GAIN) * _pair_count(sides):
                pending.extend(partitions)
                continue
        for rows, columns in _iter_block_pairs(members, sides):
            intersection, union = _intersection_and_union_sizes(
                select_sets(sets, rows),
                None if rows is columns else select_sets(sets, columns),
            )
            is_match = 100 * intersection >= threshold_pct * union
            yield rows, columns, np.triu(is_match, 1) if rows is columns else is_match


def jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    if not sets:
        return np.empty((0, len(pivots)))
    intersection, union = _intersection_and_union_sizes(sets, pivots)
    return 1 - intersection / union


def intersection_sizes(rows: Sets, columns: Sets | None = None) -> np.ndarray:
    """Return pairwise intersection sizes of ``rows`` with ``columns``, or with itself if ``columns`` is omitted.

    Computed as a product of incidence matrices, restricted to values shared by at least one pair.
    """
    if columns is None:
        values = np.sort(np.concatenate(rows))
        shared = distinct(values[1:][values[1:] == values[:-1]])
    else:
        shared = np.intersect1d(
            distinct(np.concatenate(rows)),
            distinct(np.concatenate(columns)),
            assume_unique=True,
        )
    counts = np.zeros((len(rows), len(columns or rows)), np.int64)
    chunk_size = max(1, MATRIX_CELLS // max(counts.shape))
    for start in range(0, len(shared), chunk_size):
        left = _incidence_matrix(rows, shared[start : start + chunk_size])
        right = (
            left
            if columns is None
            else _incidence_matrix(columns, shared[start : start + chunk_size])
        )
        counts += (left @ right.T).astype(np.int64)
    return counts


def select_sets(sets: Sets, indices: np.ndarray) -> list[np.ndarray]:
    return [sets[index] for index in indices]


def _intersection_and_union_sizes(
    rows: Sets, columns: Sets | None
) -> tuple[np.ndarray, np.ndarray]:
    intersection = intersection_sizes(rows, columns)
    return (
        intersection,
        np.add.outer([len(s) for s in rows], [len(s) for s in columns or rows])
        - intersection,
    )


def _incidence_matrix(sets: Sets, values: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix of which ``values`` each set contains. The values and each set must be sorted."""
    matrix = np.zeros((len(sets), len(values)), np.float32)
    for row, elements in zip(matrix, sets):
        in_range = elements[
            elements.searchsorted(values[0]) : elements.searchsorted(
                values[-1], "right"
            )
        ]
        positions = values.searchsorted(in_range)
        row[positions[values[positions] == in_range]] = 1
    return matrix


def _pair_count(sides: np.ndarray) -> int:
    num_both, num_left, num_right = np.bincount(sides, minlength=3)
    return num_both * (num_both - 1) // 2 + num_left * num_right


def _iter_block_pairs(
    members: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def get_blocks(side: int) -> list[np.ndarray]:
        side_members = members[sides == side]
        return [
            side_members[start : start + BLOCK_SETS]
            for start in range(0, len(side_members), BLOCK_SETS)
        ]

    self_join_blocks = get_blocks(BOTH)
    yield from (
        (rows, columns)
        for index, rows in enumerate(self_join_blocks)
        for columns in self_join_blocks[index:]
    )
    yield from (
        (rows, columns) for rows in get_blocks(LEFT) for columns in get_blocks(RIGHT)
    )
