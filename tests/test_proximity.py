"""Check that processing dense areas in blocks matches a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from worksledger.plans.geography.crowding import count_neighbours, find_work_sites


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    dense_points = rng.normal([14.5, 121.0], 0.0004, (500, 2))
    sparse_points = rng.normal([14.5, 121.0], 0.003, (200, 2))
    chain = np.linspace([21.9, 126.0], [21.9, 126.04], 85)
    return np.vstack(
        [
            dense_points,
            sparse_points,
            chain,
            np.tile(dense_points[0], (300, 1)),
            [[4.0, 116.0]],
        ]
    )


@pytest.fixture(scope="module")
def within_reach(points):
    latitude, longitude = np.radians(points).T
    unit_vectors = np.c_[
        np.cos(latitude) * np.cos(longitude),
        np.cos(latitude) * np.sin(longitude),
        np.sin(latitude),
    ]
    chord_lengths = np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2)
    return 2 * 6_371_000 * np.arcsin(chord_lengths / 2) <= 50


@pytest.mark.parametrize("crowd", [12, 10_000])
def test_neighbour_counts_match_brute_force(spark, points, within_reach, crowd):
    ids = np.array([f"C{i * 7919 % 10007:05d}" for i in range(len(points))])
    categories = np.array(
        [("Roads", "Bridges", None)[i % 3] for i in range(len(points))]
    )
    rows = [
        *zip(ids.tolist(), categories, *points.T.tolist()),
        ("lost", None, None, 121.0),
        ("abroad", None, 0.0, 0.0),
    ]
    adjacency = within_reach & ~np.eye(len(points), dtype=bool)
    expected = [
        {
            "contract_id": contract_id,
            "neighbours": neighbour_mask.sum(),
            "same_category_neighbours": (
                (categories[neighbour_mask] == category).sum() if category else 0
            ),
            "first_neighbour": min(ids[neighbour_mask]),
        }
        for contract_id, category, neighbour_mask in zip(ids, categories, adjacency)
        if neighbour_mask.any()
    ]
    contracts_df = spark.createDataFrame(
        rows, "contract_id string, category string, latitude double, longitude double"
    )
    assert_same_rows(count_neighbours(contracts_df, crowd=crowd), expected)


@pytest.mark.parametrize("crowd", [12, 10_000])
def test_work_sites_match_brute_force(spark, points, within_reach, crowd):
    site_ids = np.arange(len(points))
    while (
        min_site_ids := np.where(within_reach, site_ids, len(points)).min(axis=1)
    ).tolist() != site_ids.tolist():
        site_ids = min_site_ids
    contract_ids = np.array([("A", "a", " ", None)[i % 4] for i in range(len(points))])
    expected = [
        {
            "object_id": object_id,
            "site_id": site_id,
            "site_components": (site_ids == site_id).sum(),
            "site_contracts": len(set(contract_ids[site_ids == site_id]) - {" ", None}),
        }
        for object_id, site_id in enumerate(site_ids)
    ]
    rows = list(zip(range(len(points)), contract_ids, *points.T.tolist()))
    schema = "object_id long, contract_id string, latitude double, longitude double"
    assert_same_rows(
        find_work_sites(spark.createDataFrame(rows + rows[:9], schema), crowd=crowd),
        expected,
    )
