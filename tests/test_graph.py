import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import collect_rows, run_named_query
from worksledger.operators.graph import (
    connected_components,
    resolve_chains,
    weighted_pagerank,
)
from worksledger.plans.networks.ventures import partner_influence


def solve_pagerank(weights):
    nodes = sorted({node for node, _ in weights})
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (node, neighbour), weight in weights.items():
        matrix[index[neighbour], index[node]] = weight
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_labels_chain_star_and_small_subgraphs(
    spark, edges_per_task
):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    members = defaultdict(set)
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    ).collect()
    for node, component in labels:
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-9},
        {-1, -2},
        set(chain),
        set(range(1000, 1300)),
    ]
    assert len(labels) == 703 and all(
        component in nodes for component, nodes in members.items()
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(f"c{step}", f"c{step + 1}") for step in range(21)]
    edge_cases = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("tail", "x"),
        ("stop", None),
        ("to", "stop"),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(chain + edge_cases, "node string, successor string")
    )
    expected = {f"c{step}": ("c21", 21 - step) for step in range(21)} | {
        "stop": ("stop", 0),
        "to": ("stop", 1),
    }
    expected |= dict.fromkeys(["self", "x", "y", "z", "tail"], (None, None))
    assert {
        node: (terminal, hops) for node, terminal, hops in resolved_df.collect()
    } == expected


def test_pagerank_is_accurate_on_slow_converging_star_graph(spark):
    weights = {pair: leaf for leaf in range(1, 200) for pair in ((0, leaf), (leaf, 0))}
    edges_df = spark.createDataFrame(
        [(*pair, w) for pair, w in weights.items()],
        "node int, neighbour int, weight int",
    )
    scores = {row.node: row.score for row in weighted_pagerank(edges_df).collect()}
    assert scores == pytest.approx(solve_pagerank(weights), rel=1e-7)


def test_pagerank_does_not_broadcast(spark, monkeypatch):
    written, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written.append(self._df) or parquet(self, path),
    )
    weights = {
        pair: w
        for a, b, w in [("a", "b", 1), ("b", "c", 3), ("x", "y", 2)]
        for pair in ((a, b), (b, a))
    }
    rows = [(*pair, w) for pair, w in weights.items()]
    scores_df = weighted_pagerank(
        spark.createDataFrame(rows, "node string, neighbour string, weight int")
    )
    assert {row.node: row.score for row in scores_df.collect()} == pytest.approx(
        solve_pagerank(weights), rel=1e-7
    )
    assert not any(
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
        for df in (*written, scores_df)
    )


def test_partner_influence_matches_exact_pagerank(spark, tables):
    firms_by_contract = defaultdict(list)
    for membership in run_named_query(tables, "contract_firms"):
        firms_by_contract[membership["contract_id"]].append(membership["firm"])
    weights = Counter(
        pair for firms in firms_by_contract.values() for pair in permutations(firms, 2)
    )
    actual = collect_rows(partner_influence(spark, tables))
    assert {row["firm"]: row["influence"] for row in actual} == pytest.approx(
        solve_pagerank(weights), rel=1e-7
    )
    assert {row["firm"]: row["partner_weight"] for row in actual} == Counter(
        firm for firm, _ in weights.elements()
    )
