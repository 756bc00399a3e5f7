"""Graph algorithms on edge tables. Each materializes its state between iterations to truncate lineage."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

EDGES_PER_TASK = 500_000
STEPS_PER_CHECKPOINT = 8


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge table with a representative of its ``component``.

    The graph is contracted iteratively. Each task finds the local components of a bounded range of
    edges, regardless of degree skew. A node that appears in several partitions connects their local
    components, and those edges form the next, smaller graph. Representatives are chosen at random,
    which shrinks even a long chain by a constant factor per iteration.
    """
    edges = materialize(edges.toDF("a", "b"))
    schema = edges.toDF("node", "component").schema
    label_history: list[DataFrame] = []
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        seed = F.lit(len(label_history))
        partitioned = edges.repartitionByRange(num_partitions, "a", "b")
        hashed = partitioned.withColumns(
            {"lot_a": F.xxhash64(seed, "a"), "lot_b": F.xxhash64(seed, "b")}
        )
        components = materialize(hashed.mapInPandas(_label_local_components, schema))
        if num_partitions == 1:
            break
        label = F.min_by("component", F.xxhash64(seed, "component")).alias("label")
        label_history.append(materialize(components.groupBy("node").agg(label)))
        cross_edges = components.join(label_history[-1], "node").where(
            "component != label"
        )
        edges = materialize(
            cross_edges.select("label", "component").toDF("a", "b").distinct(),
            replacing=[edges, components],
        )

    for labels in reversed(label_history):
        resolved = labels.join(components.toDF("label", "component"), "label", "left")
        component = F.coalesce("component", "label").alias("component")
        components = materialize(
            resolved.select("node", component), replacing=[labels, components]
        )
    return components


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the total edge ``weight`` and PageRank ``score`` of each ``node`` in an undirected graph.

    ``edges`` has columns ``node``, ``neighbour`` and ``weight``, with each edge in both directions.
    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev iteration applies
    (Golub and Varga, 1961). It scales the error by ``tolerance`` in under a third of the steps of
    power iteration, and the step count is known in advance.

    All joins are shuffle joins, since a broadcast would send the scores or edges through the driver
    on every step. To keep the shuffles small, nodes use numeric ids until the final join.
    """
    totals = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    nodes = materialize(totals.withColumn("id", F.monotonically_increasing_id()))
    uniform_score = 1 / max(nodes.count(), 1)
    targets = nodes.select(
        F.col("node").alias("neighbour"), F.col("id").alias("target")
    )
    indexed_edges = edges.join(nodes.hint("merge"), "node").join(
        targets.hint("merge"), "neighbour"
    )
    transitions = indexed_edges.select(
        "id", "target", (F.col("weight") / F.col("total")).alias("share")
    )
    # Add a self-loop with a null share to each node to carry its last two scores forward.
    links = materialize(
        transitions.unionByName(nodes.select("id", F.col("id").alias("target")), True)
    )
    agg_exprs = [
        F.coalesce(F.sum(F.col("share") * F.col("score")), F.lit(0.0)).alias("inflow"),
        *[
            F.max(F.when(F.isnull("share"), F.col(name))).alias(name)
            for name in ("score", "previous")
        ],
    ]

    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    scores = checkpoint = nodes.select(
        "id",
        F.lit(uniform_score).alias("score"),
        F.lit(uniform_score).alias("previous"),
    )
    relaxation = 1.0
    for step in range(1, math.ceil(math.log(tolerance / 2, convergence_rate)) + 1):
        inflows = (
            join_group_aggregates(links, scores.hint("merge"), ["id"])
            .groupBy(F.col("target").alias("id"))
            .agg(*agg_exprs)
        )
        base_score = (1 - damping) * uniform_score + damping * F.col("inflow")
        accelerated_score = relaxation * base_score + (1 - relaxation) * F.col(
            "previous"
        )
        scores = inflows.select(
            "id", accelerated_score.alias("score"), F.col("score").alias("previous")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint = materialize(scores, replacing=[checkpoint])
        relaxation = 1 / (1 - damping**2 * (2 if step == 1 else relaxation) / 4)
    return scores.join(nodes.hint("merge"), "id").select(
        "node", F.col("total").alias("weight"), "score"
    )


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the ``end`` of its ``successor`` chain and count the ``hops``.

    Nodes must be unique. A chain ends at a node with a null successor or no row. Both results are
    null for nodes that lead into a cycle. Uses pointer jumping, doubling the distance each iteration.
    """
    has_successor = F.isnotnull("successor")
    first_hop = {
        "end": F.coalesce("successor", "node"),
        "hops": has_successor.cast("bigint"),
        "open": has_successor,
    }
    paths = materialize(successors.withColumns(first_hop).select("node", *first_hop))
    prev_unresolved = None
    num_unresolved = paths.where("open").count()
    # Each iteration resolves part of every unresolved chain, so no progress means only cycles remain.
    while num_unresolved not in (0, prev_unresolved):
        joined = paths.join(
            paths.toDF("end", "next_end", "next_hops", "next_open"), "end", "left"
        )
        paths = materialize(
            joined.select(
                "node",
                F.coalesce("next_end", "end").alias("end"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
                F.coalesce("next_open", F.lit(False)).alias("open"),
            ),
            replacing=[paths],
        )
        prev_unresolved = num_unresolved
        num_unresolved = paths.where("open").count()
    return paths.select(
        "node",
        *[F.when(~F.col("open"), F.col(name)).alias(name) for name in ("end", "hops")],
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges from ``src`` to ``dst`` to a union-find forest that maps each node to the lowest node in its tree."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_local_components(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in one partition with the member of its local component that has the lowest hash."""
    if not (frames := list(frames)):
        return
    edges = pd.concat(frames)
    endpoints = pd.concat([edges["a"], edges["b"]])
    hashes = np.concatenate([edges["lot_a"], edges["lot_b"]])
    nodes = pd.Index(endpoints.iloc[np.argsort(hashes)].unique())
    roots = merge_roots(
        np.arange(len(nodes)),
        nodes.get_indexer(edges["a"]),
        nodes.get_indexer(edges["b"]),
    )
    yield pd.DataFrame({"node": nodes, "component": nodes[roots]})
