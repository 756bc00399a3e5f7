"""Recursively partition regions of the Jaccard space across the cluster until each fits in one task.

A region is identified by the ``anchor`` of its neighbourhood and the ``path`` of splits that produced it.
Its members are rows with a ``set_key``, a ``side`` and a ``load``. Every split assigns each candidate
pair to exactly one subregion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.llm import voronoi
from worksledger.llm.voronoi import BOTH, MIN_SPLIT_GAIN, LEFT, NUM_PIVOTS, RIGHT
from worksledger.llm.words import to_numpy_arrays
from worksledger.operators.frames import union_all
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

REGION = ["anchor", "path"]
MEMBER_COLUMNS = [*REGION, "side", "set_key", "load", "parent_load"]
# Side value for members that are all known to match each other. Their region has no size limit.
CLIQUE = 3
LOAD_COLUMN_SIDES = {"left_load": LEFT, "right_load": RIGHT}


def bounded_regions(sets: DataFrame, threshold_pct: int, max_load: int) -> DataFrame:
    """Split regions until each is within ``max_load``, has at most two sets or is a clique, and return the members.

    ``sets`` contains each ``set_key`` with its ``shingles``, its ``load`` and the sorted ``anchors`` of its
    neighbourhoods.
    """
    initial_columns = {
        "path": F.lit(""),
        "side": F.lit(BOTH),
        "parent_load": F.lit(None).cast("long"),
    }
    members = (
        sets.withColumn("anchor", F.explode("anchors"))
        .withColumns(initial_columns)
        .select(*MEMBER_COLUMNS)
    )
    completed = []
    while True:
        region_sizes = (
            members.filter(F.col("side") != CLIQUE)
            .groupBy(*REGION)
            .agg(
                F.count("*").alias("count"),
                F.sum("load").alias("total"),
                *[
                    F.sum(F.when(F.col("side").isin(BOTH, side), F.col("load"))).alias(
                        name
                    )
                    for name, side in LOAD_COLUMN_SIDES.items()
                ],
            )
        )
        oversized = materialize(
            region_sizes.filter((F.col("total") > max_load) & (F.col("count") > 2))
        )
        if oversized.isEmpty():
            return union_all([*completed, members])
        completed.append(join_group_aggregates(members, oversized, REGION, "left_anti"))
        # Drop regions with an empty side, since they contain no pairs.
        to_split = join_group_aggregates(members, oversized.dropna(), REGION)
        if len(completed) == 1:
            members = materialize(_extract_cores(to_split, sets, threshold_pct))
            continue
        is_stalled = F.coalesce(
            F.col("total") > (1 - MIN_SPLIT_GAIN) * F.col("parent_load"), F.lit(False)
        )
        has_small_side = F.least(*LOAD_COLUMN_SIDES) <= max_load / 2
        pivot_splits = _split_by_pivots(
            to_split.filter(~is_stalled & ~has_small_side),
            sets,
            threshold_pct,
            max_load,
        )
        members = materialize(
            pivot_splits.unionByName(
                _split_evenly(to_split.filter(is_stalled | has_small_side), max_load)
            )
        )


def _extract_cores(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Extract from each neighbourhood a core, around one pivot, whose internal pairs need no comparison.

    If the pivot belongs to an earlier neighbourhood, the core is all sets that also belong to it, as
    their pairs are joined there. Otherwise it is the sets with no earlier neighbourhood that lie within
    half the match radius of the pivot, which form a clique by the triangle inequality. This makes the
    cost of a group of near-duplicates linear rather than quadratic. The remaining sets still need to be
    compared with each other and with the core.
    """
    sets = sets.select(
        "set_key", "shingles", "anchors", F.get("anchors", 0).alias("first")
    )
    sampled_sets = (
        members.groupBy("anchor")
        .agg(F.min_by("set_key", _member_hash()).alias("set_key"))
        .join(sets, "set_key")
    )
    pivots = sampled_sets.select(
        "anchor", F.col("shingles").alias("pivot"), F.col("first").alias("pivot_first")
    )
    overlap = F.size(F.array_intersect("shingles", "pivot")).cast("long")
    is_near_pivot = (300 + threshold_pct) * overlap >= (100 + threshold_pct) * (
        F.size("shingles").cast("long") + F.size("pivot")
    )
    is_core = (
        F.when(
            F.col("pivot_first") != F.col("anchor"),
            F.array_contains("anchors", F.col("pivot_first")),
        )
        .when(F.col("first") == F.col("anchor"), is_near_pivot)
        .otherwise(False)
    )

    def build_side_map(**sides: int) -> Column:
        return F.create_map(
            *[F.lit(value) for path, side in sides.items() for value in (path, side)]
        )

    core_sides = F.when(
        F.col("first") == F.col("anchor"), build_side_map(core=CLIQUE, rim=LEFT)
    ).otherwise(build_side_map(rim=LEFT))
    assignments = F.explode(
        F.when(is_core, core_sides).otherwise(build_side_map(rest=BOTH, rim=RIGHT))
    ).alias("path", "side")
    with_pivots = join_group_aggregates(
        members.drop("path", "side").join(sets, "set_key"), pivots, ["anchor"]
    )
    return with_pivots.select("*", assignments).select(*MEMBER_COLUMNS)


def _split_by_pivots(
    members: DataFrame, sets: DataFrame, threshold_pct: int, max_load: int
) -> DataFrame:
    """Split regions into Voronoi cells and windows. Distances are computed per slice, with pivots replicated to each."""
    num_slices = F.ceil(F.col("total") / max_load)
    pivot_buckets = members.groupBy(
        *REGION, "total", F.pmod(_member_hash(), NUM_PIVOTS).alias("seat")
    )
    pivots = pivot_buckets.agg(F.min_by("set_key", _member_hash()).alias("set_key"))
    sliced = members.withColumn(
        "slice", F.pmod(F.xxhash64(_member_hash()), num_slices)
    ).unionByName(
        pivots.withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1))),
        allowMissingColumns=True,
    )

    def split_slice(key: tuple, table: pa.Table) -> pa.Table:
        pivot_rows = table.filter(table["seat"].is_valid()).sort_by("seat")
        member_rows = table.filter(table["seat"].is_null()).sort_by("set_key")
        distances = voronoi.jaccard_distances(
            to_numpy_arrays(member_rows["shingles"]),
            to_numpy_arrays(pivot_rows["shingles"]),
        )
        # Sorting the rows and seeding from the group key keeps task retries deterministic.
        rng = np.random.default_rng(
            xxhash.xxh3_64_intdigest(repr([part.as_py() for part in key]).encode())
        )
        member_indices, subregions, sides = voronoi.split_region(
            distances, member_rows["side"].to_numpy(), threshold_pct, rng
        )
        projected = member_rows.select(
            ["anchor", "set_key", "load", "total"]
        ).rename_columns({"total": "parent_load"})
        paths = pa.array(
            [f"{key[1].as_py()}/{subregion}" for subregion in subregions], pa.string()
        )
        return (
            projected.take(member_indices)
            .append_column("path", paths)
            .append_column("side", pa.array(sides, pa.int32()))
        )

    schema = "anchor long, path string, side int, set_key string, load long, parent_load long"
    with_shingles = sliced.join(sets.select("set_key", "shingles"), "set_key")
    return with_shingles.groupBy(*REGION, "slice").applyInArrow(split_slice, schema)


def _split_evenly(members: DataFrame, max_load: int) -> DataFrame:
    """Hash-partition each side into blocks and create a subregion for each pair of blocks.

    Used for regions that have one small side or are too dense to split by pivots.
    """
    left_blocks, right_blocks = (
        F.least(F.floor(2 * F.col(load_col) / max_load) + 1, F.lit(NUM_PIVOTS))
        for load_col in LOAD_COLUMN_SIDES
    )
    is_right = F.col("side") == RIGHT
    own_block = F.col("home")
    other_block = F.col("other")
    block_side = (
        F.when(own_block == other_block, BOTH)
        .when(own_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return (
        members.withColumn(
            "home",
            F.pmod(
                _member_hash(), F.when(is_right, right_blocks).otherwise(left_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_right, left_blocks).otherwise(right_blocks) - 1
                )
            ),
        )
        .withColumn(
            "side", F.when(F.col("side") == BOTH, block_side).otherwise(F.col("side"))
        )
        .withColumn(
            "part",
            F.when(is_right, other_block * NUM_PIVOTS + own_block).otherwise(
                own_block * NUM_PIVOTS + other_block
            ),
        )
        .withColumns(
            {"path": F.concat_ws("/", "path", "part"), "parent_load": F.col("total")}
        )
        .select(*MEMBER_COLUMNS)
    )


def _member_hash() -> Column:
    return F.xxhash64(*REGION, "set_key")
