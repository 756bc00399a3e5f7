"""Deterministic shuffling into shards. A row's position depends only on its row number, the row count and a seed."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.llm.corpus import lookup_table
from worksledger.scratch import materialize

FEISTEL_ROUNDS = 6
# Whenever a cycle walk could exceed this limit, each step terminates it with probability at least 15/16.
MAX_CYCLE_WALK_STEPS = 64
# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
PARTITION_SHIFT = 33


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, replacing any columns with those names.

    Rows are numbered in ``order_by`` order, nulls first, and the permuted numbers are assigned to shards
    round-robin. Shard sizes therefore differ by at most one row, and slots are contiguous from 0. Ties
    are broken by a hash of the whole row, which makes the result independent of how the input is
    partitioned. Duplicate rows each get their own position. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = f"number_{uuid.uuid4().hex}"
    numbered, row_count = _add_row_numbers(
        df.drop("shard", "slot"), order_by, index_col
    )
    permuted = numbered.withColumn(
        index_col, permute(F.col(index_col), row_count, seed)
    )
    shard_columns = {
        "shard": (F.col(index_col) % num_shards).cast("int"),
        "slot": _integer_divide(F.col(index_col), num_shards),
    }
    return permuted.withColumns(shard_columns).drop(index_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to one directory per shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute(
    index: Column, domain_size: int, seed: int = 0, inverse: bool = False
) -> Column:
    """Apply a seeded permutation of the integers in ``[0, domain_size)``, or its inverse.

    A Feistel network permutes the smallest square domain that contains them. Out-of-range results are
    mapped back into range by cycle walking (Black and Rogaway, 2002).
    """
    radix = math.isqrt(max(domain_size, 1) - 1) + 1
    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse))

    def make_state(high: Column, low: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"))

    def apply_round(state: Column, round_index: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed), round_index, state["high" if inverse else "low"]),
            radix,
        )
        if inverse:
            return make_state(F.pmod(state["low"] - round_hash, radix), state["high"])
        return make_state(state["low"], F.pmod(state["high"] + round_hash, radix))

    def apply_feistel(value: Column) -> Column:
        initial_state = make_state(_integer_divide(value, radix), value % radix)
        return F.aggregate(
            rounds,
            initial_state,
            apply_round,
            lambda state: state["high"] * radix + state["low"],
        )

    return F.aggregate(
        F.sequence(
            F.lit(0), F.lit(min(radix * radix - domain_size, MAX_CYCLE_WALK_STEPS))
        ),
        index.cast("long"),
        lambda value, step: F.when(
            (step == 0) | (value >= domain_size), apply_feistel(value)
        ).otherwise(value),
        lambda value: F.when(
            value >= domain_size, F.raise_error("a cycle walk did not end")
        ).otherwise(value),
    )


def _add_row_numbers(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers as ``index_col``, and return the result with its row count.

    Each range partition numbers its own rows, so only one count per partition is needed for the offsets.
    The sorted rows are materialized because range boundaries are sampled and could change on recomputation.
    """
    temp_col = f"{index_col}_tie"
    partition_col = f"{index_col}_origin"
    # Reduce skew by using the source partition id to spread identical rows, whose order doesn't matter, across ranges.
    with_tiebreakers = df.withColumns(
        {
            temp_col: F.xxhash64(F.struct("*").cast("string")),
            partition_col: F.spark_partition_id(),
        }
    )
    ordered = with_tiebreakers.repartitionByRange(
        *order_by, temp_col, partition_col
    ).sortWithinPartitions(*order_by, temp_col)
    with_ids = materialize(
        ordered.withColumn(index_col, F.monotonically_increasing_id()).drop(
            temp_col, partition_col
        )
    )

    base_id = F.shiftleft(F.shiftright(index_col, PARTITION_SHIFT), PARTITION_SHIFT)
    preceding_rows = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = lookup_table(
        with_ids.groupBy(base_id.alias(partition_col))
        .count()
        .select(partition_col, preceding_rows.alias(temp_col))
    )
    numbered = with_ids.join(offsets, base_id == F.col(partition_col)).withColumn(
        index_col, F.col(index_col) - base_id + F.col(temp_col)
    )
    return numbered.drop(temp_col, partition_col), with_ids.count()


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
