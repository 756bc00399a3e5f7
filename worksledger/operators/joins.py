"""Join helpers that handle large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Conservative size estimate for one broadcast row: a delivery name plus a few attributes.
DELIVERY_BYTES = 256


def broadcast_if_small(
    df: DataFrame, size_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, otherwise a shuffle hash join."""
    return F.broadcast(df) if size_bytes <= limit_bytes else df.hint("shuffle_hash")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows using null-safe key equality.

    This replaces a window over the whole group, which would put a skewed group in one task. Null-safe
    keys also stop the join from reusing the shuffle that produced ``aggregates``; adaptive query
    execution can split a skewed key only if both sides are shuffled for the join itself.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aggregates.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_deliveries(
    df: DataFrame,
    deliveries: DataFrame,
    key: str,
    max_deliveries: int,
    how: str = "inner",
) -> DataFrame:
    """Join large rows, each with a ``file_path``, to a deliveries table of at most ``max_deliveries`` rows.

    Broadcast the deliveries if they fit, to avoid shuffling ``df``. Otherwise add the file to the join
    key to avoid skew: one delivery may hold a large share of the rows, but one file cannot.
    """
    if max_deliveries * DELIVERY_BYTES <= BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(deliveries), key, how)
    file_deliveries = join_group_aggregates(
        df.select("file_path", key).distinct(), deliveries, [key]
    )
    return join_group_aggregates(df, file_deliveries, ["file_path", key], how)
