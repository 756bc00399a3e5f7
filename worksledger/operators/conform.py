"""Conform records from different sources to a common set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.functions import first_matching_label
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.keys import drop_blank_keys, first_per_key


def conform_to_master(df: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Left join to the master table and flag matched rows with ``in_master``."""
    return df.join(master.withColumn("in_master", F.lit(True)), key, "left").fillna(
        False, ["in_master"]
    )


def deduplicate_overrides(overrides: DataFrame) -> DataFrame:
    """Keep one override per non-blank old code, choosing the lowest replacement code."""
    order = [F.asc_nulls_last("current_psgc_code"), F.asc_nulls_last("reason")]
    return first_per_key(
        drop_blank_keys(overrides, "old_psgc_code"), ["old_psgc_code"], order
    )


def apply_code_overrides(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Remap ``psgc_code`` non-transitively, adding the original as ``source_psgc_code`` and the override reason.

    An override with a null replacement leaves the code unchanged but still records its reason.
    """
    replacements = deduplicate_overrides(overrides).select(
        F.col("old_psgc_code").alias("psgc_code"),
        "current_psgc_code",
        F.col("reason").alias("code_override_reason"),
    )
    code_cols = {
        "source_psgc_code": F.col("psgc_code"),
        "psgc_code": F.coalesce("current_psgc_code", "psgc_code"),
    }
    return (
        join_group_aggregates(df, replacements, ["psgc_code"], "left")
        .withColumns(code_cols)
        .drop("current_psgc_code")
    )


def merge_sources(
    primary: DataFrame,
    secondary: DataFrame,
    keys: Sequence[str],
    shared_cols: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Full outer join two sources into one row per key. Each source must be unique on ``keys``.

    Each of ``shared_cols`` takes the primary value, falling back when null to the secondary column
    of the same name with ``prefix``. ``in_primary`` and ``in_secondary`` flag which sources have the key.
    """
    joined = primary.withColumn("in_primary", F.lit(True)).join(
        secondary.withColumn("in_secondary", F.lit(True)), list(keys), "full"
    )
    merged = joined.withColumns(
        {name: F.coalesce(name, f"{prefix}{name}") for name in shared_cols}
    )
    return merged.drop(*[f"{prefix}{name}" for name in shared_cols]).fillna(
        False, ["in_primary", "in_secondary"]
    )


def provenance(primary: str, secondary: str) -> Column:
    """Label a ``merge_sources`` row with ``BOTH`` or the only source that has its key."""
    return first_matching_label(
        {
            "BOTH": F.col("in_primary") & F.col("in_secondary"),
            primary: F.col("in_primary"),
        },
        secondary,
    )
