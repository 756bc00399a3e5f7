"""Small helpers for building DataFrame query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName
from worksledger.functions.documents import parse_document


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer would inline the expression into every downstream
    filter on it. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_document(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, which is null unless the text is exactly one JSON value.

    Must be used under ``settings.json_parsing_conf``.
    """
    return with_computed(df, "document", parse_document(json_col))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism before work that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would leave these rows in only a few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def spread(scan: DataFrame) -> DataFrame:
    """Apply ``repartition_across_cores`` to a scan unless it already has at least one partition per core."""
    has_enough_partitions = (
        scan.rdd.getNumPartitions() >= scan.sparkSession.sparkContext.defaultParallelism
    )
    return scan if has_enough_partitions else repartition_across_cores(scan)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Fails if their columns differ."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
