"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.statements import statements

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row text_key lines removed hashes words score threshold rejected toxic count shingles set_key family digest
    token host chunk kind owner item_id containment leads line turn passage original _group_doc_id
""".split()

# Null and duplicate ids, duplicate rows, and null or blank texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\n "),
    (None, None),
    (None, "a text without any id"),
    (-4, "the very same row\ncomes twice over"),
    (-4, "the very same row\ncomes twice over"),
    (-5, "one id"),
    (-5, "with two texts: É İ \N{KELVIN SIGN} 梦 \N{GRINNING FACE}"),
]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_reference_query(data_dir: Path, name: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = conn.sql(statements()[name])
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
