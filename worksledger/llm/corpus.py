"""Document keys and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.operators.joins import broadcast_if_small
from worksledger.scratch import materialize

DOCUMENT_KEY = ["doc_id", "text_key"]
LOOKUP_LIMIT_BYTES = 64 * 1024 * 1024
KEY_BYTES = 32


def select_keyed_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key (``doc_id``, ``text_key``), ``text`` and ``extra_cols``."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "text", *extra_cols
    )


def document_sort_key() -> Column:
    """Return the sort key for choosing a canonical document: by ID, nulls last. Requires the key columns."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)


def document_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Build the condition for joining raw documents to a materialized DataFrame on the document key."""
    return docs["doc_id"].eqNullSafe(keyed_df["doc_id"]) & (
        F.xxhash64(docs["text"]) == keyed_df["text_key"]
    )


def lookup_table(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize a join input and broadcast it if its estimated size is small, to avoid shuffling document text."""
    materialized_df = materialize(df)
    size_bytes = (
        materialized_df.agg(
            F.sum(F.lit(KEY_BYTES).cast("long") + payload_bytes)
        ).first()[0]
        or 0
    )
    return broadcast_if_small(materialized_df, size_bytes, LOOKUP_LIMIT_BYTES)


def doc_id_ddl(docs: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``, using its type in ``docs``."""
    return f"doc_id {docs.select('doc_id').dtypes[0][1]}"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
