"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows and
preserves all input columns, regardless of their names.

Null and empty texts pass through as zero-word documents, and long texts are not truncated. Ties are
broken by treating the smallest id as the original, with nulls last. Every stage treats duplicate rows
as one document, and the Jaccard join deduplicates them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.llm.decontamination import decontaminate
from worksledger.llm.jaccard import drop_near_duplicates
from worksledger.llm.line_chunks import remove_repeated_chunks
from worksledger.llm.neighbourhoods import Similarity
from worksledger.llm.pieces import encode_documents
from worksledger.llm.queries import read_corpus
from worksledger.llm.toxicity import ToxicityFilter
from worksledger.llm.vocabulary import Vocabulary
from worksledger.operators.frames import spread
from worksledger.scratch import materialize
from worksledger.settings import default_settings

# Cap the size of Arrow batches sent to Python. At Spark's default, the buffers use much of a small executor's memory.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        return ToxicityFilter.fit(
            docs, read_corpus(spark, sf_dir, "labels")
        ).keep_clean(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks and long passages, drop documents emptied as a result, and recompute ``n_chars``."""
    deduped_df = remove_repeated_chunks(docs, drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        return decontaminate(
            docs, read_corpus(spark, sf_dir, "benchmark"), width=5, percent=80
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``token_ids`` and a ``lossless`` flag for whether the text round-trips."""
    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        return materialize(encode_documents(docs, Vocabulary.read()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = spread(read_corpus(spark, sf_dir))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=[docs])
    return docs
