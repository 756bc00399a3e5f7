"""Queries that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.llm.corpus import DOCUMENT_KEY, select_keyed_documents
from worksledger.llm.credentials import EXTENDED_DETECTORS, BASE_DETECTORS, find_secrets
from worksledger.llm.decontamination import find_benchmark_items
from worksledger.llm.jaccard import jaccard_join
from worksledger.llm.licenses import LICENSE_NOTICES, scan_licenses
from worksledger.llm.line_chunks import remove_repeated_chunks
from worksledger.llm.neighbourhoods import Similarity
from worksledger.llm.pieces import encode_documents
from worksledger.llm.sharding import assign_shards
from worksledger.llm.toxicity import ToxicityFilter
from worksledger.llm.url_rules import apply_url_rules
from worksledger.llm.vector_search import VectorIndex
from worksledger.llm.vocabulary import Vocabulary
from worksledger.operators.frames import spread
from worksledger.operators.joins import join_group_aggregates
from worksledger.sources.tables import table_path

# Crawl policy as (rule, verdict) pairs. Each rule is a host, including its subdomains, and a path prefix.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
TOXICITY_THRESHOLD = 0.7


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page. Pages with no matching rule are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        _create_literal_df(spark, URL_RULES, "rule", "verdict"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for a shuffle into 24 shards, with each document's stored size, checksum and position.

    The sharding strategy (``law``) balances row counts. Adding a shard would reassign all rows, so
    ``grown_shard`` is null. Null text is stored as zero bytes, like empty text.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 90% Jaccard threshold on three-word shingles."""
    docs = spread(read_corpus(spark, data_dir))
    return jaccard_join(docs, Similarity(width=3, percent=90)).drop("text_key", "leads")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licences. Base labels are name mentions; ``score`` is the best notice containment, or 0."""
    scanned = scan_licenses(
        read_corpus(spark, data_dir),
        _create_literal_df(spark, LICENSE_NOTICES, "label", "text"),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union("mentions.label", "notices.label")), ","
        ).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    index = VectorIndex.build(vectors)
    return index.search(
        queries, NUM_NEIGHBOURS, index.radius_for(queries, NUM_NEIGHBOURS)
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    encoded = encode_documents(spread(read_corpus(spark, data_dir)), Vocabulary.read())
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating it as a repository owned by its source.

    Base detector matches are always included. Extended detector matches are included only if the
    secret is classified as live.
    """
    docs = read_corpus(spark, data_dir)
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    all_kinds = F.lit(base_kinds + [detector.kind for detector in EXTENDED_DETECTORS])
    span_struct = F.struct(
        "start", F.array_position(all_kinds, F.col("kind")), "kind", "end", "status"
    )
    findings = (
        find_secrets(docs, repository="doc_id", owner="source")
        .filter(F.col("kind").isin(base_kinds) | (F.col("status") == "live"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(span_struct)).alias("found"))
    )
    spans = F.coalesce("found", F.array())

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(spans, lambda span: span[field].isin(*values))

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return join_group_aggregates(
        select_keyed_documents(docs), findings, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        *[
            F.size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        *[
            F.size(filter_spans("status", status)).cast("long").alias(f"n_{status}")
            for status in ("live", "example")
        ],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate chunks and long passages from each document's ``text``, and report ``lines_removed``."""
    return remove_repeated_chunks(
        read_corpus(spark, data_dir).select("doc_id", "text"), count_as="lines_removed"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and maximum ``containment``."""
    docs = read_corpus(spark, data_dir)
    leaks = (
        find_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("containment").alias("containment"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_group_aggregates(
        select_keyed_documents(docs), leaks, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.isnotnull("containment").alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a filter trained without the labels of the ``held_out`` third.

    ``predicted`` uses a single fixed threshold; ``rejected`` uses the calibrated per-language threshold.
    """
    docs = spread(read_corpus(spark, data_dir))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = ToxicityFilter.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    ).judge(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], *columns: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this needs no Python workers on the executors."""
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.array(*[F.struct(*map(F.lit, row)) for row in rows])))
        .toDF(*columns)
    )
