"""Deduplicate runs of lines across the corpus, regardless of their position in a document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    lookup_table,
    document_sort_key,
)
from worksledger.operators.frames import with_computed
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

PASSAGE_WORDS = 50
LINE_KEY = [*DOCUMENT_KEY, "line"]


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    drop_emptied: bool = False,
    count_as: str | None = None,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate chunk, preserving all document columns.

    Among byte-identical chunks, the one with the smallest ``doc_id`` and line number is kept;
    null ids sort last. Duplicates within a single document are also removed.

    A few long duplicated lines may not cover a whole chunk, so a second pass deduplicates runs of more
    than ``passage_words`` words among the remaining lines. Pass None to skip that step.

    All other lines keep their bytes and order, and the first occurrence of a non-blank line is always
    kept. Null and empty texts, short single-line texts and whitespace-only chunks are unchanged.
    Duplicate rows are treated as one document and are not deduplicated against each other.

    A document that loses all its lines gets an empty text, or is dropped if ``drop_emptied`` is set.
    ``count_as`` names a column to add, or replace, with the number of lines removed.
    """
    duplicate_lines = _find_duplicate_chunk_lines(docs, window)
    if passage_words is not None:
        duplicate_lines = materialize(duplicate_lines)
        duplicate_lines = duplicate_lines.unionByName(
            _find_duplicate_passage_lines(docs, duplicate_lines, passage_words)
        )
    removals = duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line").alias("removed")
    )
    removals = lookup_table(removals, 16 + 4 * F.size("removed"))
    joined = join_group_aggregates(
        select_keyed_documents(docs, F.struct("*").alias("row")).drop("text"),
        removals,
        DOCUMENT_KEY,
        "left",
    )
    joined = with_computed(
        joined, "lines", F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
    )
    if drop_emptied:
        joined = joined.filter(
            F.isnull("removed") | (F.size("removed") < F.size("lines"))
        )

    retained_lines = F.transform(
        F.array_except(_line_numbers(), "removed"), lambda line: F.get("lines", line)
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.array_join(retained_lines, "\n"), "row.text")
    )
    if count_as:
        row = row.withField(
            count_as, F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
        )
    return joined.select(F.inline(F.array(row)))


def line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Split documents into chunks with the document key, zero-based ``first_line``, ``n_lines`` and ``passage``.

    Uses content-defined chunking: a cyclic-polynomial rolling hash covers the hashes of the last
    ``window`` lines, and a chunk ends at each local minimum. Boundaries therefore depend only on nearby
    lines and are stable when a passage shifts. Chunks average three lines, and have at least two unless
    the text has only one.
    """
    if not 1 <= window <= 64:
        raise ValueError("the window must have 1 to 64 lines")

    def rolling_hash(line: Column) -> Column:
        window_hashes = [
            F.coalesce(F.get("hashes", line - lag), F.lit(0)) for lag in range(window)
        ]
        return reduce(
            Column.bitwiseXOR, map(_rotate_left, window_hashes, range(window))
        )

    def is_chunk_start(line: Column) -> Column:
        prev_hash, end_hash, next_hash = (
            F.get("rolling", line + offset) for offset in (-2, -1, 0)
        )
        return (line == 0) | (
            line.between(2, F.size("lines") - 2)
            & (end_hash < prev_hash)
            & (end_hash <= next_hash)
        )

    def build_chunk(start: Column, index: Column) -> Column:
        length = F.coalesce(F.get("starts", index + 1), F.size("lines")) - start
        passage = F.array_join(F.slice("lines", start + 1, length), "\n")
        return F.struct(
            start.alias("first_line"), length.alias("n_lines"), passage.alias("passage")
        )

    derived_columns = {
        "lines": F.split("text", "\n"),
        "hashes": F.transform("lines", lambda line: F.xxhash64(line)),
        "rolling": F.transform(_line_numbers(), rolling_hash),
        "starts": F.filter(_line_numbers(), is_chunk_start),
    }
    keyed_docs = select_keyed_documents(docs).filter(F.isnotnull("text"))
    for name, value in derived_columns.items():
        keyed_docs = with_computed(keyed_docs, name, value)
    return keyed_docs.select(
        *DOCUMENT_KEY, F.inline(F.transform("starts", build_chunk))
    )


def _find_duplicate_chunk_lines(docs: DataFrame, window: int) -> DataFrame:
    chunks = line_chunks(docs, window).filter(
        (F.col("n_lines") > 1) & F.col("passage").rlike(r"\S")
    )
    return _explode_duplicate_lines(
        _with_first_occurrence(_find_duplicate_candidates(chunks), "digest", "passage")
    )


def _find_duplicate_passage_lines(
    docs: DataFrame, removed_lines: DataFrame, passage_words: int
) -> DataFrame:
    """Find the lines of passages that duplicate an earlier one, excluding ``removed_lines``.

    A passage is the shortest run from a given line with more than ``passage_words`` words. Lines are
    compared bytewise once, then identified by their first occurrence. The overlapping runs are shuffled
    as a SHA-256 of those identifiers. Blank lines inside a run are removed with it but not compared.
    """
    if passage_words < 0:
        raise ValueError("the number of words in a passage can't be negative")
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda text, index: F.struct(index.alias("line"), text.alias("passage")),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line["passage"].rlike(r"\S"))
    ).alias("turn", "one")
    lines = (
        select_keyed_documents(docs)
        .select(*DOCUMENT_KEY, non_blank_lines)
        .select(*DOCUMENT_KEY, "turn", "one.*")
    )
    candidates = join_group_aggregates(
        _find_duplicate_candidates(lines), removed_lines, LINE_KEY, "left_anti"
    ).withColumnRenamed("line", "first_line")
    word_count = F.regexp_count("passage", F.lit(r"\S+")).alias("words")
    with_originals = _with_first_occurrence(candidates, "digest", "passage").select(
        *DOCUMENT_KEY, "turn", "first_line", "original", word_count
    )

    # Windows are partitioned by document. Unique or removed lines leave gaps that runs cannot span.
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("turn")
    gaps = F.col("turn") - F.row_number().over(doc_window)
    words_before = F.sum("words").over(doc_window) - F.col("words")
    with_offsets = with_originals.distinct().withColumns(
        {"gaps": gaps, "words_before": words_before}
    )
    run_window = (
        Window.partitionBy(*DOCUMENT_KEY, "gaps")
        .orderBy("words_before")
        .rangeBetween(0, passage_words)
    )
    runs = with_offsets.select(
        *DOCUMENT_KEY,
        "first_line",
        (F.max("first_line").over(run_window) - F.col("first_line") + 1).alias(
            "n_lines"
        ),
        F.sum("words").over(run_window).alias("n_words"),
        F.unhex(
            F.sha2(F.collect_list("original").over(run_window).cast("string"), 256)
        ).alias("names"),
    )
    return _explode_duplicate_lines(
        _with_first_occurrence(runs.filter(F.col("n_words") > passage_words), "names")
    )


def _find_duplicate_candidates(passages: DataFrame) -> DataFrame:
    """Return rows whose ``passage`` has a duplicate ``digest``. Only digests are aggregated across the corpus."""
    hashed = passages.withColumn("digest", _digest(F.col("passage")))
    duplicate_digests = lookup_table(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return hashed.join(duplicate_digests, "digest", "left_semi")


def _with_first_occurrence(passages: DataFrame, *content: str) -> DataFrame:
    """Add ``original``: the position of the first row with the same values in all ``content`` columns."""
    materialized = materialize(passages)
    return join_group_aggregates(
        materialized,
        materialized.groupBy(*content).agg(
            F.min(_passage_position()).alias("original")
        ),
        content,
    )


def _explode_duplicate_lines(passages: DataFrame) -> DataFrame:
    lines = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    return passages.filter(_passage_position() != F.col("original")).select(
        *DOCUMENT_KEY, F.explode(lines).alias("line")
    )


def _passage_position() -> Column:
    return F.struct(document_sort_key(), "first_line")


def _digest(passage: Column) -> Column:
    return F.xxhash64(passage)


def _line_numbers() -> Column:
    return F.sequence(F.lit(0), F.array_size("lines") - 1)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
