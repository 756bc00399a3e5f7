"""Exact Jaccard similarity self-join of documents on their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.llm import voronoi
from worksledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    lookup_table,
    document_join_condition,
    document_sort_key,
)
from worksledger.llm.neighbourhoods import (
    Similarity,
    find_neighbourhoods,
    fingerprint_set,
)
from worksledger.llm.regions import CLIQUE, REGION, bounded_regions
from worksledger.llm.words import (
    to_numpy_arrays,
    to_list_array,
    slice_batches,
    iter_texts,
)
from worksledger.operators.graph import connected_components, merge_roots
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

# A region's load is its shingle count plus a fixed overhead per set, which caps the number of sets.
MAX_REGION_LOAD = 2_000_000
SET_LOAD = 512


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Return the document key, ``n_shingles``, ``component_id``, ``n_links`` and ``leads`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has
    one shingle; null texts and texts without words have none and never match. In each component, the
    document with the smallest ``doc_id`` (nulls last) is canonical: ``leads`` is true for it, and its
    ID is the ``component_id``. ``n_links`` counts the other rows that a row matches. Duplicate rows
    match each other like any other exact copies.

    Identical shingle sets are deduplicated before the join. Each neighbourhood is a region of the
    metric space, partitioned by pivots into Voronoi cells and their boundary windows: first across the
    cluster until its load is within ``region_load``, then within a task. Matches are counted and merged
    without being materialized as pairs. The result is exact, barring hash collisions.
    """
    profiles = materialize(_profile_documents(docs, similarity))
    unique_sets = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("set_key", "handle")
        .agg(F.count("*").alias("copies"), F.min(document_sort_key()).alias("eldest"))
    )
    candidates = unique_sets.join(find_neighbourhoods(docs, similarity), "handle")
    shingle_sets = materialize(
        _with_shingle_sets(
            docs,
            candidates.select("eldest.*", "set_key", "copies", "anchors"),
            similarity,
        )
    )

    members = bounded_regions(shingle_sets, similarity.percent, region_load).select(
        *REGION, "side", "set_key"
    )
    matches = materialize(
        _join_regions(members.join(shingle_sets, "set_key"), similarity.percent),
        replacing=[shingle_sets],
    )
    components = connected_components(matches.select("set_key", "root")).toDF(
        "set_key", "component"
    )
    canonical_docs = (
        components.join(unique_sets, "set_key")
        .groupBy("component")
        .agg(F.min("eldest").alias("leader"))
    )
    link_counts = matches.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = join_group_aggregates(components, canonical_docs, ["component"]).join(
        link_counts, "set_key"
    )
    canonical_key = F.coalesce("leader", "eldest", document_sort_key())
    return join_group_aggregates(
        profiles, unique_sets.join(linked_sets, "set_key", "left"), ["set_key"], "left"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        (canonical_key == document_sort_key()).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row of the canonical document in each near-duplicate cluster, preserving all columns.

    Documents without words never match, so all their rows are kept.
    """
    linked_docs = jaccard_join(docs, similarity).filter("n_links > 0")
    duplicates = materialize(
        linked_docs.groupBy(*DOCUMENT_KEY, "leads")
        .count()
        .filter("NOT leads OR count > 1")
    )
    duplicate_keys, canonical_keys = (
        lookup_table(df.select(*DOCUMENT_KEY))
        for df in (duplicates, duplicates.filter("leads"))
    )
    row_struct = F.struct("*")
    canonical_rows = (
        docs.join(
            canonical_keys, document_join_condition(docs, canonical_keys), "left_semi"
        )
        .groupBy("doc_id", "text")
        .agg(F.min_by(row_struct, row_struct.cast("string")).alias("row"))
    )
    return docs.join(
        duplicate_keys, document_join_condition(docs, duplicate_keys), "left_anti"
    ).union(canonical_rows.select("row.*"))


def _profile_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    @F.arrow_udf("struct<set_key:string,handle:long,n_shingles:long>")
    def profile_texts(texts: pa.Array) -> pa.Array:
        rows = [
            (*fingerprint_set(shingles), len(shingles))
            for shingles in map(similarity.shingle_set, iter_texts(texts))
        ]
        return pa.array(
            rows,
            pa.struct(
                {"set_key": pa.string(), "handle": pa.int64(), "n_shingles": pa.int64()}
            ),
        )

    return select_keyed_documents(docs, profile_texts("text").alias("profile")).select(
        *DOCUMENT_KEY, "profile.*"
    )


def _with_shingle_sets(
    docs: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Re-read the representative documents to compute their sorted ``shingles`` and ``load``."""
    representatives = materialize(representatives)
    doc_keys = lookup_table(representatives.select(*DOCUMENT_KEY))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                np.sort(similarity.shingle_set(text).view(np.int64))
                for text in iter_texts(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingle_sets, np.int64)
            )

    texts = select_keyed_documents(
        docs.join(doc_keys, document_join_condition(docs, doc_keys), "left_semi")
    ).distinct()
    joined_df = join_group_aggregates(texts, representatives, DOCUMENT_KEY).select(
        "set_key", "copies", "anchors", "text"
    )
    shingled_df = joined_df.mapInArrow(
        shingle_batches,
        "set_key string, copies long, anchors array<long>, shingles array<long>",
    )
    return shingled_df.withColumn("load", F.size("shingles").cast("long") + SET_LOAD)


def _join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Return the local component ``root`` and matching row count (``links``) for each set with matches in a region.

    A pair that shares several neighbourhoods is counted only in the first.
    """

    def join_region(key: tuple, table: pa.Table) -> pa.Table:
        copies = table["copies"].to_numpy()
        shingle_sets = to_numpy_arrays(table["shingles"])
        prior_anchors = [
            anchors[anchors < key[0].as_py()]
            for anchors in to_numpy_arrays(table["anchors"])
        ]
        link_counts = np.zeros(len(shingle_sets), np.int64)
        roots = np.arange(len(shingle_sets))
        for rows, columns, is_linked in voronoi.join_region(
            shingle_sets, table["side"].to_numpy(), percent
        ):
            if is_linked.any():
                is_linked &= (
                    voronoi.intersection_sizes(
                        voronoi.select_sets(prior_anchors, rows),
                        voronoi.select_sets(prior_anchors, columns),
                    )
                    == 0
                )
                link_counts[rows] += is_linked @ copies[columns]
                link_counts[columns] += copies[rows] @ is_linked
                row, column = np.nonzero(
                    is_linked & (roots[rows, None] != roots[columns])
                )
                roots = merge_roots(roots, rows[row], columns[column])
        matched = np.flatnonzero(link_counts)
        set_keys = table["set_key"]
        return pa.table(
            {
                "set_key": set_keys.take(matched),
                "root": set_keys.take(roots[matched]),
                "links": link_counts[matched],
            }
        )

    cliques = members.filter(F.col("side") == CLIQUE)
    non_cliques = members.filter(F.col("side") != CLIQUE)
    clique_totals = cliques.groupBy("anchor").agg(
        F.min("set_key").alias("root"), F.sum("copies").alias("rows")
    )
    clique_links = join_group_aggregates(cliques, clique_totals, ["anchor"]).select(
        "set_key", "root", F.col("rows") - F.col("copies")
    )
    return (
        non_cliques.groupBy(*REGION)
        .applyInArrow(join_region, "set_key string, root string, links long")
        .union(clique_links)
    )
