"""Exact blocking for Jaccard similarity: every matching pair shares at least one neighbourhood.

Unrelated texts are all at a distance of about 1 from each other and from any pivot, so pivots sampled
from the whole corpus would put every text into every window. Pivots are only useful among overlapping
texts, and this module finds those candidate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksledger.llm.words import (
    distinct,
    whitespace_tokenize,
    slice_batches,
    mix64,
    shingles,
    iter_texts,
)
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

# The low bits of a signature encode its level.
LEVELS = 64


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 100 percent"
            )

    def shingle_set(self, text: str | None) -> np.ndarray:
        return distinct(shingles(whitespace_tokenize(text), self.width))

    def slack(self, size: int) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a matching set."""
        return size * (100 - self.percent) // self.percent


def fingerprint_set(shingle_set: np.ndarray) -> tuple[str, int]:
    """Return a set's 128-bit key and a 64-bit handle for high-volume stages. Handle collisions only add candidates."""
    digest = xxhash.xxh3_128_digest(shingle_set.tobytes())
    return digest.hex(), int.from_bytes(digest[:8], signed=True)


def find_neighbourhoods(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's neighbourhood ``anchors``, keyed by ``handle``. Matching sets share at least one anchor.

    Matching sets share more signatures than their spare count, so each set can safely drop that many
    of its most frequent signatures. This stops boilerplate from grouping unrelated texts. Sets that
    retain a signature are grouped with their minimum handle as the anchor. Most sets have no shared
    signature left and are omitted from the result.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = {
                fingerprint_set(hashes)[1]: hashes
                for hashes in map(similarity.shingle_set, iter_texts(batch["text"]))
                if len(hashes)
            }
            if sets:
                yield _signature_rows(
                    {
                        handle: signatures(hashes, similarity)
                        for handle, hashes in sets.items()
                    }
                )

    all_signatures = docs.select("text").mapInArrow(
        compute_signatures, "signature long, handle long, turn int"
    )
    salt = F.when(F.col("turn") > 1, F.col("handle"))
    signature_window = Window.partitionBy("signature", "salt")
    is_shared = (F.col("turn") > 0) | (
        F.min("handle").over(signature_window) != F.max("handle").over(signature_window)
    )
    salted = all_signatures.repartition("signature", salt).withColumn("salt", salt)
    shared = materialize(
        salted.withColumn("met", is_shared)
        .filter("met")
        .select("signature", "handle")
        .distinct()
    )

    frequencies = shared.groupBy("signature").count().filter("count > 1")
    level = F.pmod("signature", LEVELS).cast("int")
    frequency_window = Window.partitionBy("handle", level).orderBy(
        F.desc("count"), "signature"
    )
    spare_count = F.get(
        F.lit([count_spare_signatures(i) for i in range(LEVELS)]), level
    )
    ranked = join_group_aggregates(shared, frequencies, ["signature"]).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    retained_signatures = materialize(
        ranked.filter(F.col("rank") > spare_count).select("signature", "handle"),
        replacing=[shared],
    )

    anchors = retained_signatures.groupBy("signature").agg(
        F.min("handle").alias("anchor"), F.count("*").alias("count")
    )
    with_anchors = join_group_aggregates(
        retained_signatures, anchors.filter("count > 1"), ["signature"]
    )
    return with_anchors.groupBy("handle").agg(
        F.sort_array(F.collect_set("anchor")).alias("anchors")
    )


def signatures(shingle_set: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return digests of the set's largest hash buckets. Any matching set shares more of them than the spare count.

    Sets that differ in ``slack`` shingles differ in at most that many buckets. Under a global ordering,
    their first ``slack + c`` buckets therefore have ``c`` in common. The bucket count depends on the
    ``level`` of the smaller set, so signatures are also generated for the levels of smaller possible matches.
    """
    slack = similarity.slack(len(shingle_set))
    min_match_size = -(-len(shingle_set) * similarity.percent // 100)
    level_signatures = []
    for level in range(
        similarity.slack(min_match_size).bit_length(), slack.bit_length() + 1
    ):
        n_buckets = 3 * 2**level // 2 + 16
        buckets = (shingle_set % n_buckets).astype(np.intp)
        digests = mix64(np.arange(1, n_buckets + 1, dtype=np.uint64))
        np.add.at(digests, buckets, shingle_set)
        digests = digests // LEVELS * LEVELS + level
        order = np.lexsort((digests, -np.bincount(buckets, minlength=n_buckets)))
        level_signatures.append(
            digests[order[: min(slack + 1, 2**level) + count_spare_signatures(level)]]
        )
    return np.concatenate(level_signatures).view(np.int64)


def count_spare_signatures(level: int) -> int:
    """Return the number of signatures a set has at this level beyond the required minimum."""
    return 2**level // 4 + 1


def _signature_rows(signatures_by_handle: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Build one row per set and signature. ``turn`` is a one-based row number for signatures repeated in the batch.

    Those signatures are already known to be shared. Only the first row must be co-located with rows from
    other batches; the rest can be salted so that a frequent signature doesn't cause partition skew.
    """
    values = np.concatenate(list(signatures_by_handle.values()))
    handles = np.repeat(
        np.fromiter(signatures_by_handle, np.int64),
        [len(digests) for digests in signatures_by_handle.values()],
    )
    order = np.argsort(values, kind="stable")
    _, first_indices, counts = np.unique(
        values[order], return_index=True, return_counts=True
    )
    row_numbers = np.empty(len(values), np.int32)
    row_numbers[order] = np.arange(len(values)) - np.repeat(
        first_indices - (counts > 1), counts
    )
    return pa.record_batch(
        {"signature": values, "handle": handles, "turn": row_numbers}
    )
