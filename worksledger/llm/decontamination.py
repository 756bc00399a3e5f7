"""Detect and remove benchmark contamination in a text corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.llm.corpus import (
    DOCUMENT_KEY,
    doc_id_ddl,
    select_keyed_documents,
    lookup_table,
    document_join_condition,
)
from worksledger.llm.words import (
    bare_words,
    distinct,
    slice_batches,
    mix64,
    shingles,
    spans,
    iter_texts,
)
from worksledger.operators.frames import union_all
from worksledger.scratch import materialize

BLOCK_BYTES = 32 * 1024 * 1024
# Estimated size of an item's MinHash signature in the index, excluding its text.
ITEM_BYTES = 1024
SCAN_BYTES = 256 * 1024


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the (document, item) pairs where the document contains at least ``percent`` of the item's shingles.

    ``items`` has ``item_id`` and ``text`` columns. Each output row has the document key, the ``item_id``
    and the exact ``containment`` (0 to 1) over the whole document. Shingles are ``width`` words long
    and ignore case and punctuation. There are no false positives, and the false negative rate at the
    threshold is at most ``miss_rate``, regardless of document length.

    A text shorter than ``width`` words is a single shingle, so such an item only matches a document
    with exactly those words. Null texts and texts without words never match. Duplicate rows don't
    affect the result.

    Items are indexed in blocks with an estimated size of ``block_bytes``. The documents are scanned
    once per block and are never shuffled.
    """
    if not (0 < percent <= 100 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 100 percent, and the miss rate between 0 and 1"
        )
    items = items.select("item_id", "text").filter(F.isnotnull("text")).distinct()
    size_bytes = items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 1
    n_blocks = math.ceil(size_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    block_matches = [
        _search_block(docs, items.filter(block_id == i), width, percent, miss_rate)
        for i in range(n_blocks)
    ]
    return union_all(block_matches).distinct()


def decontaminate(
    docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns. Rows with null text are kept."""
    contaminated_keys = lookup_table(
        find_benchmark_items(docs, items, width, percent)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return docs.join(
        contaminated_keys, document_join_condition(docs, contaminated_keys), "left_anti"
    )


class ContainmentIndex:
    """MinHash index of shingle sets, partitioned by set size (based on Zhu et al., 2016).

    A short item is too small a fraction of a long document for their MinHashes to collide reliably.
    For the partition of items with fewer than ``2**level`` shingles, documents are therefore split into
    windows of that size. An item's MinHash then equals that of some window with a probability of at
    least a third of its containment, wherever its shingles occur. This bound determines the number of
    hash functions.
    """

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], percent: int, miss_rate: float
    ) -> None:
        self.percent = percent
        self.sizes = np.array(
            [len(shingle_set) for shingle_set in shingle_sets], np.intp
        )
        self.shingles, self.starts = (
            np.concatenate([np.empty(0, np.uint64), *shingle_sets]),
            np.cumsum(self.sizes) - self.sizes,
        )
        n_hashes = math.ceil(math.log(miss_rate) / math.log(1 - percent / 300))
        self.multipliers = (mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1)[
            :, None
        ]
        levels = np.array(
            [len(shingle_set).bit_length() for shingle_set in shingle_sets], np.intp
        )
        self.partitions = {}
        for level in distinct(levels[levels > 0]).tolist():
            item_indices = np.flatnonzero(levels == level)
            minhashes = np.concatenate(
                [(shingle_sets[i] * self.multipliers).min(axis=1) for i in item_indices]
            )
            order = np.argsort(minhashes)
            # A bitmap of occupied hash buckets filters out most windows before the binary search.
            occupied = np.zeros(2 ** (len(minhashes).bit_length() + 4), bool)
            occupied[_bucket_indices(minhashes, occupied)] = True
            self.partitions[level] = (
                occupied,
                minhashes[order],
                np.repeat(item_indices, n_hashes)[order],
            )

    def search(
        self, shingled_docs: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item index, containment) for each match. Shingles must be in document order."""
        all_shingles = np.concatenate(shingled_docs)
        doc_ends = np.cumsum([len(doc) for doc in shingled_docs])
        for level, (_, _, item_indices) in self.partitions.items():
            positions, starts, counts = self._collisions(all_shingles, level)
            doc_indices = doc_ends.searchsorted(positions, "right")
            for doc_index in distinct(doc_indices).tolist():
                unique_starts, unique_indices = np.unique(
                    starts[doc_indices == doc_index], return_index=True
                )
                candidates = item_indices[
                    spans(
                        unique_starts, counts[doc_indices == doc_index][unique_indices]
                    )
                ]
                yield from (
                    (doc_index, *match)
                    for match in self._verify(shingled_docs[doc_index], candidates)
                )

    def _verify(
        self, doc_shingles: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Return (item index, containment) for the candidates that meet the threshold.

        The check is vectorized because a common phrase can produce thousands of candidates.
        """
        doc_set = distinct(doc_shingles)
        item_indices = distinct(candidates)
        sizes = self.sizes[item_indices]
        item_shingles = self.shingles[spans(self.starts[item_indices], sizes)]
        overlap = np.add.reduceat(
            doc_set.take(doc_set.searchsorted(item_shingles), mode="clip")
            == item_shingles,
            np.cumsum(sizes) - sizes,
        )
        is_contained = 100 * overlap >= self.percent * sizes
        return zip(
            item_indices[is_contained].tolist(),
            (overlap / sizes)[is_contained].tolist(),
        )

    def _collisions(
        self, all_shingles: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find window MinHash collisions in a partition. Return shingle positions, index offsets and entry counts."""
        occupied, minhashes, _ = self.partitions[level]
        window_size = min(2**level, max(len(all_shingles), 1))
        # One window per column. Pad the last window by repeating its final shingle.
        windows = (
            np.append(
                all_shingles, all_shingles[-1:].repeat(-len(all_shingles) % window_size)
            )
            .reshape(-1, window_size)
            .T.copy()
        )
        signatures = np.stack(
            [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
        )
        hash_ids, window_ids = np.nonzero(
            occupied[_bucket_indices(signatures, occupied)]
        )
        starts, ends = (
            minhashes.searchsorted(signatures[hash_ids, window_ids], side)
            for side in ("left", "right")
        )
        hash_ids, window_ids, starts, counts = (
            array[ends > starts]
            for array in (hash_ids, window_ids, starts, ends - starts)
        )
        # A window may span several documents, and more than one of them may contain the shingle.
        offsets, hits = np.nonzero(
            windows[:, window_ids] * self.multipliers[hash_ids, 0] == minhashes[starts]
        )
        return (
            np.minimum(window_ids[hits] * window_size + offsets, len(all_shingles) - 1),
            starts[hits],
            counts[hits],
        )


def _bucket_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _search_block(
    docs: DataFrame, block: DataFrame, width: int, percent: int, miss_rate: float
) -> DataFrame:
    items = block.toArrow()
    item_ids = items["item_id"].combine_chunks()
    shingle_sets = [
        distinct(shingles(bare_words(text), width))
        for text in iter_texts(items["text"])
    ]
    index = ContainmentIndex(shingle_sets, percent, miss_rate)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SCAN_BYTES):
            if matches := list(
                index.search(
                    [
                        shingles(bare_words(text), width)
                        for text in iter_texts(batch["text"])
                    ]
                )
            ):
                doc_indices, item_indices, containments = map(pa.array, zip(*matches))
                pairs = (
                    batch.select(DOCUMENT_KEY)
                    .take(doc_indices)
                    .append_column("item_id", item_ids.take(item_indices))
                )
                yield pairs.append_column("containment", containments)

    schema = f"{doc_id_ddl(docs)}, text_key long, item_id {block.dtypes[0][1]}, containment double"
    return materialize(select_keyed_documents(docs).mapInArrow(scan_batches, schema))
