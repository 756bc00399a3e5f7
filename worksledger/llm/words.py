"""Tokenization and 64-bit word and shingle hashing, for use inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_SLICE_BYTES = 4 * 1024 * 1024

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Non-ASCII spaces and punctuation: Latin-1, the General Punctuation block, and CJK space, comma and full stop.
_UNICODE_PUNCTUATION = re.compile(
    r"[\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u3002]"
)


def whitespace_tokenize(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def bare_words(text: str | None) -> list[bytes]:
    """Split into lowercase words, treating punctuation as whitespace."""
    lowered = (text or "").lower()
    if not lowered.isascii():
        lowered = _UNICODE_PUNCTUATION.sub(" ", lowered)
    return lowered.encode().translate(_PUNCTUATION_TO_SPACE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each ``width``-word shingle in text order. Shorter input yields one shingle; empty input yields none."""
    word_hashes = hash_words(words)
    shingle_hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingle_hashes = mix64(shingle_hashes[:-1]) + word_hashes[offset:]
    return shingle_hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_texts(column: pa.Array) -> Iterator[str | None]:
    """Yield each value as a string. Spark allows invalid UTF-8, which is replaced with U+FFFD."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py().decode(errors="replace") if value.is_valid else None


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = BATCH_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about ``target_bytes`` of ``text`` each, to bound task memory.

    Python workers are reused, so unused memory in the Arrow pools is released at the end.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(sizes) // target_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array, reinterpreting the bits as ``dtype``."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).view(dtype) if arrays else np.empty(0, dtype)
    )


def to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in the column."""
    return [row.values.to_numpy() for row in column]
