"""Binary vector quantization and multi-index hashing for exact Hamming radius search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from worksledger.llm.words import spans

ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as the sign bits of their rotated components, split into substrings of ``substring_bits``.

    Indexed vectors are augmented with one component that raises their norm to the maximum (``longest``),
    and queries are augmented with a zero. This reduces maximum inner product search to finding the
    smallest angle, which is what the codes approximate.
    """

    rotation: np.ndarray
    longest: float
    substring_bits: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_norm: float,
        n_tables: int,
        substring_bits: int,
        seed: int = 0,
    ) -> BinaryCoder:
        """Learn the rotation that minimizes quantization error (iterative quantization; Gong and Lazebnik, 2011)."""
        if not 1 <= substring_bits <= 16:
            raise ValueError("a substring must have 1 to 16 bits")
        augmented = _augment_vectors(sample, max_norm)
        target = np.random.default_rng(seed).normal(
            size=(augmented.shape[1], n_tables * substring_bits)
        )
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = augmented.T @ np.sign(augmented @ rotation) + rotation
        return cls(rotation, max_norm, substring_bits)

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._substrings(_augment_vectors(vectors, self.longest) @ self.rotation)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._substrings(vectors @ self.rotation[:-1])

    def _substrings(self, rotated: np.ndarray) -> np.ndarray:
        signs = (rotated > 0).reshape(
            len(rotated), self.bits // self.substring_bits, self.substring_bits
        )
        return signs @ 2 ** np.arange(self.substring_bits, dtype=np.uint16)


class MultiIndex:
    """Multi-index hashing: one table per substring, mapping values to row indices (Norouzi et al., 2012)."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self.codes = np.ascontiguousarray(codes.T)
        self.substring_bits = substring_bits
        keys = (
            self.codes + (np.arange(len(self.codes))[:, None] << substring_bits)
        ).ravel()
        self.rows = np.argsort(keys, kind="stable") % len(codes)
        self.counts = np.bincount(keys, minlength=len(self.codes) << substring_bits)
        self.starts = np.cumsum(self.counts) - self.counts

    def probes(self, radius: int) -> np.ndarray:
        """Return the probes (table index and bit-flip mask) needed to find all codes within ``radius``.

        A budget of ``radius + 1`` differing bits is split across the tables. By the pigeonhole principle,
        any code within the radius differs by fewer bits than the allotted budget in at least one table.
        """
        keys = np.arange(len(self.counts))
        table_budget, remainder = divmod(radius + 1, len(self.codes))
        n_flipped = np.bitwise_count(keys % 2**self.substring_bits)
        return keys[
            n_flipped < table_budget + ((keys >> self.substring_bits) < remainder)
        ]

    def within(self, code: np.ndarray, radius: int, probes: np.ndarray) -> np.ndarray:
        """Return the indices of rows within Hamming distance ``radius`` of ``code``, in ascending order."""
        keys = probes ^ code[probes >> self.substring_bits]
        is_candidate = np.zeros(self.codes.shape[1], bool)
        is_candidate[self.rows[spans(self.starts[keys], self.counts[keys])]] = True
        candidates = np.flatnonzero(is_candidate)
        distances = np.bitwise_count(
            self.codes.take(candidates, axis=1) ^ code[:, None]
        ).sum(axis=0, dtype=np.uint16)
        return candidates[distances <= radius]


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
