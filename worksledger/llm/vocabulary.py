"""Array-backed SentencePiece vocabulary for piece lookup, transition scoring and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
CODE_POINTS = 0x110000
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# Appended to a model, this protocol buffer turns off add_dummy_prefix and remove_extra_whitespaces.
PRESERVE_WHITESPACE_OVERRIDE = bytes.fromhex("1a04 1800 2000")
# Number of slots (a prime) in the per-task cache of evaluated piece pairs.
PAIR_SLOTS = 2_097_143
DECODE_BATCH_ROWS = 64
# Character classes (whitespace, symbol, letter), in the order they appear within a pre-token.
BLANK, SIGN, LETTER = 0, 1, 2


class Vocabulary:
    """A unigram or BPE model with byte fallback, built once and serialized to the executors.

    Pieces are indexed by id. ``nothing`` is a sentinel id, one past the last piece, for a boundary
    that no merge can cross: an unknown character or the start of the text.
    """

    def __init__(self, model: bytes) -> None:
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        self.nothing = len(processor)
        self.ids, self.byte_ids, self._surfaces = _read_pieces(processor)
        self.longest = max(map(len, self.ids))
        self._kinds = _character_kinds(list(self.ids))
        self._merges = _is_bpe_model(processor)
        self._texts = [""] * (self.nothing + 1)
        self._scores = np.zeros(self.nothing + 1)
        for piece, piece_id in self.ids.items():
            self._texts[piece_id], self._scores[piece_id] = piece, processor.get_score(
                piece_id
            )
        self._scores[self.nothing] = self._scores.min() - UNKNOWN_PENALTY
        self.lengths = np.array([len(text) or 1 for text in self._texts])

        # Build a trie with one node per piece prefix, keyed by parent node and last character.
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.ids
                for length in range(1, len(piece) + 1)
            }
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [nodes[prefix[:-1]] * CODE_POINTS + ord(prefix[-1]) for prefix in prefixes]
        )
        id_dtype = np.min_scalar_type(-len(self._texts))
        self._piece_at = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], id_dtype
        )

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a model from ``path``, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def normalize(self, text: str) -> str:
        return self._normalizer.normalize(text)

    def units(self, texts: Sequence[str]) -> pa.ListArray:
        """Split normalized texts into pre-tokens (spaces, then symbols, then letters). No piece spans two."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        char_classes = self._kinds.take(_code_points(joined), mode="clip")
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] < char_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        raw = f"{joined} ".encode()
        byte_offsets = np.flatnonzero(np.frombuffer(raw, np.uint8) >> 6 != 0b10)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(byte_offsets[boundaries]),
            pa.py_buffer(raw),
        )
        return pa.ListArray.from_arrays(
            boundaries.searchsorted(text_offsets), pre_tokens
        )

    def pieces_ending(self, text: str) -> np.ndarray:
        """Return a table of piece ids indexed by ``[end position, length - 1]``, with -1 for no match."""
        code_points = _code_points(text)
        table = np.full((len(text) + 1, self.longest), -1, self._piece_at.dtype)
        ends = np.arange(len(text))
        nodes = np.full(len(text), -1)
        for column in table.T:
            nodes = self._trie.get_indexer(
                nodes * CODE_POINTS + code_points.take(ends, mode="clip")
            )
            is_match = (nodes >= 0) & (ends < len(text))
            ends, nodes = ends[is_match] + 1, nodes[is_match]
            column[ends] = self._piece_at[nodes]
        table[table[:, 0] < 0, 0] = self.nothing
        return table

    def step_weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the transition weight from each previous piece to the next piece.

        For a unigram model this is the next piece's score. BPE uses merges instead, but its output is
        the unique segmentation in which every adjacent pair, encoded on its own, yields the same two
        pieces. A BPE transition therefore has weight 0 if valid and negative infinity otherwise.
        """
        if not self._merges:
            return self._scores[piece_ids]
        pair_keys = prev_ids.astype(np.int64) * len(self._texts) + piece_ids
        entries = self._tried[pair_keys % PAIR_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            self._tried[new_keys % PAIR_SLOTS] = new_entries = (
                2 * new_keys + self._stay_apart(new_keys)
            )
            entries[cache_misses] = new_entries[inverse]
        return np.where(entries & 1, 0.0, -np.inf)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. A list that is null or has a null or out-of-range id decodes to null."""
        texts = [
            self._spell(ids.slice(start, DECODE_BATCH_ROWS))
            for start in range(0, len(ids), DECODE_BATCH_ROWS)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.nothing)),
            flat_ids,
            None,
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        surfaces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
        )
        dummy_prefix = " " if self.normalize("a").startswith(SPACE) else ""
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return pa.array(
            [
                (
                    None
                    if raw is None
                    else _decode_utf8_lossy(raw).removeprefix(dummy_prefix)
                )
                for raw in joined
            ],
            pa.string(),
        )

    def _stay_apart(self, pair_keys: np.ndarray) -> list[bool]:
        id_pairs = np.column_stack(np.divmod(pair_keys, len(self._texts))).tolist()
        encoded = self._merger.encode(
            [self._texts[a] + self._texts[b] for a, b in id_pairs], num_threads=1
        )
        return [
            ids == [piece for piece in pair if piece != self.nothing]
            for ids, pair in zip(encoded, id_pairs)
        ]

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model + PRESERVE_WHITESPACE_OVERRIDE
        )

    @cached_property
    def _tried(self) -> np.ndarray:
        """Direct-mapped pair cache. Each slot stores ``2 * pair_key``, plus 1 if the transition is valid."""
        return np.full(PAIR_SLOTS, -1, np.min_scalar_type(-2 * len(self._texts) ** 2))


def _read_pieces(
    processor: SentencePieceProcessor,
) -> tuple[dict[str, int], np.ndarray, pa.Array]:
    """Return the ids of regular pieces, the ids of byte pieces, and the surface bytes of every id."""
    ids, byte_ids, surfaces = {}, np.full(256, -1), []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE, " ").encode())
            ids[piece] = piece_id
    if byte_ids.min() < 0:
        raise ValueError(
            "the model has no byte fallback, and would lose unknown characters"
        )
    return ids, byte_ids, pa.array(surfaces, pa.large_binary())


def _character_kinds(pieces: list[str]) -> np.ndarray:
    """Map code points to classes that never decrease within a piece. The last entry covers all higher code points.

    If any piece spans a space, all characters share one class and each text is a single pre-token.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    letters = {piece for piece in pieces if len(piece) == 1 and piece.isalpha()}
    while (
        successors := {second for first, second in bigrams if first in letters}
        - letters
    ):
        letters |= successors
    if not letters or any(second == SPACE != first for first, second in bigrams):
        return np.full(1, SIGN, np.int8)
    char_classes = np.full(ord(max(SPACE, *letters)) + 2, SIGN, np.int8)
    char_classes[_code_points("".join(letters))], char_classes[ord(SPACE)] = (
        LETTER,
        BLANK,
    )
    return char_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def _decode_utf8_lossy(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD as SentencePiece does."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            raw.decode(errors="surrogateescape"),
        )
