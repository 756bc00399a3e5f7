"""Viterbi decoding over a weighted segmentation lattice. The highest-scoring path is the text's encoding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from worksledger.llm.vocabulary import Vocabulary

UNIT_BATCH_SIZE = 8192
# The recurrence needs one round of array operations per character, so it is vectorized across sections of this length.
SECTION_CHARS = 256
CACHE_BYTES = 4 * 1024 * 1024
# A Unicode noncharacter. No piece contains it, so no piece can span it.
SEPARATOR = "\U0010ffff"

Span = tuple[int, int]


class ViterbiDecoder:
    """Finds the best path for each text processed by a task.

    Every path passes through all unit boundaries, so units are deduplicated and decoded in batches. Paths
    are cached; once the cache exceeds ``memory_bytes``, only those from the latest call are retained.
    """

    def __init__(self, vocabulary: Vocabulary, memory_bytes: int = CACHE_BYTES) -> None:
        self.vocabulary = vocabulary
        self.memory_bytes = memory_bytes
        self.units = pa.array([], pa.large_string())
        self.paths = pa.array([], pa.list_(pa.int32()))

    def trace(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids on the best path through each normalized text."""
        text_units = self.vocabulary.units(texts)
        encoded_units = text_units.values.dictionary_encode()
        unit_paths = self._paths_of(encoded_units.dictionary).take(
            encoded_units.indices
        )
        return pa.ListArray.from_arrays(
            unit_paths.offsets.take(text_units.offsets), unit_paths.values
        )

    def _paths_of(self, units: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(units, self.units)
            .fill_null(-1)
            .to_numpy(writable=True, zero_copy_only=False)
        )
        uncached = units.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.units) + np.arange(len(uncached))
        new_paths = [
            _backtrace(self.vocabulary, batch)
            for batch in batched(uncached.to_pylist(), UNIT_BATCH_SIZE)
        ]
        self.units, self.paths = pa.concat_arrays(
            [self.units, uncached]
        ), pa.concat_arrays([self.paths, *new_paths])
        paths = self.paths.take(cache_indices)
        if self.units.nbytes + self.paths.nbytes > self.memory_bytes:
            self.units, self.paths = units, paths
        return paths


def states_at(vocabulary: Vocabulary, text: str, boundary: int) -> list[Span]:
    """Return the piece spans that could cover the character before ``boundary``. Position 0 has a single state."""
    starts = range(max(0, boundary - vocabulary.longest), boundary)
    spans = (
        (start, end)
        for start in starts
        for end in range(boundary, min(start + vocabulary.longest, len(text)) + 1)
    )
    return [
        (start, end)
        for start, end in spans
        if end - start == 1 or text[start:end] in vocabulary.ids
    ] or [(0, 0)]


def transfer_matrix(
    vocabulary: Vocabulary, text: str, entries: Sequence[Span], exits: Sequence[Span]
) -> np.ndarray:
    """Compute the best path weight from the end of each entry to the end of each exit, up to an additive constant.

    All paths coincide between the first unit boundary after the entries and the last one before the
    exits. That segment can't affect which path is best, so it is replaced with a separator. Text without
    word boundaries remains long, so the result is computed as a product of per-section matrices.
    """
    low, high = max(end for _, end in entries), min(start for start, _ in exits)
    if len(units := vocabulary.units([text[low:high]]).values) > 2:
        head = text[: low + len(units[0].as_py())]
        tail = text[high - len(units[-1].as_py()) :]
        removed_chars = len(text) - len(head + SEPARATOR + tail)
        text, high = head + SEPARATOR + tail, high - removed_chars
        exits = [(start - removed_chars, end - removed_chars) for start, end in exits]
    stride = max(SECTION_CHARS, vocabulary.longest)
    inner_states = [
        states_at(vocabulary, text, boundary)
        for boundary in range(low + stride, high - stride, stride)
    ]
    return reduce(
        _max_plus_product,
        _section_matrices(vocabulary, text, [entries, *inner_states, exits]),
    )


def best_path_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of a chain of transfer matrices, including both ends.

    The max-plus product is associative, so adjacent matrices are combined in a tree reduction. As the
    recursion unwinds, the states at the two ends of each product determine its middle state.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [_max_plus_product(left, right) for left, right in pairs]
    outer_states = best_path_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def _max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def _section_matrices(
    vocabulary: Vocabulary, text: str, boundaries: Sequence[Sequence[Span]]
) -> Iterator[np.ndarray]:
    """Yield the transfer matrix from the states at each boundary to those at the next."""
    states = [state for boundary in boundaries for state in boundary]
    pieces = np.array(
        [
            vocabulary.ids.get(text[start:end], vocabulary.nothing)
            for start, end in states
        ]
    )
    (starts, ends), sizes = np.array(states).T, [
        len(boundary) for boundary in boundaries
    ]
    state_indices = np.split(np.arange(len(states)), np.cumsum(sizes)[:-1])
    targets = np.repeat(
        [*(starts[exits].max() for exits in state_indices[1:]), 0], sizes
    )
    offsets, weights, last_pieces = _forward_pass(
        vocabulary, text, ends, np.maximum(targets - ends, 0), pieces
    )
    for entries, exits in pairwise(state_indices):
        # In a short final chunk, the same piece can be both the entry and the exit state.
        same_span = (starts[entries, None] == starts[exits]) & (
            ends[entries, None] == ends[exits]
        )
        matrix = np.where(same_span, 0.0, -np.inf)
        row, column = np.nonzero(ends[entries, None] <= starts[exits])
        path_ends = offsets[entries[row]] + starts[exits[column]] - ends[entries[row]]
        matrix[row, column] = weights[path_ends] + vocabulary.step_weights(
            last_pieces[path_ends], pieces[exits[column]]
        )
        yield matrix


def _forward_pass(
    vocabulary: Vocabulary,
    text: str,
    text_starts: np.ndarray,
    lengths: np.ndarray,
    previous_pieces: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the max-plus recurrence over many text segments at once, each following its piece in ``previous_pieces``.

    Returns each segment's offset into the other two arrays, which hold the weight and the last piece
    of the best path to each position in the segment.
    """
    pieces = vocabulary.pieces_ending(text)
    offsets = np.cumsum(lengths + 1) - (lengths + 1)
    weights = np.full(lengths.sum() + len(lengths), -np.inf)
    last_pieces = np.zeros(len(weights), np.int32)
    weights[offsets], last_pieces[offsets] = 0, previous_pieces
    active = np.arange(len(lengths))
    for step in range(1, lengths.max(initial=0) + 1):
        active = active[lengths[active] >= step]
        candidates = pieces[text_starts[active] + step, :step]
        row, lookback = np.nonzero(candidates >= 0)
        piece = candidates[row, lookback]
        end = offsets[active][row] + step
        start = end - lookback - 1
        weight = weights[start] + vocabulary.step_weights(last_pieces[start], piece)
        np.maximum.at(weights, end, weight)
        # Ties resolve to the longest piece, because it is written last.
        is_best = weight == weights[end]
        last_pieces[end[is_best]] = piece[is_best]
    return offsets, weights, last_pieces


def _backtrace(vocabulary: Vocabulary, units: Sequence[str]) -> pa.ListArray:
    text = "".join(units)
    lengths = np.array([len(unit) for unit in units], np.intp)
    offsets, _, last_pieces = _forward_pass(
        vocabulary, text, np.cumsum(lengths) - lengths, lengths, vocabulary.nothing
    )
    on_path = np.zeros(len(last_pieces), bool)
    cursors, stops = offsets + lengths, offsets
    while len(cursors):
        on_path[cursors] = True
        cursors = cursors - vocabulary.lengths[last_pieces[cursors]]
        cursors, stops = cursors[cursors > stops], stops[cursors > stops]

    # From here on, index i refers to the piece ending at character i. Unknown pieces use byte fallback.
    pieces = np.delete(last_pieces, offsets)
    counts = np.delete(on_path, offsets).astype(np.int32)
    unknown_positions = np.flatnonzero((pieces == vocabulary.nothing) & (counts > 0))
    fallback_bytes = [text[position].encode() for position in unknown_positions]
    counts[unknown_positions] = [len(char_bytes) for char_bytes in fallback_bytes]
    ids = np.repeat(pieces, counts)
    ids[ids == vocabulary.nothing] = vocabulary.byte_ids[
        np.frombuffer(b"".join(fallback_bytes), np.uint8)
    ]
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)[np.cumsum(lengths) - 1]), ids
    )
