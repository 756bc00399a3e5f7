"""SentencePiece encoding and decoding, with oversized documents distributed across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.llm import lattice
from worksledger.llm.corpus import DOCUMENT_KEY, doc_id_ddl, select_keyed_documents
from worksledger.llm.vocabulary import Vocabulary
from worksledger.llm.words import slice_batches, iter_texts
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

CHUNK_CHARS = 32_768
CHUNK_KEY = [*DOCUMENT_KEY, "chunk"]
TRACE_BYTES = 512 * 1024


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``token_ids`` and a ``lossless`` flag.

    An encoding is lossless if it decodes to exactly the original text. Normalization can prevent that,
    as can the model's whitespace marker appearing in the text. No control ids are added. Empty text
    yields no ids and null text yields null; both count as lossless. Every input row produces an output
    row, including duplicates.

    Texts of up to ``chunk_chars`` characters are encoded without a shuffle. Longer texts are split at
    arbitrary character offsets into chunks for separate tasks. Each chunk yields the max-plus transfer
    matrix between the states at its two boundaries. A scan over these small matrices resolves the state
    at every boundary, and each chunk then encodes its own segment of the best path.
    """
    if chunk_chars < vocabulary.longest:
        raise ValueError("a chunk must hold the longest piece")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        viterbi = lattice.ViterbiDecoder(vocabulary)
        for batch in slice_batches(batches, TRACE_BYTES):
            texts = batch["text"]
            ids = viterbi.trace(
                [vocabulary.normalize(text or "") for text in iter_texts(texts)]
            )
            lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
            ids = pc.if_else(texts.is_valid(), ids, None)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "lossless": lossless}
            )

    is_large = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    schema = f"{doc_id_ddl(docs)}, token_ids array<int>, lossless boolean"
    encoded_small_docs = (
        docs.select("doc_id", "text")
        .filter(~is_large)
        .mapInArrow(encode_batches, schema)
    )

    chunks = materialize(
        _with_transfer_matrices(
            _split_into_chunks(
                select_keyed_documents(docs).filter(is_large), vocabulary, chunk_chars
            ),
            vocabulary,
        )
    )
    encoded_chunks = _encode_chunks(
        join_group_aggregates(
            chunks.drop("transfer"), _resolve_chunk_boundaries(chunks), CHUNK_KEY
        ),
        vocabulary,
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk", "token_ids")))["token_ids"]
    )
    assembled = encoded_chunks.groupBy(*DOCUMENT_KEY, "copies").agg(
        ordered_ids.alias("token_ids")
    )
    encoded_large_docs = decode_documents(assembled, vocabulary).select(
        "doc_id",
        "token_ids",
        (F.xxhash64("text") == F.col("text_key")).alias("lossless"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    return encoded_small_docs.unionByName(encoded_large_docs.drop("copy"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``. The text is null if the array is null or any id is invalid."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.withColumn("text", decode("token_ids"))


def _split_into_chunks(
    large_docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Split normalized texts into deduplicated chunk rows, with the number of occurrences in ``copies``.

    A chunk spans ``start`` to ``end`` of its ``passage``, which extends by the maximum piece length on
    each side. This overlap gives adjacent chunks the same states at their shared boundary.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(
                map(vocabulary.normalize, iter_texts(batch["text"]))
            ):
                starts = np.arange(0, max(len(text), 1), chunk_chars)
                offsets, ends = np.maximum(starts - vocabulary.longest, 0), np.minimum(
                    starts + chunk_chars, len(text)
                )
                passages = [
                    text[offset : end + vocabulary.longest]
                    for offset, end in zip(offsets, ends)
                ]
                key_columns = {
                    name: batch[name].take(np.full(len(starts), row))
                    for name in DOCUMENT_KEY
                }
                position_columns = {
                    "chunk": starts // chunk_chars,
                    "start": starts - offsets,
                    "end": ends - offsets,
                }
                yield pa.record_batch(
                    key_columns | position_columns | {"passage": passages}
                )

    schema = f"{doc_id_ddl(large_docs)}, text_key long, chunk long, start long, end long, passage string"
    chunks = large_docs.mapInArrow(split_batches, schema)
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))


def _with_transfer_matrices(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``transfer`` matrix in row-major order, with the end positions of its entry and exit states."""

    def compute_transfer(passage: str, start: int, end: int) -> dict:
        entries, exits = (
            lattice.states_at(vocabulary, passage, boundary)
            for boundary in (start, end)
        )
        weights = lattice.transfer_matrix(vocabulary, passage, entries, exits).ravel()
        return {
            "weights": weights,
            "entries": [end for _, end in entries],
            "exits": [end for _, end in exits],
        }

    @F.arrow_udf("struct<weights:array<double>,entries:array<long>,exits:array<long>>")
    def transfer_udf(passages: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        positions_type = pa.list_(pa.int64())
        result_type = pa.struct(
            {
                "weights": pa.list_(pa.float64()),
                "entries": positions_type,
                "exits": positions_type,
            }
        )
        return pa.array(
            list(
                map(
                    compute_transfer,
                    iter_texts(passages),
                    starts.to_pylist(),
                    ends.to_pylist(),
                )
            ),
            result_type,
        )

    return chunks.select(
        *CHUNK_KEY,
        "copies",
        "passage",
        transfer_udf("passage", "start", "end").alias("transfer"),
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Find the ``start`` and ``end`` of each chunk's best-path segment. Only matrices, not text, are shuffled."""

    def resolve_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        transfers = table["transfer"].to_pylist()
        states = lattice.best_path_states(
            [
                np.reshape(transfer["weights"], (len(transfer["entries"]), -1))
                for transfer in transfers
            ]
        )
        starts = pa.array(
            [transfer["entries"][state] for transfer, state in zip(transfers, states)]
        )
        ends = pa.array(
            [transfer["exits"][state] for transfer, state in zip(transfers, states[1:])]
        )
        return (
            table.select(CHUNK_KEY)
            .append_column("start", starts)
            .append_column("end", ends)
        )

    schema = f"{doc_id_ddl(chunks)}, text_key long, chunk long, start long, end long"
    return materialize(
        chunks.select(*CHUNK_KEY, "transfer")
        .groupBy(*DOCUMENT_KEY)
        .applyInArrow(resolve_boundaries, schema)
    )


def _encode_chunks(resolved_chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        viterbi = lattice.ViterbiDecoder(vocabulary)
        for batch in slice_batches(batches, TRACE_BYTES):
            ids = viterbi.trace(list(iter_texts(batch["text"])))
            yield batch.drop_columns("text").append_column("token_ids", ids)

    segment = F.substring("passage", F.col("start") + 1, F.col("end") - F.col("start"))
    schema = f"{doc_id_ddl(resolved_chunks)}, text_key long, chunk long, copies long, token_ids array<int>"
    return resolved_chunks.select(
        *CHUNK_KEY, "copies", segment.alias("text")
    ).mapInArrow(encode_batches, schema)
