import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import collect_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents
from worksledger.llm import lattice
from worksledger.llm.pieces import decode_documents, encode_documents
from worksledger.llm.queries import document_tokens
from worksledger.llm.vocabulary import SPACE, Vocabulary

# Appending this protobuf fragment to a model changes its type to unigram, keeping the same pieces and scores.
UNIGRAM_MODEL_OVERRIDE = bytes.fromhex("1202 1801")
FRAGMENTS = [
    *"ab e.,=-\n\t1é梦\0",
    "    ",
    "the",
    "tion",
    "ing",
    "<s>",
    "====",
    SPACE,
    "\N{GRINNING FACE}",
    "ที่",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@settings(deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_viterbi_matches_sentencepiece_on_arbitrary_text(vocabulary, library, texts):
    ids = lattice.ViterbiDecoder(vocabulary).trace(
        [vocabulary.normalize(text) for text in texts]
    )
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        text.replace(SPACE, " ") for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [0, 3000, 10**6])
def test_decoder_cache_size_does_not_affect_token_ids(
    vocabulary, library, memory_bytes
):
    rng = random.Random(memory_bytes)
    decoder = lattice.ViterbiDecoder(vocabulary, memory_bytes)
    for _ in range(40):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40)))
            for _ in range(rng.randint(0, 3))
        ]
        assert decoder.trace(
            list(map(vocabulary.normalize, texts))
        ).to_pylist() == list(map(library.encode, texts))
        assert decoder.units.nbytes + decoder.paths.nbytes <= max(memory_bytes, 3000)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_best_path_states_finds_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    sizes = rng.integers(1, 4, length + 1)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, pairwise(path))
        ),
    )
    assert lattice.best_path_states(matrices) == list(best_path)


def encode_chunks_locally(vocabulary, text, chunk_chars):
    """Encode a text without Spark: build per-chunk transfer matrices, find the best path, then tokenize each chunk."""
    text = vocabulary.normalize(text)
    states = [
        lattice.states_at(vocabulary, text, offset)
        for offset in [*range(0, len(text), chunk_chars), len(text)]
    ]
    best_states = lattice.best_path_states(
        [lattice.transfer_matrix(vocabulary, text, *pair) for pair in pairwise(states)]
    )
    boundaries = [
        candidates[state][1] for candidates, state in zip(states, best_states)
    ]
    return (
        lattice.ViterbiDecoder(vocabulary)
        .trace([text[start:end] for start, end in pairwise(boundaries)])
        .flatten()
        .to_pylist()
    )


@pytest.mark.parametrize("sign", "=-.*")
def test_punctuation_runs_at_both_ends_of_chunk_are_not_merged(
    vocabulary, library, sign
):
    for n_leading, n_trailing in product(range(105, 140, 3), (70, 81)):
        text = f"{sign * n_leading} between the rules{sign * n_trailing}"
        assert encode_chunks_locally(vocabulary, text, 100) == library.encode(text)


@settings(deadline=None, max_examples=60)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 60)),
        min_size=1,
        max_size=8,
    ),
    chunk_chars=st.integers(16, 200),
)
def test_chunked_encoding_matches_sentencepiece_on_repeated_fragments(
    vocabulary, library, runs, chunk_chars
):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_chunks_locally(vocabulary, text, chunk_chars) == library.encode(text)


@pytest.mark.parametrize("alphabet", ["acgt", "a", "=", "=-", " ", "ที่"])
def test_encodes_text_without_word_boundaries_in_sections(
    vocabulary, library, alphabet
):
    run = "".join(random.Random(5).choices(alphabet, k=9 * lattice.SECTION_CHARS))
    text = f"{run}, some words{run}"
    assert encode_chunks_locally(
        vocabulary, text, 6 * lattice.SECTION_CHARS + 1
    ) == library.encode(text)


@pytest.mark.parametrize("chunk_chars", [16, 101])
def test_chunk_boundaries_do_not_affect_token_ids(
    spark, vocabulary, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))) for _ in range(40)]
    # Tokenization of a repeated character depends on where the run starts, which can be many chunks earlier.
    texts += [
        " " * 333,
        "x" + "=" * 300,
        "a" * 257,
        "internationalization" * 20,
        "b" * (chunk_chars * 2 - 1),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[-1]), (None, texts[-1])]
    expected = Counter(
        (
            n,
            None if text is None else tuple(library.encode(text)),
            SPACE not in (text or ""),
        )
        for n, text in rows
    )
    assert (
        row_multiset(encode_documents(documents(spark, rows), vocabulary, chunk_chars))
        == expected
    )


def test_unigram_encoding_achieves_optimal_score(spark, vocabulary):
    processor = SentencePieceProcessor(
        model_proto=vocabulary.model + UNIGRAM_MODEL_OVERRIDE
    )
    text = (
        "the"
        + "international" * 9
        + " weather reports are notoriously unreliable 梦\N{GRINNING FACE}\n" * 9
    )
    [row] = encode_documents(
        documents(spark, [(1, text)]),
        Vocabulary(vocabulary.model + UNIGRAM_MODEL_OVERRIDE),
        50,
    ).collect()
    actual_score, reference_score = (
        sum(map(processor.get_score, ids))
        for ids in (row.token_ids, processor.encode(text))
    )
    assert row.lossless and actual_score >= reference_score
    assert actual_score == pytest.approx(reference_score, rel=1e-4)


def test_document_tokens_match_sentencepiece_on_corpus(spark, corpus, library):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    actual_rows = collect_rows(document_tokens(spark, corpus))
    assert sorted(row["doc_id"] for row in actual_rows) == sorted(texts)
    for row in (row for row in actual_rows if texts[row["doc_id"]] is not None):
        assert row["token_ids"] == library.encode(texts[row["doc_id"]])
        assert row["lossless"] and row["n_tokens"] == len(row["token_ids"])


def test_large_document_round_trips(spark, vocabulary):
    text = " ".join(f"line {n}:\tnaïve\n" for n in range(40_000))
    encoded = encode_documents(documents(spark, [(1, text)]), vocabulary)
    assert decode_documents(encoded, vocabulary).select(
        "text", "lossless"
    ).collect() == [(text, True)]


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary, library):
    valid_ids = [
        [],
        [1, *library.encode("one two"), 2],
        [*library.encode("x"), 0],
        [3 + 0xE2, 3 + 0x82, 3 + 0x41],
    ]
    rows = list(enumerate([*valid_ids, None, [None], [-1], [len(library)]]))
    decoded = decode_documents(
        documents(spark, rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == [
        *map(library.decode, valid_ids),
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).count() == 0
