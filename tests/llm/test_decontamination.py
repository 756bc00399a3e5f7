import random
import re
from collections import Counter

import numpy as np

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
)
from worksledger.llm.decontamination import (
    ContainmentIndex,
    decontaminate,
    find_benchmark_items,
)
from worksledger.llm.queries import benchmark_leaks

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_matches(rows, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1) if words else 0)
        }

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    for doc_id, doc_shingles in (
        (doc_id, get_shingles(text)) for doc_id, text in set(rows)
    ):
        for item_id, item_shingles in shingled_items:
            if item_shingles and 100 * len(item_shingles & doc_shingles) >= 80 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def test_benchmark_leaks_match_brute_force_on_corpus(spark, corpus):
    rows, items = (
        [(row[key], row["text"]) for row in read_table_rows(corpus, table)]
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = {
        n: {"doc_id": n, "contaminated": False, "containment": 0.0, "item_ids": []}
        for n, _ in rows
    }
    for doc_id, item_id, containment in sorted(brute_force_matches(rows, items)):
        expected[doc_id]["item_ids"].append(item_id)
        expected[doc_id] |= {
            "contaminated": True,
            "containment": max(containment, expected[doc_id]["containment"]),
        }
    assert any(row["contaminated"] for row in expected.values())
    assert_same_rows(benchmark_leaks(spark, corpus), expected.values())


def test_finds_edited_split_and_embedded_items_of_varying_lengths(spark):
    rng = random.Random(4)
    items = [random_words(rng, length) for length in (2, 5, 6, 9, 15, 30, 70, 400)]
    texts = [items[0], random_words(rng, 100_000) + items[1] + random_words(rng, 7)]
    for item in items * 6:
        edited = apply_random_edits(rng, item, rng.randint(0, 1 + len(item) // 20))
        split_at = rng.randrange(len(item))
        texts.append(
            random_words(rng, 40)
            + edited[:split_at]
            + random_words(rng, rng.choice([0, 500]))
            + edited[split_at:]
        )
    rows = [
        (n, rng.choice([" ", ",\n", " \N{EM DASH} "]).join(words).upper())
        for n, words in enumerate(texts)
    ]
    rows += [*EDGE_CASE_ROWS, rows[1], (None, rows[1][1])]
    item_rows = [
        *enumerate(map(" ".join, items)),
        (None, " ".join(items[3])),
        (20, None),
        (21, "?!"),
    ] * 2
    result = find_benchmark_items(
        documents(spark, rows),
        documents(spark, item_rows, ITEMS_SCHEMA),
        block_bytes=6000,
    )
    assert row_multiset(result.drop("text_key")) == Counter(
        brute_force_matches(rows, item_rows)
    )


def test_index_finds_shuffled_sets_at_containment_threshold():
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.integers(2**64, size=5 * (n % 40 + 1), dtype=np.uint64))
        for n in range(400)
    ]
    noise = rng.integers(2**64, size=3000, dtype=np.uint64)
    texts = [
        rng.permutation(np.append(noise, rng.permutation(hashes)[len(hashes) // 5 :]))
        for hashes in sets
    ]
    assert sorted(ContainmentIndex(sets, 80, 1e-6).search(texts)) == [
        (n, n, 0.8) for n in range(400)
    ]


def test_phrase_shared_by_all_items_causes_no_false_positives_or_negatives():
    rng = np.random.default_rng(1)
    phrase = rng.integers(2**64, size=4, dtype=np.uint64)
    sets = [
        np.append(phrase, rng.integers(2**64, size=6, dtype=np.uint64))
        for _ in range(2000)
    ]
    texts = [np.tile(phrase, 5000), sets[7], sets[7], sets[7], phrase[:0], phrase]
    assert sorted(ContainmentIndex(sets, 80, 1e-6).search(texts)) == [
        (1, 7, 1.0),
        (2, 7, 1.0),
        (3, 7, 1.0),
    ]


def test_removes_only_contaminated_rows(spark):
    clean_rows = [*EDGE_CASE_ROWS, (1, "what is the capital of nowhere")]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, "Quiz: What is the capital of Peru?"),
            (None, "what is the capital of peru"),
        ],
    )
    items = documents(spark, [(7, "What is the capital of Peru?")], ITEMS_SCHEMA)
    assert row_multiset(decontaminate(docs, items)) == row_multiset(
        documents(spark, clean_rows)
    )
    assert row_multiset(decontaminate(docs, items.limit(0))) == row_multiset(docs)
    assert decontaminate(docs.limit(0), items).count() == 0
