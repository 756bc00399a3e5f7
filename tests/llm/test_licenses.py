import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
)
from worksledger.llm.licenses import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    match_templates,
    scan_licenses,
)
from worksledger.llm.queries import license_labels

TEMPLATES_SCHEMA = "label string, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text, templates, percent):
    """Yield the starting word offset, label, template and containment of each matching block."""
    bigrams = list(pairwise(tokenize(text)))
    stride = max(len(tokenize(template)) for _, template in templates) - 1
    for label, template in templates:
        template_bigrams = set(pairwise(tokenize(template)))
        for start in range(0, len(bigrams), stride):
            overlap = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            )
            if template_bigrams and 100 * overlap >= percent * len(template_bigrams):
                yield start, label, template, overlap / len(template_bigrams)


def reference_labels(doc_id, text):
    words = tokenize(text)
    notices = list(reference_matches(text, LICENSE_NOTICES, 85))
    phrases = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    labels_by_pos = {
        pos: label
        for pos in range(len(words))
        for name, label in phrases
        if words[pos : pos + len(name)] == name
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(labels_by_pos),
        "first_word": min(labels_by_pos, default=None),
        "last_word": max(labels_by_pos, default=None),
        "base_labels": ",".join(sorted(set(labels_by_pos.values()))),
        "labels": ",".join(
            sorted({*labels_by_pos.values(), *(notice[1] for notice in notices)})
        ),
        "score": max((notice[3] for notice in notices), default=0.0),
    }


def test_labels_match_reference_on_corpus_and_edge_cases(spark, corpus, tmp_path):
    texts = [
        "CC-BY cc\nby, the MIT_License; GNU General Public license",
        "mit licenses, admit license, MİT license, cc\N{NO-BREAK SPACE}by, apache",
        "filler " * 50_000
        + dict(LICENSE_NOTICES)["mit"].replace(" ", "\n * ").replace("person", "one"),
    ]
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ] + [*enumerate(texts), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert [reference_labels(0, text)["labels"] for text in texts] == [
        "cc-by,gpl,mit",
        "",
        "mit",
    ]
    assert_same_rows(
        license_labels(spark, str(tmp_path)), [reference_labels(*row) for row in rows]
    )


@pytest.mark.parametrize("percent", [50, 100])
def test_filters_do_not_drop_matching_blocks(spark, percent):
    rng = random.Random(percent)
    template_words = [
        random_words(rng, length, vocabulary=12) for length in (1, 2, 3, 6, 11, 20)
    ]
    templates = [
        (f"label {n % 4}", " ".join(words)) for n, words in enumerate(template_words)
    ]
    texts = [
        random_words(rng, n % 71, 12) + apply_random_edits(rng, words, n % 3)
        for n, words in enumerate(template_words * 20)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    templates_df = spark.createDataFrame(
        templates * 2 + [(None, "w1 w2"), ("no text", None)], TEMPLATES_SCHEMA
    )
    expected = Counter(
        (n, *match)
        for n, text in rows
        for match in reference_matches(text, templates, percent)
    )
    assert (
        row_multiset(
            match_templates(documents(spark, rows), templates_df, percent).drop(
                "text_key"
            )
        )
        == expected
    )


def test_scan_handles_empty_documents_templates_and_names(spark):
    assert (
        scan_licenses(
            documents(spark, []),
            spark.createDataFrame(LICENSE_NOTICES, TEMPLATES_SCHEMA),
        ).count()
        == 0
    )
    result = scan_licenses(
        documents(spark, [(1, "MIT License")]),
        spark.createDataFrame([], TEMPLATES_SCHEMA),
        names={},
    )
    assert result.collect() == [(1, 2, [], [])]
