"""Tests for secret detection. All credentials are fake."""

import hashlib
import re

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents
from worksledger.llm.credentials import find_secrets
from worksledger.llm.queries import secret_spans

OWNED_DOCS_SCHEMA = "doc_id long, text string, repo string, source string"
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def make_fake_secret(seed, length=20):
    return hashlib.sha256(seed.encode()).hexdigest()[:length]


def reference_base_spans(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            BASE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans)
        for kind, *_ in BASE_PATTERNS
    }
    return counts | {
        "doc_id": doc_id,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


def run_secret_spans(spark, tmp_path, rows):
    documents(spark, rows, OWNED_DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return secret_spans(spark, str(tmp_path))


def test_base_spans_match_reference_on_corpus_and_edge_cases(spark, corpus, tmp_path):
    texts = [
        f"\N{GRINNING FACE} é 'API_KEY' : '{make_fake_secret('a', 40)}' AKIA{'A' * 11} AKIAKIA{'B' * 9} {make_fake_secret('b', 31)}",
        "token=secret=abc token=secret:abcdefgh paſsword=abcdefgh to\N{KELVIN SIGN}en=abcdefgh passwd\t=abcdefgh",
        "filler " * 100_000 + f"apikey={make_fake_secret('c', 64) * 100}",
    ]
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ] + [*enumerate(texts), *EDGE_CASE_ROWS]
    rows += [(None, texts[0])] * 2
    result = run_secret_spans(spark, tmp_path, [(*row, None, None) for row in rows])
    assert_same_rows(
        result.drop("n_live", "n_example"), [reference_base_spans(*row) for row in rows]
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    copied, reused, unique = (
        f"secret = {make_fake_secret(name)}" for name in ("copied", "reused", "lone")
    )
    rows = [(n, copied, "tutorial", f"owner {n}") for n in range(5)]
    rows += [(10 + n, reused, f"service {n % 6}", "one firm") for n in range(9)]
    rows += [
        (20, unique, None, None),
        (20, unique, None, None),
        (21, "password: aaaaaaaaaa", "r", "o"),
    ]
    result = find_secrets(documents(spark, rows, OWNED_DOCS_SCHEMA), "repo", "source")
    assert row_multiset(result, "status", "repositories", "owners") == {
        ("example", 5, 5): 5,
        ("live", 6, 1): 9,
        ("live", 1, 1): 1,
        ("placeholder", 1, 1): 1,
    }
    assert make_fake_secret("lone") not in str(result.collect())


def test_additional_secret_kinds_are_reported_only_when_live(spark, tmp_path):
    texts = {
        "vendor": f"ghp_{make_fake_secret('own')}",
        "jwt": f"eyJ{make_fake_secret('head')}.eyJ{make_fake_secret('claims')}.{make_fake_secret('signature')}",
        "bearer": f"Bearer {make_fake_secret('bearer')}",
        "url": f"://admin:{make_fake_secret('url')}@",
        "key": "-----BEGIN RSA PRIVATE KEY-----\n"
        + make_fake_secret("key", 64).upper(),
    }
    rows = [(n, text, None, "owner") for n, text in enumerate(texts.values())]
    rows += [
        (10 + n, f"ghp_{make_fake_secret('copied')}", None, f"owner {n}")
        for n in range(5)
    ]
    spans = [
        row.spans
        for row in run_secret_spans(spark, tmp_path, rows).orderBy("doc_id").collect()
    ]
    assert spans == [f"{kind}:0:{len(text)}" for kind, text in texts.items()] + [""] * 5


def test_empty_input_returns_no_secrets(spark, tmp_path):
    assert run_secret_spans(spark, tmp_path, []).count() == 0
