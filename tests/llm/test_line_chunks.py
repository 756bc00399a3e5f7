import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import read_table_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_words,
)
from worksledger.llm import line_chunks
from worksledger.llm.line_chunks import remove_repeated_chunks
from worksledger.llm.queries import deduplicated_lines


def lines(rng, count):
    return [" ".join(random_words(rng, 4)) for _ in range(count)]


def find_long_passages(text, removed_lines, passage_words):
    """Yield the shortest passage over ``passage_words`` words from each non-blank line, with its line numbers."""
    text_lines = text.encode().split(b"\n")
    for first in (i for i, line in enumerate(text_lines) if line.split()):
        n_words = 0
        for last in range(first, len(text_lines)):
            if last in removed_lines:
                break
            n_words += len(text_lines[last].split())
            if n_words > passage_words:
                yield tuple(filter(bytes.split, text_lines[first : last + 1])), range(
                    first, last + 1
                )
                break


def by_hand(spark, rows, passage_words=50):
    """Deduplicate chunks and long passages in order, yielding each row's id, remaining text and removed line count."""
    chunks, seen = defaultdict(list), set()
    for chunk in (
        line_chunks.line_chunks(documents(spark, rows)).orderBy("first_line").collect()
    ):
        chunks[chunk.doc_id].append(chunk)
    for doc_id, text in sorted(rows):
        passages, removed_lines = [chunk.passage for chunk in chunks[doc_id]], set()
        assert "\n".join(passages) == (text or "")
        assert len(passages) <= 1 or all("\n" in passage for passage in passages)
        for chunk in chunks[doc_id]:
            if (
                chunk.passage in seen
                and "\n" in chunk.passage
                and chunk.passage.strip()
            ):
                removed_lines.update(
                    range(
                        chunk.first_line,
                        chunk.first_line + chunk.passage.count("\n") + 1,
                    )
                )
            seen.add(chunk.passage)
        for long_passage, line_numbers in (
            find_long_passages(text, set(removed_lines), passage_words)
            if text and passage_words is not None
            else ()
        ):
            if long_passage in seen:
                removed_lines.update(line_numbers)
            seen.add(long_passage)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        ), len(removed_lines)


def test_keeps_first_occurrence_of_each_chunk_in_corpus(spark, corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ]
    assert row_multiset(deduplicated_lines(spark, corpus)) == Counter(
        by_hand(spark, rows)
    )


def test_finds_duplicate_passages_at_any_offset_and_within_one_document(spark):
    rng = random.Random(1)
    passage = lines(rng, 60)
    repeated_block = lines(rng, 10_000)
    texts = [lines(rng, offset) + passage + lines(rng, 3) for offset in range(12)] + [
        repeated_block * 2
    ]
    rows = list(enumerate(map("\n".join, texts)))
    result = remove_repeated_chunks(documents(spark, rows), count_as="removed").select(
        "doc_id", "text", "removed"
    )
    assert row_multiset(result) == Counter(by_hand(spark, rows))
    n_removed = [row.removed for row in result.orderBy("doc_id").collect()]
    assert (
        n_removed[0] == 0
        and all(45 <= count <= 60 for count in n_removed[1:-1])
        and n_removed[-1] > 9980
    )


def test_removes_duplicate_passages_over_fifty_words_regardless_of_line_count(spark):
    rng, rows, expected = random.Random(2), [], []
    for lengths in [
        (51,),
        (50,),
        (26, 25),
        (25, 25),
        (1, 0, 0, 50),
        (17, 17, 17),
        (200, 3, 90),
    ]:
        passage = [" ".join(random_words(rng, length)) for length in lengths]
        for occurrence in range(3):
            before = lines(rng, occurrence + 1)
            after = lines(rng, 2)
            text = "\n".join(before + passage + after)
            expected.append(
                (
                    len(rows),
                    (
                        "\n".join(before + after)
                        if occurrence and sum(lengths) > 50
                        else text
                    ),
                )
            )
            rows.append((len(rows), text))
    result = remove_repeated_chunks(
        documents(spark, [*rows, *rows[:2], (None, rows[0][1].split("\n")[1])])
    )
    assert row_multiset(result, "doc_id", "text") == Counter(
        [*expected, *expected[:2], (None, "")]
    )


@pytest.mark.parametrize("passage_words", [None, 0, 12])
def test_matches_reference_on_highly_repetitive_texts(spark, passage_words):
    rng = random.Random(3)
    line_pool = [
        "",
        " \t",
        *(" ".join(random_words(rng, length)) for length in (1, 1, 2, 3, 5, 8, 13)),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool + lines(rng, 1), k=rng.randint(1, 25))))
        for n in range(150)
    ]
    rows.append((150, "again\n" * 500))
    result = remove_repeated_chunks(
        documents(spark, rows), count_as="removed", passage_words=passage_words
    )
    assert row_multiset(result, "doc_id", "text", "removed") == Counter(
        by_hand(spark, rows, passage_words)
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda passage: F.lit(0))
    rows = [
        (1, "a\nb"),
        (2, "A\nb"),
        (3, "a\r\nb"),
        (4, "a\nb "),
        (6, "long " * 60),
        (7, "Long " * 60),
    ]
    result = remove_repeated_chunks(documents(spark, [*rows, (5, "a\nb")]))
    assert row_multiset(result, "doc_id", "text") == Counter([*rows, (5, "")])


def test_drop_emptied_removes_emptied_duplicates_and_keeps_edge_case_rows(spark):
    expected_rows = [
        *EDGE_CASE_ROWS,
        (1, "one line"),
        (2, "one line"),
        (3, " \n\t\n "),
        (4, "two\nlines"),
    ]
    docs = documents(spark, [*expected_rows, (5, "two\nlines"), (None, "two\nlines")])
    result = remove_repeated_chunks(docs, drop_emptied=True)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert row_multiset(result) == row_multiset(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
