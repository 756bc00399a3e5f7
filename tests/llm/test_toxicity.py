"""Tests for the toxicity filter. All toxic terms here are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents, random_words
from worksledger.llm import text_cnn
from worksledger.llm.queries import read_corpus, toxicity_scores
from worksledger.llm.text_cnn import TextCnn, word_ids
from worksledger.llm.toxicity import ToxicityFilter, calibrate_thresholds

SPOKEN = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def make_comment_rows(count):
    """Generate comment rows where every fourth row contains a toxic term."""
    rng = random.Random(count)
    return [
        (
            n,
            " ".join(random_words(rng, 20, 300) + ["Grumblewort!"] * (n % 4 == 0)),
            "en",
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def trained():
    return TextCnn.train(
        [word_ids(text) for _, text, _ in make_comment_rows(200)],
        np.int32(np.arange(200) % 4 == 0),
    )


def test_holdout_recall_and_false_positive_rate_meet_targets(spark, test_data):
    scores = pd.DataFrame(
        collect_rows(toxicity_scores(spark, str(test_data / "sf0.1")))
    )
    assert sorted(scores["doc_id"]) == [
        row["doc_id"] for row in read_table_rows(test_data / "sf0.1", "documents")
    ]
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores["doc_id"]
    ]
    assert (
        scores["score"].between(0, 1).all()
        and scores["predicted"].eq(scores["score"] >= 0.7).all()
    )
    holdout = scores[scores["held_out"]].merge(
        pd.DataFrame(read_table_rows(test_data / "sf0.1", "labels"))
    )
    for decision_col in ("predicted", "rejected"):
        false_positive_rate, recall = holdout.groupby("toxic")[decision_col].mean()
        assert false_positive_rate <= 0.015 and recall >= 0.75


def test_holdout_labels_language_and_source_do_not_affect_scores(
    spark, corpus, tmp_path
):
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    flipped = F.when(is_holdout, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_corpus(spark, corpus, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    masked_df = read_corpus(spark, corpus).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("elsewhere")}
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    original, modified = (
        row_multiset(toxicity_scores(spark, path), "doc_id", "score")
        for path in (corpus, str(tmp_path))
    )
    assert original == modified


def test_keeps_edge_case_rows_and_detects_toxic_term_at_end_of_long_text(spark):
    filler = " ".join(random_words(random.Random(0), 60_000, 300))
    clean_rows = [
        *[(*row, None) for row in EDGE_CASE_ROWS],
        (500, filler, "tlh"),
        *[row for row in make_comment_rows(200) if row[0] % 4],
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *make_comment_rows(200)[::4],
            (None, f"{filler} grumblewort", None),
        ],
        SPOKEN,
    )
    labels = [(n, int(n % 4 == 0)) for n in range(150)] * 2 + [
        (0, 0),
        (None, 1),
        (-1, 0),
        (-2, None),
        (-4, 7),
    ]
    model = ToxicityFilter.fit(
        docs_df, documents(spark, labels, LABELS), sample_rows=100
    )
    assert row_multiset(model.keep_clean(docs_df)) == row_multiset(
        documents(spark, clean_rows, SPOKEN)
    )


@pytest.mark.parametrize("labelled", [200, 0])
def test_save_and_load_preserves_predictions(spark, tmp_path, labelled):
    labels_df = documents(
        spark, [(n, int(n % 4 == 0)) for n in range(labelled)], LABELS
    )
    model = ToxicityFilter.fit(
        documents(spark, make_comment_rows(200), SPOKEN), labels_df
    )
    model.save(str(tmp_path))
    new_docs_df = documents(
        spark,
        [*make_comment_rows(30), *[(*row, None) for row in EDGE_CASE_ROWS]],
        SPOKEN,
    )
    assert row_multiset(
        ToxicityFilter.load(spark, str(tmp_path)).judge(new_docs_df)
    ) == row_multiset(model.judge(new_docs_df))


@pytest.mark.parametrize(("rows", "labels"), [(0, []), (8, [(0, 1), (4, 1)])])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, rows, labels):
    docs_df = documents(spark, make_comment_rows(rows), SPOKEN)
    assert (
        ToxicityFilter.fit(docs_df, documents(spark, labels, LABELS))
        .keep_clean(docs_df)
        .count()
        == rows
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"shy": (0.105, 0.305), "loud": (0.705, 1.0), None: (0.0, 0.9)}
    rows = [
        (lang, toxic, pair[toxic]) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 30 + [("rare", 1, 0.9)]
    thresholds_df, global_threshold = calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, toxic int, score double")
    )
    assert (dict(thresholds_df.collect()), global_threshold) == (
        {"shy": 0.3, "loud": 0.71},
        0.3,
    )


def test_gradients_match_finite_differences(trained):
    param_names = ["filters", "biases", "weights", "intercept"]
    labels = np.array([0, 1, 1])
    model = replace(
        trained, **{name: getattr(trained, name).astype(float) for name in param_names}
    )
    windows = np.random.default_rng(0).normal(0, 0.1, (3, *model.filters.shape))

    def compute_loss():
        return -np.log(np.abs(model.predict(windows) - (1 - labels))).mean()

    for values, gradient in zip(
        [*(getattr(model, name) for name in param_names), windows],
        model.gradients(windows, labels),
    ):
        direction = np.random.default_rng(1).normal(size=values.shape)
        base_loss = compute_loss()
        values += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_wide_conv_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.arange(4000) % 2
    phrases = ["soup you", "you soup"]
    sequences = [
        word_ids(
            " ".join(
                [*random_words(rng, 3, 30), phrases[label], *random_words(rng, 3, 30)]
            )
        )
        for label in labels
    ]
    model = TextCnn.train(sequences[200:], labels[200:])
    assert (
        np.mean(
            [
                round(model.score(ids)) == label
                for ids, label in zip(sequences[:200], labels)
            ]
        )
        >= 0.95
    )


def test_chunk_size_does_not_affect_scores(trained, monkeypatch):
    sequences = [word_ids(text) for _, text, _ in make_comment_rows(12)]
    unchunked_scores = [trained.score(ids) for ids in sequences]
    monkeypatch.setattr(text_cnn, "SLAB_WORDS", 2)
    assert [trained.score(ids) for ids in sequences] == pytest.approx(unchunked_scores)
