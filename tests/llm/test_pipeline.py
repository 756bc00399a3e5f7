"""End-to-end tests for the corpus pipeline. All texts and toxic terms are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents, random_words
from worksledger.llm.pieces import decode_documents
from worksledger.llm.vocabulary import Vocabulary
from worksledger.scratch import materialize


def write_input_tables(spark, data_dir, rows, labels, items):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 0, "en"),
        "source": F.lit("web"),
        "n_chars": F.lit(None).cast("long"),
    }
    documents(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = {
        n: " ".join(random_words(rng, 60, 400) + ["grumblewort"] * (n % 5 == 0))
        for n in range(150)
    }
    item = " ".join(random_words(rng, 20))
    passage = "\n".join(random_words(rng, 40))
    texts |= {
        200: passage,
        201: passage,
        202: f"{texts[2][::-1]}\n{passage}",
        203: f"{texts[1]} and more",
    }
    texts |= {
        204: f"{texts[3][::-1]} {item}",
        205: " ".join(random_words(rng, 20_000, 400)),
    }
    docs = write_input_tables(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        [(n, int(n % 5 == 0)) for n in range(100)],
        [(1, item)],
    )

    expected_removed = {
        "toxicity": range(0, 150, 5),
        "line_dedup": [201],
        "jaccard_join": [203, -4],
        "decontamination": [204],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        assert row_multiset(result, "doc_id") + Counter(
            (doc_id,) for doc_id in expected_removed[name]
        ) == row_multiset(docs, "doc_id"), name
        docs = result
    shortened_doc = docs.filter("doc_id = 202").first()
    assert shortened_doc.n_chars == len(shortened_doc.text) < len(texts[202]) - 100

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert row_multiset(
        decode_documents(encoded, Vocabulary.read()), "doc_id", "text"
    ) == row_multiset(docs, "doc_id", "text")


def test_pipeline_handles_empty_input_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids", "lossless"] and result.count() == 0
