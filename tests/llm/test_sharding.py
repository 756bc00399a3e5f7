import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents
from worksledger.llm.queries import document_shards
from worksledger.llm.sharding import assign_shards, permute, write_shards


def assert_round_robin(sharded, n_shards):
    positions = sorted(
        row.slot * n_shards + row.shard
        for row in sharded.select("shard", "slot").collect()
    )
    assert positions == list(range(len(positions)))


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1090])
def test_permute_is_bijective_and_round_trips(spark, total):
    permuted = spark.range(total).withColumn(
        "moved", permute(F.col("id"), total, seed=3)
    )
    rows = permuted.withColumn(
        "back", permute(F.col("moved"), total, seed=3, inverse=True)
    ).collect()
    assert sorted(row.moved for row in rows) == list(range(total))
    assert all(row.back == row.id for row in rows)


def test_permute_computes_individual_positions_in_trillion_row_range(spark):
    total = 10**12 + 1
    positions = [
        row[0]
        for row in spark.range(2000).select(permute(F.col("id"), total)).collect()
    ]
    assert len(set(positions)) == 2000
    assert all(
        140 < count < 260
        for count in Counter(10 * position // total for position in positions).values()
    )


def test_manifest_covers_corpus_and_edge_case_rows(spark, corpus, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ] + EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = document_shards(spark, str(tmp_path))
    assert_round_robin(manifest, 24)
    expected = []
    for row in read_table_rows(tmp_path, "documents"):
        text_bytes = (row["text"] or "").encode()
        metadata = {"size": len(text_bytes) + 8, "text_crc32": zlib.crc32(text_bytes)}
        expected.append(row | metadata | {"law": "rows", "grown_shard": None})
    assert_same_rows(manifest.drop("shard", "slot"), expected)


def test_positions_depend_only_on_row_number_and_seed(spark, many_partitions):
    df = spark.range(300).select((7 * F.col("id")).alias("doc_id"))
    position = (F.col("slot") * 7 + F.col("shard")).alias("position")
    expected = row_multiset(
        df.select("doc_id", permute(F.col("doc_id") / 7, 300, seed=1))
    )
    assert (
        row_multiset(
            assign_shards(df.repartition(5), 7, seed=1).select("doc_id", position)
        )
        == expected
    )
    assert (
        row_multiset(assign_shards(df, 7, seed=2).select("doc_id", position))
        != expected
    )


def test_shard_assignment_is_deterministic_for_edge_case_and_duplicate_rows(
    spark, many_partitions
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, "long " * 100_000), *[(2, "crowd")] * 40]
    ).withColumn("shard", F.lit("old"))
    sharded = assign_shards(docs, 4)
    assert_round_robin(sharded, 4)
    assert row_multiset(sharded.drop("shard", "slot")) == row_multiset(
        docs.drop("shard")
    )
    assert row_multiset(sharded) == row_multiset(assign_shards(docs.repartition(7), 4))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_shard_files_are_sorted_by_slot(spark, many_partitions, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, f"text {n}") for n in range(100)]), 3),
        str(tmp_path / "out"),
    )
    for shard, n_rows in enumerate((34, 33, 33)):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))
