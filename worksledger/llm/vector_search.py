"""Nearest-neighbour search by inner product, using multi-index hashing of learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksledger.llm.arrays import read_arrays, write_arrays
from worksledger.llm.hamming import BinaryCoder, MultiIndex
from worksledger.llm.words import to_numpy_arrays, to_list_array
from worksledger.operators.frames import union_all
from worksledger.scratch import materialize

# Target size of a shard or query block when stored as doubles.
BLOCK_BYTES = 32 * 1024 * 1024
# Small indexes are also sharded across cores, but probing is not worthwhile in shards with fewer rows than this.
MIN_SHARD_ROWS = 4096
MAX_TASKS = 100_000

# Takes a shard, its vectors and a block of query vectors, and yields the row indices to score for each query.
CandidateSelector = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of valid vectors and their binary codes, split into ``shards`` that each fit in one task.

    Vector and query tables have an integer ``vec_id`` and an ``embedding``. A row is ignored if its id is
    null, or its vector is null, all zeros, or has a null or non-finite component. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """

    rows: DataFrame
    coder: BinaryCoder
    shards: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_tables: int = 16,
        substring_bits: int = 12,
        sample_rows: int = 4096,
        block_bytes: int = BLOCK_BYTES,
    ) -> VectorIndex:
        """Fit the coder on a hash-based sample of at most ``sample_rows`` vectors, then index all valid vectors."""
        valid_vectors = materialize(_select_valid_vectors(vectors))
        squared_norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, dimensions, max_norm = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(F.sqrt(squared_norm))
        ).first()
        sample = _to_matrix(
            _sample_vectors(valid_vectors, sample_rows).toArrow()["embedding"],
            dimensions or 1,
        )
        coder = BinaryCoder.fit(sample, max_norm or 1.0, num_tables, substring_bits)

        @F.arrow_udf("array<smallint>")
        def encode(embeddings: pa.Array) -> pa.Array:
            return to_list_array(
                list(coder.index_codes(_to_matrix(embeddings, coder.dimensions))),
                np.int16,
            )

        block_rows = max(1, block_bytes // (8 * (coder.dimensions + num_tables)))
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            1, math.ceil(count / block_rows), min(num_cores, count // MIN_SHARD_ROWS)
        )
        encoded = valid_vectors.withColumns(
            {
                "code": encode("embedding"),
                "shard": F.pmod(F.xxhash64("vec_id"), num_shards),
            }
        )
        return cls(
            materialize(encoded, replacing=[valid_vectors]),
            coder,
            num_shards,
            block_rows,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by ``save``. Its rows are read from ``path`` on every search."""
        arrays = read_arrays(spark, f"{path}/coder")
        num_shards = arrays.pop("shards")
        block_rows = arrays.pop("block_rows")
        return cls(
            spark.read.parquet(f"{path}/rows"),
            BinaryCoder(**arrays),
            num_shards,
            block_rows,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The coder is written last, so a partial save cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        arrays = vars(self.coder) | {
            "shards": self.shards,
            "block_rows": self.block_rows,
        }
        write_arrays(self.rows.sparkSession, f"{path}/coder", **arrays)

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours among vectors whose code is within Hamming distance ``radius``.

        Each row has the ``query_id``, a 1-based ``rank``, the ``vec_id`` and the ``score``: the inner product
        of the original vectors, in double precision. Ties go to the smaller id, and a query never matches
        its own id. Queries with too few results are retried with a larger radius, so each returns ``k``
        rows, or all other vectors if there are fewer than ``k``.
        """
        pending = materialize(_select_valid_vectors(queries))
        results = []
        while True:
            neighbours = materialize(
                self._nearest(pending, k, _radius_selector(self.coder, radius))
            )
            if radius >= self.coder.bits:
                return union_all([*results, neighbours])
            completed_ids = neighbours.filter(F.col("rank") == k).select(
                F.col("query_id").alias("vec_id")
            )
            pending = materialize(pending.join(completed_ids, "vec_id", "left_anti"))
            if pending.isEmpty():
                return union_all([*results, neighbours])
            results.append(
                neighbours.join(
                    pending.select(F.col("vec_id").alias("query_id")),
                    "query_id",
                    "left_anti",
                )
            )
            radius = min(2 * radius + 1, self.coder.bits)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact neighbours that ``search`` approximates, using brute-force scoring."""
        return self._nearest(
            materialize(_select_valid_vectors(queries)), k, _top_k_selector(k)
        )

    def radius_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 200,
    ) -> int:
        """Return the smallest radius that achieves ``recall`` on a sample of at most ``sample_queries`` queries."""
        sample = materialize(
            _sample_vectors(_select_valid_vectors(queries), sample_queries)
        )
        ground_truth = self.exact_search(sample, k).join(
            self.rows.select("vec_id", "code"), "vec_id"
        )
        pairs = (
            ground_truth.join(sample.toDF("query_id", "embedding"), "query_id")
            .select("embedding", "code")
            .toArrow()
        )
        if not len(pairs):
            return self.coder.bits
        query_codes = self.coder.query_codes(
            _to_matrix(pairs["embedding"], self.coder.dimensions)
        )
        return int(
            np.quantile(
                np.bitwise_count(query_codes ^ _codes(pairs)).sum(axis=1),
                recall,
                method="higher",
            )
        )

    def _nearest(
        self, queries: DataFrame, k: int, selector: CandidateSelector
    ) -> DataFrame:
        """Search every shard with every query block, then merge the per-shard top ``k`` results."""
        dimensions = self.coder.dimensions

        def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            query_ids = block["query_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"], dimensions)
            query_vectors = _to_matrix(block["query"], dimensions)
            results = [(query_ids[:0], ids[:0], np.empty(0))]
            for query_id, query, candidates in zip(
                query_ids,
                query_vectors,
                selector(shard, vectors, query_vectors) if len(ids) else (),
            ):
                candidates = candidates[ids[candidates] != query_id]
                # Unlike a matrix product, this sums each row in the same order, so equal vectors get equal scores.
                scores = (vectors[candidates] * query).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        num_blocks = max(1, math.ceil(queries.count() / self.block_rows))
        index_rows = self.rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        query_rows = queries.toDF("query_id", "query").withColumn(
            "block", F.pmod(F.xxhash64("query_id"), num_blocks)
        )
        query_rows = query_rows.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        )
        # Each shard-block pair is compute-heavy for its size, so set the partition count to prevent AQE coalescing.
        cogroup_key = F.col("shard").cast("long") * num_blocks + F.col("block")
        num_partitions = min(4 * self.shards * num_blocks, MAX_TASKS)
        left, right = (
            side.withColumn("meeting", cogroup_key)
            .repartition(num_partitions, "meeting")
            .groupBy("meeting")
            for side in (index_rows, query_rows)
        )
        scored = left.cogroup(right).applyInArrow(
            rerank, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    with_hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1.0).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _radius_selector(coder: BinaryCoder, radius: int) -> CandidateSelector:
    def select_candidates(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        index = MultiIndex(_codes(shard), coder.substring_bits)
        probes = index.probes(radius)
        return (
            index.within(code, radius, probes)
            for code in coder.query_codes(query_vectors)
        )

    return select_candidates


def _top_k_selector(k: int) -> CandidateSelector:
    """Build a selector for the top ``k`` rows, plus one to allow for a self-match and any ties within rounding error."""

    def select_candidates(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        max_abs = np.abs(vectors).max()
        for query in query_vectors:
            scores = vectors @ query
            yield np.flatnonzero(
                scores
                >= np.sort(scores)[-k - 1 :][0] - 1e-9 * max_abs * np.abs(query).sum()
            )

    return select_candidates


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )
    by_id = valid_vectors.dropna().groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, sample_size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size)


def _to_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    for row, vector in zip(matrix, to_numpy_arrays(embeddings)):
        row[: len(vector)] = vector[:dimensions]
    return matrix


def _codes(table: pa.Table) -> np.ndarray:
    return np.stack(to_numpy_arrays(table["code"])).view(np.uint16)
