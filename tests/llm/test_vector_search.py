import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.compare import read_table_rows
from tests.llm.corpora import documents
from worksledger.llm.hamming import BinaryCoder, MultiIndex
from worksledger.llm.queries import nearest_vectors
from worksledger.llm.vector_search import VectorIndex, measure_recall

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_id, k):
    query = np.array(vectors[query_id])
    scores = {
        vec_id: float((query * vector).sum())
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def collect_ranked_neighbours(results_df):
    ranked = {}
    for row in sorted(results_df.collect()):
        ranked.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(ranked[row.query_id])
    return ranked


@pytest.mark.parametrize("radius", [0, 3, 7, 10, 23, 24])
def test_probing_matches_brute_force_hamming_search(radius):
    codes = np.random.default_rng(radius).integers(64, size=(3000, 4), dtype=np.uint16)
    index = MultiIndex(codes, substring_bits=6)
    for code in [*codes[:20], codes[0] ^ 63]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
        assert (
            index.within(code, radius, index.probes(radius)).tolist()
            == expected.tolist()
        )


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(6, 16))[rng.integers(6, size=500)] + rng.normal(
        0, 0.2, (500, 16)
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    learned_rotation, random_rotation = (
        BinaryCoder.fit(rows, 1.0, 4, 4).rotation for rows in (sample, sample[:0])
    )
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(16))
    assert (
        np.abs(sample @ learned_rotation[:-1]).sum()
        > 1.1 * np.abs(sample @ random_rotation[:-1]).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings_meets_target(spark, test_data, scale):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(test_data / scale, "embeddings")
    }
    results = collect_ranked_neighbours(nearest_vectors(spark, str(test_data / scale)))
    hits = 0
    assert sorted(results) == [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0]
    for query_id, neighbours in results.items():
        exact_ranking = brute_force_top_k(vectors, query_id, len(vectors))
        assert len(neighbours) == 20 and neighbours == [
            pair for pair in exact_ranking if pair[0] in dict(neighbours)
        ]
        hits += len(set(neighbours) & set(exact_ranking[:20]))
    assert hits >= 0.9 * 20 * len(results)


def test_handles_varying_norms_and_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[np.linalg.norm(matrix, axis=1).argmax()]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = documents(spark, vectors.items(), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, block_bytes=70_000)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    exact_df = index.exact_search(queries_df, 5)
    approx_df = index.search(queries_df, 5, index.radius_for(queries_df, 5))
    assert collect_ranked_neighbours(exact_df) == {
        query_id: brute_force_top_k(vectors, query_id, 5)
        for query_id in range(0, 900, 2)
    }
    assert [vec_id for vec_id, _ in collect_ranked_neighbours(approx_df)[0]] == [
        3,
        6,
        9,
        12,
        15,
    ]
    assert measure_recall(approx_df, exact_df) >= 0.9


def test_skips_invalid_rows_and_expands_small_radius(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        *[(1, [1.0, 2.0])] * 2,
        (2, [-3.0]),
        (3, [0.0, 1.0]),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert collect_ranked_neighbours(
        VectorIndex.build(vectors_df).search(vectors_df, 20, radius=40)
    ) == {
        1: [(3, 2.0), (2, -3.0)],
        2: [(3, 0.0), (1, -3.0)],
        3: [(1, 2.0), (2, 0.0)],
    }


def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path):
    vectors_df = documents(
        spark,
        enumerate(np.random.default_rng(2).normal(size=(200, 8)).tolist()),
        VECTORS_SCHEMA,
    )
    index = VectorIndex.build(vectors_df, block_bytes=20_000)
    queries_df = vectors_df.filter("vec_id < 10")
    index.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    assert collect_ranked_neighbours(
        loaded.search(queries_df, 3, radius=90)
    ) == collect_ranked_neighbours(index.search(queries_df, 3, radius=90))


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(documents(spark, [], VECTORS_SCHEMA))
    query_df = documents(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    assert index.search(query_df, 3, index.radius_for(query_df, 3)).count() == 0
