import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
    run_reference_query,
)
from worksledger.llm import jaccard, voronoi
from worksledger.llm.jaccard import drop_near_duplicates, jaccard_join
from worksledger.llm.neighbourhoods import (
    LEVELS,
    Similarity,
    find_neighbourhoods,
    signatures,
    count_spare_signatures,
)
from worksledger.llm.queries import near_duplicate_groups
from worksledger.llm.regions import CLIQUE, bounded_regions


def brute_force_components(rows, similarity):
    """Yield each row's id, shingle count, connected component id and degree by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.width + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    groups, degrees = list(range(len(rows))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            degrees.update((i, j))
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            other_id
            for (other_id, _), group in zip(rows, groups)
            if group == groups[i] and other_id is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), degrees[i]


def make_near_duplicate_corpus():
    """Build rows with near-threshold groups, an edit chain, a dense cluster, exact duplicates and boilerplate."""
    rng, texts = random.Random(3), []
    for length in (1, 3, 5, 8, 12, 20, 40, 80, 150):
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(8)
        ]
    texts.append(random_words(rng, 90))
    for _ in range(50):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    cluster_base = random_words(rng, 120)
    footer = random_words(rng, 60)
    long_doc = random_words(rng, 30_000)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 3)) for _ in range(50)
    ] + [cluster_base] * 20
    texts += [random_words(rng, rng.randint(1, 30)) + footer for _ in range(30)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    rng.shuffle(texts)
    joined_texts = [rng.choice([" ", "\n\t"]).join(words) for words in texts]
    return [
        (n, text.upper() if n % 5 == 0 else text) for n, text in enumerate(joined_texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("similarity", "region_load"),
    [(Similarity(5, 80), 10**6), (Similarity(3, 90), 12_000)],
)
def test_jaccard_join_matches_brute_force(spark, similarity, region_load):
    rows = make_near_duplicate_corpus()
    result = jaccard_join(documents(spark, rows), similarity, region_load)
    assert row_multiset(result.drop("text_key", "leads")) == Counter(
        brute_force_components(rows, similarity)
    )


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    def spy_bounded_regions(*args):
        members = bounded_regions(*args)
        side_counts.update(row.side for row in members.collect())
        return members

    rng, side_counts = random.Random(5), Counter()
    page = random_words(rng, 300)
    texts = [[*page, f"visitor{n}"] for n in range(150)] + [
        apply_random_edits(rng, page, n_edits) for n_edits in range(3, 9)
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:9])))
    monkeypatch.setattr(jaccard, "bounded_regions", spy_bounded_regions)
    result = jaccard_join(documents(spark, rows), Similarity(3, 90), region_load=30_000)
    assert row_multiset(result.drop("text_key", "leads")) == Counter(
        brute_force_components(rows, Similarity(3, 90))
    )
    assert side_counts[CLIQUE] >= 150 and side_counts[voronoi.BOTH] < 50


def test_near_duplicate_groups_match_reference_sql(spark, corpus):
    assert_same_rows(
        near_duplicate_groups(spark, corpus),
        run_reference_query(corpus, "near_duplicate_groups"),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(random.Random(1), 60)
    rows = [
        (9, " ".join(words)),
        (8, " ".join(words[1:])),
        (None, " ".join(words[2:])),
        (7, " ".join(words[30:])),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows + EDGE_CASE_ROWS))
    assert row_multiset(deduplicated) == row_multiset(
        documents(spark, {rows[1], rows[3], *EDGE_CASE_ROWS})
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_shared_boilerplate_produces_few_candidates(spark):
    rng = random.Random(2)
    footer = random_words(rng, 100)
    docs = documents(
        spark, [(n, " ".join(random_words(rng, 100) + footer)) for n in range(500)]
    )
    assert find_neighbourhoods(docs, Similarity(3, 90)).count() < 25


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 3000), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_more_signatures_than_can_be_dropped(
    n_common, percent, left_fraction, seed
):
    similarity = Similarity(percent=percent)
    n_differing = similarity.slack(n_common)
    values = np.random.default_rng(seed).integers(
        2**64, size=n_common + n_differing, dtype=np.uint64
    )
    n_left_only = round(left_fraction * n_differing)
    shared = np.intersect1d(
        signatures(values[: n_common + n_left_only], similarity),
        signatures(values[n_left_only:], similarity),
    )
    assert any(
        count > count_spare_signatures(level)
        for level, count in Counter((shared % LEVELS).tolist()).items()
    )


@pytest.mark.parametrize("sides", [[voronoi.BOTH], [voronoi.LEFT, voronoi.RIGHT]])
def test_pivots_prune_most_comparisons_and_find_each_edge_once(sides):
    sets = [
        np.arange(start, start + 100) + 1000 * cluster
        for cluster in range(12)
        for start in range(0, 100, 2)
    ]
    sides = np.resize(np.int8(sides), len(sets))
    n_comparisons, edges = 0, []
    for rows, columns, adjacency in voronoi.join_region(sets, sides, 90):
        n_comparisons += adjacency.size
        edges += [
            frozenset((rows[row], columns[column]))
            for row, column in zip(*np.nonzero(adjacency))
        ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sides[a] != sides[b] or sides[a] == voronoi.BOTH
    ]
    assert Counter(edges) == Counter(
        frozenset((a, b)) for a, b in pairs if abs(sets[a][0] - sets[b][0]) <= 5
    )
    assert n_comparisons < len(pairs) / 3
