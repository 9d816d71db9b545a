"""Tests for nearest-neighbour search and embedding deduplication."""

import math

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, reference_components, with_clashing_columns
from tests.rows import row_multiset, make_df
from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.llm.nearest_neighbours import (
    build_index,
    calibrate_probes,
    nearest_neighbours,
    search,
)
from tillhouse.llm.projection_forest import ProjectionForest
from tillhouse.llm.vectors import Vectors

INVALID_VECTORS = [
    (20, None),
    (21, []),
    (22, [0.0, 0.0]),
    (23, [1.0, None]),
    (24, [math.nan, 1.0]),
    (25, [1.0, -math.inf]),
]


def embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def exact_neighbours(points, query_ids, k):
    scores = (points[query_ids, None] * points).sum(axis=2)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        (query_id, rank, vec_id)
        for query_id, ids in zip(query_ids, top_k)
        for rank, vec_id in enumerate(ids, 1)
    ]


def test_best_bins_yields_each_leaf_once_with_duplicate_points():
    points = np.r_[
        np.random.default_rng(0).standard_normal((300, 4)), np.ones((300, 4))
    ]
    tree = KMeansTree(points, branching=4, leaf_rows=10, seed=0)
    leaves = list(tree.best_bins(points[0]))
    assert len(leaves) == len(set(leaves)) > 30 and set(tree.leaves_of(points)) <= set(
        leaves
    )


def test_calibrated_search_meets_target_recall_and_exhaustive_search_is_exact(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((30, 12))[
        rng.integers(30, size=3000)
    ] + 0.5 * rng.standard_normal((3000, 12))
    points[rng.random(3000) < 0.33] = points[1]
    vectors_df = embeddings(spark, list(enumerate(points.tolist())))
    corpus, queries = (
        Vectors.usable(df, "vec_id", "embedding")
        for df in (vectors_df, vectors_df.filter("vec_id % 10 = 0"))
    )
    index = build_index(corpus, 12, sample_rows=1000, leaf_rows=8)
    expected = exact_neighbours(points, range(0, 3000, 10), 10)

    num_probes = calibrate_probes(index, queries, 10, recall=0.92, trials=80)
    actual = search(index, queries, 10, num_probes).collect()
    assert num_probes < len(index.tree.children) / 4
    assert len(
        {(q, vec_id) for q, _, vec_id, _ in actual}
        & {(q, vec_id) for q, _, vec_id in expected}
    ) >= 0.9 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [points[q] @ points[vec_id] for q, _, vec_id, _ in actual], rel=1e-12
    )
    assert (
        sorted(
            row[:3]
            for row in search(index, queries, 10, visits=10**6, tile_rows=150).collect()
        )
        == expected
    )


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    valid_vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, valid_vectors + INVALID_VECTORS),
        "id",
        "score",
        "rank",
        "leaf",
    )
    result = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 20"), k=20)
    assert sorted(result.collect()) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)]


def test_projection_forest_meets_target_recall_at_threshold():
    bases = np.linalg.qr(np.random.default_rng(0).standard_normal((1500, 24, 2)))[0]
    forest = ProjectionForest.plan(
        10**6, 24, cosine=0.9, recall=0.9, leaf_rows=100, spill=0.1, seed=0
    )
    assignments = [
        forest.leaves_of(bases @ weights)
        for weights in ([1, 0], [0.9, math.sqrt(0.19)])
    ]
    assignments = [
        np.split(leaves, counts.cumsum()[:-1]) for leaves, counts in assignments
    ]
    assert 0.88 < np.mean([np.isin(a, b).any() for a, b in zip(*assignments)]) < 0.97


def test_links_and_components_match_brute_force_with_hubs_and_oversized_leaves(
    either_spark,
):
    rng = np.random.default_rng(0)
    clusters = [(300, 0.01), (100, 0.0), (200, 0.25), *[(3, 0.3)] * 100]
    points = np.vstack(
        [
            rng.standard_normal(16) + noise * rng.standard_normal((size, 16))
            for size, noise in clusters
        ]
    )
    points = rng.permutation(points) * rng.uniform(0.5, 3, (len(points), 1))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    roots = reference_components(range(len(points)), np.argwhere(adjacency).tolist())

    df = embeddings(either_spark, list(enumerate(points.tolist())))
    result = find_embedding_duplicates(df, recall=1 - 1e-7, leaf_rows=50)
    expected = {n: (adjacency[n].sum(), root, n == root) for n, root in roots.items()}
    assert (
        collect_by_id(result, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    valid_vectors = [
        (1, [1.0]),
        (1, [1.0]),
        (2, [4.0, 3.0]),
        (3, [4.0, -3.0001]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, valid_vectors + INVALID_VECTORS), "id", "root", "kept"
    )
    linked = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    singletons = [(n, 0, n, True) for n in (3, None, *dict(INVALID_VECTORS))]
    assert row_multiset(find_embedding_duplicates(df, threshold=0.8)) == row_multiset(
        linked + singletons
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(empty_df, empty_df, k=3).collect() == []
    assert (
        nearest_neighbours(empty_df, embeddings(spark, [(1, [1.0])]), k=3).collect()
        == []
    )
    assert find_embedding_duplicates(empty_df).collect() == []
