import math

import numpy as np
import pytest

from boardpress.llm import neighbours, plans
from boardpress.llm.kmeans_tree import KMeansTree
from boardpress.llm.neighbours import VectorIndex
from tests.llm.support import create_documents_df, read_table_rows
from tests.support.tables import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_index in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_index][:k]
        yield from (
            (int(ids[query_index]), rank, int(ids[i]), scores[i])
            for rank, i in enumerate(top_k, 1)
        )


def compute_recall(result, rows):
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows)
    }
    vectors_by_id = dict(rows)
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in result.collect()
        if row.query_id in vectors_by_id
    }
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_query_meets_recall_target(spark, large_dir):
    rows = read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
    assert compute_recall(plans.nearest_neighbours(spark, large_dir), rows) >= 0.9


def test_clustered_vectors_need_few_leaf_visits_and_hot_vector_spans_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 200)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_documents_df(spark, rows, SCHEMA)
    index = VectorIndex(df, max_sample=1500)
    visits = index.calibrate(k=5)
    result = index.search(df.filter("vec_id % 50 = 0"), 5, visits)
    assert index.rows.count() == 3000 and visits < index.n_leaves / 5
    assert compute_recall(result, rows) >= 0.9
    assert [
        row.vec_id for row in result.filter("query_id = 150").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12]


def test_searches_only_vectors_of_same_dimension(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    rng = np.random.default_rng(2)
    dims = [4] * 1501 + [6] * 1499 + [2] * 3
    rows = [(vec_id, rng.normal(size=dim).tolist()) for vec_id, dim in enumerate(dims)]
    df = create_documents_df(spark, rows, SCHEMA)
    index = VectorIndex(df, max_sample=1000)
    result = index.search(df.filter("vec_id % 50 = 0"), 5, index.calibrate(k=5))
    for dim in (4, 6, 2):
        assert (
            compute_recall(result, [row for row in rows if len(row[1]) == dim]) >= 0.9
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [3e200, 4e200]),
        (2, [0.0, 1e-200]),
        (1, [0.0, -5.0]),
    ]
    rows += [
        (50, None),
        (100, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (8, []),
    ]
    rows += [(3, [-1.0, 0.0]), (None, [1.0, 0.0]), (150, [1.0, 0.0, 0.0])]
    df = create_documents_df(spark, rows, SCHEMA)
    result = VectorIndex(df).search(df.filter("vec_id % 50 = 0"), k=5, visits=1)
    assert_same_rows(
        result, [(0, 1, 7, 0.6), (0, 2, 1, 0.0), (0, 3, 2, 0.0), (0, 4, 3, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_documents_df(spark, rows, SCHEMA)
    index = VectorIndex(df)
    assert index.search(df, 5, index.calibrate(5)).count() == 0


def test_best_bin_first_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(900, 4))
    tree = KMeansTree(points, leaf_size=10, branching=4)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.n_leaves))
    assert np.bincount(tree.leaves_of(points)).max() < 40
