"""Tests for the k-means tree and nearest-neighbour search, checked against a brute-force reference."""

import numpy as np
import pytest

from quayside.llm import nearest_neighbours as search
from quayside.llm.jobs import embedding_neighbours
from quayside.llm.kmeans_tree import KMeansTree
from quayside.llm.nearest_neighbours import TreeIndex, nearest_neighbours
from tests.helpers import assert_rows_equal, table_rows
from tests.llm.corpora import with_clashing_columns

EMBEDDINGS_DDL = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id, query in queries:
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    actual, expected = (
        {(query_id, match_id, score) for query_id, _, match_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_traversal_visits_each_leaf_once_and_identical_points_stop_splitting():
    points = np.vstack(
        (np.random.default_rng(0).normal(size=(600, 4)), np.ones((300, 4)))
    )
    tree = KMeansTree.fit(points, leaf_points=10, branching=4)
    assert sorted(tree.visit(points[0])) == sorted(set(tree.leaf_of(points)))


def test_sample_search_meets_recall_target_with_exact_scores(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"]) for row in table_rows(sample, "embeddings")
    ]
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    actual = embedding_neighbours(spark, sample).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_probes_and_skewed_leaf_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "ROWS_PER_CELL", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4_000)] + rng.normal(
        0, 0.2, (4_000, 16)
    )
    vectors *= rng.uniform(0.7, 1.3, (4_000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = TreeIndex.build(
        spark.createDataFrame(rows, EMBEDDINGS_DDL),
        leaf_rows=40,
        max_sampled_values=16 * 2_000,
    )
    queries_df = spark.createDataFrame(rows[::7], EMBEDDINGS_DDL)
    num_probes = index.calibrate(queries_df, 10, 0.96)
    expected = brute_force_neighbours(rows, rows[::7], 10)
    assert index.router.sizes.sum() == len(rows)
    assert index.router.shares.max() > 5
    assert num_probes < np.count_nonzero(index.router.sizes) / 3
    assert recall(index.search(queries_df, 10, num_probes).collect(), expected) >= 0.9
    assert_rows_equal(index.search(queries_df, 10, None), expected)


@pytest.mark.parametrize("repeats", [1, 5])
def test_duplicate_vectors_rank_by_id_even_when_query_has_smallest_id(spark, repeats):
    rows = [
        (vec_id, [1.0, float(vec_id % 2)]) for vec_id in reversed(range(40))
    ] * repeats
    queries = [(0, [1.0, -1.0]), (1, [1.0, 1.0]), (2, [1.0, 0.0]), (39, [1.0, 1.0])]
    index = TreeIndex.build(spark.createDataFrame(rows, EMBEDDINGS_DDL))
    assert_rows_equal(
        index.search(spark.createDataFrame(queries, EMBEDDINGS_DDL), 3, None),
        brute_force_neighbours(rows, queries, 3),
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_DDL)
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        neighbours_df,
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0), (0, 4, 1, -1.0)],
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_no_candidates_or_no_queries(spark, rows, queries):
    assert nearest_neighbours(
        spark.createDataFrame(rows, EMBEDDINGS_DDL),
        spark.createDataFrame(queries, EMBEDDINGS_DDL),
    ).isEmpty()
