"""Test cover trees and exact inner product search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from nosomine.llm import queries
from nosomine.llm.cover_tree import CoverTree, DualTreeSearch
from nosomine.llm.vector_search import route_to_balls, top_inner_products
from tests.expected import assert_same_rows
from tests.llm.made_up import run_duckdb_query, add_conflicting_columns


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    points = np.random.default_rng(0).normal(size=(2000, 4))
    points[:100] = points[100]
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(2000))
    for node in np.flatnonzero(tree.n_children):
        children = tree.children([node])
        assert tree.members(children).tolist() == tree.members([node]).tolist()
        assert tree.radii[children].max() <= tree.radii[node] / 1.3 + 1e-9
        centre_distances = np.linalg.norm(
            tree.centres[children, None] - tree.centres[children], axis=2
        )
        assert (
            centre_distances[np.triu_indices(len(children), 1)].min()
            >= tree.radii[node] / 1.3 - 1e-9
        )
        member_distances = np.linalg.norm(
            tree.points[tree.members([node])] - tree.centres[node], axis=1
        )
        assert member_distances.max() == pytest.approx(tree.radii[node])


def test_radius_bounds_prune_most_pairs_and_retain_top_k():
    rng = np.random.default_rng(1)
    query_vectors = rng.normal(size=(2000, 3))
    reference_vectors = rng.normal(size=(8000, 3))
    search = DualTreeSearch(query_vectors, reference_vectors, 5)
    candidates = dict(search.finalists())
    for query_id, top_ids in enumerate(
        np.argpartition(query_vectors @ reference_vectors.T, -5)[:, -5:]
    ):
        assert set(top_ids) <= set(candidates[query_id])
    assert search.n_products < 0.25 * len(query_vectors) * len(reference_vectors)


@pytest.mark.parametrize("block_values", [300, 1 << 20])
def test_ranks_match_brute_force_with_ties_and_duplicates(either_spark, block_values):
    points = np.random.default_rng(2).integers(-2, 3, (400, 5))
    points[::3], points[4] = points[0], 0
    vectors_df = make_vectors_df(either_spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, 7, skip_own_id=True, block_values=block_values
    )
    expected = []
    for query_id in range(0, 400, 4):
        scores = (points @ points[query_id]).tolist()
        top_ids = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("n_clusters", [8, 32])
def test_query_is_shuffled_only_to_balls_in_its_cluster(spark, n_clusters):
    noise = np.random.default_rng(3).integers(-9, 10, (50 * n_clusters, 32))
    points = 1000 * np.eye(32, dtype=int)[np.arange(len(noise)) % n_clusters] + noise
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    routed_queries_df, members_df = route_to_balls(
        *[vectors_df.toDF("id", "vector")] * 2, 3, 32, n_clusters
    )
    assert routed_queries_df.join(members_df, "ball").count() == 50 * len(points)
    actual = (
        top_inner_products(vectors_df, vectors_df, 3, block_values=100 * 32)
        .filter("rank = 3")
        .collect()
    )
    assert [row.score for row in sorted(actual)] == np.sort(points @ points.T)[
        :, -3
    ].tolist()


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large = 2_000_000_000
    vectors_df = make_vectors_df(
        spark, [(1, [large, 0]), (2, [large, 1]), (3, [-(2**62), 0])]
    )
    result_df = top_inner_products(
        make_vectors_df(spark, [(9, [large, 1])]), vectors_df, 2
    )
    assert sorted(result_df.collect()) == [(9, 1, 2, large**2 + 1), (9, 2, 1, large**2)]


@pytest.mark.parametrize(("kind", "huge"), [("long", 2**62), ("double", 1e300)])
def test_large_magnitude_vectors_are_scored_and_raise_only_on_overflow(
    spark, kind, huge
):
    one = type(huge)(1)
    vectors_df = make_vectors_df(
        spark, [(1, [huge, 0 * one]), (2, [one, one]), (3, [huge, -huge])], kind
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 2"), vectors_df)
    assert sorted(result_df.collect()) == [(2, 1, 1, huge), (2, 2, 2, 2), (2, 3, 3, 0)]
    with pytest.raises(PySparkException, match="The score of 1 with 3 overflows"):
        top_inner_products(
            vectors_df.filter("vec_id = 1"), vectors_df, skip_own_id=True
        ).collect()


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [(5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0])]
    vectors_df = add_conflicting_columns(make_vectors_df(spark, rows, "float"))
    result_df = top_inner_products(
        vectors_df.filter("vec_id != 2 AND vec_id != 3"), vectors_df
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0.0),
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df).collect() == []
    assert top_inner_products(empty_df, vectors_df).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, corpus):
    actual = queries.nearest_vectors(spark, corpus).collect()
    assert len(actual) == 50
    assert_same_rows(actual, run_duckdb_query(corpus, queries.NEAREST_VECTORS_SQL))
