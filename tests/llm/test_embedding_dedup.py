"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from nosomine.llm import queries
from nosomine.llm.embedding_dedup import TiledComparison, mark_near_duplicate_vectors
from tests.expected import assert_same_rows
from tests.llm.made_up import (
    assert_input_preserved,
    run_duckdb_query,
    compute_component_ids,
    add_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, kind int"
RESULT_COLUMNS = "n_links", "component_id", "kept"


def make_clustered_embeddings(n_rows, seed=0):
    """Generate clusters with similarities around the threshold; a third of rows are identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 10))[rng.integers(12, size=n_rows)]
    vectors += rng.normal(0, 0.35, vectors.shape)
    vectors[::3] = vectors[0]
    return vectors, rng.integers(2, size=n_rows)


@pytest.mark.parametrize("block_values", [900, 1 << 20])
def test_links_and_components_match_brute_force(either_spark, block_values):
    vectors, groups = make_clustered_embeddings(900)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (groups[:, None] == groups)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = either_spark.createDataFrame(
        zip(component_ids, vectors.tolist(), groups.tolist()), SCHEMA
    )
    result = mark_near_duplicate_vectors(
        df, group_column="kind", block_values=block_values
    )
    assert_same_rows(
        result.select("vec_id", *RESULT_COLUMNS).collect(),
        [
            (i, int(adjacency[i].sum()), min_id, i == min_id)
            for i, min_id in component_ids.items()
        ],
    )


def test_suffix_norm_pruning_skips_most_products_without_losing_links():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 64))
    vectors[399] = vectors[0] + rng.normal(0, 0.3, 64)
    comparison = TiledComparison(vectors, np.eye(64), 0.93)
    assert list(zip(*comparison.links(np.arange(200), np.arange(200, 400)))) == [
        (0, 399)
    ]
    assert comparison.products < 0.4 * 200 * 200 * 64


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0], 0),
        (20, [1.0], 0),
        (21, [3e300, 0.0, 0.0], 0),
        (22, [1.0] * 4, 0),
    ]
    rows += [(23, [1.0], None), (24, [1.0], None), (25, [1.0], 1), (None, [1.0], 0)]
    source = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = assert_input_preserved(
        mark_near_duplicate_vectors(source, 0.5, "kind"), source, *RESULT_COLUMNS
    )
    for row in actual:
        expected = (2, 20) if row.vec_id in (20, 21, 22) else (0, row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (
            *expected,
            row.vec_id not in (21, 22),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    vectors, groups = make_clustered_embeddings(120, seed=1)
    schema = "vec_id long, embedding array<float>, label int"
    df = spark.createDataFrame(
        zip(range(120), vectors.tolist(), groups.tolist()), schema
    )
    df.toPandas().to_parquet(tmp_path / "embeddings.parquet")
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)).collect(),
        run_duckdb_query(str(tmp_path), queries.EMBEDDING_DUPLICATES_SQL),
    )
