"""Exact top-k maximum inner product search (MIPS)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from pyspark.sql.window import Window

from nosomine.functions.arrays import counts_to_offsets
from nosomine.llm.cover_tree import CoverTree, DualTreeSearch
from nosomine.llm.frames import store, with_computed_columns
from nosomine.llm.vectors import (
    BLOCK_VALUES,
    get_count_and_dimension,
    squared_norms,
    to_matrix,
    filter_valid_vectors,
)
from nosomine.llm.words import iter_chunks, list_array
from nosomine.operators.joins import fan_out

# Integer scores are carried as decimals, with a sentinel just outside the long range for overflow.
_WIDE_DECIMAL = pa.decimal128(20)
_LONG_OVERFLOW = 2**63 + 1

# Capped because the ball centres are serialized with every task.
_MAX_BALLS = 1024

# Per-dimension slack on bounds, well above the rounding error for components of magnitude below 1.
_TOLERANCE = 1e-12

_CELL_KEYS = ["ball", "query_block", "data_block"]


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``rank``, ``match_id`` and ``score`` of the top ``k`` matches per ``query_id``.

    Ranks start at 1, ties go to the lower id, and all matches are returned if there are fewer than
    ``k``. Scores are exact integers if both inputs hold integer vectors, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored. The job fails if a score in the result overflows
    its type.

    Queries are compared only with the balls that ``route_to_balls`` cannot prune. A ball's queries
    and data are hash-partitioned by id into blocks, so duplicate vectors do not cause skew. A task
    builds cover trees over one block from each side and returns its local top ``k`` per query.

    Args:
        skip_own_id: Whether to exclude the data row with the same id as the query.
        block_values: Approximate number of vector components per block. Does not affect results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, data)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast(f"array<{score_type}>")
        df = df.select(F.col(id_column).cast("long"), vector)
        return store(filter_valid_vectors(df.toDF("id", "vector")))

    queries, data = prepare_vectors(queries), prepare_vectors(data)
    (_, query_dim), (n_data, data_dim) = get_count_and_dimension(
        queries
    ), get_count_and_dimension(data)
    dim = max(query_dim, data_dim)
    search_k = k + skip_own_id
    block_rows = max(1, block_values // dim)
    n_balls = max(
        2 * n_data // block_rows, data.sparkSession.sparkContext.defaultParallelism
    )
    routed_queries, routed_data = route_to_balls(
        queries, data, search_k, dim, min(n_balls, _MAX_BALLS)
    )
    n_query_blocks, n_data_blocks = (
        _count_blocks(df, block_rows) for df in (routed_queries, routed_data)
    )

    candidates = (
        _group_by_cell(
            routed_queries, "query_block", n_query_blocks, "data_block", n_data_blocks
        )
        .cogroup(
            _group_by_cell(
                routed_data, "data_block", n_data_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda query_block, data_block: _search_cell(
                search_k, dim, query_block, data_block
            ),
            f"query_id long, match_id long, score {'decimal(20)' if score_type == 'long' else score_type}",
        )
    )
    score = F.col("score").try_cast(score_type)
    is_in_range = F.abs(score.cast("double")) < math.inf
    error_message = F.format_string(
        "The score of %d with %d overflows", "query_id", "match_id"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return (
        candidates.filter("query_id != match_id" if skip_own_id else "true")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "match_id",
            "score",
        )
        .filter(F.col("rank") <= k)
        .withColumn(
            "score", F.when(is_in_range, score).otherwise(F.raise_error(error_message))
        )
    )


def route_to_balls(
    queries: DataFrame, data: DataFrame, k: int, dim: int, n_balls: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each query to every ``ball`` it must search, and each data row to its nearest ball.

    The balls form the top of a cover tree over all data. Centres come from a tree built on a bounded
    sample, and radii from all rows. A ball is pruned if its inner product upper bound is below the
    lower bound of a ball with at least ``k`` rows. Unclustered data allows very little pruning.
    """
    (max_abs,) = data.selectExpr(
        "max(array_max(transform(vector, x -> abs(double(x)))))"
    ).first()
    exponent = math.frexp(max_abs or 0)[1]

    def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
        return np.ldexp(to_matrix(vectors, dim).astype(np.float64), -exponent)

    sample = data.orderBy(F.xxhash64("id")).limit(
        max(1, min(64 * n_balls, BLOCK_VALUES // dim))
    )
    tree = CoverTree(
        np.vstack([to_scaled_matrix(sample.toArrow()["vector"]), np.zeros(dim)])
    )
    centres = tree.centres[tree.top_nodes(n_balls)]

    def assign_nearest_ball(batch: pa.Array) -> Iterator[tuple]:
        for points in map(to_scaled_matrix, iter_chunks(batch, BLOCK_VALUES)):
            balls = (squared_norms(centres) - 2 * points @ centres.T).argmin(axis=1)
            yield balls, np.sqrt(squared_norms(points - centres[balls]))

    routed_data = store(
        with_computed_columns(
            data, F.col("vector"), "ball int, distance double", assign_nearest_ball
        )
    )
    sizes = np.zeros(len(centres))
    radii = np.zeros(len(centres))
    for ball, *stats in (
        routed_data.groupBy("ball").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[ball], radii[ball] = stats

    def find_candidate_balls(batch: pa.Array) -> Iterator[list]:
        for chunk in iter_chunks(batch, BLOCK_VALUES):
            query_matrix = _rescale_values(to_matrix(chunk, dim), axis=1)[0]
            centre_scores = query_matrix @ centres.T
            margins = (
                np.outer(np.sqrt(squared_norms(query_matrix)), radii) + _TOLERANCE * dim
            )
            thresholds = (centre_scores - margins).max(
                axis=1, where=sizes >= k, initial=-np.inf
            )
            is_candidate = (centre_scores + margins >= thresholds[:, None]) & (
                sizes > 0
            )
            yield [
                list_array(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    counts_to_offsets(is_candidate.sum(1)),
                )
            ]

    routed_queries = store(
        with_computed_columns(
            queries, F.col("vector"), "balls array<int>", find_candidate_balls
        )
    )
    return routed_queries.selectExpr(
        "id", "vector", "explode(balls) AS ball"
    ), routed_data.drop("distance")


def _count_blocks(rows: DataFrame, block_rows: int) -> Column:
    """Return a column that maps ``ball`` to the number of blocks needed for its ``rows``."""
    counts = dict(rows.groupBy("ball").count().collect())
    n_blocks = [
        -(-counts.get(ball, 0) // block_rows)
        for ball in range(max(counts, default=0) + 1)
    ]
    return F.get(F.lit(n_blocks), F.col("ball"))


def _group_by_cell(
    rows: DataFrame,
    block_key: str,
    n_blocks: Column,
    other_key: str,
    n_other_blocks: Column,
) -> GroupedData:
    """Hash rows into blocks, replicate them for each block on the other side, and group by cell."""
    replicated_df = rows.filter(n_other_blocks > 0).select(
        "*",
        F.pmod(F.xxhash64("id"), n_blocks).cast("int").alias(block_key),
        F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(other_key),
    )
    return fan_out(replicated_df, *_CELL_KEYS).groupBy(*_CELL_KEYS)


def _search_cell(k: int, dim: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    query_matrix = to_matrix(queries["vector"], dim)
    data_matrix = to_matrix(data["vector"], dim)
    ids, k = data["id"].to_numpy(), min(k, len(data))
    matches = np.zeros((len(queries), k), np.int64)
    is_integral = data_matrix.dtype.kind == "i"
    scores = np.zeros((len(queries), k), object if is_integral else float)
    if matches.size:
        search = DualTreeSearch(
            _rescale_values(query_matrix, axis=1)[0], _rescale_values(data_matrix)[0], k
        )
        compute_products = _integer_products if is_integral else _float_products
        for query, candidates in search.finalists():
            exact_scores = compute_products(
                data_matrix[candidates], query_matrix[query]
            )
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            matches[query], scores[query] = (
                ids[candidates[top_k]],
                exact_scores[top_k].tolist(),
            )
    if is_integral:
        scores = scores.clip(-_LONG_OVERFLOW, _LONG_OVERFLOW)
    score_array = pa.array(
        scores.ravel().tolist(), _WIDE_DECIMAL if is_integral else pa.float64()
    )
    query_ids = np.repeat(queries["id"].to_numpy(), k)
    return pa.table(
        {"query_id": query_ids, "match_id": matches.ravel(), "score": score_array}
    )


def _rescale_values(
    values: np.ndarray, axis: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return doubles scaled below magnitude 1, so products cannot overflow, and the base-2 exponents."""
    values = values.astype(np.float64)
    _, exponents = np.frexp(abs(values).max(axis, keepdims=True))
    return np.ldexp(values, -exponents), exponents


def _float_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    (rows, row_exponents), (vector, exponent) = _rescale_values(
        rows, axis=1
    ), _rescale_values(vector)
    with np.errstate(over="ignore"):
        return np.ldexp((rows * vector).sum(axis=1), row_exponents.ravel() + exponent)


def _integer_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python integers if a partial sum could overflow int64."""
    bound = abs(rows.astype(np.float64)) @ abs(vector.astype(np.float64))
    return (
        rows @ vector
        if bound.max() < 2**62
        else rows.astype(object) @ vector.astype(object)
    )
