"""Find all near-duplicate embeddings by exact cosine similarity search.

Vectors are rotated onto their principal axes so that the leading components hold most of the norm.
Dot products between two tiles of vectors are accumulated a few components at a time. The remaining
components contribute at most the product of their norms (Cauchy-Schwarz), so a vector is pruned as
soon as none of its cosines can reach the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import run_offsets, union_edges
from nosomine.llm.frames import join_salted, temp_column_name, store
from nosomine.llm.vectors import (
    BLOCK_VALUES,
    get_count_and_dimension,
    squared_norms,
    to_matrix,
    filter_valid_vectors,
)
from nosomine.operators.graph import component_labels
from nosomine.operators.joins import fan_out

_TILE_ROWS = 256
_STEPS = 4

# Well above the rounding error that rotating the vectors can introduce into a cosine.
_TOLERANCE = 1e-9


def mark_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Link vectors with cosine >= ``threshold`` and mark one per connected component as kept.

    Adds ``n_links``, the number of other directly linked ids; ``component_id``, the lowest id in
    the component (the row's own if unlinked); and ``kept``, whether that equals the row's id.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    a null id or group. Shorter vectors are zero-padded. Rows that share an id are treated as one
    item, represented by its lowest valid group and vector, and all get the same result.

    Identical vectors are compared once. A task holds at most two blocks of a group and returns
    counts and a spanning forest instead of pairs, so its output is never larger than its input.

    Args:
        group_column: If set, only vectors with the same value in this column are compared.
        block_values: Approximate number of vector elements per block. Does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    item_id = F.col(id_column).cast("long")
    group_key = F.col(group_column) if group_column else F.lit(0)
    items = df.select(item_id, group_key, vector_column).toDF("id", "family", "vector")
    items = store(
        filter_valid_vectors(
            items.filter("family IS NOT NULL AND exists(vector, x -> x != 0)")
        )
    )
    distinct_df = store(
        items.groupBy("family", "vector").agg(
            F.min("id").alias("node"), F.count("*").alias("copies")
        )
    )

    links = store(_find_links_by_block(distinct_df, threshold, block_values))
    node_stats = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            component_labels(links.filter("node != root").select("node", "root")),
            "node",
        )
    )
    digests = [f"xxhash64({seed}, family, vector) AS digest{seed}" for seed in (0, 1)]
    linked_df = distinct_df.selectExpr("node", "copies", *digests).join(
        node_stats, "node", "left"
    )
    linked_df = linked_df.filter("copies > 1 OR n_links > 0")
    tmp_id, tmp_n_links, tmp_component = (temp_column_name() for _ in range(3))
    duplicates_df = (
        join_salted(
            items.selectExpr("id", *digests), linked_df, "digest0", "digest1", salt="id"
        )
        .selectExpr(
            "id", "coalesce(n_links, 0) + copies - 1", "coalesce(component, node)"
        )
        .toDF(tmp_id, tmp_n_links, tmp_component)
    )
    return (
        df.join(duplicates_df, item_id == F.col(tmp_id), "left")
        .withColumns(
            {
                "n_links": F.coalesce(tmp_n_links, F.lit(0)),
                "component_id": F.coalesce(tmp_component, item_id),
                "kept": F.coalesce(tmp_component, item_id).eqNullSafe(item_id),
            }
        )
        .drop(tmp_id, tmp_n_links, tmp_component)
    )


def _find_links_by_block(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Return the link count and union-find ``root`` of each linked ``node``, per block pair."""
    _, width = get_count_and_dimension(distinct_df)
    axes = _principal_axes(distinct_df, width)
    n_blocks = F.ceil(F.count("*") / max(1, block_values // width)).alias("n_blocks")
    block_counts = store(distinct_df.groupBy("family").agg(n_blocks))
    return (
        join_salted(distinct_df, block_counts, "family", salt="node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .transform(fan_out, "family", "low", "high")
        .groupBy("family", "low", "high")
        .applyInArrow(
            lambda blocks: _compare_blocks(axes, threshold, blocks),
            "node long, n_links long, root long",
        )
    )


def _principal_axes(distinct_df: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, largest eigenvalue first."""
    sums = (
        distinct_df.select("vector")
        .mapInArrow(partial(_second_moments, width), "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros(width * width)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


def _second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width, width))
    for batch in batches:
        vectors = _rescale_vectors(to_matrix(batch["vector"], width))
        moments += vectors.T @ (vectors / squared_norms(vectors)[:, None])
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, keeping squares finite and cosines unchanged."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _compare_blocks(axes: np.ndarray, threshold: float, blocks: pa.Table) -> pa.Table:
    """Find links between two blocks, or within a single block."""
    vectors = _rescale_vectors(to_matrix(blocks["vector"], len(axes)))
    comparison = TiledComparison(vectors, axes, threshold)
    block_ids = blocks["block"].to_numpy()
    copies = blocks["copies"].to_numpy()
    order = np.lexsort((comparison.turned[:, 0], block_ids))
    tiles = [
        np.split(order[start:stop], range(_TILE_ROWS, stop - start, _TILE_ROWS))
        for start, stop in pairwise(run_offsets(block_ids[order]))
    ]
    tile_pairs = (
        product(*tiles)
        if len(tiles) == 2
        else combinations_with_replacement(tiles[0], 2)
    )

    n_links = np.zeros(len(blocks), np.int64)
    roots = np.arange(len(blocks))
    for rows, columns in tile_pairs:
        left, right = comparison.links(rows, columns)
        if rows is columns:
            left, right = left[left < right], right[left < right]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_edges(roots, left, right)
    nodes = blocks["node"].to_numpy()
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


class TiledComparison:
    """Finds similar pairs between tiles of vectors. ``products`` counts scalar multiplications."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float) -> None:
        self._vectors = vectors
        self._threshold = threshold
        self._squares = squared_norms(vectors)
        self.turned = vectors / np.sqrt(self._squares)[:, None] @ axes
        offsets = np.unique(np.linspace(0, len(axes), _STEPS + 1).astype(int))
        self._steps = [
            (self.turned[:, start:stop], np.sqrt(squared_norms(self.turned[:, stop:])))
            for start, stop in pairwise(offsets)
        ]
        self.products = 0

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs from ``rows`` and ``columns`` whose cosine meets the threshold."""
        cutoff = self._threshold - _TOLERANCE
        row_pc = self.turned[rows, 0]
        col_pc = self.turned[columns, 0]
        if max(row_pc.min() - col_pc.max(), col_pc.min() - row_pc.max()) > np.sqrt(
            2 - 2 * cutoff
        ):
            return rows[:0], columns[:0]

        cosines = np.zeros((len(rows), len(columns)))
        for components, tail_norms in self._steps:
            cosines += components[rows] @ components[columns].T
            self.products += cosines.size * components.shape[1]
            is_candidate = (
                cosines + np.outer(tail_norms[rows], tail_norms[columns]) >= cutoff
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                return rows, columns
            cosines = cosines[row_mask][:, column_mask]

        i, j = np.nonzero(cosines >= cutoff)
        left = rows[i]
        right = columns[j]
        cosines = cosines[i, j]
        borderline = np.flatnonzero(cosines < self._threshold + _TOLERANCE)
        cosines[borderline] = self._plain_cosines(left[borderline], right[borderline])
        return left[cosines >= self._threshold], right[cosines >= self._threshold]

    def _plain_cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.einsum("ij,ij->i", self._vectors[left], self._vectors[right])
        return dot_products / np.sqrt(self._squares[left] * self._squares[right])
