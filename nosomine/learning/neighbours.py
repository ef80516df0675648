"""Exact k-nearest-neighbour search over sparse unit vectors.

Vectors are grouped into blocks by number of entries and dominant dimension. An intra-block search
gives each vector a threshold (``bar``), the cosine similarity that any better neighbour must reach.
Only blocks that can reach this threshold are then searched.

With dimensions ordered by ascending frequency, the cosine of two vectors whose first shared
dimension is ``d`` is bounded by the product of their suffix norms from ``d`` (Anastasiu and Karypis
2014). This bound is used to prune blocks. When no neighbour stands out, thresholds are low and few
blocks are pruned, so vectors are not replicated per candidate block. Instead, each block is
serialized once, as a single row, and tasks read the serialized blocks in pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import counts_to_offsets, concat_ranges, run_offsets
from nosomine.operators.joins import (
    fan_out,
    join_lookup,
    materialize_with_stats,
    suffix_columns,
)
from nosomine.operators.ranking import number_rows, top_per_group
from nosomine.storage import materialize

# Sum products as integers so the cosine does not depend on summation order.
_COSINE_SQL = "round(sum(bigint(1e12 * weight_a * weight_b)) / 1e12, 6) AS cosine"

# Likewise, quantizing weights to this step keeps every partial sum exact in double precision.
_QUANTIZATION_STEP = 2.0**-26

# Upper bound on the rounding error of a cosine.
_TOLERANCE = 1e-4

# The settings below do not affect results. These two are the maximum number of entries in a
# multi-vector block and the approximate number of serialized block entries per task.
_BLOCK_ENTRIES = 1 << 18
_TASK_ENTRIES = 1 << 22

# Vectors with up to this many entries share one size bucket.
_SHORT_VECTOR_LENGTH = 64

# Dimensions per dense matrix chunk, and the number of dense cells that cost as much to multiply
# as one pair of posting list entries.
_MATRIX_DIMS = 2048
_CELLS_PER_PAIR = 512

_ARRAY_DTYPES = {
    "bars": np.float64,
    "dims": np.int64,
    "lengths": np.int32,
    "best_norms": np.float32,
    "rows": np.int32,
    "steps": np.int32,
    "norms": np.float32,
}


class NeighbourIndex:
    """Search index over materialized vectors with a unique ``key``, ``dims`` and ``weights``.

    ``block_rows`` caps the number of vectors per block and does not affect results.
    """

    def __init__(self, vectors: DataFrame, block_rows: int = 500) -> None:
        self._block_rows = block_rows
        self._vectors = vectors.select("key", "dims", "weights")
        self._entries = vectors.selectExpr(
            "key", "inline(arrays_zip(dims, weights))"
        ).toDF("key", "dim", "weight")
        self._key_type = vectors.schema["key"].dataType.simpleString()
        self._found = f"key {self._key_type}, neighbour {self._key_type}, cosine double"

    def nearest(self, limit: int) -> DataFrame:
        """Return the nearest neighbours of each ``key`` as ``place``, ``neighbour`` and ``cosine``.

        Only positive cosines count, so a key may have fewer than ``limit`` neighbours. Ties are
        broken by the lower key.
        """
        intra_block = self._at_home(limit)
        cross_block = self._block_pairs(intra_block, limit).mapInArrow(
            partial(_search_block_pairs, limit), self._found
        )
        return _select_top_neighbours(
            intra_block.drop("place").union(cross_block), limit
        )

    def plan_visits(self, limit: int) -> tuple[DataFrame, DataFrame]:
        """Return the intra-block neighbours, and every other candidate ``block`` for each ``key``.

        Use this to measure pruning. A search checks the same candidates without listing them.
        """
        intra_block = self._at_home(limit)
        schema = f"key {self._key_type}, block long"
        return intra_block, self._block_pairs(intra_block, limit).mapInArrow(
            _find_block_candidates, schema
        )

    @cached_property
    def _in_blocks(self) -> DataFrame:
        dominant_dim = (
            "array_max(zip_with(weights, dims, (w, dim) -> struct(abs(w), dim))).dim"
        )
        scale = f"int(ceil(log2(greatest(size(dims), {_SHORT_VECTOR_LENGTH}))))"
        with_sort_keys = self._vectors.selectExpr(
            "*", f"{scale} AS scale", f"{dominant_dim} AS heaviest"
        )
        n_rows = f"least({self._block_rows}, greatest(1, shiftright({_BLOCK_ENTRIES}, scale)))"
        block = f"((number - 1) DIV {n_rows}) * 32 + scale AS block"
        numbered = number_rows(with_sort_keys, ["scale"], ["heaviest", "key"], "number")
        return materialize(numbered.selectExpr(*self._vectors.columns, block))

    def _at_home(self, limit: int) -> DataFrame:
        blocks = fan_out(self._in_blocks, "block").groupBy("block")
        candidates = blocks.applyInArrow(
            lambda vectors: _search_within_block(limit, vectors), self._found
        )
        return materialize(_select_top_neighbours(candidates, limit))

    def _block_pairs(self, intra_block: DataFrame, limit: int) -> DataFrame:
        """Return all block pairs. The self-join reads materialized partitions without a shuffle."""
        lists = self._in_blocks.selectExpr("block AS home", "explode(dims) AS dim")
        lists = materialize(lists.groupBy("home", "dim").count())
        frequencies = materialize_with_stats(
            lists.groupBy("dim").agg(F.expr("sum(count) AS frequency"))
        )
        lists = join_lookup(lists.drop("count"), frequencies, ["dim"])
        thresholds = intra_block.filter(f"place = {limit}").selectExpr(
            "key", "rint(1e6 * cosine) AS bar"
        )
        vectors = self._in_blocks.join(thresholds, "key", "left").fillna(0, "bar")

        vectors = fan_out(vectors, "block")
        lists = fan_out(lists, "home")
        cogrouped = vectors.groupBy("block").cogroup(lists.groupBy("home"))
        array_fields = ", ".join(f"`{name}` binary" for name in _ARRAY_DTYPES)
        schema = f"block long, keys array<{self._key_type}>, {array_fields}"
        (n_entries,) = frequencies.selectExpr("coalesce(sum(frequency), 0)").first()
        cores = intra_block.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_entries // _TASK_ENTRIES, math.isqrt(2 * cores)) + 1
        blocks = materialize(
            cogrouped.applyInArrow(_serialize_block, schema).repartition(n_partitions)
        )
        right_blocks = suffix_columns(blocks, "b").hint("shuffle_replicate_nl")
        return suffix_columns(blocks, "a").join(
            right_blocks, F.expr("block_a < block_b")
        )

    def recall(
        self, neighbours: DataFrame, limit: int, n_probes: int = 200
    ) -> DataFrame:
        """Return one row with the recall of ``neighbours`` against brute force on sampled keys."""
        probes = self._vectors.orderBy(F.xxhash64("key")).limit(n_probes).select("key")
        probe_entries = materialize(self._entries.join(F.broadcast(probes), "key"))
        entry_pairs = join_lookup(
            suffix_columns(self._entries, "b", ["dim"]),
            suffix_columns(probe_entries, "a", ["dim"]),
            ["dim"],
        )
        hits = neighbours.selectExpr("key", "neighbour", "1 AS hit")
        return (
            _select_top_neighbours(_compute_cosines(entry_pairs), limit)
            .join(hits, ["key", "neighbour"], "left")
            .selectExpr("count(*) AS n_true", "avg(coalesce(hit, 0)) AS recall")
        )


@dataclass
class _Block:
    """An inverted index of vectors sorted by ``keys``, with a posting list for each of ``dims``.

    Attributes:
        lengths: The number of entries in each posting list.
        rows, steps: The vector index and quantized weight of each entry, in posting list order.
    """

    keys: pa.Array
    dims: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    steps: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each posting list."""
        return counts_to_offsets(self.lengths)

    def entries(self, lists: np.ndarray) -> np.ndarray:
        """Return the positions of all entries in the given posting lists."""
        return concat_ranges(self.offsets[lists], self.lengths[lists])

    def shared_lists(self, other: "_Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list indices of the shared dimensions in this block and ``other``."""
        return np.intersect1d(
            self.dims, other.dims, assume_unique=True, return_indices=True
        )[1:]

    def millionths(
        self, other: "_Block", own_lists: np.ndarray, other_lists: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise cosines with ``other``, scaled by 1e6, from the shared posting lists."""
        height, width = len(self.keys), len(other.keys)
        n_pairs = self.lengths[own_lists].astype(np.int64) * other.lengths[other_lists]
        is_sparse = n_pairs <= height * width / _CELLS_PER_PAIR + (height + width) / 8
        left = self.entries(own_lists[is_sparse])
        right_lists = other_lists[is_sparse]
        right_lists = np.repeat(right_lists, self.lengths[own_lists[is_sparse]])
        right = other.entries(right_lists)
        counts = other.lengths[right_lists]

        sums = np.zeros((height, width))
        cells = (
            np.repeat(self.rows[left].astype(np.int64) * width, counts)
            + other.rows[right]
        )
        products = (
            np.repeat(self.steps[left].astype(float), counts) * other.steps[right]
        )
        np.add.at(sums.reshape(-1), cells, products)
        own_lists = own_lists[~is_sparse]
        other_lists = other_lists[~is_sparse]
        for start in range(0, len(own_lists), _MATRIX_DIMS):
            chunk = slice(start, start + _MATRIX_DIMS)
            sums += self._matrix(own_lists[chunk]).T @ other._matrix(other_lists[chunk])
        sums *= 1e6 * _QUANTIZATION_STEP**2
        return np.rint(sums, out=sums)

    def _matrix(self, lists: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(lists), len(self.keys)))
        positions = self.entries(lists)
        dims = np.repeat(np.arange(len(lists)), self.lengths[lists])
        matrix[dims, self.rows[positions]] = self.steps[positions]
        return matrix


@dataclass
class _StoredBlock(_Block):
    """A block with its id (``number``) and the statistics needed for pruning.

    Attributes:
        bars: The cosine threshold of each vector, scaled by 1e6.
        norms: For each entry, the suffix norm of its vector from that dimension.
        best_norms: The maximum suffix norm in each posting list.
    """

    number: int
    bars: np.ndarray
    norms: np.ndarray
    best_norms: np.ndarray

    def visitors(
        self, other: "_StoredBlock", own_lists: np.ndarray, other_lists: np.ndarray
    ) -> np.ndarray:
        """Flag vectors that may reach their threshold in ``other``, given shared posting lists."""
        positions = self.entries(own_lists)
        upper_bounds = np.full(len(self.keys), -1, np.float32)
        other_max_norms = np.repeat(
            other.best_norms[other_lists], self.lengths[own_lists]
        )
        np.maximum.at(
            upper_bounds, self.rows[positions], self.norms[positions] * other_max_norms
        )
        return upper_bounds >= self.bars / 1e6 - _TOLERANCE


def _build_inverted_block(vectors: pa.Table) -> _Block:
    """Build an inverted index block from vectors already sorted by key."""
    keys, dims, weights = (
        vectors[name].combine_chunks() for name in ("key", "dims", "weights")
    )
    rows = np.repeat(np.arange(len(dims)), dims.value_lengths().to_numpy())
    quantized = np.rint(weights.flatten().to_numpy().astype(float) / _QUANTIZATION_STEP)
    order = np.argsort(dims := dims.flatten().to_numpy())
    offsets = run_offsets(dims[order])
    return _Block(
        keys, dims[order[offsets[:-1]]], np.diff(offsets), rows[order], quantized[order]
    )


def _serialize_block(vectors: pa.Table, lists: pa.Table) -> pa.Table:
    """Serialize a block to one row, given its vectors and the ``frequency`` of each dimension."""
    block = _build_inverted_block(vectors := vectors.sort_by("key"))
    frequencies = np.repeat(lists.sort_by("dim")["frequency"].to_numpy(), block.lengths)
    order = np.lexsort([-frequencies, block.rows])
    sums = np.append(0, np.cumsum((block.steps[order] * _QUANTIZATION_STEP) ** 2))
    offsets = run_offsets(block.rows[order])
    norms = np.zeros(len(order))
    norms[order] = np.sqrt(sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets)))
    max_norms = np.maximum.reduceat(norms, block.offsets[:-1])
    arrays = vars(block) | {
        "bars": vectors["bar"],
        "norms": norms,
        "best_norms": max_norms,
    }
    keys = pa.ListArray.from_arrays([0, len(block.keys)], block.keys)
    packed = {
        name: [np.asarray(arrays[name], dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"block": vectors["block"][:1], "keys": keys} | packed)


def _deserialize_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_StoredBlock, _StoredBlock]]:
    def read_block(batch: pa.RecordBatch, row: int, side: str) -> _StoredBlock:
        arrays = {
            name: np.frombuffer(batch[f"{name}_{side}"][row].as_buffer(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        block_id = batch[f"block_{side}"][row]
        keys = batch[f"keys_{side}"][row]
        return _StoredBlock(number=block_id.as_py(), keys=keys.values, **arrays)

    for batch in batches:
        for row in range(len(batch)):
            yield read_block(batch, row, "a"), read_block(batch, row, "b")


def _find_block_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pair in _deserialize_block_pairs(batches):
        for query, target in pair, pair[::-1]:
            keys = pc.filter(
                query.keys, query.visitors(target, *query.shared_lists(target))
            )
            yield pa.record_batch(
                {"key": keys, "block": np.full(len(keys), target.number)}
            )


def _search_within_block(limit: int, vectors: pa.Table) -> pa.Table:
    block = _build_inverted_block(vectors.sort_by("key"))
    scaled_cosines = block.millionths(block, *block.shared_lists(block))
    np.fill_diagonal(scaled_cosines, 0)
    neighbours = _update_top_k(
        block, block, scaled_cosines, np.zeros((len(scaled_cosines), limit))
    )
    return pa.Table.from_batches([neighbours])


def _search_block_pairs(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score block pairs with a candidate on either side, keeping a running top-k per task."""
    top_k_by_block: dict[int, np.ndarray] = {}
    for left, right in _deserialize_block_pairs(batches):
        lists = left.shared_lists(right)
        if (
            left.visitors(right, *lists).any()
            or right.visitors(left, *lists[::-1]).any()
        ):
            scaled_cosines = left.millionths(right, *lists)
            for query, target, cosines in (left, right, scaled_cosines), (
                right,
                left,
                scaled_cosines.T,
            ):
                top_k = top_k_by_block.setdefault(
                    query.number, np.tile(query.bars[:, None], limit)
                )
                yield _update_top_k(query, target, cosines, top_k)


def _update_top_k(
    query: _Block, target: _Block, scaled_cosines: np.ndarray, top_k: np.ndarray
) -> pa.RecordBatch:
    """Update each vector's ``top_k`` cosines in place and return the pairs that qualify."""
    limit, width = top_k.shape[1], len(target.keys)
    rows = np.flatnonzero(
        scaled_cosines.max(axis=1) >= top_k.min(axis=1, initial=np.inf)
    )
    sort_keys = np.arange(width) - scaled_cosines[rows] * width
    columns = np.argpartition(sort_keys, min(limit, width) - 1)[:, :limit]
    scores = scaled_cosines[rows[:, None], columns]
    top_k[rows] = np.sort(np.hstack([top_k[rows], scores]))[:, scores.shape[1] :]
    selected = np.nonzero(scores >= top_k[rows, :1])
    keys = query.keys.take(rows[selected[0]])
    neighbours = target.keys.take(columns[selected])
    return pa.record_batch(
        {"key": keys, "neighbour": neighbours, "cosine": scores[selected] / 1e6}
    )


def _compute_cosines(entry_pairs: DataFrame) -> DataFrame:
    return (
        entry_pairs.filter("key_a != key_b")
        .groupBy("key_a", "key_b")
        .agg(F.expr(_COSINE_SQL))
    )


def _select_top_neighbours(cosines: DataFrame, limit: int) -> DataFrame:
    positive_pairs = cosines.toDF("key", "neighbour", "cosine").filter("cosine > 0")
    return top_per_group(positive_pairs, ["key"], ["-cosine", "neighbour"], limit)
