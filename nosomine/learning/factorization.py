"""Skew-tolerant alternating least squares for implicit feedback (Hu, Koren and Volinsky 2008).

The normal equations for each factor vector are a sum over its pairs. MLlib keeps all pairs for an
id in one block; here hot ids are salted into slices that separate tasks aggregate.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from nosomine.functions.arrays import run_offsets
from nosomine.operators.counting import count_by
from nosomine.operators.joins import join_lookup
from nosomine.storage import materialize_as_table

_VECTOR_SCHEMA = "id long, n long, features array<float>"
_SLICE_SCHEMA = "id long, n long, slice long, values array<double>"
_SLICES_PER_BLOCK = 10


@dataclass(frozen=True)
class ImplicitAls:
    """Learns latent factors whose dot product is near 1 for observed pairs and near 0 otherwise.

    Attributes:
        rank: Number of latent factors.
        sweeps: Number of ALS iterations. Each solves for both sides in turn, fixing the other.
        confidence: Additional weight of an observed pair. Unobserved pairs have weight 1.
        penalty: L2 regularization strength, scaled by each id's pair count.
        slice_pairs: Target number of pairs per slice of an id. Affects results only by rounding.
    """

    rank: int = 32
    sweeps: int = 4
    confidence: float = 10.0
    penalty: float = 0.5
    slice_pairs: int = 20_000

    def __post_init__(self) -> None:
        if min(self.rank, self.sweeps, self.penalty, self.slice_pairs) <= 0:
            raise ValueError("rank, sweeps, penalty and slice_pairs must be positive")

    def fit(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit on distinct integer pairs and return each column's factors (``id``, ``features``).

        Ids determine the blocks and their row order, so results do not depend on partitioning.
        """
        with_counts = pairs = pairs.toDF("a", "b").selectExpr(
            "bigint(a) AS a", "bigint(b) AS b"
        )
        counts = {
            side: materialize_as_table(count_by(pairs, side, f"n_{side}"))
            for side in "ab"
        }
        for side in "ab":
            with_counts = join_lookup(with_counts, counts[side], [side])
        with_counts = materialize_as_table(with_counts)
        n_blocks = with_counts.count() // (_SLICES_PER_BLOCK * self.slice_pairs) + 1

        noise = f"float(xxhash64(a, i) / pow(2, 63) * sqrt(3 / {self.rank}))"
        initial_features = (
            f"transform(sequence(1, {self.rank}), i -> {noise}) AS features"
        )
        left = counts["a"].selectExpr("a AS id", "n_a AS n", initial_features)
        for _ in range(self.sweeps):
            right = self._refit(
                with_counts.select("b", "n_b", "a", "n_a"), left, n_blocks
            )
            left = self._refit(
                with_counts.select("a", "n_a", "b", "n_b"), right, n_blocks
            )
        return left.drop("n"), right.drop("n")

    def _refit(self, pairs: DataFrame, fixed: DataFrame, n_blocks: int) -> DataFrame:
        """Solve for one side's factors, replicating each ``fixed`` vector across its slices."""
        gram = self._gram(fixed, n_blocks)
        solver = _Solver(gram, self.confidence, self.penalty, self.slice_pairs)
        salted_pairs = pairs.toDF("id", "n", "other", "n_other").selectExpr(
            *("id", "n", "other"),
            f"pmod(xxhash64(other), {self._n_slices('n')}) AS slice",
            f"pmod(xxhash64(id), {self._n_slices('n_other')}) AS other_slice",
        )
        slices = f"explode(sequence(0, {self._n_slices('n')} - 1)) AS other_slice"
        joined = salted_pairs.join(
            fixed.selectExpr("id AS other", "features", slices),
            ["other", "other_slice"],
        )
        partials = _in_blocks(joined, n_blocks, "id", "slice").applyInArrow(
            lambda block: solver.sum_slices(block), _SLICE_SCHEMA
        )
        vectors = _in_blocks(partials, n_blocks, "id").applyInArrow(
            lambda block: solver.merge_slices(block), _VECTOR_SCHEMA
        )
        return materialize_as_table(vectors)

    def _n_slices(self, count: str) -> str:
        return f"ceil({count} / {self.slice_pairs})"

    def _gram(self, vectors: DataFrame, n_blocks: int) -> np.ndarray:
        """Compute the Gram matrix, summing as decimals so that the result is order-independent."""
        cells = (
            _in_blocks(vectors, n_blocks, "id")
            .applyInArrow(_compute_block_gram, "cell long, value double")
            .groupBy("cell")
            .agg(F.expr("double(sum(CAST(value AS DECIMAL(28, 15)))) AS value"))
            .toArrow()
        )
        gram = np.zeros(self.rank**2)
        gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return gram.reshape(self.rank, self.rank)


@dataclass(frozen=True)
class _Solver:
    """Solves for one side's factors on the executors, given the other side's ``gram`` matrix."""

    gram: np.ndarray
    confidence: float
    penalty: float
    slice_pairs: int

    def sum_slices(self, block: pa.Table) -> pa.Table:
        """Return each slice's partial sums, or the solved vector if its id has only one slice."""
        block = _sorted(block, "id", "slice", "other")
        offsets = np.union1d(
            *(run_offsets(block[name].to_numpy()) for name in ("id", "slice"))
        )
        keys = block.select(["id", "n", "slice"]).take(offsets[:-1])
        augmented = np.column_stack([as_matrix(block["features"]), np.ones(len(block))])
        values = []
        for n, slice_rows in zip(
            keys["n"].to_pylist(), np.split(augmented, offsets[1:-1])
        ):
            sums = slice_rows[:, :-1].T @ slice_rows
            values.append(
                sums.ravel() if n > self.slice_pairs else self._solve(sums, n)
            )
        return keys.append_column("values", pa.array(values, pa.list_(pa.float64())))

    def merge_slices(self, block: pa.Table) -> pa.Table:
        """Merge the per-slice results into one factor vector per id."""
        block = _sorted(block, "id", "slice")
        offsets = run_offsets(block["id"].to_numpy())
        values = block["values"].to_numpy()
        keys = block.select(["id", "n"]).take(offsets[:-1])
        vectors = [
            (
                self._solve(sum(values[start:stop]), n)
                if n > self.slice_pairs
                else values[start]
            )
            for n, (start, stop) in zip(keys["n"].to_pylist(), pairwise(offsets))
        ]
        return keys.append_column("features", pa.array(list(np.float32(vectors))))

    def _solve(self, sums: np.ndarray, n: int) -> np.ndarray:
        """Solve the regularized normal equations for one id.

        ``sums`` holds the summed outer products of the id's ``n`` paired vectors, with the sum of
        those vectors as its last column.
        """
        rank = len(self.gram)
        sums = sums.reshape(rank, rank + 1)
        system = (
            self.gram + self.confidence * sums[:, :-1] + self.penalty * n * np.eye(rank)
        )
        return np.linalg.solve(system, (1 + self.confidence) * sums[:, -1])


def as_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as the rows of a float64 matrix."""
    return pc.list_flatten(features).to_numpy().astype(float).reshape(len(features), -1)


def _in_blocks(df: DataFrame, n_blocks: int, *keys: str) -> GroupedData:
    return df.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(n_blocks))).groupBy(
        "block"
    )


def _sorted(block: pa.Table, *columns: str) -> pa.Table:
    return block.sort_by([(column, "ascending") for column in columns])


def _compute_block_gram(block: pa.Table) -> pa.Table:
    vectors = as_matrix(_sorted(block, "id")["features"])
    gram = vectors.T @ vectors
    return pa.table({"cell": np.arange(gram.size), "value": gram.ravel()})
