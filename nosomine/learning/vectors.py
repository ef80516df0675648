"""Build and cluster sparse unit vectors.

A vector is a row with a string ``key`` and the parallel arrays ``dims`` and ``weights``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights are quantized to this step and summed as integers, so row order cannot affect centroids.
_QUANTIZATION_STEP = 1e-6

# Shrink centroids of clusters up to about this size; otherwise singletons are never reassigned.
_SHRINKAGE = 5


def build_unit_vectors(entries: DataFrame) -> DataFrame:
    """Aggregate distinct ``key``, ``dim`` and ``weight`` rows into L2-normalized vectors."""
    return (
        entries.groupBy("key")
        .agg(
            F.expr("sort_array(collect_list(struct(dim, weight))) AS entries"),
            F.expr("sqrt(sum(CAST(weight * weight AS decimal(28, 14)))) AS norm"),
        )
        .selectExpr(
            "key",
            "entries.dim AS dims",
            "transform(entries.weight, weight -> weight / greatest(norm, 1e-12)) AS weights",
        )
    )


def fit_centroids(
    vectors: DataFrame, n_dims: int, n_clusters: int, passes: int
) -> np.ndarray:
    """Fit spherical k-means, initialized by weighted MinHash to group similar vectors.

    Each pass is one scan in which tasks sum their vectors by cluster, so only partial sums are
    shuffled. The result is a model-sized matrix with one column per cluster. Dimensions are taken
    modulo ``n_dims``.
    """
    sc = vectors.sparkSession.sparkContext
    minhash_scores = "zip_with(dims, weights, (dim, w) -> struct(w * w / (pmod(hash(dim), 1e9) + 1), dim))"
    initial_cluster = (
        f"pmod(xxhash64(array_max({minhash_scores}).dim), {n_clusters}) AS start"
    )
    initialized = vectors.selectExpr("dims", "weights", initial_cluster)
    centroids = np.zeros((n_dims, n_clusters))
    for df in [initialized, *[initialized.drop("start")] * (passes - 1)]:
        broadcast_centroids = sc.broadcast(centroids)
        sums = (
            df.mapInArrow(
                partial(_sum_by_cluster, broadcast_centroids),
                "cell bigint, total bigint",
            )
            .groupBy("cell")
            .agg(F.expr("sum(total) AS total"))
            .toArrow()
        )
        broadcast_centroids.destroy()
        centroids = np.zeros((n_dims, n_clusters))
        centroids.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        centroids /= np.hypot(
            np.linalg.norm(centroids, axis=0), _SHRINKAGE / _QUANTIZATION_STEP
        )
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cluster`` column with the index of the nearest centroid."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("int")
    def find_nearest_centroid(dims: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(
            _similarities(dims, weights, broadcast_centroids.value).argmax(axis=1),
            pa.int32(),
        )

    return vectors.withColumn("cluster", find_nearest_centroid("dims", "weights"))


def _entries(
    dims: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(dims)), dims.value_lengths())
    return rows, dims.flatten().to_numpy(), weights.flatten().to_numpy()


def _similarities(
    dims: pa.Array, weights: pa.Array, centroids: np.ndarray
) -> np.ndarray:
    rows, columns, values = _entries(dims, weights)
    columns = columns % len(centroids)
    dot_products = [
        np.bincount(rows, values * centroid[columns], len(dims))
        for centroid in centroids.T
    ]
    return np.stack(dot_products, axis=1)


def _sum_by_cluster(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = shared.value
    totals = np.zeros(centroids.shape, np.int64)
    for batch in batches:
        if "start" in batch.column_names:
            clusters = batch["start"].to_numpy()
        else:
            clusters = _similarities(batch["dims"], batch["weights"], centroids).argmax(
                axis=1
            )
        rows, columns, values = _entries(batch["dims"], batch["weights"])
        quantized = np.rint(values / _QUANTIZATION_STEP).astype(np.int64)
        np.add.at(totals, (columns % len(totals), clusters[rows]), quantized)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})
