"""Helpers for validating vector DataFrames and converting vectors to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of vector components per block. A task holds two blocks in memory.
BLOCK_VALUES = 1 << 20


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an ``id`` and a finite ``vector``, deduplicated to the minimum row per id."""
    value_columns = [name for name in df.columns if name != "id"]
    return (
        df.filter(
            "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('infinity'))"
        )
        .groupBy("id")
        .agg(F.min(F.struct(*value_columns)).alias("lowest"))
        .select("id", "lowest.*")
    )


def get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length, which is clamped to at least 1."""
    return tuple(df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first())


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded to ``dim`` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)
