"""Compute per-key counts and combine them across tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count the rows per key into the column ``count_col``."""
    return df.groupBy(key).agg(F.expr(f"count(*) AS {count_col}"))


def sum_by(key: str, *tables: DataFrame) -> DataFrame:
    """Sum all non-key columns of the tables per key, using 0 where a table lacks the key.

    This takes one shuffle with partial aggregation, whereas outer joins would take one per table.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    sums = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name != key
    ]
    return combined.groupBy(key).agg(*map(F.expr, sums))
