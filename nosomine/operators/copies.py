"""Deduplicate wide rows, such as papers, without a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    bloom_prefilter,
)

ROW_ID = "_place"


def with_row_ids(scan: DataFrame) -> DataFrame:
    """Add a hash of the file path and row index to a Parquet scan to distinguish duplicate rows."""
    return scan.withColumn(
        ROW_ID, F.expr("xxhash64(_metadata.file_path, _metadata.row_index)")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Duplicate keys are detected from the key column alone.

    If ``df`` has IDs from ``with_row_ids`` and the duplicate keys are small enough to broadcast,
    duplicates are filtered out during the scan and no wide rows are shuffled. Otherwise the input is
    read twice, and only rows that pass a Bloom filter of the duplicate keys are shuffled.
    """
    row_id_expr = ROW_ID if ROW_ID in df.columns else "0"
    counts = df.groupBy(key).agg(
        F.expr("count(*) AS n"), F.expr(f"min({row_id_expr}) AS first")
    )
    duplicate_keys = materialize_with_stats(counts.filter("n > 1").drop("n"))
    if row_id_expr == ROW_ID and fits_broadcast(duplicate_keys):
        first_row_ids = F.broadcast(duplicate_keys.toDF("_repeated", "_first"))
        is_duplicate = F.expr(f"{key} = _repeated AND {ROW_ID} != _first")
        return df.join(first_row_ids, is_duplicate, "left_anti").drop(ROW_ID)
    df = df.drop(ROW_ID)
    deduplicated = bloom_prefilter(df, duplicate_keys, key).dropDuplicates([key])
    return bloom_prefilter(df, duplicate_keys, key, "left_anti").unionByName(
        deduplicated
    )
