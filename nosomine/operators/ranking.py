"""Ranking within groups of any size, without shuffling a whole group to one task.

Sort orders are lists of SQL expressions, each ascending; negate a number to sort descending.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.joins import fits_broadcast, join_lookup
from nosomine.session import shuffle_partitions
from nosomine.storage import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the group limit below the shuffle, but only for small limits. For larger ones, a
    salted first pass has the same effect.
    """

    def limit_groups(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        ranked = input_df.selectExpr(
            "*", f"row_number() {_over_clause(partition_by, order_by)} AS {rank_col}"
        )
        return ranked.filter(f"{rank_col} <= {limit}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = f"pmod(xxhash64({', '.join(order_by)}), {shuffle_partitions(df.sparkSession)})"
        df = limit_groups(df, [*keys, salt]).drop(rank_col)
    return limit_groups(df, keys)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a bigint ``row_number`` for groups too large for a window, or globally without keys.

    Rows are range-partitioned and numbered within each partition. Only the per-partition counts
    pass through a window, to compute each partition's offset. Keys must not be null.
    """
    sort_cols = [F.expr(expr) for expr in (*keys, *order_by)]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _at",
        )
    )
    offset_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*offset_keys)
        .agg(F.expr("count(*) AS n"), F.expr("max(_at) AS last"))
        .selectExpr(
            *offset_keys, f"sum(n) {_over_clause(keys, ['_range'])} - last AS _offset"
        )
    )
    # Without keys there is only one offset per partition, so skip the broadcast size check.
    can_broadcast = not keys or fits_broadcast(offsets)
    with_offsets = join_lookup(
        partitioned, offsets, offset_keys, is_small=can_broadcast
    )
    return with_offsets.selectExpr(*df.columns, f"_at + _offset AS {rank_col}")


def latest_per_key(records: DataFrame, key: str) -> DataFrame:
    """Return the most recently fetched row for each key, breaking ties by highest ``record_id``."""
    value_cols_sql = ", ".join(column for column in records.columns if column != key)
    return (
        records.groupBy(key)
        .agg(
            F.expr(
                f"max_by(struct({value_cols_sql}), struct(fetched_at, record_id)) AS latest"
            )
        )
        .select(key, "latest.*")
    )


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)})"
