"""Token lookup tables, joined to token rows or applied to token arrays during the scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nosomine.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    get_max_row_count,
)

LookupFn = Callable[[str], str]
"""Maps a key's SQL expression to an expression for its value, which is null for a missing key."""


class Dictionary:
    """Materialized ``entries`` keyed by ``token``. ``is_small`` means they can be broadcast."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = materialize_with_stats(entries.filter("token != ''"))
        self.is_small = fits_broadcast(self.entries)

    def select(
        self,
        df: DataFrame,
        value_expr: str,
        build_exprs: Callable[[LookupFn], Sequence[str]],
    ) -> DataFrame:
        """Select expressions that look up ``value_expr``, including inside higher-order functions.

        A join would have to explode each array and shuffle its elements to reassemble it. Instead,
        a small dictionary is sent to the tasks as a scalar subquery. Map lookups in Spark are linear
        scans, so the entries are hash-bucketed into many small maps.
        """
        if not self.is_small:
            raise ValueError("The dictionary is too large to be sent to every task")
        n_buckets = get_max_row_count(self.entries) + 1
        map_cols = []

        def lookup(key: str) -> str:
            map_cols.append(f"_maps{len(map_cols)}")
            return f"{map_cols[-1]}[pmod(hash({key}), {n_buckets})][{key}]"

        select_exprs = build_exprs(lookup)
        maps = self._maps(value_expr, n_buckets)
        # Spark inlines a subquery instead of copying it into each row if it is referenced once and
        # the other columns are plain attributes. The generator turns them into plain attributes.
        projected = df.selectExpr("inline_outer(array(struct(*)))")
        return projected.withColumns(dict.fromkeys(map_cols, maps)).selectExpr(
            *select_exprs
        )

    def _maps(self, value_expr: str, n_buckets: int) -> Column:
        bucketed = self.entries.selectExpr(
            f"pmod(hash(token), {n_buckets}) AS number",
            f"struct(token, {value_expr}) AS entry",
        )
        all_buckets = self.entries.sparkSession.range(n_buckets).selectExpr(
            "id", "NULL"
        )
        return (
            bucketed.union(all_buckets)
            .coalesce(1)
            .groupBy("number")
            .agg(F.expr("collect_list(entry) AS entries"))
            .selectExpr(
                "sort_array(collect_list(struct(number, entries))).entries AS lists"
            )
            .selectExpr("transform(lists, entries -> map_from_entries(entries))")
            .scalar()
        )
