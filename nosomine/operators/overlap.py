"""Set overlap and similarity joins that avoid a quadratic blowup on frequent items.

Sets are passed as *members*: distinct (``owner``, ``item``) rows. The joins use prefix filtering
(Chaudhuri et al. 2006; Xiao et al. 2008): with all sets sorted by ascending item frequency, two
sets that share ``k`` items also share one that is not among the last ``k - 1`` of either. Those
most frequent items can therefore be excluded from the join without losing any pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.similarity import overlap_upper_bound, set_signature
from nosomine.operators.counting import count_by
from nosomine.operators.joins import (
    join_pair_details,
    fan_out,
    join_lookup,
    join_tiled,
    suffix_columns,
)
from nosomine.operators.ranking import number_rows, top_per_group
from nosomine.storage import materialize

_SIGNATURE_WIDTH = 4


def find_overlapping_pairs(
    members: DataFrame, min_shared: int, hub_size: int = 32
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` that share at least ``min_shared`` items.

    Sets may be of any size. Each set's ``min_shared - 1`` most frequent hubs (items with more than
    ``hub_size`` owners) are excluded from the self-join and looked up only for candidate pairs.
    The result includes ``n_shared``, ``size_a`` and ``size_b``. ``members`` should be materialized.
    """
    hubs = materialize(
        count_by(members, "item", "n_owners").filter(f"n_owners > {hub_size}")
    )
    hub_members = materialize(join_lookup(members, hubs, ["item"]))
    excluded_hubs = (
        top_per_group(hub_members, ["owner"], ["-n_owners", "item"], min_shared - 1)
        .groupBy("owner")
        .agg(F.expr("collect_list(item) AS aside"))
    )
    owners = materialize(
        count_by(members, "owner", "size")
        .filter(f"size >= {min_shared}")
        .join(excluded_hubs, "owner", "left")
        .selectExpr("owner", "size", "coalesce(aside, array()) AS aside")
    )
    prefixes = materialize(
        join_lookup(members, owners, ["owner"])
        .filter("NOT array_contains(aside, item)")
        .select("owner", "item")
    )
    candidates = (
        join_tiled(
            suffix_columns(prefixes, "a", ["item"]),
            suffix_columns(prefixes, "b", ["item"]),
            ["item"],
        )
        .filter("owner_a < owner_b")
        .groupBy("owner_a", "owner_b")
        .agg(F.expr("count(*) AS n_met"))
    )
    # For each hub excluded from one set, check whether the other set contains it.
    pair_cols = ["owner_a", "owner_b", "size_a", "size_b"]
    hub_lookups = (
        join_pair_details(candidates, owners, "owner")
        .filter(f"n_met + size(aside_a) + size(aside_b) >= {min_shared}")
        .selectExpr("*", "explode_outer(array_union(aside_a, aside_b)) AS item")
        .selectExpr(
            *pair_cols,
            "n_met",
            "item",
            "IF(array_contains(aside_a, item), owner_b, owner_a) AS owner",
        )
    )
    return (
        join_lookup(hub_lookups, hub_members, ["owner", "item"], "left")
        .groupBy(*pair_cols)
        .agg(F.expr("max(n_met) + count(n_owners) AS n_shared"))
        .filter(f"n_shared >= {min_shared}")
    )


def find_similar_pairs(
    members: DataFrame, min_shared: int, min_jaccard: float, hub_size: int = 32
) -> DataFrame:
    """Return the unique (``owner_a``, ``owner_b``) pairs that meet the overlap and Jaccard thresholds.

    Sets may be of any size. ``members`` should be materialized.
    """
    search = HubSearch(members, min_shared, min_jaccard, hub_size)
    return search.verified(materialize(search.candidates()))


class HubSearch:
    """Candidate generation and verification for ``find_similar_pairs``.

    A hub is an item with more than ``hub_size`` owners. Shared non-hub items are counted directly.
    A hub generates a candidate pair only if, together with the more frequent hubs of each set, it
    could account for all the overlap required for sets of those sizes.
    """

    def __init__(
        self,
        members: DataFrame,
        min_shared: int,
        min_jaccard: float,
        hub_size: int = 32,
    ) -> None:
        self._min_shared = min_shared
        self._share = min_jaccard / (1 + min_jaccard)
        item_counts = materialize(count_by(members, "item", "n_owners"))
        members_with_counts = materialize(join_lookup(members, item_counts, ["item"]))
        self._plain = members_with_counts.filter(
            f"n_owners BETWEEN 2 AND {hub_size}"
        ).drop("n_owners")
        hubs = members_with_counts.filter(f"n_owners > {hub_size}")
        self._hubs = number_rows(hubs, ["owner"], ["-n_owners", "item"], "rank").drop(
            "n_owners"
        )
        self._owners = materialize(
            members_with_counts.groupBy("owner").agg(
                F.expr("count(*) AS size"),
                F.expr(f"count_if(n_owners > {hub_size}) AS n_hubs"),
            )
        )

    def candidates(self) -> DataFrame:
        """Return candidate pairs with ``n_met``, the number of non-hub items they share."""
        hubs = join_lookup(self._hubs, self._owners.drop("n_hubs"), ["owner"])
        hubs = materialize(hubs.filter(f"rank >= {self._needed('size', 'rank')}"))
        short_prefixes = hubs.filter(f"rank >= {self._needed('size', 'size')}")
        hub_candidates = (
            _join_on_items(short_prefixes, hubs)
            .filter("struct(size_a, owner_a) < struct(size_b, owner_b)")
            .filter(f"least(rank_a, rank_b) >= {self._needed()}")
            .selectExpr("least(owner_a, owner_b)", "greatest(owner_a, owner_b)", "0")
        )
        return (
            _join_on_items(self._plain, self._plain)
            .filter("owner_a < owner_b")
            .selectExpr("owner_a", "owner_b", "1 AS n")
            .union(hub_candidates)
            .groupBy("owner_a", "owner_b")
            .agg(F.expr("sum(n) AS n_met"))
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that meet the thresholds, looking up hubs only for undecided pairs."""
        pairs = join_pair_details(candidates, self._owners, "owner")
        pairs = pairs.selectExpr("*", f"{self._needed()} - n_met AS lacking")
        pairs = materialize(pairs.filter("lacking <= least(n_hubs_a, n_hubs_b)"))
        undecided_pairs = pairs.filter("lacking > 0").selectExpr(
            "IF(n_hubs_a <= n_hubs_b, owner_a, owner_b) AS owner_a",
            "IF(n_hubs_a <= n_hubs_b, owner_b, owner_a) AS owner_b",
            "lacking",
        )
        hubs = materialize(self._hubs.drop("rank"))
        hub_lookups = join_tiled(
            undecided_pairs, suffix_columns(hubs, "a", ["item"]), ["owner_a"]
        )
        return (
            join_lookup(
                hub_lookups, suffix_columns(hubs, "b", ["item"]), ["owner_b", "item"]
            )
            .groupBy("owner_a", "owner_b", "lacking")
            .count()
            .filter("count >= lacking")
            .select("owner_a", "owner_b")
            .union(pairs.filter("lacking <= 0").select("owner_a", "owner_b"))
        )

    def _needed(self, size_a_col: str = "size_a", size_b_col: str = "size_b") -> str:
        """Return SQL for the minimum overlap required between sets of the given sizes."""
        return f"greatest({self._min_shared}, ceil({self._share}D * ({size_a_col} + {size_b_col}) - 1e-9))"


def _join_on_items(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_tiled(
        suffix_columns(left, "a", ["item"]),
        suffix_columns(right, "b", ["item"]),
        ["item"],
    )


def with_remaining_weight(members: DataFrame, weight: str = "1") -> DataFrame:
    """Add ``remaining``, the suffix sum of each owner's item weights, ordered rarest first.

    Repeated items in a set are allowed and collapse to one row. Sets must be of bounded size.
    """
    frequencies = materialize(count_by(members, "item", "frequency"))
    suffix_window = "OVER (PARTITION BY owner ORDER BY frequency DESC, item DESC)"
    return (
        fan_out(join_lookup(members, frequencies, ["item"]), "owner")
        .selectExpr(*members.columns, f"sum({weight}) {suffix_window} AS remaining")
        .distinct()
    )


class SetSimilarityJoin:
    """Finds the pairs of sets whose Jaccard similarity is at least ``min_jaccard``.

    Sets must be of bounded size; those with fewer than ``min_size`` items are excluded. Identical
    sets are deduplicated before the search. Both search methods return ``owner_a < owner_b``,
    ``n_shared`` and the exact ``jaccard``.
    """

    def __init__(
        self, members: DataFrame, min_jaccard: float, min_size: int = 1
    ) -> None:
        self._min_jaccard = min_jaccard
        sets = materialize(
            members.groupBy("owner")
            .agg(F.expr("sort_array(collect_set(item)) AS items"))
            .filter(f"size(items) >= {min_size}")
            .selectExpr("*", "sha2(to_json(items), 256) AS digest")
        )
        self._holders = sets.selectExpr("digest", "owner AS holder")
        distinct_sets = sets.groupBy("digest", "items").agg(
            F.expr("count(*) AS n_holders")
        )
        self._sets = materialize(
            fan_out(distinct_sets, "digest")
            .selectExpr(
                "*", "monotonically_increasing_id() AS owner", "size(items) AS size"
            )
            .withColumns(set_signature("items", _SIGNATURE_WIDTH))
        )
        self._summary = [
            "owner",
            "size",
            *(f"bits{i}" for i in range(_SIGNATURE_WIDTH)),
        ]

    def exact(self) -> DataFrame:
        """Find all similar pairs by prefix filtering, using a shorter prefix for the smaller set."""
        threshold = self._min_jaccard
        members = self._sets.selectExpr(*self._summary, "explode(items) AS item")
        prefixes = materialize(
            with_remaining_weight(members).filter(
                f"remaining >= {threshold}D * size - 1e-9"
            )
        )
        short_prefixes = prefixes.filter(
            f"remaining >= {2 * threshold / (1 + threshold)}D * size - 1e-9"
        )
        candidates = self._meet(short_prefixes, prefixes, "item")
        return self._verify(
            candidates.filter(f"least(remaining_a, remaining_b) >= {self._needed()}")
        )

    def approximate(self, bands: int = 64, band_width: int = 3) -> DataFrame:
        """Find similar pairs approximately, using MinHash LSH.

        The false negative rate is ``(1 - jaccard**band_width)**bands``, or 1.5% at a similarity of
        0.4 with the defaults. Frequent items, which make long prefixes collide, rarely determine
        a whole band.
        """
        minhashes_sql = ", ".join(
            f"min(xxhash64(item, band, {row}))" for row in range(band_width)
        )
        buckets = materialize(
            fan_out(self._sets, "owner")
            .selectExpr(
                "owner", "explode(transform(items, item -> xxhash64(item))) AS item"
            )
            .selectExpr("*", f"explode(sequence(1, {bands})) AS band")
            .groupBy("owner", "band")
            .agg(F.expr(f"xxhash64({minhashes_sql}) AS bucket"))
            .join(self._sets.select(*self._summary), "owner")
            .drop("band")
        )
        return self._verify(self._meet(buckets, buckets, "bucket"))

    def _needed(self) -> str:
        """Return SQL for the minimum overlap required to reach the Jaccard threshold."""
        return (
            f"{self._min_jaccard / (1 + self._min_jaccard)}D * (size_a + size_b) - 1e-9"
        )

    def _meet(
        self, smaller_sets: DataFrame, larger_sets: DataFrame, key: str
    ) -> DataFrame:
        """Join distinct sets on ``key`` and prune the candidate pairs by their signatures."""
        return (
            join_tiled(
                suffix_columns(smaller_sets, "a", [key]),
                suffix_columns(larger_sets, "b", [key]),
                [key],
            )
            .filter("size_a < size_b OR size_a = size_b AND owner_a < owner_b")
            .filter(overlap_upper_bound(_SIGNATURE_WIDTH) >= F.expr(self._needed()))
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates by exact similarity and expand the matches to their original owners."""
        self_pairs = self._sets.filter("n_holders > 1").selectExpr("owner", "owner")
        pairs = candidates.select("owner_a", "owner_b").union(self_pairs).distinct()
        matches = materialize(
            join_pair_details(
                pairs, self._sets.select("owner", "digest", "items", "size"), "owner"
            )
            .selectExpr(
                "*", "bigint(size(array_intersect(items_a, items_b))) AS n_shared"
            )
            .filter(f"n_shared >= {self._needed()}")
            .selectExpr("*", "n_shared / (size_a + size_b - n_shared) AS jaccard")
            .select("digest_a", "digest_b", "n_shared", "jaccard")
        )
        left_expanded = materialize(
            join_tiled(matches, suffix_columns(self._holders, "a"), ["digest_a"])
        )
        return (
            join_tiled(left_expanded, suffix_columns(self._holders, "b"), ["digest_b"])
            .filter("digest_a != digest_b OR holder_a < holder_b")
            .selectExpr(
                "least(holder_a, holder_b) AS owner_a",
                "greatest(holder_a, holder_b) AS owner_b",
                "n_shared",
                "jaccard",
            )
        )
