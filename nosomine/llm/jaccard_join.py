"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Uses prefix filtering: with shingles sorted by ascending frequency, two similar sets share two
tokens in their prefixes. Candidate pairs come from a size-aware join (Deng, Tao and Li 2018):
small sets are joined on two-token subsets, large sets scan the inverted lists of their tokens,
and the size boundary between them minimizes the estimated cost. Each candidate pair is then
verified against its full token sets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nosomine.llm.frames import join_salted, temp_column_name, store, sanitize_text
from nosomine.llm.shingle_sets import (
    PARITY_WORDS,
    ShingleSets,
    min_token_for_frequency,
    build_shingle_sets,
)
from nosomine.operators.graph import component_labels
from nosomine.operators.joins import (
    anti_join,
    join_tiled,
    materialize_with_stats,
    semi_join,
    suffix_columns,
)
from nosomine.operators.ranking import top_per_group

# An inverted list this long may hold a near-duplicate cluster with too many pairs to compare.
_DENSITY_THRESHOLD = 8

# Number of inverted list entries that can be scanned in the time it takes to shuffle one row.
_SCANS_PER_ROW = 20

_PAIR_COLUMNS = "key_a", "key_b", "label_a", "label_b"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets are similar.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``n_words`` words forms a single shingle, and texts are never truncated. Null texts, texts
    without words and rows with a null id match nothing. Rows that share an id are treated as one
    document, which can match through any of its texts. Shingles are compared by 56-bit hashes.

    Attributes:
        threshold: Minimum similarity for a match, inclusive.
        n_words: Number of words per shingle.
        boundary: Minimum size of a large set. If None, it is chosen by estimated cost.
        bucket_postings: Approximate number of shingles a task counts at a time.
        id_column: Name of an integer id column.

    Neither ``boundary`` nor ``bucket_postings`` affects the results.
    """

    threshold: float = 0.8
    n_words: int = 5
    boundary: int | None = None
    bucket_postings: int = 1_000_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and n_words positive"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the lowest id in the row's connected component.

        An unmatched document gets its own id. Pairs already known to be connected are skipped, so
        the cost of a large near-duplicate cluster is linear in its size.
        """
        corpus = self._shingle(documents)
        hash_col, lookup_id_col, lookup_hash_col, size_col, component_col = (
            temp_column_name() for _ in range(5)
        )
        lookup = (
            corpus.sizes.filter("id IS NOT NULL")
            .join(self._components(corpus), "id", "left")
            .unionByName(corpus.sizes.filter("id IS NULL"), allowMissingColumns=True)
            .select("id", "row", "size", F.coalesce("component", "id"))
            .toDF(lookup_id_col, lookup_hash_col, size_col, component_col)
        )
        join_condition = self._id().eqNullSafe(F.col(lookup_id_col)) & (
            F.col(hash_col) == F.col(lookup_hash_col)
        )
        return (
            documents.withColumn(hash_col, self._row())
            .join(lookup, join_condition, "left")
            .withColumns(
                {"n_shingles": F.col(size_col), "component_id": F.col(component_col)}
            )
            .drop(hash_col, lookup_id_col, lookup_hash_col, size_col, component_col)
        )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return all matching pairs as ``id_a`` < ``id_b`` with their ``jaccard`` similarity.

        Documents with identical sets are each paired with the lowest id among them. Only that
        representative is paired with other sets.
        """
        corpus = self._shingle(documents)
        sets = corpus.candidates
        return (
            self._verify(
                store(self._overlapping(sets.withColumn("label", F.col("id")))), sets
            )
            .union(corpus.copies.selectExpr("first_id", "id", "1D"))
            .groupBy("id_a", "id_b")
            .agg(F.max("jaccard").alias("jaccard"))
        )

    def later_members(
        self, documents: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Return every document ``id`` that is not the lowest in its group.

        If ``among`` is given, only its ids count as group members, though all documents are still
        used for matching. It is joined to the matched ids only, so that join shuffles no text.
        """
        members = self._components(self._shingle(documents))
        if among is None:
            return members.filter("id != component").select("id")
        eligible_ids = among.select(self._id().alias("id")).distinct().hint("merge")
        members = store(members.join(eligible_ids, "id", "left_semi"))
        representatives = members.groupBy("component").agg(F.min("id").alias("id"))
        return members.join(representatives, "id", "left_anti").select("id")

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the lowest id in each group and all rows with a null id.

        If several rows share that id, the one whose text sorts first is kept; only those rows are
        shuffled with their texts. No columns are added.
        """
        rows = documents.select(F.struct("*").alias("row"), self._id().alias("id"))
        duplicate_ids = materialize_with_stats(
            rows.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
        )
        representatives = anti_join(
            rows, materialize_with_stats(self.later_members(documents)), "id"
        )
        sort_keys = F.col("row")[self.text_column], F.xxhash64(
            F.col("row").cast("string")
        )
        rank = F.row_number().over(Window.partitionBy("id").orderBy(*sort_keys))
        deduplicated = (
            semi_join(representatives, duplicate_ids, "id")
            .withColumn("rank", rank)
            .filter("rank = 1")
        )
        return (
            anti_join(representatives, duplicate_ids, "id")
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _id(self) -> Column:
        return F.col(self.id_column).cast("long")

    def _row(self) -> Column:
        return F.xxhash64(self._id(), self.text_column)

    def _shingle(self, documents: DataFrame) -> ShingleSets:
        texts = documents.select(
            self._id(), self._row(), sanitize_text(self.text_column)
        )
        return build_shingle_sets(
            texts.toDF("id", "row", "text"),
            self.n_words,
            self._share,
            self.bucket_postings,
        )

    def _components(self, corpus: ShingleSets) -> DataFrame:
        """Return each matched ``id`` with its ``component``, labelled by the lowest id in it.

        While there are many candidate pairs per set, only the top-scoring ones are verified, and
        pairs that become connected as a result are pruned. All remaining pairs are then verified.
        """
        sets = corpus.candidates

        def verify_edges(pairs: DataFrame) -> DataFrame:
            return self._verify(pairs, sets).drop("jaccard")

        components = component_labels(verify_edges(store(self._with_list_heads(sets))))
        labelled = sets.join(components.toDF("id", "label"), "id", "left")
        pairs = store(
            self._overlapping(labelled.withColumn("label", F.coalesce("label", "id")))
        )
        n_sets, top_k = sets.count(), 2
        while pairs.count() > top_k * n_sets:
            top_pairs = top_per_group(pairs, ["key_a"], ["-promise", "key_b"], top_k)
            components = component_labels(
                verify_edges(store(top_pairs)).union(components)
            )
            pairs, top_k = (
                store(_filter_unconnected_pairs(pairs, components)),
                4 * top_k,
            )
        edges = verify_edges(pairs).union(components).union(corpus.copies)
        return component_labels(edges).toDF("id", "component")

    def _suffices(self, overlap: str) -> str:
        """Build a SQL check that ``overlap`` meets the threshold for ``size_a`` and ``size_b``."""
        numerator, denominator = self._share.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator}L >= (size_a + size_b) * {numerator}"

    def _least_overlap(self) -> str:
        """Build a SQL expression for the minimum overlap a set of ``size`` has with any match."""
        numerator, denominator = self._share.as_integer_ratio()
        return f"((size * {numerator} + {denominator - 1}) DIV {denominator})"

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return a row per prefix ``token``, with ``rest`` counting the tokens from it onwards."""
        columns = [name for name in sets.columns if name in ("key", "label", "size")]
        prefix_length = f"int(size(tokens) - {self._least_overlap()} + 2)"
        return (
            sets.selectExpr(
                *columns,
                "size(tokens) AS n",
                f"slice(tokens, 1, {prefix_length}) AS prefix",
            )
            .selectExpr(*columns, "n", "posexplode(prefix) AS (position, token)")
            .selectExpr(*columns, "token", "n - position AS rest")
        )

    def _with_list_heads(self, sets: DataFrame) -> DataFrame:
        """Pair the sets in each dense inverted list with the head of that list.

        The head is the set with the smallest fraction of its tokens before the list's token. It is
        closest to the text they all duplicate, so these few pairs connect most of a cluster.
        """
        entries = self._prefixes(sets).filter(
            F.col("token") >= min_token_for_frequency(_DENSITY_THRESHOLD)
        )
        heads = (
            entries.groupBy("token")
            .agg(
                F.expr("max(struct(rest / size, key, size, rest)) AS head"),
                F.count("*"),
            )
            .toDF("token", "head", "length")
            .filter(F.col("length") >= _DENSITY_THRESHOLD)
            .select("token", "head.key", "head.size", "head.rest")
        )
        heads = suffix_columns(heads, "a", ["token"])
        entries = suffix_columns(entries, "b", ["token"])
        return (
            join_salted(entries, heads, "token", salt="key_b")
            .filter(f"key_a != key_b AND {self._suffices('least(rest_a, rest_b)')}")
            .select("key_a", "key_b")
            .distinct()
        )

    def _overlapping(self, sets: DataFrame) -> DataFrame:
        """Return candidate pairs with different labels that pass the prefix and positional filters.

        Each pair has its keys, its labels, and a ``promise`` score that increases with the upper
        bound on its similarity.
        """
        summaries = sets.selectExpr("key", "size(tokens) AS n_shared", "parity")
        prefixes = store(self._open_prefixes(sets).join(summaries, "key"))
        boundary = (
            self._cheapest_boundary(prefixes)
            if self.boundary is None
            else self.boundary
        )
        entries = self._list_entries(prefixes, boundary)
        join_keys = ["list", "n_tokens"]
        probe_entries = suffix_columns(entries.filter("is_outsider"), "a", join_keys)
        hamming_terms = (
            f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS)
        )
        max_overlap = f"(n_shared_a + n_shared_b - {' - '.join(hamming_terms)}) DIV 2"
        return (
            join_tiled(
                probe_entries, suffix_columns(entries, "b", join_keys), join_keys
            )
            .filter("label_a != label_b AND (key_a < key_b OR NOT is_outsider_b)")
            .filter(f"n_tokens = 2 OR greatest(size_a, size_b) >= {boundary}")
            .filter(
                f"{self._suffices('1 + least(rest_a, rest_b)')} AND {self._suffices(max_overlap)}"
            )
            # Normalize the key order: which set is on the probe side can differ between lists.
            .groupBy(F.least("key_a", "key_b"), F.greatest("key_a", "key_b"))
            .agg(
                F.expr(
                    f"sum(n_tokens) >= 2 OR max({self._suffices('1')}) AS is_enough"
                ),
                F.expr(f"max({max_overlap} / (size_a + size_b)) AS promise"),
                *(F.min_by(name, "key_a").alias(name) for name in _PAIR_COLUMNS),
            )
            .filter("is_enough")
            .select(*_PAIR_COLUMNS, "promise")
        )

    def _list_entries(self, prefixes: DataFrame, boundary: int) -> DataFrame:
        """Build inverted list entries: by token pair for small sets, by token for large sets.

        ``list`` is the index key and ``n_tokens`` the number of tokens in it. Small sets that are
        big enough to match a large set are indexed both ways.
        """
        columns = "key", "label", "size", "n_shared", "parity"
        # Sets that can match on a single shingle also need each token paired with itself.
        slice_start = f"position + if({self._least_overlap()} > 1, 2, 1)"
        subset_entries = (
            prefixes.filter(F.col("size") < boundary)
            .selectExpr("*", "posexplode(entries) AS (position, one)")
            .selectExpr(
                "*", f"explode(slice(entries, {slice_start}, size(entries))) AS two"
            )
            .selectExpr(
                *(*columns, "two.rest", "one.is_outsider"),
                *("xxhash64(one.token, two.token) AS list", "2 AS n_tokens"),
            )
        )
        token_entries = (
            prefixes.filter(F.col("size") >= int(boundary * self._share))
            .selectExpr(*columns, "inline(entries)")
            .selectExpr(*columns, "rest", "is_outsider", "token", "1")
        )
        return subset_entries.union(token_entries)

    def _open_prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix ``entries`` whose inverted lists contain several labels.

        ``is_outsider`` flags entries that lack their list's most common label. Every candidate pair
        includes at least one such entry. ``reach`` is the number of those pairs an entry belongs
        to, summed over the set's entries.
        """
        entries = self._prefixes(sets)
        list_stats = (
            entries.groupBy("token", "label")
            .agg(F.count("*").alias("n"))
            .groupBy("token")
            .agg(
                F.sum("n").alias("length"), F.max(F.struct("n", "label")).alias("main")
            )
            .filter("main.n < length")
        )
        return (
            join_salted(entries, list_stats, "token", salt="key")
            .withColumn("is_outsider", F.expr("label != main.label"))
            .groupBy("key", "label", "size")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(token, rest, is_outsider))) AS entries"
                ),
                F.expr("sum(length - if(is_outsider, 1D, main.n)) AS reach"),
            )
        )

    def _cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Choose the size boundary with the lowest estimated shuffle and scan cost.

        Set sizes are bucketed on a log scale, with four buckets per doubling.
        """
        # Estimate from the first two tokens how likely sets sharing a token are to share a subset.
        (collision_rate,) = (
            prefixes.selectExpr(
                "key", "entries[0].token AS one", "get(entries, 1).token AS two"
            )
            .groupBy("one", F.coalesce("two", "key"))
            .agg(F.expr("double(count(*)) AS n"))
            .groupBy("one")
            .agg(
                F.expr("sum(n * (n - 1)) AS in_both"),
                F.expr("sum(n) * (sum(n) - 1) AS in_one"),
            )
            .selectExpr("coalesce(try_divide(sum(in_both), sum(in_one)), 1D)")
            .first()
        )
        scan_cost = f"reach / {_SCANS_PER_ROW}"
        size_buckets = (
            prefixes.selectExpr("size", "reach", "size(entries) AS n")
            .groupBy(F.expr("floor(4 * log2(size))"))
            .agg(
                F.expr("max(size) AS top"),
                F.expr(
                    f"sum((n - 1) / 2 * (n + {collision_rate}D * {scan_cost})) AS as_small"
                ),
                F.expr(f"sum(n + {scan_cost}) AS as_large"),
            )
            .collect()
        )

        def estimate_cost(boundary: int) -> float:
            small_set_cost = sum(
                bucket.as_small for bucket in size_buckets if bucket.top < boundary
            )
            scanned_buckets = (
                bucket
                for bucket in size_buckets
                if bucket.top >= boundary * self.threshold
            )
            return small_set_cost + sum(bucket.as_large for bucket in scanned_buckets)

        # Try just above each bucket, and far enough above that it needs no single-token entries.
        boundaries = (
            int(bucket.top / ratio) + 2
            for bucket in size_buckets
            for ratio in (1, self._share)
        )
        return min([0, *sorted(boundaries)], key=estimate_cost)

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify materialized key pairs; return matches as ``id_a`` < ``id_b`` with ``jaccard``."""
        return (
            join_salted(pairs, suffix_columns(sets, "a"), "key_a", salt="key_b")
            .join(suffix_columns(sets, "b"), "key_b")
            .withColumn("overlap", F.size(F.array_intersect("tokens_a", "tokens_b")))
            .filter(self._suffices("overlap"))
            .selectExpr(
                "least(id_a, id_b) AS id_a",
                "greatest(id_a, id_b) AS id_b",
                "overlap / (size_a + size_b - overlap) AS jaccard",
            )
        )


def _filter_unconnected_pairs(
    pairs: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Return the pairs whose labels belong to different components."""
    for side, other_side in "ab", "ba":
        label_col = f"label_{side}"
        components = known_components.toDF(label_col, "component")
        pairs = join_salted(
            pairs, components, label_col, salt=f"key_{other_side}", how="left"
        )
        pairs = pairs.withColumn(label_col, F.coalesce("component", label_col)).drop(
            "component"
        )
    return pairs.filter("label_a != label_b")
