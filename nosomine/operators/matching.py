"""Fuzzy matching of mined disease names against curated names.

The *token-set score* of two names ranges from 0 to 100 and ignores case, punctuation, word order
and duplicate words. Each name is rewritten as the sorted shared words followed by its sorted
remaining words. The score is the highest pairwise similarity among the shared prefix and the two
rewritten names, where similarity is twice the length of the longest common subsequence (LCS)
divided by the sum of the lengths. For example, ``cancer`` scores 100 against ``Breast Cancer``,
and ``tumor`` scores 91 against ``Tumour`` although they share no word.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nosomine.functions.similarity import (
    letter_signature,
    passes_letter_filter,
    min_ratio_for_score,
    normalize_name,
    word_signature,
    passes_word_filter,
    word_overlap_meets_threshold,
)
from nosomine.functions.subsequence import lcs_length
from nosomine.operators.joins import (
    TILE_KEYS,
    fits_broadcast,
    join_lookup,
    materialize_with_stats,
    suffix_columns,
    assign_tiles,
)
from nosomine.storage import materialize

# Columns required to score a pair of normalized names.
_SCORING_COLUMNS = [
    f"{name}_{side}" for side in "ab" for name in ("form", "length", "words")
]


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    names: tuple[str, str] = ("disease", "disease_name"),
    threshold: int | None = None,
    condition: str = "true",
) -> DataFrame:
    """Join two tables on ``keys`` and add the token-set ``score`` of their ``names`` columns.

    With a ``threshold``, returns exactly the pairs that meet it, and signature filters prune most
    others inside the join. Skewed keys are split into tiles. ``condition`` further filters the
    pairs. Both inputs are read several times.
    """
    columns = list(dict.fromkeys([*left.columns, *right.columns]))
    left, right = _tile_with_form_features(left, right, keys, names)
    pairs = left.join(right.hint("merge"), [*keys, *TILE_KEYS]).filter(condition)
    if threshold is None:
        return score_forms(pairs, columns)
    min_ratio = min_ratio_for_score(threshold)
    candidates = pairs.filter(
        passes_letter_filter(min_ratio) | passes_word_filter(min_ratio)
    )
    return score_forms(candidates, columns).filter(f"score >= {threshold}")


def fuzzy_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    threshold: int,
    names: tuple[str, str] = ("disease", "disease_name"),
) -> DataFrame:
    """Return the distinct left rows that meet ``threshold`` against a right row with the same keys.

    Most matches follow from word overlap alone. A native semi-join finds those, stopping at each
    row's first match. Only the remaining rows have their candidate pairs aligned in Python.
    """
    overlap_matches, candidates = split_by_word_overlap(
        left, right, keys, threshold, names
    )
    lcs_matches = (
        score_forms(candidates, left.columns)
        .filter(f"score >= {threshold}")
        .drop("score")
    )
    return overlap_matches.unionByName(lcs_matches).distinct()


def split_by_word_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    threshold: int,
    names: tuple[str, str] = ("disease", "disease_name"),
) -> tuple[DataFrame, DataFrame]:
    """Return the left rows matched by word overlap, and candidate pairs to score for the rest."""
    joined = materialize(join_by_word_overlap(left, right, keys, threshold, names))
    return joined.filter("is_settled").select(*left.columns), joined.filter(
        "NOT is_settled"
    )


def join_by_word_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    threshold: int,
    names: tuple[str, str],
) -> DataFrame:
    """Flag left rows matched by word overlap as ``is_settled``, and join the rest to candidates."""
    columns = left.columns
    join_keys = [*keys, *TILE_KEYS]
    left, right = (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in (*keys, name)))
        for df, name in zip((left, right.select(*keys, names[1])), names)
    )
    # Rename keys on both sides, or the subquery would resolve outer references to its own columns.
    left, right = (
        df.withColumnsRenamed({key: f"{key}_{side}" for key in join_keys}).hint("merge")
        for df, side in zip(_tile_with_form_features(left, right, keys, names), "ab")
    )

    def keys_match(left_col: Callable[[str], Column]) -> Column:
        return reduce(
            and_, (left_col(f"{key}_a") == F.col(f"{key}_b") for key in join_keys)
        )

    # An existence join flags both outcomes in one pass; a semi-join plus an anti-join takes two.
    overlap_matches = right.filter(
        keys_match(lambda key: F.col(key).outer())
        & word_overlap_meets_threshold(threshold)
    )
    is_candidate = ~F.col("is_settled") & passes_letter_filter(
        min_ratio_for_score(threshold)
    )
    # A row with a skewed key is replicated across tiles and may match in any of them.
    matched_in_any_tile = F.bool_or("is_settled").over(
        Window.partitionBy(*keys, names[0])
    )
    return (
        left.select("*", overlap_matches.exists().alias("is_settled"))
        .join(right, keys_match(F.col) & is_candidate, "left")
        .filter("is_settled OR form_b IS NOT NULL")
        .withColumnsRenamed({f"{key}_a": key for key in keys})
        .select(*columns, *_SCORING_COLUMNS, matched_in_any_tile.alias("is_settled"))
    )


def _tile_with_form_features(
    left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add normalized names and their features to both sides, then assign tiles.

    Names recur under many keys, so features are computed once per distinct name.
    """
    texts = left.select(names[0]).union(right.select(names[1])).toDF("text").distinct()
    forms = texts.withColumn("form", normalize_name("text"))
    features = materialize_with_stats(
        with_form_features(forms).fillna("", "form").fillna(0)
    )

    def join_features(df: DataFrame, name_column: str, side: str) -> DataFrame:
        lookup = suffix_columns(features, side, keep=["text"]).withColumnRenamed(
            "text", name_column
        )
        return join_lookup(df, lookup, [name_column], is_small=fits_broadcast(features))

    return assign_tiles(
        join_features(left, names[0], "a"),
        join_features(right, names[1], "b"),
        keys,
        (left, right),
    )


def with_form_features(df: DataFrame, suffix: str = "") -> DataFrame:
    """Add the ``length`` and the ``words`` and ``letters`` signatures of the ``form`` column."""
    form_column = f"form{suffix}"
    return df.withColumns(
        {
            f"length{suffix}": F.expr(f"length({form_column})"),
            f"words{suffix}": word_signature(form_column),
            f"letters{suffix}": letter_signature(form_column),
        }
    )


def score_forms(pairs: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns`` and the token-set ``score`` of each pair of normalized names.

    ``pairs`` must hold both forms and their features, suffixed ``_a`` and ``_b``. Both rewritten
    names start with the shared words, so only the remainders need an LCS. The similarity of the
    shared prefix to either name follows from the lengths.
    """

    def remainder_expr(side: str, other: str) -> str:
        difference = f"array_except(split(form_{side}, ' '), split(form_{other}, ' '))"
        return f"IF(words_a & words_b = 0, form_{side}, concat_ws(' ', {difference})) AS rest_{side}"

    return (
        pairs.selectExpr(
            *keep_columns,
            "length_a",
            "length_b",
            remainder_expr("a", "b"),
            remainder_expr("b", "a"),
        )
        .withColumns(
            {
                "aligned": lcs_length("rest_a", "rest_b"),
                "head": F.expr("length_a - length(rest_a)"),
            }
        )
        .selectExpr(
            *keep_columns,
            """CASE WHEN least(length_a, length_b) = 0 THEN 0
                    WHEN head >= least(length_a, length_b) THEN 100
                    ELSE int(rint(greatest(
                        200D * (head + aligned) / (length_a + length_b),
                        IF(head = 0, 0D, 200D * (head - 1) / (head - 1 + least(length_a, length_b)))
                    )))
               END AS score""",
        )
    )


def curated_names(curated: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``gene_id`` and ``disease_name``."""
    return curated.select("gene_id", "disease_name").distinct()


def find_best_matches(
    findings: DataFrame, scores: DataFrame, threshold: int
) -> DataFrame:
    """Add each finding's best curated name, at any score, and count names meeting ``threshold``."""
    best_matches = scores.groupBy("gene_id", "disease").agg(
        F.expr("min(struct(-score, disease_name)).disease_name AS best_name"),
        F.expr("max(score) AS score"),
        F.expr(f"count_if(score >= {threshold}) AS n_confirming"),
    )
    return findings.join(best_matches, ["gene_id", "disease"], "left").fillna(
        0, ["n_confirming"]
    )


def score_synonyms(vocabulary: DataFrame, threshold: int) -> DataFrame:
    """Score each pair of names that share a ``disease_id``."""
    names = vocabulary.filter("disease_name != ''")
    scored = fuzzy_join(
        names.selectExpr("disease_id", "disease_name AS name_a"),
        names.selectExpr("disease_id", "disease_name AS name_b"),
        ["disease_id"],
        names=("name_a", "name_b"),
        condition="name_a < name_b",
    )
    return scored.selectExpr("*", f"score >= {threshold} AS is_match")
