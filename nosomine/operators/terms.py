"""Term frequencies and collocations per disease list, used to build word clouds.

Counts are over the entries of a list, not over mentions. The paper limit bounds the size of a
list, and all windows and aggregations reuse a single shuffle by list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.statistics import collocation_score
from nosomine.operators.joins import fan_out
from nosomine.operators.ranking import top_per_group
from nosomine.operators.text import WordLists

MIN_COLLOCATION_SCORE = 30
MAX_TERMS = 200


def find_collocations(disease_lists: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the bigrams in each list that occur far more often than expected by chance."""
    return (
        _score_bigrams(disease_lists, word_lists)
        .filter("is_collocation")
        .select("gene_id", "kind", "phrase", "n", "score")
    )


def compute_term_weights(
    disease_lists: DataFrame, word_lists: WordLists, limit: int = MAX_TERMS
) -> DataFrame:
    """Return each list's most frequent terms, with ``weight`` normalized to 1 for the top term.

    A collocation counts as one term, and its occurrences are excluded from its two words' counts.
    """
    # A regular bigram counts toward its first word. A collocation counts toward the phrase instead
    # and is subtracted from its second word.
    term_counts = (
        _score_bigrams(disease_lists, word_lists)
        .selectExpr(
            "gene_id",
            "kind",
            """inline(IF(is_collocation,
                         array((phrase AS term, n AS change), (follower AS term, -n AS change)),
                         array((word AS term, n AS change))))""",
        )
        .groupBy("gene_id", "kind", "term")
        .agg(F.expr("sum(change) AS n"))
        .filter("n > 0")
    )
    return top_per_group(
        term_counts, ["gene_id", "kind"], ["-n", "term"], limit
    ).selectExpr(
        "gene_id",
        "kind",
        "term",
        "n",
        "n / max(n) OVER (PARTITION BY gene_id, kind) AS weight",
    )


def _tokenize_lists(disease_lists: DataFrame, word_lists: WordLists) -> DataFrame:
    """Tokenize each list and add word counts, excluding stop words and numbers.

    A plural is normalized to its singular if the singular also appears in the list.
    """
    words = fan_out(disease_lists, "gene_id", "kind").selectExpr(
        "gene_id", "kind", "ord", "posexplode(split(disease, ' ')) AS (at, token)"
    )
    stem_window = "OVER (PARTITION BY gene_id, kind, stem)"
    return (
        word_lists.remove_stop_words(words.filter("NOT token RLIKE '^[0-9]+$'"))
        .selectExpr("*", "regexp_replace(token, '(?<!s)s$', '') AS stem")
        .selectExpr(
            "* EXCEPT (token, stem)",
            f"IF(bool_or(token = stem) {stem_window}, stem, token) AS word",
            f"count(*) {stem_window} AS n_word",
        )
    )


def _score_bigrams(disease_lists: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count and score each list's bigrams. ``follower`` is null for the last word of a list."""
    list_window = "PARTITION BY gene_id, kind ORDER BY ord, at"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        _tokenize_lists(disease_lists, word_lists)
        .selectExpr(
            "*",
            f"lead(word) OVER ({list_window}) AS follower",
            f"lead(n_word) OVER ({list_window}) AS n_follower",
            f"count(*) OVER ({list_window} {unbounded_frame}) AS n_all",
        )
        .groupBy("gene_id", "kind", "word", "follower", "n_word", "n_follower", "n_all")
        .agg(F.expr("count(*) AS n"))
        .withColumn("score", collocation_score("n", "n_word", "n_follower", "n_all"))
        .selectExpr(
            "*",
            "concat(word, ' ', follower) AS phrase",
            f"follower IS NOT NULL AND score > {MIN_COLLOCATION_SCORE} AS is_collocation",
        )
    )
