"""Recognize disease and chemical names in word rows or word arrays.

*Entities* have ``paper_id``, ``label``, ``start_word``, ``n_words`` and ``mention``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.text import deduplicate_words
from nosomine.operators.dictionary import Dictionary, LookupFn
from nosomine.operators.joins import fits_broadcast, join_dictionary
from nosomine.operators.text import to_word_rows
from nosomine.settings import Settings


class LexiconRecognizer:
    """Matches lexicon phrases and merges overlapping or adjacent hits with the same label.

    Phrases may have any length. Only words that occur in the lexicon are considered, and for each
    word only the lengths of the phrases that start with it are tried.
    """

    def __init__(self, entity_lexicon: DataFrame) -> None:
        words = (
            entity_lexicon.selectExpr("split(phrase, ' ') AS words")
            .selectExpr("size(words) AS n", "posexplode(words) AS (at, token)")
            .selectExpr("token", "IF(at = 0, n, NULL) AS n", "NULL AS label")
        )
        # One dictionary maps words to the lengths of the phrases they start, and phrases to labels.
        self._dictionary = Dictionary(
            words.union(entity_lexicon.selectExpr("phrase", "NULL", "label"))
            .groupBy("token")
            .agg(
                F.expr("collect_set(n) AS lengths"),
                F.expr("collect_set(label) AS labels"),
            )
        )

    def in_texts(self, texts: DataFrame) -> DataFrame:
        """Extract entities from each paper's ``words``, without a shuffle if the lexicon is small."""
        if not self._dictionary.is_small:
            return self(to_word_rows(texts))

        def flat_map(params: str, array_expr: str, body: str) -> str:
            return (
                f"flatten(array_compact(transform({array_expr}, {params} -> {body})))"
            )

        def build_match_exprs(lookup: LookupFn) -> list[str]:
            ngram_entry = lookup(
                """CASE n WHEN 1 THEN word WHEN 2 THEN concat(word, ' ', words[at + 1])
                          ELSE array_join(slice(words, at + 1, n), ' ') END"""
            )
            positions = "transform(sequence(at + 1, at + n), no -> (label AS label, no AS word_no))"
            ngram_hits = flat_map(
                "label",
                f"IF(at + n <= size(words), {ngram_entry}.labels, NULL)",
                positions,
            )
            text_hits = flat_map(
                "(word, at)",
                "words",
                flat_map("n", f"{lookup('word')}.lengths", ngram_hits),
            )
            return ["paper_id", "words", f"sort_array({text_hits}) AS covered"]

        def find_boundaries(offset: str) -> str:
            neighbour = f"get(covered, i {offset})"
            is_contiguous = f"{neighbour}.label = own.label AND abs({neighbour}.word_no - own.word_no) <= 1"
            return f"filter(covered, (own, i) -> ({is_contiguous}) IS NOT TRUE)"

        n_words = "last.word_no - first.word_no + 1"
        spans = f"""zip_with({find_boundaries("- 1")}, {find_boundaries("+ 1")}, (first, last) -> (
            first.label AS label, first.word_no AS start_word, {n_words} AS n_words,
            concat_ws(' ', slice(words, first.word_no, {n_words})) AS mention))"""
        annotated = self._dictionary.select(
            texts, "struct(lengths, labels)", build_match_exprs
        )
        return annotated.selectExpr("paper_id", f"inline({spans})")

    def __call__(self, words: DataFrame) -> DataFrame:
        return merge_adjacent_words(
            self.hits(words)
            .selectExpr("*", "posexplode(split(phrase, ' ')) AS (at, token)")
            .selectExpr(
                "paper_id",
                "label",
                "word_no + at AS word_no",
                "token",
                "false AS begins",
            )
        )

    def hits(self, words: DataFrame) -> DataFrame:
        """Return each unmerged ``phrase`` match with its ``paper_id``, ``word_no`` and ``label``."""
        phrases = self._dictionary.entries.selectExpr(
            "token AS phrase", "explode(labels) AS label"
        )
        return self._join(self._runs(words), phrases, "phrase")

    def _join(self, df: DataFrame, entries: DataFrame, key: str) -> DataFrame:
        return join_dictionary(df, entries, key, "inner", self._dictionary.is_small)

    def _runs(self, words: DataFrame) -> DataFrame:
        """Generate the n-grams that could match a phrase, each with its starting ``word_no``."""
        vocabulary = self._dictionary.entries.filter("NOT contains(token, ' ')").drop(
            "labels"
        )
        return (
            self._join(words, vocabulary, "token")
            .groupBy("paper_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(word_no, token, lengths))) AS known"
                )
            )
            .selectExpr("paper_id", "known", "posexplode(known) AS (at, head)")
            .selectExpr(
                "paper_id", "known", "at", "head.word_no", "explode(head.lengths) AS n"
            )
            .filter("get(known, at + n - 1).word_no = word_no + n - 1")
            .selectExpr(
                "paper_id",
                "word_no",
                "concat_ws(' ', slice(known, at + 1, n).token) AS phrase",
            )
        )


def merge_adjacent_words(labelled_words: DataFrame) -> DataFrame:
    """Merge adjacent words with the same ``label`` into entities; ``begins`` starts a new one."""
    return (
        labelled_words.groupBy("paper_id", "label")
        .agg(F.expr("sort_array(collect_set(struct(word_no, token, begins))) AS words"))
        .selectExpr(
            "*",
            """filter(sequence(0, size(words)),
                      i -> i IN (0, size(words)) OR words[i].begins
                           OR words[i].word_no > words[i - 1].word_no + 1) AS cuts""",
        )
        .selectExpr(
            "paper_id",
            "label",
            """explode(transform(sequence(1, size(cuts) - 1),
                                 k -> slice(words, cuts[k - 1] + 1, cuts[k] - cuts[k - 1])))
               AS span""",
        )
        .selectExpr(
            "paper_id",
            "label",
            "span[0].word_no AS start_word",
            "size(span) AS n_words",
            "concat_ws(' ', span.token) AS mention",
        )
    )


def filter_disease_mentions(entities: DataFrame, settings: Settings) -> DataFrame:
    """Keep the entities that have a disease label and are short enough to be a single name."""
    return (
        entities.filter(F.col("label").isin(*settings.disease_labels))
        .filter(f"length(mention) <= {settings.max_mention_length}")
        .select("paper_id", "label", "start_word", "mention")
    )


class GenericTermFilter:
    """Normalizes mentions to disease names and drops those equal to a generic ``term``."""

    def __init__(self, terms: DataFrame) -> None:
        self._terms = terms.selectExpr("term AS disease")
        self._is_small = fits_broadcast(self._terms)

    def specific_diseases(self, mentions: DataFrame) -> DataFrame:
        """Add ``disease``, the mention without repeated words; drop exact generic term matches."""
        normalized = mentions.withColumn("disease", deduplicate_words("mention"))
        return join_dictionary(
            normalized, self._terms, "disease", "left_anti", self._is_small
        )

    def diseases_per_paper(self, mentions: DataFrame) -> DataFrame:
        """Count ``n_mentions`` per ``paper_id`` and non-generic ``disease``."""
        return (
            self.specific_diseases(mentions)
            .groupBy("paper_id", "disease")
            .agg(F.expr("count(*) AS n_mentions"))
        )
