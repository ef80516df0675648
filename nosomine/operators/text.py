"""Tokenization, stop word removal, lemmatization and part-of-speech (POS) tagging of papers.

When the dictionaries are small enough to broadcast, each paper is processed as an array during the
scan, with no shuffle. Models, and dictionaries of any size, operate on *token rows*: ``paper_id``,
``field`` (0 for the title, 1 for the abstract), ``seq`` (increasing within a field, with gaps) and
``token``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.concurrency import locked_cached_property
from nosomine.functions.text import SEPARATORS, sql_literal, tokens
from nosomine.operators.copies import ROW_ID, deduplicate_by_key
from nosomine.operators.counting import count_by
from nosomine.operators.dictionary import Dictionary, LookupFn
from nosomine.operators.joins import fits_broadcast, join_by_paper, join_dictionary
from nosomine.sources.tables import require_columns

# English (plural suffix, singular suffix) pairs, in priority order.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Fallback POS tag for tokens that are not in the lexicon.
_TAG_BY_SHAPE = """CASE WHEN token RLIKE '^[0-9]+$' THEN 'CD'
                        WHEN endswith(token, 'ly') THEN 'RB'
                        WHEN endswith(token, 'ed') THEN 'VBD'
                        WHEN endswith(token, 'ing') THEN 'VBG'
                        ELSE 'NN'
                   END"""


def select_paper_fields(papers: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``paper_id``, ``title``, ``abstract`` and ``extra_cols``; null text becomes empty."""
    require_columns(
        papers, "The paper table", "paper_id", "title", "abstract", *extra_cols
    )
    return papers.selectExpr(
        "string(paper_id) AS paper_id",
        "coalesce(string(title), '') AS title",
        "coalesce(string(abstract), '') AS abstract",
        *extra_cols,
    )


def conform_papers(papers: DataFrame) -> DataFrame:
    """Apply ``select_paper_fields`` and deduplicate by ``paper_id``."""
    return deduplicate_by_key(
        select_paper_fields(papers, *{ROW_ID} & set(papers.columns)), "paper_id"
    )


def tokenize_fields(papers: DataFrame) -> DataFrame:
    """Tokenize each paper into ``title_tokens`` and ``abstract_tokens``, without normalizing."""
    return papers.select(
        "paper_id",
        tokens("title").alias("title_tokens"),
        tokens("abstract").alias("abstract_tokens"),
    )


def to_token_rows(papers: DataFrame) -> DataFrame:
    """Split titles and abstracts into token rows."""
    return (
        papers.selectExpr(
            "paper_id", "posexplode(array(title, abstract)) AS (field, text)"
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"posexplode(split(text, r'{SEPARATORS}')) AS (seq, token)",
        )
        .filter("token != ''")
    )


class WordLists:
    """Stop words and noun lemmas, from a table of ``word``, ``kind`` and ``lemma``."""

    def __init__(self, word_lists: DataFrame) -> None:
        self._words = word_lists

    @locked_cached_property
    def _lemmas(self) -> DataFrame:
        return _build_lemma_table(self._words)

    @locked_cached_property
    def _is_small(self) -> bool:
        # Each input word yields at most three lemma table rows, each holding two words.
        return fits_broadcast(self._words, growth=6) or fits_broadcast(self._lemmas)

    def remove_stop_words(self, rows: DataFrame) -> DataFrame:
        """Drop rows whose lowercased ``token`` is a stop word."""
        stop_words = self._words.filter("kind = 'stop'").selectExpr("word AS lowered")
        lowercased = rows.selectExpr("*", "lower(token) AS lowered")
        filtered = join_dictionary(
            lowercased, stop_words, "lowered", "left_anti", self._is_small
        )
        return filtered.drop("lowered")

    def add_lemmas(self, rows: DataFrame) -> DataFrame:
        """Lowercase ``token``, drop stop words and add ``lemma`` in a single lookup."""
        lowercased = rows.withColumn("token", F.expr("lower(token)"))
        return (
            join_dictionary(lowercased, self._lemmas, "token", "left", self._is_small)
            .filter("is_stop IS NOT TRUE")
            .selectExpr(*rows.columns, "coalesce(lemma, token) AS lemma")
        )

    def clean(self, rows: DataFrame) -> DataFrame:
        """Remove stop words from token rows and replace each token with its lemma."""
        return self.add_lemmas(rows).selectExpr(
            "paper_id", "field", "seq", "lemma AS token"
        )


class WordForms:
    """Stop words, lemmas and POS tags merged into one dictionary, for one lookup per token.

    Each lemma's tag is resolved when the dictionary is built. If the dictionary is too large to
    broadcast, tokens are therefore shuffled for a single join rather than once per word table.
    """

    def __init__(
        self, word_lists: DataFrame, tag_lexicon: DataFrame | None = None
    ) -> None:
        if tag_lexicon is None:
            tag_lexicon = word_lists.selectExpr("word AS token", "kind AS tag").filter(
                "false"
            )
        lexicon_words = tag_lexicon.selectExpr(
            "token AS word", "'tagged' AS kind", "NULL AS lemma"
        )
        self._dictionary = Dictionary(
            _build_lemma_table(
                word_lists.select(*lexicon_words.columns).union(lexicon_words)
            )
            .selectExpr(
                "token AS written", "is_stop", "coalesce(lemma, token) AS token"
            )
            .join(tag_lexicon, "token", "left")
            .selectExpr(
                "written", "is_stop", "token", f"coalesce(tag, {_TAG_BY_SHAPE})"
            )
            .toDF("token", "is_stop", "lemma", "listed_tag")
        )
        self.is_small = self._dictionary.is_small

    def tagged(self, rows: DataFrame) -> DataFrame:
        """Remove stop words from token rows, lemmatize each token and add its POS ``tag``."""
        lowercased = rows.withColumn("token", F.lower("token"))
        tag_expr = f"coalesce(listed_tag, {_TAG_BY_SHAPE}) AS tag"
        return (
            join_dictionary(
                lowercased, self._dictionary.entries, "token", "left", self.is_small
            )
            .filter("is_stop IS NOT TRUE")
            .selectExpr(
                "paper_id", "field", "seq", "coalesce(lemma, token) AS token", tag_expr
            )
        )

    def arrays(self, papers: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
        """Return lemmatized ``title_tokens`` and ``abstract_tokens``, filtered by tag if given."""
        if not self.is_small:
            rows = self.tagged(to_token_rows(papers))
            return collect_token_arrays(
                rows if tags is None else filter_by_tags(rows, tags), papers
            )

        def tag_filter_sql(word: str, tag: str) -> str:
            allowed_tags = ", ".join(map(sql_literal, tags or [""]))
            return (
                word if tags is None else f"IF({tag} IN ({allowed_tags}), {word}, '')"
            )

        def lemmas_sql(field: str, lookup: LookupFn) -> str:
            lowercased = (
                f"transform(split({field}, r'{SEPARATORS}'), token -> lower(token))"
            )
            # ASCII fast path: lowercasing is context-independent and a simple regex class suffices.
            is_ascii = f"octet_length({field}) = length({field})"
            lowercased = rf"IF({is_ascii}, split(lower({field}), r'\W+'), {lowercased})"
            lemma = (
                f"coalesce({lookup('token')}, {tag_filter_sql('token', _TAG_BY_SHAPE)})"
            )
            return f"array_remove(transform({lowercased}, token -> {lemma}), '') AS {field}_tokens"

        return self._dictionary.select(
            papers,
            f"IF(is_stop, '', {tag_filter_sql('lemma', 'listed_tag')})",
            lambda lookup: [
                "paper_id",
                lemmas_sql("title", lookup),
                lemmas_sql("abstract", lookup),
            ],
        )


def _build_lemma_table(word_lists: DataFrame) -> DataFrame:
    """Map each known ``token`` to ``is_stop`` and ``lemma``, its shortest candidate noun.

    Ties are broken by rule order. Suffix rules do not apply to tokens listed as exceptions.
    """
    nouns = word_lists.filter("kind = 'noun' AND word != ''").selectExpr("word AS noun")
    explicit_entries = (
        word_lists.filter("kind IN ('stop', 'exception', 'tagged')")
        .join(nouns, F.expr("kind = 'exception' AND lemma = noun"), "left")
        .selectExpr("word AS token", "kind", "1 AS rule", "noun")
    )

    def shortest_noun_sql(kind: str) -> str:
        is_candidate = f"noun IS NOT NULL AND kind IN ('itself', '{kind}')"
        return f"min(struct(length(noun), rule, noun)) FILTER (WHERE {is_candidate})"

    best_match = f"IF(bool_or(kind = 'exception'), {shortest_noun_sql('exception')}, {shortest_noun_sql('ending')})"
    return (
        _generate_inflections(nouns)
        .unionByName(explicit_entries)
        .groupBy("token")
        .agg(
            F.expr("bool_or(kind = 'stop') AS is_stop"),
            F.expr(f"{best_match}.noun AS lemma"),
        )
    )


def _generate_inflections(nouns: DataFrame) -> DataFrame:
    """Generate each noun's base form (rule 0) and the plural forms that reduce to it.

    Applying the suffix rules in reverse produces these tokens without scanning the corpus.
    """
    rules = ", ".join(
        f"({rule} AS rule, '{plural}' AS plural, '{singular}' AS singular)"
        for rule, (plural, singular) in enumerate([("", ""), *NOUN_SUFFIX_RULES])
    )
    return (
        nouns.selectExpr("noun", f"inline(array({rules}))")
        .filter("endswith(noun, singular)")
        .selectExpr(
            "left(noun, length(noun) - length(singular)) || plural AS token",
            "IF(rule = 0, 'itself', 'ending') AS kind",
            "rule",
            "noun",
        )
    )


class LexiconTagger:
    """Adds each token's most common POS ``tag``, using word-shape rules for unknown tokens."""

    def __init__(self, tag_lexicon: DataFrame) -> None:
        self._lexicon = tag_lexicon.selectExpr("token", "tag AS listed_tag")

    @locked_cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self._lexicon)

    def __call__(self, rows: DataFrame) -> DataFrame:
        joined = join_dictionary(rows, self._lexicon, "token", "left", self._is_small)
        return joined.selectExpr(
            *rows.columns, f"coalesce(listed_tag, {_TAG_BY_SHAPE}) AS tag"
        )


def filter_by_tags(tagged_rows: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Keep token rows whose tag is in ``tags``, then drop the ``tag`` column."""
    return tagged_rows.filter(F.col("tag").isin(*tags)).drop("tag")


def number_words(rows: DataFrame) -> DataFrame:
    """Convert token rows to *word rows*: ``paper_id``, ``word_no`` and ``token``.

    ``word_no`` is the 1-based position across the title and abstract.
    """
    return rows.selectExpr(
        "paper_id",
        "row_number() OVER (PARTITION BY paper_id ORDER BY field, seq) AS word_no",
        "token",
    )


def to_word_rows(texts: DataFrame) -> DataFrame:
    """Explode *texts* (a ``paper_id`` and a ``words`` array) into word rows."""
    return texts.selectExpr("paper_id", "posexplode(words) AS (at, token)").selectExpr(
        "paper_id", "at + 1 AS word_no", "token"
    )


def number_within_fields(rows: DataFrame) -> DataFrame:
    """Replace each field index with its name and add ``pos``, the 1-based position in the field."""
    return rows.selectExpr(
        "paper_id",
        "IF(field = 0, 'title', 'abstract') AS field",
        "row_number() OVER (PARTITION BY paper_id, field ORDER BY seq) AS pos",
        "* EXCEPT (paper_id, field, seq)",
    )


def collect_token_arrays(rows: DataFrame, papers: DataFrame) -> DataFrame:
    """Aggregate token rows into ``title_tokens`` and ``abstract_tokens``, keeping every paper."""
    array_template = (
        "sort_array(collect_list(struct(seq, token)) FILTER (WHERE field = {})).token"
    )
    token_arrays = rows.groupBy("paper_id").agg(
        F.expr(f"{array_template.format(0)} AS title_tokens"),
        F.expr(f"{array_template.format(1)} AS abstract_tokens"),
    )
    return join_by_paper(papers.select("paper_id"), token_arrays, "left").selectExpr(
        "paper_id",
        "coalesce(title_tokens, array()) AS title_tokens",
        "coalesce(abstract_tokens, array()) AS abstract_tokens",
    )


def assemble_content(token_arrays: DataFrame) -> DataFrame:
    """Concatenate title and abstract tokens into ``content`` and count them as ``n_words``."""
    return token_arrays.selectExpr(
        "paper_id",
        "concat_ws(' ', title_tokens, abstract_tokens) AS content",
        "size(title_tokens) + size(abstract_tokens) AS n_words",
    )


def build_vocabulary(papers: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each lowercased ``token`` with its ``lemma`` and count ``n``, excluding stop words."""
    counts = count_by(
        to_token_rows(papers).selectExpr("lower(token) AS token"), "token", "n"
    )
    return word_lists.add_lemmas(counts).select("token", "lemma", "n")
