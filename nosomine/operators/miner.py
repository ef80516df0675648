"""Pipeline that extracts disease mentions from paper text using pluggable models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nosomine.operators.entities import LexiconRecognizer, filter_disease_mentions
from nosomine.operators.joins import fan_out
from nosomine.operators.text import (
    WordForms,
    WordLists,
    filter_by_tags,
    number_words,
    to_token_rows,
)
from nosomine.settings import DEFAULTS, Settings

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TextPreprocessor:
    """Extracts content words from papers.

    Attributes:
        word_lists: Stop words and lemmas.
        tagger: Adds a ``tag`` column to token rows.
        settings: Specifies which tags to keep.
    """

    word_lists: WordLists
    tagger: Transform
    settings: Settings = DEFAULTS

    def cleaned(self, papers: DataFrame) -> DataFrame:
        """Return lemmatized token rows. Spark skips the shuffle if papers are partitioned by id."""
        return self.word_lists.clean(to_token_rows(fan_out(papers, "paper_id")))

    def tagged(self, papers: DataFrame) -> DataFrame:
        """Return cleaned token rows with their tags."""
        return self.tagger(self.cleaned(papers))

    def content(self, papers: DataFrame) -> DataFrame:
        """Return the cleaned token rows whose tag is in ``settings.kept_tags``."""
        return filter_by_tags(self.tagged(papers), self.settings.kept_tags)

    def words(self, papers: DataFrame) -> DataFrame:
        """Return the content words as numbered word rows."""
        return number_words(self.content(papers))


@dataclass(frozen=True, kw_only=True)
class LexiconPreprocessor(TextPreprocessor):
    """A preprocessor that tags with a lexicon, merged with the word lists in ``forms``."""

    forms: WordForms

    def tagged(self, papers: DataFrame) -> DataFrame:
        # A join with a large dictionary would undo the partitioning by paper.
        input_papers = fan_out(papers, "paper_id") if self.forms.is_small else papers
        return self.forms.tagged(to_token_rows(input_papers))

    def arrays(self, papers: DataFrame) -> DataFrame:
        """Return each paper's content words as ``title_tokens`` and ``abstract_tokens`` arrays."""
        return self.forms.arrays(papers, self.settings.kept_tags)

    def texts(self, papers: DataFrame) -> DataFrame:
        """Return each paper's content words as a single ``words`` array."""
        token_arrays = self.arrays(papers)
        return token_arrays.selectExpr(
            "paper_id", "title_tokens || abstract_tokens AS words"
        )


@dataclass(frozen=True)
class Miner:
    """Extracts named entities from the content words of papers.

    Attributes:
        reader: Preprocesses papers into word rows.
        recognizer: Extracts entities from word rows.
    """

    reader: TextPreprocessor
    recognizer: Transform

    def entities(self, papers: DataFrame) -> DataFrame:
        """Return all named entities with their labels."""
        return self.recognizer(self.reader.words(papers))

    def mentions(self, papers: DataFrame) -> DataFrame:
        """Return disease mentions: ``paper_id``, ``label``, ``start_word`` and ``mention``."""
        return filter_disease_mentions(self.entities(papers), self.reader.settings)

    def mentions_in(self, words: DataFrame) -> DataFrame:
        """Return disease mentions from already preprocessed word rows."""
        return filter_disease_mentions(self.recognizer(words), self.reader.settings)


@dataclass(frozen=True)
class LexiconMiner(Miner):
    """A lexicon-based miner that needs no context, so papers are mined without a shuffle."""

    reader: LexiconPreprocessor
    recognizer: LexiconRecognizer

    def entities(self, papers: DataFrame) -> DataFrame:
        if not self.reader.forms.is_small:
            return super().entities(papers)
        return self.recognizer.in_texts(self.reader.texts(papers))
