"""Queries for each stage of the text pipeline, from raw paper text to disease mentions."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators import audits, text
from nosomine.operators.highlights import locate_mentions
from nosomine.operators.joins import fan_out
from nosomine.plans.corpus import Corpus
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.mentions import write_mentions
from nosomine.sinks.tables import publish
from nosomine.storage import materialize


def papers_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated papers, with missing titles and abstracts replaced by empty strings."""
    return Corpus(spark, data_dir).papers


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every title and abstract, dropping punctuation."""
    return text.tokenize_fields(Corpus(spark, data_dir).papers)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of every title and abstract without stop words, preserving case."""
    corpus = Corpus(spark, data_dir)
    papers = fan_out(corpus.papers, "paper_id")
    return text.collect_token_arrays(
        corpus.word_lists.remove_stop_words(text.to_token_rows(papers)), papers
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, with the noun lemma and frequency of each word."""
    corpus = Corpus(spark, data_dir)
    return text.build_vocabulary(corpus.papers, corpus.word_lists)


def clean_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every title and abstract to lower-case lemmas without stop words."""
    corpus = Corpus(spark, data_dir)
    papers, word_forms = run_concurrently(
        spark, lambda: corpus.papers, lambda: text.WordForms(corpus.table("word_lists"))
    )
    return word_forms.arrays(papers)


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned token with its position and part-of-speech tag."""
    corpus = Corpus(spark, data_dir)
    return text.number_within_fields(corpus.reader.tagged(corpus.papers))


def content_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the nouns, foreign words, symbols and numbers of every title and abstract."""
    corpus = Corpus(spark, data_dir, settings)
    return corpus.reader.arrays(corpus.papers)


def assemble_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Concatenate each paper's content words into the text used for entity recognition."""
    return text.assemble_content(content_words(spark, data_dir, settings))


def extract_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract disease and chemical entities from every paper."""
    corpus = Corpus(spark, data_dir, settings)
    return corpus.miner.entities(corpus.papers)


def paper_mentions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every paper's disease mentions, which other jobs can reuse via ``Settings.store``."""
    corpus = Corpus(spark, data_dir, settings)
    papers, miner, recipe = run_concurrently(
        spark, lambda: corpus.papers, lambda: corpus.miner, lambda: corpus.recipe
    )
    return write_mentions(miner.mentions(papers), recipe, output_dir)


def mention_highlights(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the position and original text of each disease mention in its paper.

    Mentions are lemmatized and omit some words, so a plain text search would not find them.
    """
    corpus = Corpus(spark, data_dir, settings)
    highlights = locate_mentions(corpus.mentions, corpus.papers, corpus.reader)
    return publish(highlights, output_dir, "highlights")


def paper_diseases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the non-generic diseases in each paper, with their mention counts."""
    return Corpus(spark, data_dir, settings).all_diseases


def tag_filter_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the disease names that part-of-speech filtering breaks, merges or creates."""
    corpus = Corpus(spark, data_dir, settings)
    return audits.compare_tag_filter_mentions(corpus.papers, corpus.miner)


def later_section_diseases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the diseases missed by reading only the first section of structured abstracts."""
    corpus = Corpus(spark, data_dir, settings)
    return audits.find_diseases_beyond_first_section(
        corpus.articles, corpus.diseases_in
    )


def dedupe_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated words from every curated disease name."""
    return audits.remove_repeated_words(Corpus(spark, data_dir).all_names)


def lexicon_from_curated(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert curated names to phrases that can match cleaned text, flagging those in the lexicon.

    Also writes the ``extended_lexicon`` table: the entity lexicon plus the missing phrases.
    """
    corpus = Corpus(spark, data_dir, settings)
    lexicon = corpus.table("entity_lexicon")
    phrases = materialize(
        audits.names_to_phrases(corpus.all_names, lexicon, corpus.reader)
    )
    publish(audits.extend_lexicon(lexicon, phrases), output_dir, "extended_lexicon")
    return phrases


def lexicon_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count occurrences of each lexicon phrase to identify unused or overly broad entries."""
    corpus = Corpus(spark, data_dir, settings)
    hits = corpus.recognizer.hits(corpus.reader.words(corpus.papers))
    return audits.count_phrase_usage(corpus.table("entity_lexicon"), hits)
