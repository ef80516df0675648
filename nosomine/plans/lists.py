"""Queries that build per-gene disease lists and compare them with curated names."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.operators import candidates, matching, terms
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import publish


def gene_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all disease mentions in each gene's selected papers, with their positions."""
    return Study(Corpus(spark, data_dir, settings)).gene_mentions


def distinct_first_seen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gene's distinct mentions and their first positions, in order of occurrence."""
    study = Study(Corpus(spark, data_dir, settings))
    first_mentions = candidates.number_entries(
        candidates.get_first_mentions(study.gene_mentions)
    )
    return first_mentions.join(study.slots, ["gene_id", "slot"]).select(
        "gene_id", "ord", "mention", "paper_id", "start_word", "n_mentions"
    )


def candidate_diseases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the diseases mentioned in each gene's papers, in order of first mention."""
    return Study(Corpus(spark, data_dir, settings)).candidates.drop("slot")


def confirmed_diseases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gene's candidates that match one of its curated disease names."""
    return Study(Corpus(spark, data_dir, settings)).matches.drop("slot")


def token_set_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each candidate against every curated name for the same gene."""
    return Study(Corpus(spark, data_dir, settings)).scores


def best_curated_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest curated name for each candidate, which also helps diagnose near misses."""
    study = Study(Corpus(spark, data_dir, settings))
    return matching.find_best_matches(study.findings, study.scores, settings.threshold)


def list_collocations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bigram collocations in each gene's candidate and confirmed lists."""
    corpus = Corpus(spark, data_dir, settings)
    return terms.find_collocations(Study(corpus).lists, corpus.word_lists)


def term_weights(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the word and phrase weights for each gene's candidate and confirmed word clouds."""
    corpus = Corpus(spark, data_dir, settings)
    weights = terms.compute_term_weights(Study(corpus).lists, corpus.word_lists)
    return publish(weights, output_dir, "term_weights")
