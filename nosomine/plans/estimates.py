"""Approximate queries that trade a known amount of accuracy for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.operators import sketches
from nosomine.operators.gene_network import find_similar_profiles
from nosomine.operators.name_search import search_names
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import publish


def approx_disease_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct genes and papers per disease.

    Writes the table ``reach_sketches``, which can later be merged over any range of years.
    """
    corpus = Corpus(spark, data_dir, settings)
    yearly_sketches = sketches.build_reach_sketches(corpus.links, corpus.dated_diseases)
    return sketches.merge_reach_sketches(
        publish(yearly_sketches, output_dir, "reach_sketches")
    )


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most frequent bigrams that are not in the entity lexicon."""
    corpus = Corpus(spark, data_dir, settings)
    frequent_bigrams = sketches.find_frequent_bigrams(
        corpus.reader.content(corpus.papers)
    )
    lexicon_phrases = corpus.table("entity_lexicon").select("phrase").distinct()
    return frequent_bigrams.join(lexicon_phrases, "phrase", "left_anti")


def approx_literature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data skew in the corpus to help choose the paper limit and size a run."""
    corpus = Corpus(spark, data_dir)
    return sketches.compute_size_quantiles(corpus.links, corpus.papers)


def approx_similar_genes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find most gene pairs with similar disease lists, when an exact search is too expensive."""
    candidates = Study(Corpus(spark, data_dir, settings)).candidates
    return find_similar_profiles(candidates, exact=False).drop("n_shared")


def approx_name_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match mined diseases to all curated names. May miss a few, but scores are exact."""
    corpus = Corpus(spark, data_dir, settings)
    return search_names(
        corpus.paper_diseases, corpus.all_names, settings.threshold, exact=False
    )
