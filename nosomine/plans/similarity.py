"""Similarity queries over disease names and genes."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.operators import gene_network, synonyms
from nosomine.operators.matching import score_synonyms
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings


def disease_normalization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map every mined disease to a curated disease id, using the curated names of all genes."""
    corpus = Corpus(spark, data_dir, settings)
    vocabulary = corpus.curated_vocabulary
    return synonyms.map_to_vocabulary(
        corpus.paper_diseases, vocabulary, settings.threshold
    )


def curated_name_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the fuzzy score on known synonyms (curated names that share a disease id)."""
    return score_synonyms(
        Corpus(spark, data_dir).curated_vocabulary, settings.threshold
    )


def spelling_variant_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group spelling, plural and word-order variants of mined diseases under a canonical name."""
    return synonyms.group_spelling_variants(
        Corpus(spark, data_dir, settings).paper_diseases
    )


def similar_genes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all pairs of genes that share at least 40% of their mined diseases."""
    return gene_network.find_similar_profiles(
        Study(Corpus(spark, data_dir, settings)).candidates
    )


def shared_literature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gene pairs that share papers, whose lists are therefore not independent evidence."""
    return gene_network.find_genes_sharing_papers(Corpus(spark, data_dir).links)


def gene_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group genes into connected components based on shared literature."""
    return gene_network.find_gene_modules(Corpus(spark, data_dir).links)


def gene_prioritization(
    spark: SparkSession, data_dir: str, disease_id: str | None = None
) -> DataFrame:
    """Rank genes for a disease by network proximity to the genes already curated for it."""
    corpus = Corpus(spark, data_dir)
    return gene_network.prioritize_genes(
        corpus.links, corpus.curated_with("disease_id"), disease_id
    )
