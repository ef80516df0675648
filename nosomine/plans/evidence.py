"""Queries over all linked papers of each gene, and over the corpus as a whole."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators import evidence, sentences, themes
from nosomine.operators.bridges import BridgeSearch
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import publish


def literature_evidence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each gene-disease pair's supporting paper count and when it was first mentioned."""
    evidence_df = Corpus(spark, data_dir, settings).evidence.drop(
        "best_rank", "best_paper_id"
    )
    return publish(evidence_df, output_dir, "evidence")


def novel_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a review queue of gene-disease pairs with several papers but no curated name match."""
    corpus = Corpus(spark, data_dir, settings)
    evidence_df, names = run_concurrently(
        spark, lambda: corpus.evidence, lambda: corpus.curated_names
    )
    return evidence.build_review_queue(evidence_df, names, settings.threshold)


def evidence_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find diseases that are overrepresented in a gene's papers relative to the corpus."""
    corpus = Corpus(spark, data_dir, settings)
    evidence_df, corpus_size = run_concurrently(
        spark, lambda: corpus.evidence_with_totals, corpus.papers.count
    )
    return evidence.find_enriched_findings(evidence_df, corpus_size)


def top_genes_per_disease(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten genes most often associated with each disease in the literature."""
    corpus = Corpus(spark, data_dir, settings)
    evidence_df, genes = run_concurrently(
        spark, lambda: corpus.evidence, lambda: corpus.catalog
    )
    return evidence.leading_genes(evidence_df, genes)


def symbol_backed_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much evidence comes from linked papers that also mention the gene symbol."""
    corpus = Corpus(spark, data_dir, settings)
    diseases, genes = run_concurrently(
        spark, lambda: corpus.paper_diseases, lambda: corpus.catalog
    )
    return evidence.count_symbol_support(corpus.links, genes, corpus.papers, diseases)


def curation_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the years from an association's first mention in the literature to its curation."""
    corpus = Corpus(spark, data_dir, settings)
    curated = corpus.curated_with("disease_id", "first_year")
    return evidence.compute_lead_times(corpus.evidence, curated, settings.threshold)


def sentence_associations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write gene-disease pairs that co-occur in any sentence of the corpus, with an example.

    Pairs are found independently of links, so ``n_unlinked`` counts papers missing from the link
    table.
    """
    corpus = Corpus(spark, data_dir, settings)
    genes, _ = run_concurrently(spark, lambda: corpus.catalog, lambda: corpus.miner)
    associations = sentences.find_sentence_associations(
        corpus.papers, genes, corpus.links, corpus.diseases_in
    )
    return publish(associations, output_dir, "sentence_associations")


def disease_cooccurrence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find disease pairs that co-occur in papers, with their lift over chance."""
    corpus = Corpus(spark, data_dir, settings)
    return themes.compute_disease_cooccurrence(
        corpus.paper_diseases, corpus.papers.count()
    )


def disease_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each disease's share of the literature per year."""
    corpus = Corpus(spark, data_dir, settings)
    return themes.compute_yearly_trends(corpus.dated_diseases, corpus.paper_dates)


def gene_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten most distinctive words in each gene's papers, ranked by TF-IDF."""
    study = Study(Corpus(spark, data_dir, settings))
    return themes.extract_keywords(
        study.slots, study.corpus.reader.content(study.chosen_papers)
    )


def indirect_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find diseases absent from a gene's papers that co-occur with diseases mentioned in them."""
    corpus = Corpus(spark, data_dir, settings)
    disease_pairs = themes.compute_disease_cooccurrence(
        corpus.dated_diseases, corpus.papers.count()
    )
    return BridgeSearch(corpus.evidence, disease_pairs).best_diseases()
