"""Queries that evaluate mined disease lists against the curated table and audit a run."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators import evaluation
from nosomine.operators.audits import count_tokens_per_stage
from nosomine.operators.counting import sum_by
from nosomine.operators.literature import deduplicate_links, join_to_slots
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.storage import materialize

THRESHOLDS = range(50, 101, 5)
PAPER_LIMITS = (10, 25, 50, 100, 200, 500, 1000)


def match_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision per gene, with and without duplicate candidates."""
    study = Study(Corpus(spark, data_dir, settings))
    return evaluation.precision_per_gene(study.candidates, study.matches)


def curated_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recall per gene: the fraction of its curated names found by mining."""
    corpus = Corpus(spark, data_dir, settings)
    return evaluation.recall_per_gene(corpus.curated_names, Study(corpus).confirmations)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Compute precision at each fuzzy match threshold."""
    corpus = Corpus(spark, data_dir, settings)
    candidates = Study(corpus).candidates
    return evaluation.precision_per_threshold(
        candidates, corpus.curated_names, thresholds
    )


def paper_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    limits: Sequence[int] = PAPER_LIMITS,
) -> DataFrame:
    """Measure the trade-off between confirmed diseases and precision at each paper limit."""
    study = Study(Corpus(spark, data_dir, replace(settings, max_papers=max(limits))))
    return evaluation.precision_per_limit(
        study.resolved_slots, study.candidates, study.matches, limits
    )


def precision_by_taxonomy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute literature coverage and precision per species."""
    study = Study(Corpus(spark, data_dir, settings))
    matches, genes = run_concurrently(
        spark, lambda: study.matches, lambda: study.corpus.catalog
    )
    precision = evaluation.precision_per_gene(study.candidates, matches)
    return evaluation.precision_per_taxonomy(genes, precision)


def precision_by_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report confirmations of mined diseases per curated source, including those unique to it."""
    corpus = Corpus(spark, data_dir, settings)
    curated = corpus.curated_with("source_db")
    return evaluation.precision_per_source(
        Study(corpus).candidates, curated, settings.threshold
    )


def generic_term_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest new generic terms: words that are frequently mined but rarely confirmed."""
    study = Study(Corpus(spark, data_dir, settings))
    return evaluation.top_unconfirmed_words(
        study.findings, study.matches, study.corpus.curated
    )


def stage_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each gene's records at every pipeline stage, from links to matches."""
    corpus = Corpus(spark, data_dir, settings)
    study = Study(corpus)
    matches, token_counts = run_concurrently(
        spark,
        lambda: study.matches,
        lambda: materialize(count_tokens_per_stage(study.chosen_papers, corpus.reader)),
    )
    papers = join_to_slots(study.slots, token_counts)
    return sum_by(
        "gene_id",
        deduplicate_links(corpus.links).selectExpr("gene_id", "1 AS n_links"),
        papers.selectExpr(
            "gene_id", "1 AS n_papers", "n_tokens", "n_clean", "n_content"
        ),
        study.gene_mentions.selectExpr("gene_id", "1 AS n_mentions"),
        study.candidates.selectExpr("gene_id", "1 AS n_candidates"),
        matches.selectExpr("gene_id", "1 AS n_matches"),
    )
