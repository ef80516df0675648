"""Queries that parse fetched responses into tables and select the papers to process."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators import genes, literature
from nosomine.operators.counting import sum_by
from nosomine.operators.joins import materialize_with_stats
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import publish, write_metrics
from nosomine.sources.records import PARSERS, get_rejected_records
from nosomine.storage import resolve_output_folder


def gene_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each gene's id, official symbol, official name and species from its latest record."""
    return publish(
        genes.catalog(Corpus(spark, data_dir).gene_records), output_dir, "genes"
    )


def gene_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each gene's names, to trace results that use older symbols."""
    return genes.build_name_history(Corpus(spark, data_dir).gene_records)


def gene_paper_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked paper ids of each gene from its latest link response.

    Writes the tables ``fetched_links`` and ``link_responses``. The latter is for downstream jobs
    and also includes genes whose link list is now empty.
    """
    folder = resolve_output_folder(spark, output_dir)
    responses = publish(
        Corpus(spark, data_dir).link_responses, folder, "link_responses"
    )
    return publish(literature.explode_links(responses), folder, "fetched_links")


def article_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the title and first abstract section of each paper from its latest record."""
    articles = Corpus(spark, data_dir).articles.select(
        "paper_id", "record_id", "title", "abstract"
    )
    return publish(articles, output_dir, "articles")


def record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from the three fetch logs, each with its rejection reason.

    Writes the tables ``quarantine``, which includes the record bodies, and ``feed_counts``.
    """
    return quarantine(Corpus(spark, data_dir), resolve_output_folder(spark, output_dir))


def quarantine(corpus: Corpus, folder: str) -> DataFrame:
    """Write the rejected records and the counts per feed, and return the records without bodies."""
    rejected_by_feed = (
        get_rejected_records(corpus.parsed(feed)).selectExpr(f"'{feed}' AS feed", "*")
        for feed in PARSERS
    )
    quarantined = publish(
        reduce(DataFrame.union, rejected_by_feed), folder, "quarantine"
    )
    fetched = (
        corpus.table(f"{feed}_records").selectExpr(
            f"'{feed}' AS feed", "1 AS n_fetched"
        )
        for feed in PARSERS
    )
    counts = sum_by(
        "feed", *fetched, quarantined.selectExpr("feed", "1 AS n_rejected")
    ).selectExpr("feed", "n_fetched - n_rejected AS n_accepted", "n_rejected")
    write_metrics(counts, folder, "feed_counts")
    return quarantined.drop("body")


def validate_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the gene catalog and attach the matching record."""
    corpus = Corpus(spark, data_dir)
    return genes.validate_requests(corpus.table("gene_requests"), corpus.catalog)


def request_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely genes for requests that contain a padded id or a symbol."""
    corpus = Corpus(spark, data_dir)
    return genes.suggest_genes(corpus.table("gene_requests"), corpus.gene_records)


def known_for_genes(
    spark: SparkSession, data_dir: str, gene_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the curated disease names for ``gene_ids``, defaulting to the requested genes.

    Duplicates are preserved. For a small set of genes, only the matching row groups are read from
    a table written by ``load_curated_file``.
    """
    corpus = Corpus(spark, data_dir)
    target_genes = materialize_with_stats(corpus.genes_to_report(gene_ids))
    return genes.filter_by_genes(
        corpus.curated.select("gene_id", "disease_name"), target_genes
    )


def top_papers_per_gene(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gene's most relevant linked papers, up to ``settings.max_papers``."""
    return literature.select_top_papers(
        Corpus(spark, data_dir).links, settings.max_papers
    )


def papers_for_genes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each selected link to its paper's title and abstract."""
    corpus = Corpus(spark, data_dir, settings)
    return literature.attach_text(Study(corpus).slots, corpus.papers)


def genes_without_papers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalog genes that have no papers to mine."""
    corpus = Corpus(spark, data_dir, settings)
    catalog, mined_genes = run_concurrently(
        spark, lambda: corpus.catalog, lambda: Study(corpus).mined_genes
    )
    return literature.genes_without_literature(catalog, corpus.links, mined_genes)


def missing_papers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct selected papers that have not been stored or fetched yet."""
    corpus = Corpus(spark, data_dir, settings)
    articles = corpus.stored_or("articles", lambda: corpus.articles)
    existing_ids = corpus.papers.select("paper_id").union(articles.select("paper_id"))
    return literature.find_papers_to_fetch(
        top_papers_per_gene(spark, data_dir, settings), existing_ids
    )
