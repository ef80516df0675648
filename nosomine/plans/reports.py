"""Association report jobs and exports: lists, term weights and precision for requested genes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators.candidates import build_display_names, diff_candidate_lists
from nosomine.operators.counting import count_by
from nosomine.operators.literature import explode_links, filter_resolved_links
from nosomine.operators.terms import compute_term_weights
from nosomine.plans.corpus import Corpus, RawCorpus
from nosomine.plans.ingest import quarantine
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.lists import read_lists, write_lists
from nosomine.sinks.named_lists import NamedLists, read_named_lists
from nosomine.sinks.tables import publish
from nosomine.sources.dumps import read_current_articles
from nosomine.storage import materialize, resolve_output_folder


def association_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Mine each gene's papers and report the fraction of candidates that match a curated name.

    Processes ``gene_ids``, defaulting to the genes in the request table. Unknown ids and genes
    without papers get a row with the corresponding status. Writes the CSV ``lists`` and the tables
    ``term_weights`` and ``report``.
    """
    corpus = Corpus(spark, data_dir, settings)
    return write_study_outputs(
        Study(corpus, corpus.genes_to_report(gene_ids)), output_dir
    )


def raw_records_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
    curated_file: str | None = None,
    generic_terms_file: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Build the association report from fetched XML and raw input files, without a stored corpus.

    Invalid records are written to the table ``quarantine`` and do not affect the results.
    """
    corpus = RawCorpus(
        spark, data_dir, settings, curated_file, generic_terms_file, quoted
    )
    folder = resolve_output_folder(spark, output_dir)
    study = Study(corpus, corpus.genes_to_report(gene_ids))
    run_concurrently(spark, lambda: quarantine(corpus, folder), lambda: study.lists)
    return write_study_outputs(study, folder)


def bulk_dump_report(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build the association report from the latest version of each paper in a bulk XML dump.

    Files are applied in order of their path relative to ``dump_dir``. Paths that do not start with
    ``baseline`` are update files, and ``n_updated`` counts each gene's selected papers that come
    from them. Writes the table ``current_papers`` and the outputs of ``association_report``.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    papers = publish(read_current_articles(spark, dump_dir), folder, "current_papers")
    study = Study(corpus, corpus.genes_to_report(gene_ids), papers=papers)
    updated = filter_resolved_links(
        study.slots, papers.filter("NOT startswith(source_file, 'baseline')")
    )
    report = study.report.join(
        count_by(updated, "gene_id", "n_updated"), "gene_id", "left"
    )
    return write_study_outputs(study, folder, report.fillna(0, ["n_updated"]))


def disease_csv_sink(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both disease lists for each requested catalog gene as CSV, and read them back."""
    folder = f"{resolve_output_folder(spark, output_dir)}/lists"
    _export_requested(Corpus(spark, data_dir, settings), folder)
    return read_lists(spark, folder)


def export_rerun(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all lists, then overwrite those of refetched genes with results from the fetched data.

    Lists that shrink or become empty retain no stale rows. Files for other genes are unchanged.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = f"{resolve_output_folder(spark, output_dir)}/lists"
    responses = materialize(corpus.link_responses)
    refetched = corpus.requested_genes.join(responses, "gene_id", "left_semi")
    rerun = Study(
        corpus, refetched, links=explode_links(responses), papers=corpus.fetched_papers
    )
    _, lists = run_concurrently(
        spark, lambda: _export_requested(corpus, folder), lambda: rerun.lists
    )
    write_lists(lists, rerun.genes, folder)
    return read_lists(spark, folder)


def result_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an index of the output lists and figures, with their display names and row counts."""
    corpus = Corpus(spark, data_dir, settings)
    labels = build_display_names(Study(corpus, corpus.requested_genes).report)
    return publish(labels, output_dir, "labels")


def named_result_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Publish both lists of each mined gene as files named by symbol and id, and read them back.

    The files are ``SYMBOL(ID)_diseases.csv`` and ``SYMBOL(ID)_filtered_diseases.csv``, and the
    table ``list_index`` records their paths. Existing files for unrequested genes are preserved.
    """
    corpus = Corpus(spark, data_dir, settings)
    return publish_named_lists(
        Study(corpus, corpus.genes_to_report(gene_ids)), output_dir
    ).read()


def publish_named_lists(study: Study, output_dir: str | None) -> NamedLists:
    """Write a study's lists under their display names."""
    spark = study.corpus.spark
    named_lists = NamedLists(spark, resolve_output_folder(spark, output_dir))
    named_lists.publish(
        build_display_names(study.report), study.lists, study.genes.select("gene_id")
    )
    return named_lists


def compare_with_archive(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the lists for the requested genes and diff them against archived result files.

    The archive is a folder of lists that follow the ``named_result_files`` naming convention. It
    needs no index, may use outdated symbols and is never modified. Writes the table ``comparison``.
    """
    corpus = Corpus(spark, data_dir, settings)
    archive = read_named_lists(spark, archive_dir)
    entries = archive.selectExpr(
        "gene_id", "kind", "posexplode(diseases) AS (at, disease)"
    )
    archived_lists = entries.selectExpr("gene_id", "kind", "at + 1 AS ord", "disease")
    current_lists = Study(corpus, corpus.requested_genes).lists
    return publish(
        diff_candidate_lists(archived_lists, current_lists), output_dir, "comparison"
    )


def write_study_outputs(
    study: Study, output_dir: str | None, report: DataFrame | None = None
) -> DataFrame:
    """Write a study's CSV ``lists`` and its tables ``term_weights`` and ``report``.

    Returns the report, which is written last so that its presence marks the run as complete.
    If provided, ``report`` overrides ``study.report``.
    """
    corpus = study.corpus
    folder = resolve_output_folder(corpus.spark, output_dir)
    materialized_report, _, _ = run_concurrently(
        corpus.spark,
        lambda: materialize(study.report if report is None else report),
        lambda: write_lists(study.lists, study.known_genes, f"{folder}/lists"),
        lambda: publish(
            compute_term_weights(study.lists, corpus.word_lists), folder, "term_weights"
        ),
    )
    return publish(materialized_report, folder, "report")


def _export_requested(corpus: Corpus, folder: str) -> None:
    study = Study(corpus, corpus.requested_genes)
    write_lists(study.lists, study.known_genes, folder)
