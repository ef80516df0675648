"""Jobs that ingest source files into Parquet tables for efficient filtering and lookups.

The tables ``curated_associations``, ``generic_terms``, ``word_lists``, ``genes`` and ``gene_links``
become inputs to downstream jobs when written to the input folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from nosomine.concurrency import run_concurrently
from nosomine.operators.genes import range_partition_by_gene, normalize_curated
from nosomine.operators.joins import join_lookup
from nosomine.operators.literature import explode_links
from nosomine.sinks.tables import publish
from nosomine.sources.dictionary import read_word_lists
from nosomine.sources.dumps import read_article_dump, read_dump
from nosomine.sources.files import read_curated_file, read_generic_terms_file
from nosomine.sources.records import GENE_LAYOUT, LINK_LAYOUT, RecordLayout
from nosomine.storage import resolve_output_folder

_log = logging.getLogger(__name__)


def load_curated_file(
    spark: SparkSession, path: str, output_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """Ingest a TSV of curated associations, range-partitioned by gene for fast lookups."""
    associations = normalize_curated(read_curated_file(spark, path, quoted))
    return publish(
        range_partition_by_gene(associations, "disease_name"),
        output_dir,
        "curated_associations",
    )


def load_generic_terms_file(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a CSV of terms that are too generic to count as a disease."""
    return publish(read_generic_terms_file(spark, path), output_dir, "generic_terms")


def load_word_lists(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest English stop words, plus the nouns and irregular plurals from a WordNet folder."""
    return publish(read_word_lists(spark, path), output_dir, "word_lists")


def load_article_dump(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest articles from bulk XML files, the distribution format for a full corpus."""
    return publish(read_article_dump(spark, path), output_dir, "dumped_articles")


def load_gene_dumps(
    spark: SparkSession,
    gene_dump_dir: str,
    link_dump_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the gene catalog and all paper lists from bulk XML files instead of fetch logs.

    Within each folder, the last record per gene is kept (ordered by file name, then position), even
    if it has no links. Records without an ID are skipped, and malformed records are quarantined in
    ``damaged_genes`` and ``damaged_link_responses``. Writes the tables ``genes``,
    ``link_responses`` and ``gene_links``. Returns the links joined with gene names; a gene without
    links gets rank 0.
    """
    folder = resolve_output_folder(spark, output_dir)

    def load_dump(path: str, layout: RecordLayout, name: str) -> DataFrame:
        dump = read_dump(spark, path, layout)
        if not publish(dump.damage, folder, f"damaged_{name}").isEmpty():
            _log.warning("%s holds damaged XML; see %s/damaged_%s", path, folder, name)
        return publish(dump.current(*layout.fields).drop("source_file"), folder, name)

    genes, responses = run_concurrently(
        spark,
        lambda: load_dump(gene_dump_dir, GENE_LAYOUT, "genes"),
        lambda: load_dump(link_dump_dir, LINK_LAYOUT, "link_responses"),
    )
    undated_links = explode_links(responses).selectExpr(
        "gene_id", "paper_id", "link_rank", "CAST(NULL AS timestamp_ntz) AS linked_at"
    )
    links = publish(
        range_partition_by_gene(undated_links, "link_rank"), folder, "gene_links"
    )

    all_gene_ids = genes.select("gene_id").union(responses.select("gene_id"))
    unlinked_genes = all_gene_ids.subtract(
        links.filter("link_rank = 1").select("gene_id")
    )
    link_rows = links.drop("linked_at").union(
        unlinked_genes.selectExpr("gene_id", "NULL", "0")
    )
    enriched_links = join_lookup(link_rows, genes, ["gene_id"], "left")
    return enriched_links.select(*genes.columns, "link_rank", "paper_id")
