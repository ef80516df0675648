"""Single-gene lookups served from a store that is precomputed for all genes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.concurrency import run_concurrently
from nosomine.operators import candidates
from nosomine.operators.entities import GenericTermFilter
from nosomine.operators.genes import range_partition_by_gene
from nosomine.operators.joins import join_lookup
from nosomine.operators.literature import deduplicate_links
from nosomine.operators.matching import curated_names, fuzzy_semi_join
from nosomine.operators.terms import compute_term_weights
from nosomine.operators.text import WordLists
from nosomine.plans.corpus import Corpus
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.lists import write_lists
from nosomine.sinks.mentions import read_mentions, write_mentions
from nosomine.sinks.tables import StoredTable, publish
from nosomine.storage import materialize, resolve_output_folder


def prepare_store(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine all papers once, write the tables needed for gene lookups, and return the catalog.

    Each table is sorted by its key, so a lookup reads only the matching row groups. Other jobs can
    use the same folder as their store.
    """
    corpus = Corpus(spark, data_dir, settings)

    def publish_by_gene(df: DataFrame, name: str, *sort_cols: str) -> DataFrame:
        return publish(
            range_partition_by_gene(materialize(df), *sort_cols), output_dir, name
        )

    def store_links() -> None:
        existing_papers = materialize(
            corpus.papers.selectExpr("paper_id", "true AS is_present")
        )
        links = join_lookup(
            deduplicate_links(corpus.links), existing_papers, ["paper_id"], "left"
        )
        publish_by_gene(links, "ranked_links", "link_rank", "paper_id")

    def store_mentions() -> None:
        mentions = materialize(corpus.miner.mentions(corpus.papers))
        write_mentions(
            mentions.repartitionByRange("paper_id"), corpus.recipe, output_dir
        )

    stop_words = corpus.table("word_lists").filter("kind = 'stop'")
    catalog, *_ = run_concurrently(
        spark,
        lambda: publish_by_gene(corpus.catalog, "genes"),
        lambda: publish_by_gene(
            curated_names(corpus.curated), "curated_names", "disease_name"
        ),
        lambda: publish(corpus.table("generic_terms"), output_dir, "generic_terms"),
        lambda: publish(stop_words, output_dir, "stop_words"),
        store_links,
        store_mentions,
    )
    return catalog


def look_up_gene(
    spark: SparkSession,
    store_dir: str,
    gene_id: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    word_tables_dir: str | None = None,
) -> DataFrame:
    """Return one gene's record, candidates, matches and precision from a precomputed store.

    Does not read paper text, XML or rows for other genes. The paper limit and threshold can vary
    per lookup, but the store is rejected if it was built with different text settings, or with word
    tables that differ from those in ``word_tables_dir``. Writes the gene's CSV ``lists`` and the
    table ``term_weights``.
    """

    def read_table(name: str) -> DataFrame:
        df = StoredTable(spark, f"{store_dir}/{name}").read()
        return df.filter(F.col("gene_id") == gene_id) if "gene_id" in df.columns else df

    recipe = settings.for_text
    if word_tables_dir:
        recipe = Corpus(spark, word_tables_dir, settings).recipe
    mentions, record, links, disease_names, generic_terms, stop_words = (
        run_concurrently(
            spark,
            lambda: read_mentions(spark, recipe, store_dir),
            lambda: read_table("genes").first(),
            lambda: read_table("ranked_links")
            .orderBy("link_rank", "paper_id")
            .take(settings.max_papers),
            lambda: read_table("curated_names"),
            lambda: GenericTermFilter(read_table("generic_terms")),
            lambda: WordLists(read_table("stop_words")),
        )
    )

    top_links = links if record else []
    ranked_ids = F.lit([link.paper_id for link in top_links]).cast("array<string>")
    gene_mentions = mentions.filter(
        F.col("paper_id").isin([link.paper_id for link in top_links])
    )
    gene_mentions = gene_mentions.withColumns(
        {
            "gene_id": F.lit(gene_id),
            "slot": F.array_position(ranked_ids, F.col("paper_id")),
        }
    )
    entries = materialize(
        candidates.build_candidate_lists(
            gene_mentions, generic_terms, settings.distinct_candidates
        )
    )
    confirmed = fuzzy_semi_join(entries, disease_names, ["gene_id"], settings.threshold)
    lists = materialize(
        candidates.union_lists(entries, candidates.deduplicate_entries(confirmed))
    )

    status = "ok" if any(link.is_present for link in top_links) else "no_papers"
    metadata = {
        name: record and record[name] for name in ("symbol", "full_name", "taxonomy")
    }
    metadata = {
        "gene_id": gene_id,
        **metadata,
        "status": status if record else "unknown_gene",
    }
    gene = spark.sql("SELECT 1").select(
        *(F.lit(value).cast("string").alias(name) for name, value in metadata.items())
    )
    folder = resolve_output_folder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: write_lists(
            lists, gene.filter("symbol IS NOT NULL"), f"{folder}/lists"
        ),
        lambda: publish(
            compute_term_weights(lists, stop_words), folder, "term_weights"
        ),
    )
    return candidates.build_gene_details(gene, lists)


def single_gene_answer(
    spark: SparkSession,
    data_dir: str,
    gene_id: str = "73",
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a ``store`` in the output folder, then use it to look up one gene."""
    folder = resolve_output_folder(spark, output_dir)
    prepare_store(spark, data_dir, f"{folder}/store", settings)
    return look_up_gene(spark, f"{folder}/store", gene_id, settings, folder, data_dir)
