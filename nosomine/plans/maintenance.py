"""Jobs that incrementally update stored tables and reports, and resume interrupted runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.concurrency import run_concurrently
from nosomine.operators.genes import filter_by_genes
from nosomine.operators.joins import (
    materialize_with_stats,
    semi_join,
    suffix_columns,
    ensure_parallelism,
)
from nosomine.operators.literature import (
    select_top_papers,
    deduplicate_links,
    explode_links,
    filter_resolved_links,
)
from nosomine.operators.ranking import latest_per_key
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.mentions import MentionCache, record_or_validate_recipe
from nosomine.sinks.tables import AppendOnlyTable, StoredTable
from nosomine.sources.records import PARSERS, get_valid_records
from nosomine.storage import materialize, resolve_output_folder


def papers_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert fetched and revised articles into the papers table, initialized from the snapshot."""
    corpus = Corpus(spark, data_dir, settings)
    return IncrementalStore(
        corpus, resolve_output_folder(spark, output_dir)
    ).upsert_papers(corpus.fetched_papers)


def links_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replace the stored links of every gene for which a newer list was fetched."""
    corpus = Corpus(spark, data_dir, settings)
    responses = materialize(corpus.link_responses)
    return IncrementalStore(
        corpus, resolve_output_folder(spark, output_dir)
    ).replace_links(responses)


def incremental_report_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge fetched records into the stored corpus and recompute only the affected genes."""
    return IncrementalStore(
        Corpus(spark, data_dir, settings), resolve_output_folder(spark, output_dir)
    ).refresh()


def batched_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the report for the requested genes in monthly batches, skipping completed months."""
    return BatchRun(
        Corpus(spark, data_dir, settings), resolve_output_folder(spark, output_dir)
    ).complete()


def resumed_gene_batch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure during a batched report, then recover with a new run.

    The first run completes one month, then stops after writing the next month's rows but before
    checkpointing it.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    interrupted_run = BatchRun(corpus, folder)
    for batch_index, month in enumerate(interrupted_run.pending[:2]):
        interrupted_run.write_rows(month)
        if batch_index == 0:
            interrupted_run.record_finished(month)
    return BatchRun(corpus, folder).complete()


class IncrementalStore:
    """A folder of paper, link, mention and report tables, updated incrementally from new fetches.

    Each table is initialized from the corpus snapshot on first use. Merges are idempotent, so a
    refresh interrupted at any point can be completed by rerunning it.
    """

    def __init__(self, corpus: Corpus, folder: str) -> None:
        self._corpus = corpus
        self._folder = folder
        self._papers = StoredTable(corpus.spark, f"{folder}/papers", ["paper_id"])
        self._links = StoredTable(corpus.spark, f"{folder}/links", ["gene_id"])
        self._mentions = StoredTable(corpus.spark, f"{folder}/mentions", ["paper_id"])
        self._report = StoredTable(
            corpus.spark, f"{folder}/current_report", ["gene_id"]
        )

    def upsert_papers(self, articles: DataFrame) -> DataFrame:
        """Upsert articles by id; return all papers with the ``outcome`` of their latest merge."""
        if not self._papers.exists():
            self._papers.write(
                self._corpus.papers.selectExpr("*", "'unchanged' AS outcome")
            )
        existing_papers = self._papers.lookup(articles)
        previous_text = existing_papers.selectExpr(
            "paper_id", "struct(title, abstract) AS before"
        )
        changes = articles.join(previous_text, "paper_id", "left").selectExpr(
            "paper_id",
            "title",
            "abstract",
            """CASE WHEN before IS NULL THEN 'inserted'
                    WHEN before = struct(title, abstract) THEN 'unchanged'
                    ELSE 'updated'
               END AS outcome""",
        )
        self._papers.merge(changes)
        return self._papers.read()

    def replace_links(self, responses: DataFrame) -> DataFrame:
        """Overwrite the links of each gene in ``responses``; return all links with ``origin``."""
        if not self._links.exists():
            snapshot = deduplicate_links(self._corpus.links)
            self._links.write(snapshot.selectExpr("*", "'snapshot' AS origin"))
        fetched = deduplicate_links(explode_links(responses)).selectExpr(
            "*", "'response' AS origin"
        )
        self._links.merge(fetched, cleared=responses)
        return self._links.read()

    def refresh(self) -> DataFrame:
        """Apply new records from the corpus's fetch logs and return the full report.

        Each row stores the id of the last update that affected it, and ``refreshed`` is true if it
        matches the current update. The id is derived from the update's records, so reapplying an
        update is idempotent.
        """
        corpus, spark = self._corpus, self._corpus.spark
        record_or_validate_recipe(spark, corpus.recipe, self._folder)
        # The initial report reads only the snapshot, so it can run concurrently with the merges.
        _, (article_feed, link_feed, mentions, affected_genes) = run_concurrently(
            spark, self._start_report, self._merge_fetches
        )
        self._mentions.merge(mentions, article_feed.pending)

        update_id = F.lit(f"{article_feed.digest}-{link_feed.digest}")
        papers = self._papers.read()
        links = self._links.read()
        unaffected_rows = self._report.read().join(
            affected_genes, "gene_id", "left_anti"
        )
        stale_genes = corpus.requested_genes.join(
            unaffected_rows, "gene_id", "left_anti"
        )
        lookup_mentions = self._mentions.lookup
        study = Study(
            corpus,
            stale_genes,
            links=links,
            papers=papers,
            find_mentions=lookup_mentions,
        )
        gene_updates = affected_genes.withColumn("last_update", update_id)
        self._report.merge(study.report.join(gene_updates, "gene_id", "left"))
        run_concurrently(spark, article_feed.record_applied, link_feed.record_applied)
        is_refreshed = update_id.eqNullSafe(F.col("last_update"))
        return (
            self._report.read()
            .withColumn("refreshed", is_refreshed)
            .drop("last_update")
        )

    def _start_report(self) -> None:
        """Initialize the mentions and report tables from the snapshot on first use."""
        corpus = self._corpus
        if not self._report.exists():
            study = Study(
                corpus, corpus.requested_genes, find_mentions=self._mentions.lookup
            )
            run_concurrently(
                corpus.spark,
                lambda: self._mentions.write(corpus.mentions),
                lambda: study.slots,
            )
            self._report.write(
                study.report.selectExpr("*", "string(NULL) AS last_update")
            )

    def _merge_fetches(self) -> tuple["Feed", "Feed", DataFrame, DataFrame]:
        """Merge new articles and links; return both feeds, the new mentions and affected genes."""
        corpus = self._corpus
        article_feed, link_feed = run_concurrently(
            corpus.spark,
            lambda: Feed(
                corpus, self._folder, "article", "paper_id", "title", "abstract"
            ),
            lambda: Feed(corpus, self._folder, "link", "gene_id", "paper_ids"),
        )
        articles = article_feed.pending
        responses = link_feed.pending
        _, mentions, affected_genes = run_concurrently(
            corpus.spark,
            lambda: self.upsert_papers(articles),
            lambda: materialize(corpus.miner.mentions(articles)),
            lambda: self._affected(self.replace_links(responses), articles, responses),
        )
        return article_feed, link_feed, mentions, affected_genes

    def _affected(
        self, links: DataFrame, articles: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Return the genes with a new link list or a new article among their selected papers."""
        linked_genes = materialize(
            filter_resolved_links(links, articles).select("gene_id").distinct()
        )
        top_links = select_top_papers(
            filter_by_genes(links, linked_genes), self._corpus.settings.max_papers
        )
        affected_by_articles = filter_resolved_links(top_links, articles).select(
            "gene_id"
        )
        return materialize(
            affected_by_articles.union(responses.select("gene_id")).distinct()
        )


class Feed:
    """An incremental reader for a fetch log that tracks applied fetches in a checkpoint table.

    A fetch is identified by ``record_id`` and ``fetched_at``. Only these columns are compared with
    the checkpoint, so the bodies of applied records are not shuffled or parsed again.

    Attributes:
        unseen: The unparsed records that have not been checkpointed.
        pending: The latest valid unseen record per key, unless a newer version has been applied.
        digest: A combined hash of all fetches in the log.
    """

    def __init__(
        self, corpus: Corpus, folder: str, name: str, key: str, *content: str
    ) -> None:
        self._key = key
        self._ledger = AppendOnlyTable(corpus.spark, f"{folder}/seen_{name}s")
        self._versions = StoredTable(corpus.spark, f"{folder}/applied_{name}s", [key])
        self.unseen = fetch_log = corpus.table(f"{name}_records")
        self._fetches = fetch_log.select("record_id", "fetched_at")
        (self.digest,) = self._fetches.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(*)), 0))"
        ).first()
        if self._ledger.exists():
            self._fetches = materialize_with_stats(
                self._fetches.subtract(self._ledger.read())
            )
            self.unseen = semi_join(fetch_log, self._fetches, "record_id")

        parsed = PARSERS[name](ensure_parallelism(self.unseen, "record_id"))
        latest = latest_per_key(get_valid_records(parsed), key)
        version_expr = "struct(fetched_at, record_id) AS version"
        self.pending = latest = materialize(
            latest.selectExpr(key, *content, version_expr)
        )
        if self._versions.exists():
            applied = suffix_columns(self._versions.lookup(latest), "applied")
            is_outdated = F.expr(
                f"{key} = {key}_applied AND version <= version_applied"
            )
            self.pending = materialize(latest.join(applied, is_outdated, "left_anti"))

    def record_applied(self) -> None:
        """Checkpoint the new records. Call only after all derived data has been written."""
        self._versions.merge(self.pending.select(self._key, "version"))
        self._ledger.append(self._fetches)


class BatchRun:
    """A resumable report run that batches all requested genes by the month of their first request.

    Each month is checkpointed after its rows are written. A month without a checkpoint is
    recomputed from scratch, overwriting any output from an interrupted run. Completed months are
    never reprocessed, so only run this on months whose requests have all arrived.

    Attributes:
        pending: The months that had no checkpoint when the run started, oldest first.
    """

    def __init__(self, corpus: Corpus, folder: str) -> None:
        spark = corpus.spark
        self._corpus = corpus
        self._rows = StoredTable(spark, f"{folder}/batched_report", ["batch_month"])
        self._ledger = StoredTable(spark, f"{folder}/finished_batches")
        record_or_validate_recipe(spark, corpus.recipe, folder)
        cache_table = AppendOnlyTable(spark, f"{folder}/batch_mentions")
        self._mentions = MentionCache(cache_table, corpus.miner.mentions)
        self._genes = materialize(
            corpus.table("gene_requests")
            .filter("gene_id IS NOT NULL")
            .groupBy("gene_id")
            .agg(F.expr("trunc(date(min(requested_at)), 'month') AS batch_month"))
        )
        completed_batches = (
            dict(self._ledger.read().collect()) if self._ledger.exists() else {}
        )
        months = [
            month for (month,) in self._genes.select("batch_month").distinct().collect()
        ]
        self.pending: list[date] = sorted(set(months) - set(completed_batches))
        self._run_no = max(completed_batches.values(), default=0) + 1

    def write_rows(self, month: date) -> None:
        """Compute and write the report rows for one month's genes."""
        genes = self._genes.filter(f"batch_month = DATE '{month}'")
        study = Study(self._corpus, genes, find_mentions=self._mentions.mentions)
        self._rows.merge(study.report.selectExpr("*", *self._stamp(month)))

    def record_finished(self, month: date) -> None:
        """Checkpoint a completed month so that later runs skip it."""
        entry = self._corpus.spark.sql(f"SELECT {', '.join(self._stamp(month))}")
        self._ledger.write(
            self._ledger.read().union(entry) if self._ledger.exists() else entry
        )

    def complete(self) -> DataFrame:
        """Process all pending months and return the full stored report."""
        for month in self.pending:
            self.write_rows(month)
            self.record_finished(month)
        if not self._rows.exists():
            self.write_rows(date.max)
        return self._rows.read()

    def _stamp(self, month: date) -> tuple[str, str]:
        return f"DATE '{month}' AS batch_month", f"{self._run_no} AS run_no"
