"""Structured Streaming jobs that process incoming papers and articles."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.joins import join_by_paper, ensure_parallelism
from nosomine.operators.ranking import latest_per_key
from nosomine.operators.text import select_paper_fields
from nosomine.sinks.tables import StoredTable
from nosomine.sources.records import (
    keep_rejected_bodies,
    parse_articles,
    get_rejected_records,
    get_valid_records,
)
from nosomine.storage import materialize
from nosomine.streaming.job import StreamJob


class ArticleMentionsJob(StreamJob):
    """Upsert the mentions from each article's latest version. Invalid records go to ``quarantine``.

    A paper's version and its mentions are replaced in a single write, so they stay consistent.
    """

    @cached_property
    def _mentions(self) -> StoredTable:
        return self.table("article_mentions", "paper_id")

    def source(self) -> DataFrame:
        return self.stream("article_records")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_articles(ensure_parallelism(batch, "record_id")).drop("sections")
        parsed = materialize(keep_rejected_bodies(parsed))
        self.log("quarantine").append(get_rejected_records(parsed), batch_id)

        articles = latest_per_key(get_valid_records(parsed), "paper_id")
        if self._mentions.exists():
            stored_versions = self._mentions.lookup(articles).selectExpr(
                "paper_id AS stored_id", "struct(fetched_at, record_id) AS stored"
            )
            is_stale = F.expr(
                "paper_id = stored_id AND struct(fetched_at, record_id) <= stored"
            )
            articles = materialize(
                articles.join(stored_versions, is_stale, "left_anti")
            )
        versions = articles.select("paper_id", "fetched_at", "record_id")
        self._mentions.merge(
            join_by_paper(versions, self.corpus.miner.mentions(articles), "left")
        )

    def result(self) -> DataFrame:
        mentions = self._mentions.read().filter("mention IS NOT NULL")
        return mentions.select(
            "paper_id", "label", "start_word", "mention", "record_id"
        )


class WeeklyDiseasesJob(StreamJob):
    """Count papers and mentions per disease and ``loaded_at`` week, including late-arriving papers.

    Each total stores the ID of the last batch that updated it, so batch replays are idempotent.
    """

    is_stateful = True

    @cached_property
    def _totals(self) -> StoredTable:
        return self.table("weekly_diseases", "week_start", "disease")

    def source(self) -> DataFrame:
        week = F.expr("trunc(date(loaded_at), 'week')")
        papers = select_paper_fields(
            self.stream("papers").withColumn("week_start", week), "week_start"
        )
        return papers.dropDuplicates(["paper_id"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            join_by_paper(
                self.corpus.diseases_in(batch), batch.select("paper_id", "week_start")
            )
            .groupBy("week_start", "disease")
            .agg(
                F.expr("count(*) AS n_papers"), F.expr("sum(n_mentions) AS n_mentions")
            )
        )
        if self._totals.exists():
            totals = self._plus_stored(materialize(totals), batch_id)
        self._totals.merge(totals.selectExpr("*", f"{batch_id}L AS last_batch"))

    def result(self) -> DataFrame:
        return self._totals.read().drop("last_batch")

    def _plus_stored(self, batch_totals: DataFrame, batch_id: int) -> DataFrame:
        join_keys = ["week_start", "disease"]
        stored = self._totals.lookup(batch_totals).selectExpr(
            *join_keys, "struct(*) AS stored"
        )
        return (
            batch_totals.join(stored, join_keys, "left")
            .filter(f"stored IS NULL OR stored.last_batch < {batch_id}")
            .selectExpr(
                *join_keys,
                "n_papers + coalesce(stored.n_papers, 0) AS n_papers",
                "n_mentions + coalesce(stored.n_mentions, 0) AS n_mentions",
            )
        )


class FreshGenePapersJob(StreamJob):
    """Emit papers that were linked to a gene within ``max_gap_hours`` of their load time.

    Either side may arrive first and is buffered in the stream-stream join state. Each paper's
    links are salted across several join keys, and the paper is replicated for every salt value.
    """

    is_stateful = True
    mines = False
    max_gap_hours = 720

    # Number of salt values. State is keyed by salt, so do not change this for an existing output.
    n_slices = 8

    def source(self) -> DataFrame:
        links = (
            self.stream("gene_links").filter("linked_at IS NOT NULL").drop("link_rank")
        )
        links = links.selectExpr(
            "*", f"pmod(hash(gene_id, linked_at), {self.n_slices}) AS slice"
        )
        papers = (
            self.stream("papers")
            .selectExpr("paper_id", "coalesce(title, '') AS title", "loaded_at")
            .dropDuplicates(["paper_id"])
            .selectExpr("*", f"explode(sequence(0, {self.n_slices - 1})) AS slice")
        )
        is_fresh = f"abs(linked_at - loaded_at) <= INTERVAL {self.max_gap_hours} HOURS"
        return links.join(papers, ["paper_id", "slice"]).filter(is_fresh)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.log("announcements").append(_earliest_links(batch), batch_id)

    def result(self) -> DataFrame:
        """Return deduplicated gene-paper pairs, since a later batch can log a pair again."""
        return _earliest_links(self.log("announcements").read())


def _earliest_links(pairs: DataFrame) -> DataFrame:
    earliest = pairs.groupBy("gene_id", "paper_id", "title").agg(
        F.expr("min(linked_at) AS first")
    )
    return earliest.selectExpr("gene_id", "paper_id", "first AS linked_at", "title")
