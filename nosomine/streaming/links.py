"""Streaming jobs that process incoming gene-paper links against a static corpus."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.evidence import FINDING_KEYS, filter_unconfirmed
from nosomine.operators.joins import join_lookup, materialize_with_stats
from nosomine.operators.literature import filter_linked_papers
from nosomine.operators.ranking import top_per_group
from nosomine.plans.study import Study
from nosomine.sinks.tables import StoredTable
from nosomine.storage import materialize
from nosomine.streaming.job import StreamJob


class CandidateListsJob(StreamJob):
    """Maintains each gene's candidate list, recomputing only genes with new links.

    Only a gene's selected links are kept as state: an evicted link can re-enter only with a
    better rank, which the incoming row provides.
    """

    @cached_property
    def _chosen(self) -> StoredTable:
        return self.table("chosen_links", "gene_id")

    @cached_property
    def _lists(self) -> StoredTable:
        return self.table("candidates", "gene_id")

    def source(self) -> DataFrame:
        return self.stream("gene_links").select("gene_id", "paper_id", "link_rank")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        links = (
            batch_df.unionByName(self._chosen.lookup(batch_df))
            if self._chosen.exists()
            else batch_df
        )
        study = Study(self.corpus, links=links, find_mentions=self.mentions_of)
        self._chosen.merge(study.slots.drop("slot"))
        self._lists.merge(
            study.candidates.drop("slot"), cleared=study.slots.filter("slot = 1")
        )

    def result(self) -> DataFrame:
        return self._lists.read()


class NovelAlertsJob(StreamJob):
    """Emits one alert per uncurated finding, timestamped by its second supporting paper's link.

    A streaming aggregation tracks each link's earliest timestamp, so late data with an earlier
    timestamp corrects the alert. Only findings whose links are in the batch are recomputed.
    """

    output_mode = "update"
    is_stateful = True

    @cached_property
    def _support(self) -> StoredTable:
        return self.table("support", "gene_id", "paper_id")

    @cached_property
    def _alerts(self) -> StoredTable:
        return self.table("alerts", *FINDING_KEYS)

    def source(self) -> DataFrame:
        timestamped_links = self.stream("gene_links").filter("linked_at IS NOT NULL")
        return timestamped_links.groupBy("gene_id", "paper_id").agg(
            F.expr("min(linked_at) AS linked_at")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        corpus = self.corpus
        mentions = self.mentions_of(filter_linked_papers(corpus.papers, batch_df))
        diseases = corpus.generic_terms.diseases_per_paper(mentions).drop("n_mentions")
        upserted_df = self._support.merge(
            join_lookup(batch_df, materialize_with_stats(diseases), ["paper_id"])
        )
        support = self._support.lookup(upserted_df, FINDING_KEYS)

        second_links = top_per_group(
            support, FINDING_KEYS, ["linked_at", "paper_id"], 2
        ).filter("place = 2")
        paper_counts = (
            support.groupBy(*FINDING_KEYS)
            .agg(F.expr("count(*) AS n_papers"))
            .filter("n_papers > 1")
        )
        supported_findings = materialize(
            second_links.join(paper_counts, FINDING_KEYS).selectExpr(
                *FINDING_KEYS, "paper_id", "linked_at AS alerted_at", "n_papers"
            )
        )
        self._alerts.merge(
            filter_unconfirmed(
                supported_findings, corpus.curated_names, corpus.settings.threshold
            )
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
