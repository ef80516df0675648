"""The main pipeline, from gene-paper links to per-gene disease lists and precision."""

from pyspark.sql import DataFrame

from nosomine.concurrency import locked_cached_property, run_concurrently
from nosomine.operators import candidates, literature
from nosomine.operators.genes import filter_by_genes
from nosomine.operators.joins import materialize_with_stats, filter_with_stats
from nosomine.operators.matching import curated_names, fuzzy_semi_join, fuzzy_join
from nosomine.operators.miner import Transform
from nosomine.plans.corpus import Corpus
from nosomine.storage import materialize


class Study:
    """The stages of one pipeline run. Each is computed lazily and at most once.

    Independent inputs of a stage are computed concurrently. For those that may be broadcast
    later, size statistics are collected during materialization.

    Args:
        corpus: The inputs and settings.
        genes: Distinct ``gene_id`` values to report on; only those in the catalog are mined. By
            default every gene with links is mined, and there is no report.
        links: Overrides the corpus's links.
        papers: Overrides the corpus's papers.
        find_mentions: Extracts disease mentions from papers, overriding the lexicon miner.
    """

    def __init__(
        self,
        corpus: Corpus,
        genes: DataFrame | None = None,
        *,
        links: DataFrame | None = None,
        papers: DataFrame | None = None,
        find_mentions: Transform | None = None,
    ) -> None:
        self.corpus = corpus
        self._requested = genes
        self._links = corpus.links if links is None else links
        self._papers = papers
        self._find_mentions = find_mentions

    @locked_cached_property
    def genes(self) -> DataFrame:
        """The requested gene ids with their ``symbol``, which is null for an unknown id."""
        if self._requested is None:
            raise ValueError("Only a study of requested genes has a report")
        symbols = self.corpus.catalog.select("gene_id", "symbol")
        return materialize_with_stats(
            self._requested.select("gene_id").join(symbols, "gene_id", "left")
        )

    @locked_cached_property
    def known_genes(self) -> DataFrame:
        """The requested genes that are in the catalog."""
        return filter_with_stats(self.genes, "symbol IS NOT NULL")

    @locked_cached_property
    def slots(self) -> DataFrame:
        """The top-ranked paper links for each gene, up to ``max_papers``."""
        links = self._of_studied_genes(
            self._links.select("gene_id", "paper_id", "link_rank")
        )
        return materialize_with_stats(
            literature.select_top_papers(links, self.corpus.settings.max_papers)
        )

    @locked_cached_property
    def resolved_slots(self) -> DataFrame:
        """The slots that reference an existing paper."""
        existing_paper_ids = materialize_with_stats(
            literature.filter_linked_papers(self._paper_ids, self.slots)
        )
        return literature.filter_resolved_links(self.slots, existing_paper_ids)

    @locked_cached_property
    def mined_genes(self) -> DataFrame:
        """The genes with at least one paper to mine. May contain duplicates."""
        return literature.genes_with_papers(self.slots, self._paper_ids)

    @locked_cached_property
    def chosen_papers(self) -> DataFrame:
        """The distinct papers selected for mining."""
        papers, slots = run_concurrently(
            self.corpus.spark,
            lambda: self.corpus.papers if self._papers is None else self._papers,
            lambda: self.slots,
        )
        return literature.filter_linked_papers(papers, slots)

    @locked_cached_property
    def gene_mentions(self) -> DataFrame:
        """Every disease mention in each gene's papers."""
        has_no_overrides = self._papers is None and self._find_mentions is None
        if has_no_overrides and self.corpus.stored_mentions is not None:
            linked_mentions = literature.filter_linked_papers(
                self.corpus.stored_mentions, self.slots
            )
            return candidates.join_gene_mentions(
                self.slots, materialize_with_stats(linked_mentions)
            )
        papers, find_mentions = run_concurrently(
            self.corpus.spark,
            lambda: self.chosen_papers,
            lambda: self._find_mentions or self.corpus.miner.mentions,
        )
        return candidates.join_gene_mentions(
            self.slots, materialize_with_stats(find_mentions(papers))
        )

    @locked_cached_property
    def candidates(self) -> DataFrame:
        """Each gene's list of mined diseases."""
        mentions, generic_terms = run_concurrently(
            self.corpus.spark,
            lambda: self.gene_mentions,
            lambda: self.corpus.generic_terms,
        )
        distinct = self.corpus.settings.distinct_candidates
        return materialize(
            candidates.build_candidate_lists(mentions, generic_terms, distinct)
        )

    @locked_cached_property
    def findings(self) -> DataFrame:
        """The distinct pairs of ``gene_id`` and mined ``disease``."""
        return self.candidates.select("gene_id", "disease").distinct()

    @locked_cached_property
    def curated_names(self) -> DataFrame:
        """The distinct curated disease names for the genes in this study."""
        if self._requested is None:
            return self.corpus.curated_names
        claims = self.corpus.curated.select("gene_id", "disease_name")
        return materialize(curated_names(self._of_studied_genes(claims)))

    @locked_cached_property
    def scores(self) -> DataFrame:
        """The fuzzy score of each finding against every curated name of its gene."""
        findings, names = run_concurrently(
            self.corpus.spark, lambda: self.findings, lambda: self.curated_names
        )
        return fuzzy_join(findings, names, ["gene_id"])

    @locked_cached_property
    def confirmations(self) -> DataFrame:
        """Each candidate paired with every curated name of its gene that meets the threshold."""
        entries, names = run_concurrently(
            self.corpus.spark, lambda: self.candidates, lambda: self.curated_names
        )
        return fuzzy_join(
            entries, names, ["gene_id"], threshold=self.corpus.settings.threshold
        )

    @locked_cached_property
    def matches(self) -> DataFrame:
        """Each gene's deduplicated list of candidates that match a curated name."""
        entries, names = run_concurrently(
            self.corpus.spark, lambda: self.candidates, lambda: self.curated_names
        )
        matched_entries = fuzzy_semi_join(
            entries, names, ["gene_id"], self.corpus.settings.threshold
        )
        return materialize(candidates.deduplicate_entries(matched_entries))

    @locked_cached_property
    def lists(self) -> DataFrame:
        """The union of candidates and matches, distinguished by ``kind``."""
        return candidates.union_lists(self.candidates, self.matches)

    @locked_cached_property
    def report(self) -> DataFrame:
        """The summary report, with one row per requested gene id."""
        lists = self.lists
        return candidates.build_gene_report(self.genes, self.mined_genes, lists)

    @property
    def _paper_ids(self) -> DataFrame:
        return (
            self.corpus.paper_ids
            if self._papers is None
            else self._papers.select("paper_id")
        )

    def _of_studied_genes(self, df: DataFrame) -> DataFrame:
        return df if self._requested is None else filter_by_genes(df, self.known_genes)
