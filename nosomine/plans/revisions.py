"""Jobs that incrementally apply lexicon or curated table changes to stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.concurrency import run_concurrently
from nosomine.operators.audits import names_to_phrases
from nosomine.operators.candidates import deduplicate_entries
from nosomine.operators.entities import LexiconRecognizer, filter_disease_mentions
from nosomine.operators.evaluation import precision_per_gene
from nosomine.operators.evidence import FINDING_KEYS, aggregate_gene_evidence
from nosomine.operators.genes import filter_by_genes
from nosomine.operators.joins import join_by_paper, materialize_with_stats
from nosomine.operators.literature import filter_linked_papers, filter_resolved_links
from nosomine.operators.matching import curated_names, fuzzy_join
from nosomine.plans.corpus import Corpus
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import StoredTable, publish
from nosomine.storage import materialize, resolve_output_folder


def lexicon_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Add curated names to the lexicon, backfill mentions and evidence, and return the changes."""
    corpus = Corpus(spark, data_dir, settings)
    phrases = names_to_phrases(
        corpus.all_names, corpus.table("entity_lexicon"), corpus.reader
    )
    store = EvidenceStore(corpus, resolve_output_folder(spark, output_dir))
    return store.add_diseases(phrases.filter("NOT in_lexicon"))


def apply_curated_release(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the current curated release and return the candidates that gained or lost a match.

    The first run on an output folder mines and stores the candidates, so it reports no changes.
    """
    corpus = Corpus(spark, data_dir, settings)
    store = MatchStore(spark, output_dir, settings.threshold)
    if not store.exists():
        store.start(Study(corpus).candidates, corpus.curated)
    return store.apply(corpus.curated)


class EvidenceStore:
    """Versioned tables for a ``lexicon`` and the ``mentions`` and ``evidence`` derived from it.

    The content words of all papers are stored once in ``texts``, so updates skip text cleaning.
    The lexicon is written last, so an interrupted update can be completed by rerunning it.
    """

    def __init__(self, corpus: Corpus, folder: str) -> None:
        self._corpus = corpus
        self.texts = StoredTable(corpus.spark, f"{folder}/texts")
        self.lexicon = StoredTable(corpus.spark, f"{folder}/lexicon")
        self.mentions = StoredTable(corpus.spark, f"{folder}/mentions", ["paper_id"])
        self.evidence = StoredTable(corpus.spark, f"{folder}/evidence", ["gene_id"])

    def add_diseases(self, phrases: DataFrame) -> DataFrame:
        """Add each ``phrase`` as a disease, and return the findings whose counts have changed.

        Mentions are re-extracted only from papers that contain a new phrase, and evidence is
        rebuilt only for their genes. Counts can decrease, as a new name may merge with adjacent
        mentions.
        """
        corpus = self._corpus
        if not self.lexicon.exists():
            texts = self.texts.write(corpus.reader.texts(corpus.papers))
            mentions = self.mentions.write(self._mentions_in(texts, corpus.recognizer))
            self.evidence.write(self._evidence_of(corpus.links, mentions))
            self.lexicon.write(corpus.table("entity_lexicon"))
        lexicon = self.lexicon.read()
        new_entries = materialize(
            phrases.selectExpr("phrase", "'DISEASE' AS label").subtract(lexicon)
        )
        extended_lexicon = lexicon.union(new_entries)

        texts = self.texts.read()
        affected_papers = materialize_with_stats(
            LexiconRecognizer(new_entries).in_texts(texts).select("paper_id").distinct()
        )
        updated_mentions = self._mentions_in(
            filter_linked_papers(texts, affected_papers),
            LexiconRecognizer(extended_lexicon),
        )
        self.mentions.merge(updated_mentions, cleared=affected_papers)

        affected_genes = materialize_with_stats(
            filter_resolved_links(corpus.links, affected_papers)
            .select("gene_id")
            .distinct()
        )
        links = filter_by_genes(corpus.links, affected_genes)
        previous_evidence = self.evidence.lookup(affected_genes)
        self.evidence.merge(
            self._evidence_of(links, self.mentions.lookup(links)),
            cleared=affected_genes,
        )
        self.lexicon.write(extended_lexicon)
        return _diff_evidence_counts(
            previous_evidence, self.evidence.lookup(affected_genes)
        )

    def _mentions_in(
        self, texts: DataFrame, recognizer: LexiconRecognizer
    ) -> DataFrame:
        return filter_disease_mentions(
            recognizer.in_texts(texts), self._corpus.settings
        )

    def _evidence_of(self, links: DataFrame, mentions: DataFrame) -> DataFrame:
        diseases = self._corpus.generic_terms.diseases_per_paper(mentions)
        dated_diseases = materialize(join_by_paper(diseases, self._corpus.paper_dates))
        return aggregate_gene_evidence(links, dated_diseases).drop(
            "best_rank", "best_paper_id"
        )


class MatchStore:
    """Per-gene tables of ``candidates``, curated ``names``, ``matches`` and ``precision``.

    The names are written last, so an interrupted update can be completed by rerunning it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = DEFAULTS.threshold
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._threshold = threshold
        self.candidates, self.names, self.matches, self.precision = (
            StoredTable(spark, f"{folder}/{name}", ["gene_id"])
            for name in ("candidates", "release_names", "matches", "precision")
        )

    def exists(self) -> bool:
        """Return whether an initial release has been stored."""
        return self.names.exists()

    def start(self, candidates: DataFrame, claims: DataFrame) -> None:
        """Store candidate lists and match them against the initial release of normalized claims."""
        names = materialize(curated_names(claims))
        self._store_matches(self.candidates.write(candidates), names)
        self.names.write(names)

    def apply(self, claims: DataFrame) -> DataFrame:
        """Replace the release; write and return the findings that ``gained`` or ``lost`` a match.

        Each finding includes the highest-scoring name from the release it matches. Only genes
        whose set of names has changed are rescored, and no papers are read.
        """
        old_names, new_names = self.names.read(), materialize(curated_names(claims))
        changed_names = (
            old_names.union(new_names)
            .groupBy(*new_names.columns)
            .count()
            .filter("count = 1")
        )
        affected_genes = materialize(changed_names.select("gene_id").distinct())
        entries, new_names = materialize(
            self.candidates.lookup(affected_genes)
        ), filter_by_genes(new_names, affected_genes)
        new_matches, old_matches = run_concurrently(
            self._spark,
            lambda: self._store_matches(entries, new_names),
            lambda: self._confirmations(entries, self.names.lookup(affected_genes)),
        )
        changes = (
            new_matches.selectExpr("*", "'gained' AS outcome")
            .union(old_matches.selectExpr("*", "'lost'"))
            .groupBy(*FINDING_KEYS)
            .agg(
                F.expr("min(outcome) = max(outcome) AS is_change"),
                F.expr("min(struct(-score, disease_name, score, outcome)) AS best"),
            )
            .filter("is_change")
            .select(*FINDING_KEYS, "best.outcome", "best.disease_name", "best.score")
        )
        published_changes = publish(changes, self._folder, "release_changes")
        self.names.merge(new_names, cleared=affected_genes)
        return published_changes

    def _confirmations(self, entries: DataFrame, names: DataFrame) -> DataFrame:
        return materialize(
            fuzzy_join(entries, names, ["gene_id"], threshold=self._threshold)
        )

    def _store_matches(self, entries: DataFrame, names: DataFrame) -> DataFrame:
        """Replace the matches and precision of the entries' genes; return the matched pairs."""
        matched_pairs = self._confirmations(entries, names)
        matches = deduplicate_entries(matched_pairs).drop("slot")
        matches = self.matches.merge(matches, cleared=entries.filter("ord = 1"))
        self.precision.merge(precision_per_gene(entries, matches))
        return matched_pairs


def _diff_evidence_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    before, after = (
        df.selectExpr(
            *FINDING_KEYS,
            f"n_papers AS papers_{suffix}",
            f"n_mentions AS mentions_{suffix}",
        )
        for suffix, df in (("before", before), ("after", after))
    )
    return (
        before.join(after, FINDING_KEYS, "full")
        .fillna(0)
        .filter("papers_before != papers_after OR mentions_before != mentions_after")
        .select(
            *FINDING_KEYS,
            "papers_before",
            "papers_after",
            "mentions_before",
            "mentions_after",
        )
    )
