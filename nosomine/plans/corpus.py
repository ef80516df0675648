"""Input tables and the derived datasets that do not depend on per-gene paper selection."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.concurrency import locked_cached_property, run_concurrently
from nosomine.operators import genes
from nosomine.operators.copies import with_row_ids
from nosomine.operators.entities import GenericTermFilter, LexiconRecognizer
from nosomine.operators.evidence import aggregate_gene_evidence, with_paper_totals
from nosomine.operators.joins import (
    join_by_paper,
    materialize_with_stats,
    ensure_parallelism,
)
from nosomine.operators.literature import explode_links
from nosomine.operators.matching import curated_names
from nosomine.operators.miner import LexiconMiner, LexiconPreprocessor
from nosomine.operators.ranking import latest_per_key
from nosomine.operators.text import LexiconTagger, WordForms, WordLists, conform_papers
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.mentions import read_mentions
from nosomine.sinks.tables import StoredTable
from nosomine.sources.files import read_curated_file, read_generic_terms_file
from nosomine.sources.records import PARSERS, keep_rejected_bodies, get_valid_records
from nosomine.sources.tables import read_table, require_columns
from nosomine.storage import glob_paths, materialize

_WORD_TABLES = ("word_lists", "tag_lexicon", "entity_lexicon")


@dataclass(frozen=True)
class Corpus:
    """Lazily loaded job inputs. Only the tables a job reads need to exist.

    Attributes:
        spark: The Spark session.
        folder: Path to the folder of input tables.
        settings: Run configuration.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def table(self, name: str, declared: bool = True) -> DataFrame:
        """Read ``NAME.parquet`` as is, falling back to the versioned table ``NAME``."""
        loaded = self._loaded(name, instead_of=name)
        return (
            read_table(self.spark, self.folder, name, declared)
            if loaded is None
            else loaded
        )

    def _loaded(self, name: str, instead_of: str) -> DataFrame | None:
        """Read the versioned table ``name`` if it exists and ``{instead_of}.parquet`` does not."""
        table = StoredTable(self.spark, f"{self.folder}/{name}")
        parquet_missing = not glob_paths(
            self.spark, f"{self.folder}/{instead_of}.parquet"
        )
        return table.read() if parquet_missing and table.exists() else None

    def stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name`` from the configured store if available, else call ``compute``."""
        table = StoredTable(self.spark, f"{self.settings.store}/{name}")
        return table.read() if self.settings.store and table.exists() else compute()

    def parsed(self, feed: str) -> DataFrame:
        """Parse all records in the ``gene``, ``link`` or ``article`` fetch log."""
        return PARSERS[feed](
            ensure_parallelism(self.table(f"{feed}_records"), "record_id")
        )

    @locked_cached_property
    def papers(self) -> DataFrame:
        """Paper titles and abstracts, deduplicated by ``paper_id``."""
        return conform_papers(
            ensure_parallelism(with_row_ids(self._paper_rows), "paper_id")
        )

    @locked_cached_property
    def paper_ids(self) -> DataFrame:
        """The ``paper_id`` of every paper. May contain duplicates."""
        return self._paper_rows.selectExpr("string(paper_id) AS paper_id")

    @locked_cached_property
    def _paper_rows(self) -> DataFrame:
        df = self.table("papers", declared=False)
        require_columns(df, "The paper table", "paper_id")
        return df

    @locked_cached_property
    def paper_dates(self) -> DataFrame:
        """The ``published_on`` dates, deduplicated by ``paper_id``."""
        return (
            self.table("papers")
            .select("paper_id", "published_on")
            .dropDuplicates(["paper_id"])
        )

    @locked_cached_property
    def links(self) -> DataFrame:
        """Gene-to-paper links, including duplicates."""
        return self.table("gene_links")

    @locked_cached_property
    def requested_genes(self) -> DataFrame:
        """The distinct gene IDs requested by users."""
        return genes.get_requested_ids(self.table("gene_requests"))

    def genes_to_report(self, gene_ids: Sequence[str] | None) -> DataFrame:
        """Return ``gene_ids`` as a DataFrame, or the requested genes if it is ``None``."""
        if gene_ids is None:
            return self.requested_genes
        ids_df = self.spark.createDataFrame(
            [(gene_id,) for gene_id in gene_ids], "gene_id string"
        )
        return genes.get_requested_ids(ids_df)

    @locked_cached_property
    def gene_records(self) -> DataFrame:
        """All valid gene records."""
        return get_valid_records(self.parsed("gene"))

    @locked_cached_property
    def catalog(self) -> DataFrame:
        """Known genes and their current names, from a loaded dump, the store or the fetch log."""
        if (loaded := self._loaded("genes", instead_of="gene_records")) is not None:
            return loaded
        return self.stored_or(
            "genes", lambda: materialize(genes.catalog(self.gene_records))
        )

    @locked_cached_property
    def link_responses(self) -> DataFrame:
        """The latest fetched ``paper_ids`` list per gene, including empty lists."""
        responses = self.stored_or(
            "link_responses",
            lambda: latest_per_key(get_valid_records(self.parsed("link")), "gene_id"),
        )
        return responses.select("gene_id", "paper_ids")

    @locked_cached_property
    def articles(self) -> DataFrame:
        """The latest fetched version of each paper."""
        return latest_per_key(get_valid_records(self.parsed("article")), "paper_id")

    @locked_cached_property
    def fetched_papers(self) -> DataFrame:
        """Titles and abstracts from ``articles``, materialized for reuse."""
        columns = ["paper_id", "title", "abstract"]
        return self.stored_or("articles", lambda: materialize(self.articles[columns]))[
            columns
        ]

    @locked_cached_property
    def curated_rows(self) -> DataFrame:
        """The raw curated associations."""
        return self.table("curated_associations", declared=False)

    @locked_cached_property
    def curated(self) -> DataFrame:
        """Curated associations that have a gene and a disease name, with normalized gene IDs."""
        return genes.normalize_curated(self.curated_rows)

    def curated_with(self, *columns: str) -> DataFrame:
        """Return ``curated``, raising ``ValueError`` if it lacks any of these optional columns."""
        require_columns(self.curated, "The curated table", *columns)
        return self.curated

    @locked_cached_property
    def curated_names(self) -> DataFrame:
        """Distinct curated disease names per gene."""
        return materialize(curated_names(self.curated))

    @locked_cached_property
    def all_names(self) -> DataFrame:
        """Distinct curated ``disease_name`` values across all genes."""
        return self.curated_rows.select("disease_name").dropna().distinct()

    @locked_cached_property
    def curated_vocabulary(self) -> DataFrame:
        """Distinct (``disease_id``, ``disease_name``) pairs across all genes."""
        require_columns(self.curated_rows, "The curated table", "disease_id")
        return (
            self.curated_rows.select("disease_id", "disease_name").dropna().distinct()
        )

    @locked_cached_property
    def generic_terms(self) -> GenericTermFilter:
        """The filter for terms that are too generic to count as a disease."""
        return GenericTermFilter(self.table("generic_terms"))

    @locked_cached_property
    def sentences(self) -> DataFrame:
        """The manually annotated sentences."""
        return ensure_parallelism(self.table("annotated_sentences"), "sentence_id")

    @locked_cached_property
    def word_lists(self) -> WordLists:
        """Stop words and lemmas."""
        return WordLists(self.table("word_lists"))

    @locked_cached_property
    def reader(self) -> LexiconPreprocessor:
        """The preprocessor that extracts content words using the tag lexicon."""
        tag_lexicon = self.table("tag_lexicon")
        forms = WordForms(self.table("word_lists"), tag_lexicon)
        return LexiconPreprocessor(
            self.word_lists, LexiconTagger(tag_lexicon), self.settings, forms=forms
        )

    @locked_cached_property
    def recognizer(self) -> LexiconRecognizer:
        """The recognizer that matches phrases from the entity lexicon."""
        return LexiconRecognizer(self.table("entity_lexicon"))

    @locked_cached_property
    def miner(self) -> LexiconMiner:
        """The miner that extracts entity mentions from papers using both lexicons."""
        return LexiconMiner(
            *run_concurrently(self.spark, lambda: self.reader, lambda: self.recognizer)
        )

    @locked_cached_property
    def mentions(self) -> DataFrame:
        """Disease mentions in all papers, read from the store or recomputed on every action."""
        if self.stored_mentions is not None:
            return self.stored_mentions
        papers, miner = run_concurrently(
            self.spark, lambda: self.papers, lambda: self.miner
        )
        return miner.mentions(papers)

    @locked_cached_property
    def recipe(self) -> dict[str, str]:
        """The fingerprint of mention extraction: text settings and a digest of each word table."""
        row_hashes = (
            self.table(name).selectExpr(f"'{name}' AS name", "xxhash64(*) AS row")
            for name in _WORD_TABLES
        )
        digest = F.expr("hex(bit_xor(DISTINCT row))")
        checksums = reduce(DataFrame.union, row_hashes).groupBy("name").agg(digest)
        return (
            self.settings.for_text
            | dict.fromkeys(_WORD_TABLES, "")
            | dict(checksums.collect())
        )

    @locked_cached_property
    def stored_mentions(self) -> DataFrame | None:
        """Stored mentions for all papers, or ``None`` if no store is configured."""
        store = self.settings.store
        return read_mentions(self.spark, self.recipe, store) if store else None

    @locked_cached_property
    def all_diseases(self) -> DataFrame:
        """Non-generic diseases per paper. Not materialized, so best for jobs that read it once."""
        mentions, term_filter = run_concurrently(
            self.spark, lambda: self.mentions, lambda: self.generic_terms
        )
        return term_filter.diseases_per_paper(mentions)

    def diseases_in(self, papers: DataFrame) -> DataFrame:
        """Extract non-generic diseases and their ``n_mentions`` from the given papers."""
        mentions, term_filter = run_concurrently(
            self.spark, lambda: self.miner.mentions(papers), lambda: self.generic_terms
        )
        return term_filter.diseases_per_paper(mentions)

    @locked_cached_property
    def paper_diseases(self) -> DataFrame:
        """Non-generic diseases per paper, materialized for reuse."""
        return materialize_with_stats(self.all_diseases)

    @locked_cached_property
    def dated_diseases(self) -> DataFrame:
        """Non-generic diseases per paper, with ``published_on``."""
        return materialize_with_stats(
            join_by_paper(self.all_diseases, self.paper_dates)
        )

    @locked_cached_property
    def evidence(self) -> DataFrame:
        """Gene-disease evidence aggregated over all linked papers, ignoring the paper limit."""
        return aggregate_gene_evidence(self.links, self.dated_diseases)

    @locked_cached_property
    def evidence_with_totals(self) -> DataFrame:
        """The evidence with total paper counts per gene and per disease."""
        return with_paper_totals(
            self.evidence, self.links, self.papers, self.dated_diseases
        )


@dataclass(frozen=True)
class RawCorpus(Corpus):
    """A corpus whose papers and links come only from the fetch logs. Each log is parsed once.

    Attributes:
        curated_file: A TSV of curated associations that overrides the input table.
        generic_terms_file: A CSV of generic terms that overrides the input table.
        quoted: Whether values in the curated file may be quoted.
    """

    curated_file: str | None = None
    generic_terms_file: str | None = None
    quoted: bool = False

    def __post_init__(self) -> None:
        if self.settings.store:
            raise ValueError(
                "A store holds the mentions of stored papers, not of fetched ones"
            )

    def parsed(self, feed: str) -> DataFrame:
        return self._parsed_logs[feed]

    @locked_cached_property
    def papers(self) -> DataFrame:
        return self.fetched_papers

    @locked_cached_property
    def paper_ids(self) -> DataFrame:
        return self.papers.select("paper_id")

    @locked_cached_property
    def links(self) -> DataFrame:
        return explode_links(self.link_responses)

    @locked_cached_property
    def curated_rows(self) -> DataFrame:
        if self.curated_file is None:
            return super().curated_rows
        return read_curated_file(self.spark, self.curated_file, self.quoted)

    @locked_cached_property
    def generic_terms(self) -> GenericTermFilter:
        if self.generic_terms_file is None:
            return super().generic_terms
        return GenericTermFilter(
            read_generic_terms_file(self.spark, self.generic_terms_file)
        )

    @locked_cached_property
    def _parsed_logs(self) -> dict[str, DataFrame]:
        parse_tasks = (partial(self._parse_once, feed) for feed in PARSERS)
        return dict(zip(PARSERS, run_concurrently(self.spark, *parse_tasks)))

    def _parse_once(self, feed: str) -> DataFrame:
        return materialize(keep_rejected_bodies(super().parsed(feed)))
