"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nosomine.operators.literature import filter_linked_papers
from nosomine.plans.corpus import Corpus
from nosomine.sinks.mentions import MentionCache, record_or_validate_recipe
from nosomine.sinks.tables import AppendOnlyTable, StoredTable
from nosomine.sources.tables import stream_table
from nosomine.storage import materialize, resolve_output_folder


class StreamJob(ABC):
    """Streams a corpus's input tables and maintains a result in a dedicated output folder.

    A new job on the same folder resumes from the previous job's checkpoint.

    Attributes:
        output_mode: The streaming output mode, which determines the rows in each micro-batch.
        is_stateful: Whether the source is stateful, so each batch must be computed only once.
        mines: Whether the result depends on the word tables, which then must not change.
    """

    output_mode = "append"
    is_stateful = False
    mines = True

    def __init__(
        self, corpus: Corpus, output_dir: str | None = None, files_per_batch: int = 1000
    ) -> None:
        self.corpus = corpus
        self.folder = resolve_output_folder(corpus.spark, output_dir)
        self._files_per_batch = files_per_batch
        self._tables: dict[tuple, StoredTable] = {}

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. The same batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(self, expire: bool = False, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``.

        With ``expire``, table versions superseded by a batch are deleted when the next batch
        starts, so in-flight reads must finish by then.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if expire:
                self.expire()
            self.update(
                materialize(batch_df) if self.is_stateful else batch_df, batch_id
            )

        if self.mines:
            record_or_validate_recipe(
                self.corpus.spark, self.corpus.recipe, self.folder
            )
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No files have arrived yet, so initialize the tables with an empty batch.
            self.update(self.corpus.spark.createDataFrame([], self.source().schema), -1)
            return self.result()

    def expire(self) -> None:
        """Delete superseded table versions written by this job. Call only between batches."""
        for table in self._tables.values():
            table.expire()

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.corpus.spark, self.corpus.folder, name, self._files_per_batch
        )

    def table(self, name: str, *keys: str) -> StoredTable:
        """Return a versioned table in the job's folder with the given merge keys."""
        table = StoredTable(self.corpus.spark, f"{self.folder}/{name}", keys)
        return self._tables.setdefault((name, keys), table)

    def log(self, name: str) -> AppendOnlyTable:
        """Return an append-only table in the job's folder."""
        return AppendOnlyTable(self.corpus.spark, f"{self.folder}/{name}")

    def mentions_of(self, papers: DataFrame) -> DataFrame:
        """Return mentions for static papers from the configured store, or mine and cache them."""
        if self.corpus.stored_mentions is not None:
            return filter_linked_papers(self.corpus.stored_mentions, papers)
        return MentionCache(self.log("mentions"), self.corpus.miner.mentions).mentions(
            papers
        )
