"""Persistent storage for extracted mentions, to avoid mining a paper twice."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.operators.joins import materialize_with_stats, semi_join
from nosomine.operators.miner import Transform
from nosomine.sinks.tables import AppendOnlyTable, StoredTable, publish


def write_mentions(
    mentions: DataFrame, recipe: Mapping[str, str], folder: str | None
) -> DataFrame:
    """Write ``paper_mentions``, storing the recipe (mining configuration) as column metadata."""
    mentions_with_metadata = mentions.withMetadata("mention", dict(recipe))
    return publish(
        mentions_with_metadata.sortWithinPartitions("paper_id"),
        folder,
        "paper_mentions",
    )


def read_mentions(
    spark: SparkSession, recipe: Mapping[str, str], folder: str
) -> DataFrame:
    """Read the folder's ``paper_mentions``, raising ``ValueError`` if the stored recipe differs."""
    mentions = StoredTable(spark, f"{folder}/paper_mentions").read()
    _validate_recipe(recipe, mentions.schema["mention"].metadata, folder)
    return mentions


def record_or_validate_recipe(
    spark: SparkSession, recipe: Mapping[str, str], folder: str
) -> None:
    """Record the recipe on first use of a folder; raise ``ValueError`` if a later one differs.

    This prevents a resumed job from mixing mentions mined with old and new word tables.
    """
    table = StoredTable(spark, f"{folder}/recipe")
    if table.exists():
        _validate_recipe(recipe, table.read().first().asDict(), folder)
    else:
        columns = (F.lit(value).alias(key) for key, value in recipe.items())
        table.write(spark.sql("SELECT 1").select(*columns))


class MentionCache:
    """Read-through cache of mentions for immutable papers.

    A row with a null ``mention`` marks a paper as already mined.
    """

    def __init__(self, table: AppendOnlyTable, find_mentions: Transform) -> None:
        self._table = table
        self._find_mentions = find_mentions

    def mentions(self, papers: DataFrame) -> DataFrame:
        """Return the mentions in ``papers``, mining only the papers that are not yet cached."""
        uncached_ids = requested_ids = materialize_with_stats(papers.select("paper_id"))
        if self._table.exists():
            cached_papers = semi_join(
                self._table.read().filter("mention IS NULL"), requested_ids, "paper_id"
            )
            uncached_ids = materialize_with_stats(
                requested_ids.join(cached_papers, "paper_id", "left_anti")
            )
            papers = semi_join(papers, uncached_ids, "paper_id")
        self._table.append(
            self._find_mentions(papers).unionByName(
                uncached_ids, allowMissingColumns=True
            )
        )
        return semi_join(
            self._table.read().filter("mention IS NOT NULL"), requested_ids, "paper_id"
        )


def _validate_recipe(
    recipe: Mapping[str, str], stored_recipe: Mapping[str, str], folder: str
) -> None:
    if mismatched_keys := [
        key for key, value in recipe.items() if stored_recipe.get(key) != value
    ]:
        raise ValueError(
            f"The mentions in {folder} were made with other {', '.join(mismatched_keys)}"
        )
