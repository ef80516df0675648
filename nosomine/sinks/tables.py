"""Result tables stored as immutable Parquet folders.

A folder is committed once Spark writes its ``_SUCCESS`` marker, so a failed job leaves the table
unchanged and readers are isolated from later writes. Each table supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nosomine.operators.joins import (
    join_lookup,
    materialize_with_stats,
    get_max_row_count,
)
from nosomine.storage import (
    glob_paths,
    materialize,
    resolve_output_folder,
    delete_folder,
)

_log = logging.getLogger(__name__)


class StoredTable:
    """A table stored as numbered full snapshots. Reads use the latest committed version.

    Args:
        spark: The session used to read the table.
        path: The table's root folder.
        keys: Non-null merge key columns. Keys do not have to be unique.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._written: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(_list_complete_folders(self._spark, self._path))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = _list_complete_folders(self._spark, self._path, required=True)[-1]
        if version in self._written:
            return self._spark.read.schema(self._written[version]).parquet(
                self._folder(version)
            )
        return self._spark.read.parquet(self._folder(version))

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new full snapshot and return a DataFrame that reads from it."""
        version_paths = glob_paths(self._spark, f"{self._path}/{'[0-9]' * 9}*")
        version = f"{int(version_paths[-1].rsplit('/', 1)[1][:9]) + 1 if version_paths else 1:09d}"
        written_df = _write_folder(rows, self._folder(version))
        self._written[version] = rows.schema
        return written_df

    def merge(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all rows per key, and delete keys found only in ``cleared``.

        Unchanged rows are copied to the next version, so prefer a few large merges. Returns
        ``rows`` materialized. Merges are idempotent and therefore safe to retry.
        """
        if not self.exists():
            return self.write(rows)
        rows = materialize(rows)
        keys = rows.select(*self._keys)
        keys = keys if cleared is None else keys.union(cleared.select(*self._keys))
        if get_max_row_count(keys := materialize_with_stats(keys.distinct())):
            self.write(self._joined(keys, "left_anti").unionByName(rows))
        return rows

    def lookup(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``df`` on ``keys`` (by default, the merge keys)."""
        return self._joined(
            materialize_with_stats(df.select(*(keys or self._keys)).distinct()),
            "left_semi",
        )

    def replaced(self) -> list[str]:
        """List superseded version folders, which can be deleted once in-flight reads finish."""
        return [
            self._folder(version)
            for version in _list_complete_folders(self._spark, self._path)[:-1]
        ]

    def expire(self) -> None:
        """Delete superseded versions, but only those written by this instance."""
        for folder in set(self.replaced()) & set(map(self._folder, self._written)):
            delete_folder(self._spark, folder)

    def _joined(self, keys: DataFrame, how: str) -> DataFrame:
        current_df = self.read()
        return join_lookup(current_df, keys, keys.columns, how, is_scan=True).select(
            *current_df.columns
        )

    def _folder(self, version: str) -> str:
        return f"{self._path}/{version}"


class AppendOnlyTable:
    """An append-only table with one folder per batch. Reads include all committed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def exists(self) -> bool:
        """Return whether the table has a committed batch."""
        return bool(_list_complete_folders(self._spark, self._path))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        folder_names = _list_complete_folders(self._spark, self._path, required=True)
        return self._spark.read.parquet(
            *(f"{self._path}/{name}" for name in folder_names)
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping the write if ``batch_id`` has already been committed."""
        prefix = "rows-" if batch_id is None else f"batch-{batch_id}-"
        if batch_id is None or not _list_complete_folders(
            self._spark, self._path, prefix
        ):
            _write_folder(rows, f"{self._path}/{prefix}{uuid.uuid4().hex}")


def publish(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write rows to the table ``name`` in an output folder and return the written table."""
    spark = rows.sparkSession
    return StoredTable(spark, f"{resolve_output_folder(spark, folder)}/{name}").write(
        rows
    )


def write_metrics(metrics_df: DataFrame, folder: str, name: str) -> None:
    """Write a small metrics DataFrame to the table ``name`` and log each row."""
    for row in publish(metrics_df, folder, name).collect():
        _log.info("%s: %s", name, row.asDict())


def _write_folder(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _list_complete_folders(
    spark: SparkSession, path: str, prefix: str = "", required: bool = False
) -> list[str]:
    markers = glob_paths(spark, f"{path}/{prefix}*/_SUCCESS")
    if required and not markers:
        raise FileNotFoundError(f"No table has been written to {path}")
    return [marker.split("/")[-2] for marker in markers]
