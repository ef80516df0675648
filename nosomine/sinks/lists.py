"""Read and write disease lists as CSV files, one per gene and kind.

On a mounted file system, tasks read and write ``FOLDER/KIND/gene-ID.csv`` directly. File names
and contents are deterministic, so task retries are idempotent.

Other storage is accessed only through Spark, using its connectors and credentials. Spark's writer
creates one partition directory per list, ``FOLDER/run-NUMBER/kind=KIND/gene_id=ID``. The current
version of a list is in the latest completed run that contains it.
"""

import csv
import io
import os
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nosomine.operators.joins import fan_out
from nosomine.storage import glob_paths, qualify_path

HEADER = "DiseaseName"
LIST_KINDS = ("candidates", "matches")

_FILES_PER_BATCH = 1000


def write_lists(lists: DataFrame, genes: DataFrame, folder: str) -> None:
    """Overwrite both list files for each gene in ``genes``, leaving other genes' files unchanged.

    ``lists`` has ``gene_id``, ``kind``, ``ord`` and ``disease``. Empty lists are written as
    header-only files to clear stale rows from earlier runs. The paper limit bounds list length.
    """
    # Add a placeholder row for each requested list, so that an empty list still forms a group.
    placeholders = genes.select(
        "gene_id", F.explode(F.lit(list(LIST_KINDS))).alias("kind")
    )
    sorted_diseases_expr = "sort_array(collect_list(struct(ord, disease))).disease"
    files = (
        fan_out(
            lists.unionByName(placeholders, allowMissingColumns=True), "gene_id", "kind"
        )
        .groupBy("gene_id", "kind")
        .agg(
            F.expr(f"array_compact({sorted_diseases_expr})"),
            F.expr("bool_or(ord IS NULL) AS is_wanted"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
        .toDF("gene_id", "kind", "entries")
    )
    root = qualify_path(lists.sparkSession, folder)
    if root.startswith("file:"):
        files.foreachPartition(partial(_write_files, root.removeprefix("file:")))
    else:
        _write_run(files, root)


def read_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lists in a folder, with ``ord`` as the 1-based line number after the header."""
    success_markers = glob_paths(spark, f"{folder}/run-*/_SUCCESS")
    files = (
        _read_latest_run_files(spark, success_markers)
        if success_markers
        else _read_plain_files(spark, folder)
    )
    return (
        files.selectExpr(
            "*", r"posexplode(split(string(content), '\n')) AS (ord, line)"
        )
        .filter("ord > 0 AND line != ''")
        .selectExpr(
            "gene_id",
            "kind",
            "ord",
            """from_csv(line, 'disease string', map('escape', '"')).disease AS disease""",
        )
    )


def _read_plain_files(spark: SparkSession, folder: str) -> DataFrame:
    kind_folders = glob_paths(spark, f"{folder}/{{{','.join(LIST_KINDS)}}}")
    if qualify_path(spark, folder).startswith("file:"):
        # Spark's reader would inspect each file on the driver and launch one task per 32 files.
        paths = pa.array(
            [path.removeprefix("file:") for path in kind_folders], pa.string()
        )
        file_paths = spark.createDataFrame(pa.table({"path": paths})).mapInArrow(
            _list_files, "path string"
        )
        files = fan_out(file_paths, "path").mapInArrow(
            _read_files, "path string, content binary"
        )
    else:
        files = spark.read.load(
            kind_folders, format="binaryFile", pathGlobFilter="gene-*.csv"
        )
    return files.selectExpr(
        r"url_decode(regexp_extract(path, r'/gene-([^/]*)\.csv$')) AS gene_id",
        "element_at(split(path, '/'), -2) AS kind",
        "content",
    )


def _read_latest_run_files(
    spark: SparkSession, success_markers: list[str]
) -> DataFrame:
    run_folders = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
    escaped_id_expr = "replace(regexp_extract(path, '.*/gene_id=([^/]*)/'), '+', '%2B')"
    return (
        spark.read.load(run_folders, format="binaryFile", recursiveFileLookup=True)
        .groupBy(
            F.expr(f"url_decode({escaped_id_expr}) AS gene_id"),
            F.expr("regexp_extract(path, '.*/kind=([^/]*)/') AS kind"),
        )
        .agg(F.expr("max_by(content, path) AS content"))
    )


def _list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        with os.scandir(folder) as entries:
            csv_entries = (
                entry for entry in entries if fnmatchcase(entry.name, "gene-*.csv")
            )
            for paths in batched(
                (csv_entry.path for csv_entry in csv_entries if csv_entry.is_file()),
                _FILES_PER_BATCH,
            ):
                yield pa.record_batch({"path": paths})


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_bytes(path: str) -> bytes:
        with open(path, "rb", buffering=0) as file:
            return file.read()

    for batch in batches:
        for paths in batched(batch["path"].to_pylist(), _FILES_PER_BATCH):
            yield pa.record_batch(
                {"path": paths, "content": list(map(read_bytes, paths))}
            )


def _write_files(folder: str, files: Iterator[Row]) -> None:
    for kind in LIST_KINDS:
        Path(folder, kind).mkdir(parents=True, exist_ok=True)
    # Write to a hidden temp file and rename it atomically, so readers never see a partial list.
    temp_name = f".{uuid.uuid4().hex}"
    for gene_id, kind, entries in files:
        with open(f"{folder}/{kind}/{temp_name}", "wb") as file:
            file.write(_to_csv_bytes(entries))
        os.replace(file.name, f"{folder}/{kind}/gene-{quote(gene_id, safe='')}.csv")


def _write_run(files: DataFrame, folder: str) -> None:
    existing_runs = glob_paths(files.sparkSession, f"{folder}/run-*")
    run_number = int(existing_runs[-1].rsplit("-", 1)[1]) + 1 if existing_runs else 1
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    lines = F.transform(
        "entries", lambda entry: F.to_csv(F.struct(entry.alias(HEADER)), csv_options)
    )
    file_contents = files.select(
        "kind", "gene_id", F.concat_ws("\n", F.lit(HEADER), lines)
    )
    writer = file_contents.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.partitionBy("kind", "gene_id").text(f"{folder}/run-{run_number:09d}")


def _to_csv_bytes(entries: Iterable[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [entry] for entry in (HEADER, *entries)
    )
    return buffer.getvalue().encode()
