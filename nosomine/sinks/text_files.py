"""Read and write many small UTF-8 files with caller-defined names in a flat folder.

Spark's writers generate their own file names, and its readers skip names starting with ``_`` or
``.``. On a mounted file system, tasks therefore do the file I/O directly. On other stores the
data still goes through Spark, and the driver only renames the files.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from nosomine.operators.joins import fan_out
from nosomine.storage import (
    copy_file,
    list_file_names,
    glob_paths,
    resolve_output_folder,
    commit_file,
    qualify_path,
    delete_folder,
)

_SCHEMA = "file_name string, text string"

# Renames on a remote store are latency-bound, so the driver issues them concurrently.
_MAX_CONCURRENT_RENAMES = 16


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``text`` plus a newline to ``file_name``, overwriting any existing file.

    Each file is written atomically, and task retries are idempotent.
    """
    spark = files.sparkSession
    files = files.select("file_name", "text")
    root = qualify_path(spark, folder)
    if root.startswith("file:"):
        Path(root.removeprefix("file:")).mkdir(parents=True, exist_ok=True)
        files.foreachPartition(partial(_write_mounted, root.removeprefix("file:")))
        return
    staging_dir = f"{root}/_drafts-{uuid.uuid4().hex}"
    files.write.partitionBy("file_name").text(staging_dir)

    def commit_part_file(part_path: str) -> None:
        name = unquote(part_path.split("/")[-2].removeprefix("file_name="))
        commit_file(spark, part_path, f"{root}/{name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                commit_part_file, glob_paths(spark, f"{staging_dir}/file_name=*/part-*")
            )
        )
    delete_folder(spark, staging_dir)


def list_text_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``file_name`` of each file in ``folder`` that ends with ``suffix``."""
    root = qualify_path(spark, folder)
    if root.startswith("file:"):
        files = Path(root.removeprefix("file:")).iterdir()
        names = [
            file.name for file in files if file.name.endswith(suffix) and file.is_file()
        ]
    else:
        names = list_file_names(spark, root, f"*{suffix}")
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def read_text_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read the ``file_name`` and ``text`` of each file in ``folder`` that ends with ``suffix``."""
    root = qualify_path(spark, folder)
    if root.startswith("file:"):
        names_df = fan_out(list_text_files(spark, root, suffix), "file_name")
        return names_df.mapInArrow(
            partial(_read_mounted, root.removeprefix("file:")), _SCHEMA
        )

    def read_folder(path: str, prefix_length: int) -> DataFrame:
        files = spark.read.load(path, format="binaryFile", pathGlobFilter=f"*{suffix}")
        name_expr = f"substr(element_at(split(path, '/'), -1), {prefix_length + 1}) AS file_name"
        return files.selectExpr(name_expr, "make_valid_utf8(string(content)) AS text")

    hidden_names = list_file_names(spark, root, f"[._]*{suffix}")
    staging_dir = resolve_output_folder(spark)
    for name in hidden_names:
        copy_file(spark, f"{root}/{name}", f"{staging_dir}/x{name}")
    return (
        read_folder(root, 0).union(read_folder(staging_dir, 1))
        if hidden_names
        else read_folder(root, 0)
    )


def _write_mounted(folder: str, files: Iterable[Row]) -> None:
    for name, text in files:
        temp_path = Path(folder, f".{uuid.uuid4().hex}")
        temp_path.write_bytes(f"{text}\n".encode())
        temp_path.replace(Path(folder, name))


def _read_mounted(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = (Path(folder, name) for name in batch["file_name"].to_pylist())
        texts = [path.read_bytes().decode(errors="replace") for path in paths]
        yield batch.append_column("text", pa.array(texts, pa.string()))
