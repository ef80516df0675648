"""Checkpoint and file system helpers for shared storage that survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder until Python exits.
    The folder also becomes Spark's checkpoint directory if there is none yet.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="nosomine-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder to avoid recomputation on reuse or executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for use in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which squares with every self-join until
    computing it stalls query planning. Reading from Parquet resets the estimate to the actual size.
    """
    path = resolve_output_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_file_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob, including hidden files that Spark skips."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path, glob_filter)
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to a new path through the driver."""
    path_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*path_args, False, False, hadoop_conf)


def commit_file(spark: SparkSession, staged_path: str, target: str) -> None:
    """Rename a file staged by the caller to its final path, overwriting any existing file."""
    hadoop, (file_system, source) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, staged_path),
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(source, hadoop.Path(target), options)


def delete_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only on folders the caller wrote during this run."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark would resolve it, valid on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
