"""Spark session setup, with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These options do not affect results; the library also works with an externally created session.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every small broadcast and sort reserves a whole memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Jobs have many short stages, so reduce planning overhead and reuse generated code across them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Limit-based size checks need only one job on small tables and still stop early on large ones.
    "spark.sql.limit.initialNumPartitions": "64",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the launcher configures the master, resources and shared folder."""
    merged_options = {**SESSION_OPTIONS, **(options or {})}
    spark = (
        SparkSession.builder.appName("nosomine")
        .config(map=merged_options)
        .getOrCreate()
    )
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the core count if unset in local mode."""
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
