"""Build and shard labelled text samples for training classifiers."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from nosomine.llm.frames import store, sanitize_text
from nosomine.llm.words import MEGABYTE

_SHARD_BYTES = 16 * MEGABYTE


def build_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a deterministic sample with an id hash ``key``, the full ``text`` and a ``label``.

    Labels other than 0 and 1, null ids, and ids missing from either table are dropped. Duplicate
    labels are resolved by majority vote, with ties going to 1. For duplicate document ids, the text
    that sorts first is used.

    Args:
        max_rows: Maximum sample size. Only the ids with the lowest hashes are kept and broadcast.
    """
    key = F.xxhash64(F.col(id_column).cast("string")).alias("key")
    texts = documents.filter(F.col(id_column).isNotNull()).select(
        key, sanitize_text(text_column)
    )
    texts = texts.toDF("key", "text")
    sampled_labels = (
        labels.filter(F.col(id_column).isNotNull())
        .select(key, F.col(label_column).try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("key")
        .agg(F.expr("int(avg(label) >= 0.5) AS label"))
        .join(texts.select("key").distinct(), "key", "left_semi")
        .orderBy("key")
        .limit(max_rows)
    )
    sample = texts.join(F.broadcast(sampled_labels), "key")
    return store(sample.groupBy("key", "label").agg(F.min("text").alias("text")))


def count_shards(sample: DataFrame) -> int:
    """Return the number of shards needed for each shard's texts to fit in a task's memory."""
    (n_bytes,) = sample.selectExpr("coalesce(sum(octet_length(text) + 16), 0)").first()
    return n_bytes // _SHARD_BYTES + 1


def group_by_shard(sample: DataFrame, n_shards: int) -> GroupedData:
    """Group the sample by ``key`` modulo ``n_shards``, with one partition per shard."""
    sharded = sample.withColumn("shard", F.pmod("key", F.lit(n_shards)).cast("int"))
    return sharded.repartitionById(n_shards, "shard").groupBy("shard")
