"""Test the DataFrame helpers shared by the operators."""

from contextlib import ExitStack

from pyspark.sql import functions as F

from nosomine.llm.frames import lean_settings, store, with_computed_columns

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(session):
    """For each of twenty 1 MB texts, return the row count of the Arrow batch containing it."""
    texts = session.range(20, numPartitions=1).selectExpr(
        "repeat('x', 1000000) || id AS text"
    )
    sizes = with_computed_columns(
        texts, F.col("text"), "n int", lambda batch: [[[len(batch)] * len(batch)]]
    )
    return [row.n for row in store(sizes.select("n")).collect()]


def test_uses_small_arrow_batches_and_restores_session_config(spark):
    session = spark.newSession()
    sizes = collect_batch_sizes(session)
    assert len(sizes) == 20 and max(sizes) <= 7
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert collect_batch_sizes(session) == [20] * 20
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_restores_config_only_after_last_overlapping_context_exits(spark):
    session = spark.newSession()
    with ExitStack() as first_context:
        first_context.enter_context(lean_settings(session))
        with lean_settings(session):
            first_context.close()
            assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == "6m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) is None
