"""DataFrame utilities shared by the operators."""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nosomine.operators.joins import SaltedFacts
from nosomine.storage import materialize_as_table

_LOW_FOOTPRINT_CONF = {
    # Shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held twice off-heap and again in Python, which only needs a chunk at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
_VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"
_conf_lock = threading.Lock()
_overridden_conf_keys: dict[SparkSession, list[str]] = defaultdict(list)
_conf_ref_counts: dict[SparkSession, int] = defaultdict(int)


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and read it back."""
    with lean_settings(df.sparkSession):
        return materialize_as_table(df)


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply configs that reduce disk and memory use, skipping any already set.

    Overrides are reference-counted: the first concurrent job sets them and the last unsets them.
    """
    with _conf_lock:
        unset_keys = [
            key for key in _LOW_FOOTPRINT_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
        _overridden_conf_keys[spark] += unset_keys
        _conf_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[spark] -= 1
            if not _conf_ref_counts[spark]:
                del _conf_ref_counts[spark]
                for key in _overridden_conf_keys.pop(spark):
                    spark.conf.unset(key)


def disable_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads, unless the session already configures them.

    Vectored reads pass each column chunk through an off-heap buffer on a separate thread. The
    setting is not restored, as it must still apply when the caller writes an operator's result.
    """
    keys = _VECTORED_READS_KEY, f"spark.hadoop.{_VECTORED_READS_KEY}"
    if all(spark.conf.get(key, None) is None for key in keys):
        spark.conf.set(_VECTORED_READS_KEY, "false")


def join_salted(
    facts: DataFrame, lookup: DataFrame, *keys: str, salt: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key, salting skewed keys by ``salt``."""
    return SaltedFacts(facts, keys, salt).join(lookup, how)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, and both allocators would otherwise retain their peak.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``source`` by an Arrow UDF.

    ``compute`` receives a batch of values and yields the new columns for consecutive chunks of it.
    All other columns stay in the JVM.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_memory()
            for chunk in compute(batch):
                arrays = [
                    pa.array(data, field.type)
                    for data, field in zip(chunk, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        release_memory()

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, fields).asNondeterministic()
    result_column = temp_column_name()
    return (
        df.withColumn(result_column, compute_udf(source))
        .withColumns({name: F.col(result_column)[name] for name in fields.names})
        .drop(result_column)
    )
