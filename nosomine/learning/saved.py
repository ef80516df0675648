"""Save and load taggers and recognizers for reuse across jobs.

A saved model is a small table holding either the weights of a built-in model or the pickled loader
function of a custom one. Loading a custom model executes code, so only use trusted models.
"""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from nosomine.learning.annotators import as_recognizer, as_tagger
from nosomine.learning.word_classifier import WordClassifier
from nosomine.operators.miner import Transform
from nosomine.operators.plugins import (
    EntityModel,
    TagModel,
    plugged_recognizer,
    plugged_tagger,
)
from nosomine.sinks.tables import StoredTable


def save_custom_model(
    spark: SparkSession, load_model: Callable[[], TagModel | EntityModel], path: str
) -> None:
    """Pickle and save the loader function of a custom tagger or entity model."""
    loader_df = spark.createDataFrame(
        [(cloudpickle.dumps(load_model),)], "loader binary"
    )
    StoredTable(spark, path).write(loader_df.coalesce(1))


def load_tagger(spark: SparkSession, path: str) -> Transform:
    """Load a saved tagger for use with ``TextPreprocessor``."""
    return _load_model(spark, path, "tagger", plugged_tagger, as_tagger)


def load_recognizer(spark: SparkSession, path: str) -> Transform:
    """Load a saved entity model for use with ``Miner``."""
    return _load_model(spark, path, "recognizer", plugged_recognizer, as_recognizer)


def _load_model(
    spark: SparkSession,
    path: str,
    model_type: str,
    wrap_custom: Callable,
    wrap_trained: Callable,
) -> Transform:
    table = StoredTable(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"No {model_type} has been saved to {path}")
    model_df = table.read()
    if "loader" in model_df.columns:
        return wrap_custom(cloudpickle.loads(model_df.first().loader))
    return wrap_trained(WordClassifier.load(spark, path))
