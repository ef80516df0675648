"""A context-aware token classifier used by the trained tagger and recognizer."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.functions.hashing import hash_ints, hash_texts
from nosomine.sinks.tables import StoredTable

_N_BUCKETS = 1 << 16
_MAX_LABELS = 256
_ITERATIONS = 12
_REGULARIZATION = 0.3

# Suffixes and word shapes generalize to unseen words. Keep in sync with ``_hash_features``.
_FEATURES = (
    "token",
    "right(token, 2)",
    "right(token, 3)",
    "right(token, 4)",
    "token RLIKE '[0-9]', token RLIKE '[a-z]'",
    "before",
    "right(before, 2)",
    "after",
    "right(after, 3)",
    "right(before, 2), right(token, 2)",
    "right(token, 2), right(after, 3)",
)


def with_adjacent_tokens(
    words: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add the adjacent tokens as ``before`` and ``after``, with empty strings at the boundaries."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return words.selectExpr(
        "*",
        f"lag(token, 1, '') {window} AS before",
        f"lead(token, 1, '') {window} AS after",
    )


@dataclass(frozen=True)
class WordClassifier:
    """Logistic regression on hashed features of a ``token`` and its neighbours.

    Attributes:
        labels: The labels seen in training.
        weights: One row per label and one column per hash bucket, so the model size is
            independent of the vocabulary size.
    """

    labels: Sequence[str]
    weights: np.ndarray

    @classmethod
    def train(cls, words: DataFrame, label_col: str) -> Self:
        """Train a classifier on the rows where ``label_col`` is not null."""
        examples = words.filter(f"{label_col} IS NOT NULL")
        label_counts = dict(examples.groupBy(label_col).count().take(_MAX_LABELS + 1))
        if len(label_counts) > _MAX_LABELS:
            raise ValueError(
                f"{label_col} has more than {_MAX_LABELS} different labels"
            )
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(labels, np.zeros((len(labels), _N_BUCKETS), np.float32))

        label_index = F.array_position(F.lit(labels), F.col(label_col)) - 1
        hasher = HashingTF(
            inputCol="hashes", outputCol="features", numFeatures=_N_BUCKETS
        )
        hashed = examples.select(
            label_index.alias("label"), F.expr(f"{_hashes('{}')} AS hashes")
        )
        model = LogisticRegression(
            family="multinomial",
            maxIter=_ITERATIONS,
            regParam=_REGULARIZATION / sum(label_counts.values()),
            fitIntercept=False,
            standardization=False,
        ).fit(hasher.transform(hashed))
        return cls(labels, model.coefficientMatrix.toArray().astype(np.float32))

    def predict(self, words: DataFrame, output_col: str) -> DataFrame:
        """Add each word's predicted label as ``output_col``, or null if the model has no labels.

        The fitted MLlib model would scan all its weights for every word. This looks up only the
        weights of the word's active features.
        """
        if not self.labels:
            return words.selectExpr("*", f"string(NULL) AS {output_col}")
        labels = pa.array(self.labels)
        broadcast_weights = words.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(self.weights.T)
        )

        @F.arrow_udf("string")
        def predict_label(buckets: pa.Array) -> pa.Array:
            per_feature = buckets.flatten().to_numpy().reshape(-1, len(_FEATURES)).T
            return labels.take(
                broadcast_weights.value[per_feature].sum(axis=0).argmax(axis=1)
            )

        # These match the HashingTF buckets used in training: both use the same Murmur3 hash.
        buckets = _hashes(f"pmod(hash({{}}), {_N_BUCKETS})")
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the label.
        return words.withColumn(
            output_col, predict_label.asNondeterministic()(F.expr(buckets))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per label."""
        columns = {
            "label": pa.array(self.labels, pa.string()),
            "weights": pa.array(list(self.weights), pa.list_(pa.float32())),
        }
        StoredTable(spark, path).write(
            spark.createDataFrame(pa.table(columns)).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest saved version of the model."""
        table = StoredTable(spark, path).read().toArrow().sort_by("label")
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        return cls(table["label"].to_pylist(), weights.reshape(-1, _N_BUCKETS))


def label_texts(
    labels: Sequence[str], weights: np.ndarray, tokens: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Predict token labels locally within a task. ``offsets`` marks the text boundaries."""
    if not labels or not len(tokens):
        return pa.nulls(len(tokens), pa.string())
    weights_by_bucket = np.ascontiguousarray(weights.T)
    scores = np.zeros((len(tokens), len(labels)), weights.dtype)
    for buckets in _hash_features(tokens, offsets):
        scores += weights_by_bucket.take(buckets, axis=0)
    return pa.array(labels).take(scores.argmax(axis=1))


def _hash_features(tokens: pa.Array, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the tokens' hash buckets per feature. Dictionary encoding avoids repeated work."""
    encoded = pa.concat_arrays(
        [pa.array([""], tokens.type), tokens]
    ).dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.intp)
    is_boundary = np.zeros(len(codes), bool)
    is_boundary[offsets] = True
    token_codes = codes[1:]
    prev_codes = codes[:-1] * ~is_boundary[:-1]
    next_codes = np.append(codes[2:], 0) * ~is_boundary[1:]
    suffix2, suffix3, suffix4 = (pc.utf8_slice_codeunits(words, -n) for n in (2, 3, 4))
    seeds = hash_ints(np.arange(len(_FEATURES)))

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return hash_ints(hashes) % _N_BUCKETS

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    for index, values in enumerate([words, suffix2, suffix3, suffix4]):
        yield to_bucket(hash_texts(values, seeds[index]))[token_codes]
    yield to_bucket(hash_ints(matches("[a-z]"), hash_ints(matches("[0-9]"), seeds[4])))[
        token_codes
    ]
    context_features = (
        (words, prev_codes),
        (suffix2, prev_codes),
        (words, next_codes),
        (suffix3, next_codes),
    )
    for index, (values, neighbour_codes) in enumerate(context_features, 5):
        yield to_bucket(hash_texts(values, seeds[index]))[neighbour_codes]
    yield to_bucket(
        hash_texts(suffix2.take(token_codes), hash_texts(suffix2, seeds[9])[prev_codes])
    )
    yield to_bucket(
        hash_texts(
            suffix3.take(next_codes), hash_texts(suffix2, seeds[10])[token_codes]
        )
    )


def _hashes(template: str) -> str:
    """Build a SQL array expression of the feature hashes, each wrapped in ``template``."""
    hashes = (f"hash({index}, {feature})" for index, feature in enumerate(_FEATURES))
    return f"array({', '.join(map(template.format, hashes))})"
