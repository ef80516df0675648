"""Classify text quality with logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal, McMahan et al.
2013), whose L1 term keeps the weights sparse. The sample is hash-partitioned into a fixed number of
shards regardless of its size. Shards train in parallel and their states are merged after each epoch
(McDonald et al. 2010).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import run_offsets
from nosomine.llm.frames import (
    lean_settings,
    release_memory,
    sanitize_text,
    with_computed_columns,
)
from nosomine.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_byte_class_table,
    iter_chunks,
    hash_ngrams,
    hash_uint64,
)
from nosomine.storage import materialize

# Treat runs of punctuation or newlines as words too, since they help identify low-quality text.
_WORD_CLASSES = build_byte_class_table(
    lambda byte: ALPHANUMERIC[ord(byte)]
    or (2 if byte == b"\n" else 0 if byte.isspace() else 3)
)

# Byte shapes: uppercase maps to "A", digits to "0" and other letters to "a"; the rest are unchanged.
_SHAPE_TABLE = np.where(
    np.frombuffer(ALPHANUMERIC, bool), ord("a"), np.arange(256)
).astype(np.uint8)
_SHAPE_TABLE[ord("A") : ord("Z") + 1], _SHAPE_TABLE[ord("0") : ord("9") + 1] = ord(
    "A"
), ord("0")

# Count document-level features once per this many words, so their influence is length-independent.
_WORDS_PER_TRAIT = 4

Example = tuple[np.ndarray, np.ndarray, int]
"""A training example: unique feature indices, their values and a label."""


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser settings. The *state* holds each weight's linear term (z) and gradient norm.

    Attributes:
        bits: Features are hashed to ``2 ** bits`` weights.
        alpha, beta: A weight's learning rate is ``alpha / (beta + norm of its past gradients)``.
        l1, l2: Regularisation strengths.
        epochs: Number of passes over the training examples.
        n_shards: Number of shards trained in parallel. Each sends the driver one state per epoch.
    """

    bits: int = 20
    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 6
    n_shards: int = 4

    def start(self) -> np.ndarray:
        """Return the initial, all-zero state."""
        return np.zeros((2, 1 << self.bits), np.float32)

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> np.ndarray:
        """Apply one FTRL update per example and return the new state."""
        linear_terms, norms = state = state.copy()
        for features, values, label in examples:
            linear_term = linear_terms.take(features)
            norm = norms.take(features)
            weights = self._leader(linear_term, norm)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            linear_terms.put(
                features,
                linear_term + gradient - (new_norm - norm) / self.alpha * weights,
            )
            norms.put(features, new_norm)
        return state

    def merge(self, before: np.ndarray, states: Sequence[np.ndarray]) -> np.ndarray:
        """Average each weight's state over shards that updated it, to avoid diluting rare features."""
        total_delta = np.zeros_like(before)
        n_changed = np.zeros_like(before[0])
        for state in states:
            total_delta += state - before
            n_changed += (state != before).any(axis=0)
        return before + total_delta / np.maximum(n_changed, 1)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the model weights from an optimiser state."""
        return self._leader(*state)

    def _leader(self, linear_terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = linear_terms.clip(-self.l1, self.l1) - linear_terms
        return soft_thresholded / ((self.beta + norms) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression quality classifier with one weight per hashed feature."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: DataFrame, learner: Ftrl = Ftrl()) -> "QualityModel":
        """Train on the output of ``build_training_sample``. If it is empty, all scores are 0.5."""
        spark, state = sample.sparkSession, learner.start()
        sharded = sample.withColumn(
            "shard", F.pmod(F.hash("key"), F.lit(learner.n_shards))
        )
        sharded = sharded.repartitionById(learner.n_shards, "shard")
        sharded = materialize(sharded.sortWithinPartitions("shard", "key"))
        for _ in range(learner.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            train_partition = partial(_train_shards, learner, broadcast_state)
            with lean_settings(spark):
                shard_results = sharded.mapInArrow(
                    train_partition, "shard int, state binary"
                ).toArrow()
            buffers = (
                scalar.as_buffer() for scalar in shard_results.sort_by("shard")["state"]
            )
            states = [
                np.frombuffer(buffer, state.dtype).reshape(state.shape)
                for buffer in buffers
            ]
            state = learner.merge(state, states)
            broadcast_state.destroy()
        return cls(learner.weights(state))

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 based only on the full text, without a shuffle.

        Identical texts get the same score, and null is scored the same as an empty string.
        """
        score_batch = partial(_score_batch, self.weights)
        return with_computed_columns(
            documents, sanitize_text(text_column), "score double", score_batch
        )


def hashed_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as (rows, features, values), with one L2-normalised row per text.

    Features are word unigrams and bigrams; word shape bigrams, which generalise to unseen words and
    languages; and a bias term, the bucketed length, and the bucketed fraction of distinct bigrams.
    """

    def pack_keys(rows: np.ndarray, feature_hashes: np.ndarray) -> np.ndarray:
        return rows << bits | (feature_hashes >> 64 - bits).view(np.int64)

    words, rows = TokenizedTexts(texts, _WORD_CLASSES), np.arange(len(texts))
    hashes = words.hashes()
    bigrams, bigram_offsets = hash_ngrams(hashes, words.offsets, 2)
    shape_bigrams, _ = hash_ngrams(
        _compute_word_shapes(words, hashes), words.offsets, 2
    )
    bigram_rows = np.repeat(rows, np.diff(bigram_offsets))
    bigram_keys = np.sort(pack_keys(bigram_rows, bigrams))
    key_arrays = [
        pack_keys(words.text_numbers(), hashes),
        bigram_keys,
        pack_keys(bigram_rows, shape_bigrams),
    ]

    n_distinct = np.diff(np.searchsorted(run_offsets(bigram_keys), bigram_offsets))
    diversity_buckets = 8 * n_distinct // np.maximum(np.diff(bigram_offsets), 1)
    for feature_type, doc_feature in enumerate(
        [0 * rows, np.frexp(words.counts)[1], diversity_buckets], 1
    ):
        doc_feature_keys = pack_keys(
            rows, hash_uint64((doc_feature << 2 | feature_type).astype(np.uint64))
        )
        key_arrays.append(
            np.repeat(doc_feature_keys, words.counts // _WORDS_PER_TRAIT + 1)
        )

    keys = np.sort(np.concatenate(key_arrays))
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    counts = np.diff(key_offsets)
    rows = keys >> bits
    values = np.sqrt(counts / np.bincount(rows, counts)[rows], dtype=np.float32)
    return rows, (keys & (1 << bits) - 1).astype(np.int32), values


def _compute_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte shapes, length bucket and consecutive-repeat flag."""
    shapes = np.zeros((len(hashes), 8), np.uint8)
    shapes[:, 0] = _SHAPE_TABLE.take(words.data[words.starts])
    shapes[:, 1] = _SHAPE_TABLE.take(words.data[words.starts + words.lengths - 1])
    shapes[:, 2] = np.minimum(words.lengths // 4, 5)
    shapes[1:, 3] = hashes[1:] == hashes[:-1]
    shapes[words.offsets[:-1][words.counts > 0], 3] = False
    return shapes.view(np.uint64).ravel()


def _score_batch(weights: np.ndarray, batch: pa.Array) -> Iterator[list[np.ndarray]]:
    """Score a batch of texts using sparse dot products."""
    for texts in iter_chunks(batch):
        row_indices, features, values = hashed_features(
            texts, len(weights).bit_length() - 1
        )
        yield [
            _sigmoid(
                np.bincount(row_indices, weights.take(features) * values, len(texts))
            )
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train_shards(
    learner: Ftrl, before: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each shard for one epoch. Texts are streamed, so a shard need not fit in memory."""
    for shard, shard_examples in groupby(
        _iter_examples(batches, learner.bits), itemgetter(0)
    ):
        state = learner.learn(before.value, map(itemgetter(1), shard_examples))
        yield pa.record_batch({"shard": np.int32([shard]), "state": [state.tobytes()]})
    release_memory()


def _iter_examples(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[tuple[int, Example]]:
    for batch in batches:
        rows = zip(batch["shard"].to_pylist(), batch["label"].to_pylist())
        for texts in iter_chunks(batch["text"]):
            row_indices, features, values = hashed_features(texts, bits)
            offsets = run_offsets(row_indices)[1:-1]
            for *sparse_vector, (shard, label) in zip(
                np.split(features, offsets), np.split(values, offsets), rows
            ):
                yield shard, (*sparse_vector, label)
