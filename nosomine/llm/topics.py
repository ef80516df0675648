"""Assign topics to an unlabelled corpus by clustering its texts.

Each text is sketched by signed feature hashing of its long words. The mean direction of each language
is projected out; otherwise the clusters would just mirror the languages. Spherical k-means is then
initialized from the principal axes. Every pass covers all texts but reads only their stored sketches.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import run_offsets
from nosomine.llm.frames import store, sanitize_text, with_computed_columns
from nosomine.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    binary_array,
    iter_chunks,
    normalize_texts,
    raw_bytes,
)

_SKETCH_DIMS = 256
_KMEANS_ITERATIONS = 5

# Minimum keyword length. Shorter words are mostly stop words, which carry no topic signal.
_KEYWORD_BYTES = 5

# Vectors are scaled to this norm and rounded to integers, so sums are independent of row order.
_TARGET_NORM = 1024

# Languages are hashed into this many buckets to bound driver memory.
_LANGUAGE_SLOTS = 4096

_SumsByKey = dict[int, np.ndarray]


def with_tokens_and_topic(
    documents: DataFrame,
    n_topics: int = 8,
    text_column: str = "text",
    language_column: str | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the number of alphanumeric tokens, and a zero-based ``topic``.

    Identical texts in the same language get the same topic, ties go to the lower topic, and texts
    without a long word get null. Null is treated as its own language. Texts are never shuffled.
    """
    language = F.xxhash64(language_column) if language_column else F.lit(0)
    language = F.pmod(language, F.lit(_LANGUAGE_SLOTS)).alias("language")
    text = sanitize_text(text_column).alias("text")
    sketched_df = with_computed_columns(
        documents.select(language, text), F.col("text"), "sketch binary", _packed
    )
    sketches = store(sketched_df.drop("text"))

    language_sums = _aggregate_sketches(sketches, _sum_by_key)
    centroids = _fit_centroids(sketches, language_sums, n_topics)
    assign_topics = partial(_assign_batch_topics, language_sums, centroids)
    return with_computed_columns(
        documents, F.struct(language, text), "n_tokens long, topic int", assign_topics
    )


def _fit_centroids(
    sketches: DataFrame, common: _SumsByKey, n_topics: int
) -> np.ndarray:
    def compute_gram_matrix(languages: np.ndarray, vectors: np.ndarray) -> _SumsByKey:
        residuals = _residuals(common, languages, vectors)
        return dict(enumerate(residuals.T @ residuals))

    def sum_by_cluster(
        centroids: np.ndarray, languages: np.ndarray, vectors: np.ndarray
    ) -> _SumsByKey:
        residuals = _residuals(common, languages, vectors)
        return _sum_by_key((residuals @ centroids.T).argmax(axis=1), residuals)

    def stack_sums(sums: _SumsByKey, n_rows: int) -> np.ndarray:
        return np.array(
            [sums.get(row, np.zeros(_SKETCH_DIMS)) for row in range(n_rows)]
        )

    axes = np.linalg.eigh(
        stack_sums(_aggregate_sketches(sketches, compute_gram_matrix), _SKETCH_DIMS)
    ).eigenvectors.T[::-1]
    centroids = _scale_to_target_norm(
        np.stack([axes, -axes], axis=1).reshape(-1, _SKETCH_DIMS)[:n_topics]
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = _aggregate_sketches(sketches, partial(sum_by_cluster, centroids))
        centroids = _scale_to_target_norm(stack_sums(sums, len(centroids)))
    return centroids


def _aggregate_sketches(
    sketches: DataFrame, sum_batch: Callable[[np.ndarray, np.ndarray], _SumsByKey]
) -> _SumsByKey:
    """Apply ``sum_batch`` to each batch and merge the partial sums by key."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            vectors = np.frombuffer(raw_bytes(batch["sketch"])[0], np.int16).reshape(
                -1, _SKETCH_DIMS
            )
            for key, total in sum_batch(
                batch["language"].to_numpy(), vectors.astype(float)
            ).items():
                totals[key] = totals.get(key, 0) + total.astype(np.int64)
        for key, total in totals.items():
            yield pa.record_batch(
                {"cell": key * _SKETCH_DIMS + np.arange(_SKETCH_DIMS), "n": total}
            )

    cells = (
        sketches.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    keys, sums = (
        column.to_numpy().reshape(-1, _SKETCH_DIMS)
        for column in cells.sort_by("cell").columns
    )
    return dict(zip((keys[:, 0] // _SKETCH_DIMS).tolist(), sums.astype(float)))


def _sum_by_key(keys: np.ndarray, vectors: np.ndarray) -> _SumsByKey:
    return {key: vectors[keys == key].sum(axis=0) for key in set(keys.tolist())}


def _sketch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and sketch vector of each text, using sublinear term frequency."""
    words = TokenizedTexts(normalize_texts(texts), ALPHANUMERIC)
    term_keys = words.text_numbers() << 32 | (words.hashes() >> 32).view(np.int64)
    term_keys = np.sort(term_keys[words.lengths >= _KEYWORD_BYTES])
    runs = run_offsets(term_keys)
    term_keys = term_keys[runs[:-1]]
    weights = (1 + np.log(np.diff(runs))) * np.where(term_keys >> 31 & 1, 1, -1)
    buckets = np.bincount(
        (term_keys >> 32) * _SKETCH_DIMS + term_keys % _SKETCH_DIMS,
        weights,
        len(texts) * _SKETCH_DIMS,
    )
    return words.counts, _scale_to_target_norm(buckets.reshape(-1, _SKETCH_DIMS))


def _residuals(
    common: _SumsByKey, languages: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Project out each vector's language direction, given the per-language sums in ``common``."""
    directions = _scale_to_target_norm(
        np.array([common[language] for language in languages.tolist()])
    )
    coefficients = (vectors * directions).sum(axis=1, keepdims=True) / _TARGET_NORM**2
    return _scale_to_target_norm(vectors - coefficients * directions)


def _scale_to_target_norm(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(_TARGET_NORM * vectors / np.where(norms > 0, norms, 1))


def _packed(batch: pa.Array) -> Iterator[list]:
    for texts in iter_chunks(batch):
        vectors = _sketch(texts)[1].astype(np.int16)
        yield [
            binary_array(
                vectors.tobytes(), np.arange(len(texts) + 1) * vectors.strides[0]
            )
        ]


def _assign_batch_topics(
    common: _SumsByKey, centroids: np.ndarray, batch: pa.StructArray
) -> Iterator[tuple]:
    remaining_languages = batch.field("language").to_numpy()
    for texts in iter_chunks(batch.field("text")):
        languages, remaining_languages = np.split(remaining_languages, [len(texts)])
        n_tokens, vectors = _sketch(texts)
        topics = (_residuals(common, languages, vectors) @ centroids.T).argmax(axis=1)
        yield n_tokens, np.ma.array(topics, mask=~vectors.any(axis=1))
