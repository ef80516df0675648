"""Reduce each document to the word shingles it shares with others, sorted by ascending frequency.

Most shingles occur only once in a corpus and cannot contribute to a match. Finding the shared ones
requires shuffling every (shingle, document) pair, by far the most expensive step of the similarity
join. These postings are therefore packed into binary rows by bucket. Each takes about nine bytes,
or more when there are so many buckets that a row holds only a few postings.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import counts_to_offsets, concat_ranges, run_offsets
from nosomine.llm.frames import (
    join_salted,
    release_memory,
    store,
    with_computed_columns,
)
from nosomine.llm.words import (
    MEGABYTE,
    NOT_SPACE,
    IntegerIndex,
    TokenizedTexts,
    binary_array,
    iter_chunks,
    list_array,
    hash_ngrams,
    raw_bytes,
)

# A token stores the shingle hash in its low bits and the quantized frequency in its high byte.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3

PARITY_WORDS = 8

# Sample one in this many postings to detect hot shingles that need salting.
_POSTINGS_PER_PROBE = 256
_MIN_PROBES = 8
_MAX_HOT_SHINGLES = 1_000_000

_POSTING_BYTES = 16
_PACKED_POSTINGS_SCHEMA = "bucket int, postings binary"
_SETS_SCHEMA = "key long, id long, size long, tokens array<long>, parity array<long>"


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, prepared for the similarity join.

    Attributes:
        sizes: The shingle set ``size`` of each input row, keyed by ``id`` and ``row`` hash.
        copies: Maps each ``id`` with a duplicate set to ``first_id``, the lowest id with that set.
        candidates: One row per distinct set with enough shared shingles to reach the threshold: a
            unique ``key``, its lowest ``id``, its full ``size``, and its shared ``tokens`` in
            ascending order, which is also frequency order. Each token flips one bit of ``parity``,
            so the Hamming distance between two signatures is a lower bound on the size of the
            sets' symmetric difference (Sandes, Teodoro and Melo 2020).
    """

    sizes: DataFrame
    copies: DataFrame
    candidates: DataFrame


class _HotShingles(NamedTuple):
    shingles: IntegerIndex
    frequencies: np.ndarray


def min_token_for_frequency(frequency: int) -> int:
    """Return the smallest possible token for a shingle with the given document frequency."""
    return int(_quantize_frequencies(np.array(frequency))) << _HASH_BITS


def build_shingle_sets(
    texts: DataFrame, n_words: int, threshold: Fraction, postings_per_bucket: int
) -> ShingleSets:
    """Build shingle sets from ``texts``, with columns ``id``, ``text`` and their hash, ``row``."""
    fingerprinted_df = store(
        with_computed_columns(
            texts,
            F.col("text"),
            "size long, fingerprint binary, probes array<long>",
            partial(_fingerprint_batch, n_words),
        ).drop("text")
    )
    valid_df = fingerprinted_df.filter("id IS NOT NULL AND size > 0")
    n_postings, ids_are_unique = valid_df.selectExpr(
        "coalesce(sum(size), 0)", "count(*) = count(DISTINCT id)"
    ).first()
    # Use ids as the key when they are unique, since they compress far better than row hashes.
    key = F.col("id" if ids_are_unique else "row").alias("key")
    distinct_sets = (
        valid_df.groupBy("fingerprint")
        .agg(
            F.min(F.struct("id", key, "size")).alias("first"),
            F.count("*").alias("n_rows"),
        )
        .select("fingerprint", "n_rows", "first.*")
    )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = _next_prime(max(parallelism, n_postings // postings_per_bucket + 1))
    hot = _find_hot_shingles(valid_df, n_postings)
    shared_postings = (
        texts.filter("id IS NOT NULL")
        .select(key, "text")
        .mapInArrow(
            partial(_partition_postings, n_words, hot, n_buckets),
            _PACKED_POSTINGS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _tokenize_shared_shingles(hot, n_buckets, bucket),
            _PACKED_POSTINGS_SCHEMA,
        )
    )
    bucketed_sets = distinct_sets.selectExpr(
        f"int(pmod(key, {n_buckets})) AS bucket", "key", "id", "size"
    )
    candidates = store(
        shared_postings.groupBy("bucket")
        .cogroup(bucketed_sets.groupBy("bucket"))
        .applyInArrow(
            lambda bucket, sets: _assemble_token_sets(threshold, bucket, sets),
            _SETS_SCHEMA,
        )
    )

    canonical_ids = distinct_sets.filter("n_rows > 1").selectExpr(
        "fingerprint", "id AS first_id"
    )
    duplicates = join_salted(
        valid_df.select("fingerprint", "id"), canonical_ids, "fingerprint", salt="id"
    )
    return ShingleSets(
        sizes=fingerprinted_df.select("id", "row", "size").distinct(),
        copies=duplicates.filter("id != first_id").select("id", "first_id"),
        candidates=candidates,
    )


def _find_hot_shingles(fingerprinted_df: DataFrame, n_postings: int) -> _HotShingles:
    """Estimate the most frequent shingles and their frequencies. Affects performance only."""
    n_samples = n_postings // _POSTINGS_PER_PROBE
    hot_counts = (
        fingerprinted_df.select(F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= max(_MIN_PROBES, n_samples // _MAX_HOT_SHINGLES + 1))
        .toArrow()
    )
    frequencies = hot_counts["count"].to_numpy() * _POSTINGS_PER_PROBE
    return _HotShingles(IntegerIndex(hot_counts["shingle"].to_numpy()), frequencies)


def _next_prime(minimum: int) -> int:
    """Return the first prime >= ``minimum``. A prime modulus avoids skew from evenly spaced ids."""
    return next(
        n for n in count(minimum) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    return np.minimum(_LEVELS_PER_DOUBLING * np.log2(frequencies), 127).astype(np.int64)


def _distinct_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts), NOT_SPACE)
    hashes, offsets = hash_ngrams(words.hashes(), words.offsets, n_words)
    return _sort_and_deduplicate((hashes >> 64 - _HASH_BITS).view(np.int64), offsets)


def _sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def _fingerprint_batch(n_words: int, batch: pa.Array) -> Iterator[tuple]:
    for texts in iter_chunks(batch):
        shingles, offsets = _distinct_shingles(texts, n_words)
        fingerprints = [
            hashlib.sha256(shingles[start:stop]).digest()[:16]
            for start, stop in pairwise(offsets)
        ]
        rng = np.random.default_rng(shingles.view(np.uint64).sum())
        sample_indices = np.flatnonzero(
            rng.random(len(shingles), np.float32) < 1 / _POSTINGS_PER_PROBE
        )
        sample_offsets = np.searchsorted(sample_indices, offsets)
        yield np.diff(offsets), fingerprints, list_array(
            shingles[sample_indices], sample_offsets
        )


def _partition_postings(
    n_words: int, hot: _HotShingles, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle hash, salting hot shingles with the document key."""
    for batch in batches:
        release_memory()
        remaining_keys = batch["key"].to_numpy()
        for texts in iter_chunks(batch["text"], 3 * MEGABYTE):
            shingles, offsets = _distinct_shingles(texts, n_words)
            chunk_keys, remaining_keys = np.split(remaining_keys, [len(texts)])
            keys = np.repeat(chunk_keys, np.diff(offsets))
            buckets = shingles % n_buckets
            hot_positions, _ = hot.shingles.find(shingles)
            buckets[hot_positions] = (
                buckets[hot_positions] + keys[hot_positions] % n_buckets
            ) % n_buckets
            yield from pack_postings(buckets, keys, shingles).to_batches()


def _tokenize_shared_shingles(
    hot: _HotShingles, n_buckets: int, bucket: pa.Table
) -> pa.Table:
    """Encode shingles with multiple postings as tokens and repartition them by document key."""
    release_memory()
    keys, shingles = unpack_postings(bucket)
    order = np.argsort(shingles)
    keys, shingles = keys[order], shingles[order]
    counts = np.diff(run_offsets(shingles))
    frequencies = np.repeat(counts, counts)
    hot_positions, lookup_indices = hot.shingles.find(shingles)
    frequencies[hot_positions] = hot.frequencies[lookup_indices]

    shared_indices = np.flatnonzero(frequencies > 1)
    shared_indices = shared_indices[np.argsort(keys[shared_indices])]
    tokens = (
        _quantize_frequencies(frequencies[shared_indices]) << _HASH_BITS
        | shingles[shared_indices]
    )
    return pack_postings(keys[shared_indices] % n_buckets, keys[shared_indices], tokens)


def _assemble_token_sets(
    threshold: Fraction, bucket: pa.Table, sets: pa.Table
) -> pa.Table:
    """Join shared tokens to their sets, dropping sets with too few to reach the threshold."""
    release_memory()
    keys, tokens = unpack_postings(bucket)
    order = np.argsort(keys, kind="stable")
    keys, tokens = keys[order], tokens[order]
    starts = np.searchsorted(keys, sets["key"].to_numpy())
    counts = np.searchsorted(keys, sets["key"].to_numpy(), "right") - starts
    meets_threshold = (
        counts * threshold.denominator >= sets["size"].to_numpy() * threshold.numerator
    )
    starts = starts[meets_threshold]
    counts = counts[meets_threshold]
    tokens, offsets = _sort_and_deduplicate(
        tokens[concat_ranges(starts, counts)], counts_to_offsets(counts)
    )
    sets = sets.filter(meets_threshold).select(["key", "id", "size"])
    sets = sets.append_column("tokens", [list_array(tokens, offsets)])
    return sets.append_column("parity", [_compute_parity_signatures(tokens, offsets)])


def _compute_parity_signatures(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    signature_offsets = PARITY_WORDS * np.arange(len(offsets))
    signatures = np.zeros(signature_offsets[-1], np.int64)
    word_indices = (
        np.repeat(signature_offsets[:-1], np.diff(offsets))
        + (tokens >> 6) % PARITY_WORDS
    )
    np.bitwise_xor.at(signatures, word_indices, 1 << (tokens & 63))
    return list_array(signatures, signature_offsets)


def pack_postings(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack postings into one row per bucket, grouping bytes by significance for compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_offsets = run_offsets(buckets[order])
    size_order = np.argsort(np.diff(bucket_offsets), kind="stable")
    starts = bucket_offsets[size_order]
    counts = np.diff(bucket_offsets)[size_order]
    buckets = buckets[order[starts]].astype(np.int32)
    order = order[concat_ranges(starts, counts)]
    postings = np.column_stack([keys[order], values[order]]).ravel().view(np.uint8)
    offsets = _POSTING_BYTES * counts_to_offsets(counts)
    packed = _transpose_segments(postings, offsets, (-1, _POSTING_BYTES))
    return pa.table({"bucket": buckets, "postings": binary_array(packed, offsets)})


def unpack_postings(packed: pa.Table) -> np.ndarray:
    """Decode packed postings into arrays of keys and values."""
    decoded_chunks = [np.empty(0, np.uint8)]
    for chunk in iter_chunks(packed["postings"]):
        sorted_chunk = chunk.take(pc.sort_indices(pc.binary_length(chunk)))
        data, offsets = raw_bytes(sorted_chunk.combine_chunks())
        decoded_chunks.append(
            _transpose_segments(
                np.frombuffer(data, np.uint8), offsets, (_POSTING_BYTES, -1)
            )
        )
    return np.concatenate(decoded_chunks).view(np.int64).reshape(-1, 2).T


def _transpose_segments(
    data: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Transpose each byte segment as a matrix, batching consecutive segments of equal length.

    More buckets produce more and shorter rows, but the number of distinct lengths stays small.
    """
    result = np.empty_like(data)
    for start, stop in pairwise(run_offsets(np.diff(offsets)).tolist()):
        byte_range = slice(offsets[start], offsets[stop])
        matrices = data[byte_range].reshape(stop - start, *shape).swapaxes(1, 2)
        result[byte_range].reshape(matrices.shape)[:] = matrices
    return result
