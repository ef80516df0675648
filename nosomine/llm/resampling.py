"""Select documents similar to a target dataset by importance resampling (Xie et al. 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log-likelihood ratio under the two models. Adding Gumbel noise and taking the top-k scores
samples without replacement, with probabilities proportional to the likelihood ratio.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import counts_to_offsets
from nosomine.llm.frames import (
    temp_column_name,
    store,
    sanitize_text,
    with_computed_columns,
)
from nosomine.llm.words import (
    ALPHANUMERIC,
    build_byte_class_table,
    iter_chunks,
    raw_bytes,
)
from nosomine.operators.ranking import number_rows

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = build_byte_class_table(
    lambda byte: ord(byte.lower() if ALPHANUMERIC[ord(byte)] else b" ")
)

# Logarithms are floored to integer thousandths so that sums do not depend on summation order.
_FIXED_POINT_SCALE = 1000

# The driver collects one count per bucket and sends one log ratio per bucket to the executors.
_MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of ``shortest`` to ``longest`` words using CRC-32 modulo ``n_buckets``.

    Words consist of lowercased ASCII letters, digits and any non-ASCII characters.
    """

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest:
            raise ValueError(
                "Runs have at least one word, and the shortest comes first"
            )
        if not 1 <= self.n_buckets <= _MAX_BUCKETS:
            raise ValueError(f"n_buckets must be from 1 to {_MAX_BUCKETS}")

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest integer dtype that can hold a bucket index."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def scan(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket index of each n-gram.

        After whitespace normalization, each n-gram is a substring of the text. An overlapping
        regex search yields these substrings directly, which avoids joining words for each n-gram.
        """
        normalized = b" ".join(text.translate(_NORMALIZATION_TABLE).split())
        matches = chain.from_iterable(
            pattern.finditer(normalized, overlapped=True) for pattern in self._runs
        )
        hashes = np.fromiter(map(crc32, map(itemgetter(0), matches)), np.uint32)
        return normalized.count(b" ") + bool(normalized), (
            hashes % self.n_buckets
        ).astype(self.bucket_type)

    @cached_property
    def _runs(self) -> "list[regex.Pattern]":
        """One pattern per n-gram length, matching that many consecutive whole words."""
        lengths = range(self.shortest, self.longest + 1)
        return [
            regex.compile(b"(?<![^ ])%s(?![^ ])" % b" ".join([b"[^ ]+"] * n))
            for n in lengths
        ]


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples ``percent`` of the documents with at least ``min_words`` words, rounded down.

    Each text is scanned once without truncation and is never shuffled for ranking. A null text has
    no words and weight 0. Duplicate rows are counted and ranked separately. Ties are broken by
    ascending id; a null id sorts last and gets the same noise as an empty id. Empty input returns
    no rows, and an empty target is treated as a uniform distribution over the buckets.

    Attributes:
        seed: Hashed with each document's id to generate deterministic noise.
    """

    features: HashedNgrams = HashedNgrams()
    percent: float = 10
    min_words: int = 20
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {self.percent}")

    def rank(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        """Return each document's id, ``n_features``, ``weight``, ``score`` and sample ``rank``.

        Weight and score are natural logarithms scaled by 1000. Ranks start at 1 and are null for
        documents that are not sampled. All other columns are ignored.
        """
        ranked_df = self._ranked(documents, target).withColumnRenamed(
            "id", self.id_column
        )
        return ranked_df.select(self.id_column, "n_features", "weight", "score", "rank")

    def sample(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        """Return the sampled rows with all columns, including any duplicates by id and text."""
        temp_id_column = temp_column_name()
        temp_key_column = temp_column_name()
        sampled_keys = (
            self._ranked(documents, target)
            .filter("rank IS NOT NULL")
            .select("id", "key")
        )
        join_condition = F.col(self.id_column).eqNullSafe(F.col(temp_id_column)) & (
            self._key() == F.col(temp_key_column)
        )
        return documents.join(
            sampled_keys.distinct().toDF(temp_id_column, temp_key_column),
            join_condition,
            "left_semi",
        )

    def gains(self, corpus_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
        """Compute each bucket's target-to-corpus log probability ratio with add-one smoothing."""
        corpus = corpus_counts + 1
        target = target_counts + 1
        ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
        return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)

    def _ranked(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        key_columns = F.col(self.id_column).alias("id"), self._key().alias("key")
        features_df = store(self._scanned(documents, *key_columns))
        log_ratios = self.gains(
            self._count(features_df), self._count(self._scanned(target))
        )
        scored_df = store(
            self._weighed(features_df, log_ratios).select(
                *("id", "key", "n_features", "weight"),
                (F.col("weight") + self._noise(F.col("id"))).alias("score"),
                (F.col("n_words") < self.min_words).alias("is_short"),
            )
        )
        sample_size = (
            Fraction(str(self.percent))
            * scored_df.filter("NOT is_short").count()
            // 100
        )
        numbered_df = number_rows(
            scored_df, [], ["is_short", "-score", "id IS NULL", "id"], "place"
        )
        return numbered_df.withColumn(
            "rank", F.when(F.col("place") <= sample_size, F.col("place"))
        )

    def _key(self) -> Column:
        return F.xxhash64(self.id_column, self.text_column)

    def _scanned(self, texts: DataFrame, *passthrough_columns: Column) -> DataFrame:
        """Return the passthrough columns, ``n_words`` and the feature ``buckets`` as packed bytes."""
        features = self.features

        def extract_features(batch: pa.Array) -> Iterator[tuple]:
            for chunk in iter_chunks(batch):
                n_words, buckets = zip(
                    *map(features.scan, chunk.cast(pa.binary()).to_pylist())
                )
                yield n_words, [doc_buckets.tobytes() for doc_buckets in buckets]

        df = texts.select(
            *passthrough_columns, sanitize_text(self.text_column).alias("text")
        )
        return with_computed_columns(
            df, F.col("text"), "n_words long, buckets binary", extract_features
        ).drop("text")

    def _count(self, features_df: DataFrame) -> np.ndarray:
        """Count the features in each bucket. Each task shuffles at most one count per bucket."""
        n_buckets = self.features.n_buckets
        bucket_type = self.features.bucket_type

        def count_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for chunk in chain.from_iterable(
                iter_chunks(batch["buckets"]) for batch in batches
            ):
                np.add.at(counts, np.frombuffer(raw_bytes(chunk)[0], bucket_type), 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = features_df.select("buckets").mapInArrow(
            count_features, "bucket long, n long"
        )
        bucket_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = np.zeros(n_buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
        return totals

    def _weighed(self, features_df: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        bucket_type = self.features.bucket_type

        def compute_weights(batch: pa.Array) -> Iterator[tuple]:
            for packed, byte_offsets in map(raw_bytes, iter_chunks(batch)):
                offsets = byte_offsets // bucket_type.itemsize
                prefix_sums = counts_to_offsets(
                    log_ratios[np.frombuffer(packed, bucket_type)]
                )
                yield np.diff(offsets), np.diff(prefix_sums[offsets])

        return with_computed_columns(
            features_df,
            F.col("buckets"),
            "n_features long, weight long",
            compute_weights,
        )

    def _noise(self, ids: Column) -> Column:
        """Derive Gumbel noise from a hash so it is deterministic across task retries and reruns."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), ids.cast("string")), 256
        )
        uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
