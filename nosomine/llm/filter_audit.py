"""Audit how filter order affects the removals attributed to each filter.

A document's outcome under any order is determined by its *mask*, which has one bit per failed
filter and per label. Each mask maps to a packed integer with one field per counter, step and order.
Summing these integers over the documents of a part updates all counters at once, so the texts are
scanned only once regardless of the number of orders.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nosomine.llm.frames import store, sanitize_text

# Seven filters already produce 35,280 rows per part.
_MAX_FILTERS = 7
_MAX_LOSSES = 4

_COUNTER_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class ExactDuplicateFilter:
    """Rejects a document if one with a lower id, in any part, has identical text."""


Filter = Callable[[Column], Column] | ExactDuplicateFilter
"""A predicate on non-null text that is true for rejected documents. A null result passes."""


def too_few_words(min_words: int) -> Filter:
    """Reject texts with fewer than ``min_words`` words, split on ASCII whitespace."""
    return lambda text: F.size(_words(text)) < min_words


def too_repetitive(percent: int) -> Filter:
    """Reject texts whose percentage of distinct words (case-sensitive) is below ``percent``."""
    return lambda text: (
        100 * _count(F.array_distinct(_words(text))) < percent * _count(_words(text))
    )


def too_many_capitals(percent: int) -> Filter:
    """Reject texts whose percentage of code points in A-Z is above ``percent``."""
    return lambda text: (
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > percent * F.length(text).cast("long")
    )


def contains_any(characters: str) -> Filter:
    """Reject texts that contain any of the given characters."""
    return lambda text: F.array_contains(F.array(*map(text.contains, characters)), True)


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Filter],
    losses: Mapping[str, DataFrame] | None = None,
    part_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step`` (1-based).

    ``kept`` counts documents remaining after the step and ``removed`` those it drops. ``redundant``
    counts those that fail its filter but were dropped earlier, and ``unique_fails`` those that fail
    only its filter. Each loss column counts the removed documents listed in that loss table.
    ``shapley`` sums the filter's removals over all orders; divide it by the number of orders to get
    the filter's Shapley value.

    A null text or part is treated as empty, and texts are never truncated. Repeated rows are all
    counted, and rows with the same id are not duplicates of each other. Rows with a null id are
    excluded from duplicate detection and loss counts. Other columns are ignored, and empty input
    produces no rows.

    Args:
        filters: Up to seven filters, keyed by the letter that represents each in ``filter_order``.
        losses: Up to four DataFrames of document ids, keyed by output column name.
    """
    losses = losses or {}
    if not 0 < len(filters) <= _MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Give 1 to {_MAX_FILTERS} filters, each named by one letter")
    if len(losses) > _MAX_LOSSES:
        raise ValueError(f"Give at most {_MAX_LOSSES} losses")
    df = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        sanitize_text(text_column).alias("text"),
    )
    # Pre-aggregate so that a frequent id, such as null, does not skew the next join.
    masks = (
        _compute_failure_masks(df, list(filters.values()))
        .groupBy("id", "part", "mask")
        .count()
    )
    for bit, loss_df in enumerate(losses.values(), len(filters)):
        masks = _set_mask_bits(
            masks, loss_df.select(F.col(id_column).alias("id")).distinct(), 1 << bit
        )
    mask_counts = (
        masks.groupBy("part", "mask")
        .agg(F.sum("count").alias("count"))
        .groupBy("part")
        .agg(F.expr("map_from_entries(collect_list(struct(mask, count))) AS by_mask"))
    )
    counters = PackedCounters("".join(filters), list(losses))
    return mask_counts.mapInArrow(counters.report, counters.schema)


class PackedCounters:
    """Packs counters into one integer, with a 64-bit field per counter, step and filter order."""

    def __init__(self, letters: str, losses: Sequence[str]) -> None:
        self._letters = letters
        self._n_losses = len(losses)
        self._counts = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *losses,
            "shapley",
        ]
        self._orders = np.array(list(permutations(range(len(letters)))))
        self._packed: dict[int, int] = {}

    @property
    def schema(self) -> str:
        """The DDL schema of the ``report`` output."""
        count_fields = (f"`{name}` long" for name in self._counts)
        return ", ".join(
            ["part string", "filter_order string", "step int", *count_fields]
        )

    def pack(self, mask: int) -> int:
        """Return the packed counts for one document. The mask's low bits flag failed filters."""
        if mask not in self._packed:
            fails = mask >> self._orders & 1
            cum_fails = fails.cumsum(axis=1)
            removed = fails * (cum_fails == 1)
            losses = (
                removed * (mask >> len(self._letters) + n & 1)
                for n in range(self._n_losses)
            )
            shapley = np.bincount(self._orders.ravel(), removed.ravel())[self._orders]
            unique = fails * (cum_fails[:, -1:] == 1)
            fields = np.stack(
                [cum_fails == 0, removed, fails - removed, unique, *losses, shapley]
            )
            self._packed[mask] = int.from_bytes(
                fields.astype(_COUNTER_DTYPE).tobytes(), "little"
            )
        return self._packed[mask]

    def total(self, mask_counts: Mapping[int, int]) -> int:
        """Sum the packed counts, weighted by the number of documents with each mask.

        Raises:
            OverflowError: If a field could overflow. Each document adds at most 1 per order.
        """
        if sum(mask_counts.values()) * len(self._orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError("A part has too many documents for 64-bit counts")
        return sum(count * self.pack(mask) for mask, count in mask_counts.items())

    def unpack(self, total: int) -> dict[str, np.ndarray]:
        """Unpack ``total`` into one array per counter, sorted by filter order and then step."""
        n_bytes = len(self._counts) * self._orders.size * _COUNTER_DTYPE.itemsize
        fields = np.frombuffer(total.to_bytes(n_bytes, "little"), _COUNTER_DTYPE)
        return dict(zip(self._counts, fields.reshape(len(self._counts), -1)))

    def report(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the report rows for each ``part`` from its ``by_mask`` document counts."""
        n_orders, n_steps = self._orders.shape
        orders = np.repeat(
            ["".join(order) for order in permutations(self._letters)], n_steps
        )
        steps = np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n_orders)
        for batch in batches:
            for part, mask_counts in zip(batch["part"], batch["by_mask"]):
                keys = {
                    "part": pa.repeat(part, len(steps)),
                    "filter_order": orders,
                    "step": steps,
                }
                yield pa.record_batch(
                    keys | self.unpack(self.total(dict(mask_counts.as_py())))
                )


def _compute_failure_masks(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Return each row's ``id``, ``part`` and ``mask`` of failed filters."""
    mask, duplicate_bits = F.lit(0), 0
    for bit, predicate in enumerate(filters):
        if isinstance(predicate, ExactDuplicateFilter):
            duplicate_bits |= 1 << bit
        else:
            mask += F.when(predicate(F.col("text")), 1 << bit).otherwise(0)
    if not duplicate_bits:
        return df.select("id", "part", mask.alias("mask"))

    # Flag all rows as duplicates, then clear the flag on the lowest id per digest. Having the id in
    # the join key avoids skew from heavily duplicated texts, and no text is shuffled.
    mask += F.when(F.col("id").isNotNull(), duplicate_bits).otherwise(0)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    flagged_df = store(df.select("id", "part", mask.alias("mask"), digest))
    canonical_ids = flagged_df.groupBy("digest").agg(F.min("id").alias("id"))
    cleared_df = _set_mask_bits(
        flagged_df.filter("id IS NOT NULL"), canonical_ids, -duplicate_bits
    )
    return cleared_df.unionByName(flagged_df.filter("id IS NULL")).drop("digest")


def _set_mask_bits(df: DataFrame, keys_df: DataFrame, bits: int) -> DataFrame:
    """Add ``bits`` to the mask of rows matching ``keys_df``, whose rows must be distinct."""
    joined_df = df.join(
        keys_df.withColumn("bits", F.lit(bits)), keys_df.columns, "left"
    )
    return joined_df.withColumn("mask", F.expr("mask + coalesce(bits, 0)")).drop("bits")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _count(items: Column) -> Column:
    return F.size(items).cast("long")
