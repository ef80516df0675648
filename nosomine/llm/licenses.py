"""Find license notices anywhere in documents.

Each text is scanned with sliding windows of several sizes. MinHash LSH retrieves candidate notices
of the corresponding size for each window, which are then verified by exact shingle containment.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.llm.frames import sanitize_text, with_computed_columns
from nosomine.llm.license_notices import (
    DISTINGUISHING_WORDS_PATTERN,
    standard_notices,
    parse_spdx_tag,
)
from nosomine.llm.words import (
    ALPHANUMERIC,
    IntegerIndex,
    TokenizedTexts,
    iter_chunks,
    normalize_texts,
    hash_ngrams,
    hash_uint64,
)

_SHINGLE_WORDS = 2

# Maximum length of a match relative to its notice, to allow for inserted words.
_MAX_SPAN_RATIO = 1.25

# Long texts are MinHashed in segments of this many shingles, plus an overlap of one window.
_SEGMENT_SIZE = 2048

_MATCHES_SCHEMA = (
    "matches array<struct<license string, containment double, start int, stop int>>"
)


class Match(NamedTuple):
    """A matched notice: its ``license``, the fraction of its shingles found, and its span."""

    license: str
    containment: float
    start: int
    stop: int


class _Notice(NamedTuple):
    license: str
    shingles: frozenset[int]
    needed: int
    span: int
    deciding: tuple[bytes, ...]


def scan_licenses(
    documents: DataFrame, index: "NoticeIndex | None" = None, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``matches``, ordered by position, and their sorted, distinct ``licenses``.

    A match has a ``license``, a ``containment``, and ``start`` and ``stop`` offsets in code points.
    Case and punctuation are ignored. Among overlapping matches, the one with the highest count of
    found minus missing shingles is kept, with ties broken by position and then license name. Null
    and empty texts get empty lists, and texts are never truncated. An SPDX tag produces one match
    per license in its expression. No shuffle is required.

    Args:
        index: The notices to search for. Defaults to the standard notices of common licenses.
    """
    index = index or NoticeIndex(standard_notices())
    scanned = with_computed_columns(
        documents,
        sanitize_text(text_column),
        _MATCHES_SCHEMA,
        lambda batch: ([index.scan(texts)] for texts in iter_chunks(batch)),
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


class NoticeIndex:
    """A MinHash LSH index built from ``(license_id, notice_text)`` pairs.

    A notice matches a text span that is at most 25% longer than the notice and contains at least
    ``min_containment`` of its distinct two-word shingles. Windows are three strides long, with each
    notice's stride chosen so that any such span fits in one window. This gives a lower bound on the
    Jaccard similarity ``j`` of window and notice. The number of two-hash bands is then chosen so
    that the false negative probability ``(1 - j * j) ** bands`` is at most ``miss_chance``.

    Similar licenses can differ by a single word, so a span must also contain exactly the notice's
    distinguishing words, with none changed or added. ``deciding_words`` is the regex that
    identifies them, matched against whole lowercase words.
    """

    def __init__(
        self,
        notices: Iterable[tuple[str, str]],
        min_containment: float = 0.8,
        miss_chance: float = 1e-4,
        deciding_words: str = DISTINGUISHING_WORDS_PATTERN,
    ) -> None:
        if not (0 < min_containment <= 1 and 0 < miss_chance < 1):
            raise ValueError("min_containment and miss_chance must lie between 0 and 1")
        by_stride = defaultdict(list)
        self.n_bands = defaultdict(int)
        self._is_deciding = re.compile(deciding_words.encode())
        self._names = {}
        for license_id, notice_text in notices:
            self._names[license_id.lower()] = license_id
            words, shingles, _ = _shingle_texts(pa.array([notice_text]))
            if len(words.starts) < _SHINGLE_WORDS:
                raise ValueError(
                    f"A notice of {license_id} has fewer than {_SHINGLE_WORDS} words"
                )
            shingle_set = frozenset(shingles.tolist())
            min_overlap = math.ceil(round(min_containment * len(shingle_set), 9))
            max_span = math.ceil(_MAX_SPAN_RATIO * len(shingles))
            stride = 1 << (max_span // 2 - 1).bit_length()
            min_similarity = min_overlap / (3 * stride + len(shingle_set) - min_overlap)
            n_bands = math.ceil(
                math.log(miss_chance) / math.log1p(-(min_similarity**2))
            )
            self.n_bands[stride] = max(self.n_bands[stride], n_bands)
            distinguishing_words = self._deciding(words, 0, len(words.starts))
            by_stride[stride].append(
                _Notice(
                    license_id, shingle_set, min_overlap, max_span, distinguishing_words
                )
            )

        seeds = np.arange(
            1, 2 * max(self.n_bands.values(), default=0) + 1, dtype=np.uint64
        )
        self._multipliers = hash_uint64(seeds).astype(np.uint32) | 1
        self._tables = {
            stride: self._table(stride, group) for stride, group in by_stride.items()
        }
        self._widest = max(by_stride, default=0)

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the license matches for each text."""
        words, all_shingles, offsets = _shingle_texts(texts)
        results = []
        for text_index in range(len(texts)):
            shingles = all_shingles[offsets[text_index] : offsets[text_index + 1]]
            candidates = set()
            word_offset = words.offsets[text_index]
            for notice, start, stop in set(self._retrieve(shingles)):
                for cost, match in _verify(notice, shingles[start:stop], start):
                    span = word_offset + match.start, word_offset + match.stop
                    if self._deciding(words, *span) == notice.deciding:
                        candidates.add((cost, match))
            matches = _to_code_point_offsets(
                _select_non_overlapping(candidates), words, text_index
            )
            results.append(
                self._with_members(matches, texts[text_index].as_py())
                if matches
                else []
            )
        return results

    def _deciding(
        self, words: TokenizedTexts, start: int, stop: int
    ) -> tuple[bytes, ...]:
        byte_spans = zip(
            words.starts[start:stop].tolist(), words.lengths[start:stop].tolist()
        )
        tokens = (
            words.data[offset : offset + length].tobytes()
            for offset, length in byte_spans
        )
        return tuple(filter(self._is_deciding.fullmatch, tokens))

    def _with_members(self, matches: list[Match], text: str) -> list[Match]:
        """Expand each SPDX tag match into one match per license in its expression."""
        expanded = []
        for match in matches:
            licenses = parse_spdx_tag(text, match.start)
            tag_matches = [
                Match(self._names.get(name.lower(), name), 1.0, *span)
                for name, *span in licenses
            ]
            expanded += tag_matches or [match]
        return expanded

    def _hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per shingle and one column per hash function."""
        return shingles.astype(np.uint32)[:, None] * self._multipliers

    def _bands(self, signatures: np.ndarray, stride: int) -> np.ndarray:
        return signatures[:, : 2 * self.n_bands[stride]].view(np.uint64).ravel()

    def _table(
        self, stride: int, notices: list[_Notice]
    ) -> tuple[IntegerIndex, list[list[_Notice]]]:
        buckets = defaultdict(list)
        for notice in notices:
            hashes = self._hashes(np.fromiter(notice.shingles, np.uint64))
            for band in self._bands(hashes.min(axis=0, keepdims=True), stride).tolist():
                buckets[band].append(notice)
        return IntegerIndex(np.fromiter(buckets, np.uint64)), list(buckets.values())

    def _retrieve(self, shingles: np.ndarray) -> Iterator[tuple[_Notice, int, int]]:
        """Yield each notice that shares an LSH band with a window, and that window's range."""
        segment_size = max(_SEGMENT_SIZE, self._widest)
        for segment_start in range(0, len(shingles), segment_size):
            minhashes = self._hashes(
                shingles[
                    segment_start : segment_start + segment_size + 2 * self._widest
                ]
            )
            stride = 1
            while stride <= self._widest:
                if stride in self._tables:
                    stride_minhashes = minhashes[:, : 2 * self.n_bands[stride]]
                    signatures = stride_minhashes.copy()
                    np.minimum(
                        signatures[:-1], stride_minhashes[1:], out=signatures[:-1]
                    )
                    np.minimum(
                        signatures[:-2], stride_minhashes[2:], out=signatures[:-2]
                    )
                    band_index, buckets = self._tables[stride]
                    positions, bucket_ids = band_index.find(
                        self._bands(signatures, stride)
                    )
                    for position, bucket_id in zip(
                        positions.tolist(), bucket_ids.tolist()
                    ):
                        start = (
                            segment_start + position // self.n_bands[stride] * stride
                        )
                        yield from (
                            (notice, start, start + 3 * stride)
                            for notice in buckets[bucket_id]
                        )
                n_pairs = len(minhashes) // 2
                np.minimum(
                    minhashes[::2][:n_pairs],
                    minhashes[1::2],
                    out=minhashes[::2][:n_pairs],
                )
                minhashes, stride = minhashes[::2], 2 * stride


def _shingle_texts(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    words = TokenizedTexts(normalize_texts(texts), ALPHANUMERIC)
    return words, *hash_ngrams(words.hashes(), words.offsets, _SHINGLE_WORDS)


def _verify(
    notice: _Notice, window: np.ndarray, window_start: int
) -> Iterator[tuple[int, Match]]:
    """Yield ``(cost, match)`` for each match in a window, with offsets in words.

    The cost is the number of the notice's shingles that are missing minus the number found.
    """
    hits = [
        hit
        for hit in enumerate(window.tolist(), window_start)
        if hit[1] in notice.shingles
    ]
    for i in range(len(hits) - notice.needed + 1):
        start, first_positions = hits[i][0], {}
        for position, shingle in hits[i:]:
            if position < start + notice.span:
                first_positions.setdefault(shingle, position)
        if len(first_positions) >= notice.needed:
            size = len(notice.shingles)
            stop = max(first_positions.values()) + _SHINGLE_WORDS
            yield size - 2 * len(first_positions), Match(
                notice.license, len(first_positions) / size, start, stop
            )


def _select_non_overlapping(candidates: set[tuple[int, Match]]) -> list[Match]:
    selected, covered_positions = [], set()
    for _, match in sorted(
        candidates, key=lambda item: (item[0], item[1].start, item[1])
    ):
        if covered_positions.isdisjoint(range(match.start, match.stop)):
            covered_positions.update(range(match.start, match.stop))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _to_code_point_offsets(
    matches: list[Match], words: TokenizedTexts, text_index: int
) -> list[Match]:
    if not matches:
        return []
    text_start, text_stop = words.text_offsets[text_index : text_index + 2]
    char_starts = text_start + np.flatnonzero(
        words.data[text_start:text_stop] & 0xC0 != 0x80
    )
    first_words, last_words = (
        words.offsets[text_index] + np.array([(m.start, m.stop - 1) for m in matches]).T
    )
    starts = np.searchsorted(char_starts, words.starts[first_words]).tolist()
    stops = np.searchsorted(
        char_starts, words.starts[last_words] + words.lengths[last_words]
    ).tolist()
    return [
        m._replace(start=start, stop=stop)
        for m, start, stop in zip(matches, starts, stops)
    ]
