"""Byte-pair encoding and decoding of DataFrame columns.

Instead of repeatedly scanning each word for its best pair, a task indexes the positions of every
pair across the distinct pieces of a large batch. It then processes the merge ranks in ascending
order, merges all occurrences of a rank at once, and adds the new adjacent pairs to the index.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import concat_ranges, run_offsets
from nosomine.llm.frames import sanitize_text, with_computed_columns
from nosomine.llm.vocabulary import Vocabulary, encode_pair_keys
from nosomine.llm.words import (
    MEGABYTE,
    binary_array,
    iter_chunks,
    list_array,
    raw_bytes,
)

# Bytes of text whose pieces are deduplicated together, and bytes of distinct pieces per index.
_BATCH_BYTES = 8 * MEGABYTE
_INDEX_BYTES = 2 * MEGABYTE

_NO_TOKEN = -1


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids``. Null or empty text yields no tokens.

    No special tokens are inserted, but any that appear literally in the text map to their ids.
    Overlapping occurrences of a pair are merged leftmost first. Requires no shuffle.

    Args:
        packed: Return the ids as one binary value of little-endian 32-bit integers instead of a
            list. This is the layout that training data loaders memory-map.
        round_trip: Also add a ``decoded`` column. This uses half the memory of a separate
            ``decode`` call, which needs a second Python process per task.
    """

    def encode_batch(batch: pa.Array) -> Iterator[list]:
        for texts in iter_chunks(batch, _BATCH_BYTES):
            for ids in encode_texts(vocabulary, texts):
                decoded = (
                    [_decode_token_ids(vocabulary.spellings, ids)] if round_trip else []
                )
                yield [_pack_token_ids(ids) if packed else ids, *decoded]

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return with_computed_columns(
        documents, sanitize_text(text_column), schema, encode_batch
    )


def decode(
    documents: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings
    decoded_df = with_computed_columns(
        documents,
        F.coalesce(F.col(ids_column).try_cast("array<int>"), F.array()),
        "decoded binary",
        lambda batch: (
            [_decode_token_ids(token_bytes, ids)] for ids in iter_chunks(batch)
        ),
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded"))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the token id lists for consecutive chunks of ``texts``."""
    pieces, offsets = zip(*map(vocabulary.pieces, iter_chunks(texts)))
    pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    distinct_chunks = iter_chunks(pieces.dictionary, _INDEX_BYTES)
    merged = [_PairIndex(vocabulary, chunk).merge() for chunk in distinct_chunks]
    ids_by_piece = pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()
    pending = pieces.indices
    for text_offsets in offsets:
        ids = ids_by_piece.take(pending[: text_offsets[-1]])
        pending = pending[text_offsets[-1] :]
        yield list_array(ids.flatten(), _offsets(ids)[text_offsets])


class _PairIndex:
    """Stores each piece's tokens as a linked list and indexes the positions of mergeable pairs.

    Entries invalidated by an adjacent merge stay in the index and are filtered out lazily when
    their rank is processed. One sentinel position with no token borders every piece.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array) -> None:
        self._vocabulary = vocabulary
        raw, self._offsets = raw_bytes(pieces)
        sentinel = len(raw)
        self._tokens = vocabulary.byte_ids[np.frombuffer(raw + b" ", np.uint8)]
        self._tokens[sentinel] = _NO_TOKEN
        for token, token_id in vocabulary.added_tokens.items():
            if (piece_idx := pieces.index(token).as_py()) >= 0:
                self._tokens[
                    self._offsets[piece_idx] : self._offsets[piece_idx + 1]
                ] = _NO_TOKEN
                self._tokens[self._offsets[piece_idx]] = token_id

        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[self._offsets - 1] = self._previous[self._offsets] = sentinel
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for chunk in np.array_split(positions, sentinel // MEGABYTE * 2 + 1):
            self._add_pairs(chunk)

    def merge(self) -> pa.Array:
        """Apply all merges and return the token ids of each piece."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._tokens != _NO_TOKEN)
        return list_array(
            self._tokens[remaining], np.searchsorted(remaining, self._offsets)
        )

    def _apply(self, rank: int) -> None:
        tokens, next_pos = self._tokens, self._next
        left, right, merged = self._vocabulary.merges[rank].tolist()
        starts = np.concatenate(self._occurrences.pop(rank), dtype=np.intp)
        starts = starts[
            (tokens[starts] == left) & (tokens.take(next_pos[starts]) == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = np.unique(starts)
            overlaps = np.append(False, next_pos[starts[:-1]] == starts[1:])
            starts = starts[
                concat_ranges(0, np.diff(run_offsets(np.cumsum(~overlaps)))) % 2 == 0
            ]
        right_pos = next_pos[starts]
        tokens[starts] = merged
        tokens.put(right_pos, _NO_TOKEN)
        next_pos[starts] = successors = next_pos.take(right_pos)
        self._previous[successors] = starts
        self._add_pairs(np.concatenate([self._previous[starts], starts]))

    def _add_pairs(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        pair_keys = encode_pair_keys(
            self._tokens[starts], self._tokens.take(self._next[starts])
        )
        found, ranks = self._vocabulary.ranks.find(pair_keys)
        sorted_keys = np.sort(encode_pair_keys(ranks, starts[found]))
        ranks = sorted_keys >> 32
        starts = sorted_keys.astype(np.int32)
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(starts[start:stop])


def _offsets(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return binary_array(
        id_lists.flatten().to_numpy().astype("<u4"), 4 * _offsets(id_lists)
    )


def _decode_token_ids(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    data, offsets = raw_bytes(token_bytes.take(pc.if_else(is_known, ids, None)))
    return binary_array(data, offsets[_offsets(id_lists)])
