"""The Murmur3 hash of the SQL function ``hash``, for many values at once inside tasks."""

import numpy as np
import pyarrow as pa

SEED = 42


def hash_ints(values: np.ndarray, seeds: np.ndarray | int = SEED) -> np.ndarray:
    """The unsigned hash of each integer or boolean. To hash a tuple, seed each with the last."""
    return _finalize_hash(_mix_hash(np.uint32(seeds), values.astype(np.uint32)), 4)


def hash_texts(texts: pa.Array, seeds: np.ndarray | int = SEED) -> np.ndarray:
    """The unsigned hash of each text, which is read four bytes at a time and in the end singly."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    singles = np.frombuffer(bytes(data or b"") + bytes(4), np.int8)
    fours = np.ndarray(len(singles) - 3, "<i4", singles, strides=(1,))
    hashes = np.full(len(texts), seeds, np.uint32)
    lengths = np.diff(offsets)
    rows = np.flatnonzero(lengths)
    at, left = offsets[rows], lengths[rows]
    while len(rows):
        steps = np.where(left >= 4, 4, 1)
        blocks = np.where(left >= 4, fours[at], singles[at])
        hashes[rows] = _mix_hash(hashes[rows], blocks.astype(np.uint32))
        goes_on = left > steps
        rows = rows[goes_on]
        at = (at + steps)[goes_on]
        left = (left - steps)[goes_on]
    return _finalize_hash(hashes, lengths.astype(np.uint32))


def _mix_hash(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    blocks = blocks * 0xCC9E2D51
    hashes = hashes ^ (blocks << 15 | blocks >> 17) * 0x1B873593
    return (hashes << 13 | hashes >> 19) * 5 + 0xE6546B64


def _finalize_hash(hashes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    hashes = hashes ^ lengths
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return hashes ^ hashes >> 16
