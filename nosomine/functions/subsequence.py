"""Longest common subsequence (LCS) length, for which Spark has no built-in function.

``levenshtein`` cannot be used instead because it counts a substitution as one edit, not two.
This module implements the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001),
vectorized over Arrow batches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

_WORD_BITS = 64
_MAX_MASK_CELLS = 1 << 22


def lcs_length(left: str, right: str) -> Column:
    """Return the LCS length of two string columns, in code points."""
    # Marked nondeterministic so Spark does not duplicate the UDF and its inputs in a later filter.
    return F.arrow_udf(subsequence_lengths, IntegerType()).asNondeterministic()(
        left, right
    )


def subsequence_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the LCS length of each pair in a batch. Nulls are treated as empty strings."""
    left = left.fill_null("")
    right = right.fill_null("")
    sizes = np.stack([pc.utf8_length(left), pc.utf8_length(right)])
    in_order = sizes[0] <= sizes[1]
    shorter = pc.if_else(in_order, left, right)
    longer = pc.if_else(in_order, right, left)
    fits_in_word = sizes.min(axis=0) <= _WORD_BITS
    # Bucket pairs by the length of the longer string so that similar sizes are processed together.
    _, size_buckets = np.frexp(sizes.max(axis=0) // _WORD_BITS)
    lengths = np.zeros(len(left), np.int32)
    for bucket in np.unique(size_buckets[fits_in_word]):
        rows = fits_in_word & (size_buckets == bucket)
        lengths[rows] = _lcs_length_vectorized(
            shorter.filter(rows), longer.filter(rows)
        )
    for row in np.flatnonzero(~fits_in_word):
        lengths[row] = _lcs_length_bigint(shorter[row].as_py(), longer[row].as_py())
    return pa.array(lengths)


def _to_code_point_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded code point matrix of the distinct strings and each input's row index."""
    encoded = texts.dictionary_encode()
    distinct = np.array(encoded.dictionary.to_pylist(), dtype=str)
    return (
        distinct.view(np.uint32).reshape(len(distinct), -1),
        encoded.indices.to_numpy(),
    )


def _lcs_length_vectorized(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute LCS lengths for all pairs at once, one character of ``right`` per step.

    Each ``left`` string must fit in a 64-bit word at one bit per character.
    """
    left_points, left_rows = _to_code_point_matrix(left)
    right_points, right_rows = _to_code_point_matrix(right)
    alphabet = np.unique(
        np.concatenate([[0], left_points.ravel(), right_points.ravel()])
    )
    if len(left_points) * len(alphabet) > _MAX_MASK_CELLS:
        halves = slice(len(left) // 2), slice(len(left) // 2, None)
        return np.concatenate(
            [_lcs_length_vectorized(left[half], right[half]) for half in halves]
        )

    masks = np.zeros((len(left_points), len(alphabet)), np.uint64)
    for position, char_ids in enumerate(np.searchsorted(alphabet, left_points).T):
        masks[np.arange(len(masks)), char_ids] |= np.uint64(1 << position)
    masks[:, 0] = 0

    unmatched = np.full(len(left), np.iinfo(np.uint64).max, np.uint64)
    for char_ids in np.searchsorted(alphabet, right_points).T:
        matches = unmatched & masks[left_rows, char_ids[right_rows]]
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched)


def _lcs_length_bigint(shorter: str, longer: str) -> int:
    """Compute the LCS length of one pair with the same recurrence on arbitrary-precision ints."""
    masks: dict[str, int] = {}
    for position, char in enumerate(shorter):
        masks[char] = masks.get(char, 0) | 1 << position
    unmatched = -1
    for char in longer:
        matches = unmatched & masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (~unmatched).bit_count()
