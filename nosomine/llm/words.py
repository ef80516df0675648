"""Vectorized word tokenization, with words stored as offsets and 64-bit hashes in NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nosomine.functions.arrays import counts_to_offsets, concat_ranges, run_offsets

MEGABYTE = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a translation table that maps each byte to its class."""
    return bytes(classify(bytes([byte])) for byte in range(256))


NOT_SPACE = build_byte_class_table(lambda byte: not byte.isspace())
ALPHANUMERIC = build_byte_class_table(lambda byte: byte.isalnum() or not byte.isascii())


def iter_chunks(values: pa.Array, size: int = MEGABYTE) -> Iterator[pa.Array]:
    """Yield chunks of whole rows, each about ``size`` bytes (for texts) or elements (for lists)."""
    get_lengths = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = get_lengths(values).fill_null(0).to_numpy()
    chunk_offsets = run_offsets(counts_to_offsets(lengths)[:-1] // size).tolist()
    for start, stop in zip(chunk_offsets, chunk_offsets[1:]):
        yield values[start:stop]


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, preserving character positions."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into maximal runs of same-class bytes. Class 0 bytes are delimiters.

    Attributes:
        data: The concatenated texts, each followed by a space.
        text_offsets: The byte offset of each text in ``data``.
        starts, lengths: The byte offset and length of each word in ``data``.
        offsets: The index of each text's first word.
    """

    def __init__(self, texts: pa.Array, class_table: bytes) -> None:
        empty, space = pa.array(["", " "], texts.type)
        data, self.text_offsets = raw_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self.data = np.frombuffer(data + b" " * 8, np.uint8)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        runs = run_offsets(byte_classes)
        word_runs = np.flatnonzero(byte_classes[runs[:-1]] != 0)
        self.starts = runs[word_runs]
        self.lengths = runs[word_runs + 1] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def heads(self, size: int = 8) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Hash each full word, processing eight bytes at a time."""
        hashes = (
            hash_uint64(self.heads() + _GOLDEN_GAMMA)
            + self.lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._read(
            self.starts[word_indices] + byte_offsets,
            np.minimum(self.lengths[word_indices] - byte_offsets, 8),
        )
        np.add.at(
            hashes,
            word_indices,
            hash_uint64(
                hash_uint64(blocks) + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA
            ),
        )
        return hashes

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[sizes]


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's word n-grams. A non-empty text with fewer than ``n`` words yields one n-gram.

    Returns:
        The n-gram hashes in text order, and the per-text offsets into them.
    """
    n_words = np.diff(offsets)
    padded_starts = offsets[:-1] + (n - 1) * np.arange(len(n_words))
    size = len(hashes) + (n - 1) * len(n_words)
    padded = np.zeros(size + n, np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = hashes
    rolling_hashes = padded[:size].copy()
    for step in range(1, n):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[step : size + step]
    ngram_counts = np.maximum(n_words - n + 1, n_words > 0)
    return hash_uint64(
        rolling_hashes[concat_ranges(padded_starts, ngram_counts)]
    ), counts_to_offsets(ngram_counts)


class IntegerIndex:
    """A static lookup index over distinct 64-bit integer keys, with a hash bitmap as a prefilter."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._bits = min(24, len(keys).bit_length() + 6)
        self._is_used = np.zeros(1 << self._bits, bool)
        self._is_used[self._slots(keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and in the original keys."""
        candidates = np.flatnonzero(self._is_used.take(self._slots(values)))
        positions = self._sorted[:-1].searchsorted(values[candidates])
        is_match = self._sorted[positions] == values[candidates]
        return candidates[is_match], self._order[positions[is_match]]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * _GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )
