"""Dense features and lexicon term extraction for the toxicity model."""

import numpy as np
import pyarrow as pa

from nosomine.functions.arrays import counts_to_offsets
from nosomine.llm.words import (
    ALPHANUMERIC,
    IntegerIndex,
    TokenizedTexts,
    binary_array,
    build_byte_class_table,
    normalize_texts,
    raw_bytes,
)

# Common English insults and profanity. Those of other languages are learned from the labels.
COMMON_INSULTS = tuple(
    "asshole bastard bitch crap cretin disgusting dumb fuck fucking idiot idiots imbecile jerk"
    " loser losers moron morons pathetic scum shit stupid worthless".split()
)

# Second-person words in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton ta tes vous"
    " votre vos tú tus usted ustedes vosotros"
).split()

# Maps leetspeak characters in obfuscated words back to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)

# Words are matched by their full hash and by prefixes of these lengths, which cover inflections.
_STEM_BYTES = 4, 5, 6, 7

# Minimum strengths for a learned term to count as weak, fair and strong evidence.
STRENGTH_THRESHOLDS = 0.3, 0.55, 0.8

# A lexicon match counts as addressed to the reader if a second-person word is within this distance.
_PROXIMITY_WORDS = 4

# Densities use the densest sliding window of this length, so long texts cannot dilute a toxic passage.
_PASSAGE_WORDS = 300
_FIXED_POINT_SCALE = 1 << 20

_LEXICON_FEATURES = "insults", "weak", "fair", "strong", "addressed", "weighted"
_SURFACE_FEATURES = (
    "capitals",
    "digits",
    "outcries",
    "punctuation",
    "disguises",
    "stretches",
)
FEATURES = (
    *_LEXICON_FEATURES,
    *(f"{name}_density" for name in _LEXICON_FEATURES),
    *_SURFACE_FEATURES,
)

_CAPITAL = 1
_DIGIT = 2
_OUTCRY = 3
_PUNCTUATION = 4
_CHARACTER_CLASSES = build_byte_class_table(
    lambda byte: _CAPITAL * byte.isupper()
    + _DIGIT * byte.isdigit()
    + _OUTCRY * (byte in b"!?")
    or _PUNCTUATION * (byte.isascii() and not byte.isalpha() and not byte.isspace())
)
_IS_LETTER = np.frombuffer(build_byte_class_table(bytes.isalpha), bool)
_IS_OBFUSCATION_CHARACTER = np.frombuffer(
    build_byte_class_table(lambda byte: byte in b"0123456789@$!*#%._"), bool
)


class NormalizedTexts:
    """A batch of lowercased texts with leetspeak decoded, plus surface features of the originals.

    Attributes:
        words: The words of all texts.
        terms: Arrays with one term per word: the full-word hashes first, then the stems.
        surface: Per-text rates of capitals, digits, ``!`` and ``?``, other punctuation,
            obfuscation characters between letters, and letters repeated three or more times.
    """

    def __init__(self, texts: pa.Array) -> None:
        raw, offsets = raw_bytes(texts)
        data = np.frombuffer(raw + b" ", np.uint8).copy()
        char_classes = np.frombuffer(raw.translate(_CHARACTER_CLASSES), np.uint8)
        flagged = np.flatnonzero(char_classes != 0)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[offsets] = True

        def filter_between_letters(positions: np.ndarray) -> np.ndarray:
            is_interior = ~is_boundary[positions] & ~is_boundary[positions + 1]
            return positions[
                is_interior
                & _IS_LETTER[data[positions - 1]]
                & _IS_LETTER[data[positions + 1]]
            ]

        obfuscations = filter_between_letters(
            flagged[_IS_OBFUSCATION_CHARACTER[data[flagged]]]
        )
        is_repeat = data[1:] == data[:-1]
        elongations = filter_between_letters(
            np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
        )
        feature_positions = [
            flagged[char_classes[flagged] == code]
            for code in (_CAPITAL, _DIGIT, _OUTCRY, _PUNCTUATION)
        ]
        feature_positions += obfuscations, elongations
        text_lengths = np.maximum(np.diff(offsets), 1)
        self.surface = [
            _count_per_text(positions, offsets) / text_lengths
            for positions in feature_positions
        ]

        data[obfuscations] = _LEETSPEAK_TABLE[data[obfuscations]]
        self.words = TokenizedTexts(
            normalize_texts(binary_array(data, offsets).view(pa.string())), ALPHANUMERIC
        )
        prefixes = self.words.heads()
        self.terms = [
            self.words.hashes(),
            *(prefixes & (1 << 8 * size) - 1 for size in _STEM_BYTES),
        ]


class Lexicon:
    """Predefined insults and learned terms, each with a strength between 0 and 1."""

    def __init__(
        self, insults: tuple[str, ...], terms: np.ndarray, strengths: np.ndarray
    ) -> None:
        self._insults = _build_lookup(insults)
        self._second_person = _build_lookup(_SECOND_PERSON)
        meets_threshold = strengths >= STRENGTH_THRESHOLDS[0]
        self._terms = IntegerIndex(terms[meets_threshold].view(np.uint64))
        self._strengths = strengths[meets_threshold]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix with one row per text and columns in ``FEATURES`` order."""
        normalized = NormalizedTexts(texts)
        words = normalized.words
        strengths = np.zeros(len(words.starts))
        for terms in normalized.terms:
            positions, term_indices = self._terms.find(terms)
            strengths[positions] = np.maximum(
                strengths[positions], self._strengths[term_indices]
            )
        insults, _ = self._insults.find(normalized.terms[0])
        strengths[insults] = 1

        matches = np.flatnonzero(strengths > 0)
        tiers = [
            matches[strengths[matches] >= threshold]
            for threshold in STRENGTH_THRESHOLDS
        ]
        addressed = _filter_near_anchors(
            tiers[1], self._second_person.find(normalized.terms[0])[0], words.offsets
        )
        match_groups = [
            (positions, np.ones(len(positions)))
            for positions in (insults, *tiers, addressed)
        ]
        match_groups.append((matches, strengths[matches] ** 4))
        counts, densities = zip(
            *(_total_and_peak_density(*group, words.offsets) for group in match_groups)
        )
        return np.column_stack([*counts, *densities, *normalized.surface]).astype(
            np.float64
        )


def _build_lookup(words: tuple[str, ...] | list[str]) -> IntegerIndex:
    return IntegerIndex(
        np.unique(NormalizedTexts(pa.array([" ".join(words)])).terms[0])
    )


def _count_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions that fall within each text. ``positions`` must be sorted ascending."""
    return np.diff(np.searchsorted(positions, offsets))


def _total_and_peak_density(
    positions: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total weight at ``positions`` and weight per word in its densest window."""
    # Use fixed-point sums so that results do not depend on the preceding texts in the batch.
    prefix_sums = counts_to_offsets(
        np.rint(weights * _FIXED_POINT_SCALE).astype(np.int64)
    )
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    window_stops = np.searchsorted(
        positions, np.minimum(positions + _PASSAGE_WORDS, offsets[text_indices + 1])
    )
    peaks = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(peaks, text_indices, prefix_sums[window_stops] - prefix_sums[:-1])
    totals = np.diff(prefix_sums[np.searchsorted(positions, offsets)])
    return totals / _FIXED_POINT_SCALE, peaks / _FIXED_POINT_SCALE / np.diff(
        offsets
    ).clip(1, _PASSAGE_WORDS)


def _filter_near_anchors(
    positions: np.ndarray, anchors: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions within ``_PROXIMITY_WORDS`` words of an anchor in the same text."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    window_starts = np.maximum(positions - _PROXIMITY_WORDS, offsets[text_indices])
    window_stops = np.minimum(
        positions + _PROXIMITY_WORDS + 1, offsets[text_indices + 1]
    )
    return positions[
        np.searchsorted(anchors, window_starts) < np.searchsorted(anchors, window_stops)
    ]
