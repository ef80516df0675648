"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nosomine.llm.words import (
    IntegerIndex,
    binary_array,
    build_byte_class_table,
    raw_bytes,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ASCII_CHAR_CLASSES = build_byte_class_table(
    lambda byte: _LETTER * byte.isalpha()
    + _NUMBER * byte.isdigit()
    + _SPACE * byte.isspace()
)

# Suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer.

    Attributes:
        spellings: The bytes of each token id, empty for unused ids.
        byte_ids: The token id of each single byte.
        merges: The ids of the left, right and merged tokens for each rank.
        ranks: Merge rank lookup, keyed by ``encode_pair_keys``.
        added_tokens: The ids of the strings that are never split or merged.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    ranks: IntegerIndex
    added_tokens: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a local ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Raises:
            ValueError: If the file specifies anything other than plain byte-level BPE.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        raw_merges = spec["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        rank_by_id = np.full(max(ids.values()) + 1, -1)
        rank_by_id[merges[:, 2]] = np.arange(len(merges))
        if (rank_by_id[merges[:, :2]].max(axis=1) > np.arange(len(merges))).any():
            raise ValueError("A merge uses a token that a later merge makes")

        added_tokens = {
            token["content"].encode(): token["id"]
            for token in spec.get("added_tokens", [])
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        bytes_by_id = {token_id: text for text, token_id in added_tokens.items()}
        for token, token_id in ids.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
        return cls(
            spellings=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 1)
                ]
            ),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            merges=merges,
            ranks=IntegerIndex(encode_pair_keys(merges[:, 0], merges[:, 1])),
            added_tokens=added_tokens,
        )

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens, which merges never cross, and return them with per-text offsets.

        A pre-token is an added token, a contraction, or a run of letters, digits, whitespace or
        other characters. The last whitespace character before non-whitespace is split off: a plain
        space joins the next pre-token, and any other whitespace character becomes its own.
        """
        raw, offsets = raw_bytes(texts)
        data = np.frombuffer(raw + bytes(3), np.uint8)
        char_classes = _classify_utf8_bytes(raw)
        added_tokens = sorted(self.added_tokens, key=len, reverse=True)
        added_pattern = re.compile(b"|".join(map(re.escape, added_tokens)) or b"(?!)")
        text_spans = pairwise(offsets.tolist())
        added_spans = [
            match.span()
            for span in text_spans
            for match in added_pattern.finditer(raw, *span)
        ]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, np.int64)] = True

        is_start = is_boundary.copy()
        is_start[1 : len(raw)] |= char_classes[1:] != char_classes[:-1]
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(raw)]
        )
        is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + step] == byte) & ~is_boundary[matches + step]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        split_offsets = np.flatnonzero(is_start)
        return binary_array(raw, split_offsets), np.searchsorted(split_offsets, offsets)


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a single 64-bit key."""
    return left.astype(np.int64) << 32 | right


def _classify_utf8_bytes(raw: bytes) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    char_classes = np.frombuffer(raw.translate(_ASCII_CHAR_CLASSES), np.uint8).copy()
    data = np.frombuffer(raw, np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = binary_array(data[non_ascii], offsets).view(pa.string())
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    char_classes[non_ascii] = np.select(
        masks, [_LETTER, _NUMBER, _SPACE], _OTHER
    ).repeat(np.diff(offsets))
    return char_classes


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: Latin-1 for visible bytes, U+0100 onward for the rest."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1_chars
    ]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(name)
            for token in spec.get("added_tokens", [])
            for name in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer, affixes or dropout is supported"
        )
