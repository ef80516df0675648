"""Test token offsets and hashes against plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nosomine.llm.words import (
    NOT_SPACE,
    IntegerIndex,
    TokenizedTexts,
    iter_chunks,
    normalize_texts,
    hash_ngrams,
)

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "é", "\0", " ", "\n", "abcdefgh"])).map("".join)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_tokens_are_equal(texts, n):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE
    )
    hashes, offsets = hash_ngrams(tokenized.hashes(), tokenized.offsets, n)
    tokens_by_text = [re.findall(r"[^ \n]+", text) for text in texts]
    ngrams_by_text = [
        [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        ]
        for tokens in tokens_by_text
    ]
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in ngrams_by_text]
    pairs = set(zip(sum(ngrams_by_text, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_contain_each_text_once_in_order(texts, chunk_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < chunk_bytes for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(-40, 40), unique=True), st.lists(st.integers(-50, 50)))
def test_lookup_finds_exactly_the_indexed_values(keys, values):
    value_indices, key_indices = IntegerIndex(np.array(keys, np.int64)).find(
        np.array(values, np.int64)
    )
    expected = [
        (index, keys.index(value))
        for index, value in enumerate(values)
        if value in keys
    ]
    assert list(zip(value_indices, key_indices)) == expected


def test_normalization_preserves_character_offsets():
    assert normalize_texts(pa.array(["İ“É”—ẞ, 中。"])).to_pylist() == ["i é  ß, 中 "]
