"""Test BPE encoding and decoding against the tokenizers library. Edge-case texts are synthetic."""

import hashlib
import os
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nosomine.llm import bpe, queries
from nosomine.llm.vocabulary import Vocabulary
from tests.llm.made_up import (
    assert_input_preserved,
    make_edge_case_documents,
    read_table_rows,
)

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
VOCABULARY = queries.load_default_vocabulary()


def encode_with_reference(texts):
    return [
        encoded.ids
        for encoded in REFERENCE_TOKENIZER.encode_batch(texts, add_special_tokens=False)
    ]


def assert_encoding_matches_reference(texts):
    ids = pa.chunked_array(bpe.encode_texts(VOCABULARY, pa.array(texts))).to_pylist()
    for text, actual, expected in zip(
        texts, ids, encode_with_reference(texts), strict=True
    ):
        assert actual == expected, repr(text)


def test_encodes_contractions_whitespace_and_special_tokens_in_any_order():
    parts = [*"'stdS \n\t 　\x1c\x85\0é1²!😀", "re", "ll", "  ", "<|endoftext|>", "<|"]
    rng = random.Random(0)
    assert_encoding_matches_reference(
        ["".join(rng.choices(parts, k=n % 13)) for n in range(20_000)]
    )


@pytest.mark.parametrize("between", [[], [""]])
def test_special_tokens_do_not_span_text_boundaries(between):
    text = "abc <|endoftext|> def"
    assert_encoding_matches_reference(
        [t for pos in range(22) for t in (text[:pos], *between, text[pos:])]
    )


def test_first_four_unicode_planes_match_reference():
    pieces = (f"{chr(n)}'s" for n in range(4 << 16) if not 0xD800 <= n < 0xE000)
    assert_encoding_matches_reference(["".join(chunk) for chunk in batched(pieces, 64)])


def test_overlapping_pairs_merge_left_to_right():
    assert_encoding_matches_reference(
        [unit * n for unit in ("ab", *"a =0\n") for n in range(140)]
    )


def test_edge_case_rows_round_trip(spark):
    source = make_edge_case_documents(spark)
    result = bpe.decode(bpe.encode(source, VOCABULARY), VOCABULARY)
    rows = assert_input_preserved(result, source, "token_ids", "decoded")
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert [row.token_ids for row in rows] == encode_with_reference(
        [row.decoded for row in rows]
    )
    assert (
        bpe.decode(bpe.encode(source.limit(0), VOCABULARY), VOCABULARY).collect() == []
    )


def test_decoding_invalid_sequences_and_unknown_ids_matches_reference(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(90, 260), 50256, 99_999], k=n % 7) for n in range(2000)
    ]
    expected = [
        *REFERENCE_TOKENIZER.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]
    rows = list(enumerate([*sequences, None, [None, -1, 64]]))
    decoded = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<long>"), VOCABULARY
    )
    assert [row.decoded for row in sorted(decoded.collect())] == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        Vocabulary.load(f"{TOKENIZER_DIR}/word_bpe_49k.json")


def test_token_digests_match_reference(spark, corpus):
    rows = read_table_rows(corpus, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(rows, encode_with_reference([row["text"] for row in rows]))
    ]
    assert sorted(queries.token_digests(spark, corpus).collect()) == expected
