"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nosomine.llm import queries
from nosomine.llm.resampling import HashedNgrams, ImportanceResampler
from tests.expected import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    add_conflicting_columns,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text, features):
    words = tokenize(text)
    return [
        zlib.crc32(" ".join(words[start : start + n]).encode()) % features.n_buckets
        for n in range(features.shortest, features.longest + 1)
        for start in range(len(words) - n + 1)
    ]


def compute_expected_scores(rows, targets, resampler):
    n_buckets = resampler.features.n_buckets
    doc_buckets = [hash_ngrams(text, resampler.features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, resampler.features)
    )
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log((target_counts[bucket] + 1) * n_source / ((n + 1) * n_target))
        )
        for bucket, n in source_counts.items()
    }
    scored = []
    for (doc_id, _), buckets in zip(rows, doc_buckets):
        hash_key = f"{resampler.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None]
        )
    eligible = [
        row
        for row, (_, t) in zip(scored, rows)
        if len(tokenize(t)) >= resampler.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: resampler.percent * len(eligible) // 100], 1):
        row[4] = rank
    return scored


def texts(spark, *values):
    return documents(spark, enumerate(values)).select("text")


@given(st.text("aZ9_ -\n\0éİ\x85\xa0😀"), st.integers(1, 3), st.integers(0, 2))
def test_scan_finds_all_overlapping_ngrams(text, min_n, extra_n):
    features = HashedNgrams(min_n, min_n + extra_n, 70_000)
    n_words, buckets = features.scan(text.encode())
    assert (n_words, buckets.tolist()) == (
        len(tokenize(text)),
        hash_ngrams(text, features),
    )


def test_query_matches_brute_force(spark, corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ]
    targets = [row["text"] for row in read_table_rows(corpus, "benchmark")]
    expected = compute_expected_scores(
        rows, targets, ImportanceResampler(HashedNgrams(1, 1), seed=2024)
    )
    result_df = queries.resampled_documents(spark, corpus)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("targets", [[], [None, "", prose("no id")]])
def test_edge_case_rows_match_brute_force(spark, targets):
    resampler = ImportanceResampler(HashedNgrams(1, 3, 256), percent=75, min_words=1)
    input_df = make_edge_case_documents(spark)
    expected = compute_expected_scores(
        input_df.select("doc_id", "text").collect(), targets, resampler
    )
    assert_same_rows(
        resampler.rank(input_df, texts(spark, *targets)).collect(), expected
    )


def test_breaks_score_ties_among_duplicates_by_lowest_id(crowded_spark):
    rows = [(doc_id, "one text") for doc_id in range(-500, 500)]
    resampler = ImportanceResampler(percent=90, min_words=2)
    actual = resampler.rank(
        documents(crowded_spark, rows), texts(crowded_spark, "one")
    ).collect()
    assert len({row.score for row in actual}) < 950
    assert_same_rows(actual, compute_expected_scores(rows, ["one"], resampler))


def test_sample_matches_target_domain_and_preserves_columns(spark):
    def make_legal_text(seed):
        return " ".join(f"clause{(seed * 7 + n * n) % 40}" for n in range(30))

    rows = [(n, make_legal_text(n) if n % 5 == 0 else prose(n)) for n in range(200)] + [
        (200, "clause1")
    ]
    input_df = add_conflicting_columns(documents(spark, rows))
    sampled_df = ImportanceResampler().sample(
        input_df, texts(spark, *map(make_legal_text, range(1000, 1050)))
    )
    assert sampled_df.columns == input_df.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 20 and all(doc_id % 5 == 0 and doc_id < 200 for doc_id in ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        ImportanceResampler().rank(documents(spark, []), texts(spark, "a")).collect()
        == []
    )
