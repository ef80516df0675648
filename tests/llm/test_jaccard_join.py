"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nosomine.llm import queries
from nosomine.llm.jaccard_join import JaccardJoin
from nosomine.llm.shingle_sets import PARITY_WORDS, pack_postings, unpack_postings
from tests.expected import assert_same_rows
from tests.llm.made_up import (
    assert_input_preserved,
    run_duckdb_query,
    documents,
    compute_component_ids,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
    words,
)


def make_near_duplicate_texts():
    """Generate near-duplicates of varying length, with similarities around any threshold."""
    rng, texts = random.Random(0), []
    for group, length in enumerate([1, 2, 5, 6, 8, 9, 10, 13, 17, 24, 40, 40, 90, 200]):
        variants = [words(group, length) + words("passage", 30) * (length >= 40)]
        for _ in range(rng.choice([3, 8, 30])):
            variant = list(rng.choice(variants))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            inserted = words(rng.random(), rng.randint(0, 2))
            variant[pos : pos + rng.randint(0, 1)] = inserted
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def compute_expected_pairs(texts, threshold, n_words):
    tokenized = [text.split() for text in texts]
    sets = [
        {tuple(w[i : i + n_words]) for i in range(max(len(w) - n_words + 1, 1))}
        for w in tokenized
    ]
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(texts)), 2)
        if tokenized[a] and tokenized[b]
    }
    return {
        pair: sim
        for pair, sim in similarities.items()
        if sim >= Fraction(str(threshold))
    }


class JaccardJoinSpy(JaccardJoin):
    """JaccardJoin that records the number of verified pairs and the chosen boundary."""

    def __post_init__(self):
        self.n_verified, self.chosen = 0, None

    def _verify(self, pairs, sets):
        self.n_verified += pairs.count()
        return super()._verify(pairs, sets)

    def _cheapest_boundary(self, prefixes):
        self.chosen = super()._cheapest_boundary(prefixes)
        return self.chosen


def test_group_representative_is_lowest_remaining_id(spark):
    texts = make_near_duplicate_texts()
    groups = compute_component_ids(
        range(len(texts)), list(compute_expected_pairs(texts, 0.8, 5))
    )
    remaining = [doc_id for doc_id in range(len(texts)) if doc_id % 3]
    expected = [
        (b,)
        for b in remaining
        if any(a < b and groups[a] == groups[b] for a in remaining)
    ]
    remaining_df = documents(
        spark, [(doc_id, None) for doc_id in (*remaining, *remaining, None, -1)]
    )
    result_df = JaccardJoin().later_members(
        documents(spark, enumerate(texts)), remaining_df
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(("threshold", "n_words"), [(0.8, 5), (0.5, 2)])
def test_groups_match_brute_force(either_spark, threshold, n_words):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(threshold, n_words, bucket_postings=2000)
    result_df = join.groups(documents(either_spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    edges = list(compute_expected_pairs(texts, threshold, n_words))
    assert dict(result_df.collect()) == compute_component_ids(range(len(texts)), edges)


@pytest.mark.parametrize(
    ("threshold", "boundary"), [(0.8, 12), (0.3, 0), (0.3, 3), (0.8, 10_000)]
)
def test_pairs_match_brute_force_for_any_boundary(spark, threshold, boundary):
    texts = make_near_duplicate_texts()
    edges = compute_expected_pairs(texts, threshold, 5)
    exact_duplicates = {b for (_, b), similarity in edges.items() if similarity == 1}
    expected = [
        (a, b, float(similarity))
        for (a, b), similarity in edges.items()
        if a not in exact_duplicates and (similarity == 1 or b not in exact_duplicates)
    ]
    result_df = JaccardJoin(threshold, boundary=boundary).pairs(
        documents(spark, enumerate(texts))
    )
    assert_same_rows(result_df.collect(), expected)


def test_finds_pair_when_each_set_has_minority_label_in_one_posting_list(spark):
    def make_set_row(key, label, *prefix_tokens):
        return (
            key,
            key,
            8,
            [*prefix_tokens, *range(100, 106)],
            [0] * PARITY_WORDS,
            label,
        )

    sets = [
        make_set_row(1, 1, 11, 12),
        make_set_row(2, 2, 11, 12),
        make_set_row(3, 1, 1, 11),
        make_set_row(4, 2, 2, 12),
    ]
    schema = "key long, id long, size long, tokens array<long>, parity array<long>, label long"
    pairs_df = JaccardJoin()._overlapping(spark.createDataFrame(sets, schema))
    assert [1, 2] in map(sorted, pairs_df.select("key_a", "key_b").collect())


def test_verified_pair_count_is_linear_for_large_group_and_common_passage(spark):
    near_duplicates = [f"{prose('original', 80)} copy{i}" for i in range(3000)]
    passage_texts = [f"{prose(i, 30)} {prose('passage', 60)}" for i in range(3000)]
    join = JaccardJoinSpy()
    actual = join.groups(
        documents(spark, enumerate(near_duplicates + passage_texts))
    ).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id >= 3000 else 0) for row in actual
    )
    assert join.n_verified < 2 * len(near_duplicates)


def test_connects_group_without_original_by_verifying_few_pairs(spark):
    rng, texts = random.Random(0), []
    for i in range(600):
        variant = words("original", 180)
        for pos in rng.sample(range(180), rng.choice([2, 3, 3])):
            variant[pos] = f"edit{i}"
        texts.append(" ".join(variant))
    join = JaccardJoinSpy()
    edges = list(compute_expected_pairs(texts, 0.8, 5))
    result_df = join.groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == compute_component_ids(range(len(texts)), edges)
    assert join.n_verified < 10 * len(texts) < len(edges) / 2


def test_uses_subsets_for_short_common_word_texts_and_posting_lists_for_long_texts(
    spark,
):
    rng = random.Random(0)
    common_words = [f"word{i}" for i in range(40)]
    texts = [" ".join(rng.sample(common_words, 10)) for _ in range(1500)]
    texts += [f"{prose(i // 2, 900)} end{i}" for i in range(20)]
    join = JaccardJoinSpy(n_words=1)
    join.pairs(documents(spark, enumerate(texts)))
    assert 10 < join.chosen < 500


def test_ignores_ascii_case_and_whitespace_and_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "A\tb  c\nd e f g h i", "É x", "é x", "é x", " é X "]
    result_df = JaccardJoin().groups(documents(spark, enumerate(texts))).drop("text")
    expected = [(0, 4, 0), (1, 5, 0), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 1, 3)]
    assert sorted(result_df.collect()) == expected


def test_edge_case_rows_have_no_matches(spark):
    input_df = make_edge_case_documents(spark)
    actual = assert_input_preserved(
        JaccardJoin().groups(input_df), input_df, "n_shingles", "component_id"
    )
    assert all(row.component_id == row.doc_id for row in actual)
    shingle_counts = {row.doc_id: row.n_shingles for row in actual}
    assert [shingle_counts[doc_id] for doc_id in (0, 1, 2, 3, 6, None)] == [
        0,
        0,
        0,
        1,
        1,
        56,
    ]
    assert shingle_counts[7] > 249_000


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().keep_one_per_group(documents(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    text_a, text_b, text_c = sorted(map(prose, "abc"))
    rows = [
        (5, text_b),
        (5, text_a),
        (6, text_a + " more"),
        (7, text_b),
        (8, text_c),
        (8, text_c),
        (9, None),
    ]
    input_df = add_conflicting_columns(documents(spark, [*rows, (None, text_a)]))
    deduped_df = JaccardJoin().keep_one_per_group(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        [row[:2] for row in deduped_df.collect()],
        [(5, text_a), *rows[-2:], (None, text_a)],
    )


def test_job_matches_reference_sql(spark, corpus):
    actual = queries.near_duplicate_groups(spark, corpus).collect()
    assert any(row.component_id != row.doc_id for row in actual)
    assert_same_rows(
        actual, run_duckdb_query(corpus, queries.NEAR_DUPLICATE_GROUPS_SQL)
    )


@pytest.mark.parametrize("n_buckets", [1, 7, 300, 10**7])
@pytest.mark.parametrize("n_postings", [0, 1, 1000])
def test_packed_postings_round_trip_per_bucket(n_postings, n_buckets):
    keys, values = np.random.default_rng(0).integers(-(2**63), 2**63, (2, n_postings))
    buckets = values % n_buckets
    chunks = np.array_split(np.arange(n_postings), 3)
    packed = pa.concat_tables(
        pack_postings(buckets[idx], keys[idx], values[idx]) for idx in chunks
    )
    assert sorted(zip(*unpack_postings(packed))) == sorted(zip(keys, values))
    assert unpack_postings(pa.Table.from_batches([], packed.schema)).shape == (2, 0)
    for bucket in buckets[:20]:
        unpacked = unpack_postings(packed.filter(packed["bucket"].to_numpy() == bucket))
        mask = buckets == bucket
        assert sorted(zip(*unpacked)) == sorted(zip(keys[mask], values[mask]))
