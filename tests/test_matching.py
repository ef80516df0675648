"""Test fuzzy scoring and check that fuzzy joins match a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nosomine.functions.subsequence import subsequence_lengths
from nosomine.operators.matching import (
    fuzzy_semi_join,
    join_by_word_overlap,
    fuzzy_join,
    split_by_word_overlap,
)
from nosomine.operators.name_search import (
    find_band_collisions,
    find_similar_spellings,
    confirm_findings,
    build_gram_prefixes,
    index_forms,
    search_names,
)
from nosomine.operators.synonyms import map_to_vocabulary
from tests.brute_force import lcs_length, generate_similar_names, token_set_score
from tests.expected import assert_same_rows
from tests.plans import get_physical_plan

KNOWN_SCORES = [
    ("cancer", "breast cancer", 100),
    ("cancer breast", "breast cancer breast", 100),
    ("alzheimer disease", "Alzheimer's Disease", 100),
    ("sjgren", "Sjögren", 100),
    ("leukemia", "leukaemia", 94),
    ("tumor", "Tumour", 91),
    ("hypertension", "hypotension", 87),
    ("abcde", "abcdx", 80),
    ("a" * 159 + "b" * 41, "a" * 159 + "c" * 41, 80),
    ("heart disease", "liver disease", 77),
    ("sarcoma", "carcinoma", 75),
    ("abcdefgh", "abcdexyz", 62),
    ("cancer", "!!!", 0),
    ("", "", 0),
]

DISEASES = generate_similar_names(1, 150)
NAMES = generate_similar_names(2, 120)


@pytest.fixture(scope="module")
def all_scores():
    return [
        (left, right, token_set_score(left, right))
        for left, right in product(DISEASES, NAMES)
    ]


def make_gene_texts_df(spark, text_col, **texts_by_gene):
    rows = [
        (gene_id, text) for gene_id, values in texts_by_gene.items() for text in values
    ]
    return spark.createDataFrame(rows, f"gene_id string, {text_col} string")


texts = st.text("abβ𝛼 ", max_size=20) | st.text("ab", min_size=62, max_size=67)


@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_subsequence_lengths_match_reference_lcs(pairs):
    left, right = (pa.array(side, pa.string()) for side in zip(*pairs))
    assert subsequence_lengths(left, right).to_pylist() == [
        lcs_length(*pair) for pair in pairs
    ]


def test_subsequence_lengths_handle_large_alphabet():
    letters = [chr(0x4E00 + offset) for offset in range(3000)]
    left, right = (
        pa.array([letter + suffix for letter in letters]) for suffix in ("ab", "b")
    )
    assert set(subsequence_lengths(left, right).to_pylist()) == {2}


def test_known_scores_in_both_directions(spark):
    cases = KNOWN_SCORES + [(right, left, score) for left, right, score in KNOWN_SCORES]
    df = spark.createDataFrame(
        [(pair_id, left, right) for pair_id, (left, right, _) in enumerate(cases)],
        "pair int, disease string, disease_name string",
    )
    scored_df = fuzzy_join(df.drop("disease_name"), df.drop("disease"), ["pair"])
    assert_same_rows(scored_df.drop("pair").collect(), cases)


@pytest.mark.parametrize("threshold", [None, 50, 80, 100])
def test_fuzzy_join_with_signatures_and_tiling_matches_brute_force(
    crowded_spark, all_scores, threshold
):
    diseases_df = make_gene_texts_df(
        crowded_spark, "disease", hot=DISEASES, other=["tumor"]
    )
    names_df = make_gene_texts_df(
        crowded_spark, "disease_name", hot=NAMES, another=["tumor"]
    )
    scored_df = fuzzy_join(diseases_df, names_df, ["gene_id"], threshold=threshold)
    expected = [("hot", *row) for row in all_scores if row[2] >= (threshold or 0)]
    assert_same_rows(scored_df.collect(), expected)


@pytest.mark.parametrize("threshold", [1, 63, 80, 100])
def test_fuzzy_semi_join_matches_brute_force(crowded_spark, all_scores, threshold):
    diseases_df = make_gene_texts_df(
        crowded_spark, "disease", hot=[*DISEASES, None], other=["tumor"]
    )
    names_df = make_gene_texts_df(
        crowded_spark, "disease_name", hot=[*NAMES[::6], None], another=["tumor"]
    )
    expected = {
        ("hot", a)
        for a, b, score in all_scores
        if b in NAMES[::6] and score >= threshold
    }
    assert_same_rows(
        fuzzy_semi_join(diseases_df, names_df, ["gene_id"], threshold).collect(),
        expected,
    )


@pytest.mark.parametrize("threshold", [62, 63, 87, 88])
def test_word_overlap_rounding_matches_token_set_score(spark, threshold):
    # Sharing 5 of 11 characters scores 62.5, and sharing 7 of 9 scores 87.5.
    pairs = [
        ("aaaaa bbbbb", "aaaaa " + "c" * 40),
        ("aaaaaaa b", "aaaaaaa " + "c" * 40),
        ("", ""),
    ]
    df = spark.createDataFrame(pairs, "disease string, disease_name string")
    df = df.selectExpr("*", "disease AS pair")
    result = fuzzy_semi_join(
        df.drop("disease_name"), df.drop("disease"), ["pair"], threshold
    )
    expected = [(a, a) for a, b in pairs if token_set_score(a, b) >= threshold]
    assert_same_rows(result.collect(), expected)


def test_rows_matched_by_word_overlap_skip_python_scoring(either_spark):
    diseases_df = make_gene_texts_df(
        either_spark, "disease", a=["lung tumor", "sarcoma", "flu"]
    )
    variants = [f"lung{letter} tumour" for letter in "abcdefgh"]
    names_df = make_gene_texts_df(
        either_spark, "disease_name", a=[*variants, "Tumor", "sarcomas"]
    )
    matched_df, candidates_df = split_by_word_overlap(
        diseases_df, names_df, ["gene_id"], 80
    )
    assert set(matched_df.collect()) == {("a", "lung tumor")}
    assert candidates_df.select("disease", "form_b").collect() == [
        ("sarcoma", "sarcomas")
    ]


def test_word_overlap_join_is_single_pass_and_keyed_by_gene(either_spark):
    text_cols = "disease", "disease_name"
    dfs = (
        make_gene_texts_df(either_spark, name, a=["flu"], b=["gout"])
        for name in text_cols
    )
    plan = get_physical_plan(join_by_word_overlap(*dfs, ["gene_id"], 80, text_cols))
    join_types = re.findall(
        r"SortMergeJoin \[gene_id[^]]*\], \[gene_id[^]]*\], (\w+)", plan
    )
    assert join_types == ["LeftOuter", "ExistenceJoin"]
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize("threshold", [60, 80, 93])
def test_indexed_search_matches_brute_force(spark, all_scores, threshold):
    diseases_df = make_gene_texts_df(spark, "disease", a=DISEASES)
    names_df = make_gene_texts_df(spark, "disease_name", b=NAMES)
    expected = [row for row in all_scores if row[2] >= threshold]
    assert_same_rows(search_names(diseases_df, names_df, threshold).collect(), expected)


def test_map_to_vocabulary_finds_best_match_when_searching_high_scores_first(
    spark, all_scores
):
    vocabulary_df = make_gene_texts_df(spark, "disease_name", D1=NAMES).toDF(
        "disease_id", "disease_name"
    )
    result = map_to_vocabulary(
        make_gene_texts_df(spark, "disease", a=DISEASES), vocabulary_df, 80
    )
    expected = {disease: (None, None) for disease in DISEASES}
    worst_first = sorted(
        all_scores, key=lambda row: (-row[2], len(row[1]), row[1]), reverse=True
    )
    expected |= {
        disease: (name, score) for disease, name, score in worst_first if score >= 80
    }
    assert {
        row.disease: (row.disease_name, row.score) for row in result.collect()
    } == expected


@pytest.mark.parametrize("size", [200, 2000])
def test_banding_and_high_thresholds_reduce_collisions_between_unrelated_names(
    spark, size
):
    rng = random.Random(0)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    names = {"".join(rng.choices(syllables, k=5)) + "itis" for _ in range(size)}
    side_flags = "true AS is_left", "true AS is_right"
    forms_df = index_forms(
        make_gene_texts_df(spark, "form", a=names).selectExpr("form", *side_flags)
    )

    def count_gram_collisions(ratio):
        gram_counts_df = build_gram_prefixes(forms_df, ratio, 2).groupBy("item").count()
        return gram_counts_df.selectExpr("sum(count * (count - 1))").first()[0]

    assert (
        find_band_collisions(forms_df).filter("owner_a != owner_b").count()
        < count_gram_collisions(0.795) / 3
    )
    assert count_gram_collisions(0.935) < count_gram_collisions(0.795) / 3


def test_indexed_search_for_skewed_genes_matches_only_within_each_gene(spark):
    diseases = {"a": DISEASES[::2], "b": DISEASES[::3], "c": DISEASES[-8:]}
    names = {"a": NAMES[::2], "b": NAMES[1::2], "c": NAMES[-8:]}
    confirmed_df = confirm_findings(
        make_gene_texts_df(spark, "disease", **diseases),
        make_gene_texts_df(spark, "disease_name", **names),
        80,
        100,
    )
    expected = [
        (gene_id, *pair, score)
        for gene_id in diseases
        for pair in product(diseases[gene_id], names[gene_id])
        if (score := token_set_score(*pair)) >= 80
    ]
    assert {row[0] for row in expected} == set(diseases)
    assert_same_rows(confirmed_df.collect(), expected)


def test_find_similar_spellings_returns_each_pair_once(spark):
    forms = [name for name in generate_similar_names(3, 300) if name]
    actual = find_similar_spellings(
        make_gene_texts_df(spark, "form", a=forms), 0.9
    ).collect()
    pairs = combinations(forms, 2)
    expected = [(a, b) for a, b in pairs if 20 * lcs_length(a, b) >= 9 * len(a + b)]
    assert len(expected) > 20
    assert_same_rows(map(sorted, actual), expected)
