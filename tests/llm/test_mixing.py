"""Tests for data mixing: expected and sampled token shares against their targets."""

import random
from collections import Counter

import numpy as np
import pytest

from nosomine.llm import queries
from nosomine.llm.mixing import Mixture, TemperatureWeighting, Weights
from nosomine.llm.topics import with_tokens_and_topic
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "source": Weights({"web": 2, "books": 1, None: 1}),
    "lang": Weights({"en": 1}, rest=1),
    "topic": Weights({0: 3, 1: 1}),
}


def make_skewed_documents(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        (source,) = rng.choices(["web", "books", None, "spam"], [8, 2, 1, 1])
        (lang,) = rng.choices(["en", "de", "fr"], [8 if source == "web" else 3, 1, 1])
        rows.append((doc_id, "", source, lang, doc_id % 2, rng.randint(50, 150)))
    return spark.createDataFrame(rows, SCHEMA)


def compute_token_shares(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * weight_fn(row)
    return {value: n / token_counts.total() for value, n in token_counts.items() if n}


def test_expected_and_sampled_tokens_match_target_marginals(spark):
    input_df = make_skewed_documents(spark)
    mixture = Mixture.fit(input_df, TARGETS)
    rows = mixture.sample(input_df).collect()
    assert mixture.gap < 1e-6 and max(row.probability for row in rows) == 1
    for weight_fn, tolerance in (lambda row: row.probability, 1e-5), (
        lambda row: row.selected,
        0.02,
    ):
        expected = {"web": 0.5, "books": 0.25, None: 0.25}
        assert compute_token_shares(rows, "source", weight_fn) == pytest.approx(
            expected, abs=tolerance
        )
        assert compute_token_shares(rows, "lang", weight_fn)["en"] == pytest.approx(
            0.5, abs=tolerance
        )
        assert compute_token_shares(rows, "topic", weight_fn)[0] == pytest.approx(
            0.75, abs=tolerance
        )


def test_sample_meets_token_budget_and_is_deterministic_per_seed(spark):
    input_df = make_skewed_documents(spark)
    mixture = Mixture.fit(input_df, TARGETS, token_budget=100_000)

    def collect_sample(df, seed):
        return set(mixture.sample(df, seed).filter("selected").collect())

    assert sum(row.n_tokens for row in collect_sample(input_df, 0)) == pytest.approx(
        100_000, rel=0.1
    )
    assert (
        collect_sample(input_df.repartition(7), 0)
        == collect_sample(input_df, 0)
        != collect_sample(input_df, 1)
    )


def fit_two_by_two(spark, token_counts, source_weights, lang_weights, budget):
    rows = [
        (0, "", str(source), str(lang), 0, n)
        for (source, lang), n in token_counts.items()
    ]
    targets = {"source": source_weights, "lang": lang_weights}
    targets = {
        name: Weights(dict(enumerate(weights))) for name, weights in targets.items()
    }
    mixture = Mixture.fit(spark.createDataFrame(rows, SCHEMA), targets, budget)
    return (
        np.array([row.probability for row in sorted(mixture.cells.collect())]),
        mixture.gap,
    )


def test_raking_preserves_odds_ratio(spark):
    token_counts = {(0, 0): 40, (0, 1): 10, (1, 0): 20, (1, 1): 30}
    a, b, c, d = (
        list(token_counts.values())
        * fit_two_by_two(spark, token_counts, [1, 3], [1, 1], 8)[0]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((2, 4, 6), rel=1e-4)


def test_infeasible_targets_still_yield_probabilities_and_report_gap(spark):
    probabilities, gap = fit_two_by_two(
        spark, {(0, 0): 100, (1, 1): 100}, [1, 1], [3, 1], np.inf
    )
    assert gap == pytest.approx(0.25) and probabilities == pytest.approx([1, 1 / 3])


def test_large_contingency_table_matches_reference_raking(spark):
    shape, doc_ids = (4000, 4, 8), np.arange(128_000)
    n_tokens_expr = "100 + id * id % 97 * (1 + id % 8) * (1 + id DIV 8 % 4) AS n_tokens"
    cell_exprs = "id DIV 32 AS source", "id DIV 8 % 4 AS lang", "id % 8 AS topic"
    input_df = spark.range(len(doc_ids)).selectExpr(
        "id AS doc_id", "'' AS text", *cell_exprs, n_tokens_expr
    )
    mixture = Mixture.fit(
        input_df,
        dict.fromkeys(("source", "lang", "topic"), TemperatureWeighting(0.5)),
        1e7,
    )
    actual = mixture.sample(input_df).toArrow().sort_by("doc_id")

    token_counts = actual["n_tokens"].to_numpy().reshape(shape)
    fitted_counts = token_counts.astype(float)
    for other_axes in [(1, 2), (0, 2), (0, 1)] * 30:
        weights = np.sqrt(token_counts.sum(other_axes, keepdims=True))
        fitted_counts *= (
            1e7 * weights / weights.sum() / fitted_counts.sum(other_axes, keepdims=True)
        )
    assert np.allclose(
        actual["probability"], (fitted_counts / token_counts).ravel(), rtol=1e-4
    )


def test_rare_values_do_not_shrink_temperature_weighted_sample(spark):
    sizes = {"large": 90_000, "small": 10_000, "stray": 1}
    input_df = spark.createDataFrame(
        [(0, "", name, "", 0, n) for name, n in sizes.items()], SCHEMA
    )
    result_df = Mixture.fit(input_df, {"source": TemperatureWeighting(0.5)}).sample(
        input_df
    )
    probabilities = dict(result_df.select("source", "probability").collect())
    assert probabilities == pytest.approx({"large": 1 / 3, "small": 1, "stray": 1})


def test_downsamples_dominant_source_among_many_small_sources(either_spark):
    sizes = {"hot": 50_000} | {f"small {i}": 100 for i in range(1000)}
    rows = [(0, "", name, "", 0, n) for name, n in sizes.items()]
    input_df = either_spark.createDataFrame(rows, SCHEMA)
    result_df = Mixture.fit(input_df, {"source": TemperatureWeighting(0.5)}).sample(
        input_df
    )
    probabilities = dict(result_df.select("source", "probability").collect())
    assert probabilities == pytest.approx(
        {name: (100 / n) ** 0.5 for name, n in sizes.items()}
    )


def test_null_and_rare_values_get_separate_shares_given_enough_tokens(spark):
    sizes = {"large": 1_000_000, None: 400, "": 100, "stray": 25}
    input_df = spark.createDataFrame(
        [(0, "", name, "", 0, n) for name, n in sizes.items()], SCHEMA
    )
    rows = (
        Mixture.fit(input_df, {"source": TemperatureWeighting(0.5)}, 1035)
        .sample(input_df)
        .collect()
    )
    expected_tokens = {row.source: row.n_tokens * row.probability for row in rows}
    assert expected_tokens == pytest.approx(
        {"large": 1000, None: 20, "": 10, "stray": 5}
    )


def test_probabilities_match_with_and_without_broadcast(spark, crowded_spark):
    cells = [
        ("web", "en", 60_000),
        ("web", "de", 30_000),
        (None, "en", 6_500),
        (None, "de", 3_500),
    ]
    cells += [("stray", "en", 1), ("web", "fr", 500)]
    rows = [(0, "", name, lang, 0, n) for name, lang, n in cells]
    targets = {"source": TemperatureWeighting(0.5), "lang": Weights({"en": 1, "de": 1})}

    def compute_probabilities(session):
        input_df = session.createDataFrame(rows, SCHEMA)
        result = Mixture.fit(input_df, targets, 10_000).sample(input_df).collect()
        return {(row.source, row.lang): row.probability for row in result}

    without_broadcast = compute_probabilities(crowded_spark)
    assert without_broadcast == pytest.approx(compute_probabilities(spark), rel=1e-9)
    assert (without_broadcast["stray", "en"], without_broadcast["web", "fr"]) == (1, 0)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, "", "web", "en", 0, 5)] * 2 + [
        (None,) * 6,
        (2, None, "books", "en", 0, -4),
    ]
    input_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixed_df = Mixture.fit(input_df, TARGETS).sample(input_df)
    for row in assert_input_preserved(mixed_df, input_df, "probability", "selected"):
        assert row.probability == row.selected == (row.doc_id == 1)
    assert queries.sample_mixture(input_df.limit(0)).collect() == []


def test_texts_with_the_same_keyword_share_a_topic(spark):
    subjects = enumerate(["glacier", "violin"] * 9)
    texts = [
        f"The {word.upper()} and the {word}, {n} elsewhere" for n, word in subjects
    ]
    actual = with_tokens_and_topic(documents(spark, enumerate(texts)), 1000).collect()
    assert {row.n_tokens for row in actual} == {7}
    assert sorted(Counter(row.topic for row in actual).values()) == [9, 9]
    input_df = make_edge_case_documents(spark)
    edge_case_rows = assert_input_preserved(
        with_tokens_and_topic(input_df), input_df, "n_tokens", "topic"
    )
    assert all(
        (row.topic is None) == (len(row.text or "") < 9) for row in edge_case_rows
    )


def test_topics_follow_subject_regardless_of_top_words_and_language(spark):
    rng, rows = random.Random(0), []
    for i in range(300):
        subject, lang = i % 2, ["en", "de", None][i % 3]
        subject_words = [f"subject{subject}word{n}" for n in rng.sample(range(60), 20)]
        filler = [f"{lang}filler{n}" for n in rng.sample(range(60), 50)]
        rows.append(
            (i, " ".join([*subject_words, *filler, *[f"topword{i}"] * 5]), lang)
        )
    input_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    actual, repartitioned = (
        with_tokens_and_topic(df, 2, language_column="lang")
        .select("doc_id", "topic")
        .collect()
        for df in (input_df, input_df.repartition(5))
    )
    assert sorted(
        Counter((doc_id % 2, topic) for doc_id, topic in actual).values()
    ) == [150, 150]
    assert len({topic for _, topic in actual}) == 2 and sorted(actual) == sorted(
        repartitioned
    )


def test_job_weights_languages_by_square_root_of_token_count(spark, corpus):
    rows = queries.mixed_documents(spark, corpus).collect()
    weights = {
        lang: share**0.5
        for lang, share in compute_token_shares(rows, "lang", lambda row: 1).items()
    }
    expected = {
        lang: weight / sum(weights.values()) for lang, weight in weights.items()
    }
    assert len(rows) == 1000 and rows[0].target_gap < 1e-6
    assert compute_token_shares(
        rows, "lang", lambda row: row.probability
    ) == pytest.approx(expected, abs=1e-4)
