"""Test the filter audit against a brute-force evaluation of every filter permutation."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from nosomine.llm import queries
from nosomine.llm.filter_audit import (
    ExactDuplicateFilter,
    PackedCounters,
    audit_filters,
    too_few_words,
)
from tests.expected import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, run_duckdb_query, add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def get_failed_filters(doc_id, text, rows):
    words = re.findall("[^ \t-\r]+", text)
    matching_ids = [
        i for i, other_text, _ in rows if (other_text or "") == text and i is not None
    ]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(matching_ids) < doc_id,
    }
    return {filter_id for filter_id in failures if failures[filter_id]}


def compute_expected_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    result = []
    for part in {source or "" for *_, source in rows}:
        docs = [
            (i, get_failed_filters(i, t or "", rows))
            for i, t, source in rows
            if (source or "") == part
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                n_redundant = sum(filter_id in failed for _, failed in docs) - len(
                    removed
                )
                n_exclusive = sum(failed == {filter_id} for _, failed in docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    *removed_by_label,
                )
                steps.append(("".join(order), step, *counts))
                shapley[filter_id] += len(removed)
        result += [(part, *row, shapley[row[0][row[1] - 1]]) for row in steps]
    return result


def run_filter_audit(spark, folder, rows, labels):
    documents = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    documents = documents.withColumns(
        dict.fromkeys(["part", "mask", "count", "digest"], F.lit(1))
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return queries.filter_interactions(spark, str(folder)).collect()


def test_audit_matches_brute_force_at_threshold_boundaries(spark, tmp_path):
    rng = random.Random(0)

    def make_text(n_words, n_distinct, extra_capitals, symbol):
        words = "\x0b".join(
            f"é\xa0{number % n_distinct}" for number in range(n_words - 1)
        )
        return f"{words}\r{'Q' * (40 + extra_capitals)}É{symbol}".ljust(2000)

    texts = [
        make_text(n_words, n_distinct, extra_capitals, symbol)
        for n_words in (199, 200)
        for n_distinct in (98, 99)
        for extra_capitals in (0, 1)
        for symbol in ("", rng.choice("#$%&*|"))
    ]
    ids = rng.sample(range(-40, 40), 48)
    rows = [(i, text, rng.choice(["web", "", None])) for i, text in zip(ids, texts * 3)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(-50, 30)]
    assert (
        len({frozenset(get_failed_filters(i, text, rows)) for i, text, _ in rows}) == 32
    )
    assert_same_rows(
        run_filter_audit(spark, tmp_path, rows, labels),
        compute_expected_audit(rows, labels),
    )


def test_audit_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (3, "other", "odd"),
        (None, "x", None),
        (None, "x", None),
        (9, "x", None),
    ]
    labels = [(3, 1, 1), (3, 1, 0), (None, 1, 1), (9, None, 1), (404, 1, 1)]
    assert_same_rows(
        run_filter_audit(spark, tmp_path, rows, labels),
        compute_expected_audit(rows, labels),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []


def test_filter_interactions_match_reference_sql(spark, corpus):
    actual = queries.filter_interactions(spark, corpus).collect()
    assert_same_rows(actual, run_duckdb_query(corpus, queries.FILTER_INTERACTIONS_SQL))


def test_custom_filters_produce_expected_counts(spark):
    df = spark.createDataFrame([(1, "a", "s"), (2, "a b", "s"), (3, "b", "s")], SCHEMA)
    filters = {
        "w": too_few_words(2),
        "a": lambda text: F.when(text.contains("a"), True),
    }
    assert_same_rows(
        audit_filters(df, filters).drop("part").collect(),
        [
            ("wa", 1, 1, 2, 0, 1, 3),
            ("wa", 2, 0, 1, 1, 1, 3),
            ("aw", 1, 1, 2, 0, 1, 3),
            ("aw", 2, 0, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(df, {"copy": ExactDuplicateFilter()})


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters("ABCDE", ["lost"])
    max_count = (2**63 - 1) // 120
    unit_totals, max_totals = (
        counters.unpack(counters.total({0b100001: n})) for n in (1, max_count)
    )
    assert all(
        (max_totals[name] == max_count * unit_totals[name]).all()
        for name in unit_totals
    )
    assert (
        max_totals["shapley"].max() == 120 * max_count
        and len(unit_totals["kept"]) == 600
    )
    with pytest.raises(OverflowError):
        counters.total({0b100001: max_count, 0: 1})
