"""Tests for line deduplication against handwritten cases and a brute-force reference."""

import random

from nosomine.llm import queries
from nosomine.llm.line_dedup import drop_repeated_lines
from tests.expected import assert_same_rows
from tests.llm.made_up import (
    assert_input_preserved,
    run_duckdb_query,
    documents,
    make_edge_case_documents,
    prose,
)


def cleaned(spark, rows, **options):
    return drop_repeated_lines(documents(spark, rows), **options).collect()


def test_keeps_long_duplicate_line_only_in_lowest_id_document(either_spark):
    first = "ten éééééé\nnine ééééé\nshort one\nten éééééé\nonly here twice\nonly here twice"
    second = "before\n\t TEN éééééé\r\nshort one\nten ÉÉÉÉÉÉ\n ten éééééé\nten éééééé\n"
    assert_same_rows(
        cleaned(either_spark, [(7, second), (-1, first), (8, "NINE ééééé")]),
        [
            (-1, first, 6, 0),
            (7, "before\nshort one\nten ÉÉÉÉÉÉ\n ten éééééé\n", 7, 2),
            (8, "", 1, 1),
        ],
    )


def test_min_documents_counts_distinct_ids(either_spark):
    common, rare = "a common line", "a rarer line"
    rows = [
        (1, rare),
        (1, rare),
        (None, rare),
        (2, f"{rare}\n{common}"),
        (2, f"{common}\nx"),
    ]
    rows += [(3, common), (4, common), (None, common)]
    actual = cleaned(either_spark, rows, min_documents=3, keep_first=False)
    expected = [*rows[:3], (2, rare), (2, "x"), (3, ""), (4, ""), (None, common)]
    assert_same_rows([row[:2] for row in actual], expected)


def test_random_texts_match_brute_force(spark):
    rng = random.Random(0)
    lines = [prose(n, n % 4) for n in range(400)]
    formatters = str, str.upper, " {}\r".format, "\xa0{}".format
    lines_by_id = {
        doc_id: [
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=doc_id % 9 + 1)
        ]
        for doc_id in rng.sample(range(-500, 500), 300)
    }

    def normalize(line):
        return line.encode().strip().lower().decode()

    expected, seen = [], set()
    for doc_id, doc_lines in sorted(lines_by_id.items()):
        retained = [
            line
            for line in doc_lines
            if len(normalize(line)) < 10 or normalize(line) not in seen
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained),
                len(doc_lines),
                len(doc_lines) - len(retained),
            )
        )
        seen.update(map(normalize, doc_lines))
    assert_same_rows(
        cleaned(
            spark, [(n, "\n".join(doc_lines)) for n, doc_lines in lines_by_id.items()]
        ),
        expected,
    )


def test_drops_many_lines_from_one_document(spark):
    shared_lines = [f"shared line {i}" for i in range(50_000)]
    actual = cleaned(
        spark, [(1, "\n".join(shared_lines)), (2, "\nown\n".join(shared_lines))]
    )
    assert max(actual) == (2, "\n".join(["own"] * 49_999), 99_999, 50_000)


def test_drops_no_lines_from_edge_case_rows(spark):
    input_df = make_edge_case_documents(spark)
    actual = assert_input_preserved(
        drop_repeated_lines(input_df), input_df, "n_lines", "n_dropped"
    )
    texts = [row.text or "" for row in input_df.collect()]
    assert_same_rows(
        [(row.text, row.n_lines, row.n_dropped) for row in actual],
        [(text, text.count("\n") + 1, 0) for text in texts],
    )
    assert cleaned(spark, []) == []


def test_job_matches_reference_sql(spark, corpus):
    actual = queries.deduplicated_lines(spark, corpus).collect()
    assert any(row.n_dropped for row in actual)
    assert_same_rows(actual, run_duckdb_query(corpus, queries.DEDUPLICATED_LINES_SQL))
