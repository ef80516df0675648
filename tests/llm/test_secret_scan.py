"""Test secret scanning against a Python regex baseline and hand-computed verdicts.

All credentials here are synthetic test data and have never been valid.
"""

import hashlib
import random
import re

from nosomine.llm import queries
from nosomine.llm.secret_scan import SecretScanner
from tests.expected import assert_same_rows
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    read_table_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADE7UP4FOR2TEST"
FAKE_HEX_SECRET = "9f3a0c7e51b2d8460fe1a7c3"
FAKE_RANDOM_SECRET = "q7Zk2Lm9XvB4nT8cR1wYp5Hs"


def find_baseline_spans(text):
    assignment_matches = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    matches_by_kind = {
        "assign": [match for match in assignment_matches if len(match[2]) >= 6],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def check_query(spark, input_dir, rows):
    actual_by_id = {
        row.doc_id: row for row in queries.document_secrets(spark, input_dir).collect()
    }
    assert len(actual_by_id) == len(rows)
    for doc_id, text in rows:
        spans = find_baseline_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert actual_by_id[doc_id][1:5] == (*counts, digest)
        assert (
            re.findall("(?:assign|access|hex)[^,]*", actual_by_id[doc_id].spans)
            == serialized_spans
        )
    return actual_by_id.values()


def run_secret_scan(spark, rows):
    documents_df = spark.createDataFrame(
        rows, "doc_id long, owner string, repository string, text string"
    )
    scan = SecretScanner().scan(documents_df)
    return {row.doc_id: row.secrets for row in scan.documents.collect()}, scan.values


def test_query_matches_regex_baseline(spark, corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
    ]
    assert any(row.n_live for row in check_query(spark, corpus, rows))


def test_query_matches_regex_baseline_on_dense_matches_and_near_misses(spark, tmp_path):
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "ſecret",
            "toKen",
            "=",
            ":",
            " ",
            '"',
            "'",
        ),
        *("token=", "secret : '", "abcde", "abcdef", "😀", "é", "\n", "\0", "AKIA"),
        *(
            FAKE_AWS_ACCESS_KEY,
            FAKE_AWS_ACCESS_KEY[:-1],
            FAKE_HEX_SECRET,
            FAKE_HEX_SECRET[:-1],
            FAKE_HEX_SECRET.upper(),
            FAKE_RANDOM_SECRET,
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    rows = list(
        enumerate(
            [
                *texts,
                "token=token: abcdefg",
                None,
                "",
                f"😀 {FAKE_HEX_SECRET} " * 30_000,
            ]
        )
    )
    documents_df = documents(spark, rows).selectExpr(
        "*", "nullif(string(doc_id % 4), '0') AS source"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    check_query(spark, str(tmp_path), rows)


def test_owner_counts_distinguish_example_from_live_credentials(either_spark):
    rows = [
        *((n, f"owner{n}", "docs", FAKE_AWS_ACCESS_KEY) for n in range(3)),
        *(
            (10 + n, "ann", f"service{n}", f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET}")
            for n in range(12)
        ),
        *(
            (30 + n, [None, "bo"][n % 2], f"fork{n}", "token=k3Jd9x2Q")
            for n in range(10)
        ),
        (40, "ann", "app", "passwd: 'u8Rw2mZ5'"),
        (41, "bo", "app", "secret=u8Rw2mZ5"),
        (42, "bo", None, "password=changeme1 token=aaaaaaa1 secret=letters"),
    ]
    secrets, values_df = run_secret_scan(either_spark, rows)
    verdicts = {
        doc_id: [(s.verdict, s.n_owners, s.n_repositories) for s in secrets[doc_id]]
        for doc_id in secrets
    }
    assert verdicts[0] == [("example", 3, 3)]
    assert verdicts[10] == [("live", 1, 12)] * 2
    assert verdicts[30] == [("example", 2, 10)]
    assert verdicts[40] == verdicts[41] == [("shared", 2, 2)]
    assert verdicts[42] == [("placeholder", 1, 1)] * 3
    live_rows = values_df.filter("verdict = 'live'").collect()
    assert live_rows == [
        (hashlib.sha256(FAKE_HEX_SECRET.encode()).hexdigest(), 12, 1, "live")
    ]


def test_low_confidence_matches_are_reported_only_with_few_owners(spark):
    common_secret = FAKE_RANDOM_SECRET[::-1]
    rows = [
        (
            1,
            "ann",
            "app",
            f"é {FAKE_RANDOM_SECRET} db://ann:x7Kq2Lp9@host {common_secret}",
        ),
        (
            2,
            "bo",
            "app",
            f"Bearer {FAKE_RANDOM_SECRET}x token={FAKE_RANDOM_SECRET}y {common_secret}",
        ),
        (
            3,
            "cy",
            "app",
            f"{common_secret} db://me:password@host anOrdinaryLongNameInCamelCase2",
        ),
    ]
    secrets, _ = run_secret_scan(spark, rows)
    assert_same_rows(
        [
            (doc_id, s.kind, s.start, s.end)
            for doc_id, doc_secrets in secrets.items()
            for s in doc_secrets
        ],
        [
            (1, "random", 2, 26),
            (1, "url", 29, 44),
            (2, "bearer", 0, 32),
            (2, "assign", 33, 64),
        ],
    )
    values = [
        text[s.value_start : s.end]
        for doc_id, *_, text in rows
        for s in secrets[doc_id]
    ]
    assert values == [
        FAKE_RANDOM_SECRET,
        "x7Kq2Lp9",
        f"{FAKE_RANDOM_SECRET}x",
        f"{FAKE_RANDOM_SECRET}y",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark).selectExpr(
        "*", "'old' AS secrets", "1 AS serial", "2 AS owner"
    )
    for input_df in (edge_case_df, edge_case_df.filter("false")):
        scan = SecretScanner().scan(input_df, "key", "doc_id")
        actual = assert_input_preserved(
            scan.documents, input_df.drop("text"), "secrets"
        )
        assert all(row.secrets == [] for row in actual) and scan.values.collect() == []
