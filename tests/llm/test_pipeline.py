"""Tests for each corpus pipeline stage, using injected duplicates, toxic text and edge cases."""

import pytest

import corpus_pipeline
from nosomine.llm.__main__ import main
from nosomine.llm.frames import store
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = prose("original", 300)
PASSAGE = prose("passage", 70)
PLANTED_DOCUMENTS = {
    5000: f"{ORIGINAL}\n{PASSAGE}",
    5001: f"{prose(1, 40)} You stupid idiot, {prose(2, 40)} pathetic loser",
    5002: f"{prose(3, 80)}\n{PASSAGE}",
    5003: f"{ORIGINAL} And a little more.",
} | dict(enumerate(EDGE_CASE_TEXTS, 6000))


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rows = [
        (doc_id, text, None, "src0", len(text or ""))
        for doc_id, text in PLANTED_DOCUMENTS.items()
    ]
    planted_df = spark.createDataFrame([*rows, rows[2], (None,) * 5], SCHEMA)
    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet").union(planted_df)
    )
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, corpus))
        results.append(docs_df.collect())
    non_toxic, line_deduped, doc_deduped, mixed, encoded = results

    assert set(PLANTED_DOCUMENTS) - {row.doc_id for row in non_toxic} == {5001}
    assert 850 < len(non_toxic) == len(line_deduped) < 950
    assert {row.text for row in line_deduped if row.doc_id in (5002, 6000)} == {
        prose(3, 80),
        None,
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    retained_ids = sorted(
        row.doc_id for row in doc_deduped if row.doc_id in PLANTED_DOCUMENTS
    )
    assert retained_ids == sorted(set(PLANTED_DOCUMENTS) - {5001, 5003})
    assert len(mixed) > 100 and set(mixed) < set(doc_deduped) < set(line_deduped)
    assert all(row[name] == name for row in mixed for name in CONFLICTING_COLUMNS)
    assert {row.doc_id for row in encoded} == {row.doc_id for row in mixed}
    assert all(
        row.decode_exactly and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )
    assert all(
        row[name] == name
        for row in encoded
        for name in set(CONFLICTING_COLUMNS) - {"token_ids"}
    )


def test_removes_near_duplicates_after_line_dedup_drops_their_shared_lines(
    spark, tmp_path
):
    def make_variant(group, doc_id):
        return "\n".join(
            [*(prose((group, line), 20) for line in range(30)), prose(doc_id, 15)]
        )

    texts = {n: make_variant(n // 10, n) for n in (10, 11, 12, 20, 21, 22, 30)} | {
        40: None,
        41: "",
    }
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet").filter("doc_id != 20")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
    actual = dict(docs_df.select("doc_id", "text").collect())
    assert actual == {doc_id: texts[doc_id] for doc_id in (10, 21, 30, 40, 41)}


@pytest.mark.parametrize("own", [None, "true"])
def test_stage_disables_vectored_reads_unless_explicitly_enabled(spark, own):
    session = spark.newSession()
    config_key = "parquet.hadoop.vectored.io.enabled"
    if own:
        session.conf.set(config_key, own)
    docs_df = session.createDataFrame([(1, prose(1), "en", "web", 0)], SCHEMA)
    assert corpus_pipeline.tokenize(session, docs_df, "").first().decode_exactly
    assert session.conf.get(config_key, None) == (own or "false")


@pytest.mark.parametrize("texts", [[], [prose(1)]])
def test_runs_on_empty_or_single_document_corpus(spark, tmp_path, texts):
    docs_df = spark.createDataFrame(
        [(1, text, "en", "web", len(text)) for text in texts], SCHEMA
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts)


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["deduplicated_lines", "--input", corpus, "--output", f"{tmp_path}/lines"])
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 1000
