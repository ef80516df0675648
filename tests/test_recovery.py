"""Test that streams and stored reports are unaffected by failures, reruns and arrival order."""

from datetime import date
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from nosomine import Settings
from nosomine.plans import maintenance
from nosomine.plans.corpus import Corpus
from nosomine.sinks.tables import AppendOnlyTable, StoredTable
from nosomine.streaming.links import CandidateListsJob, NovelAlertsJob
from nosomine.streaming.papers import (
    ArticleMentionsJob,
    FreshGenePapersJob,
    WeeklyDiseasesJob,
)
from nosomine.streaming.requests import RequestReportsJob
from tests import small_corpus
from tests.expected import assert_same_rows

# Stream name -> (job class, input tables in arrival order, table that fails after its write).
STREAMS = {
    "stream_request_reports": (RequestReportsJob, ["gene_requests"] * 2, "answers"),
    "stream_article_mentions": (
        ArticleMentionsJob,
        ["article_records"] * 3,
        "article_mentions",
    ),
    "stream_candidate_lists": (CandidateListsJob, ["gene_links"] * 2, "chosen_links"),
    "stream_weekly_diseases": (WeeklyDiseasesJob, ["papers"] * 2, "weekly_diseases"),
    "stream_fresh_gene_papers": (
        FreshGenePapersJob,
        ["gene_links", "papers"] * 2,
        "announcements",
    ),
    "stream_novel_alerts": (NovelAlertsJob, ["gene_links"] * 2, "support"),
}


class FailAfterMergeTable(StoredTable):
    def merge(self, df, cleared=None):
        super().merge(df, cleared)
        raise RuntimeError("made-up power cut")


class FailAfterAppendTable(AppendOnlyTable):
    def append(self, df, batch_id=None):
        super().append(df, batch_id)
        raise RuntimeError("made-up power cut")


def make_failing_job(job_cls, failing_table):
    class FailingJob(job_cls):
        def table(self, name, *keys):
            table_cls = FailAfterMergeTable if name == failing_table else StoredTable
            return table_cls(self.corpus.spark, f"{self.folder}/{name}", keys)

        def log(self, name):
            table_cls = (
                FailAfterAppendTable if name == failing_table else AppendOnlyTable
            )
            return table_cls(self.corpus.spark, f"{self.folder}/{name}")

    return FailingJob


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_data_loss_or_duplicates(spark, small, tmp_path, name):
    """Deliver input in batches, restarting after each and injecting a failure during the last."""
    job_cls, input_tables, failing_table = STREAMS[name]
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    corpus = Corpus(
        spark, small_corpus.write(input_dir, **dict.fromkeys(input_tables, []))
    )
    for i, table in enumerate(input_tables):
        batch_slice = slice(
            input_tables[:i].count(table), None, input_tables.count(table)
        )
        small_corpus.append_parquet_file(
            input_dir, table, small_corpus.TABLES[table][batch_slice]
        )
        if i == len(input_tables) - 1:
            with pytest.raises(StreamingQueryException, match="made-up power cut"):
                make_failing_job(job_cls, failing_table)(corpus, output_dir).catch_up()
        result_df = job_cls(corpus, output_dir).catch_up()
    small.check(result_df, name)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, name):
    job_cls, input_tables, _ = STREAMS[name]
    for table, rows in small_corpus.TABLES.items():
        (tmp_path / f"{table}.parquet").mkdir()
        if table not in input_tables:
            small_corpus.append_parquet_file(tmp_path, table, rows)
    assert job_cls(Corpus(spark, str(tmp_path))).catch_up().collect() == []


def test_stream_stream_join_buffers_links_until_papers_arrive(
    crowded_spark, small, tmp_path
):
    input_dir = small_corpus.write(tmp_path / "in", papers=[])
    job = FreshGenePapersJob(Corpus(crowded_spark, input_dir), f"{tmp_path}/out")
    for start in range(3):
        small_corpus.append_parquet_file(
            tmp_path / "in", "papers", small_corpus.TABLES["papers"][start::3]
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    operators = {state.operatorName for state in query.lastProgress.stateOperators}
    assert operators == {"symmetricHashJoin", "dedupe"}
    assert len(list((tmp_path / "out/announcements").iterdir())) == 3
    small.check(job.result(), "stream_fresh_gene_papers")


def test_running_stream_expires_superseded_versions(crowded_spark, small, tmp_path):
    input_dir = small_corpus.write(
        tmp_path / "in", papers=small_corpus.TABLES["papers"][::3]
    )
    for start in (1, 2):
        small_corpus.append_parquet_file(
            tmp_path / "in", "papers", small_corpus.TABLES["papers"][start::3]
        )
    job = WeeklyDiseasesJob(
        Corpus(crowded_spark, input_dir), f"{tmp_path}/out", files_per_batch=1
    )
    job.start(expire=True, availableNow=True).awaitTermination()
    assert not (tmp_path / "out/weekly_diseases/000000001").exists()
    small.check(job.result(), "stream_weekly_diseases")


def test_stream_restart_rejects_changed_lexicon(spark, small, tmp_path):
    ArticleMentionsJob(Corpus(spark, small.folder), f"{tmp_path}/out").catch_up()
    changed_input_dir = small_corpus.write(
        tmp_path / "in", entity_lexicon=[("cohort", "DISEASE")]
    )
    for job_cls in (
        ArticleMentionsJob,
        RequestReportsJob,
        CandidateListsJob,
        NovelAlertsJob,
        WeeklyDiseasesJob,
    ):
        with pytest.raises(ValueError, match="made with other entity_lexicon"):
            job_cls(Corpus(spark, changed_input_dir), f"{tmp_path}/out").catch_up()


def test_higher_ranked_link_can_empty_candidate_list(spark, tmp_path):
    input_dir = small_corpus.write(tmp_path / "in", gene_links=[("1", "10", 5, None)])
    job = CandidateListsJob(
        Corpus(spark, input_dir, Settings(max_papers=1)), f"{tmp_path}/out"
    )
    assert job.catch_up().collect() == [("1", 1, "breast cancer tumour")]
    small_corpus.append_parquet_file(
        tmp_path / "in", "gene_links", [("1", "13", 4, None)]
    )
    assert job.catch_up().collect() == []


def test_late_arriving_stale_article_is_ignored(spark, tmp_path):
    newer, older = small_corpus.TABLES["article_records"][0:4:3]
    input_dir = small_corpus.write(tmp_path / "in", article_records=[newer])
    job = ArticleMentionsJob(Corpus(spark, input_dir), f"{tmp_path}/out")
    job.catch_up()
    small_corpus.append_parquet_file(
        tmp_path / "in", "article_records", [older, (9, older[1], None)]
    )
    assert job.catch_up().collect() == [("11", "DISEASE", 1, "asthma", 1)]
    assert job.log("quarantine").read().collect() == [(9, "empty", None)]


def test_rerun_skips_completed_batches(spark, small, tmp_path):
    corpus = Corpus(spark, small.folder)
    first_run = maintenance.BatchRun(corpus, str(tmp_path))
    january, february = first_run.pending
    assert (january, february) == (date(2025, 1, 1), date(2025, 2, 1))
    first_run.write_rows(january)
    first_run.record_finished(january)
    assert maintenance.BatchRun(corpus, str(tmp_path)).pending == [february]

    maintenance.batched_report(spark, small.folder, output_dir=str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    rerun_df = maintenance.batched_report(spark, small.folder, output_dir=str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    small.check(rerun_df, "resumed_gene_batch")


def test_incremental_refresh_is_idempotent(spark, small, tmp_path):
    corpus = Corpus(spark, small.folder)
    for _ in range(2):
        report_df = maintenance.IncrementalStore(corpus, str(tmp_path)).refresh()
    small.check(report_df, "incremental_report_refresh")


def test_second_refresh_flags_and_processes_only_changes(spark, tmp_path):
    def refresh_candidate_counts(input_dir):
        report_df = maintenance.incremental_report_refresh(
            spark, input_dir, output_dir=f"{tmp_path}/out"
        )
        return dict(
            report_df.filter("refreshed").select("gene_id", "n_candidates").collect()
        )

    input_dir = small_corpus.write(tmp_path / "in")
    assert refresh_candidate_counts(input_dir) == {
        "1": 2,
        "2": 0,
        "3": 2,
        "4": 0,
        "999": 0,
    }
    revision = (
        8,
        small_corpus.day(5),
        small_corpus.make_article_response("14", "Melanoma"),
    )
    small_corpus.append_parquet_file(tmp_path / "in", "article_records", [revision])
    feed = maintenance.Feed(
        Corpus(spark, input_dir), f"{tmp_path}/out", "article", "paper_id"
    )
    assert feed.unseen.select("record_id").collect() == [(8,)]
    assert feed.pending.select("paper_id").collect() == [("14",)]
    assert refresh_candidate_counts(input_dir) == {"4": 1}
    assert (
        refresh_candidate_counts(
            small_corpus.write(tmp_path / "no", article_records=[], link_records=[])
        )
        == {}
    )


@pytest.mark.parametrize("n_applied", [10, 2000])
def test_applied_records_are_not_reparsed(either_spark, tmp_path, n_applied):
    def append_to_feed(*records):
        rows = [
            (n, small_corpus.day(day), small_corpus.make_link_response(gene))
            for n, day, gene in records
        ]
        small_corpus.append_parquet_file(tmp_path, "link_records", rows)
        corpus = Corpus(either_spark, str(tmp_path))
        return maintenance.Feed(corpus, f"{tmp_path}/out", "link", "gene_id")

    append_to_feed(*((i, 1, str(i)) for i in range(n_applied))).record_applied()
    feed = append_to_feed((-1, 0, "1"), (-2, 2, "2"), (-3, 0, "new"))
    assert feed.unseen.count() == 3
    assert_same_rows(feed.pending.select("gene_id").collect(), [("2",), ("new",)])


def test_paper_upsert_does_not_block_on_initial_report(spark, small, tmp_path):
    upsert_done = Event()

    class DelayedReportStore(maintenance.IncrementalStore):
        def _start_report(self):
            assert upsert_done.wait(600)
            super()._start_report()

        def upsert_papers(self, articles_df):
            papers_df = super().upsert_papers(articles_df)
            upsert_done.set()
            return papers_df

    report_df = DelayedReportStore(Corpus(spark, small.folder), str(tmp_path)).refresh()
    small.check(report_df, "incremental_report_refresh")
