"""Test jobs that reuse other jobs' stored outputs against manually computed results."""

import re
from dataclasses import replace

import pytest

from nosomine import Settings, cli
from nosomine.learning.saved import save_custom_model
from nosomine.learning.suffix_models import load_suffix_recognizer, load_suffix_tagger
from nosomine.plans.corpus import Corpus
from nosomine.plans.ingest import article_extract, gene_catalog, gene_paper_links
from nosomine.plans.lookups import look_up_gene, prepare_store
from nosomine.plans.models import learned_model_report, saved_model_report
from nosomine.plans.reports import association_report, bulk_dump_report
from nosomine.plans.revisions import EvidenceStore, MatchStore, apply_curated_release
from nosomine.plans.text import paper_mentions
from nosomine.sinks.tables import StoredTable
from tests import small_corpus
from tests.expected import SqlOracle, assert_same_rows
from tests.small_corpus import TABLES, make_article_xml, element


class MergeSpy(StoredTable):
    """Test spy that records the keys of the most recent merge."""

    def merge(self, df, cleared=None):
        self.merged = set(df.select(*self._keys).collect())
        return super().merge(df, cleared)


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    prepare_store(spark, small.folder, store_dir)
    gene_paper_links(spark, small.folder, store_dir)
    article_extract(spark, small.folder, store_dir)
    return store_dir


@pytest.fixture(scope="module")
def without_text(tmp_path_factory):
    """Write the small corpus with null paper text and no gene records."""
    papers = [
        (paper_id, None, None, *dates) for paper_id, _, _, *dates in TABLES["papers"]
    ]
    return small_corpus.write(
        tmp_path_factory.mktemp("bare"), papers=papers, gene_records=[]
    )


@pytest.mark.parametrize(
    "name",
    [
        "association_report",
        "literature_evidence",
        "paper_diseases",
        "stream_candidate_lists",
    ],
)
def test_store_backed_jobs_run_without_text_or_gene_xml(
    spark, small, store, without_text, name
):
    assert (
        small.check(cli.JOBS[name](spark, without_text, Settings(store=store)), name)
        > 0
    )


@pytest.mark.parametrize(
    "name", ["papers_upsert", "links_refresh", "missing_papers", "export_rerun"]
)
def test_store_backed_jobs_run_without_link_or_article_xml(
    spark, small, store, tmp_path, name
):
    input_dir = small_corpus.write(tmp_path, link_records=[], article_records=[])
    result_df = cli.JOBS[name](spark, input_dir, settings=Settings(store=store))
    assert small.check(result_df, name) > 0


def test_mention_and_catalog_outputs_can_be_used_as_store(
    spark, small, without_text, tmp_path, capsys
):
    paper_mentions(spark, small.folder, output_dir=str(tmp_path))
    gene_catalog(spark, small.folder, str(tmp_path))
    cli.main(
        ["precision_by_taxonomy", "--input", without_text, "--store", str(tmp_path)]
    )
    assert re.search(r"Homo fictus *\|1 *\|1 *\|4 *\|2 ", capsys.readouterr().out)


def test_rejects_store_with_mismatched_settings_or_lexicon(
    spark, small, store, tmp_path
):
    strict_settings = Settings(max_mention_length=10)
    with pytest.raises(ValueError, match="made with other max_mention_length"):
        look_up_gene(spark, store, "1", strict_settings)
    with pytest.raises(ValueError, match="made with other max_mention_length"):
        association_report(spark, small.folder, replace(strict_settings, store=store))
    changed_lexicon_dir = small_corpus.write(tmp_path, tag_lexicon=[("acute", "NN")])
    with pytest.raises(ValueError, match="made with other tag_lexicon"):
        look_up_gene(spark, store, "1", word_tables_dir=changed_lexicon_dir)


def test_lookup_returns_and_writes_results_within_spark_job_limit(
    spark, store, tmp_path
):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "one lookup")
    actual = look_up_gene(spark, store, "1", output_dir=str(tmp_path)).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    entries = [
        ("breast cancer tumour", 1),
        ("cancer", 2),
        ("asthma", None),
        ("cancer", 2),
    ]
    record = ("1", "AB-1", "", "Homo fictus", "ok")
    assert_same_rows(
        actual, [(*record, n, *entry, 50.0) for n, entry in enumerate(entries, 1)]
    )
    matches_csv = (tmp_path / "lists/matches/gene-1.csv").read_text()
    assert matches_csv == "DiseaseName\nbreast cancer tumour\ncancer\n"
    assert StoredTable(spark, f"{tmp_path}/term_weights").read().count() == 7
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one lookup"))
        <= 40
    )


@pytest.mark.parametrize(
    ("gene_id", "record"),
    [
        ("3", ("", "", " ", "no_papers")),
        ("4", ("", "four", "Mus fictus", "ok")),
        ("999", (None, None, None, "unknown_gene")),
        ("01", (None, None, None, "unknown_gene")),
    ],
)
def test_lookup_without_candidates_returns_one_row(spark, store, gene_id, record):
    actual = look_up_gene(spark, store, gene_id).collect()
    assert actual == [(gene_id, *record, 0, None, None, None)]


def test_lookup_applies_custom_paper_limit_and_threshold(spark, store):
    result_df = look_up_gene(spark, store, "2", Settings(max_papers=1, threshold=20))
    expected = [(1, "melanoma cancer", 1, 100.0), (2, "asthma", 2, 100.0)]
    assert_same_rows([row[5:] for row in result_df.collect()], expected)


def test_saved_models_reproduce_training_job_report(spark, sample, tmp_path):
    expected = learned_model_report(
        spark, sample.folder, output_dir=str(tmp_path)
    ).collect()
    report_df = saved_model_report(
        spark, sample.folder, f"{tmp_path}/tagger", f"{tmp_path}/recognizer"
    )
    assert any(row.n_matches for row in expected)
    assert_same_rows(report_df.collect(), expected)


def test_custom_models_run_without_lexicons_and_error_names_missing_model(
    spark, tmp_path
):
    input_dir = small_corpus.write(tmp_path / "in", tag_lexicon=[], entity_lexicon=[])
    model_dirs = f"{tmp_path}/tagger", f"{tmp_path}/recognizer"
    save_custom_model(spark, load_suffix_tagger, model_dirs[0])
    with pytest.raises(FileNotFoundError, match="No recognizer has been saved"):
        saved_model_report(spark, input_dir, *model_dirs)
    save_custom_model(spark, load_suffix_recognizer, model_dirs[1])
    report_df = saved_model_report(
        spark, input_dir, *model_dirs, output_dir=str(tmp_path), gene_ids=["2"]
    )
    assert report_df.collect() == [("2", "C/Dβ", "ok", 1, 0, 0.0)]
    assert (
        tmp_path / "lists/candidates/gene-2.csv"
    ).read_text() == "DiseaseName\nmelanoma\n"


def test_bulk_dump_report_uses_latest_version_of_each_paper(spark, small, tmp_path):
    articles_by_file = {
        "baseline-1.xml": [
            make_article_xml("10", "Melanoma"),
            make_article_xml("11", "Asthma", "Cancer"),
        ],
        "baseline-2.xml": [
            make_article_xml("10", "Obesity"),
            make_article_xml("12", "Melanoma"),
        ],
        "updates/1.xml": [
            make_article_xml("11", "Tumour"),
            make_article_xml("12", ""),
            make_article_xml("12", "Asthma"),
        ],
        "updates/2.xml": [make_article_xml("11", "")],
    }
    (tmp_path / "my dump/updates").mkdir(parents=True)
    for name, articles in articles_by_file.items():
        (tmp_path / "my dump" / name).write_text(element("PubmedArticleSet", *articles))
    report_df = bulk_dump_report(
        spark,
        small.folder,
        f"{tmp_path}/my dump",
        output_dir=str(tmp_path),
        gene_ids="124",
    )
    assert_same_rows(
        report_df.drop("symbol", "precision_pct").collect(),
        [("1", "ok", 1, 1, 1), ("2", "ok", 1, 1, 2), ("4", "no_papers", 0, 0, 0)],
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/current_papers").read().collect(),
        [
            ("10", "Obesity", "", "baseline-2.xml"),
            ("11", "", "", "updates/2.xml"),
            ("12", "Asthma", "", "updates/1.xml"),
        ],
    )


def test_adding_disease_phrase_merges_adjacent_mentions_and_is_idempotent(
    spark, small, tmp_path
):
    evidence_store = EvidenceStore(Corpus(spark, small.folder), f"{tmp_path}/out")
    evidence_store.mentions = MergeSpy(spark, f"{tmp_path}/out/mentions", ["paper_id"])
    phrases_df = spark.sql("SELECT 'cohort' AS phrase")
    changes = (
        evidence_store.add_diseases(phrases_df)
        .filter("gene_id = '1'")
        .drop("gene_id")
        .collect()
    )
    expected = [
        ("asthma", 1, 0, 1, 0),
        ("asthma cohort cancer", 0, 1, 0, 1),
        ("cancer", 1, 1, 2, 1),
    ]
    assert_same_rows(changes, expected)
    assert evidence_store.mentions.merged == {("11",)}

    assert evidence_store.add_diseases(phrases_df).collect() == []
    lexicon = [*TABLES["entity_lexicon"], ("cohort", "DISEASE")]
    oracle = SqlOracle(small_corpus.write(tmp_path / "in", entity_lexicon=lexicon))
    oracle.check(evidence_store.mentions.read(), "paper_mentions")
    oracle.check(evidence_store.evidence.read(), "literature_evidence")


def test_subsequent_backfill_runs_without_paper_text(
    spark, small, without_text, tmp_path
):
    absent_df, cohort_df = (
        spark.sql(f"SELECT '{word}' AS phrase") for word in ("absent", "cohort")
    )
    first_changes_df = EvidenceStore(
        Corpus(spark, small.folder), str(tmp_path)
    ).add_diseases(absent_df)
    second_changes_df = EvidenceStore(
        Corpus(spark, without_text), str(tmp_path)
    ).add_diseases(cohort_df)
    assert first_changes_df.collect() == []
    assert ("1", "asthma cohort cancer", 0, 1, 0, 1) in second_changes_df.collect()


def test_curated_release_updates_only_genes_with_changed_disease_names(
    spark, small, tmp_path
):
    output_dir = f"{tmp_path}/out"
    assert apply_curated_release(spark, small.folder, output_dir).collect() == []
    unchanged_rows = [row for row in TABLES["curated_associations"] if row[1] != "D1"]
    release = [
        *unchanged_rows,
        ("1", "D7", "Breast Tumour", None, None),
        ("1", "D3", "Astma", None, None),
    ]
    small_corpus.append_parquet_file(
        tmp_path / "only names", "curated_associations", release
    )
    assert_same_rows(
        apply_curated_release(spark, f"{tmp_path}/only names", output_dir).collect(),
        [
            ("1", "asthma", "gained", "Astma", 91),
            ("1", "cancer", "lost", "Breast Cancer", 100),
        ],
    )
    match_store = MatchStore(spark, output_dir)
    oracle = SqlOracle(
        small_corpus.write(tmp_path / "in", curated_associations=release)
    )
    oracle.check(match_store.matches.read(), "confirmed_diseases")
    oracle.check(match_store.precision.read(), "match_precision")
    match_store.precision = MergeSpy(spark, f"{output_dir}/precision", ["gene_id"])
    match_store.apply(Corpus(spark, small.folder).curated)
    assert match_store.precision.merged == {("1",)}
