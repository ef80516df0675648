"""Test the main job on the hand-written corpus against manually computed results."""

import pytest

from nosomine import Settings, cli
from nosomine.plans.corpus import Corpus
from nosomine.plans.reports import association_report, raw_records_report
from nosomine.plans.study import Study
from nosomine.sinks.tables import StoredTable
from tests.expected import assert_same_rows


@pytest.fixture(scope="module")
def delivered(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("delivered")
    association_report(spark, small.folder, output_dir=str(output_dir))
    return output_dir


def test_report_has_one_row_per_requested_gene_id(spark, delivered):
    unknown_ids = ("999", " 1", "01", "", "old1")
    assert_same_rows(
        StoredTable(spark, f"{delivered}/report").read().collect(),
        [
            ("1", "AB-1", "ok", 4, 2, 50.0),
            ("2", "C/Dβ", "ok", 4, 1, 25.0),
            ("3", "", "no_papers", 0, 0, None),
            ("4", "", "ok", 0, 0, None),
            *((gene_id, None, "unknown_gene", 0, 0, None) for gene_id in unknown_ids),
        ],
    )


def test_lists_preserve_first_mention_order_and_duplicates(delivered):
    entries_by_file = {
        f"{file.parent.name}/{file.name}": file.read_text().splitlines()[1:]
        for file in (delivered / "lists").glob("*/*")
    }
    assert entries_by_file == {
        "candidates/gene-1.csv": ["breast cancer tumour", "cancer", "asthma", "cancer"],
        "matches/gene-1.csv": ["breast cancer tumour", "cancer"],
        "candidates/gene-2.csv": ["melanoma cancer", "asthma", "cancer", "cancer"],
        "matches/gene-2.csv": ["asthma"],
        "candidates/gene-3.csv": [],
        "matches/gene-3.csv": [],
        "candidates/gene-4.csv": [],
        "matches/gene-4.csv": [],
    }


def test_term_weights_count_list_entries(spark, delivered):
    weights_df = StoredTable(spark, f"{delivered}/term_weights").read()
    assert_same_rows(
        weights_df.filter("gene_id = '1' AND kind = 'matches'")
        .select("term", "n", "weight")
        .collect(),
        [("cancer", 2, 1.0), ("breast", 1, 0.5), ("tumour", 1, 0.5)],
    )


def test_distinct_candidates_setting_deduplicates_before_precision(spark, small):
    corpus = Corpus(spark, small.folder, Settings(distinct_candidates=True))
    report_df = Study(corpus, corpus.genes_to_report(["1", "1"])).report
    assert_same_rows(report_df.collect(), [("1", "AB-1", "ok", 3, 2, 200 / 3)])


def test_raw_records_report_reads_input_files_and_quarantines_bad_records(
    spark, small, tmp_path
):
    (tmp_path / "curated.tsv").write_text(
        "diseaseName\tgeneId\nObesity\t  3\nTumor\t3\n"
    )
    (tmp_path / "terms.csv").write_text("Name\ndisease\n")
    report_df = raw_records_report(
        spark,
        small.folder,
        output_dir=f"{tmp_path}/out",
        gene_ids=["1", "2", "3"],
        curated_file=f"{tmp_path}/curated.tsv",
        generic_terms_file=f"{tmp_path}/terms.csv",
    )
    assert_same_rows(
        report_df.drop("symbol").collect(),
        [
            ("1", "ok", 2, 0, 0.0),
            ("2", "no_papers", 0, 0, None),
            ("3", "ok", 2, 2, 100.0),
        ],
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out/feed_counts").read().collect(),
        [("gene", 6, 2), ("link", 4, 1), ("article", 5, 2)],
    )


def test_cli_passes_gene_ids_paper_limit_and_threshold(spark, small, tmp_path, capsys):
    path_args = ["--input", small.folder, "--output", str(tmp_path)]
    options = ["--gene-ids", "2", "7", "--max-papers", "1", "--threshold", "20"]
    cli.main(
        ["association_report", *path_args, *options, "--save-rows", f"{tmp_path}/copy"]
    )
    assert "unknown_gene" in capsys.readouterr().out
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/copy").read().collect(),
        [("2", "C/Dβ", "ok", 2, 2, 100.0), ("7", None, "unknown_gene", 0, 0, None)],
    )


def test_cli_rejects_invalid_settings(capsys):
    with pytest.raises(SystemExit):
        cli.main(["candidate_diseases", "--input", "anywhere", "--threshold", "101"])
    assert "threshold must be from 1 to 100" in capsys.readouterr().err


def test_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)
