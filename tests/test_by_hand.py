"""Test jobs on the small corpus against hand-computed expected rows.

Genes 1, 2 and 999 have candidates; those in brackets are confirmed:

    1    paper 10: [breast cancer tumour]     paper 11: [cancer], asthma, [cancer]
    2    paper 12: melanoma cancer, [asthma]  paper 11: cancer, cancer
    999  paper 11: cancer, asthma, cancer
"""

from datetime import date

import pytest

from nosomine.cli import JOBS
from nosomine.sinks.tables import StoredTable
from tests import small_corpus
from tests.expected import assert_same_rows
from tests.small_corpus import day

EXPECTED_ROWS = {
    "match_precision": [
        ("1", 4, 3, 2, 50.0, 200 / 3),
        ("2", 4, 3, 1, 25.0, 100 / 3),
        ("999", 3, 2, 0, 0.0, 0.0),
    ],
    "curated_recall": [
        ("1", 3, 2, 200 / 3),
        ("2", 2, 1, 50.0),
        ("2 ", 1, 0, 0.0),
        ("3", 1, 0, 0.0),
    ],
    "precision_by_taxonomy": [
        ("Homo fictus", 1, 1, 4, 2, 50.0, 50.0),
        ("Mus fictus", 2, 1, 4, 1, 25.0, 25.0),
        (" ", 1, 0, 0, 0, None, None),
    ],
    "precision_by_source": [
        ("panel", 2, 0, 200 / 11),
        ("unknown", 2, 0, 200 / 11),
        ("poll", 1, 1, 100 / 11),
    ],
    "stage_funnel": [
        ("1", 2, 2, 22, 16, 14, 5, 4, 2),
        ("2", 2, 2, 18, 13, 12, 5, 4, 1),
        ("3", 1, 0, 0, 0, 0, 0, 0, 0),
        ("4", 2, 2, 5, 2, 2, 0, 0, 0),
        ("999", 1, 1, 9, 6, 6, 3, 3, 0),
    ],
    "result_labels": [
        ("1", "candidates", "AB-1(1)_diseases", "AB-1(1)", 4),
        ("1", "matches", "AB-1(1)_filtered_diseases", "AB-1(1)_filter", 2),
        ("2", "candidates", "C/Dβ(2)_diseases", "C/Dβ(2)", 4),
        ("2", "matches", "C/Dβ(2)_filtered_diseases", "C/Dβ(2)_filter", 1),
        ("4", "candidates", "(4)_diseases", "(4)", 0),
        ("4", "matches", "(4)_filtered_diseases", "(4)_filter", 0),
    ],
    "genes_without_papers": [("3", "", 1)],
    "distinct_first_seen": [
        ("1", 1, "breast cancer tumour", "10", 1, 1),
        ("1", 2, "inflammation", "10", 5, 1),
        ("1", 3, "cancer cancer", "11", 1, 1),
        ("1", 4, "asthma", "11", 4, 1),
        ("1", 5, "cancer", "11", 6, 1),
        ("2", 1, "melanoma cancer", "12", 2, 1),
        ("2", 2, "asthma", "12", 6, 2),
        ("2", 3, "cancer cancer", "11", 1, 1),
        ("2", 4, "cancer", "11", 6, 1),
        ("999", 1, "cancer cancer", "11", 1, 1),
        ("999", 2, "asthma", "11", 4, 1),
        ("999", 3, "cancer", "11", 6, 1),
    ],
    "export_rerun": [
        *((gene, "candidates", 1, "obesity") for gene in "13"),
        *((gene, "candidates", 2, "tumour") for gene in "13"),
        *((gene, "matches", 1, "obesity") for gene in "13"),
    ],
    "links_refresh": [
        ("1", "20", 1, "response"),
        ("1", "11", 2, "response"),
        ("1", "77", 4, "response"),
        ("3", "20", 1, "response"),
        ("4", "13", 1, "snapshot"),
        ("4", "14", 1, "snapshot"),
        ("999", "11", 1, "snapshot"),
    ],
    "literature_evidence": [
        ("1", "breast cancer tumour", 1, 1, date(2010, 5, 1), date(2010, 5, 1)),
        ("2", "melanoma cancer", 1, 1, date(2012, 1, 1), date(2012, 1, 1)),
        ("2", "asthma", 2, 2, date(2012, 1, 1), date(2012, 1, 1)),
        *((gene, "asthma", 1, 1, None, None) for gene in ("1", "999")),
        *((gene, "cancer", 1, 2, None, None) for gene in ("1", "2", "999")),
    ],
    "request_suggestions": [
        (" 1", 1, "1", "padding"),
        ("01", 1, "1", "padding"),
        ("old1", 1, "1", "former_symbol"),
    ],
    "lexicon_usage": [
        ("cancer", "DISEASE", 4, 6),
        ("asthma", "DISEASE", 3, 3),
        *((name, "DISEASE", 1, 1) for name in ("tumour", "inflammation", "melanoma")),
        ("breast cancer", "DISEASE", 1, 1),
        ("acute asthma", "DISEASE", 0, 0),
        ("obesity", "DESEASE", 0, 0),
        ("cisplatin", "CHEMICAL", 1, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, small, name):
    assert_same_rows(JOBS[name](spark, small.folder).collect(), EXPECTED_ROWS[name])


def test_threshold_sweep_confirms_more_candidates_at_lowest_threshold(spark, small):
    sweep_rows = JOBS["threshold_sweep"](
        spark, small.folder, thresholds=[1, 100]
    ).collect()
    assert_same_rows(
        sweep_rows, [(1, 11, 6, 600 / 11, 50.0), (100, 11, 3, 300 / 11, 25.0)]
    )


def test_raising_paper_limit_to_two_adds_one_match(spark, small):
    sweep_rows = JOBS["paper_limit_sweep"](spark, small.folder, limits=[1, 2]).collect()
    assert_same_rows(sweep_rows, [(1, 4, 6, 2, 100 / 3), (2, 5, 11, 3, 300 / 11)])


def test_upsert_distinguishes_inserted_updated_and_unchanged_papers(spark, small):
    papers = JOBS["papers_upsert"](spark, small.folder).collect()
    assert len(papers) == 7
    assert_same_rows(
        [row for row in papers if row.outcome != "unchanged" or row.paper_id == "13"],
        [
            ("11", "Protein study", "", "updated"),
            ("13", "Protein study", "", "unchanged"),
            ("20", "Obesity in <i>mice</i>", "Tumours", "inserted"),
        ],
    )


def test_extended_lexicon_adds_missing_curated_names(spark, small, tmp_path):
    JOBS["lexicon_from_curated"](spark, small.folder, output_dir=str(tmp_path))
    added_phrases = [
        "cancer breast",
        "asthma allergic",
        "obesity obesity obesity",
        "tumor",
    ]
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/extended_lexicon").read().collect(),
        [
            *small_corpus.TABLES["entity_lexicon"],
            *((phrase, "DISEASE") for phrase in added_phrases),
        ],
    )


def test_association_requires_gene_and_disease_in_same_sentence(spark, tmp_path):
    texts = {
        "10": (
            None,
            "AB-1 rose. Melanoma fell! Asthma (AB 1)?\n Asthma (AB 1)? ab-1 in obesity",
        ),
        "9": ("Asthma and AB/1. Cancer", "C/Dβ in 2.5 tumours, not AB-12"),
    }
    papers = [(paper_id, *text, None, day(0)) for paper_id, text in texts.items()] * 2
    assert_same_rows(
        JOBS["sentence_associations"](
            spark, small_corpus.write(tmp_path, papers=papers)
        ).collect(),
        [
            ("1", "asthma", 3, 2, 1, "10", "Asthma (AB 1)?"),
            ("1", "cancer", 1, 1, 1, "9", "Asthma and AB/1. Cancer"),
            ("2", "tumour", 1, 1, 1, "9", "C/Dβ in 2.5 tumours, not AB-12"),
        ],
    )
