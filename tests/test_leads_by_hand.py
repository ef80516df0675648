"""Check lead and audit jobs against hand-computed rows for a synthetic 12-paper corpus.

papers 1-4   asthma; 1 and 2 also cancer     linked to gene 1; 1 and 2 also to gene 999
papers 5-10  melanoma, without a date        5-7 linked to gene 2
papers 11-12 no disease
"""

import math
from datetime import date

import pytest

from nosomine.cli import JOBS
from tests import small_corpus
from tests.expected import assert_same_rows
from tests.small_corpus import day

TITLES = [
    ("Asthma AB-1 cancer", 2010),
    ("Asthma ab-1 cancer x cancer", 2011),
    ("Acute asthma", 2011),
    ("Asthma", 2013),
    *[("Melanoma x", None)] * 6,
    ("Study", 2011),
    ("Study", 2011),
]
PAPER_IDS_BY_GENE = {"1": [2, 1, 3, 4], "2": [5, 6, 7], "999": [1, 2]}
LN3, LN1_5 = math.log(3), math.log(1.5)

EXPECTED_ROWS = {
    "novel_candidates": [
        ("1", "asthma", 1, 4, "2"),
        ("2", "melanoma", 1, 3, "5"),
        ("999", "asthma", 1, 2, "1"),
        ("999", "cancer", 2, 2, "1"),
    ],
    "top_genes_per_disease": [
        ("asthma", 1, "1", "AB-1", 4, 2),
        ("asthma", 2, "999", None, 2, 2),
        ("cancer", 1, "1", "AB-1", 2, 2),
        ("cancer", 2, "999", None, 2, 2),
        ("melanoma", 1, "2", "C/Dβ", 3, 1),
    ],
    "symbol_backed_evidence": [
        ("1", "asthma", 4, 1),
        ("1", "cancer", 2, 1),
        ("2", "melanoma", 3, 0),
    ],
    "disease_cooccurrence": [("asthma", "cancer", 2, 2 * 12 / (4 * 2))],
    "disease_trends": [
        ("asthma", 2010, 1, 1.0, 0, 1),
        ("asthma", 2011, 2, 0.5, 1, 3),
        ("asthma", 2013, 1, 1.0, 0, 4),
        ("cancer", 2010, 1, 1.0, 0, 1),
        ("cancer", 2011, 1, 0.25, 1, 2),
    ],
    "curation_lead_time": [
        ("1", "D1", 2015, 2010, 5),
        ("1", "D2", None, None, None),
        ("2", "D3", 2001, None, None),
    ],
    # "x" is not a keyword because it occurs for all three genes.
    "gene_keywords": [
        ("1", 1, "asthma", 4, 4 * LN1_5),
        ("1", 2, "cancer", 3, 3 * LN1_5),
        ("1", 3, "1", 2, 2 * LN1_5),
        ("1", 4, "ab", 2, 2 * LN1_5),
        ("2", 1, "melanoma", 3, 3 * LN3),
        ("999", 1, "cancer", 3, 3 * LN1_5),
        ("999", 2, "1", 2, 2 * LN1_5),
        ("999", 3, "ab", 2, 2 * LN1_5),
        ("999", 4, "asthma", 2, 2 * LN1_5),
    ],
    # Longest common subsequences: "asta" (asthma, breast cancer), "meloma" (melanoma, myelomas).
    "best_curated_match": [
        ("1", "asthma", "Breast Cancer", round(200 * 4 / 19), 0),
        ("1", "cancer", "Breast Cancer", 100, 2),
        ("2", "melanoma", "Myelomas", round(200 * 6 / 16), 0),
        ("999", "asthma", None, None, 0),
        ("999", "cancer", None, None, 0),
    ],
    "tag_filter_effect": [("asthma", 4, 3), ("acute asthma", 0, 1)],
    "later_section_diseases": [("20", "asthma", 1)],
    "generic_term_suggestions": [("asthma", 1, 1, 1), ("melanoma", 2, 1, 1)],
    # With five tests, the significance thresholds for the two smallest p-values are 0.01 and 0.02.
    "evidence_enrichment": [
        ("1", "asthma", 4, 3.0, math.log10(495), True),
        ("2", "melanoma", 3, 2.0, math.log10(220 / 20), False),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, tmp_path, name):
    input_dir = small_corpus.write(
        tmp_path,
        papers=[
            (str(paper_id), title, None, year and date(year, 6, 1), day(0))
            for paper_id, (title, year) in enumerate(TITLES, 1)
        ],
        gene_links=[
            (gene_id, str(paper_id), rank, None)
            for gene_id, paper_ids in PAPER_IDS_BY_GENE.items()
            for rank, paper_id in enumerate(paper_ids)
        ],
        curated_associations=[
            ("1", "D1", "Breast Cancer", None, 2018),
            ("1", "D1", "Cancer, Breast", None, 2015),
            ("1", "D2", "Obesity", None, None),
            ("2", "D3", "Myelomas", None, 2001),
        ],
    )
    assert_same_rows(JOBS[name](spark, input_dir).collect(), EXPECTED_ROWS[name])
