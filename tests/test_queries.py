"""Test that query results match their reference SQL definitions, where available."""

import pytest

from nosomine.cli import JOBS
from tests import small_corpus
from tests.expected import DEFINITIONS, SqlOracle, assert_same_rows

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in DEFINITIONS]

# Together, these jobs cover every join and ranking with a separate code path for large inputs.
SCALE_SENSITIVE_JOBS = [
    "association_report",
    "novel_candidates",
    "indirect_candidates",
    "symbol_backed_evidence",
    "links_refresh",
    "known_for_genes",
    "validate_genes",
    "sentence_associations",
]

# These jobs divide by a total, fit a model or must return rows even when the input is empty.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "disease_csv_sink",
    "threshold_sweep",
    "paper_limit_sweep",
    "evidence_enrichment",
    "gene_prioritization",
    "learned_pos_tagger",
    "learned_confirmation_ranker",
    "learned_disease_recommender",
    "paper_topics",
    "disease_embedding_neighbours",
    "approx_frequent_phrases",
]

# These jobs use model training or hashing but still guarantee deterministic output.
DETERMINISTIC_JOBS = [
    "approx_name_matches",
    "approx_similar_genes",
    "learned_confirmation_ranker",
    "learned_disease_recommender",
    "learned_entity_tagger",
    "learned_pos_tagger",
    "paper_topics",
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    empty_tables = dict.fromkeys(small_corpus.TABLES, [])
    return SqlOracle(
        small_corpus.write(tmp_path_factory.mktemp("empty"), **empty_tables)
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_generated_and_edge_case_rows(spark, sample, name):
    assert sample.check(JOBS[name](spark, sample.folder), name) > 0


@pytest.mark.parametrize("name", SCALE_SENSITIVE_JOBS)
def test_matches_sql_with_salted_keys_and_no_broadcasts(crowded_spark, small, name):
    small.check(JOBS[name](crowded_spark, small.folder), name)


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_results_are_independent_of_partition_count(spark, sample, name):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "5")
    other_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        *(
            JOBS[name](session, sample.folder).collect()
            for session in (spark, other_spark)
        )
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_handles_empty_tables(spark, empty, name):
    result_df = JOBS[name](spark, empty.folder)
    if name in DEFINITIONS:
        empty.check(result_df, name)
    else:
        assert result_df.collect() == []
