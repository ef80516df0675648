"""Test the correctness of skew-aware joins and rankings, and the efficiency of query plans."""

import random
import re
from collections import Counter

import pytest

from nosomine.operators.joins import (
    TILE_KEYS,
    anti_join,
    fits_broadcast,
    join_lookup,
    join_tiled,
    materialize_with_stats,
    filter_with_stats,
    semi_join,
    get_max_row_count,
    bloom_prefilter,
    assign_tiles,
)
from nosomine.operators.literature import filter_linked_papers
from nosomine.operators.ranking import number_rows, top_per_group
from nosomine.operators.text import select_paper_fields, to_token_rows
from nosomine.plans import ingest, reports, text
from nosomine.plans.corpus import Corpus
from tests.expected import assert_same_rows
from tests.plans import counted_jobs, get_physical_plan, count_shuffled_rows

FACT_ROWS = [("hot", 0)] * 200 + [
    ("hot", 1),
    ("cold", 2),
    ("absent", 3),
    (None, 4),
    (None, 4),
]
DIMENSION_ROWS = [
    ("hot", "a"),
    ("hot", "b"),
    ("hot", "c"),
    ("cold", "d"),
    ("unused", "e"),
    (None, "f"),
]


@pytest.fixture(scope="module")
def sides(crowded_spark):
    return (
        crowded_spark.createDataFrame(FACT_ROWS, "key string, fact int"),
        crowded_spark.createDataFrame(DIMENSION_ROWS, "key string, detail string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(sides, how):
    fact_df, dim_df = sides
    expected_df = fact_df.join(dim_df, "key", how)
    assert_same_rows(
        join_lookup(fact_df, dim_df, ["key"], how).collect(), expected_df.collect()
    )
    scan_join_df = join_lookup(fact_df, dim_df, ["key"], how, is_scan=True)
    assert_same_rows(scan_join_df.collect(), expected_df.collect())


def test_duplicate_hot_key_rows_are_spread_across_partitions(sides):
    joined_df = join_lookup(*sides, ["key"], "left_semi")
    rows_per_partition = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert max(rows_per_partition.values()) < len(FACT_ROWS) / 2


def test_tiled_join_matches_plain_join_and_splits_hot_keys(sides):
    fact_df, dim_df = sides
    assert_same_rows(
        join_tiled(*sides, ["key"]).collect(), fact_df.join(dim_df, "key").collect()
    )
    _, tiled_dim_df = assign_tiles(fact_df, dim_df, ["key"])
    tiles_per_key = Counter(
        key for key, *_ in tiled_dim_df.select("key", *TILE_KEYS).distinct().collect()
    )
    assert tiles_per_key["cold"] == 1 < tiles_per_key["hot"]


@pytest.mark.parametrize("n_rows", [2000, 20_000])
def test_tile_size_is_bounded_regardless_of_rows_per_key(crowded_spark, n_rows):
    left_df, right_df = (
        crowded_spark.range(n).selectExpr("0 AS key", "id") for n in (n_rows, 2)
    )
    tiled_df, replicated_df = assign_tiles(left_df, right_df, ["key"], max_rows=100)
    sizes = [size for *_, size in tiled_df.groupBy(*TILE_KEYS).count().collect()]
    assert (
        sum(sizes) == n_rows
        and max(sizes) < 150
        and replicated_df.count() == 2 * len(sizes)
    )


def test_fits_broadcast_uses_size_in_bytes(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(70).selectExpr("repeat('x', 1000000)"))


def test_fits_broadcast_rejects_oversized_table_without_full_scan(spark):
    df = spark.range(10**15, numPartitions=1000)
    assert not fits_broadcast(df.selectExpr("repeat(string(id), 100)").toDF("text"))


def test_fits_broadcast_uses_observed_stats_without_spark_job(spark):
    df = materialize_with_stats(
        spark.range(70).selectExpr("id", "repeat('x', 1000000) AS text")
    )
    empty_df = materialize_with_stats(
        spark.range(9).groupBy("id").count().filter("count > 1")
    )
    with counted_jobs(spark) as jobs:
        assert fits_broadcast(df, "id") and not fits_broadcast(
            filter_with_stats(df, "id > 1")
        )
        assert fits_broadcast(empty_df) and (
            get_max_row_count(df),
            get_max_row_count(empty_df),
        ) == (70, 0)
    assert jobs == []


def test_association_report_stays_within_spark_job_limit(spark, sample):
    with counted_jobs(spark) as jobs:
        reports.association_report(spark, sample.folder)
    assert 0 < len(jobs) < 60


def test_large_dictionaries_do_not_require_token_checkpoint(crowded_spark, small):
    corpus = Corpus(crowded_spark, small.folder)
    entities_df = corpus.miner.entities(
        select_paper_fields(corpus.table("papers")).distinct()
    )
    plan = get_physical_plan(entities_df)
    assert not re.search(r"ExistingRDD\[[^]]*paper_id", plan)
    assert len(re.findall(r"FileScan parquet \[paper_id", plan)) == 1
    small.check(entities_df, "extract_entities")


def test_large_stop_word_lemma_and_tag_dictionary_uses_one_shuffle_join(
    crowded_spark, small
):
    corpus = Corpus(crowded_spark, small.folder)
    tagged_df = corpus.reader.forms.tagged(
        to_token_rows(select_paper_fields(corpus.table("papers")))
    )
    shuffles = re.findall(r"Exchange (\w+\(\w+)", get_physical_plan(tagged_df))
    assert shuffles == ["hashpartitioning(token"] * 2
    small.check(text.pos_tag(crowded_spark, small.folder), "pos_tag")
    small.check(text.clean_papers(crowded_spark, small.folder), "clean_papers")


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_keys = {
        key
        for (key,) in bloom_prefilter(
            spark.range(20_000), spark.range(1000), "id"
        ).collect()
    }
    assert retained_keys >= set(range(1000))
    assert len(retained_keys) < 1010


def test_semi_join_and_anti_join_are_complementary(either_spark):
    df = either_spark.range(50_000).selectExpr("nullif(id, 7) AS id")
    keys_df = either_spark.range(0, 600_000, 2)
    assert semi_join(df, keys_df, "id").selectExpr(
        "count(*)", "max(id % 2)"
    ).first() == (25_000, 0)
    assert anti_join(df, keys_df, "id").selectExpr(
        "count(*)", "min(id % 2)"
    ).first() == (25_000, 1)


def test_rankings_match_sort_order(either_spark):
    values = random.Random(0).sample(range(10_000), 600)
    groups = {"hot": values[:590], "cold": values[590:], "single": [5]}
    df = either_spark.createDataFrame(
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value int",
    )
    expected = [
        (key, value, rank)
        for key, group in groups.items()
        for rank, value in enumerate(sorted(group, reverse=True), 1)
    ]
    assert_same_rows(number_rows(df, ["key"], ["-value"], "place").collect(), expected)
    global_ranking = (
        number_rows(df, [], ["value", "key"], "place").orderBy("value", "key").collect()
    )
    assert [row.place for row in global_ranking] == list(range(1, len(expected) + 1))
    top_df = top_per_group(df, ["key"], ["-value"], 7)
    assert_same_rows(top_df.collect(), [row for row in expected if row[2] <= 7])


def test_entity_extraction_uses_single_scan_without_python_udf_or_shuffle(
    spark, sample
):
    plan = get_physical_plan(text.extract_entities(spark, sample.folder))
    assert len(re.findall(r"FileScan parquet \[paper_id", plan)) == 1
    assert not re.search(
        r"\bExchange|Python|Arrow|SortMergeJoin|Cartesian|NestedLoop", plan
    )
    assert "_maps" not in plan, "a dictionary is copied into every row"


def test_only_papers_with_duplicate_ids_are_shuffled(crowded_spark, sample):
    papers_df = text.papers_conform(crowded_spark, sample.folder)
    sample.check(papers_df, "papers_conform")
    duplicates_sql = "SELECT count(*) AS n FROM papers GROUP BY paper_id HAVING n > 1"
    ((n_ids, n_rows),) = sample.rows(f"SELECT count(*), sum(n) FROM ({duplicates_sql})")
    assert 0 < n_ids <= count_shuffled_rows(papers_df, "first") <= n_rows


def test_unlinked_papers_are_filtered_before_text_is_shuffled(either_spark, sample):
    links_df = either_spark.createDataFrame(
        [("11",), ("11",), ("404",)], "paper_id string"
    )
    papers_df = filter_linked_papers(
        text.papers_conform(either_spark, sample.folder), links_df
    )
    assert [paper.paper_id for paper in papers_df.collect()] == ["11"]
    assert (
        count_shuffled_rows(papers_df, "first")
        + count_shuffled_rows(papers_df, "title")
        <= 2
    )


def test_link_limit_is_applied_before_shuffle_by_gene(spark, sample, capsys):
    ingest.top_papers_per_gene(spark, sample.folder).explain()
    plan = capsys.readouterr().out
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)
    assert "linked_at" not in plan
