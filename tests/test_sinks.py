"""Test table sinks, CSV list exports and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from nosomine.sinks.lists import read_lists, write_lists
from nosomine.sinks.mentions import MentionCache
from nosomine.sinks.tables import AppendOnlyTable, StoredTable
from nosomine.storage import get_shared_folder
from tests.expected import assert_same_rows

LIST_SCHEMA = "gene_id string, kind string, ord int, disease string"


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def export_and_read_lists(spark, rows, gene_ids, output_dir):
    genes_df = spark.createDataFrame(
        [(gene_id,) for gene_id in gene_ids], "gene_id string"
    )
    write_lists(spark.createDataFrame(rows, LIST_SCHEMA), genes_df, str(output_dir))
    return read_lists(spark, str(output_dir)).collect()


def test_merge_replaces_all_rows_per_key_and_writes_plain_parquet_versions(
    either_spark, tmp_path
):
    spark = either_spark
    table = StoredTable(spark, str(tmp_path), ["key"])
    first_version_df = table.merge(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    table.merge(
        make_key_value_df(spark, ("a", 5), ("d", None)),
        cleared=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.merge(
        make_key_value_df(spark, ("b", 6), ("b", 6)),
        cleared=make_key_value_df(spark, ("a", 0)),
    )
    table.merge(make_key_value_df(spark))
    expected = [("b", 6), ("b", 6), ("c", 4), ("d", None)]
    assert max(tmp_path.iterdir()).name == "000000003"
    assert_same_rows(spark.read.parquet(f"{tmp_path}/000000003").collect(), expected)
    assert_same_rows(
        table.lookup(make_key_value_df(spark, *expected[1:3], ("z", 0))).collect(),
        expected[:3],
    )
    assert first_version_df.count() == 4


def test_expire_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).write(make_key_value_df(spark, ("a", 1)))
    table = StoredTable(spark, str(tmp_path), ["key"])
    for value in (2, 3):
        table.merge(make_key_value_df(spark, ("b", value)))
    assert len(table.replaced()) == 2
    table.expire()
    assert table.replaced() == [f"{tmp_path}/000000001"]
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 3)])


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, ("a", 1)), batch_id=10)
    with pytest.raises(PySparkException):
        table.append(
            make_key_value_df(spark, ("b", 2)).selectExpr(
                "key", "int(raise_error('stop')) value"
            ),
            1,
        )
    for _ in range(2):
        table.append(make_key_value_df(spark, ("b", 3)), batch_id=1)
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 3)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    table.write(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.merge(
            make_key_value_df(spark, ("a", 2)).selectExpr(
                "key", "int(raise_error('stop')) AS value"
            )
        )
    assert table.read().collect() == [("a", 1)]
    table.merge(make_key_value_df(spark, ("a", 3)))
    assert table.read().collect() == [("a", 3)]


def test_read_lists_partition_count_does_not_grow_with_file_count(spark, tmp_path):
    rows = [(str(i), "candidates", 1, f"disease {i}") for i in range(1200)]
    assert_same_rows(
        export_and_read_lists(spark, rows, [row[0] for row in rows], tmp_path), rows
    )
    lists_df = read_lists(spark, str(tmp_path))
    assert lists_df.rdd.getNumPartitions() == 2 and not lists_df.inputFiles()


def test_lists_round_trip_through_csv(spark, tmp_path):
    edge_cases = [
        'say "ah", twice',
        "β 𝛼",
        " padded ",
        "a\\b",
        "DiseaseName",
        "same",
        "same",
    ]
    rows = [
        *(("073", "candidates", i, f"entry {-i}") for i in range(1, 300)),
        *(("../a b+%2F", "matches", i, text) for i, text in enumerate(edge_cases, 1)),
    ]
    output_dir = tmp_path / "with space"
    assert_same_rows(
        export_and_read_lists(spark, rows[::-1], ["073", "../a b+%2F"], output_dir),
        rows,
    )
    assert (output_dir / "matches/gene-073.csv").read_text() == "DiseaseName\n"


def test_rerun_overwrites_lists_only_for_requested_genes(spark, tmp_path):
    old_rows = [(gene, "matches", i, "old") for gene in "123" for i in (1, 2)]
    export_and_read_lists(spark, old_rows, "123", tmp_path)
    new_rows = [("1", "matches", 1, "new"), ("3", "matches", 1, "not asked for")]
    assert_same_rows(
        export_and_read_lists(spark, new_rows, "12", tmp_path),
        [new_rows[0], *old_rows[-2:]],
    )


def test_lists_round_trip_on_hadoop_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.lists.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    edge_cases = [
        ("a b+%2F/=", "candidates", 1, ' say "ah", β '),
        ("a b+%2F/=", "candidates", 2, "a\\b"),
    ]
    old_rows = [*edge_cases, ("1", "matches", 1, "old"), ("073", "matches", 1, "old")]
    assert_same_rows(
        export_and_read_lists(
            spark, old_rows, [row[0] for row in old_rows], "viewfs://lists/out/a"
        ),
        old_rows,
    )
    new_rows = [("073", "matches", 1, "new")]
    assert_same_rows(
        export_and_read_lists(spark, new_rows, ["1", "073"], "viewfs://lists/out/a"),
        [*edge_cases, *new_rows],
    )


def test_mention_cache_skips_already_processed_papers(spark, tmp_path):
    def find_mentions(papers_df):
        return papers_df.filter("title != ''").selectExpr(
            "paper_id", "title AS mention"
        )

    def make_papers_df(*rows):
        return spark.createDataFrame(rows, "paper_id string, title string")

    cache = MentionCache(AppendOnlyTable(spark, str(tmp_path)), find_mentions)
    cache.mentions(make_papers_df(("1", "first"), ("2", ""), ("4", "first")))
    mentions_df = cache.mentions(
        make_papers_df(("1", "second"), ("2", "second"), ("3", "second"))
    )
    assert_same_rows(mentions_df.collect(), [("1", "first"), ("3", "second")])


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///work"]
