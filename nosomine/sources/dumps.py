"""Read arbitrarily large XML dumps of genes, link sets or articles.

Spark's XML reader processes each file in a single task. To make files splittable, this module
scans them as text with the record end tag as the line separator and parses each fragment
independently. The split offset and a sequence number within the split restore the record order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nosomine.operators.joins import fan_out
from nosomine.sources.records import (
    ARTICLE_LAYOUT,
    XML_OPTIONS,
    RecordLayout,
    ends_in_comment,
)
from nosomine.storage import materialize_as_table, qualify_path

# File extensions of non-splittable compression codecs.
_UNSPLITTABLE_FILE_PATTERN = r"\.(deflate|gz|lz4|snappy|zst)\z"


class Dump(NamedTuple):
    """A parsed XML dump. Each row's ``source_file`` is a path relative to the dump folder.

    Attributes:
        records: The fields of every record that has an id, and its ``position`` in its file.
        damage: Parse errors. ``unparsed`` is the malformed fragment, or null for a truncated file.
    """

    records: DataFrame
    damage: DataFrame

    def current(self, key: str, *fields: str) -> DataFrame:
        """Return the latest record per key, by file name then position, with ``source_file``."""
        columns_sql = ", ".join([*fields, "source_file"])
        latest = F.expr(
            f"max_by(struct({columns_sql}), struct(source_file, position)) AS last"
        )
        return self.records.groupBy(key).agg(latest).select(key, "last.*")

    def intact(self) -> "Dump":
        """Return this dump, or raise ``ValueError`` if any file is malformed."""
        if error := self.damage.select("source_file").first():
            raise ValueError(
                f"The file '{error.source_file}' of the dump is not well-formed XML"
            )
        return self


def read_dump(
    spark: SparkSession, path: str, layout: RecordLayout, max_task_bytes: int = 64 << 20
) -> Dump:
    """Parse all files under ``path``, isolating malformed records without a second read.

    An end tag that does not close a record, such as one in a comment, yields unparseable fragments.
    Those files are re-read in full with Spark's XML reader. Only their names are collected to the
    driver, which has already listed them. If the fallback also finds a file malformed, its
    fragments are used instead, excluding those inside a comment.

    Args:
        max_task_bytes: Non-splittable files (e.g. gzip) above this size are decompressed by one
            task and then repartitioned for parsing. Does not affect the result.
    """
    records = materialize_as_table(
        _parse_fragments(_read_fragments(spark, path, layout, max_task_bytes), layout)
    )
    errors = _find_parse_errors(records)
    if fallback_files := _collect_unparsed_files(
        records.filter(~layout.opens_one(F.col("unparsed")))
    ):
        reparsed_df = materialize_as_table(
            _read_whole_files(spark, path, layout, fallback_files)
        )
        needs_fallback = F.col("file").isin(*fallback_files)
        fallback_succeeded = F.col("file").isin(
            *fallback_files - _collect_unparsed_files(reparsed_df)
        )
        recovered_df = _drop_commented_fragments(
            records.filter(needs_fallback & ~fallback_succeeded)
        )
        records = (
            records.filter(~needs_fallback).union(recovered_df).drop("ends_comment")
        )
        records = records.unionByName(reparsed_df.filter(fallback_succeeded))
        errors = errors.filter(~fallback_succeeded)

    root_depth = sum(map(bool, qualify_path(spark, path).split("/")))
    encoded_path = (
        f"replace(regexp_replace(file, '^([^/]+/+){{1,{root_depth}}}', ''), '+', '%2B')"
    )
    source_file = F.expr(f"url_decode({encoded_path}) AS source_file")
    return Dump(
        records.filter(f"{layout.id_field} != ''").select(
            *layout.fields, source_file, "position"
        ),
        errors.select(source_file, "unparsed"),
    )


def read_article_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read an XML article dump into one row per paper version.

    Returns ``paper_id``, ``title``, ``abstract`` (the first section) and ``n_sections``. Articles
    without an id are skipped. A malformed file fails the job to prevent silent data loss.
    """
    versions = read_dump(spark, path, ARTICLE_LAYOUT).intact().records
    return versions.selectExpr(
        "paper_id", "title", "abstract", "size(sections) AS n_sections"
    )


def read_current_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each paper in a dump, by file name then position in the file.

    Returns ``paper_id``, ``title``, ``abstract`` and ``source_file`` (relative to the dump folder).
    """
    return (
        read_dump(spark, path, ARTICLE_LAYOUT)
        .intact()
        .current("paper_id", "title", "abstract")
    )


def _read_fragments(
    spark: SparkSession, path: str, layout: RecordLayout, max_task_bytes: int
) -> DataFrame:
    """Split files on the record end tag into ``file``, ``offset``, ``serial`` and ``value``."""
    raw_df = spark.read.text(
        path, lineSep=f"</{layout.element}>", recursiveFileLookup=True
    )
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    needs_repartition = file_name.rlike(_UNSPLITTABLE_FILE_PATTERN) & (
        file_size > max_task_bytes
    )
    regular_df, oversized_df = (
        raw_df.filter(file_filter).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS offset",
            "monotonically_increasing_id() AS serial",
            "value",
        )
        for file_filter in (~needs_repartition, needs_repartition)
    )
    return regular_df.union(fan_out(oversized_df, "serial"))


def _parse_fragments(fragments: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return one row per record, ``unparsed`` fragment, or fragment that only ``closes`` tags.

    ``ends_comment`` is whether a fragment's first ``--`` starts a ``-->``, or null if it has none.
    """
    ends_comment = "nullif(instr(value, '--'), 0) = instr(value, '-->') AS ends_comment"
    wrapped_xml = F.concat(
        F.lit("<_piece>"), "piece", F.lit(f"</{layout.element}></_piece>")
    )
    return (
        fragments.withColumn("piece", layout.from_first(F.col("value")))
        .selectExpr("*", ends_comment)
        .selectExpr(
            "* EXCEPT (value)", "piece IS NULL AND value RLIKE '</.*>|/>' AS closes"
        )
        .select("*", F.inline_outer(F.array(layout.below_root(wrapped_xml))))
        .selectExpr(
            *("file", "offset", "serial", "closes", "ends_comment"),
            "IF(unparsed IS NULL, NULL, piece) AS unparsed",
            f"posexplode_outer(IF(unparsed IS NULL, {layout.element}, NULL)) AS (part, found)",
        )
        .selectExpr("*", "struct(offset, serial, part) AS position", "found.*")
        .selectExpr(
            "file", "position", "unparsed", "closes", "ends_comment", *layout.selection
        )
    )


def _drop_commented_fragments(fragments: DataFrame) -> DataFrame:
    """Drop fragments entirely inside an XML comment, whose body cannot contain ``--``."""

    def last_non_null(column: Column, order: Column) -> Column:
        window = (
            Window.partitionBy("file")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last(column, ignorenulls=True).over(window)

    ends_comment = F.col("ends_comment")
    opens_comment = F.when(
        ends_comment.isNotNull(), ends_in_comment(F.col("unparsed")).eqNullSafe(True)
    )
    is_enclosed = last_non_null(opens_comment, F.asc("position")) & last_non_null(
        ends_comment, F.desc("position")
    )
    flagged_df = fragments.withColumn("is_inside", ends_comment.isNull() & is_enclosed)
    return flagged_df.filter("is_inside IS NOT TRUE").drop("is_inside")


def _read_whole_files(
    spark: SparkSession, path: str, layout: RecordLayout, files: set[str]
) -> DataFrame:
    """Parse the given files with Spark's XML reader, which reads each file in a single task."""
    position = (
        "(0L AS offset, monotonically_increasing_id() AS serial, 0 AS part) AS position"
    )
    return (
        spark.read.schema(f"{layout.schema}, unparsed string")
        .options(**XML_OPTIONS, rowTag=layout.element, recursiveFileLookup=True)
        .xml(path)
        .withColumn("file", F.col("_metadata.file_path"))
        .filter(F.col("file").isin(*files))
        .selectExpr("file", position, "unparsed", "false AS closes", *layout.selection)
    )


def _find_parse_errors(fragments: DataFrame) -> DataFrame:
    """Return unparsed fragments, plus one row per file that is unclosed or closed too early."""
    incomplete_files = (
        fragments.groupBy("file")
        .agg(F.expr("min(IF(closes, position, NULL)) <=> max(position) AS is_finished"))
        .filter("NOT is_finished")
        .selectExpr("file", "string(NULL) AS unparsed")
    )
    return incomplete_files.union(
        fragments.filter("unparsed IS NOT NULL").select("file", "unparsed")
    )


def _collect_unparsed_files(df: DataFrame) -> set[str]:
    files = df.filter("unparsed IS NOT NULL").select("file").distinct()
    return {file for (file,) in files.collect()}
