"""Deduplicate lines across documents, such as menus, footers and copied passages."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.llm.frames import join_salted, temp_column_name, store


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds, and a null or empty text counts as one empty line. Lines are
    compared after stripping ASCII whitespace and lowercasing A to Z. Rows that share an id count as
    one document but are rewritten separately. Rows with a null id are not counted and keep all
    their lines. Lines repeated only within one document are kept. Texts are never truncated.

    Only line hashes and positions are aggregated and joined; the texts are shuffled once, to join
    them with the positions to drop.

    Args:
        min_documents: Drop a line if it appears in at least this many documents.
        min_length: Lines with fewer code points after stripping are always kept.
        keep_first: Whether the document with the lowest id keeps all its copies of a duplicate line.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    row_key = F.xxhash64(text)
    lines = F.split(text, "\n", -1)
    stripped = F.btrim("line", F.lit(string.whitespace))
    line_key = F.unhex(
        F.md5(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    )
    occurrences = store(
        documents.select(
            F.col(id_column).alias("id"), row_key.alias("row"), lines.alias("lines")
        )
        .filter("id IS NOT NULL")
        .select("id", "row", F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length(stripped) >= min_length)
        .select("id", "row", "position", line_key.alias("line_key"))
    )
    duplicate_lines = (
        occurrences.select("line_key", "id")
        .distinct()
        .groupBy("line_key")
        .agg(F.count("*").alias("n_documents"), F.min("id").alias("first_id"))
        .filter(F.col("n_documents") >= min_documents)
    )
    removal_id_col, removal_key_col, positions_col, lines_col = (
        temp_column_name() for _ in range(4)
    )
    removals = (
        join_salted(occurrences, duplicate_lines, "line_key", salt="id")
        .filter("id != first_id" if keep_first else "true")
        .groupBy("id", "row")
        .agg(F.collect_set("position"))
        .toDF(removal_id_col, removal_key_col, positions_col)
    )

    join_condition = (F.col(id_column) == F.col(removal_id_col)) & (
        row_key == F.col(removal_key_col)
    )
    dropped_positions = F.coalesce(positions_col, F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    retained_lines = F.transform(
        retained_positions, lambda position: F.get(lines_col, position)
    )
    return (
        documents.join(removals, join_condition, "left")
        .withColumn(lines_col, lines)
        .withColumns(
            {
                text_column: F.array_join(retained_lines, "\n"),
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.size(dropped_positions).cast("long"),
            }
        )
        .drop(removal_id_col, removal_key_col, positions_col, lines_col)
    )
