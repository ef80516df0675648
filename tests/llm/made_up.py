"""Synthetic test data and helpers for computing expected results."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id key row line lines size tokens label features score rank position vector node block"
    " n_lines n_links component_id probability matches token_ids decoded a.b"
).split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka lé mi no pu ra sö ti vo wa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 60) -> str:
    """Generate a sentence of synthetic words."""
    return " ".join(words(seed, count)).capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "😀 　\r\n",
    "y" * 70_000,
    prose("long", 250_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, a null ID and conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, prose("no id")),
    ]
    return add_conflicting_columns(documents(spark, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    extra_columns = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def assert_input_preserved(
    result: DataFrame, source: DataFrame, *output_columns: str
) -> list:
    """Assert that the row count and passthrough columns are preserved; return the result rows."""
    assert sorted(result.columns) == sorted({*source.columns, *output_columns})
    rows = result.collect()
    assert len(rows) == source.count()
    assert all(
        row[name] == name
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(output_columns)
    )
    return rows


def compute_component_ids(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    component_ids = {node: node for node in ids}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read a generated Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb_query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its rows."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.sql(sql).fetchall()
