"""Input table schemas and readers. Each table is a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_FETCH_LOG_SCHEMA = "record_id bigint, fetched_at timestamp_ntz, body string"

SCHEMAS = {
    "gene_requests": "request_id bigint, gene_id string, requested_at timestamp_ntz",
    "gene_records": _FETCH_LOG_SCHEMA,
    "link_records": _FETCH_LOG_SCHEMA,
    "article_records": _FETCH_LOG_SCHEMA,
    "papers": (
        "paper_id string, title string, abstract string, journal string, published_on date,"
        " loaded_at timestamp_ntz"
    ),
    "gene_links": "gene_id string, paper_id string, link_rank int, linked_at timestamp_ntz",
    "curated_associations": (
        "gene_id string, gene_symbol string, disease_id string, disease_name string,"
        " score double, first_year int, source_db string"
    ),
    "annotated_sentences": (
        "sentence_id bigint, words array<struct<token string, tag string, entity string>>"
    ),
    "generic_terms": "term string",
    "word_lists": "word string, kind string, lemma string",
    "tag_lexicon": "token string, tag string",
    "entity_lexicon": "phrase string, label string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, use_declared_schema: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files.

    Inference triggers a Spark job, but exposes missing columns instead of filling them with nulls.
    """
    reader = spark.read.schema(SCHEMAS[name]) if use_declared_schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the files of a table as a stream, oldest first."""
    # Use a glob so the path can match a single file; a plain path must be a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def require_columns(df: DataFrame, source: str, *columns: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"{source} has no column {', '.join(missing)}; it has {df.columns}"
        )
