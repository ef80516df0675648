"""Build a clean, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Every stage processes texts without truncation,
passes extra columns through regardless of name, and returns empty output for empty input. To reduce
executor memory usage, each stage also calls ``disable_vectored_reads`` on the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.llm import bpe, queries
from nosomine.llm.frames import disable_vectored_reads, store
from nosomine.llm.jaccard_join import JaccardJoin
from nosomine.llm.line_dedup import drop_repeated_lines
from nosomine.operators.joins import anti_join


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null text is treated as empty. The score depends only on the text, so duplicate rows are kept
    or dropped together. Rows that score exactly at the threshold are dropped.
    """
    disable_vectored_reads(spark)
    scored = queries.fit_toxicity(spark, sf_dir).score(
        _select_with_row_struct(docs, "text")
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id, and recompute ``n_chars``.

    All rows are kept, even if every line is removed. Rows with no removed lines, including those
    with null text, are unchanged. Rows with the same id are not deduplicated against each other.
    """
    disable_vectored_reads(spark)
    cleaned = drop_repeated_lines(_select_with_row_struct(docs, "doc_id", "text"))
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Line deduplication removes the very overlap that identifies a near-duplicate, so documents are
    clustered first by their original text in ``sf_dir`` and then by their current text.

    A text with no words forms its own cluster, and rows with a null id are kept. Among duplicate
    rows or rows with the same id, the one whose text sorts first is kept.
    """
    disable_vectored_reads(spark)
    jaccard_join = JaccardJoin()
    originals = queries.read_table(spark, sf_dir, "documents")
    duplicate_ids = store(jaccard_join.later_members(originals, among=docs)).toDF(
        "doc_id"
    )
    return jaccard_join.keep_one_per_group(anti_join(docs, duplicate_ids, "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics. Null is a separate category.

    Texts with no tokens, such as those emptied by line deduplication, are dropped and do not affect
    the proportions. Sampling uses a hash of id and text, so there are no ties to break and
    duplicate rows are kept or dropped together.
    """
    disable_vectored_reads(spark)
    mixed = queries.sample_mixture(
        _select_with_row_struct(docs, "doc_id", "text", "source", "lang")
    )
    return mixed.filter("selected AND n_tokens > 0").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip flag ``decode_exactly``.

    Existing columns with these names are overwritten. Null text is treated as empty, and every row
    is encoded independently, including duplicates.
    """
    disable_vectored_reads(spark)
    df = _select_with_row_struct(docs, "text")
    encoded_row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField("decode_exactly", F.expr("decoded = coalesce(text, '')"))
        .dropFields("text")
    )
    df = bpe.encode(df, queries.load_default_vocabulary(), round_trip=True)
    return df.select(encoded_row.alias("row")).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects all input columns from overwrites."""
    return docs.select(F.struct("*").alias("row"), *columns)
