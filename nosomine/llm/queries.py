"""Jobs that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding, label), each stored as ``NAME.parquet``. Constants ending in ``_SQL`` define
the expected results in DuckDB SQL.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.llm import bpe, filter_audit
from nosomine.llm.embedding_dedup import mark_near_duplicate_vectors
from nosomine.llm.jaccard_join import JaccardJoin
from nosomine.llm.labelled import build_training_sample
from nosomine.llm.licenses import scan_licenses
from nosomine.llm.line_dedup import drop_repeated_lines
from nosomine.llm.main_text import MainTextModel
from nosomine.llm.mixing import Mixture, TemperatureWeighting
from nosomine.llm.quality import QualityModel
from nosomine.llm.resampling import HashedNgrams, ImportanceResampler
from nosomine.llm.secret_scan import SecretScanner
from nosomine.llm.topics import with_tokens_and_topic
from nosomine.llm.toxicity import ToxicityModel
from nosomine.llm.vector_search import top_inner_products
from nosomine.llm.vocabulary import Vocabulary
from nosomine.operators.joins import ensure_parallelism

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it has too few files to use all cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return ensure_parallelism(df, df.columns[0])


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group near-duplicate vectors (same label, cosine similarity >= 0.93)."""
    marked_df = mark_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), 0.93, "label"
    )
    return marked_df.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links ON id = vec_id WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that mark up their article."""
    pages = read_table(spark, folder, "pages")
    extracted_df = MainTextModel.fit(pages).extract(pages)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th id, quantizing to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> if(abs(x) < double('infinity'), floor(1024 * double(x)), NULL))"
        " AS embedding",
    )
    neighbors = top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, 10, skip_own_id=True
    )
    return neighbors.withColumnRenamed("match_id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect standard license notices and their positions in each document."""
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    return scanned_df.select("doc_id", "licenses", "matches")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_ASCII_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    mixture_df = sample_mixture(read_table(spark, folder, "documents"))
    stratum_columns = "source", "lang", "topic"
    return mixture_df.select(
        "doc_id", *stratum_columns, "n_tokens", "probability", "selected", "target_gap"
    )


def sample_mixture(documents: DataFrame) -> DataFrame:
    """Flag a sample that weights each source, language and topic by sqrt(token count).

    ``target_gap`` is the expected deviation from a target, as a fraction of the sample's tokens.
    """
    profiled_df = with_tokens_and_topic(documents, language_column="lang")
    mixture = Mixture.fit(
        profiled_df,
        dict.fromkeys(("source", "lang", "topic"), TemperatureWeighting(0.5)),
    )
    return mixture.sample(profiled_df).withColumn("target_gap", F.lit(mixture.gap))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(_load_training_sample(spark, folder, "quality", held_out))
    return _select_predictions(
        model.score(read_table(spark, folder, "documents")), held_out, QUALITY_THRESHOLD
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return bpe.encode(
        documents, load_default_vocabulary(), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def load_default_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary, by default from ``TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(Path(folder, "byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three folds from training."""
    scored_df = fit_toxicity(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return _select_predictions(scored_df, _in_fold(1, of=3), TOXICITY_THRESHOLD)


def fit_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a model on the folder's toxicity labels, excluding the held-out third."""
    return ToxicityModel.fit(
        _load_training_sample(spark, folder, "toxic", _in_fold(1, of=3))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.8 on five-word shingles)."""
    grouped_df = JaccardJoin().groups(read_table(spark, folder, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, '[^ \t-\r]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT id, other FROM shared JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.size + b.size - n)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON id = doc_id WHERE origin < other
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents removed per source and step for every permutation of five common filters."""
    filters = {
        "A": filter_audit.too_few_words(200),
        "B": filter_audit.too_repetitive(50),
        "C": filter_audit.too_many_capitals(2),
        "D": filter_audit.contains_any("#$%&*|"),
        "E": filter_audit.ExactDuplicateFilter(),
    }
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    label_subsets = {
        "good_lost": labels.filter("quality = 1"),
        "toxic_lost": labels.filter("toxic = 1"),
    }
    return filter_audit.audit_filters(
        read_table(spark, folder, "documents"), filters, label_subsets
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, letters WHERE letter NOT IN filter_order
), steps AS (
    SELECT filter_order, strpos(filter_order, letter)::INT AS step, letter FROM orders, letters
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
        regexp_extract_all(t, '[^ \t-\r]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(t, '[A-Z]')) > 2 * length(t), 'C', ''),
        if(regexp_matches(t, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')], lambda x: x != '') AS failed
    FROM texts
), outcomes AS (
    SELECT *, letter IN failed AS fails,
        list_has_any(failed, string_split(left(filter_order, step - 1), '')) AS is_gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
), counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = [letter]) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and rank a 10% importance sample."""
    resampler = ImportanceResampler(
        HashedNgrams(1, 1, 10_000), percent=10, min_words=20, seed=2024
    )
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return resampler.rank(read_table(spark, folder, "documents"), target)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for credentials, treating each source as an owner and each document as a repository."""

    def format_spans_sql(secrets_expr: str, start_field: str = "start") -> str:
        span_expr = f"format_string('%s:%d:%d', s.kind, s.{start_field}, s.end)"
        return f"array_join(transform({secrets_expr}, s -> {span_expr}), ',')"

    def count_secrets_sql(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scan = SecretScanner().scan(documents, "source", "doc_id")
    return scan.documents.selectExpr(
        "doc_id",
        *(count_secrets_sql("kind", kind) for kind in ("assign", "access", "hex")),
        f"sha2({format_spans_sql('filter(secrets, s -> s.is_certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        f"{format_spans_sql('secrets', 'value_start')} AS value_spans",
        "array_join(secrets.verdict, ',') AS verdicts",
        *(count_secrets_sql("verdict", verdict) for verdict in ("live", "example")),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _load_training_sample(
    spark: SparkSession, folder: str, label_column: str, held_out: Column
) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    return build_training_sample(
        spark.read.parquet(f"{folder}/documents.parquet"), labels, label_column
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
