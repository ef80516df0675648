"""Assign papers to topics by clustering their TF-IDF vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.learning.vectors import assign_clusters, fit_centroids, build_unit_vectors
from nosomine.operators.counting import count_by
from nosomine.operators.joins import join_lookup
from nosomine.operators.literature import deduplicate_links
from nosomine.operators.ranking import top_per_group
from nosomine.storage import materialize

_N_DIMS = 1 << 16
_SMOOTHING_PAPERS = 5


@dataclass(frozen=True)
class Topics:
    """The result of topic clustering.

    Attributes:
        papers: ``paper_id``, ``n_words`` and ``topic`` of each paper that has content words.
        words: The top words of each ``topic``, as ``place``, ``word`` and ``weight``.
    """

    papers: DataFrame
    words: DataFrame


def fit_topics(tokens: DataFrame, n_topics: int = 20, n_top_words: int = 15) -> Topics:
    """Cluster all papers, given as token rows, using the full vocabulary.

    Feature hashing keeps the model size fixed for any vocabulary. Words are weighted by IDF,
    smoothed to down-weight those that occur in too few papers to be useful for clustering.
    """
    term_counts = materialize(
        tokens.groupBy("paper_id", "token").agg(F.expr("count(*) AS n"))
    )
    paper_lengths = materialize(
        term_counts.groupBy("paper_id").agg(F.expr("int(sum(n)) AS n_words"))
    )
    idf_expr = f"ln({paper_lengths.count() + 1} / n_papers) * n_papers / (n_papers + {_SMOOTHING_PAPERS}) AS worth"
    idf = materialize(
        count_by(term_counts, "token", "n_papers").selectExpr("token", idf_expr)
    )
    tfidf = join_lookup(term_counts, idf, ["token"]).selectExpr(
        "paper_id", "token", "bigint(ceil(1e6 * (1 + ln(n)) * worth)) AS millionths"
    )
    entries = tfidf.groupBy(
        F.expr("paper_id AS key"), F.expr(f"pmod(hash(token), {_N_DIMS}) AS dim")
    ).agg(F.expr("sum(millionths) / 1e6 AS weight"))
    vectors = materialize(build_unit_vectors(entries))
    centroids = fit_centroids(vectors, _N_DIMS, n_topics, passes=6)
    assignments = assign_clusters(vectors, centroids).selectExpr(
        "key AS paper_id", "cluster AS topic"
    )
    papers = materialize(paper_lengths.join(assignments, "paper_id"))
    return Topics(
        papers, _top_words_per_topic(tfidf.join(papers, "paper_id"), n_top_words)
    )


def compute_topic_agreement(
    topics: DataFrame, links: DataFrame, min_papers: int = 5
) -> DataFrame:
    """Compute the rate of same-topic paper pairs, averaged per ``gene`` and over the ``corpus``.

    Links are not used in training, so high per-gene agreement indicates meaningful topics.
    """
    per_gene = join_lookup(deduplicate_links(links), topics, ["paper_id"])
    return (
        per_gene.selectExpr("'gene' AS scope", "gene_id", "topic")
        .union(topics.selectExpr("'corpus'", "''", "topic"))
        .groupBy("scope", "gene_id", "topic")
        .agg(F.expr("double(count(*)) AS n"))
        .groupBy("scope", "gene_id")
        .agg(F.expr("sum(n) AS n_papers"), F.expr("sum(n * (n - 1)) AS n_agreeing"))
        .filter(f"n_papers >= IF(scope = 'gene', {min_papers}, 2)")
        .groupBy("scope")
        .agg(F.expr("avg(n_agreeing / (n_papers * (n_papers - 1))) AS agreement"))
    )


def _top_words_per_topic(tfidf: DataFrame, limit: int) -> DataFrame:
    totals = tfidf.groupBy("topic", "token").agg(
        F.expr("sum(millionths) / 1e6 AS weight")
    )
    return top_per_group(totals, ["topic"], ["-weight", "token"], limit).selectExpr(
        "topic", "place", "token AS word", "weight"
    )
