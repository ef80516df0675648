"""Corpus-level analytics: disease co-occurrence, yearly trends and gene keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.counting import count_by
from nosomine.operators.joins import fan_out, join_lookup
from nosomine.operators.literature import join_to_slots
from nosomine.operators.overlap import find_overlapping_pairs
from nosomine.operators.ranking import top_per_group
from nosomine.storage import materialize


def compute_disease_cooccurrence(
    paper_diseases: DataFrame, corpus_size: int, min_papers: int = 2
) -> DataFrame:
    """Return disease pairs that co-occur in at least ``min_papers`` papers, with their ``lift``."""
    memberships = paper_diseases.selectExpr("disease AS owner", "paper_id AS item")
    return find_overlapping_pairs(memberships, min_papers).selectExpr(
        "owner_a AS disease_a",
        "owner_b AS disease_b",
        "n_shared AS n_papers",
        f"n_shared * {corpus_size}D / (double(size_a) * size_b) AS lift",
    )


def compute_yearly_trends(
    dated_diseases: DataFrame, paper_dates: DataFrame
) -> DataFrame:
    """Compute each disease's paper count and share of the literature per year.

    Window partitions stay small because they hold one row per year.
    """

    def with_pub_year(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "year(published_on) AS pub_year").filter(
            "pub_year IS NOT NULL"
        )

    totals = materialize(count_by(with_pub_year(paper_dates), "pub_year", "n_year"))
    counts = (
        with_pub_year(dated_diseases)
        .groupBy("disease", "pub_year")
        .agg(F.expr("count(*) AS n_papers"))
    )
    window_sum = (
        "sum(n_papers) OVER (PARTITION BY disease ORDER BY pub_year RANGE BETWEEN {})"
    )
    return join_lookup(counts, totals, ["pub_year"]).selectExpr(
        "disease",
        "pub_year",
        "n_papers",
        "n_papers / n_year AS share",
        f"coalesce({window_sum.format('1 PRECEDING AND 1 PRECEDING')}, 0) AS n_previous",
        f"{window_sum.format('UNBOUNDED PRECEDING AND CURRENT ROW')} AS n_cumulative",
    )


def extract_keywords(
    slots: DataFrame, content: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each gene's top words by TF-IDF, treating its papers as a single document."""
    paper_words = materialize(
        content.groupBy("paper_id").agg(F.expr("collect_list(token) AS words"))
    )
    documents = join_to_slots(slots, paper_words)
    term_freq = materialize(
        fan_out(documents, "gene_id")
        .selectExpr("gene_id", "explode(words) AS word")
        .groupBy("gene_id", "word")
        .agg(F.expr("count(*) AS n"))
    )
    n_genes = documents.select("gene_id").distinct().count()
    doc_freq = materialize(
        count_by(term_freq, "word", "n_with").filter(f"n_with < {n_genes}")
    )
    tf_idf = join_lookup(term_freq, doc_freq, ["word"]).selectExpr(
        "*", f"n * ln({n_genes} / n_with) AS weight"
    )
    return top_per_group(
        tf_idf, ["gene_id"], ["-rint(weight * 1e6)", "word"], limit
    ).select("gene_id", "place", "word", "n", "weight")
