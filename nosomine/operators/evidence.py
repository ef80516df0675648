"""Aggregate gene-disease evidence over all linked papers, without the paper limit.

The number of rows per gene or disease is unbounded here, so every step is a partial aggregation, a
skew-safe join or a skew-safe ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.statistics import hypergeometric_neg_log10_p
from nosomine.functions.text import spaced_tokens
from nosomine.operators.counting import count_by
from nosomine.operators.joins import SaltedFacts, join_lookup
from nosomine.operators.literature import deduplicate_links, filter_resolved_links
from nosomine.operators.name_search import confirm_findings
from nosomine.operators.ranking import number_rows, top_per_group
from nosomine.storage import materialize

FINDING_KEYS = ["gene_id", "disease"]


def aggregate_gene_evidence(links: DataFrame, dated_diseases: DataFrame) -> DataFrame:
    """Aggregate paper and mention counts, date range and best-ranked paper per gene and disease.

    Select only the columns you need, so that Spark prunes the unused aggregates.
    """
    return (
        join_lookup(deduplicate_links(links), dated_diseases, ["paper_id"])
        .groupBy(*FINDING_KEYS)
        .agg(
            F.expr("count(*) AS n_papers"),
            F.expr("sum(n_mentions) AS n_mentions"),
            F.expr("min(published_on) AS first_published"),
            F.expr("max(published_on) AS last_published"),
            F.expr("min(link_rank) AS best_rank"),
            F.expr("min(struct(link_rank, paper_id)).paper_id AS best_paper_id"),
        )
    )


def filter_unconfirmed(
    findings: DataFrame, names: DataFrame, threshold: int
) -> DataFrame:
    """Keep the findings (one row per gene and disease) that match no curated name of their gene."""
    confirmed = confirm_findings(findings.select(*FINDING_KEYS), names, threshold)
    return findings.join(
        confirmed.select(*FINDING_KEYS).distinct(), FINDING_KEYS, "left_anti"
    )


def build_review_queue(
    evidence: DataFrame, names: DataFrame, threshold: int, min_papers: int = 2
) -> DataFrame:
    """Return well-supported but uncurated findings, ranked within each gene by paper count."""
    supported = evidence.filter(f"n_papers >= {min_papers}")
    supported = materialize(
        supported.select(*FINDING_KEYS, "n_papers", "best_paper_id")
    )
    novel = filter_unconfirmed(supported, names, threshold)
    return number_rows(
        novel, ["gene_id"], ["-n_papers", "disease"], "place"
    ).selectExpr(*FINDING_KEYS, "int(place) AS place", "n_papers", "best_paper_id")


def with_paper_totals(
    evidence: DataFrame, links: DataFrame, papers: DataFrame, paper_diseases: DataFrame
) -> DataFrame:
    """Add the corpus paper counts per gene (``gene_papers``) and disease (``disease_papers``)."""
    resolved_links = filter_resolved_links(deduplicate_links(links), papers)
    per_gene = materialize(count_by(resolved_links, "gene_id", "gene_papers"))
    per_disease = materialize(count_by(paper_diseases, "disease", "disease_papers"))
    return join_lookup(
        join_lookup(evidence, per_gene, ["gene_id"]), per_disease, ["disease"]
    )


def find_enriched_findings(
    totals: DataFrame,
    n_corpus: int,
    min_papers: int = 3,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return the findings overrepresented in a gene's papers relative to all ``n_corpus`` papers.

    Each is scored with a hypergeometric test. ``significant`` applies the Benjamini-Hochberg
    procedure, in which every row of ``totals`` counts as a test.
    """
    totals = materialize(
        totals.select(*FINDING_KEYS, "n_papers", "gene_papers", "disease_papers")
    )
    neg_log10_p = hypergeometric_neg_log10_p(
        "n_papers", "gene_papers", "disease_papers", "n_corpus"
    )
    tested = materialize(
        totals.selectExpr(
            "*",
            f"{n_corpus}L AS n_corpus",
            f"CAST(n_papers AS decimal(18)) * {n_corpus} AS observed",
            "CAST(gene_papers AS decimal(18)) * disease_papers AS expected",
        )
        .filter(f"n_papers >= {min_papers} AND observed > expected")
        .withColumn("neg_log10_p", neg_log10_p)
        .selectExpr(
            *FINDING_KEYS,
            "n_papers",
            "double(observed) / expected AS lift",
            "neg_log10_p",
        )
    )
    fdr_step = false_discovery_rate / max(totals.count(), 1)
    ((cutoff,),) = (
        number_rows(tested, [], ["-neg_log10_p", *FINDING_KEYS], "rank")
        .filter(f"neg_log10_p >= -log10(rank * {fdr_step}D)")
        .selectExpr("coalesce(min(neg_log10_p), double('inf'))")
        .collect()
    )
    return tested.withColumn("significant", F.col("neg_log10_p") >= cutoff)


def leading_genes(evidence: DataFrame, genes: DataFrame, limit: int = 10) -> DataFrame:
    """Return each disease's top genes by paper count, along with its total number of genes."""
    evidence = materialize(evidence.select(*FINDING_KEYS, "n_papers", "n_mentions"))
    order_by = ["-n_papers", "-n_mentions", "gene_id"]
    top_genes = top_per_group(evidence, ["disease"], order_by, limit).join(
        count_by(evidence, "disease", "n_genes"), "disease"
    )
    return join_lookup(
        top_genes, genes.select("gene_id", "symbol"), ["gene_id"], "left"
    ).select("disease", "place", "gene_id", "symbol", "n_papers", "n_genes")


def count_symbol_support(
    links: DataFrame, genes: DataFrame, papers: DataFrame, paper_diseases: DataFrame
) -> DataFrame:
    """Count the supporting papers that contain the gene's symbol, per catalog gene and disease."""
    symbols = genes.select("gene_id", spaced_tokens("symbol").alias("symbol"))
    # The double space between title and abstract stops a symbol from matching across the two.
    text = F.concat(spaced_tokens("title"), spaced_tokens("abstract"))
    pairs = join_lookup(
        deduplicate_links(links).drop("link_rank"), symbols, ["gene_id"]
    )
    symbol_flags = (
        SaltedFacts(materialize(pairs), ["paper_id"], "gene_id")
        .join(papers.select("paper_id", text.alias("text")))
        .selectExpr(
            "gene_id",
            "paper_id",
            "symbol != ' ' AND contains(text, symbol) AS names_gene",
        )
    )
    return (
        join_lookup(
            symbol_flags, paper_diseases.select("paper_id", "disease"), ["paper_id"]
        )
        .groupBy(*FINDING_KEYS)
        .agg(F.expr("count(*) AS n_papers"), F.expr("count_if(names_gene) AS n_naming"))
    )


def compute_lead_times(
    evidence: DataFrame, curated: DataFrame, threshold: int
) -> DataFrame:
    """Compute the years from first publication to curation for each curated gene and disease ID."""
    keys = ["gene_id", "disease_id"]
    associations = curated.filter("disease_id IS NOT NULL")
    dated = materialize(evidence.select(*FINDING_KEYS, "first_published").dropna())
    publication_years = (
        confirm_findings(
            dated, associations.select(*keys, "disease_name").distinct(), threshold
        )
        .groupBy(*keys)
        .agg(F.expr("year(min(first_published)) AS literature_year"))
    )
    return (
        associations.groupBy(*keys)
        .agg(F.expr("min(first_year) AS curated_year"))
        .join(publication_years, keys, "left")
        .selectExpr("*", "curated_year - literature_year AS lead_years")
    )
