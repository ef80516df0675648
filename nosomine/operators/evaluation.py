"""Precision and recall of the mined lists against curated names, and sensitivity to settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.statistics import percent
from nosomine.operators.counting import sum_by
from nosomine.operators.matching import fuzzy_join


def precision_per_gene(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each gene's precision over all candidate entries and over distinct entries."""
    entries = candidates.groupBy("gene_id", "disease").agg(
        F.expr("count(*) AS n_candidates")
    )
    return sum_by(
        "gene_id",
        entries.selectExpr("gene_id", "n_candidates", "1 AS n_distinct"),
        matches.selectExpr("gene_id", "1 AS n_matches"),
    ).withColumns(
        {
            "precision_pct": percent("n_matches", "n_candidates"),
            "distinct_precision_pct": percent("n_matches", "n_distinct"),
        }
    )


def recall_per_gene(names: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Compute the percentage of each gene's distinct curated names matched by any candidate."""
    matched_names = confirmations.select("gene_id", "disease_name").distinct()
    return sum_by(
        "gene_id",
        names.selectExpr("gene_id", "1 AS n_names"),
        matched_names.selectExpr("gene_id", "1 AS n_found"),
    ).withColumn("recall_pct", percent("n_found", "n_names"))


def precision_per_threshold(
    candidates: DataFrame, names: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute pooled and mean per-gene precision at each threshold in a single scoring pass."""
    best_scores = (
        fuzzy_join(candidates, names, ["gene_id"], threshold=min(thresholds))
        .groupBy("gene_id", "disease")
        .agg(F.expr("max(score) AS score"))
    )
    per_gene = sum_by(
        "gene_id",
        candidates.selectExpr("gene_id", "1 AS n"),
        best_scores.selectExpr(
            "gene_id", *(f"int(score >= {t}) AS at_{t}" for t in thresholds)
        ),
    )
    aggregates = [f"""{t} AS threshold, coalesce(sum(n), 0) AS n_candidates,
            coalesce(sum(at_{t}), 0) AS n_matches,
            100D * sum(at_{t}) / sum(n) AS pooled_precision_pct,
            avg(100D * at_{t} / n) AS mean_precision_pct""" for t in thresholds]
    return _summary_rows(per_gene, aggregates)


def precision_per_limit(
    resolved_slots: DataFrame,
    candidates: DataFrame,
    matches: DataFrame,
    limits: Sequence[int],
) -> DataFrame:
    """Compute counts and precision for each paper limit from a single run at the largest limit.

    A paper, candidate or match counts towards a limit if and only if its first slot is within it.
    """
    papers = resolved_slots.groupBy("paper_id").agg(F.expr("min(slot) AS slot"))
    tables = {"n_papers": papers, "n_candidates": candidates, "n_matches": matches}
    per_slot = sum_by(
        "slot", *(df.selectExpr("slot", f"1 AS {name}") for name, df in tables.items())
    )
    aggregates = [
        f"{limit} AS max_papers, "
        + ", ".join(
            f"coalesce(sum(IF(slot <= {limit}, {name}, 0)), 0) AS {name}"
            for name in tables
        )
        for limit in limits
    ]
    precision = percent("n_matches", "n_candidates")
    return _summary_rows(per_slot, aggregates).withColumn("precision_pct", precision)


def precision_per_taxonomy(genes: DataFrame, precision: DataFrame) -> DataFrame:
    """Compute coverage and precision of the catalog's genes by species.

    The exact median is cheap here: it keeps one count per distinct value, and ratios of list
    lengths have low cardinality.
    """
    return (
        genes.join(precision, "gene_id", "left")
        .groupBy("taxonomy")
        .agg(
            F.expr("count(*) AS n_genes"),
            F.expr("count(n_candidates) AS n_mined"),
            F.expr("coalesce(sum(n_candidates), 0) AS n_candidates"),
            F.expr("coalesce(sum(n_matches), 0) AS n_matches"),
            percent("sum(n_matches)", "sum(n_candidates)").alias(
                "pooled_precision_pct"
            ),
            F.expr("median(precision_pct) AS median_precision_pct"),
        )
    )


def precision_per_source(
    candidates: DataFrame, curated: DataFrame, threshold: int
) -> DataFrame:
    """Compute confirmed findings, uniquely confirmed findings and precision per curated source."""
    associations = curated.selectExpr(
        "gene_id", "disease_name", "coalesce(source_db, 'unknown') AS source_db"
    )
    confirmed = (
        fuzzy_join(
            candidates, associations.distinct(), ["gene_id"], threshold=threshold
        )
        .select("gene_id", "disease", "source_db")
        .distinct()
        .selectExpr(
            "source_db",
            "1 AS n_matches",
            "int(count(*) OVER (PARTITION BY gene_id, disease) = 1) AS n_sole",
        )
    )
    precision = percent("n_matches", str(candidates.count()))
    return sum_by("source_db", confirmed, associations.select("source_db")).withColumn(
        "precision_pct", precision
    )


def top_unconfirmed_words(
    findings: DataFrame, matches: DataFrame, curated: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the single-word findings most often unconfirmed among genes with curated names."""
    words = (
        findings.filter("NOT contains(disease, ' ')")
        .join(curated.select("gene_id").distinct(), "gene_id", "left_semi")
        .selectExpr("disease", "1 AS n_genes")
    )
    order_by = ("-n_unconfirmed", "n_genes", "disease")
    return (
        sum_by("disease", words, matches.selectExpr("disease", "1 AS n_confirmed"))
        .selectExpr("disease", "n_genes", "n_genes - n_confirmed AS n_unconfirmed")
        .filter("n_unconfirmed > 0")
        .orderBy(*map(F.expr, order_by))
        .limit(limit)
        .selectExpr(
            "disease",
            f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS place",
            "n_genes",
            "n_unconfirmed",
        )
    )


def _summary_rows(df: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    """Return one row per list of global aggregate expressions, even if ``df`` is empty."""
    structs = ", ".join(f"struct({fields})" for fields in aggregates)
    return df.agg(F.expr(f"array({structs}) AS summary")).selectExpr("inline(summary)")
