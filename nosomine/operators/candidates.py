"""Build each gene's ordered disease lists from the mentions in its papers.

A *list* has ``gene_id``, ``ord`` (1-based, in order of first mention) and ``disease``. The paper
limit bounds the papers per gene, so windows partitioned by gene always stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.statistics import percent
from nosomine.operators.entities import GenericTermFilter
from nosomine.operators.literature import join_to_slots


def join_gene_mentions(slots: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join genes to all mentions in their selected papers, based only on the gene-paper link."""
    return join_to_slots(slots, mentions).select(
        "gene_id", "slot", "paper_id", "start_word", "label", "mention"
    )


def get_first_mentions(gene_mentions: DataFrame) -> DataFrame:
    """Return each gene's distinct mentions with their first ``slot`` and ``start_word``."""
    # Pack the position into a bigint instead of a struct to keep this a hash aggregation.
    return (
        gene_mentions.groupBy("gene_id", "mention")
        .agg(
            F.expr("min(shiftleft(bigint(slot), 32) + start_word) AS position"),
            F.expr("count(*) AS n_mentions"),
        )
        .selectExpr(
            "gene_id",
            "mention",
            "int(shiftright(position, 32)) AS slot",
            "int(position & 4294967295) AS start_word",
            "n_mentions",
        )
    )


def number_entries(
    entries: DataFrame, order_by: str = "slot, start_word, mention"
) -> DataFrame:
    """Set ``ord`` to the row number of each entry within its gene."""
    return entries.withColumn(
        "ord", F.expr(f"row_number() OVER (PARTITION BY gene_id ORDER BY {order_by})")
    )


def build_candidate_lists(
    gene_mentions: DataFrame, generic_terms: GenericTermFilter, distinct: bool = False
) -> DataFrame:
    """Build each gene's candidate list, including the source ``slot`` of each entry.

    Mentions are deduplicated before their repeated words are removed, so ``asthma asthma`` and
    ``asthma`` produce duplicate entries unless ``distinct`` is set.
    """
    entries = number_entries(
        generic_terms.specific_diseases(get_first_mentions(gene_mentions))
    )
    entries = entries.select("gene_id", "ord", "disease", "slot")
    return deduplicate_entries(entries) if distinct else entries


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per gene and disease, and renumber ``ord`` consecutively."""
    first_entries = entries.groupBy("gene_id", "disease").agg(
        F.expr("min(ord) AS ord"), F.expr("min(slot) AS slot")
    )
    return number_entries(first_entries, "ord").select(
        "gene_id", "ord", "disease", "slot"
    )


def union_lists(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Union the candidate and match lists, with ``kind`` as the discriminator column."""
    return candidates.selectExpr(
        "gene_id", "'candidates' AS kind", "ord", "disease"
    ).union(matches.selectExpr("gene_id", "'matches' AS kind", "ord", "disease"))


def build_gene_details(genes: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each gene to its candidates and precision. Genes without candidates get ``ord`` 0.

    ``match_ord`` is the position of a confirmed candidate in the match list.
    """
    kinds = "matches", "candidates"
    sizes = (f"count_if(kind = '{kind}') OVER (PARTITION BY gene_id)" for kind in kinds)
    match_ord = (
        "min(IF(kind = 'matches', ord, NULL)) OVER (PARTITION BY gene_id, disease)"
    )
    entries = lists.withColumns(
        {"precision_pct": percent(*sizes), "match_ord": F.expr(match_ord)}
    )
    return genes.join(
        entries.filter("kind = 'candidates'"), "gene_id", "left"
    ).selectExpr(
        *genes.columns,
        "coalesce(ord, 0) AS ord",
        "disease",
        "match_ord",
        "precision_pct",
    )


def build_gene_report(
    genes: DataFrame, mined_genes: DataFrame, lists: DataFrame
) -> DataFrame:
    """Report each gene's ``status``, list sizes and precision. Unknown genes have a null ``symbol``.

    Unioning and aggregating the three tables takes one shuffle, whereas joins would take several.
    """
    combined = (
        genes.selectExpr("gene_id", "symbol", "'gene' AS kind")
        .union(mined_genes.selectExpr("gene_id", "NULL", "'paper'"))
        .union(lists.selectExpr("gene_id", "NULL", "kind"))
    )
    kinds = "gene", "paper", "candidates", "matches"
    counts = (F.expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in kinds)
    return (
        combined.groupBy("gene_id")
        .agg(F.expr("max(symbol) AS symbol"), *counts)
        .filter("n_gene > 0")
        .selectExpr(
            "gene_id",
            "symbol",
            """CASE WHEN symbol IS NULL THEN 'unknown_gene'
                    WHEN n_paper > 0 THEN 'ok'
                    ELSE 'no_papers'
               END AS status""",
            "n_candidates",
            "n_matches",
        )
        .withColumn("precision_pct", percent("n_matches", "n_candidates"))
    )


def build_display_names(report: DataFrame) -> DataFrame:
    """Build the display names for the two lists and word clouds of each mined gene."""
    return (
        report.filter("status = 'ok'")
        .selectExpr("*", "concat(symbol, '(', gene_id, ')') AS stem")
        .selectExpr(
            "gene_id",
            """stack(2,
                     'candidates', stem || '_diseases', stem, n_candidates,
                     'matches', stem || '_filtered_diseases', stem || '_filter', n_matches)
               AS (kind, list_name, figure_name, n_rows)""",
        )
    )


def diff_candidate_lists(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each gene's candidates across two runs. Each input holds candidates and matches.

    ``outcome`` is ``new``, ``gone`` or ``kept``. Positions refer to a disease's first entry.
    """
    runs = "before", "now"
    previous, current = (
        df.withColumn("run", F.lit(run)) for df, run in zip((previous, current), runs)
    )
    first_ord = "min(ord) FILTER (WHERE kind = 'candidates' AND run = '{0}') AS ord_{0}"
    confirmed = "bool_or(kind = 'matches' AND run = '{0}') AS confirmed_{0}"
    outcome = "IF(ord_before IS NULL, 'new', IF(ord_now IS NULL, 'gone', 'kept'))"
    return (
        previous.unionByName(current)
        .groupBy("gene_id", "disease")
        .agg(
            *(
                F.expr(template.format(run))
                for template in (first_ord, confirmed)
                for run in runs
            )
        )
        .filter("ord_before IS NOT NULL OR ord_now IS NOT NULL")
        .selectExpr(
            "gene_id", "disease", f"{outcome} AS outcome", "* EXCEPT (gene_id, disease)"
        )
    )
