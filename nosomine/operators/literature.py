"""Select the papers to mine for each gene.

*Slots* are a gene's top links: ``gene_id``, ``slot`` (1-based), ``paper_id`` and ``link_rank``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.joins import (
    SaltedFacts,
    fan_out,
    fits_broadcast,
    join_lookup,
    semi_join,
    bloom_prefilter,
)
from nosomine.operators.ranking import top_per_group


def explode_links(responses: DataFrame) -> DataFrame:
    """Explode each response's ``paper_ids`` into links, ranked from 1 in array order."""
    return responses.selectExpr(
        "gene_id", "posexplode(paper_ids) AS (at, paper_id)"
    ).selectExpr("gene_id", "at + 1 AS link_rank", "paper_id")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return one row per gene and paper, keeping the minimum ``link_rank``."""
    return links.groupBy("gene_id", "paper_id").agg(
        F.expr("min(link_rank) AS link_rank")
    )


def select_top_papers(links: DataFrame, max_papers: int) -> DataFrame:
    """Return each gene's top-ranked links as slots. A link to a missing paper still uses a slot."""
    sort_keys = ["link_rank", "paper_id"]
    top_links = top_per_group(
        deduplicate_links(links), ["gene_id"], sort_keys, max_papers, "slot"
    )
    return top_links.select("gene_id", "slot", "paper_id", "link_rank")


def filter_linked_papers(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the linked papers, without duplicating those linked to multiple genes."""
    return semi_join(papers, links, "paper_id")


def filter_resolved_links(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Keep the links whose paper exists. Only ``paper_id`` is read from ``papers``."""
    is_small = fits_broadcast(papers, "paper_id")
    return join_lookup(
        links, papers.select("paper_id"), ["paper_id"], "left_semi", is_small
    )


def genes_with_papers(slots: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the ``gene_id`` of each slot whose paper exists. May contain duplicates."""
    pairs = slots.select("gene_id", "paper_id")
    paper_ids = papers.select("paper_id")
    if fits_broadcast(slots, *pairs.columns):
        return paper_ids.join(F.broadcast(pairs), "paper_id").select("gene_id")
    paper_ids = bloom_prefilter(paper_ids, pairs, "paper_id").distinct()
    return (
        SaltedFacts(pairs, ["paper_id"], "gene_id")
        .join(paper_ids, "left_semi")
        .select("gene_id")
    )


def join_to_slots(slots: DataFrame, paper_rows: DataFrame) -> DataFrame:
    """Join each gene's slots to the rows of their papers. Both inputs should be materialized."""
    if fits_broadcast(paper_rows):
        # Partition the slots by gene first to avoid shuffling the much larger result.
        return fan_out(slots, "gene_id").join(F.broadcast(paper_rows), "paper_id")
    return SaltedFacts(slots, ["paper_id"], "gene_id").join(paper_rows)


def attach_text(slots: DataFrame, papers: DataFrame) -> DataFrame:
    """Add the title and abstract to each slot. Missing papers leave gaps in the slot numbers."""
    texts = SaltedFacts(slots, ["paper_id"], "gene_id").join(papers)
    return texts.select("gene_id", "slot", "paper_id", "title", "abstract")


def genes_without_literature(
    genes: DataFrame, links: DataFrame, mined_genes: DataFrame
) -> DataFrame:
    """Return the catalog genes with no papers to mine, along with their link counts."""
    link_counts = (
        deduplicate_links(links).groupBy("gene_id").agg(F.expr("count(*) AS n_links"))
    )
    return (
        genes.join(mined_genes.distinct(), "gene_id", "left_anti")
        .join(link_counts, "gene_id", "left")
        .selectExpr("gene_id", "symbol", "coalesce(n_links, 0) AS n_links")
    )


def find_papers_to_fetch(slots: DataFrame, existing_papers: DataFrame) -> DataFrame:
    """Return the selected papers that are missing, each with its gene count and best slot."""
    return (
        slots.groupBy("paper_id")
        .agg(F.expr("count(*) AS n_genes"), F.expr("min(slot) AS best_slot"))
        .join(existing_papers.select("paper_id"), "paper_id", "left_anti")
    )
