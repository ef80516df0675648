"""Graph analysis of genes connected by shared papers or diseases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.counting import count_by
from nosomine.operators.graph import connected_components, personalized_pagerank
from nosomine.operators.joins import join_lookup
from nosomine.operators.overlap import (
    SetSimilarityJoin,
    find_overlapping_pairs,
    find_similar_pairs,
)
from nosomine.storage import materialize

_GENE_PAIR_COLUMNS = ("owner_a AS gene_a", "owner_b AS gene_b", "n_shared")


def find_similar_profiles(
    candidates: DataFrame,
    min_jaccard: float = 0.4,
    min_diseases: int = 5,
    exact: bool = True,
) -> DataFrame:
    """Find gene pairs with similar sets of mined diseases. ``exact=False`` may miss some pairs."""
    members = candidates.selectExpr("gene_id AS owner", "disease AS item")
    search = SetSimilarityJoin(members, min_jaccard, min_diseases)
    return (search.exact() if exact else search.approximate()).selectExpr(
        *_GENE_PAIR_COLUMNS, "jaccard"
    )


def find_genes_sharing_papers(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find gene pairs that share at least ``min_shared`` linked papers."""
    members = materialize(
        links.selectExpr("gene_id AS owner", "paper_id AS item").distinct()
    )
    return find_overlapping_pairs(members, min_shared).selectExpr(
        *_GENE_PAIR_COLUMNS, "n_shared / (size_a + size_b - n_shared) AS jaccard"
    )


def find_gene_modules(
    links: DataFrame, min_shared: int = 3, min_jaccard: float = 0.05
) -> DataFrame:
    """Group genes into connected components by shared papers; ``module_id`` is the lowest gene ID.

    Among genes with identical paper sets, only one representative is compared and the others are
    connected to it directly.
    """
    members = materialize(
        links.selectExpr("gene_id AS owner", "paper_id AS item").distinct()
    )
    digest = (
        "concat_ws(' ', bit_xor(xxhash64(item)), bit_xor(xxhash64(1, item))) AS digest"
    )
    genes = materialize(
        members.groupBy("owner").agg(F.expr(digest), F.expr("count(*) AS size"))
    )
    eligible = genes.filter(f"size >= {min_shared}")
    representatives = materialize(
        eligible.groupBy("digest").agg(F.expr("min(owner) AS first"))
    )
    representative_links = join_lookup(
        members, representatives.selectExpr("first AS owner"), ["owner"], "left_semi"
    )
    edges = find_similar_pairs(
        materialize(representative_links), min_shared, min_jaccard
    ).union(
        join_lookup(eligible, representatives, ["digest"])
        .filter("owner != first")
        .select("owner", "first")
    )
    components = connected_components(genes.selectExpr("owner AS node"), edges)
    sizes = materialize(count_by(components, "component", "module_size"))
    return join_lookup(components, sizes, ["component"]).selectExpr(
        "node AS gene_id", "component AS module_id", "module_size"
    )


def prioritize_genes(
    links: DataFrame, curated: DataFrame, disease_id: str | None = None
) -> DataFrame:
    """Score genes with personalized PageRank, seeded from the genes curated for a disease.

    Defaults to the disease with the most curated genes in the network. Returns an empty DataFrame
    if no gene in the network is curated for the disease.
    """
    edges = materialize(
        find_genes_sharing_papers(links).selectExpr(
            "stack(2, gene_a, gene_b, gene_b, gene_a) AS (node, neighbour)",
            "n_shared AS weight",
        )
    )
    nodes = edges.select("node").distinct()
    associations = (
        curated.selectExpr("gene_id AS node", "disease_id").dropna().distinct()
    )
    if disease_id is not None:
        associations = associations.filter(F.col("disease_id") == disease_id)
    associations = materialize(associations.join(nodes, "node", "left_semi"))
    target = (
        count_by(associations, "disease_id", "n")
        .orderBy(F.desc("n"), "disease_id")
        .first()
    )
    if target is None:
        schema = "gene_id string, disease_id string, is_seed boolean, score double"
        return links.sparkSession.createDataFrame([], schema)

    seeds = associations.filter(F.col("disease_id") == target.disease_id)
    personalization = materialize(
        nodes.join(seeds, "node", "left").selectExpr(
            "node", f"IF(disease_id IS NULL, 0D, 1D / {target.n}) AS start"
        )
    )
    return (
        personalization.join(personalized_pagerank(edges, personalization), "node")
        .withColumn("disease_id", F.lit(target.disease_id))
        .selectExpr("node AS gene_id", "disease_id", "start > 0 AS is_seed", "score")
    )
