"""Normalize disease spelling variants to a curated ID or a preferred name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.counting import count_by
from nosomine.operators.graph import connected_components
from nosomine.operators.joins import join_lookup
from nosomine.operators.name_search import find_similar_spellings, search_names
from nosomine.storage import materialize

_HIGH_SCORE = 94


def map_to_vocabulary(
    diseases: DataFrame, vocabulary: DataFrame, threshold: int
) -> DataFrame:
    """Map each distinct disease to its best curated ID and name, breaking ties by shortest name.

    A high-threshold pass runs first because it generates far fewer candidate pairs. Only the
    diseases it leaves unmatched are searched again at ``threshold``.
    """
    names = materialize(
        vocabulary.groupBy("disease_name").agg(F.expr("min(disease_id) AS disease_id"))
    )
    distinct_diseases = materialize(diseases.select("disease").distinct())
    matches = materialize(
        search_names(distinct_diseases, names, max(threshold, _HIGH_SCORE))
    )
    if threshold < _HIGH_SCORE:
        unmatched = distinct_diseases.join(
            matches.select("disease").distinct(), "disease", "left_anti"
        )
        matches = matches.union(search_names(unmatched, names, threshold))
    best_matches = (
        join_lookup(matches, names, ["disease_name"])
        .groupBy("disease")
        .agg(
            F.expr(
                """min_by(struct(disease_id, disease_name, score),
                          struct(-score, length(disease_name), disease_name)) AS best"""
            )
        )
    )
    return distinct_diseases.join(best_matches, "disease", "left").select(
        "disease", "best.*"
    )


def group_spelling_variants(
    paper_diseases: DataFrame, min_ratio: float = 0.9
) -> DataFrame:
    """Cluster diseases whose token-sorted names are similar, directly or transitively.

    The ``preferred`` name of a cluster is the one that appears in the most papers.
    """
    diseases = materialize(
        count_by(paper_diseases, "disease", "n_papers").selectExpr(
            "*", "concat_ws(' ', sort_array(split(disease, ' '))) AS node"
        )
    )
    edges = find_similar_spellings(
        diseases.selectExpr("node AS form").distinct(), min_ratio
    )
    members = connected_components(diseases, edges)
    clusters = materialize(
        members.groupBy("component").agg(
            F.expr("min(struct(-n_papers, disease)).disease AS preferred"),
            F.expr("count(*) AS group_size"),
        )
    )
    return join_lookup(members, clusters, ["component"]).select(
        "disease", "preferred", "group_size"
    )
