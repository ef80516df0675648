"""Test set overlap, graph and statistical operators against brute-force implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from nosomine.functions.statistics import upper_tail_surprise
from nosomine.operators.bridges import BridgeSearch
from nosomine.operators.gene_network import find_gene_modules
from nosomine.operators.graph import connected_components, personalized_pagerank
from nosomine.operators.overlap import (
    HubSearch,
    SetSimilarityJoin,
    find_overlapping_pairs,
    find_similar_pairs,
)
from nosomine.storage import materialize
from tests.brute_force import find_components
from tests.expected import assert_same_rows


@pytest.fixture(scope="module")
def sets():
    """Return sets with skewed item frequencies, one third of which are identical."""
    rng = random.Random(7)
    weights = [1 / rank for rank in range(1, 41)]
    random_sets = [
        set(rng.choices(range(40), weights, k=rng.randint(1, 16))) for _ in range(60)
    ]
    return {
        f"s{i:02}": items
        for i, items in enumerate(random_sets + [{0, 1, 2, 9, 30}] * 30)
    }


def make_memberships_df(spark, sets):
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    return materialize(spark.createDataFrame(rows, "owner string, item string"))


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlap_counts_include_hub_items(either_spark, sets, min_shared):
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    pairs_df = find_overlapping_pairs(
        make_memberships_df(either_spark, sets), min_shared, hub_size=10
    )
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("min_jaccard", [0.05, 0.4])
def test_similar_pairs_match_brute_force(either_spark, sets, min_jaccard):
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(2, min_jaccard * len(sets[a] | sets[b]) - 1e-9)
    ]
    pairs_df = find_similar_pairs(
        make_memberships_df(either_spark, sets), 2, min_jaccard, hub_size=10
    )
    assert_same_rows(map(sorted, pairs_df.collect()), expected)


@pytest.mark.parametrize("n_genes", [100, 1000])
def test_hub_search_prunes_pairs_below_jaccard_threshold(spark, n_genes):
    papers_by_gene = {
        str(gene): [-1, -2, -3, *range(40 * gene, 40 * gene + 40)]
        for gene in range(n_genes)
    }
    assert (
        HubSearch(make_memberships_df(spark, papers_by_gene), 3, 0.05)
        .candidates()
        .count()
        == 0
    )


def test_gene_modules_require_minimum_shared_papers(spark):
    papers_by_gene = {
        f"{size}/{gene:04}": range(size) for size in (2, 3) for gene in range(3000)
    }
    actual = find_gene_modules(
        make_memberships_df(spark, papers_by_gene).toDF("gene_id", "paper_id")
    ).collect()
    assert len(actual) == len(papers_by_gene)
    for gene_id, *module in actual:
        assert module == (["3/0000", 3000] if gene_id.startswith("3") else [gene_id, 1])


def make_bridges(spark, evidence, cooccurrences, **options):
    return BridgeSearch(
        spark.createDataFrame(
            evidence, "gene_id string, disease string, n_papers long"
        ),
        spark.createDataFrame(
            cooccurrences, "disease_a string, disease_b string, n_papers long"
        ),
        **options,
    )


def test_bridge_search_matches_exhaustive_path_enumeration(either_spark, sets):
    rng = random.Random(1)
    evidence = [
        (gene, str(n), rng.randint(1, 5))
        for gene, diseases in sets.items()
        for n in diseases
    ]
    pairs = [
        (a, b) for a, b in combinations(range(60), 2) if rng.random() < 2 / (a + 2)
    ]
    cooccurrences = [(str(a), str(b), rng.randint(2, 6)) for a, b in pairs]
    path_weights = defaultdict(lambda: defaultdict(list))
    for (gene, bridge, n), (a, b, n_cooccurrences) in product(evidence, cooccurrences):
        target = b if bridge == a else a
        if n >= 2 and bridge in (a, b) and int(target) not in sets[gene]:
            path_weights[gene][target].append(min(n, n_cooccurrences))
    expected = []
    for gene, by_disease in path_weights.items():
        top = sorted(
            (-len(weights), -sum(weights), disease)
            for disease, weights in by_disease.items()
        )[:3]
        expected += [
            (gene, rank, row[2], -row[0], -row[1]) for rank, row in enumerate(top, 1)
        ]
    result_df = make_bridges(
        either_spark, evidence, cooccurrences, limit=3, hub_size=12
    ).best_diseases()
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("size", [100, 1000])
def test_bridge_candidates_are_limited_to_top_hub_neighbours(spark, size):
    evidence = [(f"gene{i}", hub, 2) for i in range(size) for hub in "AB"]
    cooccurrences = [(hub, f"partner{i}", 2) for i in range(size) for hub in "AB"]
    assert (
        make_bridges(spark, evidence, cooccurrences).contenders().count() == 12 * size
    )


def test_paths_are_pruned_within_tasks_for_genes_with_many_hubs(spark):
    evidence = [(f"gene{i}", hub, 2) for i in range(200) for hub in "ABCD"]
    cooccurrences = [(hub, f"partner{i}", 2) for i in range(200) for hub in "ABCD"]
    assert make_bridges(spark, evidence, cooccurrences).contenders().count() == 14 * 200


def test_tiled_bridge_search_matches_untiled(spark):
    rng = random.Random(2)
    gene_diseases = [(gene, n) for gene in range(20) for n in rng.sample(range(40), 6)]
    evidence = [(f"gene{gene}", str(n), rng.randint(1, 5)) for gene, n in gene_diseases]
    pairs = [
        (a, b) for a, b in combinations(range(40), 2) if rng.random() < 2 / (a + 2)
    ]
    cooccurrences = [(str(a), str(b), rng.randint(2, 6)) for a, b in pairs]
    expected = (
        make_bridges(spark, evidence, cooccurrences, limit=3, hub_size=99)
        .best_diseases()
        .collect()
    )
    tiled_search = make_bridges(
        spark, evidence, cooccurrences, limit=3, hub_size=1, tile_rows=100
    )
    assert len(expected) == 60
    assert_same_rows(tiled_search.best_diseases().collect(), expected)


def test_exact_and_approximate_set_similarity_joins(spark, sets):
    eligible = {owner: items for owner, items in sets.items() if len(items) >= 3}
    expected = {
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(eligible, 2)
        if 5 * len(eligible[a] & eligible[b]) >= 2 * len(eligible[a] | eligible[b])
    }
    similarity_join = SetSimilarityJoin(
        make_memberships_df(spark, sets), 0.4, min_size=3
    )
    assert_same_rows(similarity_join.exact().collect(), expected)

    approx_pairs = set(similarity_join.approximate().collect())
    assert {pair for pair in expected if pair[3] == 1} <= approx_pairs <= expected
    assert len(approx_pairs) >= 0.9 * len(expected)


def test_connected_components_on_chain_star_and_isolated_nodes(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    edges += [("hub", f"leaf{i}") for i in range(150)] + [("loop", "loop")]
    random.Random(0).shuffle(edges)
    nodes = {node for edge in edges for node in edge} | {"alone"}
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
        chunk_size=10,
    )
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == find_components(
        nodes, edges
    )


def test_personalized_pagerank_matches_power_iteration(either_spark):
    weights = np.zeros((5, 5))
    for a, b, weight in [(0, 1, 3), (0, 2, 5), (1, 2, 4), (3, 4, 9)]:
        weights[a, b] = weights[b, a] = weight
    personalization = scores = np.array([0.5, 0, 0.5, 0, 0])
    for _ in range(6):
        scores = 0.3 * personalization + 0.7 * (scores / weights.sum(axis=1)) @ weights

    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    pagerank_df = personalized_pagerank(
        materialize(
            either_spark.createDataFrame(
                edges, "node int, neighbour int, weight double"
            )
        ),
        either_spark.createDataFrame(
            list(enumerate(personalization.tolist())), "node int, start double"
        ),
        steps=6,
    )
    assert_same_rows(pagerank_df.collect(), enumerate(scores.tolist()))


@pytest.mark.parametrize(
    ("hits", "draws", "marked", "population"),
    [
        (3, 3, 3, 10),
        (4, 20, 30, 1000),
        (510, 1000, 1000, 2000),
        (900, 1000, 950, 100_000),
    ],
)
def test_hypergeometric_tail_matches_exact_arithmetic(hits, draws, marked, population):
    n_tail_outcomes = sum(
        math.comb(marked, k) * math.comb(population - marked, draws - k)
        for k in range(hits, draws + 1)
    )
    expected = math.log10(math.comb(population, draws)) - math.log10(n_tail_outcomes)
    columns = (pa.array([value]) for value in (hits, draws, marked, population))
    assert upper_tail_surprise(*columns)[0].as_py() == pytest.approx(expected, rel=1e-8)
