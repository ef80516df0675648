"""Undirected graph algorithms implemented as iterative joins and aggregations."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import union_edges
from nosomine.operators.joins import (
    SaltedFacts,
    fits_broadcast,
    join_lookup,
    suffix_columns,
)
from nosomine.storage import materialize, materialize_as_table

_CHUNK_EDGES = 500_000
_STEPS_PER_CHECKPOINT = 5


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = _CHUNK_EDGES
) -> DataFrame:
    """Add a ``component`` column: the smallest ``node`` in each node's connected component."""
    labels = component_labels(edges, chunk_size)
    return materialize(
        nodes.join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )


def component_labels(edges: DataFrame, chunk_size: int = _CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node.

    ``edges`` must have two non-null columns of the same atomic type. Each iteration merges every
    node into the lowest-hash node reachable within a chunk of edges and drops the resulting
    self-loops (randomized contraction, Bögeholz et al. 2020). This shrinks any graph by a constant
    factor, so even a long chain soon fits in one chunk. No task holds more than one chunk.
    """
    edges = materialize_as_table(edges.toDF("node_a", "node_b"))
    mappings: list[DataFrame] = []
    while edges.count() > chunk_size:
        mapping = materialize_as_table(
            _find_local_roots(edges, f"xxhash64({len(mappings)}, {{}})", chunk_size)
            .groupBy("node")
            .agg(F.expr("min(struct(rank, target)).target AS target"))
        )
        mappings.append(mapping)
        for side, other in "ab", "ba":
            edges = SaltedFacts(edges, [f"node_{side}"], f"node_{other}").join(
                suffix_columns(mapping, side)
            )
        edges = materialize_as_table(
            edges.filter("target_a != target_b")
            .selectExpr(
                "least(target_a, target_b) AS node_a",
                "greatest(target_a, target_b) AS node_b",
            )
            .distinct()
        )
    final_mapping = _find_local_roots(edges.coalesce(1), "{}", chunk_size).drop("rank")
    first_mapping, *remaining = *mappings, materialize_as_table(final_mapping)

    labels = first_mapping.toDF("node", "component")
    for mapping in remaining:
        labels = _relabel(labels, mapping)
    return (
        _relabel(labels, labels.groupBy("component").agg(F.min("node")))
        if remaining
        else labels
    )


def personalized_pagerank(
    edges: DataFrame,
    initial_scores: DataFrame,
    restart_prob: float = 0.3,
    steps: int = 20,
) -> DataFrame:
    """Compute the personalized PageRank ``score`` of each ``node`` in a fixed number of steps.

    Args:
        edges: ``node``, ``neighbour`` and ``weight``, with each edge in both directions.
        initial_scores: Every ``node`` with its ``start`` value. Both inputs should be materialized.
        restart_prob: The fraction of its initial score that a node regains in each iteration.
        steps: The number of iterations.
    """
    strengths = materialize(
        edges.groupBy("node").agg(F.expr("sum(weight) AS strength"))
    )
    is_small = fits_broadcast(strengths)
    transitions = materialize(
        join_lookup(edges, strengths, ["node"], is_small=is_small).selectExpr(
            "node", "neighbour", f"{1 - restart_prob}D * weight / strength AS share"
        )
    )
    salted = None if is_small else SaltedFacts(transitions, ["node"], "neighbour")
    restart_scores = initial_scores.selectExpr(
        "node", f"{restart_prob}D * start AS score"
    )
    scores = initial_scores.selectExpr("node", "start AS score")
    for step in range(1, steps + 1):
        messages = (
            salted.join(scores)
            if salted
            else transitions.join(F.broadcast(scores), "node")
        )
        scores = (
            messages.selectExpr("neighbour AS node", "share * score AS score")
            .union(restart_scores)
            .groupBy("node")
            .agg(F.expr("sum(score) AS score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def _relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    return materialize_as_table(
        SaltedFacts(labels, ["component"], "node")
        .join(mapping.toDF("component", "target"), "left")
        .selectExpr("node", "coalesce(target, component) AS component")
    )


def _find_local_roots(
    edges: DataFrame, rank_template: str, chunk_size: int
) -> DataFrame:
    """Map each ``node`` to the lowest-``rank`` ``target`` reachable within each chunk."""
    node_type = edges.schema["node_a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "*",
        *(f"{rank_template.format(f'node_{side}')} AS rank_{side}" for side in "ab"),
    )
    rank_type = ranked.schema["rank_a"].dataType.simpleString()
    return ranked.mapInArrow(
        partial(_iter_chunk_roots, chunk_size),
        f"node {node_type}, rank {rank_type}, target {node_type}",
    )


def _iter_chunk_roots(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > chunk_size:
            edges = pa.Table.from_batches(buffer)
            yield from _find_roots(edges[:chunk_size]).to_batches()
            buffer = edges[chunk_size:].to_batches()
    if buffer:
        yield from _find_roots(pa.Table.from_batches(buffer)).to_batches()


def _find_roots(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        pa.table({"node": edges[f"node_{side}"], "rank": edges[f"rank_{side}"]})
        for side in "ab"
    )
    nodes = (
        endpoints.group_by(["node", "rank"], use_threads=False)
        .aggregate([])
        .sort_by("rank")
    )
    roots = np.arange(len(nodes))
    union_edges(
        roots, *pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
    )
    targets = nodes.take(roots)
    return pa.table(
        {"node": nodes["node"], "rank": targets["rank"], "target": targets["node"]}
    )
