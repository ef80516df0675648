"""Find diseases that are absent from a gene's papers but co-occur with diseases found in them.

A *bridge* is a well-supported disease of a gene, and a *path* links the gene through a bridge to a
co-occurring partner disease. A common disease is a bridge for most genes and has most diseases as
partners, so there are far too many paths to shuffle. Instead, the work is partitioned into *tiles*,
each covering a group of genes and a slice of the diseases. One task aggregates a tile's paths and
emits only the top diseases per gene. Within a tile, genes are grouped by their two highest-degree
hubs, and the paths through those hubs are traversed once per group.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import counts_to_offsets
from nosomine.operators.evidence import FINDING_KEYS
from nosomine.operators.joins import (
    join_lookup,
    materialize_with_stats,
    get_max_row_count,
)
from nosomine.operators.ranking import top_per_group
from nosomine.storage import materialize

_RANK_ORDER = ["-n_bridges", "-support", "disease"]

# Scores pack two values into one integer: n_bridges * _BRIDGE_WEIGHT + support.
_BRIDGE_WEIGHT = 1 << 36


class BridgeSearch:
    """Exact search for each gene's top ``limit`` diseases by bridge count.

    Args:
        evidence: ``n_papers`` per gene and disease.
        pairs: ``n_papers`` per co-occurring ``disease_a`` and ``disease_b``, one row per pair.
        min_papers: Minimum number of supporting papers for a disease to be a bridge.
        hub_size: Degree above which a bridge is treated as a hub. Does not affect results.
        tile_rows: Approximate maximum number of findings, and of partners, per task. Does not
            affect results.
    """

    def __init__(
        self,
        evidence: DataFrame,
        pairs: DataFrame,
        min_papers: int = 2,
        limit: int = 10,
        hub_size: int = 16,
        tile_rows: int = 1_000_000,
    ) -> None:
        self._min_papers = min_papers
        self._limit = limit
        self._hub_size = hub_size
        self._known = materialize_with_stats(evidence.select(*FINDING_KEYS, "n_papers"))
        self._partners = materialize_with_stats(
            pairs.selectExpr(
                "stack(2, disease_a, disease_b, disease_b, disease_a) AS (bridge, disease)",
                "bigint(n_papers) AS n_together",
            )
        )
        parallelism = evidence.sparkSession.sparkContext.defaultParallelism
        self._n_groups = max(
            parallelism, get_max_row_count(self._known) // tile_rows + 1
        )
        self._n_slices = get_max_row_count(self._partners) // tile_rows + 1

    def best_diseases(self) -> DataFrame:
        """Return each gene's top novel diseases, ranked by ``n_bridges`` and then ``support``."""
        novel = self.contenders().join(self._known, FINDING_KEYS, "left_anti")
        return top_per_group(novel, ["gene_id"], _RANK_ORDER, self._limit).select(
            "gene_id", "place", "disease", "n_bridges", "support"
        )

    def contenders(self) -> DataFrame:
        """Compute ``n_bridges`` and ``support`` for the diseases that could rank for each gene.

        Each slice returns enough top diseases to still fill the limit after the gene's known
        diseases are excluded.
        """
        slice_col = F.expr(f"pmod(xxhash64(disease), {self._n_slices}) AS slice")
        adjacency = materialize(
            self._partners.groupBy("bridge", slice_col).agg(
                F.expr("collect_list(struct(disease, n_together)) AS partners"),
                F.expr("count(*) AS degree"),
                F.expr("max(n_together) AS most"),
            )
        )
        bridges = self._known.toDF("gene_id", "bridge", "n").filter(
            f"n >= {self._min_papers}"
        )
        edge_expr = "struct(degree, bridge, least(n, most) AS n)"
        tile_expr = f"int(pmod(xxhash64(gene_id), {self._n_groups}) * {self._n_slices} + slice) AS tile"
        genes = materialize(
            join_lookup(bridges, adjacency.drop("partners"), ["bridge"])
            .groupBy("gene_id", "slice")
            .agg(F.expr(f"sort_array(collect_list({edge_expr}), false) AS bridges"))
            .join(
                self._known.groupBy("gene_id", slice_col).count(),
                ["gene_id", "slice"],
                "left",
            )
            .selectExpr(
                "*", f"coalesce(count, 0) + {self._limit} AS n_wanted", tile_expr
            )
        )
        tile_bridges = genes.selectExpr(
            "tile", "slice", "explode(bridges.bridge) AS bridge"
        ).distinct()
        adjacency = tile_bridges.join(adjacency, ["bridge", "slice"]).select(
            "tile", "bridge", "partners"
        )
        # Re-alias the tile column so Spark does not treat the cogroup as an ambiguous self-join.
        sides = (
            genes.selectExpr("tile AS tile", "gene_id", "n_wanted", "bridges"),
            adjacency,
        )
        n_tiles = self._n_groups * self._n_slices
        hub_size = self._hub_size
        genes_by_tile, adjacency_by_tile = (
            side.repartitionById(n_tiles, "tile").groupBy(F.col("tile"))
            for side in sides
        )
        key_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in self._known.select(*FINDING_KEYS).dtypes
        )
        return genes_by_tile.cogroup(adjacency_by_tile).applyInArrow(
            lambda left, right: _top_diseases_in_tile(hub_size, left, right),
            f"{key_schema}, n_bridges long, support long",
        )


class _PartnerLists:
    """Adjacency lists of a tile's bridges. Diseases are encoded as indices into sorted ``names``."""

    def __init__(self, adjacency: pa.ListArray) -> None:
        diseases, n_together = adjacency.flatten().flatten()
        self.names = diseases.unique().sort()
        self._diseases = pc.index_in(diseases, self.names).to_numpy().astype(np.intp)
        self._n_together = n_together.to_numpy()
        self._offsets = counts_to_offsets(adjacency.value_lengths().to_numpy())

    def follow(self, edges: Sequence[Sequence[int]], scores: np.ndarray) -> np.ndarray:
        """Add the paths through ``edges`` to ``scores`` in place; return newly reached diseases."""
        reached = [self._diseases[:0]]
        for bridge_idx, n_papers in edges:
            span = slice(self._offsets[bridge_idx], self._offsets[bridge_idx + 1])
            diseases = self._diseases[span]
            previous = scores[diseases]
            scores[diseases] = (
                previous + np.minimum(self._n_together[span], n_papers) + _BRIDGE_WEIGHT
            )
            reached.append(diseases[previous == 0])
        return np.concatenate(reached)


def _top_diseases_in_tile(
    hub_size: int, genes: pa.Table, adjacency: pa.Table
) -> pa.Table:
    """Return each gene's top ``n_wanted`` diseases. Expects ``bridges`` by descending degree."""
    partners = _PartnerLists(adjacency["partners"].combine_chunks())
    bridges = genes["bridges"].combine_chunks()
    n_wanted = genes["n_wanted"].to_numpy()
    degrees, names, n_papers = bridges.flatten().flatten()
    edges = np.column_stack([pc.index_in(names, adjacency["bridge"]), n_papers])
    is_hub = degrees.to_numpy() > hub_size
    genes_by_hubs = defaultdict(list)
    for gene, (start, stop) in enumerate(
        pairwise(counts_to_offsets(bridges.value_lengths().to_numpy()))
    ):
        hub_end = start + np.count_nonzero(is_hub[start:stop][:2])
        genes_by_hubs[tuple(map(tuple, edges[start:hub_end].tolist()))].append(
            (gene, hub_end, stop)
        )

    hub_scores, other_scores = np.zeros((2, len(partners.names)), np.int64)
    gene_indices, diseases, scores = [], [], []
    for hubs, members in genes_by_hubs.items():
        shared = partners.follow(hubs, hub_scores)
        top_shared = _top_k_diseases(
            shared, hub_scores[shared], max(n_wanted[gene] for gene, *_ in members)
        )
        top_shared = top_shared[np.lexsort([top_shared, -hub_scores[top_shared]])]
        for gene, start, stop in members:
            reached = partners.follow(edges[start:stop].tolist(), other_scores)
            hub_top_k = top_shared[: n_wanted[gene]]
            candidates = np.concatenate(
                [reached, hub_top_k[other_scores[hub_top_k] == 0]]
            )
            top_k = _top_k_diseases(
                candidates,
                hub_scores[candidates] + other_scores[candidates],
                n_wanted[gene],
            )
            gene_indices.append(gene)
            diseases.append(top_k)
            scores.append(hub_scores[top_k] + other_scores[top_k])
            other_scores[reached] = 0
        hub_scores[shared] = 0

    gene_ids = genes["gene_id"].take(np.repeat(gene_indices, list(map(len, diseases))))
    disease_names = partners.names.take(np.concatenate(diseases))
    columns = [
        gene_ids,
        disease_names,
        *np.divmod(np.concatenate(scores), _BRIDGE_WEIGHT),
    ]
    return pa.table(columns, [*FINDING_KEYS, "n_bridges", "support"])


def _top_k_diseases(diseases: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest-scoring diseases, unordered, breaking ties by lowest index."""
    if len(diseases) <= k or not k:
        return diseases[:k]
    cutoff = np.partition(scores, -k)[-k]
    above = diseases[scores > cutoff]
    tied = np.sort(diseases[scores == cutoff])
    return np.concatenate([above, tied[: k - len(above)]])
