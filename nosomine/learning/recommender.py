"""Predict which diseases curators will add to a gene, by factorizing what they have recorded."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nosomine.learning.factorization import ImplicitAls, as_matrix
from nosomine.operators.counting import count_by
from nosomine.operators.joins import TILE_KEYS, join_lookup, assign_tiles
from nosomine.operators.ranking import number_rows, top_per_group
from nosomine.storage import materialize

# A task holds about so many genes and diseases, and so many of their products, at most.
_TILE_VECTORS = 50_000
_MAX_CELLS = 1 << 22

_ROUNDING_TOLERANCE = 1e-6

# Norms fall by this factor from one shell to the next, and the last shell takes all the rest.
_NORM_BUCKET_RATIO = 1.25
_MAX_NORM_BUCKET = 20

_RECOMMENDATION_SCHEMA = pa.schema(
    {
        "gene_id": pa.string(),
        "disease_id": pa.string(),
        "disease_no": pa.int64(),
        "affinity": pa.float64(),
    }
)


@dataclass(frozen=True)
class Factors:
    """A trained model, as two tables.

    Attributes:
        genes: ``gene_id``, ``features`` and ``seen``, the numbers of the gene's diseases.
        diseases: ``disease_id``, ``features`` and ``disease_no``, from 1 by falling popularity.
    """

    genes: DataFrame
    diseases: DataFrame


def split_claims(curated: DataFrame, from_year: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs of gene and disease id: those known before a year or undated, and the rest."""
    pairs = materialize(
        curated.where("disease_id IS NOT NULL")
        .groupBy("gene_id", "disease_id")
        .agg(
            F.expr(f"bool_and(coalesce(first_year >= {from_year}, false)) AS is_later")
        )
    )
    return pairs.where("NOT is_later").drop("is_later"), pairs.where("is_later").drop(
        "is_later"
    )


def factorize(pairs: DataFrame, rank: int = 32) -> Factors:
    """Learn a vector for each gene and each disease of the distinct pairs."""
    diseases = count_by(pairs, "disease_id", "n")
    diseases = materialize(
        number_rows(diseases, [], ["-n", "disease_id"], "disease_no").drop("n")
    )
    # A gene's set is no larger than the list of diseases, however many rows mention the gene.
    genes = (
        join_lookup(pairs, diseases, ["disease_id"])
        .groupBy("gene_id")
        .agg(F.expr("sort_array(collect_list(disease_no)) AS seen"))
    )
    genes = materialize(number_rows(genes, [], ["gene_id"], "gene_no"))
    of_genes, of_diseases = ImplicitAls(rank).fit(
        genes.selectExpr("gene_no", "explode(seen)")
    )
    return Factors(
        genes.join(of_genes.toDF("gene_no", "features"), "gene_no"),
        diseases.join(of_diseases.toDF("disease_no", "features"), "disease_no"),
    )


def recommend(factors: Factors, limit: int = 10, n_popular: int = 256) -> DataFrame:
    """Each gene's unseen diseases of highest ``affinity``, exactly.

    The popular diseases come first, and set each gene a bar. An affinity is at most the product of
    two norms, so of the others a gene meets only those in shells of norms that could reach its bar.
    """

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(found, ["gene_id"], ["-affinity", "disease_no"], limit)

    popular = factors.diseases.where(f"disease_no <= {n_popular}")
    in_one_shell = (
        rows.withColumn("shell", F.lit(0)) for rows in (factors.genes, popular)
    )
    leaders = materialize(best(_top_k_per_tile(*in_one_shell, limit)))
    bars = leaders.where(f"place = {limit}").selectExpr("gene_id", "affinity AS bar")
    others = factors.diseases.where(f"disease_no > {n_popular}")
    rest = _top_k_per_tile(
        *assign_norm_buckets(factors.genes.join(bars, "gene_id", "left"), others), limit
    )
    ranked = best(leaders.drop("place").union(rest))
    return ranked.select("gene_id", "place", "disease_id", "affinity")


def assign_norm_buckets(
    genes: DataFrame, diseases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each disease the ``shell`` of its norm, and each gene those within its ``bar``."""
    norm = "sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x))"
    (top,) = diseases.selectExpr(f"coalesce(max({norm}), 0)").first()

    def shell(length: str) -> str:
        steps = f"floor(log({_NORM_BUCKET_RATIO}D, try_divide({top}D, {length})))"
        return f"int(least({steps}, {_MAX_NORM_BUCKET}))"

    needed = f"try_divide(bar - {_ROUNDING_TOLERANCE}D, {norm})"
    shells = f"explode(slice(sequence(0, {_MAX_NORM_BUCKET}), 1, greatest({shell(needed)} + 1, 0)))"
    return (
        genes.selectExpr("* EXCEPT (bar)", f"{shells} AS shell"),
        diseases.selectExpr("*", f"{shell(norm)} AS shell"),
    )


def hit_counts(
    recommended: DataFrame, held_out: DataFrame, factors: Factors, limit: int = 10
) -> DataFrame:
    """How many held-out pairs the model recommends, and how many popularity alone would."""
    numbered = join_lookup(
        held_out, factors.diseases.drop("features"), ["disease_id"], "left"
    )
    unseen_place = "disease_no - size(filter(seen, other -> other < disease_no))"
    return (
        join_lookup(
            numbered, factors.genes.select("gene_id", "seen"), ["gene_id"], "left"
        )
        .selectExpr(
            "gene_id",
            "disease_id",
            f"seen IS NOT NULL AND {unseen_place} <= {limit} AS is_popular",
        )
        .join(recommended, ["gene_id", "disease_id"], "left")
        .selectExpr(
            "count(*) AS n_held_out",
            "count(place) AS model_hits",
            "count_if(is_popular) AS popularity_hits",
        )
    )


def _top_k_per_tile(genes: DataFrame, diseases: DataFrame, limit: int) -> DataFrame:
    """Multiply the genes and diseases of each shell, a tile to a task."""
    genes, diseases = assign_tiles(genes, diseases, ["shell"], max_rows=_TILE_VECTORS)
    return (
        genes.groupBy("shell", *TILE_KEYS)
        .cogroup(diseases.groupBy("shell", *TILE_KEYS))
        .applyInArrow(
            lambda left, right: _score_tile(left, right, limit),
            from_arrow_schema(_RECOMMENDATION_SCHEMA),
        )
    )


def _score_tile(all_genes: pa.Table, diseases: pa.Table, limit: int) -> pa.Table:
    found = [_RECOMMENDATION_SCHEMA.empty_table()]
    if len(diseases):
        diseases = diseases.sort_by("disease_no")
        numbers = diseases["disease_no"].to_numpy()
        features = as_matrix(diseases["features"])
        for genes in all_genes.to_batches(max(1, _MAX_CELLS // len(diseases))):
            affinity = np.round(as_matrix(genes["features"]) @ features.T, 6)
            seen = genes["seen"].flatten().to_numpy()
            owners = np.repeat(np.arange(len(genes)), genes["seen"].value_lengths())
            is_here = np.isin(seen, numbers)
            affinity[owners[is_here], np.searchsorted(numbers, seen[is_here])] = -np.inf
            rows, columns = _top_k_indices(affinity, limit)
            ids = genes["gene_id"].take(rows), diseases["disease_id"].take(columns)
            found.append(
                pa.table(
                    [*ids, numbers[columns], affinity[rows, columns]],
                    _RECOMMENDATION_SCHEMA.names,
                )
            )
    return pa.concat_tables(found)


def _top_k_indices(scores: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's highest finite scores; the earlier column wins a tie."""
    limit = min(limit, scores.shape[1])
    cutoff = np.partition(scores, -limit, axis=1)[:, [-limit]]
    rows, columns = np.nonzero((scores >= cutoff) & np.isfinite(scores))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < limit]
    return rows[kept], columns[kept]
