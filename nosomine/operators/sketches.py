"""Approximate aggregations using bounded-size sketches, where exact ones would shuffle too much."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.audits import count_tokens
from nosomine.operators.joins import join_lookup
from nosomine.operators.literature import deduplicate_links
from nosomine.storage import materialize

PER_MILLE = (250, 500, 750, 900, 990, 999)

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
_HLL_BITS = 14


def build_reach_sketches(links: DataFrame, dated_diseases: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``genes`` and ``papers`` per disease and ``pub_year``."""
    return (
        join_lookup(links.select("gene_id", "paper_id"), dated_diseases, ["paper_id"])
        .groupBy("disease", F.expr("year(published_on) AS pub_year"))
        .agg(
            F.expr(f"hll_sketch_agg(xxhash64(gene_id), {_HLL_BITS}) AS genes"),
            F.expr(f"hll_sketch_agg(xxhash64(paper_id), {_HLL_BITS}) AS papers"),
        )
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the given yearly sketches to estimate distinct gene and paper counts per disease."""
    return sketches.groupBy("disease").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(genes)) AS n_genes"),
        F.expr("hll_sketch_estimate(hll_union_agg(papers)) AS n_papers"),
    )


def compute_size_quantiles(
    links: DataFrame, papers: DataFrame, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Estimate quantiles of papers per gene, genes per paper and tokens per paper.

    The relative rank error is at most 1 in 10,000.
    """
    degrees = (
        deduplicate_links(links)
        .selectExpr(
            "stack(2, 'papers_per_gene', gene_id, 'genes_per_paper', paper_id) AS (metric, id)"
        )
        .groupBy("metric", "id")
        .agg(F.expr("count(*) AS amount"))
        .drop("id")
    )
    token_counts = count_tokens(papers).selectExpr(
        "'tokens_per_paper' AS metric", "n_tokens AS amount"
    )
    probabilities = [level / 1000 for level in per_mille]
    return (
        degrees.union(token_counts)
        .groupBy("metric")
        .agg(F.percentile_approx("amount", probabilities, 10_000).alias("amount"))
        .withColumn("per_mille", F.lit(list(per_mille)))
        .selectExpr("metric", "inline(arrays_zip(per_mille, amount))")
    )


def find_frequent_bigrams(content_tokens: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``1 / one_in``, with estimated counts ``n``.

    Each task keeps a Misra-Gries summary, so the long tail of rare bigrams is never shuffled.
    Estimates undercount by less than an eighth of the threshold count, and never overcount.
    """
    next_token_sql = "lead(token) OVER (PARTITION BY paper_id ORDER BY field, seq)"
    bigrams = content_tokens.selectExpr(
        f"concat(token, ' ', {next_token_sql}) AS phrase"
    ).dropna()
    capacity = 8 * one_in
    counts = materialize(
        bigrams.mapInArrow(partial(_heavy_hitters, capacity), "phrase string, n bigint")
        .groupBy("phrase")
        .agg(F.expr("sum(n) AS n"))
    )
    ((total,),) = (
        counts.filter("phrase IS NULL").selectExpr("coalesce(sum(n), 0)").collect()
    )
    return counts.filter(
        f"phrase IS NOT NULL AND n >= {total / one_in - total / capacity}D"
    )


def _heavy_hitters(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``capacity`` phrase counts, then the total count in a row with a null phrase."""
    buffer, n_buffered, total = [], 0, 0
    for batch in batches:
        buffer.append(
            pa.table({"phrase": batch["phrase"], "n": np.ones(len(batch), np.int64)})
        )
        n_buffered += len(batch)
        total += len(batch)
        if n_buffered > 16 * capacity:
            buffer = [_merge_and_prune_counts(buffer, capacity)]
            n_buffered = 0
    if total:
        yield from _merge_and_prune_counts(buffer, capacity).to_batches()
        yield pa.record_batch({"phrase": pa.nulls(1, pa.string()), "n": [total]})


def _merge_and_prune_counts(tables: list[pa.Table], capacity: int) -> pa.Table:
    """Sum counts by phrase, then decrement all of them so at most ``capacity`` stay positive."""
    grouped = pa.concat_tables(tables).group_by("phrase", use_threads=False)
    merged = grouped.aggregate([("n", "sum")])
    counts = merged["n_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"phrase": merged["phrase"], "n": counts}).filter(counts > 0)
