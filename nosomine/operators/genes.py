"""Operators for the gene catalog, gene requests and curated gene-disease associations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.counting import count_by
from nosomine.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_tiled,
    get_max_row_count,
)
from nosomine.operators.ranking import latest_per_key, number_rows
from nosomine.sources.tables import require_columns
from nosomine.storage import materialize

# Maximum number of gene ids in an IN filter, which is pushed down to the Parquet scan.
_MAX_LISTED_GENES = 100

_NORMALIZED_METADATA = {"is_normalized": True}


def catalog(gene_records: DataFrame) -> DataFrame:
    """Return each gene's latest ``symbol``, ``full_name`` and ``taxonomy`` from valid records."""
    latest = latest_per_key(gene_records, "gene_id")
    return latest.select("gene_id", "symbol", "full_name", "taxonomy")


def build_name_history(gene_records: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each gene's names and taxonomy.

    Consecutive fetches are compared with a self-join on row number instead of a window, so a
    frequently polled gene does not skew a single task.
    """
    fetches = materialize(
        gene_records.selectExpr(
            "gene_id",
            "fetched_at",
            "record_id",
            "struct(symbol, full_name, taxonomy) AS names",
        )
    )
    numbered = number_rows(
        fetches, ["gene_id"], ["fetched_at", "record_id"], "fetch_no"
    )
    previous = numbered.selectExpr("gene_id", "fetch_no + 1 AS fetch_no", "names")
    changes = numbered.join(previous, ["gene_id", "fetch_no", "names"], "left_anti")

    versions = number_rows(changes, ["gene_id"], ["fetch_no"], "version_no")
    end_times = versions.selectExpr(
        "gene_id", "version_no - 1 AS version_no", "fetched_at AS valid_to"
    )
    return versions.join(end_times, ["gene_id", "version_no"], "left").selectExpr(
        "gene_id",
        "int(version_no) AS version_no",
        "names.*",
        "fetched_at AS valid_from",
        "valid_to",
    )


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``gene_id`` values without normalizing them."""
    return requests.select("gene_id").filter("gene_id IS NOT NULL").distinct()


def validate_requests(requests: DataFrame, genes: DataFrame) -> DataFrame:
    """Left join requests to the gene catalog and flag matched ids with ``is_known``."""
    distinct_requests = requests.select("request_id", "gene_id").distinct()
    return join_lookup(distinct_requests, genes, ["gene_id"], "left").selectExpr(
        "request_id",
        "gene_id",
        "symbol IS NOT NULL AS is_known",
        "symbol",
        "full_name",
        "taxonomy",
    )


def suggest_genes(requests: DataFrame, gene_records: DataFrame) -> DataFrame:
    """Suggest candidate genes for each unknown requested id, which is returned as ``typed``.

    ``reason`` is ``padding`` for a known id with spaces or leading zeros, ``symbol`` for a
    case-insensitive match on the current symbol, and ``former_symbol`` for a historical symbol.
    """
    records = materialize(gene_records)
    current_genes = materialize(catalog(records))
    spellings = (
        current_genes.selectExpr("gene_id AS spelling", "gene_id", "0 AS kind")
        .union(current_genes.selectExpr("upper(symbol)", "gene_id", "1"))
        .union(records.selectExpr("upper(symbol)", "gene_id", "2"))
        .filter("spelling != ''")
        .distinct()
    )
    unknown_ids = materialize(
        count_by(
            requests.select("request_id", "gene_id").distinct(), "gene_id", "n_requests"
        )
        .join(current_genes, "gene_id", "left_anti")
        .selectExpr(
            "gene_id AS typed",
            "n_requests",
            "regexp_replace(upper(trim(gene_id)), '^0+', '') AS spelling",
        )
    )
    return (
        join_tiled(unknown_ids, spellings, ["spelling"])
        .groupBy("typed", "n_requests", "gene_id")
        .agg(F.expr("array('padding', 'symbol', 'former_symbol')[min(kind)] AS reason"))
    )


def normalize_curated(curated: DataFrame) -> DataFrame:
    """Left-trim gene ids and drop associations with a missing gene id or disease name.

    The id column is flagged as normalized in its metadata, which persists on write. A flagged
    column is not trimmed again, since a computed id would prevent predicate pushdown.
    """
    require_columns(curated, "The curated table", "gene_id", "disease_name")
    gene_id = F.col("gene_id")
    if curated.schema["gene_id"].metadata != _NORMALIZED_METADATA:
        gene_id = F.ltrim(gene_id.cast("string")).alias(
            "gene_id", metadata=_NORMALIZED_METADATA
        )
    other_columns = [name for name in curated.columns if name != "gene_id"]
    return curated.select(gene_id, *other_columns).filter(
        "gene_id != '' AND disease_name != ''"
    )


def range_partition_by_gene(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Range-partition and sort by gene, so that each gene is written to few row groups.

    Extra ``sort_keys`` let a frequent gene span several files. The input is read twice.
    """
    return df.repartitionByRange("gene_id", *sort_keys).sortWithinPartitions(
        "gene_id", *sort_keys
    )


def filter_by_genes(df: DataFrame, genes: DataFrame) -> DataFrame:
    """Keep the rows whose ``gene_id`` is in ``genes``, which must be distinct.

    A short gene list from ``materialize_with_stats`` is pushed down as an IN filter. Otherwise, a
    semi-join is used.
    """
    ids = genes.select("gene_id")
    is_small = fits_broadcast(genes, "gene_id")
    if (
        is_small
        and (n_genes := get_max_row_count(genes)) is not None
        and n_genes <= _MAX_LISTED_GENES
    ):
        return df.filter(
            F.col("gene_id").isin([gene_id for (gene_id,) in ids.collect()])
        )
    return join_lookup(df, ids, ["gene_id"], "left_semi", is_small, is_scan=True)
