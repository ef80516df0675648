"""Joins that handle skewed keys.

One gene can account for a third of all links, and one paper can be linked to most genes. Adaptive
query execution (AQE) splits skewed keys only when neither input is already partitioned by the key
and nothing downstream relies on that partitioning, which is rarely true here. These joins do not
depend on AQE. Their limits can be tuned in the Spark configuration and never affect results.
"""

from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from nosomine.session import shuffle_partitions
from nosomine.storage import materialize

BROADCAST_BYTES = "spark.nosomine.broadcastBytes"
SLICE_ROWS = "spark.nosomine.sliceRows"
TILE_ROWS = "spark.nosomine.tileRows"
_DEFAULT_LIMITS = {BROADCAST_BYTES: 64 << 20, SLICE_ROWS: 2000, TILE_ROWS: 500}

# Split only this many of the most skewed keys, to bound the size of the broadcast key list. Any
# other key is a negligible share of the work and is joined without splitting.
_MAX_SKEWED_KEYS = 100_000

_BITMAP_WORDS = 1 << 21
_SIZE_SAMPLES_AT_LIMIT = 4096
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

TILE_KEYS = ["_tile_row", "_tile_column"]


class _SizeStats(NamedTuple):
    n_rows: int
    column_bytes: dict[str, int]


_observed_sizes: WeakKeyDictionary[DataFrame, _SizeStats] = WeakKeyDictionary()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and record size statistics in the same pass, saving a later job."""
    metrics = (
        F.expr(f"coalesce(sum({size}), 0)").alias(name)
        for name, size in _column_size_exprs(rows).items()
    )
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count("*").alias("_rows"), *metrics)
    )
    totals = dict(observation.get)
    _observed_sizes[materialized] = _SizeStats(totals.pop("_rows"), totals)
    return materialized


def filter_with_stats(rows: DataFrame, condition: str) -> DataFrame:
    """Filter a ``materialize_with_stats`` result, keeping its statistics as an upper bound."""
    filtered = rows.filter(condition)
    _observed_sizes[filtered] = _observed_sizes[rows]
    return filtered


def get_max_row_count(rows: DataFrame) -> int | None:
    """Return an upper bound on the row count, or ``None`` if no statistics were recorded."""
    return _observed_sizes[rows].n_rows if rows in _observed_sizes else None


def fits_broadcast(rows: DataFrame, *columns: str, growth: int = 1) -> bool:
    """Check whether ``columns`` (default: all), scaled by ``growth``, fit the broadcast limit.

    Without statistics from ``materialize_with_stats``, this runs a job. Rows are sampled with
    probability proportional to size, and the scan stops once the sample implies that the limit is
    exceeded, so a very large table is rejected after its first partitions. Near the limit, the
    estimate is accurate to a few percent.
    """
    limit, columns = _limit(rows, BROADCAST_BYTES) / growth, columns or rows.columns
    if rows in _observed_sizes:
        return (
            sum(_observed_sizes[rows].column_bytes[name] for name in columns) <= limit
        )
    bytes_per_sample = limit / _SIZE_SAMPLES_AT_LIMIT
    sizes = rows.selectExpr(
        " + ".join(map(_column_size_exprs(rows).get, columns)) + " AS size"
    )
    samples = sizes.filter(f"size > rand(0) * {bytes_per_sample}D").take(
        _SIZE_SAMPLES_AT_LIMIT + 1
    )
    return sum(max(size, bytes_per_sample) for (size,) in samples) <= limit


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
    is_scan: bool = False,
) -> DataFrame:
    """Join skewed facts to a lookup with few rows per key, using a broadcast or salted join.

    ``lookup`` is broadcast if it fits. Sizing it takes an extra read unless it has recorded
    statistics or ``is_small`` is given, so it should be cheap to compute or materialized. ``how``
    is inner, left, left_semi or left_anti.

    Salting needs key counts first, so ``facts`` is materialized. Set ``is_scan`` if reading it
    twice is cheaper; the salt is then a hash of each row and its partition id.
    """
    if fits_broadcast(lookup) if is_small is None else is_small:
        return facts.join(F.broadcast(lookup), list(keys), how)
    if is_scan:
        salted = facts.selectExpr("*", "xxhash64(*, spark_partition_id()) AS _salt")
    else:
        # Unique ids also spread duplicate rows. Materializing keeps them stable across retries.
        salted = materialize(
            facts.selectExpr("*", "monotonically_increasing_id() AS _salt")
        )
    return SaltedFacts(salted, keys, "_salt").join(lookup, how).drop("_salt")


def join_dictionary(
    words: DataFrame, dictionary: DataFrame, key: str, how: str, is_small: bool
) -> DataFrame:
    """Join ``words``, which is too large to materialize or count first, to a dictionary.

    A dictionary too large to broadcast is replicated across enough salt buckets that a word making
    up a third of all rows puts at most one task's share of rows in each bucket.
    """
    if is_small:
        return words.join(F.broadcast(dictionary), key, how)
    n_buckets = shuffle_partitions(words.sparkSession) // 3 + 1
    replicated = dictionary.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS _slice"
    )
    salted = words.selectExpr("*", f"pmod(hash(*), {n_buckets}) AS _slice")
    return salted.join(replicated.hint("shuffle_hash"), [key, "_slice"], how).drop(
        "_slice"
    )


def semi_join(rows: DataFrame, included: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``included``, filtering at the scan. For wide rows, few per key."""
    keys = included.select(key)
    if fits_broadcast(included, key):
        return rows.join(F.broadcast(keys), key, "left_semi")
    return bloom_prefilter(rows, keys, key).join(keys.distinct(), key, "left_semi")


def anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Drop wide rows whose key is in ``excluded``, shuffling very few of the retained rows."""
    keys = excluded.selectExpr(f"{key} AS _unwanted")
    condition = F.expr(f"{key} = _unwanted")
    if fits_broadcast(excluded, key):
        return rows.join(F.broadcast(keys), condition, "left_anti")
    false_positives = bloom_prefilter(rows, excluded, key).join(
        keys, condition, "left_anti"
    )
    return bloom_prefilter(rows, excluded, key, "left_anti").union(false_positives)


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Prefilter rows with a Bloom filter when ``filter_keys`` is too large to broadcast.

    Keeps all matching rows and a few false positives. Only a bitmap of key hashes is broadcast,
    capped at a fixed number of 64-bit words. ``how="left_anti"`` returns the exact complement.
    """
    word_index = f"pmod(xxhash64({key}) >> 6, {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, hash({key}))"
    bitmap = filter_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = F.expr(f"{word_index} = _word AND _bits & {bit_mask} != 0")
    return rows.join(F.broadcast(bitmap), is_set, how)


def join_pair_details(pairs: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Join ``details`` on both ``{key}_a`` and ``{key}_b``, suffixing its columns to match."""
    is_small = fits_broadcast(details)
    for side in "ab":
        pairs = join_lookup(
            pairs, suffix_columns(details, side), [f"{key}_{side}"], is_small=is_small
        )
    return pairs


class SaltedFacts:
    """A fact table with skewed keys split into salt buckets, reusable across lookup joins.

    The facts are read twice. ``salt`` names a column whose values vary within a key.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str], salt: str) -> None:
        self._keys = list(keys)
        self._grid = _grid(_key_counts(facts, keys, 1, 0), _limit(facts, SLICE_ROWS))
        self._facts = _assign_grid_positions(facts, self._grid, keys, "row", [salt])

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup with few rows per key, replicating them to each of the key's buckets."""
        replicated = _assign_grid_positions(
            lookup, self._grid, self._keys, "column", self._keys
        )
        return self._facts.join(replicated, self._keys + TILE_KEYS, how).drop(
            *TILE_KEYS
        )


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    count_sources: tuple[DataFrame, DataFrame] | None = None,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides for a many-to-many join on ``keys + TILE_KEYS``.

    The cross product of a skewed key is split into a grid of tiles, with each pair in exactly one
    tile. Both sides are read twice, unless cheaper ``count_sources`` are given for counting keys.

    More tiles mean more replication, so once a key has enough tiles for all tasks, they grow
    instead. A join can spill large tiles. If tasks hold them in memory, set ``max_rows`` to an
    approximate row limit for each side of a tile.
    """
    left_source, right_source = count_sources or (left, right)
    counts = _key_counts(left_source, keys, 1, 0).union(
        _key_counts(right_source, keys, 0, 1)
    )
    grid = _grid(counts, _limit(left, TILE_ROWS), max_rows)
    return (
        fan_out(
            _assign_grid_positions(left, grid, keys, "row", left.columns),
            *keys,
            *TILE_KEYS,
        ),
        fan_out(
            _assign_grid_positions(right, grid, keys, "column", right.columns),
            *keys,
            *TILE_KEYS,
        ),
    )


def join_tiled(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a tiled many-to-many inner join. Filters on the result are pushed into the join."""
    left, right = assign_tiles(left, right, keys)
    return left.join(right, [*keys, *TILE_KEYS]).drop(*TILE_KEYS)


def join_by_paper(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join inputs with few rows per paper, reusing any ``paper_id`` partitioning.

    Spark's size estimates ignore the rows that tokenization adds, so without the hint it might
    broadcast one side.
    """
    return left.join(right.hint("merge"), "paper_id", how)


def fan_out(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition before a step that multiplies rows.

    The explicit partition count stops AQE from coalescing partitions that are about to grow.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores; larger scans are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows.rdd.getNumPartitions() < cores else rows


def suffix_columns(rows: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Suffix all column names except those in ``keep``, for one side of a self-join."""
    return rows.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in rows.columns)
    )


def _limit(rows: DataFrame, config_key: str) -> int:
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def _column_size_exprs(rows: DataFrame) -> dict[str, str]:
    """Return a SQL expression per column that estimates a value's broadcast size in bytes."""
    return {
        name: (
            f"20L + coalesce(octet_length(string(`{name}`)), 0)"
            if dtype.startswith(_VARIABLE_WIDTH_TYPES)
            else "20L"
        )
        for name, dtype in rows.dtypes
    }


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _key"


def _key_counts(
    rows: DataFrame, keys: Sequence[str], n_left: int, n_right: int
) -> DataFrame:
    return rows.selectExpr(
        _key_hash(keys), f"{n_left} AS n_left", f"{n_right} AS n_right"
    )


def _grid(
    counts: DataFrame, target_rows: int, max_rows: int | None = None
) -> DataFrame:
    """Compute the tile grid dimensions for each skewed key, using 16 bytes per key."""
    max_splits = 4 * shuffle_partitions(counts.sparkSession)

    def split_count_expr(count_column: str) -> str:
        min_splits = f"ceil(sum({count_column}) / {max_rows})" if max_rows else 1
        return f"int(greatest(1, {min_splits}, least(ceil(sum({count_column}) / {target_rows}), {max_splits})))"

    return (
        counts.groupBy("_key")
        .agg(
            F.expr(f"{split_count_expr('n_left')} AS _rows"),
            F.expr(f"{split_count_expr('n_right')} AS _columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
        .orderBy(F.expr("-bigint(_rows) * _columns"), "_key")
        .limit(_MAX_SKEWED_KEYS)
        .hint("broadcast")
    )


def _assign_grid_positions(
    rows: DataFrame,
    grid: DataFrame,
    keys: Sequence[str],
    split_axis: str,
    salt: Sequence[str],
) -> DataFrame:
    """Hash each row to a grid position on ``split_axis`` and replicate it along the other axis."""
    replicate_axis = "column" if split_axis == "row" else "row"
    row_hash = f"xxhash64({', '.join(salt)})"
    return (
        rows.selectExpr("*", _key_hash(keys))
        .join(grid, "_key", "left")
        .selectExpr(
            *rows.columns,
            f"coalesce(int(pmod({row_hash}, _{split_axis}s)), 0) AS _tile_{split_axis}",
            f"explode(sequence(0, coalesce(_{replicate_axis}s, 1) - 1)) AS _tile_{replicate_axis}",
        )
    )
