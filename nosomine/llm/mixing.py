"""Sample documents to match target token shares along several dimensions at once.

Token counts are aggregated by cell, such as a (source, language, topic) combination. Iterative
proportional fitting, or raking (Deming and Stephan 1940), then rescales the cells' sampling
probabilities one dimension at a time until all target shares are met.

Each probability is the product of one factor per dimension, capped at 1. Cells are materialized
once, grouped by the highest-cardinality ("widest") dimension, whose factors are computed within
each task. Only the few factors of the other ("narrow") dimensions change between steps, and no step
requires a shuffle.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nosomine.llm.frames import temp_column_name, store
from nosomine.operators.joins import (
    join_lookup,
    materialize_with_stats,
    get_max_row_count,
)

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 300

# Treat the targets as infeasible if a full pass leaves more than this fraction of the gap.
_STALL_RATIO = 0.98

# If a sample cannot meet the targets, multiply its size by this factor and retry.
_SHRINK_FACTOR = 0.9
_MAX_ATTEMPTS = 30

# Scaling factor for a saturated (fully sampled) stratum.
_SATURATION_SCALE = 1e12

# All but one dimension keep their factors on the driver. Exceeding this cardinality raises an error.
_MAX_VALUES = 100_000
_CELLS_PER_TASK = 200_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Weights:
    """Target weights by value, with None for null. Unlisted values share the weight ``rest``."""

    by_value: Mapping[str | int | None, float]
    rest: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < np.inf for weight in (*self.by_value.values(), self.rest)
        ):
            raise ValueError("Weights must be finite and not negative")

    def stratum(self, value: Column) -> Column:
        """Return the value's index in ``by_value``, or ``len(by_value)`` if it is not listed."""
        keys = [None if key is None else str(key) for key in self.by_value]
        position = F.array_position(
            F.lit(keys).cast("array<string>"), value.cast("string")
        )
        null_index = keys.index(None) if None in keys else len(keys)
        return (
            F.when(value.isNull(), null_index)
            .when(position > 0, position - 1)
            .otherwise(len(keys))
        )

    def margin(self, stratum_totals: DataFrame) -> DataFrame:
        """Add ``weight`` and ``is_stray`` to a DataFrame of ``n_tokens`` per ``stratum``."""
        weights = F.lit(
            [float(weight) for weight in (*self.by_value.values(), self.rest)]
        )
        return stratum_totals.withColumns(
            {"weight": weights[F.col("stratum")], "is_stray": F.lit(False)}
        )


@dataclass(frozen=True)
class TemperatureWeighting:
    """Weight each value by its token count raised to ``exponent``: 1 is proportional, 0 is uniform.

    Every value, including null, gets its own weight. To keep rare values from limiting the sample
    size, those that together hold less than ``min_share`` of the tokens are flagged ``is_stray``
    and sampled in full if they have too few tokens for their weights.
    """

    exponent: float = 0.5
    min_share: float = 0.002

    def stratum(self, value: Column) -> Column:
        """Return a non-null stratum key for each value."""
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")).cast(
            "binary"
        )

    def margin(self, stratum_totals: DataFrame) -> DataFrame:
        """Add ``weight`` and ``is_stray`` to a DataFrame of ``n_tokens`` per ``stratum``."""
        # The unpartitioned windows get one row per distinct size: under sqrt(2 n) rows for n tokens.
        sizes = stratum_totals.groupBy("n_tokens").agg(F.expr("sum(n_tokens) AS held"))
        cumulative_share = (
            "sum(held) OVER (ORDER BY n_tokens) / sum(held) OVER () AS share"
        )
        non_rare_sizes = sizes.selectExpr("n_tokens", cumulative_share).filter(
            F.col("share") >= self.min_share
        )
        (rare_threshold,) = non_rare_sizes.selectExpr(
            "coalesce(min(n_tokens), 0)"
        ).first()
        return stratum_totals.withColumns(
            {
                "weight": F.pow("n_tokens", self.exponent),
                "is_stray": F.col("n_tokens") < rare_threshold,
            }
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities for the ``cells`` that contain tokens.

    Attributes:
        targets: Target weights for each column.
        cells: One row per cell, with its stratum in each column followed by its ``probability``.
        gap: The largest total variation distance between a column's target and expected shares.
            It is near zero unless the targets conflict, for example when a source has only one
            language. A rare value that is sampled in full counts as meeting its target.
    """

    targets: Mapping[str, Weights | TemperatureWeighting]
    cells: DataFrame
    gap: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        targets: Mapping[str, Weights | TemperatureWeighting],
        token_budget: float = np.inf,
        token_column: str = "n_tokens",
    ) -> "Mixture":
        """Fit approximately the largest sample without replacement within ``token_budget``.

        All rows count, including duplicates; null or negative token counts are treated as zero. The
        weight of a value with no tokens is redistributed to the others. One column may have any
        cardinality, and the rest are limited to 100,000 values each. Unmet targets are logged.
        """
        stratum_columns = [f"stratum_{index}" for index in range(len(targets))]
        strata = [target.stratum(F.col(column)) for column, target in targets.items()]
        cells = store(
            documents.select(*strata, F.col(token_column).cast("long"))
            .toDF(*stratum_columns, "n_tokens")
            .filter("n_tokens > 0")
            .groupBy(*stratum_columns)
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        margins = {
            name: materialize_with_stats(
                target.margin(_sum_tokens_by_stratum(cells, name)).drop("n_tokens")
            )
            for name, target in zip(stratum_columns, targets.values())
        }
        probabilities, gap = _calibrate(cells, margins, token_budget)
        if gap >= _TOLERANCE:
            _log.warning(
                "The targets conflict: %.2g of the tokens are off their shares", gap
            )
        return cls(dict(targets), probabilities, gap)

    def sample(
        self,
        documents: DataFrame,
        seed: int = 0,
        key_columns: tuple[str, ...] = ("doc_id", "text"),
    ) -> DataFrame:
        """Add each row's sampling ``probability`` and a ``selected`` flag.

        Selection hashes the seed and key columns, including nulls, so it is deterministic across
        reruns and duplicate rows. Rows in a cell with no tokens have probability 0.
        """
        join_keys = [temp_column_name() for _ in self.targets]
        probability_column = temp_column_name()
        strata = [
            target.stratum(F.col(column)) for column, target in self.targets.items()
        ]
        stratified = documents.select(F.struct("*"), *strata).toDF("row", *join_keys)
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / 2.0**53
        )
        probability = F.coalesce(probability_column, F.lit(0.0))
        return (
            join_lookup(
                stratified,
                self.cells.toDF(*join_keys, probability_column),
                join_keys,
                "left",
            )
            .select("row.*", probability_column)
            .withColumns(
                {"probability": probability, "selected": uniform_draw < probability}
            )
            .drop(probability_column)
        )


@dataclass(frozen=True)
class _RakingState:
    """Raking state that tasks apply to grouped cells, one row per stratum of the widest dimension.

    Attributes:
        level: Target tokens per unit of weight for strata of the widest dimension.
        strata, factors: Stratum keys and scaling factors of the narrow dimensions, keyed by name.
    """

    level: float
    strata: Mapping[str, pa.Array]
    factors: Mapping[str, np.ndarray]

    def totals(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum expected tokens per narrow stratum, separately for unsaturated and saturated cells."""
        sums = {name: np.zeros(2 * len(strata)) for name, strata in self.strata.items()}
        for cells, codes, probabilities in map(self._apply, batches):
            expected_tokens = cells.field("n_tokens").to_numpy() * probabilities
            for name, stratum_sums in sums.items():
                stratum_sums += np.bincount(
                    2 * codes[name] + (probabilities == 1),
                    expected_tokens,
                    len(stratum_sums),
                )
        yield pa.record_batch(
            {name: [stratum_sums] for name, stratum_sums in sums.items()}
        )

    def probabilities(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches that pair each ``cell`` with its sampling ``probability``."""
        for cells, _, probabilities in map(self._apply, batches):
            yield pa.record_batch({"cell": cells, "probability": probabilities})

    def _apply(self, batch: pa.RecordBatch) -> tuple[pa.StructArray, dict, np.ndarray]:
        cells = batch["cells"].flatten()
        row_indices = pc.list_parent_indices(batch["cells"]).to_numpy()
        codes, cell_factors = {}, np.ones(len(cells))
        for name, strata in self.strata.items():
            codes[name] = pc.index_in(cells.field(name), strata).to_numpy()
            cell_factors *= self.factors[name][codes[name]]
        tokens = cells.field("n_tokens").to_numpy()
        target_tokens = self.level * batch["weight"].to_numpy()

        # Cap probabilities at 1 and redistribute the shortfall to unsaturated cells in the same row.
        is_saturated = np.zeros(len(cells), bool)
        while True:
            remaining = target_tokens - np.bincount(row_indices, tokens * is_saturated)
            scaled_tokens = np.bincount(
                row_indices, tokens * cell_factors * ~is_saturated
            )
            row_factors = np.divide(
                remaining,
                scaled_tokens,
                out=np.zeros_like(remaining),
                where=scaled_tokens > 0,
            )
            probabilities = np.where(
                is_saturated, 1, row_factors[row_indices] * cell_factors
            )
            if not (probabilities > 1).any():
                return cells, codes, probabilities.clip(0).round(15)
            is_saturated |= probabilities > 1


def _calibrate(
    cells: DataFrame, margins: Mapping[str, DataFrame], token_budget: float
) -> tuple[DataFrame, float]:
    """Return each cell's sampling probability and the largest remaining gap in any dimension."""
    for name, margin in margins.items():
        zero_weight_strata = margin.filter("weight = 0").selectExpr(
            f"stratum AS {name}"
        )
        cells = join_lookup(cells, zero_weight_strata, [name], "left_anti")
    cells = materialize_with_stats(cells)
    if not get_max_row_count(cells) or token_budget <= 0:
        return cells.selectExpr(*margins, "0D AS probability"), 0.0
    margins = {
        name: materialize_with_stats(
            _sum_tokens_by_stratum(cells, name).join(margin, "stratum")
        )
        for name, margin in margins.items()
    }
    token_budget = min(token_budget, *map(_max_sample_size, margins.values()))

    *narrow_names, widest = sorted(
        margins, key=lambda name: get_max_row_count(margins[name])
    )
    if any(get_max_row_count(margins[name]) > _MAX_VALUES for name in narrow_names):
        raise ValueError(f"Only one column may have more than {_MAX_VALUES} values")
    rows = cells.groupBy(F.col(widest).alias("stratum"))
    rows = rows.agg(F.collect_list(F.struct(*margins, "n_tokens")).alias("cells"))
    rows = store(rows.join(margins[widest], "stratum").select("weight", "cells"))
    rows = rows.coalesce(get_max_row_count(cells) // _CELLS_PER_TASK + 1)

    narrow = {name: margins[name].toArrow() for name in narrow_names}
    state, gap = _fit_largest_sample(
        partial(_rake, rows, margins[widest], narrow), token_budget
    )
    schema = rows.selectExpr("get(cells, 0) AS cell", "0D AS probability").schema
    fitted = rows.mapInArrow(state.probabilities, schema).select(
        "cell.*", "probability"
    )
    return materialize_with_stats(fitted.drop("n_tokens")), gap


def _max_sample_size(margin: DataFrame) -> float:
    """Return the sample size at which a dimension first exhausts a non-rare stratum."""
    (level,) = (
        margin.filter("NOT is_stray").selectExpr("min(n_tokens / weight)").first()
    )
    return margin.select(
        F.sum(F.least("n_tokens", F.lit(level) * F.col("weight")))
    ).first()[0]


def _fit_largest_sample(
    rake: Callable[[float], tuple[_RakingState, float]], token_budget: float
) -> tuple[_RakingState, float]:
    """Shrink the sample until it meets the target shares or the gap stops improving."""
    state, gap = rake(token_budget)
    for attempt in range(1, _MAX_ATTEMPTS):
        if gap < _TOLERANCE:
            break
        candidate_state, candidate_gap = rake(token_budget * _SHRINK_FACTOR**attempt)
        if candidate_gap > _STALL_RATIO * gap:
            break
        state, gap = candidate_state, candidate_gap
    return state, gap


def _solve_fill_level(
    split_at_level: Callable[[float], tuple[float, float]], size: float
) -> float:
    """Solve for the tokens per unit of weight that reach ``size`` without oversampling any stratum.

    ``split_at_level`` returns the total tokens of saturated strata and the total weight of the rest.
    """
    level = 0.0
    while True:
        saturated_tokens, unsaturated_weight = split_at_level(level)
        if (
            not unsaturated_weight
            or (size - saturated_tokens) / unsaturated_weight <= level
        ):
            return level
        level = (size - saturated_tokens) / unsaturated_weight


def _rake(
    rows: DataFrame, widest: DataFrame, narrow: Mapping[str, pa.Table], size: float
) -> tuple[_RakingState, float]:
    """Fit a sample of ``size`` tokens. Each step runs one scan and rescales one narrow dimension."""

    def split_at_level(level: float) -> tuple[float, float]:
        saturation_predicate = f"n_tokens < {level}D * weight"
        aggregations = (
            f"sum(IF({saturation_predicate}, n_tokens, 0))",
            f"sum(IF({saturation_predicate}, 0, weight))",
        )
        return widest.selectExpr(*aggregations).first()

    strata, target_tokens, is_saturated = {}, {}, {}
    for name, margin in narrow.items():
        strata[name] = margin["stratum"].combine_chunks()
        target_tokens[name], is_saturated[name] = _compute_stratum_targets(margin, size)
    factors = {
        name: np.where(mask, _SATURATION_SCALE, 1)
        for name, mask in is_saturated.items()
    }
    state = _RakingState(_solve_fill_level(split_at_level, size), strata, factors)
    gaps = []
    schema = ", ".join(f"{name} array<double>" for name in narrow)

    for name in islice(cycle(narrow), _MAX_ITERATIONS * len(narrow)):
        state = replace(state, factors=dict(factors))
        partition_totals = rows.mapInArrow(state.totals, schema).toArrow()
        expected_tokens = {
            dim: np.sum(partition_totals[dim].to_pylist(), axis=0).reshape(-1, 2)
            for dim in narrow
        }
        abs_errors = (
            abs(target_tokens[dim] - expected_tokens[dim].sum(axis=1)).sum()
            for dim in narrow
        )
        gaps.append(float(max(abs_errors)) / size / 2)
        previous_pass_gap = (
            gaps[-len(narrow) - 1] if len(gaps) > 2 * len(narrow) else np.inf
        )
        if gaps[-1] < _TOLERANCE or gaps[-1] > _STALL_RATIO * previous_pass_gap:
            break
        corrected = factors[name] * _compute_correction_factors(
            target_tokens[name], *expected_tokens[name].T
        )
        factors[name] = np.where(
            is_saturated[name],
            _SATURATION_SCALE,
            corrected.clip(1 / _SATURATION_SCALE, _SATURATION_SCALE),
        )
    return state, gaps[-1] if gaps else 0.0


def _compute_stratum_targets(
    margin: pa.Table, size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target token count for each stratum and a mask of the saturated strata."""
    weight = margin["weight"].to_numpy()
    available = margin["n_tokens"].to_numpy()

    def split_at_level(level: float) -> tuple[float, float]:
        is_saturated = available < level * weight
        return available[is_saturated].sum(), weight[~is_saturated].sum()

    uncapped_targets = _solve_fill_level(split_at_level, size) * weight
    return np.minimum(available, uncapped_targets), available <= uncapped_targets * (
        1 + 1e-12
    )


def _compute_correction_factors(
    target_tokens: np.ndarray, unsaturated: np.ndarray, saturated: np.ndarray
) -> np.ndarray:
    """Return target-to-expected token ratios, excluding saturated cells that cannot change."""
    fixed = np.where((unsaturated > 0) & (saturated < target_tokens), saturated, 0)
    adjustable = unsaturated + (saturated - fixed)
    return np.divide(
        target_tokens - fixed,
        adjustable,
        out=np.ones_like(adjustable),
        where=adjustable > 0,
    )


def _sum_tokens_by_stratum(
    cells: DataFrame, stratum_column: str, token_expr: str = "n_tokens"
) -> DataFrame:
    return cells.groupBy(F.col(stratum_column).alias("stratum")).agg(
        F.expr(f"sum({token_expr}) AS n_tokens")
    )
