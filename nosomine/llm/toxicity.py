"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the features is learned from the same labels as the trees. To avoid target
leakage, each fold of the sample is featurized with a lexicon learned from the other folds.
Likewise, each ensemble is trained with one part of the sample held out, and the held-out margins
are used to calibrate (Zadrozny and Elkan 2002) the median margin of the ensembles.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import run_offsets
from nosomine.llm.boosting import Calibration, Trees
from nosomine.llm.frames import (
    release_memory,
    store,
    sanitize_text,
    with_computed_columns,
)
from nosomine.llm.labelled import count_shards, group_by_shard
from nosomine.llm.toxicity_features import (
    COMMON_INSULTS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    NormalizedTexts,
)
from nosomine.llm.words import MEGABYTE, iter_chunks, list_array

_N_FOLDS = 5
_N_ENSEMBLES = 3

# The z-score for the Wilson lower bound on a term's proportion of toxic texts.
_WILSON_Z = 2.0

_ENSEMBLE_SCHEMA = """part int, features array<array<long>>, thresholds array<array<double>>,
    leaves array<array<double>>, margins array<double>, labels array<long>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a lexicon, tree ``ensembles`` and a margin calibration.

    A model trained on a single class or an empty sample has no trees and predicts ``base_rate``.
    """

    lexicon: Lexicon
    ensembles: Sequence[Trees]
    calibration: Calibration | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        insults: tuple[str, ...] = COMMON_INSULTS,
        n_trees: int = 20,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Fit on the output of ``build_training_sample``, whose row limit also bounds the lexicon.

        Term counting and feature extraction are distributed. Each ensemble is then trained in a
        single task, which holds the sample's features but none of its texts.

        Args:
            insults: Words to include in the lexicon regardless of the labels.
        """
        sample = sample.withColumn("fold", F.pmod("key", F.lit(_N_FOLDS)))
        terms, strengths = _learn_terms(sample)
        *held_out_lexicons, lexicon = (
            Lexicon(insults, terms, column) for column in strengths
        )
        (base_rate,) = sample.selectExpr("coalesce(avg(label), 0D)").first()
        if base_rate in (0, 1):
            return cls(lexicon, (), None, base_rate)

        fold_features = (
            _extract_features(sample.filter(F.col("fold") == fold), fold_lexicon)
            for fold, fold_lexicon in enumerate(held_out_lexicons)
        )
        ensemble_table = (
            store(reduce(DataFrame.union, fold_features))
            .selectExpr("*", f"explode(sequence(0, {_N_ENSEMBLES - 1})) AS part")
            .repartitionById(_N_ENSEMBLES, "part")
            .groupBy("part")
            .applyInArrow(
                lambda examples: _train_ensemble(examples, n_trees, depth),
                _ENSEMBLE_SCHEMA,
            )
            .toArrow()
            .sort_by("part")
        )
        ensemble_params = ensemble_table.select(Trees._fields).to_pylist()
        ensembles = [
            Trees(*map(np.array, params.values())) for params in ensemble_params
        ]
        held_out = (
            np.concatenate(ensemble_table[name].to_numpy())
            for name in ("margins", "labels")
        )
        return cls(lexicon, ensembles, Calibration.fit(*held_out), base_rate)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given only the full text, without a shuffle.

        Null and empty texts are scored with all-zero features, and identical texts get identical
        scores.
        """
        if self.calibration is None:
            return documents.withColumn("score", F.lit(self.base_rate))
        compute_scores = partial(
            _score_batch, self.lexicon, self.ensembles, self.calibration
        )
        return with_computed_columns(
            documents, sanitize_text(text_column), "score double", compute_scores
        )


def _score_batch(
    lexicon: Lexicon,
    ensembles: Sequence[Trees],
    calibration: Calibration,
    batch: pa.Array,
) -> Iterator[list[np.ndarray]]:
    for features in map(lexicon.features, iter_chunks(batch)):
        yield [
            calibration(
                np.median([trees.margins(features) for trees in ensembles], axis=0)
            )
        ]


def _extract_features(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the ``key``, ``label`` and ``features`` of each text."""

    def featurize_batch(batch: pa.Array) -> Iterator[list]:
        for matrix in map(lexicon.features, iter_chunks(batch)):
            yield [
                list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
            ]

    features_df = with_computed_columns(
        sample, sanitize_text("text"), "features array<double>", featurize_batch
    )
    return features_df.select("key", "label", "features")


def _train_ensemble(examples: pa.Table, n_trees: int, depth: int) -> pa.Table:
    """Train with one part held out, and return the trees with that part's margins and labels."""
    # Sort by label so that the round-robin split is stratified.
    examples = examples.sort_by([("label", "ascending"), ("key", "ascending")])
    part = examples["part"][0].as_py()
    labels = examples["label"].to_numpy()
    is_train = np.arange(len(labels)) % _N_ENSEMBLES != part
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    min_leaf = math.isqrt(len(labels)) * 2 // 3 + 1
    trees = Trees.fit(features[is_train], labels[is_train], n_trees, depth, min_leaf)
    held_out = {
        "margins": trees.margins(features[~is_train]),
        "labels": np.int64(labels[~is_train]),
    }
    return pa.table(
        {"part": np.int32([part])}
        | {name: [values.tolist()] for name, values in trees._asdict().items()}
        | {name: [values] for name, values in held_out.items()}
    )


def _learn_terms(sample: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return toxic terms and their strengths with each fold held out, then on the full sample.

    A term's strength is the Wilson lower bound on the toxic proportion of texts containing it.
    """

    def build_strength_sql(held_out_fold: int) -> str:
        toxic, n = (
            f"sum(if(fold = {held_out_fold}, 0D, {name}))"
            for name in ("n_toxic", "n_texts")
        )
        error_term = f"{_WILSON_Z}D * sqrt({toxic} * ({n} - {toxic}) / greatest({n}, 1) + {_WILSON_Z**2 / 4}D)"
        return (
            f"({toxic} + {_WILSON_Z**2 / 2}D - {error_term}) / ({n} + {_WILSON_Z**2}D)"
        )

    strength_columns = [f"without_{fold}" for fold in range(_N_FOLDS + 1)]
    n_shards = _N_FOLDS * (count_shards(sample) // _N_FOLDS + 1)
    table = (
        group_by_shard(sample, n_shards)
        .applyInArrow(_count_terms, "term long, n_toxic int, n_texts int, fold long")
        .groupBy("term")
        .agg(
            *(
                F.expr(build_strength_sql(fold)).alias(name)
                for fold, name in enumerate(strength_columns)
            )
        )
        .filter(F.greatest(*strength_columns) >= STRENGTH_THRESHOLDS[0])
        .toArrow()
    )
    return table["term"].to_numpy(), [
        table[name].to_numpy() for name in strength_columns
    ]


def _count_terms(shard: pa.Table) -> pa.Table:
    """Compute each term's document frequency in a shard, over toxic texts and over all texts."""
    release_memory()
    remaining_labels = shard["label"].to_numpy()
    partials = []
    for texts in iter_chunks(shard["text"].combine_chunks(), MEGABYTE // 2):
        normalized = NormalizedTexts(texts)
        labels, remaining_labels = np.split(remaining_labels, [len(texts)])
        terms = np.column_stack(normalized.terms).view(np.int64)
        terms_by_text = [
            np.sort(text_terms, axis=None)
            for text_terms in np.split(terms, normalized.words.offsets[1:-1])
        ]
        terms_by_text = [
            text_terms[run_offsets(text_terms)[:-1]] for text_terms in terms_by_text
        ]
        is_toxic = np.repeat(
            labels, [len(text_terms) for text_terms in terms_by_text]
        ).astype(np.int32)
        partials.append(
            _sum_by_term(
                np.concatenate(terms_by_text), is_toxic, np.ones_like(is_toxic)
            )
        )
        while len(partials) > 1 and (
            not len(remaining_labels) or 2 * len(partials[-1][0]) > len(partials[-2][0])
        ):
            partials.append(
                _sum_by_term(*map(np.concatenate, zip(partials.pop(), partials.pop())))
            )
    counts = pa.table(partials[0], ["term", "n_toxic", "n_texts"])
    return counts.append_column("fold", pa.repeat(shard["fold"][0], len(counts)))


def _sum_by_term(terms: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(terms)
    run_starts = run_offsets(terms[order])[:-1]
    sums = (
        np.add.reduceat(column[order], run_starts, dtype=np.int32) for column in counts
    )
    return [terms[order[run_starts]], *sums]
