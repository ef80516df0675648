"""Test the quality and toxicity classifiers on held-out labels and synthetic junk and insults."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nosomine.llm import queries
from nosomine.llm.boosting import Calibration, Trees
from nosomine.llm.labelled import build_training_sample
from nosomine.llm.quality import Ftrl, QualityModel, hashed_features
from nosomine.llm.toxicity import ToxicityModel
from nosomine.llm.toxicity_features import FEATURES, Lexicon
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
)

LEXICON = Lexicon(("idiot",), np.empty(0, np.int64), np.empty(0))


def make_labeled_df(spark, examples):
    rows = [(key, *example) for key, example in enumerate(examples)]
    return spark.createDataFrame(rows, "key long, text string, label int")


def scores(spark, model, texts):
    return [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]


def extract_features(*texts):
    return [
        dict(zip(FEATURES, row, strict=True))
        for row in LEXICON.features(pa.array(texts))
    ]


def test_training_sample_limits_rows_and_handles_conflicting_or_invalid_labels(spark):
    texts = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    votes = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(votes, "doc_id long, good int")
    assert dict(build_training_sample(texts, labels, "good").drop("key").collect()) == {
        0: "",
        1: "a",
    }
    assert build_training_sample(texts, labels, "good", max_rows=1).count() == 1


def test_single_ftrl_step_matches_expected_weights():
    learner = Ftrl(bits=2, alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    example = np.array([0, 1]), np.array([1.0, 0.1]), 1
    weights = learner.weights(learner.learn(learner.start(), [example]))
    assert weights == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0, 0])


def test_single_shard_matches_reference_ftrl(spark):
    learner = Ftrl(bits=10, epochs=2, n_shards=1)
    examples = [
        (prose(n, 12).replace(" ", "|" * (n % 2) + " "), n % 2) for n in range(30)
    ]
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def get_weight(i):
        if abs(z[i]) <= learner.l1:
            return 0
        denominator = (
            learner.beta + grad_sq_sum[i] ** 0.5
        ) / learner.alpha + learner.l2
        return -(z[i] - math.copysign(learner.l1, z[i])) / denominator

    for text, label in examples * learner.epochs:
        row = dict(
            zip(
                *(array.tolist() for array in hashed_features(pa.array([text]), 10)[1:])
            )
        )
        probability = 1 / (
            1 + math.exp(-sum(get_weight(i) * x for i, x in row.items()))
        )
        for i, x in row.items():
            gradient = (probability - label) * x
            sigma = (
                (grad_sq_sum[i] + gradient**2) ** 0.5 - grad_sq_sum[i] ** 0.5
            ) / learner.alpha
            z[i] += gradient - sigma * get_weight(i)
            grad_sq_sum[i] += gradient**2
    model = QualityModel.fit(make_labeled_df(spark, examples), learner)
    assert model.weights == pytest.approx(
        [get_weight(i) for i in range(1024)], abs=1e-4
    )


def test_weights_are_independent_of_partitioning_and_batch_size(spark):
    examples = [
        (prose(n, 40).replace(" ", "|" * (n % 2) + " "), n % 2) for n in range(200)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    samples = make_labeled_df(spark, examples), make_labeled_df(
        session, examples
    ).repartition(9)
    first, second = (
        QualityModel.fit(sample, Ftrl(bits=14)).weights for sample in samples
    )
    assert first.any() and (first == second).all()


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["you", "idiot idiot", "", "idiot a", "*", "aaa", prose(1)]
    rows, features, values = hashed_features(pa.array(texts), 20)
    for i, text in enumerate(texts):
        _, expected_features, expected_values = hashed_features(pa.array([text]), 20)
        assert features[rows == i].tolist() == expected_features.tolist()
        assert values[rows == i].tolist() == expected_values.tolist()
        assert np.linalg.norm(expected_values) == pytest.approx(1)
        assert extract_features(*texts)[i] == extract_features(text)[0]


def test_sharded_quality_model_detects_junk_including_at_end_of_text(spark):
    def make_junk(seed, count):
        return prose(seed, count).replace(" ", " | ")

    padding = " " * 150_000
    examples = [((make_junk, prose)[n % 2](n, 80) + padding, n % 2) for n in range(120)]
    sample = make_labeled_df(spark, examples)
    texts = [
        prose("new", 80),
        make_junk("new", 80),
        f"{prose('new', 3000)} {make_junk('new', 9000)}",
    ]
    clean_score, junk_score, mixed_score = scores(
        spark, QualityModel.fit(sample), texts
    )
    assert clean_score > 0.9 and max(junk_score, mixed_score) < 0.3


def test_toxicity_features_match_expected_values():
    near, far, obfuscated = extract_features(
        "You IDIOT!", "You a b c d idiot", "Sooo id1ot, s*it"
    )
    assert (near["insults"], near["addressed"], near["insults_density"]) == (1, 1, 0.5)
    assert (near["capitals"], near["outcries"], near["disguises"]) == (0.6, 0.1, 0)
    assert (far["insults"], far["addressed"]) == (1, 0)
    assert (
        obfuscated["insults"],
        obfuscated["disguises"],
        obfuscated["stretches"],
    ) == (1, 1 / 8, 1 / 16)


def test_toxicity_model_generalizes_to_inflected_insults(spark):
    def make_toxic_text(seed, suffix):
        return f"{prose(seed, 30)} zorgul{suffix} {prose(-seed, 30)} zorgul{suffix}"

    examples = [(make_toxic_text(n, "aeiou"[n % 3]), 1) for n in range(70)]
    examples += [(prose(n), 0) for n in range(300)]
    model = ToxicityModel.fit(make_labeled_df(spark, examples), insults=(), n_trees=3)
    long_text = prose(1003, 50_000) + " zorgula" * 12
    unseen = [
        make_toxic_text(1000, "ish"),
        make_toxic_text(1001, "a").upper(),
        long_text,
        prose(1002),
    ]
    assert scores(spark, model, unseen) == [1, 1, 1, 0]
    calibration = model.calibration
    assert sorted(calibration.chances) == list(calibration.chances)

    source = make_edge_case_documents(spark)
    assert {
        row.score
        for row in assert_input_preserved(model.score(source), source, "score")
    } == {0}
    assert model.score(source.limit(0)).collect() == []


def test_lexicon_learns_all_toxic_terms_and_scores_match_tree_traversal(spark):
    toxic_terms = [f"{number}x" for number in range(100_000, 220_000)]
    examples = [(" ".join(toxic_terms), 1)] * 4 + [(prose(n), 0) for n in range(8)]
    model = ToxicityModel.fit(make_labeled_df(spark, examples), insults=(), n_trees=2)
    texts = [" ".join(toxic_terms), " ".join(toxic_terms[:9]), prose(99)]
    rows = model.lexicon.features(pa.array(texts))
    assert rows[:, FEATURES.index("weak")].tolist() == [len(toxic_terms), 9, 0]

    def predict_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    def predict_margin(ensemble, row):
        return sum(predict_tree(row, *tree) for tree in zip(*ensemble))

    medians = [
        np.median([predict_margin(ensemble, row) for ensemble in model.ensembles])
        for row in rows
    ]
    assert scores(spark, model, texts) == pytest.approx(
        np.interp(medians, *model.calibration)
    )


def test_boosted_trees_match_exhaustive_split_search():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 9, (150, 4)).astype(float)
    labels = (rows[:, 0] * rows[:, 2] + rng.normal(0, 9, len(rows)) > 16).astype(int)
    margins = np.zeros(len(rows))

    def get_grad_stats(idx):
        probabilities = 1 / (1 + np.exp(-margins[idx]))
        return (labels[idx] - probabilities).sum(), (
            probabilities * (1 - probabilities)
        ).sum() + 1

    def score_split(nodes):
        return round(
            sum(neg_grad**2 / hess for neg_grad, hess in map(get_grad_stats, nodes)), 9
        )

    def grow_tree(idx, depth):
        masks = (column[idx] <= value for column in rows.T for value in range(9))
        splits = [
            (idx[mask], idx[~mask]) for mask in masks if 7 <= mask.sum() <= len(idx) - 7
        ]
        nodes = max([(idx,), *splits], key=score_split)
        return (
            nodes
            if depth == 1
            else [leaf for node in nodes for leaf in grow_tree(node, depth - 1)]
        )

    for _ in range(5):
        for leaf in grow_tree(np.arange(len(rows)), 3):
            margins[leaf] += 0.1 * np.divide(*get_grad_stats(leaf))
    trees = Trees.fit(rows, labels, n_trees=5, depth=3, min_leaf=7)
    assert trees.margins(rows) == pytest.approx(margins)


def test_calibration_matches_isotonic_regression_formula():
    rng = np.random.default_rng(0)
    margins = rng.permutation(400).astype(float)
    labels = (rng.random(400) < margins / 400).astype(int)
    bin_means = labels[np.argsort(margins)].reshape(20, 20).mean(axis=1)
    expected = [
        max(
            min(bin_means[start : end + 1].mean() for end in range(n, 20))
            for start in range(n + 1)
        )
        for n in range(20)
    ]
    assert sorted(bin_means) != list(bin_means)
    assert Calibration.fit(margins, labels)(np.arange(20) * 20 + 10) == pytest.approx(
        expected
    )
    assert set(Calibration.fit(0 * margins, labels)(margins - 1)) == {labels.mean()}


def test_toxicity_model_fits_with_one_example_per_class(spark):
    model = ToxicityModel.fit(
        make_labeled_df(spark, [("idiot", 1), ("", 0)]), n_trees=2
    )
    assert all(0 <= score <= 1 for score in scores(spark, model, ["idiot", None]))


def test_quality_model_scores_edge_case_rows(spark):
    model = QualityModel.fit(make_labeled_df(spark, [(prose(1), 1), ("", 0)]))
    source = make_edge_case_documents(spark)
    actual = {
        row.text: row.score
        for row in assert_input_preserved(model.score(source), source, "score")
    }
    assert actual[None] == actual[""] < 0.5 and all(
        0 <= score <= 1 for score in actual.values()
    )
    assert model.score(source.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("model", "examples", "wanted"),
    [(QualityModel, [], 0.5), (ToxicityModel, [], 0), (ToxicityModel, [("", 1)], 1)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, model, examples, wanted):
    assert (
        scores(spark, model.fit(make_labeled_df(spark, examples)), [None, "idiot"])
        == [wanted] * 2
    )


@pytest.mark.parametrize(
    ("job", "label", "fold", "n_folds", "threshold"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.3),
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, corpus, tmp_path, job, label, fold, n_folds, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(corpus, "labels")
    }
    flipped = [
        (key, 1 - value if is_held_out(key) else value)
        for key, value in true_labels.items()
    ]
    labels = spark.createDataFrame(flipped, f"doc_id long, {label} int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")

    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == 1000
    for row in rows:
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= threshold,
        )
    for value, min_recall in (0, 0.9), (1, 0.8):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= min_recall * len(predictions) > 0
