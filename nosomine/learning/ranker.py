"""Score the credibility of mined findings with a model trained on confirmed findings."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.evidence import FINDING_KEYS
from nosomine.operators.joins import join_lookup
from nosomine.operators.name_search import confirm_findings
from nosomine.storage import materialize

FEATURES = {
    "support": "ln(n_papers)",
    "mentions_per_paper": "ln(n_mentions / n_papers)",
    "share_of_gene": "n_papers / gene_papers",
    "share_of_disease": "n_papers / disease_papers",
    "gene_literature": "ln(gene_papers)",
    "disease_literature": "ln(disease_papers)",
    "best_link": "log1p(greatest(best_rank, 0))",
    "name_words": "size(split(disease, ' '))",
    "confirmed_elsewhere": "ln((others_confirmed + 0.5) / (others - others_confirmed + 1.5))",
}

# Floating-point sums across partitions vary slightly between runs; round for reproducibility.
_WEIGHT_DECIMALS = 6


def build_labelled_features(
    evidence: DataFrame, names: DataFrame, threshold: int
) -> DataFrame:
    """Return each finding with ``is_confirmed``, ``is_held_out`` and the ``FEATURES`` columns.

    Genes whose id ends in 0 or 5 are held out. To prevent label leakage, the only feature derived
    from curated names counts just the other training genes, excluding own and held-out labels.
    """
    metric_cols = (
        "n_papers",
        "n_mentions",
        "best_rank",
        "gene_papers",
        "disease_papers",
    )
    evidence = materialize(evidence.select(*FINDING_KEYS, *metric_cols))
    confirmed = confirm_findings(evidence.select(*FINDING_KEYS), names, threshold)
    confirmed = confirmed.selectExpr(*FINDING_KEYS, "true AS is_confirmed").distinct()
    labelled = materialize(
        evidence.join(confirmed, FINDING_KEYS, "left")
        .fillna(False)
        .selectExpr("*", "right(gene_id, 1) IN ('0', '5') AS is_held_out")
    )
    disease_stats = materialize(
        labelled.groupBy("disease").agg(
            F.expr("count_if(NOT is_held_out) AS n_trained"),
            F.expr("count_if(NOT is_held_out AND is_confirmed) AS n_confirmed"),
        )
    )
    feature_exprs = (f"{formula} AS {name}" for name, formula in FEATURES.items())
    return (
        join_lookup(labelled, disease_stats, ["disease"])
        .selectExpr(
            "*",
            "n_trained - int(NOT is_held_out) AS others",
            "n_confirmed - int(NOT is_held_out AND is_confirmed) AS others_confirmed",
        )
        .selectExpr(*FINDING_KEYS, "is_confirmed", "is_held_out", *feature_exprs)
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on ``is_confirmed`` and return its ``intercept`` and weights."""
    ((n_positive, n_negative),) = examples.selectExpr(
        "count_if(is_confirmed)", "count_if(NOT is_confirmed)"
    ).collect()
    if not (n_positive and n_negative):
        return {
            "intercept": math.log((n_positive + 1) / (n_negative + 1)),
            **dict.fromkeys(FEATURES, 0.0),
        }
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    training = vectors.selectExpr("features", "double(is_confirmed) AS label")
    model = LogisticRegression(maxIter=15, regParam=1e-3).fit(training)
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray())),
    }
    return {
        name: round(float(weight), _WEIGHT_DECIMALS) for name, weight in weights.items()
    }


def add_probability(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add each finding's predicted ``probability`` of being confirmed."""
    terms = " + ".join(f"{weights[name]}D * {name}" for name in FEATURES)
    log_odds = f"{weights['intercept']}D + {terms}"
    return examples.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")


def area_under_curve(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    if scored.select("is_confirmed").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(
        scored.selectExpr("probability", "double(is_confirmed) AS label")
    )
