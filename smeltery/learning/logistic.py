"""Training, scoring and evaluation of logistic regression on feature expressions and a boolean label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_METRIC_BINS = 1000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Binary classification metrics. `auc` is the area under the ROC curve. Undefined metrics are None."""

    rows: int
    auc: float | None
    mean_probability: float | None
    positive_share: float | None


def fit(
    examples: DataFrame, features: Sequence[Column], label_column: str, path: str
) -> LogisticRegressionModel:
    """Train a model and save it to the new directory `path`.

    One all-zero example per class is added as a prior, so training still succeeds with no history or
    only one class. The resulting model predicts probabilities near 0.5.
    """
    labelled_df = examples.select(
        F.array(*features).cast("array<double>"), F.col(label_column).cast("double")
    )
    prior_df = examples.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id"
    )
    training_df = (
        labelled_df.union(prior_df)
        .toDF("features", "label")
        .withColumn("features", array_to_vector("features"))
    )
    model = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
    ).fit(training_df)
    model.save(path)
    return model


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the positive-class probability as a native expression that stays within whole-stage codegen."""
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-margin))


def quality(
    predictions: DataFrame, probability_column: str, label_column: str
) -> EvaluationMetrics:
    """Evaluate predicted probabilities against the labels in one pass, using a fixed number of probability bins."""
    bins = sorted(
        predictions.groupBy(F.floor(F.col(probability_column) * _METRIC_BINS))
        .agg(
            F.count_if(label_column),
            F.count_if(~F.col(label_column)),
            F.sum(probability_column),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in bins:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    row_count = positives + negatives
    if not row_count:
        return EvaluationMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return EvaluationMetrics(
        row_count, auc, probability_sum / row_count, positives / row_count
    )
