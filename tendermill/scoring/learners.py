"""Multiclass learners that produce class probabilities and normalized feature importances."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Normalizer, OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tendermill.session import run_concurrently

# Learners read the class index from LABEL, and their fitted stages add the PROBABILITIES column.
LABEL, PROBABILITIES = "_label", "_probabilities"
_FEATURES_COLUMN = "_features"

LOGISTIC_DEFAULTS = {"maxIter": 100, "tol": 1e-3, "regParam": 1e-3}
BOOSTING_DEFAULTS = {
    "maxIter": 300,
    "maxDepth": 6,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": 42,
}
_NUMERIC_BINS = 32


@dataclass(frozen=True)
class TrainingData:
    """Training rows, numeric column names, indexed categorical columns with their cardinalities, and the class count."""

    rows: DataFrame
    numbers: list[str]
    categories: dict[str, int]
    labels: int


@dataclass(frozen=True)
class FitResult:
    """Fitted pipeline stages and raw feature importances, numeric columns first and then categorical columns."""

    stages: list[Transformer]
    gains: np.ndarray

    @property
    def shares(self) -> list[float]:
        return (self.gains / (self.gains.sum() or 1)).tolist()


def logistic(training_data: TrainingData, params: dict) -> FitResult:
    """Fit a multinomial logistic regression with one-hot encoded categories. Each pass costs one sparse product per row.

    A feature's importance is the variance it contributes to the class logits over the training data.
    """
    one_hot_columns = [f"{name}_flags" for name in training_data.categories]
    encoder = OneHotEncoder(
        inputCols=list(training_data.categories),
        outputCols=one_hot_columns,
        dropLast=False,
    ).fit(training_data.rows)
    assembler = VectorAssembler(
        inputCols=[*training_data.numbers, *one_hot_columns], outputCol=_FEATURES_COLUMN
    )
    features_df = assembler.transform(encoder.transform(training_data.rows))

    classifier = LogisticRegression(family="multinomial", **LOGISTIC_DEFAULTS | params)
    classifier.setFeaturesCol(_FEATURES_COLUMN).setLabelCol(LABEL)
    model = (
        classifier.setProbabilityCol(PROBABILITIES)
        .setRawPredictionCol("")
        .setPredictionCol("")
        .fit(features_df)
    )

    (moments,) = features_df.select(
        Summarizer.metrics("mean", "variance").summary(col(_FEATURES_COLUMN))
    ).first()
    coefficients = model.coefficientMatrix.toArray()
    offset = len(training_data.numbers)
    importances = list(
        (coefficients[:, :offset] ** 2).sum(axis=0) * moments.variance[:offset]
    )
    for cardinality in training_data.categories.values():
        effects = coefficients[:, offset : offset + cardinality]
        frequencies = moments.mean[offset : offset + cardinality]
        importances.append(
            (((effects.T - effects @ frequencies).T ** 2) @ frequencies).sum()
        )
        offset += cardinality
    return FitResult([encoder, assembler, model], np.array(importances))


def boosted(training_data: TrainingData, params: dict) -> FitResult:
    """Fit gradient-boosted trees, which capture feature interactions but need one pass over the data per tree level.

    Spark's GBTClassifier is binary only, so this trains one-vs-rest models and normalizes their probabilities to
    sum to 1. A feature's importance is the impurity reduction from its splits.
    """
    assembler = VectorAssembler(
        inputCols=[*training_data.numbers, *training_data.categories],
        outputCol=_FEATURES_COLUMN,
    )
    features_df = assembler.transform(training_data.rows)
    params = {
        **BOOSTING_DEFAULTS,
        "maxBins": max(_NUMERIC_BINS, *training_data.categories.values()),
        **params,
    }

    def fit_one_vs_rest(class_index: int) -> Transformer:
        classifier = GBTClassifier(
            featuresCol=_FEATURES_COLUMN, labelCol="_is_label", **params
        )
        classifier.setProbabilityCol(f"_no_yes_{class_index}").setRawPredictionCol(
            ""
        ).setPredictionCol("")
        return classifier.fit(
            features_df.withColumn(
                "_is_label", (col(LABEL) == class_index).cast("double")
            )
        )

    models = run_concurrently(
        features_df.sparkSession, fit_one_vs_rest, range(training_data.labels)
    )
    probability_stages = [
        VectorAssembler(
            inputCols=[model.getProbabilityCol() for model in models],
            outputCol="_no_yes",
        ),
        VectorSlicer(
            inputCol="_no_yes",
            indices=list(range(1, 2 * training_data.labels, 2)),
            outputCol="_yes",
        ),
        Normalizer(inputCol="_yes", p=1.0, outputCol=PROBABILITIES),
    ]
    return FitResult(
        [assembler, *models, *probability_stages],
        sum(model.featureImportances.toArray() for model in models),
    )


LEARNERS = {"logistic": logistic, "boosted": boosted}
