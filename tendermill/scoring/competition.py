"""A classifier that predicts an IT lot's competition level (bid count), trained on historical awards."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tendermill.functions.ordering import ascending, descending
from tendermill.operators.ranking import top_n
from tendermill.operators.sampling import stratified_split
from tendermill.scoring.features import log_value
from tendermill.scoring.learners import LABEL, LEARNERS, PROBABILITIES, TrainingData
from tendermill.sources.versions import VersionStore
from tendermill.vocabulary import (
    AWARD,
    LOT_KEY,
    LOW_COMPETITION_MAX_BIDS,
    MEDIUM_COMPETITION_MAX_BIDS,
)

log = logging.getLogger(__name__)

BID_COUNT_COLUMN = "nb_tenders_received"
LABELS = ("Low", "Medium", "High")
NUMERIC_FEATURES = ("log_value", "cpv_relevance", "affinity_score")
CATEGORICAL_FEATURES = (
    "cpv_division",
    "cpv_group",
    "buyer_country_code",
    "procurement_procedure",
    "buyer_legal_type",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Missing values are imputed as log_value 0, an outlier for a linear fit, so an indicator lets the learner
# model them separately.
_MISSING_VALUE_FLAG = "value_is_unknown"
_NUMERIC_INPUTS = (*NUMERIC_FEATURES, _MISSING_VALUE_FLAG)

MIN_TRAINING_EXAMPLES = 100
TEST_FRACTION = 0.2
SEED = 42


class InsufficientTrainingDataError(ValueError):
    """Raised when there are too few awards with a bid count to train the model."""


def _features() -> dict[str, Column]:
    """Return non-null feature expressions for IT lots enriched with buyer affinity."""
    numeric_features = {name: col(name) for name in NUMERIC_FEATURES} | {
        "log_value": coalesce(log_value(), lit(0.0))
    }
    return numeric_features | {
        name: coalesce(name, lit("UNKNOWN")) for name in CATEGORICAL_FEATURES
    }


def _feature_columns(features: dict[str, Column] | None = None) -> dict[str, Column]:
    """Map features to the pipeline's internal input columns.

    Categorical values are formatted as ``name=value`` because Spark ML rejects empty strings.
    """
    columns = features or {name: col(name) for name in FEATURES}
    columns = columns | {
        _MISSING_VALUE_FLAG: (columns["log_value"] == 0).cast("double")
    }
    categorical_columns = {
        name: concat_ws("=", lit(name), columns[name]) for name in CATEGORICAL_FEATURES
    }
    return {
        f"_{name}": column for name, column in (columns | categorical_columns).items()
    }


def build_training_examples(lots: DataFrame) -> DataFrame:
    """Return awarded IT lots with at least one bid, with their features and a ``label`` bucketed by bid count."""
    bid_count = col(BID_COUNT_COLUMN)
    low, medium, high = LABELS
    label = (
        when(bid_count <= LOW_COMPETITION_MAX_BIDS, low)
        .when(bid_count <= MEDIUM_COMPETITION_MAX_BIDS, medium)
        .otherwise(high)
    )
    awarded = lots.filter((col("notice_type") == AWARD) & (bid_count > 0))
    return awarded.withColumns({"label": label, **_features()}).select(
        *LOT_KEY, "label", *FEATURES
    )


def train_test_split(examples: DataFrame) -> DataFrame:
    """Assign ``TEST_FRACTION`` of the examples to the test split, stratified by label."""
    return stratified_split(
        examples, "label", TEST_FRACTION, SEED, derived=["affinity_score"]
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute each label's example count, plus per-label precision, recall, F1 and overall accuracy on the test split."""
    confusion = predictions.groupBy(
        col("label").alias("truth"), "predicted_label", "split"
    ).count()
    is_actual = col("truth") == col("label")
    is_predicted = col("predicted_label") == col("label")
    is_test = col("split") == "test"
    conditions = {
        "examples": is_actual,
        "support": is_test & is_actual,
        "predicted": is_test & is_predicted,
        "correct": is_test & is_actual & is_predicted,
    }
    by_label = confusion.withColumn("label", explode(lit(list(LABELS)))).groupBy(
        "label"
    )
    aggregations = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    counts = by_label.agg(*aggregations)
    global_window = Window.partitionBy()
    metrics = {
        "precision": try_divide("correct", "predicted"),
        "recall": try_divide("correct", "support"),
        "f1": try_divide(2 * col("correct"), col("predicted") + col("support")),
        "accuracy": try_divide(
            F.sum("correct").over(global_window), F.sum("support").over(global_window)
        ),
    }
    return counts.withColumns(metrics).fillna(0.0, list(metrics))


def _fit_pipeline(
    examples: DataFrame, learner: str, params: dict
) -> tuple[PipelineModel, dict[str, float]]:
    """Fit the string indexer and the classifier, and return the pipeline model and its feature importances."""
    label_index = (array_position(lit(list(LABELS)), col("label")) - 1).cast("double")
    train_df = examples.withColumns({**_feature_columns(), LABEL: label_index})
    train_df = train_df.withMetadata(
        LABEL, {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    )
    indexer = StringIndexer(
        inputCols=[f"_{name}" for name in CATEGORICAL_FEATURES],
        outputCols=[f"_{name}_code" for name in CATEGORICAL_FEATURES],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(train_df)

    # Reserve one extra index for categories not seen during training.
    cardinalities = {
        name: len(values) + 1
        for name, values in zip(indexer.getOutputCols(), indexer.labelsArray)
    }
    training_data = TrainingData(
        indexer.transform(train_df),
        [f"_{name}" for name in _NUMERIC_INPUTS],
        cardinalities,
        len(LABELS),
    )
    fit_result = LEARNERS[learner](training_data, params)
    importance = dict(zip((*_NUMERIC_INPUTS, *CATEGORICAL_FEATURES), fit_result.shares))
    importance["log_value"] += importance.pop(_MISSING_VALUE_FLAG)
    return PipelineModel([indexer, *fit_result.stages]), importance


@dataclass(frozen=True)
class Metrics:
    """Evaluation metrics recorded at training time. ``report`` holds the rows of :func:`classification_report`."""

    examples: int
    accuracy: float
    report: list[dict]
    importance: dict[str, float]


@dataclass(frozen=True)
class CompetitionModel:
    """A fitted classifier and its category indexer. A label's class index is its position in ``labels``."""

    stages: PipelineModel
    labels: tuple[str, ...] = LABELS
    metrics: Metrics | None = None

    @classmethod
    def train(
        cls, examples: DataFrame, learner: str = "logistic", **params
    ) -> CompetitionModel:
        """Fit on the 'train' rows from :func:`train_test_split` and evaluate on the 'test' rows.

        ``learner`` is 'logistic' or 'boosted'; ``params`` override its default Spark ML parameters.
        """
        count = examples.count()
        if count < MIN_TRAINING_EXAMPLES:
            raise InsufficientTrainingDataError(
                f"training needs {MIN_TRAINING_EXAMPLES} awarded IT lots with a bid count; found {count}"
            )
        stages, importance = _fit_pipeline(
            examples.filter(col("split") == "train"), learner, params
        )
        is_test = col("split") == "test"
        test_predictions = cls(stages).predict(examples.filter(is_test))
        evaluation_df = test_predictions.unionByName(
            examples.filter(~is_test), allowMissingColumns=True
        )
        by_label = {
            row.label: row.asDict()
            for row in classification_report(evaluation_df).collect()
        }
        report = [by_label[label] for label in LABELS]
        metrics = Metrics(count, report[0]["accuracy"], report, importance)
        log.info(
            "trained on %d examples, held-out accuracy %.3f", count, metrics.accuracy
        )
        return cls(stages, LABELS, metrics)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a new version. The previous version stays current until the new one is committed."""
        store = VersionStore(spark, location)
        version = store.next()
        self.stages.write().save((version / "stages").path)
        store.commit(version, labels=self.labels, metrics=asdict(self.metrics))

    @staticmethod
    def is_saved(spark: SparkSession, location: str) -> bool:
        return VersionStore(spark, location).current() is not None

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> CompetitionModel:
        """Load the latest model version from ``location``."""
        store = VersionStore(spark, location)
        version = store.current()
        if version is None:
            raise FileNotFoundError(
                f"no competition model has been saved at {location}"
            )
        metadata = store.details()
        stages = PipelineModel.load((version / "stages").path)
        return cls(stages, tuple(metadata["labels"]), Metrics(**metadata["metrics"]))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``p_low_competition`` to rows that already have the feature columns."""
        return self._apply(examples, _feature_columns())

    def predict_lots(self, lots: DataFrame) -> DataFrame:
        """Add the prediction columns to IT lots enriched with buyer affinity, leaving existing columns unchanged."""
        return self._apply(lots, _feature_columns(_features()))

    def feature_ranking(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by normalized importance, highest first."""
        importance_structs = [
            struct(lit(feature).alias("feature"), lit(importance).alias("importance"))
            for feature, importance in self.metrics.importance.items()
        ]
        features = spark.range(1, numPartitions=1).select(
            inline(array(*importance_structs))
        )
        return top_n(
            features,
            descending("importance") + ascending("feature"),
            len(importance_structs),
        )

    def _apply(self, df: DataFrame, input_columns: dict[str, Column]) -> DataFrame:
        scored = self.stages.transform(df.withColumns(input_columns))
        probabilities = col(PROBABILITIES)
        argmax_position = array_position(probabilities, array_max(probabilities)).cast(
            "int"
        )
        return scored.withColumn(PROBABILITIES, vector_to_array(probabilities)).select(
            *df.columns,
            element_at(lit(list(self.labels)), argmax_position).alias(
                "predicted_label"
            ),
            probabilities[self.labels.index("Low")].alias("p_low_competition"),
        )


def train_and_save(lots: DataFrame, location: str) -> CompetitionModel:
    """Train a model on the awards in ``lots`` and save it to ``location``."""
    model = CompetitionModel.train(train_test_split(build_training_examples(lots)))
    model.save(lots.sparkSession, location)
    return model


def load_or_train_model(
    lots: DataFrame, location: str, retrain: bool = False
) -> CompetitionModel:
    """Load the model from ``location``, or train and save one from ``lots`` if none exists or ``retrain`` is set."""
    if retrain or not CompetitionModel.is_saved(lots.sparkSession, location):
        return train_and_save(lots, location)
    return CompetitionModel.load(lots.sparkSession, location)
