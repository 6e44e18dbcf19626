"""Features, affinities, the competition model and its scores, computed from a folder of source tables.

``model_location`` is the model's storage path. It defaults to a new folder in the session's checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.scoring import affinity, competition, matching, opportunities
from tendermill.scoring.competition import CompetitionModel
from tendermill.scoring.opportunities import ItMarket
from tendermill.sources.folders import materialize, create_output_folder
from tendermill.vocabulary import LOT_KEY
from tendermill.warehouse.models import Warehouse


def _load_it_market(spark: SparkSession, data_dir: str) -> ItMarket:
    return ItMarket.of(Warehouse.over(spark, data_dir).lots_without_winners())


def pin_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive-value IT lots from PINs, with expected value, age and a priority flag for early outreach."""
    return _load_it_market(spark, data_dir).pins().select(*opportunities.PIN_COLUMNS)


def competition_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return awarded IT lots as training examples labelled low, medium or high competition."""
    return competition.build_training_examples(_load_it_market(spark, data_dir).lots)


def _load_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.train_test_split(competition_training_set(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to the train or test split, stratified by label."""
    return _load_split_examples(spark, data_dir).select(*LOT_KEY, "label", "split")


def train_competition_model(
    spark: SparkSession,
    data_dir: str,
    model_location: str | None = None,
    learner: str = "logistic",
    **hyperparams
) -> DataFrame:
    """Train the competition model, save it with its metrics, and return predictions for all examples."""
    examples = _load_split_examples(spark, data_dir)
    model = CompetitionModel.train(examples, learner, **hyperparams)
    model.save(spark, model_location or create_output_folder(spark, "model"))
    return model.predict(examples).select(
        *LOT_KEY, "label", "split", "predicted_label", "p_low_competition"
    )


def competition_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and report precision, recall and accuracy on the held-out awards, by true label."""
    examples = _load_split_examples(spark, data_dir)
    return competition.classification_report(
        CompetitionModel.train(examples).predict(examples)
    )


def competition_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and rank its features by importance."""
    return CompetitionModel.train(
        _load_split_examples(spark, data_dir)
    ).feature_ranking(spark)


def score_lots_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_location: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Score every IT lot with the saved model, training it first if it is missing or ``retrain`` is set."""
    lots = _load_it_market(spark, data_dir).lots
    location = model_location or create_output_folder(spark, "model")
    if retrain or not CompetitionModel.is_saved(spark, location):
        competition.train_and_save(lots, location)
    scored = opportunities.with_scores(lots, CompetitionModel.load(spark, location))
    return scored.select(*opportunities.SCORE_COLUMNS)


def supplier_match_scores(
    spark: SparkSession,
    data_dir: str,
    per_lot: int = 5,
    supplier: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Return the best-matching suppliers for each tender lot, scored from 0 to 100 based on past awards.

    If ``as_of`` (an ISO date) is given, lots that had closed by that date are excluded.
    """
    lots = Warehouse.over(spark, data_dir)["lots_enriched"]
    return matching.match_suppliers(
        lots, per_lot, supplier, as_of and date.fromisoformat(as_of)
    )
