"""Win probability and expected value of tenders and prior information notices (PINs)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from tendermill.functions.numbers import clamp, round_float_noise
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.ranking import first_per_key
from tendermill.scoring.affinity import buyer_affinity, with_affinity
from tendermill.scoring.competition import CompetitionModel
from tendermill.scoring.features import it_lots, latest_issue_date
from tendermill.sources.folders import materialize
from tendermill.vocabulary import ANNOUNCEMENT, LOT_KEY, TENDER

ACTIVE_NOTICE_TYPES = (TENDER, ANNOUNCEMENT)
LOOKBACK_DAYS = 90

# Weights for a lot's win probability, and for valuing a PIN without the model.
WIN_PROBABILITY_WEIGHTS = {
    "p_low_competition": 0.5,
    "affinity_score": 0.3,
    "cpv_relevance": 0.2,
}
PIN_WEIGHTS = {"affinity_score": 0.6, "cpv_relevance": 0.4}

# Minimum affinity and euro value for a PIN to be prioritized for early buyer outreach.
PRIORITY_MIN_AFFINITY = 0.6
PRIORITY_MIN_VALUE_EUR = 500_000

SCORE_COLUMNS = (
    *LOT_KEY,
    "notice_type",
    "value_eur",
    "cpv_relevance",
    "affinity_score",
    "p_low_competition",
    "p_win",
    "expected_value",
)
PIN_COLUMNS = (
    *LOT_KEY,
    "lot_name",
    "buyer_org_ref",
    "buyer_name",
    "buyer_country_code",
    "issue_date",
    "cpv_code",
    "product_line",
    "cpv_relevance",
    "lot_value_eur",
    "value_eur",
    "affinity_score",
    "pin_ev",
    "days_since_pin",
    "priority",
)
PUBLISHED_PIN_COLUMNS = (
    *(*LOT_KEY, "lot_name", "description", "notice_type", "issue_date"),
    *("buyer_name", "buyer_org_ref", "buyer_country_code", "buyer_legal_type"),
    *("lot_value_eur", "value_eur", "submission_deadline_date", "procurement_type"),
    *("cpv_code", "cpv_name", "cpv_division", "product_line", "cpv_relevance"),
    *(
        "affinity_score",
        "pin_ev",
        "days_since_pin",
        "priority",
        "p_low_competition",
        "p_win",
        "expected_value",
    ),
)


def _weighted_sum(weights: dict[str, float]) -> Column:
    return sum(weight * col(name) for name, weight in weights.items())


def is_priority() -> Column:
    return (round_float_noise(col("affinity_score")) >= PRIORITY_MIN_AFFINITY) & (
        col("value_eur") >= PRIORITY_MIN_VALUE_EUR
    )


def with_scores(lots: DataFrame, model: CompetitionModel) -> DataFrame:
    """Add ``p_low_competition``, ``p_win`` and ``expected_value`` to IT lots that have an ``affinity_score``.

    There is no history of our own wins and losses, so ``p_win`` is a weighted sum of three proxy signals.
    """
    scored = (
        model.predict_lots(lots)
        .drop("predicted_label")
        .withColumn("p_win", clamp(_weighted_sum(WIN_PROBABILITY_WEIGHTS), 0.0, 1.0))
    )
    return scored.withColumn(
        "expected_value", coalesce(col("value_eur") * col("p_win"), lit(0.0))
    )


def _deduplicate_valued_lots(lots: DataFrame) -> DataFrame:
    order = descending("value_eur") + ascending("cpv_code", "lot_name", "lot_value_eur")
    order += ascending("description", "submission_deadline_date", "procurement_type")
    return first_per_key(lots.filter(col("value_eur") > 0), LOT_KEY, order)


@dataclass(frozen=True)
class ItMarket:
    """IT lots and buyer affinity scores, the shared inputs of every scoring job."""

    it_lots: DataFrame
    affinity: DataFrame

    @classmethod
    def of(cls, lots_enriched: DataFrame) -> ItMarket:
        """Build and materialize both tables, since they are read repeatedly. Only PINs keep their description."""
        description = when(
            col("notice_type") == ANNOUNCEMENT, col("description")
        ).alias("description")
        lots = materialize(
            it_lots(lots_enriched, description, "submission_deadline_date", "cpv_name"),
            "it-lots",
        )
        return cls(lots, materialize(buyer_affinity(lots), "affinity"))

    @property
    def lots(self) -> DataFrame:
        """The IT lots with their ``affinity_score``."""
        return with_affinity(self.it_lots, self.affinity)

    def live_lots(self, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
        """Return deduplicated lots with a positive value from recent tenders and PINs."""
        is_recent = (
            datediff(latest_issue_date(self.it_lots), "issue_date") <= lookback_days
        )
        active_lots = self.it_lots.filter(
            col("notice_type").isin(*ACTIVE_NOTICE_TYPES) & is_recent
        )
        return with_affinity(_deduplicate_valued_lots(active_lots), self.affinity)

    def pins(self) -> DataFrame:
        """Return deduplicated PIN lots with a positive value, adding expected value, age and a priority flag."""
        pin_lots = _deduplicate_valued_lots(
            self.it_lots.filter(col("notice_type") == ANNOUNCEMENT)
        )
        return with_affinity(pin_lots, self.affinity).withColumns(
            {
                "pin_ev": col("value_eur") * _weighted_sum(PIN_WEIGHTS),
                "days_since_pin": datediff(
                    latest_issue_date(self.it_lots), "issue_date"
                ),
                "priority": is_priority(),
            }
        )

    def scored_pins(self, model: CompetitionModel) -> DataFrame:
        """Return :meth:`pins` in the published schema, with model scores and all columns used by reports."""
        return with_scores(self.pins(), model).select(*PUBLISHED_PIN_COLUMNS)
