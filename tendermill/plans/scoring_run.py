"""Scoring job: publishes opportunities, buyer affinity and prior information notices (PINs) from enriched lots."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from tendermill.functions.ordering import ascending_key
from tendermill.plans.run_log import FAILED, SKIPPED, SUCCESS, RunLog
from tendermill.scoring.competition import (
    BID_COUNT_COLUMN,
    Metrics,
    load_or_train_model,
)
from tendermill.scoring.opportunities import LOOKBACK_DAYS, ItMarket, with_scores
from tendermill.scoring.published import get_published_table
from tendermill.session import run_concurrently
from tendermill.sources.dataset import empty_df, single_row_df
from tendermill.sources.schemas import DATE, INTEGER, NUMBER, TEXT, columns
from tendermill.vocabulary import LOT_KEY

log = logging.getLogger(__name__)

TASK = "run_ml_scoring"
_SUCCESS_MESSAGE = "{opportunities:,} live lots, expected value €{total_expected_value:,.0f}; {pins:,} announced lots"

OPPORTUNITIES = columns(
    notice_publication_id=TEXT,
    lot_id=TEXT,
    lot_name=TEXT,
    buyer_name=TEXT,
    buyer_org_ref=TEXT,
    buyer_country_code=TEXT,
    cpv_division=TEXT,
    cpv_code=TEXT,
    product_line=TEXT,
    issue_date=DATE,
    value_eur=NUMBER,
    p_low_competition=NUMBER,
    affinity_score=NUMBER,
    cpv_relevance=NUMBER,
    p_win=NUMBER,
    expected_value=NUMBER,
)
SUMMARY = columns(
    status=TEXT,
    it_lots=INTEGER,
    countries=INTEGER,
    buyers=INTEGER,
    avg_affinity=NUMBER,
    opportunities=INTEGER,
    pins=INTEGER,
    total_expected_value=NUMBER,
    top_notice_publication_id=TEXT,
    top_lot_id=TEXT,
    top_expected_value=NUMBER,
)


@dataclass(frozen=True)
class ScoringRun:
    """Status and output tables of a run. If skipped, ``opportunities`` is empty and optional fields are ``None``."""

    status: str
    message: str
    summary: DataFrame
    opportunities: DataFrame
    buyer_affinity: DataFrame | None = None
    pins: DataFrame | None = None
    metrics: Metrics | None = None


def publish_pins(
    lots_enriched: DataFrame, model_location: str, target: str, retrain: bool = False
) -> DataFrame:
    """Overwrite only the scored PIN table under ``target``, as a full run would, and return it."""
    market = ItMarket.of(lots_enriched)
    pins = market.scored_pins(load_or_train_model(market.lots, model_location, retrain))
    return get_published_table(lots_enriched.sparkSession, target, "pins").replace(pins)


def _compute_summary_metrics(
    it_lots: DataFrame,
    opportunities: DataFrame,
    buyer_affinity: DataFrame,
    pins: DataFrame,
) -> dict:
    """Compute the run summary's column values using one single-row aggregate per table."""
    top_lot = min_by(
        struct(*LOT_KEY, "expected_value"),
        struct(-col("expected_value"), ascending_key(*LOT_KEY)),
    )
    aggregates = (
        it_lots.agg(
            count("*").alias("it_lots"),
            count_distinct("buyer_country_code").alias("countries"),
        ),
        buyer_affinity.agg(
            count("*").alias("buyers"), avg("affinity_score").alias("avg_affinity")
        ),
        pins.agg(count("*").alias("pins")),
        opportunities.agg(
            count("*").alias("opportunities"),
            coalesce(F.sum("expected_value"), lit(0.0)).alias("total_expected_value"),
            *(
                top_lot[name].alias(f"top_{name}")
                for name in (*LOT_KEY, "expected_value")
            ),
        ),
    )
    rows = run_concurrently(it_lots.sparkSession, DataFrame.first, aggregates)
    return {name: value for row in rows for name, value in row.asDict().items()}


def _score(
    lots_enriched: DataFrame,
    model_location: str,
    target: str | None,
    lookback_days: int,
    retrain: bool,
) -> ScoringRun:
    spark = lots_enriched.sparkSession
    if BID_COUNT_COLUMN not in lots_enriched.columns:
        message = f"The lots have no column {BID_COUNT_COLUMN}, so competition can't be modelled."
        return ScoringRun(
            SKIPPED,
            message,
            single_row_df(spark, SUMMARY, status=SKIPPED),
            empty_df(spark, OPPORTUNITIES),
        )

    market = ItMarket.of(lots_enriched)
    model = load_or_train_model(market.lots, model_location, retrain)
    tables = {
        "opportunities": with_scores(market.live_lots(lookback_days), model).select(
            *OPPORTUNITIES.names
        ),
        "buyer_affinity": market.affinity,
        "pins": market.scored_pins(model),
    }
    if target is not None:
        published_dfs = run_concurrently(
            spark,
            lambda name: get_published_table(spark, target, name).replace(tables[name]),
            tables,
        )
        tables = dict(zip(tables, published_dfs))

    summary_metrics = _compute_summary_metrics(market.it_lots, **tables)
    message = _SUCCESS_MESSAGE.format(**summary_metrics)
    summary = single_row_df(spark, SUMMARY, status=SUCCESS, **summary_metrics)
    return ScoringRun(SUCCESS, message, summary, **tables, metrics=model.metrics)


def run_scoring(
    lots_enriched: DataFrame,
    model_location: str,
    target: str,
    lookback_days: int = LOOKBACK_DAYS,
    retrain: bool = False,
    write: bool = True,
) -> ScoringRun:
    """Score the IT lots from the last ``lookback_days`` days and all PINs.

    Buyer affinity is recomputed on every run. The model at ``model_location`` is reused; it is trained only if it
    is missing or ``retrain`` is set. If ``write`` is set, the three tables under ``target`` are overwritten. The
    final status, including a failure, is appended to the run log under ``target``.
    """
    run_log = RunLog(lots_enriched.sparkSession, target)
    try:
        run = _score(
            lots_enriched,
            model_location,
            target if write else None,
            lookback_days,
            retrain,
        )
    except Exception as error:
        run_log.record(TASK, FAILED, f"{type(error).__name__}: {error}")
        raise
    run_log.record(TASK, run.status, run.message)
    log.info("scoring ended with %s: %s", run.status, run.message)
    return run
