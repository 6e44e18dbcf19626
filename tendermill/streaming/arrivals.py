"""Record-level streaming jobs: notice upserts, priority alerts and lot scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tendermill.operators.joins import anti_join_small_batch
from tendermill.scoring.affinity import with_affinity
from tendermill.scoring.competition import CompetitionModel
from tendermill.scoring.features import it_lots
from tendermill.scoring.opportunities import (
    ACTIVE_NOTICE_TYPES,
    SCORE_COLUMNS,
    is_priority,
    with_scores,
)
from tendermill.sources.folders import materialized
from tendermill.sources.schemas import DATE, NUMBER, TEXT, columns
from tendermill.sources.tables import BatchTables
from tendermill.streaming.runner import run_available_now, drain_in_batches
from tendermill.vocabulary import ANNOUNCEMENT, LOT_KEY
from tendermill.warehouse import bronze
from tendermill.warehouse.silver import LotContext
from tendermill.warehouse.upkeep import CurrentNotices

ALERT_SCHEMA = columns(
    notice_publication_id=TEXT,
    lot_id=TEXT,
    buyer_org_ref=TEXT,
    buyer_name=TEXT,
    buyer_country_code=TEXT,
    issue_date=DATE,
    affinity_score=NUMBER,
)


def current_notices(notices: DataFrame, target: str) -> DataFrame:
    """Upsert the latest version of each notice from a stream in which versions may arrive out of order."""
    table = CurrentNotices(notices.sparkSession, f"{target}/notices")
    drain_in_batches(
        bronze.clean_notices(notices),
        target,
        lambda batch_df, _label: table.merge(batch_df, settle_ties=True),
    )
    return table.read()


def _enrich_it_lots(
    lots: DataFrame, context: LotContext, affinity: DataFrame
) -> DataFrame:
    """Return the IT lots that match a notice in the context, enriched with buyer affinity."""
    enriched_df = context.enrich(bronze.clean_lots(lots)).filter(
        col("notice_type").isNotNull()
    )
    return with_affinity(it_lots(enriched_df), affinity)


def stream_priority_alerts(
    lots: DataFrame, context: LotContext, affinity: DataFrame, target: str
) -> DataFrame:
    """Append one alert per high-priority announced IT lot, deduplicating repeated deliveries."""
    alert_tables = BatchTables(lots.sparkSession, target, {"alerts": ALERT_SCHEMA})
    announcement_context = context.prepared_for(col("notice_type") == ANNOUNCEMENT)
    priority_df = (
        _enrich_it_lots(lots, announcement_context, affinity)
        .filter(is_priority())
        .select(*ALERT_SCHEMA.names)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with materialized(batch_df.distinct(), "batch") as candidates_df:
            new_alerts_df = anti_join_small_batch(
                candidates_df, alert_tables.read("alerts"), LOT_KEY, match_nulls=True
            )
            alert_tables.append({"alerts": new_alerts_df}, once=label)

    drain_in_batches(priority_df, target, process_batch)
    return alert_tables.read("alerts")


def score_lots(
    lots: DataFrame,
    context: LotContext,
    affinity: DataFrame,
    model_location: str,
    target: str,
) -> DataFrame:
    """Append scores for incoming IT lots of tenders and announcements, using the saved model without retraining."""
    spark = lots.sparkSession
    scores_path = f"{target}/scores"
    model = CompetitionModel.load(spark, model_location)
    active_context = context.prepared_for(col("notice_type").isin(*ACTIVE_NOTICE_TYPES))
    scored_df = with_scores(
        _enrich_it_lots(lots, active_context, affinity), model
    ).select(*SCORE_COLUMNS)
    run_available_now(
        scored_df.writeStream.format("parquet").option("path", scores_path), target
    )
    return spark.read.schema(scored_df.schema).parquet(scores_path)
