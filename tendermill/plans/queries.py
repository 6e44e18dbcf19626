"""Entry points that run the scoring job and the daily refresh from a directory of source tables.

The source tables are never modified: each run works on copies under ``target``, which defaults to a new directory
in the session's checkpoint directory.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tendermill.ingestion.batching import backlog_batch_size
from tendermill.ingestion.loading import bootstrap_stored_tables
from tendermill.plans.daily import (
    Layout,
    build_warehouse,
    ingest_and_build,
    run_daily_refresh,
)
from tendermill.plans.run_log import RunLog
from tendermill.plans.scoring_run import ScoringRun, publish_pins, run_scoring
from tendermill.scoring.competition import BID_COUNT_COLUMN
from tendermill.scoring.opportunities import LOOKBACK_DAYS
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import create_output_folder
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import STORED_TABLES
from tendermill.warehouse.catalog import CatalogSchema
from tendermill.warehouse.models import Warehouse


def _scoring_run(
    spark: SparkSession, data_dir: str, target: str | None, **options
) -> ScoringRun:
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "scoring")
    RunLog(spark, target).adopt(dataset.read("run_status"))
    lots = Warehouse(spark, dataset.read).lots_without_winners()
    if not dataset.has_column("lots", BID_COUNT_COLUMN):
        lots = lots.drop(BID_COUNT_COLUMN)
    return run_scoring(lots, f"{target}/model", target, **options)


def opportunity_scoring_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    retrain: bool = False,
) -> DataFrame:
    """Score the IT lots, publish the results, log the run and return the live opportunities."""
    return _scoring_run(
        spark, data_dir, target, lookback_days=lookback_days, retrain=retrain
    ).opportunities


def scoring_run_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run scoring and return a single-row summary with counts, total expected value and the top opportunity."""
    return _scoring_run(spark, data_dir, target).summary


def publish_pin_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model_location: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Publish and return the table of scored prior information notices (PINs) that serves the PIN reports."""
    lots = Warehouse.over(spark, data_dir).lots_without_winners()
    target = target or create_output_folder(spark, "pins")
    return publish_pins(lots, model_location or f"{target}/model", target, retrain)


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Register the stored tables and models in a catalog schema (a new one by default), then ingest and rebuild.

    Returns each table's statistics before and after the rebuild, as seen from another session.
    """
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "named")
    layout = Layout(target)
    schema = schema or f"procurement_{uuid4().hex}"
    cpv_codes = dataset.read("cpv_codes")
    prior_scores = dataset.read("prior_scores")
    bootstrap_stored_tables(
        spark,
        {name: dataset.read(name, missing_ok=True) for name in STORED_TABLES},
        layout.stored,
    )
    build_warehouse(cpv_codes, target, first_scores=prior_scores, schema=schema)
    catalog_schema = CatalogSchema(spark, schema, layout.schema)
    stats_before = catalog_schema.contents(
        "table_name", "materialized", "rows AS rows_before"
    )

    landing = Landing(spark, packed=dataset.read("notice_files"))
    ingest_and_build(
        cpv_codes, landing, target, prior_scores, backlog_batch_size(spark), schema
    )
    return stats_before.join(
        catalog_schema.contents("table_name", "rows AS rows_after", "value_eur"),
        "table_name",
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily pipeline with the source tables as the previous day's state and return the live opportunities."""
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "daily")
    layout = Layout(target)
    bootstrap_stored_tables(
        spark,
        {name: dataset.read(name, missing_ok=True) for name in STORED_TABLES},
        layout.stored,
    )
    RunLog(spark, layout.scores).adopt(dataset.read("run_status"))
    run = run_daily_refresh(
        dataset.read("edition_packages"),
        dataset.read("cpv_codes"),
        Landing(spark, f"{target}/landing", packed=dataset.read("notice_files")),
        target,
        model_location=f"{target}/model",
        first_scores=dataset.read("prior_scores"),
        batch_size=backlog_batch_size(spark),
    )
    return run.opportunities
