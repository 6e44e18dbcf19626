"""Entry points for the streaming jobs, which read from a directory of source tables.

Each job streams one table, stops after processing all available data and returns the table it maintains. Rerunning
with the same ``target`` resumes from the checkpoint; by default the target is a new folder in the session's
checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tendermill.functions.paths import is_notice_file
from tendermill.ingestion.batching import backlog_batch_size
from tendermill.scoring.competition import CompetitionModel, train_and_save
from tendermill.scoring.opportunities import ItMarket
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import create_output_folder
from tendermill.streaming import arrivals, files, rollups
from tendermill.warehouse import bronze
from tendermill.warehouse.silver import LotContext


def _load_lot_context(dataset: Dataset) -> LotContext:
    return LotContext.of(
        bronze.clean_notices(dataset.read("notices")),
        dataset.read("organizations"),
        dataset.read("cpv_codes"),
    )


def _load_it_market(dataset: Dataset, context: LotContext) -> ItMarket:
    return ItMarket.of(context.enrich(bronze.clean_lots(dataset.read("lots"))))


def stream_notice_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Ingest notice files in micro-batches into four tables and a quarantine table, and return each file's outcome."""
    files_df = Dataset(spark, data_dir).stream("notice_files").filter(is_notice_file())
    target = target or create_output_folder(spark, "file-stream")
    return files.file_outcomes(
        files.ingest_packed_files(
            files_df, target, batch_size or backlog_batch_size(spark)
        )
    )


def stream_latest_notices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest version of each notice, even when versions arrive out of order."""
    notices = Dataset(spark, data_dir).stream("notices")
    return arrivals.current_notices(
        notices, target or create_output_folder(spark, "notice-stream")
    )


def stream_notice_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count distinct notices per publication day and type as they arrive."""
    notices = Dataset(spark, data_dir).stream("notices")
    return rollups.notice_volume(
        notices, target or create_output_folder(spark, "volume-stream")
    )


def stream_market_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the market KPIs incrementally as lots arrive."""
    dataset = Dataset(spark, data_dir)
    return rollups.market_kpis(
        dataset.stream("lots"),
        _load_lot_context(dataset),
        target or create_output_folder(spark, "kpi-stream"),
    )


def stream_priority_pins(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit one alert for each high-priority announced IT lot as it arrives."""
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "alert-stream")
    context = _load_lot_context(dataset)
    return arrivals.stream_priority_alerts(
        dataset.stream("lots"),
        context,
        _load_it_market(dataset, context).affinity,
        target,
    )


def stream_score_lots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model_location: str | None = None,
) -> DataFrame:
    """Score IT lots as they arrive. If no saved model exists, train and save one before starting the stream."""
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "score-stream")
    context = _load_lot_context(dataset)
    model_location = model_location or f"{target}/model"
    it_market = _load_it_market(dataset, context)
    if not CompetitionModel.is_saved(spark, model_location):
        train_and_save(it_market.lots, model_location)
    return arrivals.score_lots(
        dataset.stream("lots"), context, it_market.affinity, model_location, target
    )
