"""Entry points that run warehouse models, incremental updates and quality checks on a folder of source tables.

Jobs write their output under ``target``, which defaults to a new folder in the session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tendermill.ingestion import loading
from tendermill.ingestion.batching import backlog_batch_size
from tendermill.ingestion.queries import shred_notices
from tendermill.operators.joins import lookup_join
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import create_output_folder
from tendermill.sources.landing import Landing
from tendermill.vocabulary import NOTICE_ID
from tendermill.warehouse import bronze, identities, quality, silver, upkeep
from tendermill.warehouse.models import Warehouse


def clean_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored notices with parsed issue and publication dates."""
    return Warehouse.over(spark, data_dir)["clean_notices"]


def clean_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lots with a parsed deadline date and timestamp."""
    return Warehouse.over(spark, data_dir)["clean_lots"]


def latest_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each notice."""
    return silver.latest_notices(clean_notices(spark, data_dir))


def canonical_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate organizations to one record per notice and organization."""
    return silver.canonical_organizations(
        Warehouse.over(spark, data_dir)["organizations"]
    )


def lots_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the silver table of lots with their notice, buyer, winner, category and euro value."""
    return Warehouse.over(spark, data_dir, target).rebuild("lots_enriched")


def notices_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the silver table of current notices with their buyer and primary category."""
    return Warehouse.over(spark, data_dir, target).rebuild("notices_enriched")


def market_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the gold table of notice counts, lot counts and euro value per day and market segment."""
    return Warehouse.over(spark, data_dir, target).rebuild("market_kpis")


def open_it_lots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the gold table of tendered IT lots with their proxy score and any prior model scores."""
    return Warehouse.over(spark, data_dir, target).rebuild("open_it_lots")


def award_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize awards, buyer countries, euro value and CPV divisions per winner."""
    return Warehouse.over(spark, data_dir)["award_summary"]


def build_warehouse_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build all models layer by layer and return each model's row count and euro total."""
    return Warehouse.over(spark, data_dir, target).build().summary()


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness and not-null checks and return one result row per check."""
    return quality.run_checks(Dataset(spark, data_dir).read)


def offending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the quality checks, so they can be fixed."""
    return quality.find_failing_keys(Dataset(spark, data_dir).read)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations between notices, lots, criteria, organizations and categories."""
    return quality.check_foreign_keys(Dataset(spark, data_dir).read)


def organization_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organization name variant to an identity, matching on shared names and company ids."""
    return identities.organization_identities(
        Dataset(spark, data_dir).read("organizations")
    )


def apply_notice_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed notices into the current notices table and return it with each row's ``action``."""
    current_notices = upkeep.CurrentNotices(
        spark, target or create_output_folder(spark, "current-notices")
    )
    if not current_notices.changes.n_changes():
        current_notices.merge(clean_notices(spark, data_dir))
    actions = current_notices.merge(
        bronze.clean_notices(shred_notices(spark, data_dir).drop("path"))
    )
    return lookup_join(current_notices.read(), actions, [NOTICE_ID]).fillna(
        {"action": "unchanged"}
    )


def refresh_market_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the KPIs, ingest the pending files, and recompute only the affected groups."""
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "kpi-refresh")
    existing_tables = {
        name: dataset.read(name) for name in ("notices", "lots", "organizations")
    }
    stored_tables = loading.bootstrap_stored_tables(
        spark, existing_tables, f"{target}/stored"
    )
    kpis = upkeep.MarketKpis(spark, f"{target}/market_kpis")
    kpis.refresh(stored_tables, dataset.read("cpv_codes"))

    landing_zone = Landing(spark, packed=dataset.read("notice_files"))
    loading.ingest_new_files(
        landing_zone, f"{target}/stored", backlog_batch_size(spark)
    )
    kpis.refresh(stored_tables, dataset.read("cpv_codes"))
    return kpis.read()
