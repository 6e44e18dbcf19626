"""The daily pipeline from edition packages to scored opportunities."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tendermill.ingestion import editions, loading
from tendermill.ingestion.batching import DEFAULT_BATCH_SIZE
from tendermill.plans.scoring_run import ScoringRun, run_scoring
from tendermill.scoring.published import PUBLISHED_TABLES, get_published_table
from tendermill.sources.dataset import empty_df
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import SOURCE_TABLES, STORED_TABLES
from tendermill.warehouse.catalog import CatalogSchema
from tendermill.warehouse.models import Warehouse


class Layout:
    """Storage paths for the jobs' tables under a target directory."""

    def __init__(self, target: str):
        self.unpack_log = f"{target}/unpack_log"
        self.stored = f"{target}/stored"
        self.keyed = f"{target}/keyed"
        self.streamed = f"{target}/streamed"
        self.warehouse = f"{target}/warehouse"
        self.scores = f"{target}/scores"
        self.schema = f"{target}/schema"

    def sources(
        self, cpv_codes: DataFrame, first_scores: DataFrame | None = None
    ) -> Callable[[str], DataFrame]:
        """Return a function that looks up the warehouse's source tables by name.

        Prior scores come from the latest scoring run, or from ``first_scores`` if there has been none.
        """
        spark = cpv_codes.sparkSession
        stored_tables = loading.stored_tables(spark, self.stored)
        published_table = get_published_table(spark, self.scores, "opportunities")
        scores_df = published_table.read() if published_table.exists() else first_scores
        tables = {name: stored_tables.read(name) for name in STORED_TABLES}
        tables["cpv_codes"] = cpv_codes
        tables["prior_scores"] = (
            empty_df(spark, SOURCE_TABLES["prior_scores"])
            if scores_df is None
            else scores_df
        )
        return tables.__getitem__


def build_warehouse(
    cpv_codes: DataFrame,
    target: str,
    *selection: str,
    first_scores: DataFrame | None = None,
    schema: str | None = None,
) -> Warehouse:
    """Build the selected models from the tables stored under ``target``.

    If ``schema`` is given, register both the stored tables and the models in that catalog schema.
    """
    spark = cpv_codes.sparkSession
    layout = Layout(target)
    warehouse = Warehouse(
        spark, layout.sources(cpv_codes, first_scores), layout.warehouse
    ).build(*selection)
    if schema:
        catalog_schema = CatalogSchema(spark, schema, layout.schema)
        catalog_schema.name_stored_tables(loading.stored_tables(spark, layout.stored))
        catalog_schema.name_models(warehouse)
    return warehouse


def ingest_and_build(
    cpv_codes: DataFrame,
    landing: Landing,
    target: str,
    first_scores: DataFrame | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    schema: str | None = None,
) -> Warehouse:
    """Ingest new files from the landing zone, then run :func:`build_warehouse` for all models."""
    loading.ingest_new_files(landing, Layout(target).stored, batch_size)
    return build_warehouse(cpv_codes, target, first_scores=first_scores, schema=schema)


def run_daily_refresh(
    packages_df: DataFrame,
    cpv_codes: DataFrame,
    landing: Landing,
    target: str,
    model_location: str,
    first_scores: DataFrame | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    schema: str | None = None,
) -> ScoringRun:
    """Unpack new editions, ingest their notices, rebuild the warehouse and score the IT lots.

    Each step reads the previous step's output, and a failure stops the pipeline. All four steps are idempotent, so
    an interrupted run can be resumed by rerunning it. The warehouse is built before scoring, so its gold tables
    contain the previous run's scores. If ``schema`` is given, all tables are registered in the catalog.
    """
    layout = Layout(target)
    editions.catch_up(packages_df, landing, layout.unpack_log)
    warehouse = ingest_and_build(
        cpv_codes, landing, target, first_scores, batch_size, schema
    )
    scoring_run = run_scoring(
        warehouse.lots_without_winners(), model_location, layout.scores
    )
    if schema:
        score_tables = {
            name: get_published_table(landing.spark, layout.scores, name)
            for name in PUBLISHED_TABLES
        }
        CatalogSchema(landing.spark, schema, layout.schema).name_snapshots(score_tables)
    return scoring_run
