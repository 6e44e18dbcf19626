"""Catalog registration of the stored tables and models, so that other sessions can query them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tendermill.operators.reshaping import union_tables
from tendermill.sources.folders import Location
from tendermill.sources.schemas import STORED_TABLES
from tendermill.sources.tables import BatchTables, SnapshotTable
from tendermill.warehouse import bronze, gold
from tendermill.warehouse.models import MODELS, Warehouse, sum_euro_column

# Single-table views: view name -> (stored table, cast expressions by column).
_ROW_VIEWS = {
    "staged_notices": ("notices", {}),
    "clean_notices": ("notices", bronze.NOTICE_DATE_CASTS),
    "clean_lots": ("lots", bronze.LOT_DEADLINE_CASTS),
}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class CatalogSchema:
    """A schema of external tables, created if missing. Registering a table neither copies nor deletes its files.

    Spark caches a table's file listing for the lifetime of a session, so a session that has already queried a table
    needs ``REFRESH TABLE`` to see later changes.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _quote_identifier(name)
        escaped_path = (
            Location(spark, location)
            .qualified.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION '{escaped_path}'")

    def __getitem__(self, table: str) -> str:
        """Return a table's qualified name."""
        return f"{self.name}.{_quote_identifier(table)}"

    def name_stored_tables(self, tables: BatchTables) -> None:
        """Register the four stored tables and their views, creating any missing tables first."""
        tables.create()
        schemas = {name: tables.read(name).schema for name in STORED_TABLES}
        for name, schema in schemas.items():
            self._name_table(name, tables.location / name, schema)
        for name, (table, casts) in _ROW_VIEWS.items():
            select_exprs = (
                f"{casts.get(column, _quote_identifier(column))} AS {_quote_identifier(column)}"
                for column in schemas[table].names
            )
            self._name_view(
                name, f"SELECT {', '.join(select_exprs)} FROM {self[table]}"
            )

    def name_models(self, warehouse: Warehouse) -> None:
        """Register the model tables that have been built, and ``award_summary`` if its source table exists."""
        self.name_snapshots(
            {
                name: warehouse.table(name)
                for name in MODELS
                if MODELS[name].materialized == "table"
            }
        )
        if warehouse.table("lots_enriched").exists():
            self._name_view(
                "award_summary",
                gold.AWARD_SUMMARY_SQL.format(lots_enriched=self["lots_enriched"]),
            )

    def name_snapshots(self, tables: Mapping[str, SnapshotTable]) -> None:
        for name, table in tables.items():
            if table.exists():
                self._name_table(name, table.location, table.read().schema)

    def contents(self, *columns: str) -> DataFrame:
        """Summarize the tables and views a new session sees: ``table_name``, ``materialized``, ``rows``, ``value_eur``.

        The result is computed eagerly, so column pruning only applies to the ``columns`` selected here.
        """
        new_session = self.spark.newSession()

        def summarize_table(name: str, table_type: str) -> DataFrame:
            df = new_session.table(self[name])
            label_columns = lit(name).alias("table_name"), lit(
                "view" if table_type == "VIEW" else "table"
            ).alias("materialized")
            return df.agg(
                *label_columns,
                count("*").alias("rows"),
                sum_euro_column(df).alias("value_eur"),
            )

        summary_df = union_tables(
            summarize_table(table.name, table.tableType)
            for table in new_session.catalog.listTables(self.name)
        )
        summary_df = summary_df.selectExpr(*(columns or summary_df.columns))
        return self.spark.createDataFrame(summary_df.toArrow(), summary_df.schema)

    def _name_table(self, name: str, table_dir: Location, schema: StructType) -> None:
        if self.spark.catalog.tableExists(self[name]):
            if self.spark.catalog.getTable(self[name]).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self[name]} is already the name of a view or of a table that Spark manages"
                )
            self.spark.sql(f"DROP TABLE {self[name]}")
        self.spark.catalog.createTable(
            self[name], table_dir.qualified, "parquet", schema
        )

    def _name_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self[name]} AS {query}")
