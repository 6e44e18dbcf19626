"""Incrementally maintained tables, whose update cost scales with the new notices rather than the full history."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, rank, struct, when
from pyspark.sql.types import StructType

from tendermill.functions.ordering import ascending_key
from tendermill.operators.joins import semi_join, lookup_join, anti_join
from tendermill.operators.reshaping import union_tables
from tendermill.sources.changes import ChangeLog, MergeSpec
from tendermill.sources.folders import materialized, scratch_folder, write_and_read
from tendermill.sources.schemas import (
    DATE,
    INTEGER,
    NUMBER,
    STORED_TABLES,
    TEXT,
    columns,
    extend_schema,
)
from tendermill.sources.tables import BatchTables
from tendermill.vocabulary import NOTICE_ID
from tendermill.warehouse import bronze, gold, silver

log = logging.getLogger(__name__)

_NOTICE_CHANGES_SCHEMA = extend_schema(
    STORED_TABLES["notices"], issue_date=DATE, publication_date=DATE, action=TEXT
)
_KPI_SCHEMA = extend_schema(
    gold.KPI_GROUP_SCHEMA,
    notices=INTEGER,
    lots=INTEGER,
    total_value_eur=NUMBER,
    avg_lot_value_eur=NUMBER,
)
_KPI_SOURCES = ("lots", "notices", "organizations")


class CurrentNotices:
    """A stored table with the latest version of each notice."""

    def __init__(self, spark: SparkSession, location: str):
        merge_spec = MergeSpec(
            _NOTICE_CHANGES_SCHEMA, [NOTICE_ID], silver.latest_notices
        )
        self.changes = ChangeLog(spark, location, {"notices": merge_spec})

    def read(self) -> DataFrame:
        return self.changes.read("notices").drop("action")

    def merge(self, clean_notices: DataFrame, settle_ties: bool = False) -> DataFrame:
        """Upsert new notices and newer versions, and return each changed id with its ``action``.

        Only changed notices are written. A version that ties with the stored one on recency is ignored. With
        ``settle_ties``, the row that sorts first is kept instead, which makes the table independent of the order in
        which versions arrive.
        """
        with materialized(silver.latest_notices(clean_notices), "offered") as incoming:
            with materialized(
                self._changes(incoming, settle_ties), "changes"
            ) as upserts:
                batches = (
                    []
                    if upserts.isEmpty()
                    else [self.changes.append({"notices": upserts})]
                )
        return self.changes.log.read("notices", batches).select(NOTICE_ID, "action")

    def _changes(self, incoming: DataFrame, settle_ties: bool) -> DataFrame:
        recency = struct(*silver.RECENCY_COLUMNS)
        tie_breaker = ascending_key(*silver.tie_breaker_columns())
        existing = self.changes.read("notices", among=incoming)
        existing = existing.select(
            NOTICE_ID, recency.alias("held_recency"), tie_breaker.alias("held_rest")
        )
        is_new = isnull("held_recency")
        should_update = recency > col("held_recency")
        if settle_ties:
            should_update |= (recency == col("held_recency")) & (
                tie_breaker < col("held_rest")
            )
        action = when(is_new, "inserted").otherwise("updated").alias("action")
        return (
            lookup_join(incoming, existing, [NOTICE_ID])
            .filter(is_new | should_update)
            .select(*incoming.columns, action)
        )


def _replace_by_key_spec(schema: StructType, keys: Sequence[str]) -> MergeSpec:
    """Return a merge spec in which the rows from a key's latest ``change`` replace all its earlier rows."""

    def keep_latest_change(df: DataFrame) -> DataFrame:
        change_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("change")))
        return df.withColumn("_age", change_rank).filter("_age = 1").drop("_age")

    return MergeSpec(extend_schema(schema, change=INTEGER), keys, keep_latest_change)


class MarketKpis:
    """Incrementally maintained market KPIs, stored with the per-notice subtotals they are aggregated from."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        merge_specs = {
            "subtotals": _replace_by_key_spec(
                gold.NOTICE_SUBTOTALS_SCHEMA, [NOTICE_ID]
            ),
            "kpis": _replace_by_key_spec(_KPI_SCHEMA, gold.KPI_KEYS),
        }
        self.changes = ChangeLog(
            spark, location, merge_specs, reflected=columns(batch=TEXT)
        )

    def read(self) -> DataFrame:
        """Return the current KPIs, excluding the tombstones (rows with null metrics) of groups that became empty."""
        return self.changes.read("kpis").filter("lots IS NOT NULL").drop("change")

    def refresh(self, stored_tables: BatchTables, cpv_codes: DataFrame) -> None:
        """Process the batches added to ``stored_tables`` since the last refresh.

        Only the lots of notices with new rows are re-enriched, and only the groups that those notices enter or
        leave are re-aggregated. Processed batches are recorded with the results, so an interruption loses no data.
        """
        processed_batches = {
            row.batch for row in self.changes.log.read("reflected").collect()
        }
        if not (
            new_batches := sorted(set(stored_tables.batches()) - processed_batches)
        ):
            return
        log.info("refreshing the KPIs with %d batches", len(new_batches))
        with scratch_folder(self.spark, "kpi-refresh") as scratch_dir:
            # Writing the ids and groups gives Spark their size; if they are small, no large table is shuffled.
            changed_ids = union_tables(
                stored_tables.read(name, new_batches).select(NOTICE_ID)
                for name in _KPI_SOURCES
            )
            changed_ids = write_and_read(
                changed_ids.distinct(), scratch_dir / "notices"
            )
            lots, notices, organizations = (
                semi_join(stored_tables.read(name), changed_ids, [NOTICE_ID])
                for name in _KPI_SOURCES
            )
            context = silver.LotContext.of(
                bronze.clean_notices(notices), organizations, cpv_codes
            )
            new_subtotals = write_and_read(
                gold.notice_subtotals(context.enrich(bronze.clean_lots(lots))),
                scratch_dir / "subtotals",
            )

            affected_groups = new_subtotals.unionByName(
                self.changes.read("subtotals", among=changed_ids).drop("change")
            )
            affected_groups = write_and_read(
                affected_groups.select(*gold.KPI_KEYS).distinct(),
                scratch_dir / "groups",
            )
            existing_subtotals = semi_join(
                self.changes.read("subtotals").drop("change"),
                affected_groups,
                gold.KPI_KEYS,
                match_nulls=True,
            )
            totals = gold.kpis_from_subtotals(
                anti_join(existing_subtotals, changed_ids, [NOTICE_ID]).unionByName(
                    new_subtotals
                )
            )

            updates = {
                "subtotals": new_subtotals,
                "kpis": lookup_join(
                    affected_groups, totals, gold.KPI_KEYS, match_nulls=True
                ),
            }
            change_number = lit(self.changes.n_changes()).cast("long")
            updates = {
                name: df.withColumn("change", change_number)
                for name, df in updates.items()
            }
            self.changes.append(
                updates
                | {
                    "reflected": self.spark.createDataFrame(
                        pa.table({"batch": new_batches})
                    )
                }
            )
