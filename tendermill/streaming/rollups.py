"""Aggregates with exact distinct counts, updated incrementally from micro-batches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tendermill.operators.joins import anti_join_small_batch
from tendermill.sources.changes import ChangeLog, MergeSpec
from tendermill.sources.folders import materialized
from tendermill.sources.schemas import DATE, INTEGER, TEXT, columns, extend_schema
from tendermill.streaming.runner import drain_in_batches
from tendermill.vocabulary import NOTICE_ID
from tendermill.warehouse import bronze, gold
from tendermill.warehouse.silver import LotContext

_DELIVERY_SCHEMA = columns(
    publication_date=DATE,
    notice_type=TEXT,
    notice_publication_id=TEXT,
    deliveries=INTEGER,
)
_DATE_TYPE_KEY = ("publication_date", "notice_type")


class Rollup:
    """A persisted aggregate of per-notice ``subtotals`` by ``group``, with an exact distinct count of ``notices``.

    ``measures`` maps each remaining column to its aggregate function. Distinct counts are not additive, so the
    (group, notice) pairs already counted are stored as well. A batch appends only its own increments: it never
    re-aggregates earlier batches, and looks up their pairs only within its own range of notice ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        subtotals: StructType,
        group: Sequence[str],
        measures: Mapping[str, Callable[[str], Column]],
    ):
        self.group = group
        self.pair = [*group, NOTICE_ID]
        self.measures = {"notices": F.sum, **measures}
        schema = extend_schema(subtotals, notices=INTEGER)
        totals_spec = MergeSpec(
            StructType([schema[name] for name in (*group, *self.measures)]),
            group,
            self._added_up,
        )
        counted_schema = StructType([schema[name] for name in self.pair])
        self.changes = ChangeLog(
            spark, location, {"totals": totals_spec}, counted=counted_schema
        )

    def _added_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.group).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.measures.items())
        )

    def read(self) -> DataFrame:
        return self.changes.read("totals")

    def add(self, subtotals: DataFrame, label: str) -> None:
        """Add one batch idempotently, skipping it if its label has already been committed."""
        with materialized(subtotals, "subtotals") as batch_df:
            min_id, max_id = batch_df.agg(F.min(NOTICE_ID), F.max(NOTICE_ID)).first()
            counted_df = self.changes.log.read("counted").filter(
                col(NOTICE_ID).between(min_id, max_id)
            )
            pairs_df = batch_df.select(*self.pair).dropna(subset=[NOTICE_ID])
            uncounted_df = anti_join_small_batch(
                pairs_df, counted_df, self.pair, match_nulls=True
            )
            with materialized(uncounted_df, "pairs") as new_pairs_df:
                increments_df = batch_df.unionByName(
                    new_pairs_df.withColumn("notices", lit(1)), allowMissingColumns=True
                )
                totals_df = self._added_up(increments_df.fillna({"notices": 0}))
                self.changes.append(
                    {"counted": new_pairs_df.orderBy(NOTICE_ID), "totals": totals_df},
                    label,
                )


def kpi_rollup(spark: SparkSession, location: str) -> Rollup:
    return Rollup(
        spark, location, gold.NOTICE_SUBTOTALS_SCHEMA, gold.KPI_KEYS, gold.KPI_MEASURES
    )


def volume_rollup(spark: SparkSession, location: str) -> Rollup:
    return Rollup(
        spark, location, _DELIVERY_SCHEMA, _DATE_TYPE_KEY, {"deliveries": F.sum}
    )


def market_kpis(lots: DataFrame, context: LotContext, target: str) -> DataFrame:
    """Update the market KPIs incrementally from a stream of lots."""
    rollup = kpi_rollup(lots.sparkSession, target)
    dated_context = context.prepared_for(col("issue_date").isNotNull())

    def process_batch(rows: DataFrame, label: str) -> None:
        rollup.add(
            gold.notice_subtotals(dated_context.enrich(bronze.clean_lots(rows))), label
        )

    drain_in_batches(lots, target, process_batch)
    return gold.kpis_from_totals(rollup.read())


def notice_volume(notices: DataFrame, target: str) -> DataFrame:
    """Incrementally count distinct ``notices`` and total ``deliveries`` per publication date and notice type."""
    rollup = volume_rollup(notices.sparkSession, target)

    def process_batch(rows: DataFrame, label: str) -> None:
        deliveries_df = (
            bronze.clean_notices(rows)
            .groupBy(*_DATE_TYPE_KEY, NOTICE_ID)
            .agg(count("*").alias("deliveries"))
        )
        rollup.add(deliveries_df, label)

    drain_in_batches(notices, target, process_batch)
    return rollup.read()
