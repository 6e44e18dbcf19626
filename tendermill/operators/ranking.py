"""Deduplication, top-N and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null is treated as a regular key value.

    Spark also applies the window limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``. Each partition emits only its local top rows."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def running_total(
    df: DataFrame, weight: Column, order: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the sum for the group.

    ``order`` must be unique within a group. Rows are range-partitioned and each partition is summed separately,
    so only per-partition subtotals are combined. Range boundaries come from sampling, so the partitioned data is
    materialized before it is read twice.
    """
    partitioned_df = df.withColumn("_weight", weight).repartitionByRange(*within, order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_keys = [*within, "_range"]

    def sum_preceding_weights(keys: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_weight").over(window) - col("_weight")

    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        sum_preceding_weights(within, "_range").alias("_offset"),
        F.sum("_weight").over(Window.partitionBy(*within)).alias("total"),
    )
    local_sums_df = partitioned_df.withColumn(
        "before", sum_preceding_weights(range_keys, order)
    )
    joined_df = lookup_join(local_sums_df, offsets_df, range_keys, match_nulls=True)
    return joined_df.withColumn("before", col("before") + col("_offset")).drop(
        "_weight", "_range", "_offset"
    )
