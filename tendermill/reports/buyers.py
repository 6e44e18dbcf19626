"""Reports on buyer spend, profiles and distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from tendermill.functions.numbers import in_millions, in_thousands
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.ranking import first_per_key, top_n
from tendermill.vocabulary import NOTICE_ID

NOT_SPECIFIED = "Not specified"


def _aggregate_buyer_spend(lots_enriched: DataFrame) -> DataFrame:
    by_buyer = lots_enriched.filter(col("buyer_name").isNotNull()).groupBy(
        "buyer_name",
        col("buyer_country_code").alias("country"),
        col("buyer_legal_type").alias("buyer_type"),
    )
    return by_buyer.agg(
        count_distinct(NOTICE_ID).alias("tenders"),
        in_millions(F.sum("lot_value_eur")).alias("total_spend_m"),
        in_thousands(avg("lot_value_eur")).alias("avg_spend_k"),
    )


def _order_by_spend_desc() -> list[Column]:
    return descending("total_spend_m") + ascending(
        "buyer_name", "country", "buyer_type"
    )


def top_buyers(lots_enriched: DataFrame, limit: int = 20) -> DataFrame:
    """Rank buyers by total lot value in EUR."""
    return top_n(_aggregate_buyer_spend(lots_enriched), _order_by_spend_desc(), limit)


def top_buyer_kpis(top_buyers_df: DataFrame) -> DataFrame:
    """Compute the buyer count, combined spend and mean tender count from the output of :func:`top_buyers`."""
    return top_buyers_df.agg(
        count("*").alias("buyers_shown"),
        F.round(F.sum("total_spend_m"), 2).alias("combined_spend_m"),
        avg("tenders").alias("avg_tenders"),
    ).fillna(0)


def profiles(lots_enriched: DataFrame, name: str | None = None) -> DataFrame:
    """Return one profile per buyer name, optionally filtered to ``name``. Duplicate names keep the highest spender."""
    if name is not None:
        lots_enriched = lots_enriched.filter(col("buyer_name") == name)
    labels = {
        column: when(col(column) != "", col(column)).otherwise(NOT_SPECIFIED)
        for column in ("country", "buyer_type")
    }
    return first_per_key(
        _aggregate_buyer_spend(lots_enriched), ["buyer_name"], _order_by_spend_desc()
    ).withColumns(labels)


def _distribution(
    notices_enriched: DataFrame, group_column: str, output_column: str, limit: int
) -> DataFrame:
    grouped = notices_enriched.filter(col(group_column).isNotNull()).groupBy(
        col(group_column).alias(output_column)
    )
    counts = grouped.agg(count_distinct("buyer_org_ref").alias("buyers"))
    return top_n(counts, descending("buyers") + ascending(output_column), limit)


def type_distribution(notices_enriched: DataFrame, limit: int = 8) -> DataFrame:
    """Rank legal types by the number of distinct buyer references."""
    return _distribution(notices_enriched, "buyer_legal_type", "buyer_type", limit)


def country_distribution(notices_enriched: DataFrame, limit: int = 15) -> DataFrame:
    """Rank countries by the number of distinct buyer references."""
    return _distribution(notices_enriched, "buyer_country_code", "country", limit)
