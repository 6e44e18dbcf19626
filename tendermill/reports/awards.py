"""Reports on winning suppliers, award success rates and award criteria."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from tendermill.functions.numbers import in_millions, in_thousands
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import top_n
from tendermill.vocabulary import (
    AWARD,
    LOT_KEY,
    LOW_COMPETITION_MAX_BIDS,
    NOTICE_ID,
    WINNER_SELECTED_STATUS,
)
from tendermill.warehouse.gold import won_lots
from tendermill.warehouse.identities import resolve_aliases, with_identity


def top_winners(award_summary: DataFrame, limit: int = 15) -> DataFrame:
    """Rank suppliers by total value won in EUR."""
    sort_order = descending("total_won_eur") + ascending(
        "tenderer_name", "tenderer_country_code"
    )
    return top_n(award_summary, sort_order, limit).select(
        "rank",
        col("tenderer_name").alias("organization"),
        col("tenderer_country_code").alias("country"),
        "awards",
        in_millions(col("total_won_eur")).alias("total_won_m"),
        in_thousands(col("avg_contract_eur")).alias("avg_contract_k"),
    )


def winners_by_country(top_winners_df: DataFrame, limit: int = 12) -> DataFrame:
    """Group the output of :func:`top_winners` by supplier country and rank the countries by award count."""
    countries = top_winners_df.groupBy("country").agg(
        count("*").alias("winners"), F.sum("awards").alias("awards")
    )
    countries = countries.withColumn(
        "winners_shown", F.sum("winners").over(Window.partitionBy())
    )
    return top_n(countries, descending("awards") + ascending("country"), limit)


def resolved_winner_totals(
    lots_enriched: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Aggregate awards, lots and EUR value per supplier, resolving name variants and renames to one identity."""
    column_mapping = {"tenderer_name": "name", "tenderer_country_code": "country_code"}
    wins = with_identity(
        won_lots(lots_enriched).withColumnsRenamed(column_mapping),
        resolve_aliases(organizations),
    )
    by_supplier = wins.groupBy("identity_name", col("country_code").alias("country"))
    return by_supplier.agg(
        count_distinct("name").alias("spellings"),
        count_distinct(NOTICE_ID).alias("awards"),
        count("*").alias("lots"),
        F.sum("lot_value_eur").alias("total_won_eur"),
    )


def success_rates(lots_enriched: DataFrame) -> DataFrame:
    """Compute the award rate of lots with a reported result, and bid statistics, per country and CPV division."""
    bid_count = when(col("nb_tenders_received") > 0, col("nb_tenders_received"))
    awarded_count = count_if(col("status") == WINNER_SELECTED_STATUS)
    grouped = lots_enriched.filter(col("notice_type") == AWARD).groupBy(
        "buyer_country_code", "cpv_division"
    )
    return grouped.agg(
        count("*").alias("lots"),
        count("status").alias("reported"),
        awarded_count.alias("awarded"),
        try_divide(awarded_count, count("status")).alias("success_rate"),
        avg(bid_count).alias("avg_bids"),
        avg((bid_count <= LOW_COMPETITION_MAX_BIDS).cast("int")).alias(
            "low_competition_share"
        ),
    )


def criteria_breakdown(
    award_criteria: DataFrame, notices_enriched: DataFrame
) -> DataFrame:
    """Compute usage counts and mean weight per CPV division, criterion type and weight type."""
    divisions = notices_enriched.select(
        NOTICE_ID, col("primary_cpv_division").alias("cpv_division")
    )
    criteria = lookup_join(award_criteria.distinct(), divisions, [NOTICE_ID])
    return criteria.groupBy("cpv_division", "criterion_type", "weight_type").agg(
        count("*").alias("criteria"),
        count_distinct(struct(*LOT_KEY)).alias("lots"),
        avg("weight").alias("avg_weight"),
    )
