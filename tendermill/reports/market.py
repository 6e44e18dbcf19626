"""Reports on market size, overall and by country, CPV division and procurement type."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lower,
    percentile_approx,
    substr,
    substring,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tendermill.functions.dates import year_month
from tendermill.functions.numbers import in_millions, in_thousands
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.ranking import top_n
from tendermill.operators.reshaping import explode_dimensions
from tendermill.vocabulary import AWARD, NOTICE_ID, TENDER

CHART_LABEL_LENGTH = 28
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000


def market_summary(market_kpis: DataFrame) -> DataFrame:
    """Return a single row of headline KPIs for tenders and awards. Metrics with no data default to 0."""

    def col_for_type(notice_type: str, column: str) -> Column:
        return when(col("notice_type") == notice_type, col(column))

    def ratio(notice_type: str, numerator: str, denominator: str) -> Column:
        return try_divide(
            F.sum(col_for_type(notice_type, numerator)),
            F.sum(col_for_type(notice_type, denominator)),
        )

    countries = market_kpis.filter(col("notice_type").isin(TENDER, AWARD)).groupBy(
        "notice_type", "buyer_country_code"
    )
    countries = countries.agg(
        *(F.sum(name).alias(name) for name in ("notices", "lots", "total_value_eur"))
    )
    summary = countries.agg(
        F.sum(col_for_type(TENDER, "notices")).alias("open_tenders"),
        count(col_for_type(TENDER, "buyer_country_code")).alias("open_countries"),
        in_millions(F.sum(col_for_type(TENDER, "total_value_eur")), 1).alias(
            "total_value_m"
        ),
        F.round(ratio(TENDER, "lots", denominator="notices"), 1).alias(
            "avg_lots_per_tender"
        ),
        F.sum(col_for_type(AWARD, "notices")).alias("awards"),
        count(col_for_type(AWARD, "buyer_country_code")).alias("award_countries"),
        in_millions(F.sum(col_for_type(AWARD, "total_value_eur")), 1).alias(
            "total_awarded_m"
        ),
        in_thousands(ratio(AWARD, "total_value_eur", denominator="lots")).alias(
            "avg_award_k"
        ),
    )
    return summary.fillna(0)


def _group_by_country(market_kpis: DataFrame) -> GroupedData:
    country = col("buyer_country_code")
    return market_kpis.filter(country.isNotNull()).groupBy(country.alias("country"))


def top_countries_by_notices(market_kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Rank buyer countries by notice count."""
    countries = _group_by_country(market_kpis).agg(F.sum("notices").alias("notices"))
    return top_n(countries, descending("notices") + ascending("country"), limit)


def top_countries_by_award_value(market_kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Rank buyer countries by awarded value, in millions of EUR."""
    awards = market_kpis.filter(
        (col("notice_type") == AWARD) & col("total_value_eur").isNotNull()
    )
    countries = _group_by_country(awards).agg(
        in_millions(F.sum("total_value_eur")).alias("awarded_m")
    )
    return top_n(countries, descending("awarded_m") + ascending("country"), limit)


def top_cpv_divisions(market_kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Rank CPV divisions by lot count and add a truncated chart label."""
    divisions = market_kpis.filter(col("cpv_division").isNotNull()).groupBy(
        "cpv_division"
    )
    divisions = divisions.agg(
        F.max("cpv_name").alias("cpv_label"), F.sum("lots").alias("lots")
    )
    label = concat(
        "cpv_division", lit(" – "), substring("cpv_label", 1, CHART_LABEL_LENGTH)
    )
    return top_n(
        divisions, descending("lots") + ascending("cpv_division"), limit
    ).withColumn("label", label)


def procurement_type_distribution(market_kpis: DataFrame) -> DataFrame:
    """Count lots per procurement type and add a capitalized label."""
    type_col = col("procurement_type")
    label = coalesce(
        concat(upper(type_col.substr(1, 1)), lower(substr(type_col, lit(2)))),
        lit("Unknown"),
    )
    return market_kpis.groupBy(type_col).agg(
        label.alias("label"), F.sum("lots").alias("lots")
    )


def exact_notice_counts(lots_enriched: DataFrame) -> DataFrame:
    """Count distinct notices per type and country, along with the overcount from summing the KPI table."""
    group_keys = ("notice_type", "buyer_country_code")
    dated_lots = lots_enriched.filter(col("issue_date").isNotNull())
    notice_segments = dated_lots.select(
        *group_keys, NOTICE_ID, "cpv_division", "procurement_type"
    ).distinct()
    counts = notice_segments.groupBy(*group_keys).agg(
        count_distinct(NOTICE_ID).alias("notices"), count("*").alias("summed_notices")
    )
    return counts.withColumn("overcount", col("summed_notices") - col("notices"))


def market_reach(lots_enriched: DataFrame) -> DataFrame:
    """Estimate distinct notices, buyers and winners per country, CPV division and month, and overall.

    Only fixed-size HyperLogLog sketches are shuffled, never the IDs themselves.
    """

    def hash_organization(role: str) -> Column:
        name = col(f"{role}_name")
        country = col(f"{role}_country_code")
        return when(name.isNotNull(), xxhash64(name, country))

    hashed_ids = {
        "notices": xxhash64(NOTICE_ID),
        "buyers": hash_organization("buyer"),
        "winners": hash_organization("tenderer"),
    }
    dimensions = {
        "country": col("buyer_country_code"),
        "cpv_division": col("cpv_division"),
        "month": year_month("issue_date"),
        "all": lit("all"),
    }
    dated_lots = lots_enriched.filter(col("issue_date").isNotNull()).withColumns(
        hashed_ids
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in hashed_ids
    ]
    grouped = explode_dimensions(dated_lots, dimensions, *hashed_ids).groupBy(
        "dimension", "category"
    )
    return grouped.agg(count("*").alias("lots"), *estimates)


def lot_value_quantiles(lots_enriched: DataFrame) -> DataFrame:
    """Estimate quantiles of positive lot values per notice type and CPV division, since outliers skew the mean."""
    grouped = lots_enriched.filter(col("lot_value_eur") > 0).groupBy(
        "notice_type", "cpv_division"
    )
    quantiles = percentile_approx(
        "lot_value_eur", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return grouped.agg(
        count("*").alias("lots"),
        F.min("lot_value_eur").alias("min_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("lot_value_eur").alias("max_value"),
    )
