"""Gold layer: aggregates and extracts for reporting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, ln, try_divide

from tendermill.functions.numbers import clamp
from tendermill.operators.joins import lookup_join
from tendermill.sources.schemas import (
    DATE,
    INTEGER,
    NUMBER,
    TEXT,
    columns,
    extend_schema,
)
from tendermill.vocabulary import AWARD, IT_DIVISIONS, LOT_KEY, NOTICE_ID, TENDER

KPI_KEYS = (
    "issue_date",
    "notice_type",
    "buyer_country_code",
    "cpv_division",
    "procurement_type",
)
KPI_GROUP_SCHEMA = columns(
    issue_date=DATE,
    notice_type=TEXT,
    buyer_country_code=TEXT,
    cpv_division=TEXT,
    cpv_name=TEXT,
    procurement_type=TEXT,
)
NOTICE_SUBTOTALS_SCHEMA = extend_schema(
    KPI_GROUP_SCHEMA,
    notice_publication_id=TEXT,
    lots=INTEGER,
    valued_lots=INTEGER,
    value_eur=NUMBER,
)
# The aggregate function that rolls up each subtotal column within a group.
KPI_MEASURES = {
    "cpv_name": F.max,
    "lots": F.sum,
    "valued_lots": F.sum,
    "value_eur": F.sum,
}

# Defined as SQL so that it can be registered as a catalog view. A notice has one buyer country, so the per-country
# distinct notice counts sum to the overall distinct count.
AWARD_SUMMARY_SQL = f"""
    SELECT
        tenderer_name, tenderer_country_code, sum(awards) AS awards, count(buyer_country_code) AS buyer_countries,
        sum(won_eur) AS total_won_eur, try_divide(sum(won_eur), sum(valued_lots)) AS avg_contract_eur,
        max(largest_eur) AS largest_contract_eur,
        sort_array(array_distinct(flatten(collect_set(divisions)))) AS cpv_divisions
    FROM (
        SELECT
            tenderer_name, tenderer_country_code, buyer_country_code, count(DISTINCT {NOTICE_ID}) AS awards,
            count(lot_value_eur) AS valued_lots, sum(lot_value_eur) AS won_eur, max(lot_value_eur) AS largest_eur,
            collect_set(cpv_division) AS divisions
        FROM {{lots_enriched}}
        WHERE notice_type = '{AWARD}' AND tenderer_name IS NOT NULL
        GROUP BY tenderer_name, tenderer_country_code, buyer_country_code
    )
    GROUP BY tenderer_name, tenderer_country_code
"""

# The lot value in euros at which the proxy score reaches its maximum of 10.
MAX_SCORE_VALUE_EUR = 50_000_000.0


def notice_subtotals(lots_enriched: DataFrame) -> DataFrame:
    """Aggregate lots with an issue date by notice and KPI group. Subtotals of disjoint sets of lots can be unioned."""
    return (
        lots_enriched.filter(col("issue_date").isNotNull())
        .groupBy(NOTICE_ID, *KPI_KEYS)
        .agg(
            F.max("cpv_name").alias("cpv_name"),
            count("*").alias("lots"),
            count("lot_value_eur").alias("valued_lots"),
            F.sum("lot_value_eur").alias("value_eur"),
        )
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Build KPI rows from each group's ``KPI_MEASURES`` and distinct count of ``notices``."""
    avg_lot_value = try_divide("value_eur", "valued_lots").alias("avg_lot_value_eur")
    return totals.select(
        *KPI_GROUP_SCHEMA.names,
        "notices",
        "lots",
        col("value_eur").alias("total_value_eur"),
        avg_lot_value,
    )


def kpis_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`notice_subtotals` into KPI rows."""
    measures = (agg_func(name).alias(name) for name, agg_func in KPI_MEASURES.items())
    return kpis_from_totals(
        subtotals.groupBy(*KPI_KEYS).agg(
            count_distinct(NOTICE_ID).alias("notices"), *measures
        )
    )


def market_kpis(lots_enriched: DataFrame) -> DataFrame:
    """Aggregate notice count, lot count and euro value by day, notice type, country, division and procurement type.

    A notice is counted in every group that contains one of its lots, so summing ``notices`` can over-count.
    """
    return kpis_from_subtotals(notice_subtotals(lots_enriched))


def won_lots(lots_enriched: DataFrame) -> DataFrame:
    """Return the lots of award notices with a non-null winner name."""
    return lots_enriched.filter(
        (col("notice_type") == AWARD) & col("tenderer_name").isNotNull()
    )


def award_summary(lots_enriched: DataFrame) -> DataFrame:
    """Summarize awards, buyer countries, euro value and CPV divisions per winner, by exact name and country."""
    return lots_enriched.sparkSession.sql(
        AWARD_SUMMARY_SQL, lots_enriched=lots_enriched
    )


def is_it_lot() -> Column:
    """Return a predicate for lots in an IT division. It tests the stored code to allow Parquet predicate pushdown."""
    return expr(
        " OR ".join(f"cpv_code LIKE '{division}%'" for division in IT_DIVISIONS)
    )


def open_it_lots(lots_enriched: DataFrame, prior_scores: DataFrame) -> DataFrame:
    """Return the IT lots of tenders, joined with scores from the previous scoring run where available.

    ``value_proxy_score`` is a fallback for ranking unscored lots: the euro value, log-scaled from 0 to 10.
    """
    lots = lots_enriched.filter((col("notice_type") == TENDER) & is_it_lot())
    proxy_score = (
        10
        * ln(clamp(col("lot_value_eur"), 1.0, MAX_SCORE_VALUE_EUR))
        / math.log(MAX_SCORE_VALUE_EUR)
    )
    return lookup_join(
        lots,
        prior_scores.select(*LOT_KEY, "expected_value", "p_low_competition"),
        LOT_KEY,
    ).select(
        *LOT_KEY,
        "lot_name",
        "description",
        "issue_date",
        "submission_deadline_date",
        "cpv_code",
        "cpv_name",
        "cpv_division",
        "procurement_type",
        "procurement_procedure",
        "buyer_legal_type",
        "lot_value_eur",
        "buyer_name",
        "buyer_country_code",
        "buyer_org_ref",
        "nb_tenders_received",
        F.round(proxy_score, 2).alias("value_proxy_score"),
        col("expected_value").alias("opportunity_score"),
        col("p_low_competition").alias("predicted_competition"),
    )
