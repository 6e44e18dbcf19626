"""Reports on early buying signals: prior information notices (PINs) and their lead times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    median,
    row_number,
    struct,
    when,
)

from tendermill.functions.numbers import round_float_noise
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import top_n
from tendermill.operators.reshaping import explode_dimensions
from tendermill.reports.tenders import deduplicate_tenders
from tendermill.scoring.opportunities import PIN_COLUMNS
from tendermill.sources.folders import materialize
from tendermill.vocabulary import ANNOUNCEMENT, LOT_KEY, NOTICE_ID, TENDER


def _to_millions(column: str) -> Column:
    return round_float_noise(col(column) / 1e6)


def _priority_sort_order() -> list[Column]:
    return descending("priority", "exact_ev_m")


def from_pins(pins: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one signal per announced tender, keeping its highest-priority lot, with amounts in millions.

    Only the columns required by all signal reports, plus ``extra_columns``, are read.
    """
    lots = pins.select(
        *PIN_COLUMNS, *extra_columns, _to_millions("pin_ev").alias("exact_ev_m")
    )
    signals = deduplicate_tenders(lots, _priority_sort_order() + ascending("lot_id"))
    amounts = {
        "value_m": bround(_to_millions("value_eur"), 2),
        "pin_ev_m": bround("exact_ev_m", 2),
    }
    return signals.withColumns(amounts)


def build_watchlist(signals: DataFrame, limit: int = 1_000) -> DataFrame:
    """Return the top ``limit`` signals, ranked by priority and then by expected value."""
    return top_n(signals, _priority_sort_order() + ascending(NOTICE_ID), limit).select(
        "rank",
        *LOT_KEY,
        "title",
        "buyer_name",
        "country",
        "issue_date",
        "cpv_code",
        "product_line",
        "cpv_relevance",
        bround(round_float_noise(col("affinity_score")), 3).alias("affinity_score"),
        "value_m",
        "pin_ev_m",
        "days_since_pin",
        "priority",
    )


def filter_signals(
    signals: DataFrame, countries: Sequence[str] = (), priority_only: bool = False
) -> DataFrame:
    """Filter signals by country (all countries if empty) and, optionally, by the priority flag."""
    if countries:
        signals = signals.filter(col("country").isin(*countries))
    return signals.filter("priority") if priority_only else signals


def kpis(signals: DataFrame) -> DataFrame:
    """Compute the signal count, priority count, total expected value and median age.

    The exact median is cheap because it only stores one count per distinct age in days.
    """
    return signals.agg(
        count("*").alias("pins"),
        count_if("priority").alias("priority_pins"),
        coalesce(F.round(F.sum("pin_ev_m"), 2), lit(0.0)).alias("total_ev_m"),
        median("days_since_pin").alias("median_days"),
    )


def value_breakdown(signals: DataFrame, max_countries: int = 12) -> DataFrame:
    """Return the expected value, in millions, for the top countries and for all product lines."""
    dimensions = {name: col(name) for name in ("country", "product_line")}
    grouped = explode_dimensions(signals, dimensions, "pin_ev_m").groupBy(
        "dimension", "category"
    )
    totals = grouped.agg(F.round(F.sum("pin_ev_m"), 2).alias("pin_ev_m"))
    rank = row_number().over(
        Window.partitionBy("dimension").orderBy(
            *descending("pin_ev_m"), *ascending("category")
        )
    )
    ranked = totals.select("dimension", rank.alias("rank"), "category", "pin_ev_m")
    return ranked.filter(
        (col("dimension") != "country") | (col("rank") <= max_countries)
    )


def lead_times(notices_enriched: DataFrame) -> DataFrame:
    """Match each announcement to the buyer's next tender with the same CPV code and compute the lead time in days.

    Notices are pre-aggregated to one row per buyer, CPV code and day, so each window partition holds at most
    one row per calendar day, regardless of how many notices a buyer issues.
    """
    partition_key = ["buyer_name", "buyer_country_code", "primary_cpv_code"]
    daily_key = [*partition_key, "issue_date"]
    notices = notices_enriched.filter(col("notice_type").isin(ANNOUNCEMENT, TENDER))
    notices = materialize(
        notices.select(NOTICE_ID, "notice_type", *daily_key), "lead-times"
    )

    tender = when(col("notice_type") == TENDER, struct("issue_date", NOTICE_ID))
    daily_tenders = (
        notices.dropna(subset=daily_key)
        .groupBy(*daily_key)
        .agg(F.min(tender).alias("tender"))
    )
    lookahead_window = (
        Window.partitionBy(*partition_key)
        .orderBy(desc("issue_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_tenders = daily_tenders.withColumn(
        "tender", F.min("tender").over(lookahead_window)
    )
    return lookup_join(
        notices.filter(col("notice_type") == ANNOUNCEMENT), next_tenders, daily_key
    ).select(
        NOTICE_ID,
        *daily_key,
        col("tender")[NOTICE_ID].alias("tender_notice_id"),
        datediff("tender.issue_date", "issue_date").alias("lead_days"),
    )
