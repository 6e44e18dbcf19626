"""Entry points that compute the reports from a directory of source tables.

If ``built`` is set to the location of a built warehouse, a report scans the materialized silver and gold tables instead
of deriving them from the sources. If ``published`` is set to the target of a scoring run, the reports on prior
information notices (PINs) scan only the table that run published, and do not write data or train a model.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendermill.reports import (
    awards,
    buyers,
    market,
    outcomes,
    radar,
    runs,
    signals,
    tenders,
    trends,
)
from tendermill.scoring.competition import load_or_train_model
from tendermill.scoring.opportunities import ItMarket
from tendermill.scoring.published import get_published_table
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import materialize, create_output_folder
from tendermill.vocabulary import LOT_KEY
from tendermill.warehouse.models import Warehouse

log = logging.getLogger(__name__)


def market_summary(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return a single row of headline KPIs for open tenders and awards."""
    return market.market_summary(Warehouse.over(spark, data_dir, built)["market_kpis"])


def top_countries_by_notices(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Rank buyer countries by notice count."""
    return market.top_countries_by_notices(
        Warehouse.over(spark, data_dir, built)["market_kpis"], limit
    )


def top_countries_by_award_value(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Rank buyer countries by awarded value in EUR."""
    return market.top_countries_by_award_value(
        Warehouse.over(spark, data_dir, built)["market_kpis"], limit
    )


def top_cpv_divisions(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Rank CPV divisions by lot count."""
    return market.top_cpv_divisions(
        Warehouse.over(spark, data_dir, built)["market_kpis"], limit
    )


def procurement_type_distribution(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Count lots per procurement type."""
    return market.procurement_type_distribution(
        Warehouse.over(spark, data_dir, built)["market_kpis"]
    )


def exact_notice_counts(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Count distinct notices per type and country, along with the overcount from summing the KPI table."""
    return market.exact_notice_counts(
        Warehouse.over(spark, data_dir, built).lots_without_winners()
    )


def approx_market_reach(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Estimate distinct notices, buyers and winners per country, CPV division and month."""
    return market.market_reach(Warehouse.over(spark, data_dir, built)["lots_enriched"])


def approx_lot_value_quantiles(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Estimate lot value quantiles per notice type and CPV division."""
    return market.lot_value_quantiles(
        Warehouse.over(spark, data_dir, built).lots_without_winners()
    )


def notice_volume_by_date(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return the daily time series of notice volume."""
    return trends.daily_volume(Warehouse.over(spark, data_dir, built)["market_kpis"])


def cumulative_notice_volume(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute daily and cumulative notice volume for the last 30 days, the last 90 days and all time."""
    return trends.cumulative_volume(notice_volume_by_date(spark, data_dir, built))


def volume_trend_metrics(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute the total, peak and daily mean notice volume per trend period."""
    return trends.trend_metrics(notice_volume_by_date(spark, data_dir, built))


def notice_volume_forecast(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Forecast daily notice volume 30 and 90 days ahead, with a backtest on the last 30 days."""
    return trends.forecast_volume(notice_volume_by_date(spark, data_dir, built))


def segment_growth(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute month-over-month growth in tendered lots and value per CPV division."""
    return trends.segment_growth(Warehouse.over(spark, data_dir, built)["market_kpis"])


def largest_open_lots(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the highest-value tenders, deduplicated."""
    return tenders.largest_open_lots(
        Warehouse.over(spark, data_dir, built).lots_without_winners(), limit
    )


def largest_awarded_lots(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the highest-value awards with their winners, deduplicated."""
    return tenders.largest_awarded_lots(
        Warehouse.over(spark, data_dir, built)["lots_enriched"], limit
    )


def republished_tenders(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return notices whose tender was republished under a new ID, along with the current version."""
    return tenders.republished_tenders(
        Warehouse.over(spark, data_dir, built).lots_without_winners()
    )


def top_winners(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 15
) -> DataFrame:
    """Rank suppliers by total value won in EUR."""
    return awards.top_winners(
        Warehouse.over(spark, data_dir, built)["award_summary"], limit
    )


def winners_by_country(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Aggregate the top winners by country."""
    return awards.winners_by_country(top_winners(spark, data_dir, built))


def resolved_winner_totals(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Aggregate awards per supplier, resolving name variants and renames to one identity."""
    warehouse = Warehouse.over(spark, data_dir, built)
    return awards.resolved_winner_totals(
        warehouse["lots_enriched"], warehouse["organizations"]
    )


def tender_outcomes(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Match each tendered lot to its award, if any, with the days to award, winner and bid count."""
    warehouse = Warehouse.over(spark, data_dir, built)
    return outcomes.tender_outcomes(
        warehouse["lots_enriched"], warehouse["organizations"]
    )


def buyer_supplier_concentration(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute each buyer's supplier concentration and its top supplier by share of awarded value."""
    warehouse = Warehouse.over(spark, data_dir, built)
    return outcomes.supplier_concentration(
        warehouse["lots_enriched"], warehouse["organizations"]
    )


def award_success_rates(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute award rates and bid statistics per country and CPV division."""
    return awards.success_rates(
        Warehouse.over(spark, data_dir, built).lots_without_winners()
    )


def award_criteria_breakdown(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute usage counts and mean weights of the price, cost and quality criteria per CPV division."""
    warehouse = Warehouse.over(spark, data_dir, built)
    return awards.criteria_breakdown(
        warehouse["award_criteria"], warehouse["notices_enriched"]
    )


def top_buyers(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 20
) -> DataFrame:
    """Rank buyers by total lot value in EUR."""
    return buyers.top_buyers(
        Warehouse.over(spark, data_dir, built).lots_without_winners(), limit
    )


def top_buyer_kpis(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Compute the combined spend and mean tender count of the top buyers."""
    return buyers.top_buyer_kpis(top_buyers(spark, data_dir, built))


def buyer_profiles(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return one profile per buyer, optionally filtered to ``name``."""
    return buyers.profiles(
        Warehouse.over(spark, data_dir, built).lots_without_winners(), name
    )


def buyer_type_distribution(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Count distinct buyers per legal type."""
    return buyers.type_distribution(
        Warehouse.over(spark, data_dir, built)["notices_enriched"]
    )


def buyer_country_distribution(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 15
) -> DataFrame:
    """Count distinct buyers per country."""
    return buyers.country_distribution(
        Warehouse.over(spark, data_dir, built)["notices_enriched"], limit
    )


def _load_it_tenders(
    spark: SparkSession, data_dir: str, built: str | None
) -> DataFrame:
    return radar.get_it_tenders(Warehouse.over(spark, data_dir, built)["open_it_lots"])


def ranked_it_tenders(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 500
) -> DataFrame:
    """Rank deduplicated IT tenders by model score or value proxy."""
    return radar.ranked_it_tenders(
        Warehouse.over(spark, data_dir, built)["open_it_lots"], limit
    )


def best_it_opportunities(
    spark: SparkSession, data_dir: str, built: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top-ranked IT tenders, deduplicated by title and buyer."""
    return radar.best_it_opportunities(
        Warehouse.over(spark, data_dir, built)["open_it_lots"], limit
    )


def it_tender_filter_choices(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return the countries and procurement types available as IT tender filters."""
    return radar.get_filter_choices(_load_it_tenders(spark, data_dir, built))


def it_tender_table(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    least_value: float | None = 100_000,
    country: str | None = None,
    procurement_type: str | None = "services",
) -> DataFrame:
    """Return the filtered IT tenders with display scores, competition labels and formatted values."""
    filtered_df = radar.filter_tenders(
        _load_it_tenders(spark, data_dir, built), least_value, country, procurement_type
    )
    display_df, match_count = radar.build_display_table(
        materialize(filtered_df, "radar")
    )
    log.info("%d IT tenders match the filters", match_count)
    return display_df


def it_tender_value_breakdown(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    least_value: float | None = None,
    country: str | None = None,
    procurement_type: str | None = None,
) -> DataFrame:
    """Aggregate the value of the filtered IT tenders by country and by CPV division."""
    filtered_df = radar.filter_tenders(
        _load_it_tenders(spark, data_dir, built), least_value, country, procurement_type
    )
    return radar.value_breakdown(filtered_df)


def value_by_deadline(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Aggregate IT lot count and value by upcoming deadline week."""
    return radar.value_by_deadline(
        Warehouse.over(spark, data_dir, built)["open_it_lots"]
    )


def _load_it_market(spark: SparkSession, data_dir: str, built: str | None) -> ItMarket:
    return ItMarket.of(Warehouse.over(spark, data_dir, built).lots_without_winners())


def _load_signals(
    spark: SparkSession, data_dir: str, built: str | None, published: str | None
) -> DataFrame:
    pins = (
        get_published_table(spark, published, "pins").read()
        if published
        else _load_it_market(spark, data_dir, built).pins()
    )
    return signals.from_pins(pins)


def pin_watchlist(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    limit: int = 1_000,
    published: str | None = None,
) -> DataFrame:
    """Rank deduplicated PINs by priority and expected value."""
    return signals.build_watchlist(
        _load_signals(spark, data_dir, built, published), limit
    )


def pin_kpis(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Compute the count, priority count, expected value and median age of the PINs."""
    return signals.kpis(_load_signals(spark, data_dir, built, published))


def pin_value_breakdown(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    countries: Sequence[str] = (),
    published: str | None = None,
) -> DataFrame:
    """Aggregate the expected value of the PINs by country and by product line."""
    return signals.value_breakdown(
        signals.filter_signals(
            _load_signals(spark, data_dir, built, published), countries
        )
    )


def priority_pins(
    spark: SparkSession,
    data_dir: str,
    built: str | None = None,
    countries: Sequence[str] = (),
    priority_only: bool = True,
    model_location: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return PINs with their win probability, filtered to priority PINs by default.

    Unless ``published`` is set, the PINs are scored on demand, training a model first if none is stored.
    """
    if published:
        pins = get_published_table(spark, published, "pins").read()
    else:
        it_market = _load_it_market(spark, data_dir, built)
        pins = it_market.scored_pins(
            load_or_train_model(
                it_market.lots, model_location or create_output_folder(spark, "model")
            )
        )
    return signals.filter_signals(
        signals.from_pins(pins, "p_win"), countries, priority_only
    ).select(
        *LOT_KEY,
        "title",
        "buyer_name",
        "country",
        "product_line",
        "value_m",
        "pin_ev_m",
        "p_win",
        "days_since_pin",
    )


def pin_lead_times(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return each PIN with the buyer's next matching tender and the lead time in days."""
    return signals.lead_times(
        Warehouse.over(spark, data_dir, built)["notices_enriched"]
    )


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the latest run log entries, or an empty DataFrame if the log does not exist yet."""
    return runs.recent_runs(Dataset(spark, data_dir).read("run_status"), limit)


def score_freshness(
    spark: SparkSession, data_dir: str, now: str | None = "2026-05-16T08:00:00"
) -> DataFrame:
    """Check if the latest scoring run failed or is stale as of ``now`` (ISO timestamp; ``None`` for current time)."""
    return runs.score_freshness(
        Dataset(spark, data_dir).read("run_status"), now and datetime.fromisoformat(now)
    )
