"""Market trend reports and volume forecasts.

Window functions here run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bround,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from tendermill.vocabulary import TENDER

# Lookback in days for each trend period, relative to the latest date in the data.
PERIODS = {"last_30_days": 30, "last_90_days": 90, "all_time": None}

BACKTEST_DAYS = 30
NEAR_DAYS, FAR_DAYS = 30, 90
# Half-life of the forecast's exponential weights. A longer half-life makes the forecast lag a growing market.
FORECAST_HALF_LIFE_DAYS = 21


def daily_volume(market_kpis: DataFrame) -> DataFrame:
    """Return the number of notices per issue date."""
    return market_kpis.groupBy("issue_date").agg(F.sum("notices").alias("notices"))


def _days_before_latest() -> Column:
    return datediff(F.max("issue_date").over(Window.partitionBy()), "issue_date")


def _explode_periods(volume: DataFrame) -> DataFrame:
    periods = [
        lit(name) if days is None else when(col("age") <= days, name)
        for name, days in PERIODS.items()
    ]
    with_age = volume.withColumn("age", _days_before_latest())
    return with_age.select(
        explode(array_compact(array(*periods))).alias("period"), "issue_date", "notices"
    )


def cumulative_volume(volume: DataFrame) -> DataFrame:
    """Return the daily and cumulative volume within each trend period."""
    cumulative_window = Window.partitionBy("period").orderBy("issue_date")
    return _explode_periods(volume).withColumn(
        "cumulative", F.sum("notices").over(cumulative_window)
    )


def trend_metrics(volume: DataFrame) -> DataFrame:
    """Compute the total, peak and average volume per calendar day for each trend period."""
    num_days = datediff(F.max("issue_date"), F.min("issue_date")) + 1
    by_period = _explode_periods(volume).groupBy("period")
    return by_period.agg(
        F.sum("notices").alias("total"),
        F.max("notices").alias("peak"),
        num_days.alias("days"),
        bround(F.sum("notices") / num_days, 1).alias("daily_average"),
    )


def segment_growth(market_kpis: DataFrame) -> DataFrame:
    """Aggregate tendered lots and value by CPV division and month, with month-over-month lot growth."""
    tenders = market_kpis.filter(
        (col("notice_type") == TENDER) & col("cpv_division").isNotNull()
    )
    monthly = tenders.groupBy(
        "cpv_division", trunc("issue_date", "month").alias("month_start")
    )
    monthly = monthly.agg(
        F.sum("lots").alias("lots"), F.sum("total_value_eur").alias("value_eur")
    )
    month_window = Window.partitionBy("cpv_division").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    monthly = monthly.withColumn(
        "previous_lots",
        when(is_consecutive, lag("lots").over(month_window)).otherwise(0),
    )
    return monthly.withColumn(
        "lot_growth", try_divide(col("lots") - col("previous_lots"), "previous_lots")
    )


def forecast_volume(volume: DataFrame) -> DataFrame:
    """Forecast daily volume for the next 30 and 90 days, and backtest on the last 30 days.

    Volume has weekly seasonality, so each day's forecast is the exponentially weighted mean for its weekday.
    Days without notices count as 0. The backtest uses only data from before the backtest period.
    """
    # Fill date gaps by expanding each row up to the next date. The first and last rows also extend the range
    # to cover the backtest period and the forecast horizon.
    date_window = Window.orderBy("issue_date")
    daily = volume.withColumn("day", -_days_before_latest()).withColumn(
        "latest", date_sub("issue_date", "day")
    )
    span_start = when(
        row_number().over(date_window) == 1, least("day", lit(1 - BACKTEST_DAYS))
    ).otherwise(col("day"))
    spans = daily.withColumn(
        "span", sequence(span_start, lead("day", 1, FAR_DAYS + 1).over(date_window) - 1)
    )
    day_offset = col("ahead")
    actual = when(day_offset == col("day"), col("notices")).when(day_offset <= 0, 0)
    calendar = spans.withColumn("ahead", explode("span")).select(
        "latest", "ahead", actual.alias("actual")
    )

    def weighted_weekday_mean(cutoff: int) -> Column:
        weight = when(
            day_offset <= cutoff,
            F.pow(0.5, (cutoff - day_offset) / FORECAST_HALF_LIFE_DAYS),
        )
        weekday_window = Window.partitionBy(pmod(day_offset, lit(7)))
        return try_divide(
            F.sum(weight * col("actual")).over(weekday_window),
            F.sum(weight).over(weekday_window),
        )

    forecast = when(day_offset <= 0, weighted_weekday_mean(-BACKTEST_DAYS)).otherwise(
        weighted_weekday_mean(0)
    )
    period = (
        when(day_offset <= 0, "backtest")
        .when(day_offset <= NEAR_DAYS, "next_30_days")
        .otherwise("next_90_days")
    )
    return (
        calendar.withColumn("forecast", coalesce(forecast, lit(0.0)))
        .filter(day_offset > -BACKTEST_DAYS)
        .select(
            date_add("latest", "ahead").alias("issue_date"),
            period.alias("period"),
            "actual",
            "forecast",
        )
    )
