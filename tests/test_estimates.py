"""Tests that compare approximate results and forecasts with exact values or a baseline."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from tendermill.reports import queries, trends
from tendermill.reports.market import QUANTILES
from tests.support import make_df, collect_rows, fetch_duckdb_rows


@pytest.fixture(scope="module", params=["odd", "large"])
def enriched(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, fetch_duckdb_rows(data_dir, "lots_enriched")


def test_approx_market_reach_is_within_five_percent(spark, enriched):
    data_dir, lots = enriched
    groups = defaultdict(list)
    for lot in (lot for lot in lots if lot["issue_date"]):
        dimensions = {
            "country": lot["buyer_country_code"],
            "cpv_division": lot["cpv_division"],
            "all": "all",
        }
        for group_key in (
            *dimensions.items(),
            ("month", lot["issue_date"].isoformat()[:7]),
        ):
            groups[group_key].append(lot)

    reach = {
        (row["dimension"], row["category"]): row
        for row in collect_rows(queries.approx_market_reach(spark, data_dir))
    }
    assert reach.keys() == groups.keys()
    for group_key, group in groups.items():
        assert reach[group_key]["lots"] == len(group)
        distinct_values = {"notices": {lot["notice_publication_id"] for lot in group}}
        for column, role in (("buyers", "buyer"), ("winners", "tenderer")):
            pairs = (
                (lot[f"{role}_name"], lot[f"{role}_country_code"]) for lot in group
            )
            distinct_values[column] = {pair for pair in pairs if pair[0] is not None}
        for column, values in distinct_values.items():
            assert reach[group_key][column] == pytest.approx(
                len(values), rel=0.05, abs=2 if values else 0
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, enriched):
    data_dir, lots = enriched
    groups = defaultdict(list)
    for lot in (lot for lot in lots if (lot["lot_value_eur"] or 0) > 0):
        groups[lot["notice_type"], lot["cpv_division"]].append(lot["lot_value_eur"])

    estimates = collect_rows(queries.approx_lot_value_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["notice_type"], row["cpv_division"]])
        assert (row["lots"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("dataset", ["small", "medium", "large"])
def test_backtest_error_is_comparable_to_weekday_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    series = fetch_duckdb_rows(data_dir, "notice_volume_by_date")
    volume = defaultdict(int, {row["issue_date"]: row["notices"] for row in series})
    latest_date = max(volume)
    rows = collect_rows(
        queries.notice_volume_forecast(spark, data_dir).orderBy("issue_date")
    )
    assert [row["issue_date"] for row in rows] == [
        latest_date + timedelta(days) for days in range(-29, 91)
    ]
    assert [row["period"] for row in rows] == ["backtest"] * 30 + [
        "next_30_days"
    ] * 30 + ["next_90_days"] * 60
    assert [row["actual"] for row in rows] == [
        volume[row["issue_date"]] for row in rows[:30]
    ] + [None] * 90

    def predict_baseline(day):
        training_dates = (latest_date - timedelta(days) for days in range(30, 86))
        return mean(
            volume[past_day]
            for past_day in training_dates
            if past_day.weekday() == day.weekday()
        )

    mae = mean(abs(row["forecast"] - row["actual"]) for row in rows[:30])
    assert (
        mae
        <= 1.5
        * mean(
            abs(predict_baseline(row["issue_date"]) - row["actual"])
            for row in rows[:30]
        )
        + 1
    )


def test_backtest_excludes_holdout_period_from_training(spark):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(100)]
    rows = trends.forecast_volume(
        make_df(spark, issue_date=days, notices=[10] * 70 + [1000] * 30)
    ).collect()
    assert all(
        (
            row.forecast == pytest.approx(10)
            if row.period == "backtest"
            else row.forecast > 100
        )
        for row in rows
    )


def test_forecast_handles_single_day_and_empty_input(spark):
    volume_df = make_df(spark, issue_date=[date(2026, 1, 1)], notices=[7])
    rows = trends.forecast_volume(volume_df).collect()
    assert len(rows) == 120 and min(row.forecast for row in rows) == 0 < max(
        row.forecast for row in rows
    )
    assert trends.forecast_volume(volume_df.limit(0)).isEmpty()
