"""Tests for report parameters. Default values are covered by the comparison with the reference SQL."""

from datetime import datetime, timedelta, timezone

import pytest

from tendermill.reports import queries, runs
from tendermill.sources.schemas import SOURCE_TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    fetch_duckdb_rows,
    write_dataset,
)


def test_top_buyers_limit_returns_prefix_of_full_ranking(spark, odd):
    expected = [
        row for row in fetch_duckdb_rows(odd, "buyer_ranking") if row["rank"] <= 3
    ]
    assert_same_rows(queries.top_buyers(spark, odd, limit=3), expected)


@pytest.mark.parametrize("name", ["Zeta", "nobody"])
def test_buyer_profiles_filters_by_exact_name(spark, odd, name):
    expected = [
        row
        for row in fetch_duckdb_rows(odd, "buyer_profiles")
        if row["buyer_name"] == name
    ]
    assert_same_rows(queries.buyer_profiles(spark, odd, name=name), expected)


def test_it_tender_table_falls_back_to_value_proxy_without_model_scores(
    spark, odd, tmp_path
):
    tables = {
        name: read_rows(odd, name) for name in SOURCE_TABLES if name != "prior_scores"
    }
    unscored_dir = write_dataset(tmp_path, **tables)
    rows = queries.it_tender_table(
        spark, unscored_dir, least_value=None, procurement_type=None
    ).collect()
    ranking = fetch_duckdb_rows(unscored_dir, "it_tender_ranking")
    assert {
        row.notice_publication_id: (row.display_score, row.value_text == "—")
        for row in rows
    } == {
        row["notice_publication_id"]: (
            row["value_proxy_score"],
            row["lot_value_eur"] is None,
        )
        for row in ranking
    }
    assert {(row.competition, row.scored_share) for row in rows} == {("—", 0.0)}


@pytest.mark.parametrize(
    ("status", "hours", "state"),
    [
        ("SUCCESS", 48, "ok"),
        ("SKIPPED", 48.5, "stale"),
        ("SUCCESS", -1, "ok"),
        ("FAILED", 1, "failed"),
    ],
)
def test_scores_go_stale_after_two_days(spark, status, hours, state):
    run_log_df = make_df(
        spark,
        run_time=["2026-01-01T00:00:00"],
        task=["scoring"],
        status=[status],
        message=["why"],
    )
    now = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))) + timedelta(
        hours=hours
    )
    row = runs.score_freshness(run_log_df, now).first()
    assert (row.hours_old, row.state, row.error) == (
        hours,
        state,
        "why" if state == "failed" else None,
    )
