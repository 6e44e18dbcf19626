"""Tests for the scoring run and the daily refresh."""

import pyarrow.parquet as pq
import pytest

from tendermill.plans import queries
from tendermill.plans.daily import Layout
from tendermill.plans.run_log import RunLog
from tendermill.plans.scoring_run import run_scoring
from tendermill.scoring.competition import InsufficientTrainingDataError
from tendermill.scoring.published import get_published_table
from tendermill.warehouse.models import Warehouse
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    assert_scores_consistent,
    read_rows,
    collect_rows,
    fetch_duckdb_rows,
    fail_before_marker,
    drop_columns,
    write_dataset,
)

MODEL_COLUMNS = ("p_low_competition", "p_win", "expected_value")


def _get_new_run_log_entries(spark, target: str, data_dir: str) -> list[dict]:
    existing_entries = read_rows(data_dir, "run_status")
    entries = collect_rows(RunLog(spark, target).read())
    new_entries = [entry for entry in entries if entry not in existing_entries]
    assert len(entries) == len(existing_entries) + len(new_entries)
    return new_entries


def test_dry_run_reuses_model_and_tolerates_run_log_failure(
    spark, odd, trained, no_training, tmp_path, monkeypatch
):
    fail_before_marker(monkeypatch, "_committed")
    lots_df = Warehouse.over(spark, odd)["lots_enriched"]
    run = run_scoring(
        lots_df, trained.location, str(tmp_path), lookback_days=20, write=False
    )
    latest_date = max(
        lot["issue_date"]
        for lot in fetch_duckdb_rows(odd, "it_lots")
        if lot["issue_date"]
    )
    recent_lots = [
        lot
        for lot in fetch_duckdb_rows(odd, "live_it_lots")
        if (latest_date - lot["issue_date"]).days <= 20
    ]
    assert_same_rows(run.opportunities.drop(*MODEL_COLUMNS), recent_lots)
    assert (
        run.status == "SUCCESS"
        and not get_published_table(spark, str(tmp_path), "opportunities").exists()
    )


def test_retraining_error_is_logged_and_reraised(spark, empty, trained, tmp_path):
    with pytest.raises(InsufficientTrainingDataError):
        run_scoring(
            Warehouse.over(spark, empty)["lots_enriched"],
            trained.location,
            str(tmp_path),
            retrain=True,
        )
    (entry,) = _get_new_run_log_entries(spark, str(tmp_path), empty)
    assert entry["status"] == "FAILED" and "found 0" in entry["message"]


def test_scoring_run_is_skipped_when_bid_count_column_is_missing(spark, tmp_path):
    data_dir = write_dataset(tmp_path)
    target = str(tmp_path / "scores")
    lots_path = tmp_path / "lots.parquet"
    pq.write_table(
        pq.read_table(lots_path).drop_columns("nb_tenders_received"), lots_path
    )
    assert queries.opportunity_scoring_run(spark, data_dir, target).isEmpty()
    assert [
        entry["status"] for entry in _get_new_run_log_entries(spark, target, data_dir)
    ] == ["SKIPPED"]


def test_run_log_truncates_long_messages(spark, tmp_path):
    RunLog(spark, str(tmp_path)).record("task", "FAILED", "é" * 600)
    assert RunLog(spark, str(tmp_path)).read().first().message == "é" * 500


def test_resumed_daily_refresh_matches_uninterrupted_run(
    spark, medium, tmp_path, monkeypatch
):
    target = tmp_path / "daily"
    for marker, downstream_output in (
        ("ojs=202600124.finished", "stored/rejected_files"),
        ("gold/market_kpis", "model"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            fail_before_marker(patch, marker)
            queries.daily_refresh(spark, medium, str(target))
        assert not (target / downstream_output).exists()
    opportunities = collect_rows(queries.daily_refresh(spark, medium, str(target)))

    # The catch-up stops at a gap in the editions, so it never reaches the sample's last edition.
    unpacked_files = brute_force.unpack_editions(medium)
    skipped_edition = max(file["edition"] for file in unpacked_files)
    tables = brute_force.tables_after_ingest(
        medium, [file for file in unpacked_files if file["edition"] != skipped_edition]
    )
    expected_dir = write_dataset(tmp_path / "grown", **tables)
    layout = Layout(str(target))
    assert_same_rows(
        drop_columns(opportunities, *MODEL_COLUMNS),
        fetch_duckdb_rows(expected_dir, "live_it_lots"),
    )
    assert_scores_consistent(opportunities)
    assert_same_rows(
        Warehouse.over(spark, medium, layout.warehouse)["open_it_lots"],
        fetch_duckdb_rows(expected_dir, "open_it_lots"),
    )
    assert [
        entry["status"]
        for entry in _get_new_run_log_entries(spark, layout.scores, medium)
    ] == ["SUCCESS"]
