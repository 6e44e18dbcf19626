from dataclasses import replace

import pytest

from tendermill.reports import queries as reports
from tendermill.sources.dataset import Dataset
from tendermill.warehouse import queries, upkeep
from tendermill.warehouse.models import MODELS, Warehouse, select_with_ancestors
from tendermill.warehouse.quality import ColumnCheck, run_checks
from tendermill.warehouse.silver import RECENCY_COLUMNS
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    read_rows,
    fetch_duckdb_rows,
    fail_before_marker,
    drop_columns,
    write_dataset,
    write_rows,
)


def test_model_selection_includes_ancestors():
    bronze_models = {"clean_lots", "clean_notices", "organizations"}
    assert select_with_ancestors(["market_kpis"]) == {
        "market_kpis",
        "lots_enriched",
        *bronze_models,
    }
    assert select_with_ancestors(["bronze"]) == {
        "clean_notices",
        "clean_lots",
        "award_criteria",
        "organizations",
    }
    with pytest.raises(ValueError, match="platinum"):
        select_with_ancestors(["platinum"])


def test_sql_and_reports_read_materialized_warehouse_until_rebuilt(
    spark, odd, empty, tmp_path
):
    warehouse_dir = str(tmp_path)
    Warehouse.over(spark, odd, warehouse_dir).build("market_kpis", "award_summary")
    assert all(
        "/silver/lots_enriched/" in file
        for file in spark.table("gold_award_summary").inputFiles()
    )
    assert_same_rows(
        spark.sql("SELECT * FROM gold_market_kpis"),
        fetch_duckdb_rows(odd, "market_kpis"),
    )
    assert_same_rows(
        reports.market_summary(spark, empty, warehouse_dir),
        fetch_duckdb_rows(odd, "market_summary"),
    )

    queries.market_kpis(spark, empty, warehouse_dir)
    assert reports.notice_volume_by_date(spark, odd, warehouse_dir).isEmpty()


def test_model_failure_skips_downstream_models(spark, small, tmp_path, monkeypatch):
    def fail(*_inputs):
        raise Stopped

    monkeypatch.setitem(
        MODELS, "lots_enriched", replace(MODELS["lots_enriched"], define=fail)
    )
    with pytest.raises(Stopped):
        Warehouse.over(spark, small, str(tmp_path)).build("gold")
    assert not (tmp_path / "gold").exists()


def test_missing_scores_and_run_log_are_treated_as_empty(spark, small, tmp_path):
    for name in ("lots", "notices", "organizations", "cpv_codes"):
        write_rows(tmp_path / f"{name}.parquet", name, read_rows(small, name))
    null_scores = {"opportunity_score": None, "predicted_competition": None}
    expected_rows = [
        row | null_scores for row in fetch_duckdb_rows(small, "open_it_lots")
    ]
    assert_same_rows(queries.open_it_lots(spark, str(tmp_path)), expected_rows)
    assert reports.recent_runs(spark, str(tmp_path)).collect() == []


def test_quality_checks_distinguish_nulls_duplicates_and_empty_strings(spark, tmp_path):
    lots = [{"lot_id": value} for value in ("a", "a", "a", "A", "", None, None)]
    dataset = Dataset(spark, write_dataset(tmp_path, lots=lots))
    results_df = run_checks(
        dataset.read,
        [
            ColumnCheck("lots", "lot_id", "unique"),
            ColumnCheck("lots", "lot_id", "not_null"),
        ],
    )
    outcomes = sorted(tuple(row)[2:] for row in results_df.collect())
    assert outcomes == [("not_null", 7, 2, 2, False), ("unique", 7, 1, 3, False)]


@pytest.mark.parametrize("dataset", ["odd", "medium"])
def test_corrections_upsert_only_newer_versions_even_after_failure(
    spark, request, dataset, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(dataset)
    target = str(tmp_path / "current")
    incoming_rows = drop_columns(
        brute_force.shred_files(read_rows(data_dir, "notice_files"))["notices"], "path"
    )
    stored_rows = fetch_duckdb_rows(data_dir, "latest_notices")
    expected_by_id = {
        row["notice_publication_id"]: row | {"action": "unchanged"}
        for row in stored_rows
    }

    def get_recency_key(row):
        return [(row[column] is not None, row[column]) for column in RECENCY_COLUMNS]

    for row in fetch_duckdb_rows(
        write_dataset(tmp_path / "incoming", notices=incoming_rows), "latest_notices"
    ):
        existing_row = expected_by_id.get(row["notice_publication_id"])
        if existing_row is None or get_recency_key(row) > get_recency_key(existing_row):
            expected_by_id[row["notice_publication_id"]] = row | {
                "action": "updated" if existing_row else "inserted"
            }

    fail_before_marker(monkeypatch, "_committed", skip=1)
    with pytest.raises(Stopped):
        queries.apply_notice_corrections(spark, data_dir, target)
    assert_same_rows(upkeep.CurrentNotices(spark, target).read(), stored_rows)
    assert_same_rows(
        queries.apply_notice_corrections(spark, data_dir, target),
        expected_by_id.values(),
    )
    expected_on_rerun = [
        row | {"action": "unchanged"} for row in expected_by_id.values()
    ]
    assert_same_rows(
        queries.apply_notice_corrections(spark, data_dir, target), expected_on_rerun
    )


@pytest.mark.parametrize("dataset", ["odd", "medium"])
def test_incremental_kpi_refresh_matches_full_recompute(
    spark, request, dataset, tmp_path
):
    data_dir = request.getfixturevalue(dataset)
    post_ingest_dir = write_dataset(
        tmp_path, **brute_force.tables_after_ingest(data_dir)
    )
    assert_same_rows(
        queries.refresh_market_kpis(spark, data_dir),
        fetch_duckdb_rows(post_ingest_dir, "market_kpis"),
    )
