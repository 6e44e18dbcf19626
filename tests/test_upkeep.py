"""Test that the cost of an incremental update scales with the size of the change, not the table's history."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tendermill.cli import main
from tendermill.ingestion import loading
from tendermill.sources.dataset import Dataset
from tendermill.sources.landing import Landing
from tendermill.streaming.rollups import Rollup, volume_rollup
from tendermill.vocabulary import NOTICE_ID
from tendermill.warehouse import bronze, upkeep
from tests.odd_rows import files, notice_xml
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    fetch_duckdb_rows,
    write_dataset,
)

DAYS = [(date(2026, 1, 1) + timedelta(offset)).isoformat() for offset in range(10)]


def _count_written_rows(folder: Path, batch_id: str) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.glob(f"{batch_id}.*"))


def _make_notices(source_file: str, notices_per_day: int) -> list[dict]:
    """Build notices for each day, with a distinct type per notice within a day. The rows can also be used as lots."""
    return [
        {
            NOTICE_ID: f"{day}/{i}",
            "notice_type": f"type {i}",
            "issue_date": day,
            "source_file": source_file,
        }
        for day in DAYS
        for i in range(notices_per_day)
    ]


def test_corrections_across_all_days_rewrite_only_affected_notices_and_groups(
    spark, tmp_path
):
    initial_rows = _make_notices("a", 20)
    corrections = [row | {"notice_type": "type 1"} for row in _make_notices("b", 1)]
    dataset = Dataset(
        spark, write_dataset(tmp_path / "data", notices=initial_rows, lots=initial_rows)
    )
    corrections_df = Dataset(
        spark, write_dataset(tmp_path / "new", notices=corrections)
    ).read("notices")
    stored_tables = loading.bootstrap_stored_tables(
        spark,
        {name: dataset.read(name) for name in ("notices", "lots")},
        str(tmp_path / "all"),
    )
    current_notices = upkeep.CurrentNotices(spark, str(tmp_path / "notices"))
    kpis = upkeep.MarketKpis(spark, str(tmp_path / "kpis"))

    kpis.refresh(stored_tables, dataset.read("cpv_codes"))
    stored_tables.append({"notices": corrections_df})
    for notices_df in (dataset.read("notices"), corrections_df, corrections_df):
        current_notices.merge(bronze.clean_notices(notices_df))
        kpis.refresh(stored_tables, dataset.read("cpv_codes"))

    assert (current_notices.changes.n_changes(), kpis.changes.n_changes()) == (2, 2)
    change_paths = (
        "notices/changes/notices",
        "kpis/changes/subtotals",
        "kpis/changes/kpis",
    )
    assert [
        _count_written_rows(tmp_path / path, "change-000000001")
        for path in change_paths
    ] == [10, 10, 20]
    combined_dir = write_dataset(
        tmp_path / "grown", notices=initial_rows + corrections, lots=initial_rows
    )
    for table_type, table, query_name in (
        ("kpis", kpis, "market_kpis"),
        ("notices", current_notices, "latest_notices"),
    ):
        assert_same_rows(table.read(), fetch_duckdb_rows(combined_dir, query_name))
        main(["compact", table_type, str(tmp_path / table_type)], spark)
        assert all("/compacted/" in file for file in table.read().inputFiles())
        assert_same_rows(table.read(), fetch_duckdb_rows(combined_dir, query_name))


def test_issue_date_correction_deletes_old_date_kpis_without_rewriting_other_dates(
    spark, tmp_path
):
    notices = [
        {
            NOTICE_ID: notice_id,
            "notice_type": "ContractNotice",
            "issue_date": day,
            "source_file": notice_id,
        }
        for notice_id, day in (("moves", "2026-01-01"), ("stays", "2026-01-02"))
    ]
    correction_files = files({"new.xml": notice_xml("moves", issued="2026-01-03")})
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, notices=notices, lots=notices, notice_files=correction_files
        ),
    )
    stored_tables = loading.bootstrap_stored_tables(
        spark,
        {name: dataset.read(name) for name in ("notices", "lots")},
        str(tmp_path / "all"),
    )
    kpis = upkeep.MarketKpis(spark, str(tmp_path / "kpis"))

    kpis.refresh(stored_tables, dataset.read("cpv_codes"))
    loading.ingest_new_files(
        Landing(spark, packed=dataset.read("notice_files")), str(tmp_path / "all")
    )
    for _ in range(2):
        kpis.refresh(stored_tables, dataset.read("cpv_codes"))

    assert sorted(row["issue_date"].day for row in collect_rows(kpis.read())) == [2, 3]
    _, correction_batch_id = kpis.changes.log.batches()
    written_rows = collect_rows(kpis.changes.log.read("kpis", [correction_batch_id]))
    assert {(row["issue_date"].day, row["lots"]) for row in written_rows} == {
        (1, None),
        (3, 1),
    }


def test_rows_aggregated_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    original_aggregate = Rollup._added_up
    row_counts = []
    rollup = volume_rollup(spark, str(tmp_path))
    monkeypatch.setattr(
        Rollup,
        "_added_up",
        lambda self, df: row_counts.append(df.count()) or original_aggregate(self, df),
    )
    for batch_id in range(20):
        group_columns = {
            "publication_date": [date(2026, 1, 1)] * 2,
            "notice_type": ["any"] * 2,
        }
        batch_df = make_df(
            spark,
            **group_columns,
            notice_publication_id=["always", f"only {batch_id}"],
            deliveries=[1, 1],
        )
        rollup.add(batch_df, f"stream-{batch_id:02d}")
    assert row_counts == [4] + [3] * 19
    assert tuple(rollup.read().first())[2:] == (21, 40)
