"""Test that streaming jobs match batch results across multiple micro-batches, failures and restarts."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import materialize
from tendermill.streaming import arrivals, files, queries, rollups, runner
from tendermill.warehouse import bronze
from tendermill.warehouse.silver import LotContext
from tests import brute_force, odd_rows
from tests.support import (
    Stopped,
    assert_same_rows,
    read_rows,
    fetch_duckdb_rows,
    fail_before_marker,
    write_files,
    write_rows,
)

NUM_BATCHES = 3
# Simulate a late-arriving file: this part is written last, but its modification time is years before the others.
LATE_PART, LONG_AGO = 1, 1_000_000_000


class MicroBatchSource:
    """Streaming source that splits a table into part files, one per micro-batch."""

    def __init__(self, spark, data_dir, table, folder):
        self.rows = read_rows(data_dir, table)
        self.table = table
        self.folder = folder
        self.data = Dataset(spark, str(folder))

    def deliver(self, *parts):
        for part in parts:
            file_path = self.folder / f"{self.table}.parquet" / f"{part}.parquet"
            write_rows(file_path, self.table, self.rows[part::NUM_BATCHES])
            if part == LATE_PART:
                os.utime(file_path, (LONG_AGO, LONG_AGO))
        return self.data.stream(self.table, files_per_trigger=1)


@pytest.fixture(scope="module")
def context(spark, odd):
    dataset = Dataset(spark, odd)
    return LotContext.of(
        bronze.clean_notices(dataset.read("notices")),
        dataset.read("organizations"),
        dataset.read("cpv_codes"),
    )


@pytest.fixture
def replayed(spark, odd, tmp_path, monkeypatch):
    """Return a runner that fails a job between writing and checkpointing its second batch, then restarts it."""

    def drain_with_failure(stream, target, apply):
        def apply_then_fail(batch_df, batch_label):
            apply(batch_df, batch_label)
            if batch_label.endswith("1"):
                raise Stopped

        runner.drain_in_batches(stream, target, apply_then_fail)

    def run_with_restart(table, job):
        source = MicroBatchSource(spark, odd, table, tmp_path)
        target = str(tmp_path / "target")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            for module in (arrivals, rollups):
                patch.setattr(module, "drain_in_batches", drain_with_failure)
            job(source.deliver(2, 0), target)
        return job(source.deliver(1), target)

    return run_with_restart


def test_current_notices(replayed, odd):
    assert_same_rows(
        replayed("notices", arrivals.current_notices),
        fetch_duckdb_rows(odd, "latest_notices"),
    )


def test_notice_volume(replayed, odd):
    assert_same_rows(
        replayed("notices", rollups.notice_volume),
        fetch_duckdb_rows(odd, "stream_notice_volume"),
    )


def test_market_kpis(replayed, odd, context):
    kpis_df = replayed(
        "lots", lambda lots_df, target: rollups.market_kpis(lots_df, context, target)
    )
    assert_same_rows(kpis_df, fetch_duckdb_rows(odd, "market_kpis"))


def _expected_file_outcomes(notice_files: list[dict]) -> list[dict]:
    tables = brute_force.shred_files(notice_files)
    child_tables = {
        "lot_rows": "lots",
        "criterion_rows": "award_criteria",
        "organization_rows": "organizations",
    }
    counts = {
        column: Counter(row["path"] for row in tables[table])
        for column, table in child_tables.items()
    }
    return [
        {"path": row["path"], "outcome": row.get("reason", "stored")}
        | {"notice_publication_id": row.get("notice_publication_id")}
        | {column: counts[column][row["path"]] for column in counts}
        for row in tables["notices"] + tables["rejected_files"]
    ]


def test_packed_files_are_ingested_exactly_once_after_restart(
    spark, odd, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, odd, "notice_files", tmp_path)
    target = str(tmp_path / "target")
    source.deliver(2, 0)
    fail_before_marker(monkeypatch, "_committed/stream", skip=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        queries.stream_notice_files(spark, str(tmp_path), target, batch_size=16)
    assert 0 < files.file_outcomes(files.get_file_tables(spark, target)).count() <= 16

    source.deliver(1)
    outcomes_df = queries.stream_notice_files(
        spark, str(tmp_path), target, batch_size=40
    )
    assert_same_rows(
        outcomes_df, _expected_file_outcomes(read_rows(odd, "notice_files"))
    )


def test_landing_folder_is_ingested_incrementally(spark, tmp_path):
    xml_by_path = {
        path: content
        for path, content in odd_rows.EDGE_CASE_FILES.items()
        if path.startswith("landing/")
    }
    xml_by_path["landing/with space/é 1%.xml"] = odd_rows.notice_xml("odd-named")
    for paths in (list(xml_by_path)[:6], list(xml_by_path)[6:]):
        write_files(tmp_path, {path: xml_by_path[path] for path in paths})
        tables = files.ingest_folder(
            spark, str(tmp_path / "landing"), str(tmp_path / "target")
        )
    assert_same_rows(
        files.file_outcomes(tables),
        _expected_file_outcomes(odd_rows.files(xml_by_path)),
    )
