import os
from collections import Counter
from datetime import UTC, datetime

import pytest

from tendermill.ingestion import batching, loading, queries
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import STORED_TABLES
from tendermill.sources.tables import BatchTables
from tests import brute_force
from tests.odd_rows import EDGE_CASE_FILES, files, notice_xml
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    collect_rows,
    fail_before_marker,
    write_dataset,
    write_files,
)


@pytest.mark.parametrize("batch_size", [1, 5, 30, 1_000])
def test_batch_size_is_bounded_and_partitions_scale_with_backlog(
    spark, monkeypatch, batch_size
):
    monkeypatch.setattr(batching, "FILES_PER_TASK", 2)
    backlog_df = batching.repartition_backlog(
        make_df(spark, path=[f"file-{i}" for i in range(200)]), 200
    )
    assert backlog_df.rdd.getNumPartitions() == max(
        100, spark.sparkContext.defaultParallelism
    )
    sizes = Counter(
        name
        for (name,) in backlog_df.select(
            batching.batch_name(spark, batch_size)
        ).collect()
    )
    assert max(sizes.values()) <= batch_size and sizes.total() == 200


@pytest.mark.parametrize("load", [loading.ingest_new_files, loading.insert_unseen_keys])
def test_stored_table_reads_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch, load
):
    def spy_read(tables, name, batches=None):
        read_counts[tables.location.name] += 1
        return original_read(tables, name, batches)

    original_read = BatchTables.read
    read_counts = Counter()
    monkeypatch.setattr(BatchTables, "read", spy_read)
    write_files(
        tmp_path, {f"landing/{i}.xml": notice_xml(f"notice {i}") for i in range(12)}
    )
    multi_batch = load(
        Landing(spark, str(tmp_path / "landing")), str(tmp_path / "many"), batch_size=1
    )
    single_batch = load(
        Landing(spark, str(tmp_path / "landing")),
        str(tmp_path / "one"),
        batch_size=10_000,
    )
    assert len(multi_batch.tables.batches()) - len(single_batch.tables.batches()) == 11
    assert (
        read_counts["many"] == read_counts["one"]
        and multi_batch.new_rows == single_batch.new_rows
    )


@pytest.mark.parametrize(("level", "counted_at_once"), [("WARNING", 0), ("INFO", 1)])
def test_new_row_counts_are_computed_lazily_and_cached(
    spark, tmp_path, monkeypatch, caplog, level, counted_at_once
):
    original_row_counts = loading.row_counts
    calls = []
    monkeypatch.setattr(
        loading,
        "row_counts",
        lambda tables: calls.append(1) or original_row_counts(tables),
    )
    caplog.set_level(level, loading.log.name)
    # Synthetic files: a duplicated notice, a truncated file and a notice without an ID.
    contents = {
        "a": notice_xml("twice"),
        "b": notice_xml("twice"),
        "c": "<N>",
        "d": "<N/>",
    }
    write_files(
        tmp_path, {f"landing/{name}.xml": content for name, content in contents.items()}
    )
    result = loading.ingest_new_files(
        Landing(spark, str(tmp_path / "landing")), str(tmp_path / "target")
    )
    assert len(calls) == caplog.text.count("'notices': 2") == counted_at_once

    result.tables.append({"notices": result.tables.read("notices")})
    assert (
        result.new_rows["notices"],
        result.malformed_files,
        result.files_without_id,
    ) == (2, 1, 1)
    assert len(calls) == 1


def test_lot_details_evolve_schema_and_persist_after_default_ingest(spark, tmp_path):
    def ingest(name: str, **options):
        codes_xml = "".join(
            f"<AdditionalCommodityClassification><ItemClassificationCode>{code}</ItemClassificationCode>"
            "</AdditionalCommodityClassification>"
            for code in (" 48 ", "72")
        )
        lot_xml = f"<ProcurementProjectLot><ProcurementProject>{codes_xml}</ProcurementProject></ProcurementProjectLot>"
        write_files(
            tmp_path,
            {
                f"landing/{name}.xml": f"<N><NoticePublicationID>{name}</NoticePublicationID>{lot_xml}</N>"
            },
        )
        os.utime(tmp_path / f"landing/{name}.xml", (0, landed_at.timestamp()))
        return loading.ingest_new_files(
            Landing(spark, str(tmp_path / "landing")),
            str(tmp_path / "stored"),
            **options,
        )

    landed_at = datetime(2026, 5, 1, 12, tzinfo=UTC)
    ingest("a")
    ingest("b", lot_details=True)
    lots = collect_rows(
        ingest("c").tables.read("lots").orderBy("notice_publication_id")
    )
    added_values = [(lot["additional_cpv_code"], lot["landed_at"]) for lot in lots]
    assert added_values == [(None, None), ("48", landed_at), (None, None)]


def test_added_columns_leave_existing_columns_unchanged(spark, odd):
    lots_df = queries.ingest_added_columns(spark, odd)
    expected = brute_force.tables_after_ingest(odd)["lots"]
    assert lots_df.columns[-2:] == ["additional_cpv_code", "landed_at"]
    assert_same_rows(lots_df.drop(*lots_df.columns[-2:]), expected)
    assert 0 < lots_df.filter("landed_at IS NOT NULL").count() < len(expected)


def test_ingest_returns_row_counts_per_notice_for_updated_tables(spark, medium):
    expected_tables = brute_force.tables_after_ingest(medium)
    counts = {
        column: Counter(row["notice_publication_id"] for row in expected_tables[table])
        for table, column in loading.ROW_COUNT_COLUMNS.items()
    }
    expected = [
        {
            "notice_publication_id": notice_id,
            **{column: counts[column][notice_id] for column in counts},
        }
        for notice_id in set().union(*counts.values())
    ]
    assert_same_rows(queries.ingest_new_notices(spark, medium), expected)


def test_ingest_resumes_with_new_batch_size_and_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    fail_before_marker(monkeypatch, "_committed", skip=2)
    with pytest.raises(Stopped):
        queries.ingest_new_notices(spark, odd, str(tmp_path), batch_size=16)
    for batch_size in (24, None):
        queries.ingest_new_notices(spark, odd, str(tmp_path), batch_size)

    tables = loading.stored_tables(spark, str(tmp_path))
    expected = brute_force.tables_after_ingest(odd)
    for name in STORED_TABLES:
        assert_same_rows(tables.read(name), expected[name])
    assert (
        tables.read(loading.QUARANTINE_TABLE)
        .groupBy("path")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_ingest_creates_tables_from_landing_directory(spark, tmp_path):
    contents = {
        path: content
        for path, content in EDGE_CASE_FILES.items()
        if path.startswith("landing/")
    }
    write_files(tmp_path, contents)
    result = loading.ingest_new_files(
        Landing(spark, str(tmp_path / "landing")), str(tmp_path / "new" / "target")
    )

    expected = brute_force.tables_after_ingest(
        write_dataset(tmp_path / "data", notice_files=files(contents))
    )
    for name in STORED_TABLES:
        assert_same_rows(result.tables.read(name), expected[name])
    assert result.new_rows == {name: len(expected[name]) for name in STORED_TABLES}
    rejected = brute_force.shred_files(files(contents))["rejected_files"]
    assert_same_rows(
        result.tables.read(loading.QUARANTINE_TABLE).drop("detail"), rejected
    )
    assert (result.malformed_files, result.files_without_id) == (6, 2)


def test_files_with_same_name_are_deduplicated_across_batches(spark, tmp_path):
    write_files(
        tmp_path,
        {
            path: content
            for path, content in EDGE_CASE_FILES.items()
            if path.endswith("twice.xml")
        },
    )
    result = loading.ingest_new_files(
        Landing(spark, str(tmp_path / "landing")),
        str(tmp_path / "target"),
        batch_size=1,
    )
    assert [lot.name for lot in result.tables.read("lots").collect()] == ["taken"]


def test_empty_landing_zone_creates_empty_tables_with_schemas(spark, tmp_path):
    result = loading.ingest_new_files(
        Landing(spark, str(tmp_path / "landing")), str(tmp_path / "target")
    )
    assert result.new_rows == dict.fromkeys(STORED_TABLES, 0)
    assert (
        spark.read.parquet(str(tmp_path / "target" / "lots")).schema
        == STORED_TABLES["lots"]
    )


def test_keyed_load_matches_brute_force(spark, medium):
    assert_same_rows(
        queries.load_notices_keyed(spark, medium), brute_force.keyed(medium)["lots"]
    )


def test_keyed_load_resumes_after_failure_without_duplicates(
    spark, odd, tmp_path, monkeypatch
):
    fail_before_marker(monkeypatch, "_committed", skip=2)
    with pytest.raises(Stopped):
        queries.load_notices_keyed(spark, odd, str(tmp_path), batch_size=16)
    queries.load_notices_keyed(spark, odd, str(tmp_path), batch_size=32)

    tables = loading.keyed_tables(spark, str(tmp_path))
    for name, expected in brute_force.keyed(odd).items():
        assert_same_rows(tables.read(name), expected)
