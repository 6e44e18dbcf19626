from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tendermill.operators.components import connected_components
from tendermill.sources.changes import ChangeLog, MergeSpec
from tendermill.sources.folders import (
    CHECKPOINT_DIR_KEY,
    Location,
    materialize,
    create_output_folder,
)
from tendermill.sources.schemas import INTEGER, columns
from tendermill.sources.tables import BatchTables, SnapshotTable
from tests.support import Stopped, assert_same_rows, make_df, fail_before_marker


def _collect_sorted_numbers(df) -> list[int]:
    return sorted(row.n for row in df.collect())


def _get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_multi_table_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables = BatchTables(
        spark, str(tmp_path), {"a": columns(n=INTEGER), "b": columns(n=INTEGER)}
    )
    batch_dfs = {"a": make_df(spark, n=[1]), "b": make_df(spark, n=[2])}
    fail_before_marker(monkeypatch, "_committed")
    with pytest.raises(Stopped):
        tables.append(batch_dfs, once="first")
    assert _collect_sorted_numbers(
        tables.read("a")
    ) == [] and not _get_data_file_mtimes(tmp_path)

    assert tables.append(batch_dfs, once="first") == tables.append(
        batch_dfs, once="first"
    )
    assert (
        _collect_sorted_numbers(tables.read("a")),
        _collect_sorted_numbers(tables.read("b")),
    ) == ([1], [2])
    assert_same_rows(spark.read.parquet(str(tmp_path / "a")), [{"n": 1}])


def test_recovers_batch_interrupted_after_commit_marker(spark, tmp_path, monkeypatch):
    def move_or_fail(source: Location, target: Location) -> None:
        if "/b/" in target.path:
            raise Stopped
        original_move_to(source, target)

    tables = BatchTables(spark, str(tmp_path), dict.fromkeys("ab", columns(n=INTEGER)))
    original_move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", move_or_fail)
        tables.append(
            {"a": make_df(spark, n=[1]), "b": make_df(spark, n=[2])}, once="first"
        )
    tables.append({"a": make_df(spark, n=[3])}, once="first")
    assert (
        _collect_sorted_numbers(tables.read("b")),
        _collect_sorted_numbers(tables.read("a")),
        tables.batches(),
    ) == ([2], [1], ["first"])


def test_schema_evolution_preserves_added_columns_across_batches(spark, tmp_path):
    for batch_df in (
        make_df(spark, n=[1]),
        make_df(spark, note=["new"], n=[2]),
        make_df(spark, n=[3]),
    ):
        tables = BatchTables(spark, str(tmp_path), {"a": columns(n=INTEGER)})
        tables.append({"a": batch_df})
    assert_same_rows(
        tables.read("a"),
        [{"n": 1, "note": None}, {"n": 2, "note": "new"}, {"n": 3, "note": None}],
    )


@pytest.mark.parametrize(("markers_written", "served"), [(0, [3]), (1, [4])])
def test_overwrites_and_failures_leave_one_complete_snapshot(
    spark, tmp_path, monkeypatch, markers_written, served
):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    for version in (1, 2, 3):
        table.replace(make_df(spark, n=[version]))
    fail_before_marker(monkeypatch, "_committed", skip=markers_written)
    with pytest.raises(Stopped):
        table.replace(make_df(spark, n=[4]))
    assert (
        _collect_sorted_numbers(table.read())
        == _collect_sorted_numbers(spark.read.parquet(table.location.path))
        == served
    )

    table.replace(make_df(spark, other=["schema"]))
    assert_same_rows(table.read(), [{"other": "schema"}])
    assert [file.parent.name for file in _get_data_file_mtimes(tmp_path)] == ["table"]


def test_snapshot_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        SnapshotTable(spark, str(tmp_path / "notes")).replace(make_df(spark, n=[1]))
    assert (tmp_path / "notes" / "mine.txt").read_text() == "keep"


def test_change_log_is_append_only_until_explicit_compaction(spark, tmp_path):
    merge_spec = MergeSpec(
        columns(day=INTEGER, n=INTEGER),
        ["day"],
        lambda df: df.groupBy("day").agg(F.sum("n").alias("n")),
    )
    change_log = ChangeLog(spark, str(tmp_path), {"sums": merge_spec})
    change_log.append({"sums": make_df(spark, day=[1, 2, None], n=[100, 200, 300])})
    initial_mtimes = _get_data_file_mtimes(tmp_path)
    for _ in range(40):
        change_log.append({"sums": make_df(spark, day=[2], n=[1])})
    assert _collect_sorted_numbers(change_log.read("sums")) == [100, 240, 300]
    assert (
        initial_mtimes.items() <= _get_data_file_mtimes(tmp_path).items()
        and change_log.log.read("sums").count() == 43
    )

    change_log.compact()
    change_log.append({"sums": make_df(spark, day=[None, 3], n=[5, 7]).coalesce(1)})
    assert _collect_sorted_numbers(change_log.read("sums")) == [7, 100, 240, 305]
    assert (
        sum("/changes/" in file for file in change_log.read("sums").inputFiles()) == 1
    )


def test_connected_components_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(
        create_output_folder(spark, "test").removeprefix("file:")
    ).parent
    existing_dirs = set(checkpoint_dir.glob("components-*"))
    assert (
        connected_components(
            make_df(spark, a=list(range(9)), b=list(range(1, 10)))
        ).count()
        == 9
    )
    assert len(set(checkpoint_dir.glob("components-*")) - existing_dirs) == 1


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert (
        Path(
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        ).name
        in file
    )


def test_cluster_without_checkpoint_directory_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_output_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
