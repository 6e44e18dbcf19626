"""Test helpers for building small datasets and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tendermill.plain_sql import standalone_sql
from tendermill.sources.folders import Location
from tendermill.sources.schemas import SOURCE_TABLES

Rows = list[dict]


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write source table rows to a Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[table_name])), path
    )


def write_dataset(folder: Path, **tables: Rows) -> str:
    """Write all source tables to ``folder`` and return its path. Tables not provided are written empty."""
    for name in SOURCE_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_files(root: Path, contents: dict[str, str]) -> None:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content, encoding="utf-8")


def read_rows(data_dir: str, table_name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark, **columns: list) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, expression, *inputs: list) -> list:
    """Evaluate ``expression(*columns)`` with one column per input list and return the resulting values."""
    df = make_df(spark, **{f"input_{i}": values for i, values in enumerate(inputs)})
    return (
        df.select(expression(*(df[name] for name in df.columns)))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def run_duckdb_query(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's plain SQL statements in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(standalone_sql(statement_name)).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, statement_name: str) -> Rows:
    return run_duckdb_query(data_dir, statement_name).to_pylist()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> Rows:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def only(rows: Iterable[dict], *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows: Iterable[dict], *columns: str) -> Rows:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _normalize_row(row: dict) -> dict:
    return {
        name: (
            value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
            if isinstance(value, datetime)
            else value
        )
        for name, value in sorted(row.items())
    }


def _sort_key(row: dict) -> tuple:
    floats = [value for value in row.values() if isinstance(value, float)]
    return [
        "" if isinstance(value, float) else repr(value) for value in row.values()
    ], [f"{n:.8e}" for n in floats]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        diffs = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not diffs, f"(actual, expected) {diffs} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_scores_consistent(rows: Rows) -> None:
    """Assert that win probability and expected value are consistent with the model's prediction."""
    assert rows
    for row in rows:
        assert 0 <= row["p_low_competition"] <= 1
        expected_p_win = (
            0.5 * row["p_low_competition"]
            + 0.3 * row["affinity_score"]
            + 0.2 * row["cpv_relevance"]
        )
        assert _values_equal(row["p_win"], expected_p_win)
        assert _values_equal(
            row["expected_value"], (row["value_eur"] or 0) * row["p_win"]
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class ShuffleStats(NamedTuple):
    rows: int
    size: int


@contextmanager
def shuffles(spark) -> Iterator[list[ShuffleStats]]:
    """Yield a list that is populated on exit with the shuffle write metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stats = []
    sc.addJobTag(job_tag)
    try:
        yield stats
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            last_attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            stats.append(
                ShuffleStats(
                    last_attempt.shuffleWriteRecords(), last_attempt.shuffleWriteBytes()
                )
            )


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_marker(
    monkeypatch: pytest.MonkeyPatch, path_substring: str, skip: int = 0
) -> None:
    """Raise ``Stopped`` once, before writing a marker whose path contains ``path_substring``, after ``skip`` matches."""
    original_write_text = Location.write_text
    matched_paths = []

    def write_or_fail(location: Location, text: str = "") -> None:
        if path_substring in location.path:
            matched_paths.append(location.path)
            if len(matched_paths) == skip + 1:
                raise Stopped(location.path)
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", write_or_fail)
