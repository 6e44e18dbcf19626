"""Parquet tables with crash-safe writes.

A table is a plain directory of Parquet files that any reader can scan. New rows are staged outside it, committed by
writing a small marker file, and only then moved into the directory. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tendermill.session import run_concurrently
from tendermill.sources.dataset import empty_df
from tendermill.sources.folders import Location

# The column that :meth:`BatchTables.append_batches` uses to partition rows into batches.
BATCH_COLUMN = "_batch"

_COMMIT_MARKER = "_committed"
_STAGING_SUFFIX = ".moving"
# The tables are mostly text, which zstd compresses much better than Spark's default codec.
_COMPRESSION_CODEC = "zstd"


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", _COMPRESSION_CODEC)


class BatchTables:
    """Append-only tables, one directory each under ``location``. A batch is committed atomically across them."""

    def __init__(
        self, spark: SparkSession, location: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.schemas = schemas
        self._markers = self.location / _COMMIT_MARKER

    def create(self) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        if missing := [
            name for name in self.schemas if not (self.location / name).exists()
        ]:
            self.append(
                {name: empty_df(self.spark, self.schema(name)) for name in missing}
            )

    def batches(self) -> list[str]:
        """Return the sorted ids of all committed batches."""
        return [
            name.removesuffix(_STAGING_SUFFIX)
            for name in self._markers.names()
            if not name.startswith(".")
        ]

    def schema(self, name: str) -> StructType:
        """Return a table's declared columns, followed by those added through schema evolution."""
        columns_dir = self.location / "_columns" / name
        field_specs = [
            json.loads((columns_dir / filename).read_text())
            for filename in columns_dir.names()
            if not filename.startswith(".")
        ]
        added_fields = [
            StructField.fromJson(spec)
            for spec in field_specs
            if spec["name"] not in self.schemas[name].names
        ]
        return StructType([*self.schemas[name], *added_fields])

    def widen(self, name: str, schema: StructType) -> None:
        """Add missing columns to a table's schema. Existing rows are not rewritten and read them as null."""
        existing_columns = self.schema(name).names
        for position, field in enumerate(
            (field for field in schema if field.name not in existing_columns),
            len(existing_columns),
        ):
            (self.location / "_columns" / name / f"{position:05d}").write_text(
                field.json()
            )

    def read(self, name: str, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read a table's current contents, optionally restricted to the given batches."""
        self._finish_moves()
        table_dir = self.location / name
        schema = self.schema(name)
        if not table_dir.exists() or (batch_ids is not None and not batch_ids):
            return empty_df(self.spark, schema)
        pattern = None if batch_ids is None else f"{{{','.join(batch_ids)}}}.*"
        return self.spark.read.schema(schema).parquet(
            table_dir.path, pathGlobFilter=pattern
        )

    def append(self, dfs: Mapping[str, DataFrame], once: str | None = None) -> str:
        """Append DataFrames keyed by table name as one batch and return its id. Tables are updated in the order given.

        If set, ``once`` is used as the batch id and an already committed batch is skipped, making replays idempotent.
        """
        batch_id = once or uuid4().hex
        if batch_id not in self.batches():
            with self._draft(dfs) as staging_dir:
                run_concurrently(
                    self.spark,
                    lambda name: _compressed_writer(dfs[name]).parquet(
                        (staging_dir / name).path
                    ),
                    dfs,
                )
                self._commit(
                    batch_id, {name: f"{staging_dir.name}/{name}" for name in dfs}
                )
        return batch_id

    def append_batches(self, dfs: Mapping[str, DataFrame]) -> list[str]:
        """:meth:`append` one batch per distinct value of ``BATCH_COLUMN`` and return the batch ids.

        Each table is written by a single job, regardless of the number of batches.
        """

        def write_table(name: str) -> None:
            _compressed_writer(dfs[name].hint("rebalance", BATCH_COLUMN)).partitionBy(
                BATCH_COLUMN
            ).parquet((staging_dir / name).path)

        with self._draft(
            {name: df.drop(BATCH_COLUMN) for name, df in dfs.items()}
        ) as staging_dir:
            run_concurrently(self.spark, write_table, dfs)
            partitions = sorted(
                {
                    partition
                    for name in dfs
                    for partition in (staging_dir / name).names()
                    if partition.startswith(BATCH_COLUMN)
                }
            )
            partition_by_batch = {
                f"{staging_dir.name}-{index}": partition
                for index, partition in enumerate(partitions)
            }
            for batch_id, partition in partition_by_batch.items():
                self._commit(
                    batch_id,
                    {name: f"{staging_dir.name}/{name}/{partition}" for name in dfs},
                )
        return list(partition_by_batch)

    @contextmanager
    def _draft(self, dfs: Mapping[str, DataFrame]) -> Iterator[Location]:
        """Yield a new staging directory outside the tables. It is deleted on exit unless a commit is still pending."""
        self._finish_moves()
        for name, df in dfs.items():
            self.widen(name, df.schema)
        staging_dir = self.location / "_drafts" / uuid4().hex
        try:
            yield staging_dir
        finally:
            if not self._moving():
                staging_dir.discard()

    def _commit(self, batch_id: str, staged_paths: Mapping[str, str]) -> None:
        marker = self._markers / f"{batch_id}{_STAGING_SUFFIX}"
        marker.write_text(json.dumps(staged_paths))
        self._move_in(marker)

    def _moving(self) -> list[Location]:
        return [
            self._markers / name
            for name in self._markers.names()
            if name.endswith(_STAGING_SUFFIX)
        ]

    def _finish_moves(self) -> None:
        """Complete any commit that was interrupted after its marker was written."""
        for marker in self._moving():
            self._move_in(marker)

    def _move_in(self, marker: Location) -> None:
        batch_id = marker.name.removesuffix(_STAGING_SUFFIX)
        for name, path in json.loads(marker.read_text()).items():
            staging_dir = self.location / "_drafts" / path
            for filename in staging_dir.names():
                if filename.endswith(".parquet"):
                    (staging_dir / filename).move_to(
                        self.location / name / f"{batch_id}.{filename}"
                    )
        marker.move_to(self._markers / batch_id)


class SnapshotTable:
    """A table that is fully replaced, schema included, using Spark's overwrite mode.

    Overwriting isn't atomic, so new rows for an existing table are first written to a staging directory. :meth:`read`
    uses the staged copy until the overwrite completes, after which the copy is deleted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)
        sidecar_dir = self.location.parent / f"_{self.location.name}"
        self._claim = sidecar_dir / "claimed"
        self._next = sidecar_dir / "next"

    def _current(self) -> Location | None:
        return next(
            (
                folder
                for folder in (self._next, self.location)
                if (folder / _COMMIT_MARKER).exists()
            ),
            None,
        )

    def exists(self) -> bool:
        return self._current() is not None

    def details(self) -> dict:
        """Return the commit metadata recorded when the table was last replaced."""
        current = self._current()
        return json.loads((current / _COMMIT_MARKER).read_text()) if current else {}

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        return self.spark.read.parquet(current.path)

    def replace(self, df: DataFrame, **details) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data. Raise if the directory holds unrelated files."""
        if not self._claim.exists():
            if self.location.names():
                raise FileExistsError(
                    f"{self.location.path} holds files that weren't written as this table"
                )
            self._claim.write_text()
        if self._current() is self._next:
            self._write(self.read(), self.location, self.details())

        if self.exists():
            self._write(df, self._next, details)
            self._write(self.read(), self.location, details)
            (self._next / _COMMIT_MARKER).discard()
            self._next.discard()
        else:
            self._write(df, self.location, details)
        return self.spark.read.schema(df.schema).parquet(self.location.path)

    @staticmethod
    def _write(df: DataFrame, folder: Location, details: dict) -> None:
        _compressed_writer(df).parquet(folder.path, mode="overwrite")
        (folder / _COMMIT_MARKER).write_text(json.dumps(details))
