"""Merge-on-read tables backed by an append-only change log, so updates write only the changed rows."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermill.operators.joins import semi_join, anti_join
from tendermill.sources.folders import materialized
from tendermill.sources.tables import BatchTables, SnapshotTable


class MergeSpec(NamedTuple):
    """A table's schema, key columns, and the ``merge`` function that combines rows with the same key across changes."""

    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]


class ChangeLog:
    """A group of ``tables`` committed together, plus any ``append_only`` tables, which are read directly from ``log``.

    Reads merge only the keys that changed since the first batch or the last :meth:`compact`. Compaction is not
    automatic; run it when reads become slow.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, MergeSpec],
        **append_only: StructType,
    ):
        self.tables = tables
        self.log = BatchTables(
            spark,
            f"{location}/changes",
            {name: tables[name].schema for name in tables} | append_only,
        )
        self._compacted = {
            name: SnapshotTable(spark, f"{location}/compacted/{name}")
            for name in tables
        }

    def n_changes(self) -> int:
        return len(self.log.batches())

    def append(self, changes: Mapping[str, DataFrame], label: str | None = None) -> str:
        """Commit one batch of already merged changes. Labels must be increasing; a duplicate label is skipped."""
        return self.log.append(changes, once=label or f"change-{self.n_changes():09d}")

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in ``among``."""
        (_, key, merge), snapshot, batches = (
            self.tables[name],
            self._compacted[name],
            self.log.batches(),
        )
        n_compacted = snapshot.details().get("changes")
        base_df = snapshot.read() if n_compacted else self.log.read(name, batches[:1])
        changes_df = self.log.read(name, batches[n_compacted or 1 :])
        if among is not None:
            return merge(
                semi_join(base_df.unionByName(changes_df), among, key, match_nulls=True)
            )
        merged_df = merge(
            semi_join(base_df, changes_df, key, match_nulls=True).unionByName(
                changes_df
            )
        )
        return anti_join(base_df, changes_df, key, match_nulls=True).unionByName(
            merged_df
        )

    def compact(self) -> None:
        """Write a snapshot of each table so later reads can skip the changes committed so far."""
        for name, snapshot in self._compacted.items():
            with materialized(self.read(name), "compacting") as current_df:
                snapshot.replace(current_df, changes=self.n_changes())
