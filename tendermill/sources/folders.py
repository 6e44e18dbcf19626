"""Locations on shared storage, and working folders under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Location:
    """A file or folder accessed with the session's Hadoop filesystem configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified.rpartition("/")[0] + "/")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves identically on every executor."""
        return self._files.makeQualified(self._handle).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def has_entries(self) -> bool:
        """Return whether this is a non-empty folder, without listing all of its entries."""
        return (
            self._files.isDirectory(self._handle)
            and self._files.listStatusIterator(self._handle).hasNext()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._handle)
        )
        joined_paths = "," + apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(joined_paths.split(f",{self.qualified.rstrip('/')}/")[1:])

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._handle.getParent().suffix(f"/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._handle):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Location) -> None:
        """Move a file within one filesystem. No-op if the target exists, e.g. after a concurrent move."""
        self._files.mkdirs(target._handle.getParent())
        if not (
            target.exists()
            or self._files.rename(self._handle, target._handle)
            or target.exists()
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete a file or folder. Only use this on paths the caller has just created."""
        self._files.delete(self._handle, True)


def _get_shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tendermill-"))
    return Location(spark, sc.getCheckpointDir())


def _create_temp_folder(spark: SparkSession, purpose: str) -> Location:
    folder = _get_shared_folder(spark) / f"{purpose}-{uuid4().hex}"
    folder._files.mkdirs(folder._handle)
    return folder


def create_output_folder(spark: SparkSession, purpose: str) -> str:
    """Create an output folder on shared storage for a job that has no explicit target."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary folder on shared storage and delete it on exit."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()


def write_and_read(df: DataFrame, location: Location) -> DataFrame:
    """Write a DataFrame as Parquet to a new location and read it back."""
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


class CheckpointChain:
    """Checkpoints for an iterative or multi-step computation, where each one supersedes the previous one."""

    def __init__(self, purpose: str):
        self.purpose = purpose
        self._folder: Location | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` the DataFrame, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession, self.purpose
        )
        self._folder._files.deleteOnExit(self._folder._handle)
        checkpointed_df = write_and_read(df, self._folder / "rows")
        if previous_folder:
            previous_folder.discard()
        return checkpointed_df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The data is written to a new folder on shared storage, so it survives executor loss. It is deleted when Spark exits.
    """
    return CheckpointChain(purpose).materialize(df)


@contextmanager
def materialized(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the block exits, e.g. after each batch."""
    with scratch_folder(df.sparkSession, purpose) as folder:
        yield write_and_read(df, folder / "rows")
