"""The landing zone: one XML file per notice, in one folder per edition."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tendermill.functions.paths import EDITION_PREFIX, NOTICE_SUFFIX
from tendermill.operators.reshaping import union_tables
from tendermill.sources.archives import extract_members
from tendermill.sources.files import FileReader, list_files
from tendermill.sources.folders import Location

_PROGRESS_FOLDER = "_unpacking"


def _progress_marker_name(edition_folder: str, state: str) -> str:
    """Return the name of the marker file that records an edition's extraction state."""
    return f"{quote(edition_folder, safe='=')}.{state}"


class Landing:
    """Landed files: individual files under ``folder``, rows of a ``packed`` table like ``notice_files``, or both.

    An individual file's path starts with the folder name, as in ``landing/ojs=202600118/00300232_2026.xml``.
    Editions whose extraction has started but not finished are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        packed: DataFrame | None = None,
    ):
        if folder is None and packed is None:
            raise ValueError(
                "a landing needs a folder, a table of packed files, or both"
            )
        self.spark = spark
        self.packed = packed
        self.folder = (
            None
            if folder is None
            else Location(spark, Location(spark, folder).qualified)
        )

    @property
    def name(self) -> str:
        """The folder name, which is the first segment of each individual file's path."""
        return self.folder.name

    @property
    def _parent_uri(self) -> str:
        return self.folder.uri.rpartition("/")[0] + "/"

    def _landed_entries(self) -> list[str]:
        markers = set((self.folder / _PROGRESS_FOLDER).names())

        def has_landed(entry: str) -> bool:
            return entry != _PROGRESS_FOLDER and (
                _progress_marker_name(entry, "started") not in markers
                or _progress_marker_name(entry, "finished") in markers
            )

        return list(filter(has_landed, self.folder.names()))

    def _files_at(self, entries: Collection[str]) -> DataFrame:
        return list_files(
            self.spark, self._parent_uri, [f"{self.name}/{entry}" for entry in entries]
        )

    def single_files(self) -> DataFrame:
        """List ``path``, ``size`` and ``modified_at`` of the individual files under the folder."""
        return self._files_at(self._landed_entries())

    def outline(self) -> DataFrame:
        """Return at least one ``path`` per landed edition, using edition folder paths to avoid listing their files."""
        dfs = [] if self.packed is None else [self.packed.select("path")]
        if self.folder is not None:
            entries = set(self._landed_entries())
            editions = {entry for entry in entries if entry.startswith(EDITION_PREFIX)}
            non_empty_folders = [
                f"{self.name}/{edition}/"
                for edition in editions
                if (self.folder / edition).has_entries()
            ]
            dfs.append(
                self.spark.createDataFrame(
                    pa.table({"path": pa.array(non_empty_folders, pa.string())})
                )
            )
            dfs.append(self._files_at(entries - editions).select("path"))
        return union_tables(dfs)

    def listing(self) -> DataFrame:
        """List ``path``, ``modified_at`` and a ``packed`` flag for all files. Packed files take precedence by path."""
        dfs = (
            []
            if self.packed is None
            else [self.packed.selectExpr("path", "modified_at", "true AS packed")]
        )
        if self.folder is not None:
            files_df = self.single_files().selectExpr(
                "path", "modified_at", "false AS packed"
            )
            dfs.append(files_df.join(dfs[0], "path", "left_anti") if dfs else files_df)
        return union_tables(dfs)

    def contents(
        self,
        selected_df: DataFrame,
        spread: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return ``path`` and ``content`` for the selected rows of :meth:`listing`.

        Individual files have null content and are loaded later by :meth:`reader`, so they can be selected by path
        alone. Spark partitions packed files by size. It doesn't know the size of individual files, so ``spread``
        repartitions those.
        """
        dfs = []
        if self.packed is not None:
            # If the join already shuffles by path, Spark eliminates the second shuffle.
            dfs.append(
                self.packed.join(selected_df, "path", "left_semi")
                .select("path", "content")
                .repartition("path")
            )
        if self.folder is not None:
            dfs.append(
                spread(
                    selected_df.filter("NOT packed").selectExpr(
                        "path", "CAST(NULL AS string) AS content"
                    )
                )
            )
        return union_tables(dfs)

    def reader(self) -> FileReader | None:
        """Return a reader that tasks use to load individual files by path, or None if there is no folder."""
        return None if self.folder is None else FileReader(self._parent_uri)

    def extract(self, packages: DataFrame) -> None:
        """Extract the XML members of readable packages into their ``folder``, skipping positions in ``passed_over``."""
        extract_members(packages, NOTICE_SUFFIX, self._parent_uri)

    @contextmanager
    def unpacking(self, editions: Collection[str]) -> Iterator[None]:
        """Hide editions from readers while their files are written. On success, mark them finished, oldest first."""
        if self.folder is None:
            raise ValueError(
                "editions can only be unpacked into a landing that has a folder"
            )
        self._set_marks(editions, "started")
        yield
        self._set_marks(editions, "finished")

    def _set_marks(self, editions: Collection[str], state: str) -> None:
        progress_folder = self.folder / _PROGRESS_FOLDER
        required_markers = {
            _progress_marker_name(EDITION_PREFIX + edition, state)
            for edition in editions
        }
        for marker in sorted(required_markers - set(progress_folder.names())):
            (progress_folder / marker).write_text()
