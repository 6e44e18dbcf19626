"""Versioned storage for small artefacts such as trained models."""

import json

from pyspark.sql import SparkSession

from tendermill.sources.folders import Location

_COMMIT_MARKER = "_committed"


class VersionStore:
    """A store of ``version=<n>`` directories, where the highest committed version is the current one."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = Location(spark, location)

    def _names(self) -> list[str]:
        return [name for name in self.location.names() if name.startswith("version=")]

    def current(self) -> Location | None:
        newest_first = (self.location / name for name in reversed(self._names()))
        return next(
            (folder for folder in newest_first if (folder / _COMMIT_MARKER).exists()),
            None,
        )

    def details(self) -> dict:
        """Return the commit metadata of the current version."""
        current = self.current()
        return json.loads((current / _COMMIT_MARKER).read_text()) if current else {}

    def next(self) -> Location:
        """Return the directory for the next version, skipping any left uncommitted by an interrupted job."""
        max_version = max(
            (int(name.partition("=")[2]) for name in self._names()), default=0
        )
        return self.location / f"version={max_version + 1:09d}"

    def commit(self, version_dir: Location, **details) -> None:
        (version_dir / _COMMIT_MARKER).write_text(json.dumps(details))
