"""Run log that records the final status of each run for the dashboards."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tendermill.sources.dataset import single_row_df
from tendermill.sources.schemas import SOURCE_TABLES
from tendermill.sources.tables import BatchTables

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
MAX_MESSAGE_LENGTH = 500
_TABLE = "run_status"


class RunLog:
    """An append-only table of ``run_time`` (UTC), ``task``, ``status`` and ``message``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._tables = BatchTables(spark, location, {_TABLE: SOURCE_TABLES[_TABLE]})

    def adopt(self, previous_runs: DataFrame) -> None:
        """Seed the log with a copy of an existing one. This operation is idempotent."""
        self._tables.append({_TABLE: previous_runs}, once="adopted")

    def read(self) -> DataFrame:
        return self._tables.read(_TABLE)

    def record(self, task: str, status: str, message: str) -> None:
        """Append an entry. Write errors are logged rather than raised, so they cannot affect the run's outcome."""
        entry = {
            "run_time": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S"),
            "task": task,
            "status": status,
            "message": message[:MAX_MESSAGE_LENGTH],
        }
        try:
            self._tables.append(
                {_TABLE: single_row_df(self.spark, SOURCE_TABLES[_TABLE], **entry)}
            )
        except Exception:
            log.exception("could not record %s of %s in the run log", status, task)
