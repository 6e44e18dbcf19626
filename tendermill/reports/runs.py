"""Run history and score freshness reports based on the run log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, unix_seconds, when

from tendermill.functions.dates import parse_utc_timestamp
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.ranking import top_n

STALE_AFTER_HOURS = 48
MAX_ERROR_LENGTH = 200


def recent_runs(run_status: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent run log entries."""
    return top_n(
        run_status,
        descending("run_time") + ascending("task", "status", "message"),
        limit,
    )


def score_freshness(run_status: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the latest run's age and ``state`` ('failed', 'stale' or 'ok'). A naive ``now`` is treated as UTC."""
    now = now or datetime.now(UTC)
    now_epoch_seconds = now.replace(tzinfo=now.tzinfo or UTC).timestamp()
    hours_old = (
        now_epoch_seconds - unix_seconds(parse_utc_timestamp(col("run_time")))
    ) / 3_600
    is_failed = col("status") == "FAILED"
    return recent_runs(run_status, 1).select(
        "run_time",
        "status",
        hours_old.alias("hours_old"),
        when(is_failed, "failed")
        .when(hours_old > STALE_AFTER_HOURS, "stale")
        .otherwise("ok")
        .alias("state"),
        when(is_failed, substring("message", 1, MAX_ERROR_LENGTH)).alias("error"),
    )
