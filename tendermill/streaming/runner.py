"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, target: str) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint stored under ``target``."""
    query = (
        writer.option("checkpointLocation", f"{target}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_in_batches(
    stream_df: DataFrame, target: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch(batch_df, label)`` on each micro-batch, using :func:`run_available_now`.

    After an interruption, the last micro-batch is replayed with the same label.
    """
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"stream-{batch_id:09d}")
        ),
        target,
    )
