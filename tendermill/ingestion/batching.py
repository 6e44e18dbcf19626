"""Split a backlog of files into tasks and batches of bounded size."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

DEFAULT_BATCH_SIZE = 500

# At about 10 KB per notice, this gives a typical task size of about 100 MB.
FILES_PER_TASK = 10_000

# monotonically_increasing_id() stores the row number within the partition in its lower 33 bits.
_ROW_BITS = 33


def backlog_batch_size(spark: SparkSession) -> int:
    """Return a batch size for large backlogs that gives every core in the cluster a full task."""
    return FILES_PER_TASK * spark.sparkContext.defaultParallelism


def files_per_task(spark: SparkSession, batch_size: int) -> int:
    """Return the number of files per task for the given batch size."""
    if batch_size < 1:
        raise ValueError(f"batch size must be at least 1, got {batch_size}")
    return max(1, batch_size // spark.sparkContext.defaultParallelism)


def repartition_backlog(files: DataFrame, num_files: int) -> DataFrame:
    """Repartition files by path, using at least one partition per core and more as ``num_files`` grows."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(num_cores, ceil(num_files / FILES_PER_TASK)), "path")


def batch_name(spark: SparkSession, batch_size: int) -> Column:
    """Assign a batch id shared by at most ``batch_size`` rows, without a shuffle. Materialize it before reuse."""
    task_size = files_per_task(spark, batch_size)
    row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
    return concat_ws(
        "-",
        floor(spark_partition_id() / (batch_size // task_size)),
        floor(row_index / task_size),
    )
