"""Detect and isolate hot keys that would overload a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Hash buckets per shuffle partition, chosen so that a typical bucket is a small fraction of a task's rows.
_BUCKETS_PER_TASK = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular rows, hot-key rows). A hot key exceeds a quarter of the average partition size.

    All rows of a key stay on the same side, and null is treated as a regular key value. One scan counts rows per
    hash bucket, so the data collected to the driver scales with the partition count rather than key cardinality.
    Keys that share a bucket with a hot key are also treated as hot.
    """
    num_partitions = shuffle_partitions(df)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / num_partitions / 4
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)
