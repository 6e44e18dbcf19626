"""Build a sorted index of captures using an external merge sort.

Each task sorts its partition into a run, and the runs are materialized. The keys are then range-partitioned into
ranges of bounded size, and one task per range merges its segment of every run with a loser tree (Knuth, "The Art of
Computer Programming", 5.4.1). The record id is part of the key, so a frequently captured URL can span many ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.types import LongType, StructField, StructType

from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import materialize, materialized

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per item and tree level.

    Run ``i`` is leaf ``len(runs) + i``. Each internal node stores the run that lost its comparison, so the next
    item of the winning run is only compared along the path from its leaf to the root.
    """
    iterators = [((False, item) for item in run) for run in runs]
    sentinel = (True,)
    heads = [next(iterator, sentinel) for iterator in iterators]
    n_runs = len(iterators)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not sentinel:
        yield heads[winner][1]
        heads[winner], node = next(iterators[winner], sentinel), n_runs + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range's segments, which arrive grouped by run, and add the row index within the range as ``place``."""
    if not (batches := list(batches)):
        return
    segments = pa.Table.from_batches(batches)
    entries = list(
        zip(
            *(field.to_pylist() for field in segments["key"].flatten()),
            range(len(segments)),
        )
    )
    run_boundaries = [
        0,
        *(np.flatnonzero(np.diff(segments["run"].to_numpy())) + 1),
        len(segments),
    ]
    order = [
        entry[-1]
        for entry in merge_runs(
            [entries[start:end] for start, end in pairwise(run_boundaries)]
        )
    ]
    merged = segments.select(["key", "row"]).take(order)
    yield from merged.append_column(
        "place", pa.array(np.arange(len(merged)))
    ).to_batches(max_chunksize=10_000)


def _sort_merge_ranges(captures_df: DataFrame, range_size: int) -> DataFrame:
    sort_key = struct(
        coalesce("url_key", lit("")).alias("url_key"),
        coalesce(unix_micros("captured_at"), lit(2**63 - 1)).alias("time"),
        coalesce("record_id", lit("")).alias("record_id"),
    )
    runs_df = captures_df.select(
        sort_key.alias("key"), struct("*").alias("row")
    ).sortWithinPartitions("key")
    runs_df = runs_df.withColumn(
        "key", col("key").withField("serial", monotonically_increasing_id())
    )
    with materialized(
        runs_df.withColumn("run", spark_partition_id()), "runs"
    ) as runs_df:
        n_ranges = max(
            ceil(runs_df.count() / range_size),
            captures_df.sparkSession.sparkContext.defaultParallelism,
        )
        segments_df = runs_df.repartitionByRange(n_ranges, "key").sortWithinPartitions(
            "key.serial"
        )
        schema = StructType(
            [
                runs_df.schema["key"],
                runs_df.schema["row"],
                StructField("place", LongType()),
            ]
        )
        return materialize(
            segments_df.mapInArrow(_merge_range, schema).withColumn(
                "range", spark_partition_id()
            ),
            "index",
        )


def build_capture_index(captures_df: DataFrame, range_size: int = 100_000) -> DataFrame:
    """Add a global 0-based ``index_position``, a 1-based ``visit`` number per URL and the URL's total ``n_visits``.

    Rows are ordered by ``url_key`` and ``captured_at`` with ``record_id`` as the tiebreaker, so the order doesn't
    depend on how records were distributed across archives. Each task holds about ``range_size`` captures. A null key
    or id is treated as empty, null timestamps sort last, and duplicate rows get consecutive positions. Other columns
    pass through unless an output column has the same name. Empty input produces an empty result.
    """
    merged_df = _sort_merge_ranges(
        captures_df.drop("index_position", "visit", "n_visits"), range_size
    )
    range_counts_df = merged_df.groupBy("range").count()
    offsets_df = range_counts_df.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - col("count")).alias("before"),
    )
    position = col("before") + col("place")
    indexed_df = lookup_join(merged_df, offsets_df, ["range"]).select(
        "row", "key.url_key", position.alias("index_position")
    )
    url_stats_df = indexed_df.groupBy("url_key").agg(
        F.min("index_position").alias("first"), count("*").alias("n_visits")
    )
    visit = col("index_position") - col("first") + 1
    return lookup_join(indexed_df, url_stats_df, ["url_key"]).select(
        "row.*", "index_position", visit.alias("visit"), "n_visits"
    )
