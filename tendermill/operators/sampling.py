"""A deterministic, exact stratified train/test split that avoids sorting entire strata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tendermill.sources.folders import materialize

_COPIES_PER_TASK = 100_000
_BITS_PER_PASS = 16


def _with_random_draws(
    df: DataFrame, identity_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add a pseudo-random 64-bit ``_draw`` derived deterministically from ``identity_cols`` and ``seed``.

    Duplicate rows are counted and numbered first so that each copy gets its own draw. Very large duplicate groups
    are split into chunks and repartitioned before being exploded back into rows.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_TASK)))
    )
    chunk_end = least("_copies", col("_first") + _COPIES_PER_TASK - 1)
    copies_df = chunks_df.repartition(*chunks_df.columns).withColumn(
        "_copy", explode(sequence("_first", chunk_end))
    )
    # xxhash64 skips nulls, so also hash a mask of which columns are null.
    null_mask = array(*map(isnull, identity_cols))
    return copies_df.select(
        *df.columns,
        xxhash64(lit(seed), *identity_cols, null_mask, "_copy").alias("_draw"),
    )


def _compute_stratum_thresholds(
    df: DataFrame, stratum_col: str, fraction: float
) -> dict:
    """Return the inclusive ``_draw`` threshold that selects ``fraction`` of each stratum, to the nearest row.

    Draws are uniform, so a histogram of their leading bits identifies the one small bucket that must be ranked.
    """

    def cumulative_count(order_col: str) -> Column:
        return F.sum("rows").over(Window.partitionBy("stratum").orderBy(order_col))

    bucket = shiftright("_draw", 64 - _BITS_PER_PASS)
    draws_df = df.select(
        struct(stratum_col).alias("stratum"), bucket.alias("bucket"), "_draw"
    )
    histogram_df = draws_df.groupBy("stratum", "bucket").agg(count("*").alias("rows"))
    target_count = F.round(F.sum("rows").over(Window.partitionBy("stratum")) * fraction)
    remaining_df = histogram_df.withColumn(
        "needed", target_count - cumulative_count("bucket") + col("rows")
    )
    boundary_buckets_df = remaining_df.filter(
        col("needed").between(1, col("rows"))
    ).drop("rows")

    candidates_df = draws_df.join(
        boundary_buckets_df, ["stratum", "bucket"]
    ).withColumn("rows", lit(1))
    ranked_df = candidates_df.withColumn("place", cumulative_count("_draw"))
    thresholds_df = (
        ranked_df.filter("place >= needed").groupBy("stratum").agg(F.min("_draw"))
    )
    return {stratum[0]: threshold for stratum, threshold in thresholds_df.collect()}


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    test_fraction: float,
    seed: int,
    derived: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of each stratum, to the nearest row, and 'train' for the rest.

    The result is independent of row order and partitioning. ``stratum_col`` must be a low-cardinality class label.
    ``derived`` lists columns computed from the others, which are excluded from the hash. Include any floating-point
    sums here, since their rounding does depend on row order.
    """
    identity_cols = [name for name in df.columns if name not in derived]
    draws_df = materialize(_with_random_draws(df, identity_cols, seed), "draws")
    is_test = lit(False)
    for stratum, threshold in _compute_stratum_thresholds(
        draws_df, stratum_col, test_fraction
    ).items():
        is_test |= col(stratum_col).eqNullSafe(stratum) & (col("_draw") <= threshold)
    return draws_df.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_draw"
    )
