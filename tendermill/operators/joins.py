"""Joins that remain eligible for skew join optimization in adaptive query execution (AQE)."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_JOIN_COUNTER = count()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise, AQE splits a hot key across tasks, but only if
    both sides are shuffled specifically for this join and nothing downstream relies on its output partitioning.
    A lookup that was just deduplicated on the same key violates the first condition, and a subsequent aggregation
    or join on that key violates the second. Adding a uniquely seeded hash of the keys to the join condition
    matches the same rows but gives the join its own partitioning, so both conditions hold.
    Equal numbers of different types hash differently, so the key types must match on both sides.
    """
    left_types, right_types = (
        [side.schema[key].dataType.simpleString() for key in keys]
        for side in (df, lookup_df)
    )
    if left_types != right_types:
        raise TypeError(
            f"the keys {list(keys)} are {left_types} in the rows but {right_types} in the lookup"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    seed = f"'join {next(_JOIN_COUNTER)}'"
    conditions = [
        f"xxhash64({seed}, {', '.join(keys)}) = xxhash64({seed}, {', '.join(aliases.values())})"
    ]
    conditions += [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi", match_nulls
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other_df``."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_anti", match_nulls
    )


def anti_join_small_batch(
    batch_df: DataFrame,
    table_df: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Run :func:`anti_join` for a small batch against a large table.

    The table is first filtered to the batch's keys, so its key columns are scanned but not shuffled.
    """
    return anti_join(
        batch_df,
        semi_join(table_df.select(*keys), batch_df, keys, match_nulls),
        keys,
        match_nulls,
    )
