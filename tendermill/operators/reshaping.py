"""Helpers for unioning tables and unpivoting columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job."""
    names_df = union_tables(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one (``dimension``, ``category``) row per dimension, to aggregate them all in one pass."""
    pairs = [
        struct(lit(name).alias("dimension"), value.alias("category"))
        for name, value in dimensions.items()
    ]
    return df.select(*keep_cols, inline(array(*pairs)))
