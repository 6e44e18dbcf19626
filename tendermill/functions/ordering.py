"""Sort expressions. Nulls sort last in both directions."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, isnull, struct


def ascending(*columns: Column | str) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: Column | str) -> list[Column]:
    return [desc_nulls_last(column) for column in columns]


def ascending_key(*names: str) -> Column:
    """Build a struct sort key with the same ordering as ``ascending(*names)``, for use with ``min`` and ``<``."""
    return struct(
        *(
            field
            for name in names
            for field in (isnull(name).alias(f"{name}_is_null"), name)
        )
    )
