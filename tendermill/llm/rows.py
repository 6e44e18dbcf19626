"""Helpers for building document keys and passing input columns through an operator."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode_outer,
    least,
    lit,
    sequence,
    struct,
    to_json,
    translate,
    xxhash64,
)

from tendermill.operators.ranking import first_per_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NUMBERS_AT_ONCE = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(F.col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def keyed(docs: DataFrame, rank_by: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_key``, ``text`` and a ``row`` struct that nests the input columns to avoid name collisions.

    The key identifies a document. It sorts by ``rank_by`` and then ``doc_id``, nulls last, with a hash of the text
    as the tiebreaker.
    """
    text = F.col("text").cast("string")
    sort_cols = {f"rank_{i}": F.col(name) for i, name in enumerate(rank_by)}
    sort_cols["doc_id"] = F.col("doc_id").cast("long")
    fields = [
        field
        for name, col in sort_cols.items()
        for field in (col.isNull().alias(f"no_{name}"), col.alias(name))
    ]
    key = struct(*fields, xxhash64(text).alias("text_hash"))
    # Make the fields nullable to match keys read back from storage. A join key type mismatch would reshuffle the texts.
    key = key.cast(docs.select(key).schema[0].dataType.simpleString())
    return docs.select(
        key.alias("doc_key"), text.alias("text"), struct("*").alias("row")
    )


def unnest_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``. A result replaces any column with the same name."""
    names = [
        name.lower() if name.lower() in results else name
        for name in rows.schema["row"].dataType.names
    ]
    columns = {name: F.col("row")[name] for name in names} | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def join_deduplicated_rows(rows: DataFrame, right: DataFrame) -> DataFrame:
    """Deduplicate :func:`keyed` rows by ``doc_key`` and inner join them to ``right`` on that key.

    Rows are partially deduplicated before the shuffle. The choice is deterministic even if their other columns differ.
    """
    tiebreaker = (
        to_json(F.col("row").dropFields("text"))
        if "row" in rows.columns
        else F.col("doc_key")
    )
    return first_per_key(rows, ["doc_key"], [tiebreaker]).join(right, "doc_key")


def split_repeat_ranges(rows: DataFrame, count_col: str) -> DataFrame:
    """Split each row's repeat count in ``count_col``, which must be positive, into one row per bounded-size range."""
    return rows.withColumn(
        "stretch",
        explode_outer(sequence(lit(0), F.col(count_col) - 1, lit(_NUMBERS_AT_ONCE))),
    )


def explode_repeat_ranges(ranges: DataFrame, count_col: str) -> DataFrame:
    """Explode the ranges from :func:`split_repeat_ranges` into one row per repeat, with a zero-based ``number``."""
    last = least(F.col(count_col), F.col("stretch") + _NUMBERS_AT_ONCE) - 1
    return ranges.withColumn("number", explode_outer(sequence("stretch", last)))
