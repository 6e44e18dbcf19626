"""Track landed and pending files using only their paths, without reading file contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    substr,
)

from tendermill.functions.paths import enclosing_editions, file_name, is_notice_file
from tendermill.operators.joins import lookup_join, anti_join


def _filter_notice_files(listing: DataFrame) -> DataFrame:
    return listing.filter(is_notice_file()).withColumn("source_file", file_name())


def pending_files(listing: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the listed XML files whose name does not match the ``source_file`` of any stored notice."""
    return anti_join(_filter_notice_files(listing), notices, ["source_file"])


def landing_counts(listing: DataFrame, notices: DataFrame) -> DataFrame:
    """Return one row of XML file counts: total (``landed``), parsed (``done``) and pending (``new``)."""
    parsed = notices.select("source_file").distinct().withColumn("parsed", lit(True))
    return lookup_join(_filter_notice_files(listing), parsed, ["source_file"]).agg(
        count("*").alias("landed"),
        count("parsed").alias("done"),
        count_if(isnull("parsed")).alias("new"),
    )


def landed_editions(listing: DataFrame) -> DataFrame:
    """Return one ``edition`` row for each edition directory in each listed file's path, without deduplicating."""
    return listing.select(explode(enclosing_editions()).alias("edition"))


def parse_edition_numbers(editions: DataFrame) -> DataFrame:
    """Parse ``edition`` into four-digit year and sequence number columns, dropping rows that don't match."""
    edition = col("edition")
    parsed_columns = {
        "edition_year": edition.substr(1, 4).try_cast("int"),
        "edition_sequence": substr(edition, lit(5)).try_cast("bigint"),
    }
    return (
        editions.filter(edition.rlike(r"\A\d{6,}\z"))
        .withColumns(parsed_columns)
        .dropna(subset=["edition_sequence"])
    )


def latest_edition(listing: DataFrame) -> DataFrame:
    """Return one row with the latest landed ``edition_year`` and ``edition_sequence``, or nulls if none has landed."""
    max_edition = F.max(struct("edition_year", "edition_sequence"))
    return (
        parse_edition_numbers(landed_editions(listing))
        .agg(max_edition.alias("latest"))
        .select("latest.*")
    )
