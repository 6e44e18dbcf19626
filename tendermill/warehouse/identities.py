"""Entity resolution for organizations across notices, since an organization reference is local to its notice."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    upper,
    when,
)

from tendermill.operators.components import sparse_components
from tendermill.operators.joins import lookup_join
from tendermill.operators.skew import split_off_hot_keys
from tendermill.sources.folders import materialize
from tendermill.vocabulary import NOTICE_ID

# Shorter registration numbers are placeholders such as "n/a" or "0", shared by unrelated organizations.
MIN_REGISTRATION_NUMBER_LENGTH = 5

NAME_KEY = ("country_code", "name")


def _filter_named_organizations(organizations: DataFrame) -> DataFrame:
    return organizations.filter(
        col("name").isNotNull() & col("country_code").isNotNull()
    )


def _node_struct(name: str) -> Column:
    return struct("country_code", col(name).alias("name"))


def _with_min_name(df: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum name per country and ``number``, or per normalized name if ``number`` is null."""
    name_key = when(isnull("number"), upper(replace("name", lit(" "))))
    match_key = ["country_code", "number", "name_key"]
    regular_df, hot_df = split_off_hot_keys(
        df.withColumn("name_key", name_key), match_key
    )
    # The key is as long as the name, so recompute it after the shuffle instead of shuffling it.
    regular_df = regular_df.repartition("country_code", "number", name_key).withColumn(
        "name_key", name_key
    )
    regular_df = regular_df.withColumn(
        "smallest", F.min("name").over(Window.partitionBy(*match_key))
    )
    min_names_df = hot_df.groupBy(*match_key).agg(F.min("name").alias("smallest"))
    return regular_df.unionByName(
        lookup_join(hot_df, min_names_df, match_key, "inner", match_nulls=True)
    )


def resolve_aliases(organizations: DataFrame) -> DataFrame:
    """Return ``country_code``, ``name`` and the canonical ``identity_name`` for every non-canonical name variant.

    Names within a country are linked if they differ only in case and spaces or share a registration number. Each
    connected component is one identity, and its minimum name is canonical. A name is linked only to the minimum name
    with the same match key, so the edge count grows linearly rather than quadratically with the names per key.
    """
    records_df = (
        _filter_named_organizations(organizations)
        .select(*NAME_KEY, "company_id")
        .distinct()
    )
    normalized_number = upper(regexp_replace("company_id", "[^A-Za-z0-9]", ""))
    valid_number = when(
        length(normalized_number) >= MIN_REGISTRATION_NUMBER_LENGTH, normalized_number
    )
    records_df = materialize(
        records_df.select(*NAME_KEY, valid_number.alias("number")), "records"
    )
    # Each record yields a row with a null number to match by name, plus a row to match by number if it has one.
    match_keys_df = records_df.withColumn(
        "number", explode(array_distinct(array(lit(None), "number")))
    )
    matches_df = _with_min_name(match_keys_df).filter("name != smallest")
    edges_df = matches_df.select(
        _node_struct("name").alias("node"), _node_struct("smallest").alias("parent")
    )
    return sparse_components(edges_df).select(
        "node.*", col("component.name").alias("identity_name")
    )


def with_identity(rows: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add ``identity_name`` by joining on ``country_code`` and ``name``, falling back to ``name`` if unmatched."""
    return lookup_join(rows, aliases_df, NAME_KEY).withColumn(
        "identity_name", coalesce("identity_name", "name")
    )


def organization_identities(organizations: DataFrame) -> DataFrame:
    """Return each name variant with its identity and that identity's distinct counts of spellings and notices."""
    mentions_df = with_identity(
        _filter_named_organizations(organizations).select(*NAME_KEY, NOTICE_ID),
        resolve_aliases(organizations),
    )
    identity_key = ["country_code", "identity_name"]
    counts_df = mentions_df.groupBy(*identity_key).agg(
        count_distinct("name").alias("spellings"),
        count_distinct(NOTICE_ID).alias("notices"),
    )
    name_variants_df = mentions_df.select(*NAME_KEY, "identity_name").distinct()
    return lookup_join(name_variants_df, counts_df, identity_key, "inner")
