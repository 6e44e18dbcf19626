"""Reports on tender outcomes and supplier concentration, with organization aliases resolved."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    dense_rank,
    desc,
    desc_nulls_first,
    expr,
    isnull,
    struct,
    when,
)

from tendermill.functions.numbers import round_float_noise
from tendermill.functions.ordering import ascending_key
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import first_per_key
from tendermill.operators.skew import shuffle_partitions, split_off_hot_keys
from tendermill.sources.folders import materialize
from tendermill.vocabulary import AWARD, LOT_KEY, NOTICE_ID, TENDER
from tendermill.warehouse.gold import won_lots
from tendermill.warehouse.identities import resolve_aliases

_BUYER_KEY = ("buyer_identity", "buyer_country_code")
_SUPPLIER_KEY = ("tenderer_identity", "tenderer_country_code")
_BUYER_SUPPLIER_KEY = (*_BUYER_KEY, *_SUPPLIER_KEY)
_RESULT_COLUMNS = (
    "status",
    "tenderer_name",
    "tenderer_country_code",
    "nb_tenders_received",
)
_TITLE_KEY = (*_BUYER_KEY, "lot_name")
_TITLE_VALUE_KEY = (*_TITLE_KEY, "lot_value")
_REQUIRED_MATCH_COLUMNS = (*_TITLE_KEY, "issue_date")


def _with_resolved_identity(
    lots: DataFrame, aliases: DataFrame, role: str
) -> DataFrame:
    """Add the resolved identity of the buyer or tenderer, falling back to its name if no alias matches."""
    country_col, name_col, identity_col = (
        f"{role}_{suffix}" for suffix in ("country_code", "name", "identity")
    )
    alias_lookup = aliases.withColumnsRenamed(
        {"country_code": country_col, "name": name_col, "identity_name": identity_col}
    )
    return lookup_join(lots, alias_lookup, [country_col, name_col]).withColumn(
        identity_col, coalesce(identity_col, name_col)
    )


def _award_struct() -> Column:
    """Return a struct of award columns that sorts in order of match preference, or null for a tender."""
    return when(
        col("notice_type") == AWARD,
        ascending_key("issue_date", *LOT_KEY, *_RESULT_COLUMNS),
    )


def _match_awards_by_window(lots: DataFrame) -> DataFrame:
    """Match tenders to awards using a single shuffle by buyer and title.

    Adds ``next_award`` and ``namesake``, the award with the tender's lot ID issued on the same day as ``next_award``.
    """

    def earliest_award(*keys: str) -> Column:
        # A tender sorts after same-day awards so that its frame includes them; an undated one sorts before all awards.
        newest_first = Window.partitionBy(*keys).orderBy(
            desc_nulls_first("issue_date"), isnull("award")
        )
        return F.min("award").over(
            newest_first.rowsBetween(Window.unboundedPreceding, 0)
        )

    # Each task sorts its rows three times (twice here, once to group the tenders), so triple the partition count.
    lots = lots.repartition(3 * shuffle_partitions(lots), *_TITLE_KEY).withColumn(
        "award", _award_struct()
    )
    lots = lots.withColumns(
        {
            "next_award": earliest_award(*_TITLE_VALUE_KEY),
            "namesake": earliest_award(*_TITLE_VALUE_KEY, "lot_id"),
        }
    )
    is_preferred_match = col("lot_id").isNotNull() & (
        col("namesake.issue_date") == col("next_award.issue_date")
    )
    return (
        lots.filter(isnull("award"))
        .withColumn("namesake", when(is_preferred_match, col("namesake")))
        .drop("award")
    )


def _match_awards_by_daily_agg(lots: DataFrame) -> DataFrame:
    """Skew-tolerant variant of :func:`_match_awards_by_window` for hot titles, at the cost of extra shuffles.

    Awards are pre-aggregated by day, so a title that a buyer reuses heavily contributes one row per calendar day.
    """
    matchable_lots = lots.dropna(subset=_REQUIRED_MATCH_COLUMNS).withColumn(
        "award", _award_struct()
    )
    daily_awards = matchable_lots.groupBy(*_TITLE_VALUE_KEY, "issue_date").agg(
        F.min("award").alias("next_award")
    )
    on_or_after_window = (
        Window.partitionBy(*_TITLE_VALUE_KEY)
        .orderBy(desc("issue_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_awards = daily_awards.withColumn(
        "next_award", F.min("next_award").over(on_or_after_window)
    )
    awards_by_lot_id = matchable_lots.dropna(
        subset=["award", "lot_id"]
    ).withColumnRenamed("issue_date", "award_date")
    awards_by_lot_id = awards_by_lot_id.groupBy(
        *_TITLE_VALUE_KEY, "award_date", "lot_id"
    ).agg(F.min("award").alias("namesake"))

    tenders = lookup_join(
        lots.filter(col("notice_type") == TENDER),
        daily_awards,
        [*_TITLE_VALUE_KEY, "issue_date"],
        match_nulls=True,
    )
    tenders = tenders.withColumn("award_date", col("next_award.issue_date"))
    return lookup_join(
        tenders,
        awards_by_lot_id,
        [*_TITLE_VALUE_KEY, "award_date", "lot_id"],
        match_nulls=True,
    ).drop("award_date")


def tender_outcomes(lots_enriched: DataFrame, organizations: DataFrame) -> DataFrame:
    """Match each tendered lot to the earliest award on or after its issue date with the same buyer, title and value.

    Among same-day awards, one with the same lot ID is preferred. A buyer with a null country has no resolved identity,
    so its tenders remain unmatched.
    """
    lots = lots_enriched.filter(col("notice_type").isin(TENDER, AWARD)).select(
        *LOT_KEY,
        "notice_type",
        "issue_date",
        "buyer_name",
        "buyer_country_code",
        "lot_name",
        "lot_value",
        *_RESULT_COLUMNS,
    )
    buyer_identity = when(col("buyer_country_code").isNotNull(), col("buyer_identity"))
    lots = _with_resolved_identity(
        lots, resolve_aliases(organizations), "buyer"
    ).withColumn("buyer_identity", buyer_identity)
    is_matchable = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_MATCH_COLUMNS)
    )
    lots = materialize(
        lots.filter((col("notice_type") == TENDER) | is_matchable).drop("buyer_name"),
        "outcomes",
    )

    non_skewed_df, skewed_df = split_off_hot_keys(lots, _TITLE_KEY)
    tenders = _match_awards_by_window(non_skewed_df).unionByName(
        _match_awards_by_daily_agg(skewed_df)
    )
    award_date = col("next_award.issue_date")
    candidate = struct(
        award_date,
        isnull("namesake"),
        coalesce("namesake", "next_award").alias("award"),
    )
    best_match = F.min(when(award_date.isNotNull(), candidate))["award"]
    return tenders.groupBy(*LOT_KEY, "issue_date", *_BUYER_KEY).agg(
        best_match[NOTICE_ID].alias("award_notice_id"),
        best_match["lot_id"].alias("award_lot_id"),
        *(best_match[name].alias(name) for name in _RESULT_COLUMNS),
        datediff(best_match["issue_date"], "issue_date").alias("days_to_award"),
    )


def _supplier_totals_by_window(wins: DataFrame) -> DataFrame:
    """Sum ``eur`` per buyer and supplier, and add buyer-level ``awards`` and ``awarded_eur``, in one shuffle."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    buyer_window = Window.partitionBy(*_BUYER_KEY)
    pair_window = (
        Window.partitionBy(*_BUYER_SUPPLIER_KEY)
        .orderBy(NOTICE_ID)
        .rowsBetween(*unbounded_frame)
    )
    wins = wins.withColumn(
        "notice_number",
        dense_rank().over(buyer_window.orderBy(NOTICE_ID)).cast("bigint"),
    )
    wins = wins.withColumns(
        {
            "awards": F.max("notice_number").over(buyer_window),
            "awarded_eur": F.sum("eur").over(buyer_window),
        }
    )
    return first_per_key(
        wins.withColumn("eur", F.sum("eur").over(pair_window)),
        _BUYER_SUPPLIER_KEY,
        [col(NOTICE_ID)],
    )


def _supplier_totals_by_join(wins: DataFrame) -> DataFrame:
    """Skew-tolerant variant of :func:`_supplier_totals_by_window` for hot buyers, at the cost of extra shuffles."""
    buyer_totals = wins.groupBy(*_BUYER_KEY).agg(
        count_distinct(NOTICE_ID).alias("awards"), F.sum("eur").alias("awarded_eur")
    )
    return lookup_join(
        wins.groupBy(*_BUYER_SUPPLIER_KEY).agg(F.sum("eur").alias("eur")),
        buyer_totals,
        _BUYER_KEY,
        "inner",
        match_nulls=True,
    )


def _aggregate_concentration(supplier_totals: DataFrame) -> DataFrame:
    share = col("eur") / col("awarded_eur")
    top_supplier = F.min(
        struct(
            -round_float_noise(share),
            ascending_key(*_SUPPLIER_KEY).alias("supplier"),
            share.alias("share"),
        )
    )
    return supplier_totals.groupBy(*_BUYER_KEY).agg(
        F.max("awards").alias("awards"),
        count("*").alias("suppliers"),
        F.max("awarded_eur").alias("awarded_eur"),
        F.sum(share * share).alias("concentration"),
        top_supplier["supplier"]["tenderer_identity"].alias("top_supplier"),
        top_supplier["supplier"]["tenderer_country_code"].alias("top_supplier_country"),
        top_supplier["share"].alias("top_share"),
    )


def supplier_concentration(
    lots_enriched: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Compute each buyer's Herfindahl-Hirschman index (sum of squared shares of awarded value) and top supplier."""
    wins = won_lots(lots_enriched).filter(
        "buyer_name IS NOT NULL AND lot_value_eur > 0"
    )
    aliases = resolve_aliases(organizations)
    wins = _with_resolved_identity(
        _with_resolved_identity(wins, aliases, "buyer"), aliases, "tenderer"
    )
    wins = materialize(
        wins.select(*_BUYER_SUPPLIER_KEY, NOTICE_ID, col("lot_value_eur").alias("eur")),
        "wins",
    )
    non_skewed_df, skewed_df = split_off_hot_keys(wins, _BUYER_KEY)
    return _aggregate_concentration(
        _supplier_totals_by_window(non_skewed_df)
    ).unionByName(_aggregate_concentration(_supplier_totals_by_join(skewed_df)))
