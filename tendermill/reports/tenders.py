"""Tender-level reports that deduplicate multi-lot notices and republished tenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tendermill.functions.numbers import euro_text
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import first_per_key, top_n
from tendermill.vocabulary import AWARD, LOT_KEY, NOTICE_ID, TENDER

DISPLAY_NAMES = {
    "lot_name": "title",
    "buyer_country_code": "country",
    "tenderer_name": "winner",
    "submission_deadline_date": "deadline",
}

# Notices whose top-ranked lots match on these columns are versions of the same tender under different IDs.
TENDER_DEDUP_KEY = ("country", "title", "lot_value_eur")


def deduplicate_tenders(lots: DataFrame, lot_order: Sequence[Column]) -> DataFrame:
    """Keep the first lot per notice by ``lot_order``, then the latest notice per tender.

    Columns are renamed to their display names.
    """
    notices = first_per_key(
        lots.withColumnsRenamed(DISPLAY_NAMES), [NOTICE_ID], lot_order
    )
    return first_per_key(notices, TENDER_DEDUP_KEY, descending("issue_date", NOTICE_ID))


def _top_tenders_by_value(
    lots_enriched: DataFrame,
    notice_type: str,
    amount_alias: str,
    detail_columns: Sequence[str],
    limit: int,
) -> DataFrame:
    lots_with_value = lots_enriched.filter(
        (col("notice_type") == notice_type) & col("lot_value_eur").isNotNull()
    )
    tenders = deduplicate_tenders(
        lots_with_value,
        descending("lot_value_eur") + ascending("lot_id", "title", *detail_columns),
    )
    return top_n(
        tenders, descending("lot_value_eur") + ascending(NOTICE_ID), limit
    ).select(
        "rank",
        *LOT_KEY,
        "title",
        "country",
        "lot_value_eur",
        euro_text(col("lot_value_eur")).alias(amount_alias),
        *detail_columns
    )


def largest_open_lots(lots_enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` tenders by lot value."""
    return _top_tenders_by_value(
        lots_enriched, TENDER, "est_amount", ("cpv_name", "cpv_division"), limit
    )


def largest_awarded_lots(lots_enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` awards by lot value, with their winners."""
    return _top_tenders_by_value(
        lots_enriched, AWARD, "awarded", ("winner", "cpv_name"), limit
    )


def republished_tenders(lots_enriched: DataFrame) -> DataFrame:
    """Return all notices of tenders published under multiple IDs, each with the ID of the latest version."""
    lots_with_value = lots_enriched.filter(
        col("notice_type").isNotNull() & col("lot_value_eur").isNotNull()
    )
    tender_key = ("notice_type", *TENDER_DEDUP_KEY)
    lot_order = descending("lot_value_eur") + ascending("lot_id", "title")
    notices = first_per_key(
        lots_with_value.withColumnsRenamed(DISPLAY_NAMES), [NOTICE_ID], lot_order
    )
    notices = notices.select(NOTICE_ID, *tender_key, "issue_date")
    tenders = notices.groupBy(*tender_key).agg(
        count("*").alias("versions"),
        F.max(struct("issue_date", NOTICE_ID))[NOTICE_ID].alias("current_notice_id"),
    )
    republished = lookup_join(
        notices, tenders.filter("versions > 1"), tender_key, "inner", match_nulls=True
    )
    return republished.withColumn(
        "is_current", col(NOTICE_ID) == col("current_notice_id")
    )
