"""Score open tenders against each supplier's award history on a 0-100 scale.

A supplier is scored in every segment where it has won awards, such as a CPV code within a country. The score
approaches the segment's ceiling as the awards become more numerous and more recent. The match score for a lot is
the supplier's maximum score across the segments that the lot belongs to.

Because the score is a maximum over segments, a lot's top suppliers are always among the top suppliers of its
segments. Ranking each segment once therefore gives the exact result without a cross join of suppliers and lots.
The top-N lists are merged as arrays within each row, so lot-supplier pairs are never shuffled.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    exists,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
)

from tendermill.functions.arrays import deduplicate_by_fields
from tendermill.functions.numbers import clamp, round_float_noise
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import first_per_key
from tendermill.sources.folders import materialize
from tendermill.vocabulary import AWARD, LOT_KEY, NOTICE_ID, TENDER
from tendermill.warehouse.gold import won_lots

# Maps each segment type to its score ceiling and the key columns on which a tender and an award must match.
SEGMENTS = {
    "buyer and group": (100, ("buyer_name", "buyer_country_code", "cpv_group")),
    "code and country": (90, ("cpv_code", "buyer_country_code")),
    "group and country": (75, ("cpv_group", "buyer_country_code")),
    "division and country": (55, ("cpv_division", "buyer_country_code")),
    "code": (50, ("cpv_code",)),
    "group": (35, ("cpv_group",)),
    "division": (20, ("cpv_division",)),
}
# Half-life of an award's weight. Also the default age for awards without an issue date.
HALF_LIFE_DAYS = 365
# Quantile of notice issue dates used as the default reference date. Awards on or after that date get full weight.
REFERENCE_DATE_QUANTILE = 0.95

_SUPPLIER_KEY = ("supplier_name", "supplier_country")
_SEGMENT_KEY = ("matched_on", "segment")
_TENDER_COLUMNS = (*LOT_KEY, "lot_name", "buyer_name", "buyer_country_code", "cpv_code")

# Lots with the same market key share all segments except the buyer segment.
_MARKET_KEY = ("cpv_code", "cpv_group", "cpv_division", "buyer_country_code")
_BUYER_SEGMENT = "buyer and group"
_MARKET_SEGMENTS = [name for name in SEGMENTS if name != _BUYER_SEGMENT]


def _segment_keys(lot: Column, segment_types: Iterable[str]) -> Column:
    """Return an array of the lot's segments of the given types, excluding any with a null key column."""

    def build_segment(name: str) -> Column:
        ceiling, key_columns = SEGMENTS[name]
        values = array(*(lot[column] for column in key_columns))
        return struct(
            lit(name).alias("matched_on"),
            lit(ceiling).alias("ceiling"),
            values.alias("segment"),
        )

    return F.filter(
        array(*map(build_segment, segment_types)),
        lambda segment: ~exists(segment["segment"], isnull),
    )


def _get_tender_lots(lots: DataFrame, as_of: date | None) -> DataFrame:
    tenders = lots.filter(col("notice_type") == TENDER)
    if as_of:
        tenders = tenders.filter(
            coalesce("submission_deadline_date", lit(as_of)) >= as_of
        )
    return first_per_key(tenders, LOT_KEY, ascending("cpv_code", "lot_name"))


def _reference_date(lots: DataFrame) -> Column:
    """Return the issue date at ``REFERENCE_DATE_QUANTILE``. Unlike the maximum, it is robust to misdated notices."""
    daily_counts = (
        lots.dropna(subset=["issue_date"])
        .groupBy("issue_date")
        .agg(count_distinct(NOTICE_ID).alias("notices"))
    )
    preceding_count = F.sum("notices").over(Window.orderBy("issue_date")) - col(
        "notices"
    )
    within_quantile = (
        preceding_count
        <= (F.sum("notices").over(Window.partitionBy()) - 1) * REFERENCE_DATE_QUANTILE
    )
    return (
        daily_counts.withColumn("in_reach", within_quantile)
        .filter("in_reach")
        .agg(F.max("issue_date"))
        .scalar()
    )


def _score_suppliers_by_segment(lots: DataFrame, reference_date: Column) -> DataFrame:
    """Score each supplier in every segment where it has awards. A notice counts once, regardless of its lot count."""
    supplier_renames = {
        "tenderer_name": "supplier_name",
        "tenderer_country_code": "supplier_country",
    }
    by_notice = (
        won_lots(lots)
        .withColumnsRenamed(supplier_renames)
        .groupBy(*_SUPPLIER_KEY, NOTICE_ID, "issue_date")
    )
    awards = by_notice.agg(
        collect_set(struct("buyer_name", *_MARKET_KEY)).alias("lots")
    )
    segments = deduplicate_by_fields(
        flatten(transform("lots", lambda lot: _segment_keys(lot, SEGMENTS))),
        *_SEGMENT_KEY,
    )
    award_segments = awards.select(*_SUPPLIER_KEY, "issue_date", inline(segments))
    age_days = coalesce(
        clamp(datediff(reference_date, "issue_date"), 0), lit(HALF_LIFE_DAYS)
    )
    grouped = award_segments.withColumn(
        "weight", F.pow(0.5, age_days / HALF_LIFE_DAYS)
    ).groupBy(*_SUPPLIER_KEY, *_SEGMENT_KEY, "ceiling")
    score = col("ceiling") * F.sum("weight") / (F.sum("weight") + 1)
    return grouped.agg(
        F.round(round_float_noise(score), 2).alias("match_score"),
        count("*").alias("past_awards"),
    )


def _top_suppliers_by_segment(segment_scores: DataFrame, limit: int) -> DataFrame:
    """Collect each segment's top suppliers into ``leaders``, an array of structs that sort best match first."""
    rank_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        *descending("match_score"), *ascending(*_SUPPLIER_KEY)
    )
    supplier_struct = struct(
        (-col("match_score")).alias("by_score"),
        "supplier_name",
        isnull("supplier_country").alias("without_country"),
        "supplier_country",
        (-col("ceiling")).alias("by_ceiling"),
        "match_score",
        "matched_on",
        "past_awards",
    )
    top_suppliers = segment_scores.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") <= limit)
    return top_suppliers.groupBy(*_SEGMENT_KEY).agg(
        collect_list(supplier_struct).alias("leaders")
    )


def _merge_top_suppliers(candidates: Column, limit: int) -> Column:
    """Deduplicate candidates from multiple segments, keeping each supplier's best score, and return the sorted top N."""
    return F.slice(
        sort_array(deduplicate_by_fields(sort_array(candidates), *_SUPPLIER_KEY)),
        1,
        max(limit, 0),
    )


def _top_suppliers_by_market(
    lots: DataFrame, top_by_segment: DataFrame, limit: int
) -> DataFrame:
    """Return the top suppliers for each market in ``lots``, across all of the market's segments."""
    markets = lots.select(*_MARKET_KEY).distinct()
    market_segments = markets.select(
        "*", inline(_segment_keys(struct(*_MARKET_KEY), _MARKET_SEGMENTS))
    )
    joined = lookup_join(
        market_segments,
        top_by_segment.filter(col("matched_on") != _BUYER_SEGMENT),
        _SEGMENT_KEY,
        "inner",
    )
    return joined.groupBy(*_MARKET_KEY).agg(
        _merge_top_suppliers(flatten(collect_list("leaders")), limit).alias("in_market")
    )


def _with_top_suppliers(
    lots: DataFrame, top_by_segment: DataFrame, top_by_market: DataFrame
) -> DataFrame:
    """Add ``leaders``, the top suppliers of each lot's buyer segment and market, or null if neither has any."""
    _, join_keys = SEGMENTS[_BUYER_SEGMENT]
    key_columns = (col("segment")[i].alias(name) for i, name in enumerate(join_keys))
    top_by_buyer = top_by_segment.filter(col("matched_on") == _BUYER_SEGMENT).select(
        *key_columns, "leaders"
    )
    joined = lookup_join(
        lookup_join(lots, top_by_buyer, join_keys),
        top_by_market,
        _MARKET_KEY,
        match_nulls=True,
    )
    return joined.withColumn(
        "leaders", coalesce(concat("leaders", "in_market"), "leaders", "in_market")
    )


def match_suppliers(
    lots_enriched: DataFrame,
    suppliers_per_lot: int = 5,
    supplier: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the top suppliers for each tender lot, with the segment type and award count behind each score.

    If ``supplier`` is set, all lots are scored for suppliers with that name only. If ``as_of`` is set, lots with an
    earlier deadline are excluded and award ages are measured from that date. Lot-supplier pairs with no segment in
    common score 0 and are omitted.
    """
    columns = [
        *_TENDER_COLUMNS,
        "notice_type",
        "issue_date",
        "submission_deadline_date",
        "cpv_division",
    ]
    tenders_and_awards = lots_enriched.filter(col("notice_type").isin(TENDER, AWARD))
    lots = materialize(
        tenders_and_awards.select(*columns, "tenderer_name", "tenderer_country_code"),
        "matching",
    )
    lots = lots.withColumn("cpv_group", substring("cpv_code", 1, 3))

    segment_scores = _score_suppliers_by_segment(
        lots, lit(as_of) if as_of else _reference_date(lots)
    )
    if supplier is not None:
        segment_scores = segment_scores.filter(col("supplier_name") == supplier)
    top_by_segment = materialize(
        _top_suppliers_by_segment(segment_scores, suppliers_per_lot), "leaders"
    )
    top_by_market = _top_suppliers_by_market(
        lots.filter(col("notice_type") == TENDER), top_by_segment, suppliers_per_lot
    )

    tenders = _with_top_suppliers(
        _get_tender_lots(lots, as_of), top_by_segment, top_by_market
    )
    ranked_suppliers = posexplode(
        _merge_top_suppliers(col("leaders"), suppliers_per_lot)
    ).alias("place", "leader")
    return tenders.select(*_TENDER_COLUMNS, ranked_suppliers).select(
        *_TENDER_COLUMNS,
        (col("place") + 1).alias("rank"),
        *(
            f"leader.{name}"
            for name in (*_SUPPLIER_KEY, "match_score", "matched_on", "past_awards")
        ),
    )
