"""Buyer affinity scoring: how well a buyer's recent IT purchases fit the product portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    element_at,
    exp,
    get,
    lit,
    try_divide,
    when,
)

from tendermill.functions.numbers import clamp
from tendermill.operators.joins import lookup_join
from tendermill.scoring.features import PRODUCT_LINE_LABELS, latest_issue_date
from tendermill.sources.folders import materialize
from tendermill.vocabulary import NOTICE_ID

# Buyer references are only unique within a notice, so unrelated buyers can collide. The name key distinguishes them.
BUYER_REF_KEY = ("buyer_org_ref",)
BUYER_NAME_KEY = ("buyer_name", "buyer_country_code")

# Relevance is time-decayed by exp(-age / DECAY_DAYS). Affinity is a weighted sum of relevance and open procedure rate.
DECAY_DAYS = 180
DEFAULT_AGE_DAYS = 365
RELEVANCE_WEIGHT = 0.7
OPENNESS_WEIGHT = 0.3
DEFAULT_AFFINITY = 0.3

# Sorted so that ties for the most frequent product line are broken alphabetically.
_PRODUCT_LINES = sorted(PRODUCT_LINE_LABELS)


def _aggregate_it_lots_by_notice(lots: DataFrame) -> DataFrame:
    """Aggregate IT lots to one row per notice. Buyer, date and procedure are constant within a notice."""
    product_line_counts = [
        count_if(col("product_line") == line) for line in _PRODUCT_LINES
    ]
    return lots.groupBy(
        NOTICE_ID,
        *BUYER_REF_KEY,
        *BUYER_NAME_KEY,
        "issue_date",
        "procurement_procedure",
    ).agg(
        count("*").alias("lots"),
        F.sum("value_eur").alias("spend"),
        F.sum("cpv_relevance").alias("relevance"),
        array(*product_line_counts).alias("lots_per_line"),
    )


def buyer_affinity(
    lots: DataFrame, buyer_key: Sequence[str] = BUYER_REF_KEY
) -> DataFrame:
    """Compute a 0-1 affinity score per ``buyer_key`` from the relevance and open procedure rate of its IT lots.

    Ages depend on the latest issue date, so the per-notice aggregates are materialized to avoid computing them twice.
    """
    notices = materialize(
        _aggregate_it_lots_by_notice(lots.filter(col(buyer_key[0]).isNotNull())),
        "purchases",
    )
    attribute_columns = [name for name in BUYER_NAME_KEY if name not in buyer_key]
    age_days = coalesce(
        datediff(latest_issue_date(notices), "issue_date"), lit(DEFAULT_AGE_DAYS)
    )
    weight = col("weight")
    relevance = try_divide(
        F.sum(weight * col("relevance")), F.sum(weight * col("lots"))
    )
    open_lots = when(
        col("procurement_procedure").rlike(r"(?i)\Aopen\z"), col("lots")
    ).otherwise(0)
    lots_per_line = array(
        *(F.sum(get("lots_per_line", i)) for i in range(len(_PRODUCT_LINES)))
    )
    top_line_position = array_position(lots_per_line, array_max(lots_per_line)).cast(
        "int"
    )
    buyers = (
        notices.withColumn("weight", exp(-age_days / DECAY_DAYS))
        .groupBy(*buyer_key)
        .agg(
            *(F.min(name).alias(name) for name in attribute_columns),
            count("*").alias("total_contracts"),
            coalesce(F.sum("spend"), lit(0.0)).alias("total_it_spend"),
            coalesce(relevance, lit(0.0)).alias("cpv_relevance_score"),
            (F.sum(open_lots) / F.sum("lots")).alias("open_procedure_pct"),
            element_at(lit(_PRODUCT_LINES), top_line_position).alias(
                "top_product_line"
            ),
        )
    )
    weighted_score = RELEVANCE_WEIGHT * col(
        "cpv_relevance_score"
    ) + OPENNESS_WEIGHT * col("open_procedure_pct")
    return buyers.select(
        *buyer_key,
        *attribute_columns,
        "total_contracts",
        "total_it_spend",
        clamp(weighted_score, 0.0, 1.0).alias("affinity_score"),
        "cpv_relevance_score",
        "open_procedure_pct",
        "top_product_line",
    )


def with_affinity(lots: DataFrame, affinity: DataFrame) -> DataFrame:
    """Join the buyer's ``affinity_score`` to each lot, using ``DEFAULT_AFFINITY`` for buyers without a score."""
    scores = affinity.select(*BUYER_REF_KEY, "affinity_score")
    return lookup_join(lots, scores, BUYER_REF_KEY).fillna(
        {"affinity_score": DEFAULT_AFFINITY}
    )
