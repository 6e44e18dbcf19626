"""Opportunity radar reports for ranking and filtering open IT tenders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    isnull,
    lit,
    row_number,
    weekday,
    when,
)

from tendermill.functions.numbers import euro_text
from tendermill.functions.ordering import ascending, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import first_per_key, running_total, top_n
from tendermill.operators.reshaping import explode_dimensions
from tendermill.reports.tenders import deduplicate_tenders
from tendermill.scoring.features import latest_issue_date
from tendermill.sources.folders import materialize
from tendermill.vocabulary import NOTICE_ID

NOT_AVAILABLE = "—"

# Exclusive upper bound on predicted competition for each label.
COMPETITION_LABELS = {"Low": 0.4, "Medium": 0.7, "High": float("inf")}

_DETAIL_COLUMNS = (
    "lot_id",
    "title",
    "cpv_code",
    "cpv_name",
    "cpv_division",
    "procurement_type",
    "lot_value_eur",
    "deadline",
    "buyer_name",
    "country",
    "value_proxy_score",
    "opportunity_score",
    "predicted_competition",
)


def _effective_score() -> Column:
    return coalesce("opportunity_score", "value_proxy_score")


def _score_sort_order() -> list[Column]:
    """Sort model-scored lots first, followed by unscored lots in order of their value proxy score."""
    return descending("opportunity_score", _effective_score())


def get_it_tenders(open_it_lots: DataFrame) -> DataFrame:
    """Return one row per IT tender, keeping its highest-scoring lot."""
    return deduplicate_tenders(
        open_it_lots, _score_sort_order() + ascending(*_DETAIL_COLUMNS)
    ).select(NOTICE_ID, *_DETAIL_COLUMNS)


def ranked_it_tenders(open_it_lots: DataFrame, limit: int = 500) -> DataFrame:
    """Return the top ``limit`` IT tenders by score."""
    return top_n(
        get_it_tenders(open_it_lots), _score_sort_order() + ascending(NOTICE_ID), limit
    )


def best_it_opportunities(open_it_lots: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` IT tenders by score, deduplicated by title and buyer."""
    sort_order = _score_sort_order() + ascending(NOTICE_ID)
    return top_n(
        first_per_key(
            get_it_tenders(open_it_lots), ["title", "buyer_name"], sort_order
        ),
        sort_order,
        limit,
    )


def filter_tenders(
    tenders: DataFrame,
    min_value: float | None = None,
    country: str | None = None,
    procurement_type: str | None = None,
) -> DataFrame:
    """Apply each radar filter that is set. A null lot value is treated as 0."""
    if min_value is not None:
        tenders = tenders.filter(coalesce("lot_value_eur", lit(0.0)) >= min_value)
    for column, filter_value in (
        ("country", country),
        ("procurement_type", procurement_type),
    ):
        if filter_value is not None:
            tenders = tenders.filter(col(column) == filter_value)
    return tenders


def get_filter_choices(tenders: DataFrame) -> DataFrame:
    """Return the available country and procurement type filter values, with the tender count for each."""
    choices = tenders.unpivot(
        [], ["country", "procurement_type"], "filter", "choice"
    ).filter("choice IS NOT NULL")
    return choices.groupBy("filter", "choice").agg(count("*").alias("tenders"))


def _with_percentile_score(tenders: DataFrame) -> DataFrame:
    """Replace ``display_score`` with its percentile rank on a 0-10 scale. Ties get their average rank."""
    score_counts = (
        tenders.filter("display_score IS NOT NULL").groupBy("display_score").count()
    )
    average_rank = col("before") + (col("count") + 1) / 2
    percentiles = running_total(
        score_counts, col("count"), order="display_score"
    ).select(
        "display_score", bround(10 * average_rank / col("total"), 1).alias("percentile")
    )
    return lookup_join(tenders, percentiles, ["display_score"]).withColumn(
        "display_score", col("percentile")
    )


def build_display_table(tenders: DataFrame) -> tuple[DataFrame, int]:
    """Return the tenders formatted for display and their row count. ``tenders`` is evaluated more than once.

    Model scores are in euros while proxy scores use a 0-10 scale, so if any model score is present, all scores
    are converted to percentiles.
    """
    total_count, scored_count = tenders.agg(
        count("*"), count("opportunity_score")
    ).first()
    display_df = tenders.withColumn("display_score", _effective_score())
    competition = when(isnull("predicted_competition"), NOT_AVAILABLE)
    for label, upper_bound in COMPETITION_LABELS.items():
        competition = competition.when(
            col("predicted_competition") < upper_bound, label
        )
    table = (_with_percentile_score(display_df) if scored_count else display_df).select(
        NOTICE_ID,
        "title",
        "country",
        coalesce(euro_text(col("lot_value_eur")), lit(NOT_AVAILABLE)).alias(
            "value_text"
        ),
        "procurement_type",
        "cpv_name",
        "deadline",
        "display_score",
        competition.alias("competition"),
        lit(scored_count / total_count if total_count else 0.0).alias("scored_share"),
    )
    return table, total_count


def value_breakdown(tenders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries and CPV divisions by total tender value, in millions of euros."""
    dimensions = {name: col(name) for name in ("country", "cpv_division")}
    exploded = explode_dimensions(
        tenders.filter(col("lot_value_eur").isNotNull()), dimensions, "lot_value_eur"
    )
    totals = exploded.groupBy("dimension", "category").agg(
        (F.sum("lot_value_eur") / 1e6).alias("total_m")
    )
    rank = row_number().over(
        Window.partitionBy("dimension").orderBy(
            *descending("total_m"), *ascending("category")
        )
    )
    return totals.select("dimension", rank.alias("rank"), "category", "total_m").filter(
        col("rank") <= limit
    )


def value_by_deadline(open_it_lots: DataFrame) -> DataFrame:
    """Aggregate lots, notices and value by upcoming deadline week and CPV division."""
    deadline = col("submission_deadline_date")
    subtotals = open_it_lots.groupBy(
        NOTICE_ID, "issue_date", deadline, "cpv_division"
    ).agg(
        count("*").alias("lots"),
        F.sum("lot_value_eur").alias("value_eur"),
        F.sum("opportunity_score").alias("expected_value"),
    )
    subtotals = materialize(subtotals, "deadlines")
    upcoming = subtotals.filter(deadline >= latest_issue_date(subtotals))
    return upcoming.groupBy(
        date_sub(deadline, weekday(deadline)).alias("week_start"), "cpv_division"
    ).agg(
        F.sum("lots").alias("lots"),
        count_distinct(NOTICE_ID).alias("notices"),
        F.sum("value_eur").alias("value_eur"),
        F.sum("expected_value").alias("expected_value"),
    )
