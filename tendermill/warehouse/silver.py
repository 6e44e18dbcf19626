"""Silver layer: deduplicate notices and organizations and join them to the lots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct, substring

from tendermill.functions.ordering import ascending, ascending_key, descending
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import first_per_key
from tendermill.sources.folders import materialize
from tendermill.sources.schemas import TABLE_KEYS, STORED_TABLES
from tendermill.vocabulary import NOTICE_ID

# Sort columns that determine the latest version of a notice, in order of precedence.
RECENCY_COLUMNS = ("issue_date", "publication_date", "source_file")
# Lots are joined to the most recently issued version, regardless of publication date.
_LOT_RECENCY_COLUMNS = ("issue_date", "source_file")

_AMOUNT_COLUMNS = (
    "estimated_value",
    "estimated_currency",
    "total_value",
    "total_currency",
)
WINNER_COLUMNS = ("tenderer_org_ref", "tenderer_name", "tenderer_country_code")


def tie_breaker_columns(recency_columns: Sequence[str] = RECENCY_COLUMNS) -> list[str]:
    """Return the remaining notice columns, which break recency ties deterministically (the smallest row wins)."""
    return [
        name
        for name in STORED_TABLES["notices"].names
        if name not in (NOTICE_ID, *recency_columns)
    ]


def latest_notices(
    clean_notices: DataFrame, recency_columns: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the full row of the latest version of each notice."""
    return first_per_key(
        clean_notices,
        [NOTICE_ID],
        descending(*recency_columns) + ascending(*tie_breaker_columns(recency_columns)),
    )


def canonical_organizations(organizations: DataFrame) -> DataFrame:
    """Deduplicate organizations within each notice, keeping the full row whose name sorts first (nulls first).

    Using an aggregate tells Spark that the keys are unique, so it can eliminate a join whose columns go unused.
    """
    keys = TABLE_KEYS["organizations"]
    detail_columns = [
        name for name in organizations.columns if name not in (*keys, "name")
    ]
    record = struct("name", ascending_key(*detail_columns).alias("details"))
    deduplicated = organizations.groupBy(*keys).agg(F.min(record).alias("record"))
    return deduplicated.select(
        *keys, "record.name", *(f"record.details.{name}" for name in detail_columns)
    )


def _get_parties(organizations: DataFrame) -> DataFrame:
    return canonical_organizations(
        organizations.select(
            *TABLE_KEYS["organizations"], "name", "city", "country_code"
        )
    )


@contextmanager
def shared_parties(organizations: DataFrame) -> Iterator[None]:
    """Cache the parties within the block, so they are shuffled and deduplicated once for all models that use them."""
    parties = _get_parties(organizations).persist()
    try:
        # Spark only knows the partitioning of cached data once the cache is materialized.
        parties.count()
        yield
    finally:
        parties.unpersist()


def _prefix_with_role(parties: DataFrame, role: str) -> DataFrame:
    return parties.toDF(
        *(name if name == NOTICE_ID else f"{role}_{name}" for name in parties.columns)
    )


def _with_buyer(notices: DataFrame, parties: DataFrame) -> DataFrame:
    """Join the buyer. Both sides have unique keys, so the join can't be skewed and reuses the parties' partitioning."""
    return notices.join(
        _prefix_with_role(parties, "buyer"), [NOTICE_ID, "buyer_org_ref"], "left"
    )


def _with_category(df: DataFrame, cpv_codes: DataFrame) -> DataFrame:
    """Add the CPV name and division. Grouping by code lets Spark eliminate the join if the name goes unused."""
    cpv_names = (
        cpv_codes.groupBy("code").agg(F.min("name")).toDF("cpv_code", "cpv_name")
    )
    return lookup_join(df, cpv_names, ["cpv_code"]).withColumn(
        "cpv_division", substring("cpv_code", 1, 2)
    )


@dataclass(frozen=True)
class LotContext:
    """Lookup tables, each with one row per key, for enriching a batch or stream of lots."""

    notices: DataFrame
    parties: DataFrame
    cpv_codes: DataFrame

    @classmethod
    def of(
        cls, clean_notices: DataFrame, organizations: DataFrame, cpv_codes: DataFrame
    ) -> LotContext:
        parties = _get_parties(organizations)
        notices = latest_notices(clean_notices, _LOT_RECENCY_COLUMNS).select(
            NOTICE_ID,
            "notice_type",
            "subtype_code",
            "issue_date",
            "buyer_org_ref",
            "buyer_legal_type",
            "procurement_procedure",
            *_AMOUNT_COLUMNS,
        )
        return cls(_with_buyer(notices, parties), parties, cpv_codes)

    def prepared_for(self, condition: Column) -> LotContext:
        """Materialize notices matching ``condition`` for reuse across batches. Lots of other notices become orphans."""
        return replace(
            self, notices=materialize(self.notices.filter(condition), "notice-context")
        )

    def _with_winners(self, lots: DataFrame) -> DataFrame:
        """Join the winner. Most lots have none, and those bypass the join and its shuffle."""
        has_winner = col("tenderer_org_ref").isNotNull()
        awarded_lots = lookup_join(
            lots.filter(has_winner),
            _prefix_with_role(self.parties, "tenderer"),
            [NOTICE_ID, "tenderer_org_ref"],
        )
        return awarded_lots.unionByName(
            lots.filter(~has_winner), allowMissingColumns=True
        )

    def enrich(self, clean_lots: DataFrame, winners: bool = False) -> DataFrame:
        """Add each lot's notice, buyer and category. ``winners`` also adds its winner, at the cost of a second scan."""
        # Join the winner first: it adds fewer columns than the notice, so the shuffled rows stay narrow.
        lots = lookup_join(
            self._with_winners(clean_lots) if winners else clean_lots,
            self.notices,
            [NOTICE_ID],
        )
        return _with_category(lots, self.cpv_codes).selectExpr(
            NOTICE_ID,
            "lot_id",
            "name AS lot_name",
            "description",
            "notice_type",
            "subtype_code",
            "issue_date",
            "buyer_legal_type",
            "procurement_procedure",
            "procurement_type",
            "status",
            "submission_deadline_date",
            "cpv_code",
            "cpv_name",
            "cpv_division",
            "value AS lot_value",
            "currency AS lot_currency",
            "if(currency = 'EUR', value, NULL) AS lot_value_eur",
            *_AMOUNT_COLUMNS,
            "buyer_org_ref",
            "buyer_name",
            "buyer_country_code",
            *(WINNER_COLUMNS if winners else ()),
            "nb_tenders_received",
        )


def enrich_lots(
    clean_lots: DataFrame,
    clean_notices: DataFrame,
    organizations: DataFrame,
    cpv_codes: DataFrame,
) -> DataFrame:
    """Join each lot to its notice, buyer, winner and category, without dropping or duplicating rows.

    ``lot_value_eur`` is only set for amounts in euros; there are no exchange rates to convert other currencies.
    """
    return LotContext.of(clean_notices, organizations, cpv_codes).enrich(
        clean_lots, winners=True
    )


def enrich_notices(
    clean_lots: DataFrame,
    clean_notices: DataFrame,
    organizations: DataFrame,
    cpv_codes: DataFrame,
) -> DataFrame:
    """Join each current notice to its buyer and primary category, which is taken from its highest-value lot."""
    highest_value_first = struct(
        isnull("value"), -col("value"), "lot_id", ascending_key("cpv_code")
    )
    primary_categories = clean_lots.groupBy(NOTICE_ID).agg(
        min_by("cpv_code", highest_value_first).alias("cpv_code")
    )
    notices = latest_notices(clean_notices).join(primary_categories, NOTICE_ID, "left")
    return _with_category(
        _with_buyer(notices, _get_parties(organizations)), cpv_codes
    ).selectExpr(
        NOTICE_ID,
        "notice_type",
        "subtype_code",
        "issue_date",
        "publication_date",
        "language",
        "regulatory_domain",
        "buyer_org_ref",
        "buyer_legal_type",
        "procurement_procedure",
        "buyer_name",
        "buyer_country_code",
        "buyer_city",
        *_AMOUNT_COLUMNS,
        *(
            f"{name} AS primary_{name}"
            for name in ("cpv_code", "cpv_name", "cpv_division")
        ),
    )
