"""The reports available to an assistant, and the tools that expose them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tendermill.reports import awards, buyers, market, radar, tenders, trends

DEFAULT_LIMIT = 10
MAX_LIMIT = 50


@dataclass(frozen=True)
class Report:
    """A query over one warehouse ``model``, with results sorted by the SQL expression ``order``.

    Reports ordered by rank accept a row limit.
    """

    model: str
    run: Callable[..., DataFrame]
    order: str = "rank"

    @property
    def takes_limit(self) -> bool:
        return self.order == "rank"


@dataclass(frozen=True)
class Variant:
    """An alternative report that a tool runs when ``argument`` exactly matches ``value``."""

    argument: str
    value: str
    report: str


@dataclass(frozen=True)
class Tool:
    purpose: str
    report: str
    variant: Variant | None = None


REPORTS = {
    "market_summary": Report("market_kpis", market.market_summary, order="0"),
    "top_countries_by_notices": Report("market_kpis", market.top_countries_by_notices),
    "top_countries_by_award_value": Report(
        "market_kpis", market.top_countries_by_award_value
    ),
    "top_cpv_divisions": Report("market_kpis", market.top_cpv_divisions),
    "procurement_type_distribution": Report(
        "market_kpis", market.procurement_type_distribution, order="-lots"
    ),
    "notice_volume_by_date": Report(
        "market_kpis", trends.daily_volume, order="unix_date(issue_date)"
    ),
    "top_buyers": Report("lots_enriched", buyers.top_buyers),
    "largest_open_lots": Report("lots_enriched", tenders.largest_open_lots),
    "largest_awarded_lots": Report("lots_enriched", tenders.largest_awarded_lots),
    "top_winners": Report("award_summary", awards.top_winners),
    "best_it_opportunities": Report("open_it_lots", radar.best_it_opportunities),
}

TOOLS = {
    "get_market_summary": Tool(
        "Headline counts and euro totals of tenders and awards.", "market_summary"
    ),
    "top_buyers": Tool("The buyers whose lots are worth the most.", "top_buyers"),
    "top_suppliers": Tool("The suppliers that have won the most.", "top_winners"),
    "top_countries": Tool(
        "The countries with the most notices.",
        "top_countries_by_notices",
        Variant("metric", "award_value", "top_countries_by_award_value"),
    ),
    "top_cpv_sectors": Tool(
        "The category divisions with the most lots.", "top_cpv_divisions"
    ),
    "procurement_type_breakdown": Tool(
        "How many lots each kind of purchase has.", "procurement_type_distribution"
    ),
    "it_opportunities": Tool(
        "The IT tenders most worth bidding for.", "best_it_opportunities"
    ),
    "largest_lots": Tool(
        "The most valuable open tenders.",
        "largest_open_lots",
        Variant("notice_type", "CAN", "largest_awarded_lots"),
    ),
    "notice_volume_over_time": Tool(
        "How many notices were issued on each day.", "notice_volume_by_date"
    ),
}


def describe_tools() -> list[dict]:
    """Return each tool's name, purpose and arguments (as JSON Schema) for the assistant."""
    tool_specs = []
    for name, tool in TOOLS.items():
        arguments = {}
        if REPORTS[tool.report].takes_limit:
            arguments["limit"] = {
                "type": "integer",
                "minimum": 1,
                "maximum": MAX_LIMIT,
                "default": DEFAULT_LIMIT,
            }
        if variant := tool.variant:
            arguments[variant.argument] = {
                "type": "string",
                "description": f"'{variant.value}' gives {variant.report}",
            }
        schema = {"type": "object", "properties": arguments}
        tool_specs.append({"name": name, "purpose": tool.purpose, "arguments": schema})
    return tool_specs
