import json
import re
from datetime import date

import pytest

from tendermill.assistant import calls, queries
from tendermill.assistant.catalogue import TOOLS, describe_tools
from tendermill.warehouse.models import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    fetch_duckdb_rows,
)

# All requests in this file are synthetic.
LIMIT_CASES = {
    '{"limit": 7}': 7,
    '{"limit": 7.9}': 7,
    '{"limit": 2e1}': 20,
    '{"limit": 0.5}': 1,
    '{"limit": -3}': 1,
    '{"limit": 1e400}': 50,
    '{"limit": 123456789012345678901234567890123456789012}': 50,
    '{"limit": " +007\\n"}': 7,
    '{"limit": "-3"}': 1,
    '{"limit": "' + "9" * 400 + '"}': 50,
    ' {"limit": "ten", "other": {"limit": 1}, "limit": 3} ': 3,
}
INVALID_LIMITS = [
    '"7.5"',
    '"1e1"',
    '"ten"',
    '""',
    '"７"',
    "true",
    "null",
    "[7]",
    '{"limit": 7}',
    '3, "limit": null',
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    "limit=7",
    '[{"limit": 7}]',
    '{"limit": 7',
    "{'limit': 7}",
    '{"limit": 07}',
]
INVALID_JSON_OBJECTS += [
    '{"limit": 7} x',
    '{"limit": 7}]',
    '{"limit": 7},{}',
    '{"limit": 7,}',
    '{"limit": 7, "x": NaN}',
]


def _resolve(spark, requests: list[tuple[str, str | None]]) -> list[tuple]:
    tools, arguments = zip(*requests)
    resolved_df = calls.resolve_calls(
        make_df(spark, call_id=range(len(requests)), tool=tools, arguments=arguments)
    )
    return [tuple(row)[1:] for row in sorted(resolved_df.collect())]


def test_limits_are_parsed_strictly_and_clamped(spark):
    expected = LIMIT_CASES | dict.fromkeys(
        [*INVALID_JSON_OBJECTS, *(f'{{"limit": {limit}}}' for limit in INVALID_LIMITS)],
        10,
    )
    resolved = _resolve(spark, [("top_buyers", arguments) for arguments in expected])
    assert dict(zip(expected, (row_limit for _, row_limit, _ in resolved))) == expected


def test_tool_names_and_variants_require_exact_match(spark):
    expected = {
        ("top_countries", '{"metric": "award_value"}'): (
            "top_countries_by_award_value",
            10,
            None,
        ),
        ("top_countries", '{"metric": "AWARD_VALUE", "Limit": 2}'): (
            "top_countries_by_notices",
            10,
            None,
        ),
        ("top_countries", '{"metric": ["award_value"], "limit": 2}'): (
            "top_countries_by_notices",
            2,
            None,
        ),
        ("largest_lots", '{"limit": [2], "notice_type": "CAN"}'): (
            "largest_awarded_lots",
            10,
            None,
        ),
        ("largest_lots", '{"notice_type": "CAN", "notice_type": "CN"}'): (
            "largest_open_lots",
            10,
            None,
        ),
        ("top_suppliers", '{"metric": "award_value"}'): ("top_winners", 10, None),
        ("get_market_summary", '{"limit": 2}'): ("market_summary", None, None),
        ("Top_Buyers", "{}"): (None, None, "Unknown tool: Top_Buyers"),
    }
    assert _resolve(spark, list(expected)) == list(expected.values())


def test_logged_call_limits_match_reference_json_parser(spark, large):
    def parse_limit(arguments):
        try:
            limit = json.loads(arguments)["limit"]
        except (TypeError, ValueError, KeyError):
            return 10
        is_valid = (
            re.fullmatch(r"\s*[+-]?[0-9]+\s*", limit)
            if isinstance(limit, str)
            else type(limit) in (int, float)
        )
        return sorted((1, int(limit), 50))[1] if is_valid else 10

    expected = {
        call["call_id"]: parse_limit(call["arguments"])
        for call in read_rows(large, "tool_calls")
    }
    calls_with_limit = (
        queries.resolve_tool_calls(spark, large)
        .filter("row_limit IS NOT NULL")
        .collect()
    )
    assert calls_with_limit and all(
        row.row_limit == expected[row.call_id] for row in calls_with_limit
    )


def _json_round_trip(rows: list[dict]) -> list[dict]:
    return json.loads(json.dumps(rows, default=date.isoformat))


def test_ask_returns_rows_or_unknown_tool_error(spark, small):
    warehouse = Warehouse.over(spark, small)
    expected = [
        row
        for row in fetch_duckdb_rows(small, "top_countries_by_award_value")
        if row["rank"] <= 2
    ]
    response = calls.ask(
        warehouse, "top_countries", {"metric": "award_value", "limit": "2"}
    )
    assert_same_rows(json.loads(response), expected)
    assert json.loads(calls.ask(warehouse, "DROP TABLE lots")) == {
        "error": "Unknown tool: DROP TABLE lots"
    }


def test_tool_descriptions_list_supported_arguments():
    arguments = {
        tool["name"]: list(tool["arguments"]["properties"]) for tool in describe_tools()
    }
    assert arguments.keys() == TOOLS.keys()
    assert (arguments["top_countries"], arguments["get_market_summary"]) == (
        ["limit", "metric"],
        [],
    )
