"""Test tie-breaking rules against hand-written sort orders.

Each expected row ranks worse on every lower-priority column, so swapping any two rules fails the test.
"""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull
from pyspark.sql.pandas.types import to_arrow_schema

from tendermill.reports import radar, signals, tenders
from tendermill.scoring.opportunities import ItMarket
from tendermill.vocabulary import ANNOUNCEMENT, AWARD, NOTICE_ID, TENDER
from tendermill.warehouse import silver
from tendermill.warehouse.models import Warehouse
from tests.support import assert_same_rows, only, collect_rows

EARLY, LATE = date(2026, 1, 1), date(2026, 1, 2)

# Column values in expected sort order, from highest to lowest rank.
LATEST_FIRST = (LATE, EARLY, None)
GREATEST = (2.0, 1.0, None)
SMALLEST = (1.0, 2.0, None)
FIRST = ("B", "a", None)
LAST = ("a", "B", None)
NULL_FIRST = (None, "B", "a")


@pytest.fixture(scope="module")
def rows_like(spark, empty):
    """Return a factory that builds a DataFrame with a model or source schema, filling omitted columns with nulls."""
    warehouse = Warehouse.over(spark, empty)

    def create_df(name: str, rows: list[dict] = ()):
        schema = (
            warehouse.source(name) if name == "cpv_codes" else warehouse[name]
        ).schema.toNullable()
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    return create_df


def _build_tiebreak_cases(
    sort_order: dict[str, tuple], group_key: str = NOTICE_ID, **common_values
) -> tuple[list[dict], list[dict]]:
    """Return the input rows and the expected top-ranked row of each ``group_key`` group.

    Each pair of adjacent values in each sort column gets its own group, whose rows tie on all preceding columns.
    """
    rows = []
    expected_rows = []
    sort_columns = list(sort_order)
    for index, column in enumerate(sort_columns):
        for better_value, worse_value in zip(
            sort_order[column], sort_order[column][1:]
        ):
            case_id = f"{column} {better_value}"
            base_row = (
                {"buyer_country_code": case_id} | common_values | {group_key: case_id}
            )
            base_row |= {
                prev_col: sort_order[prev_col][0] for prev_col in sort_columns[:index]
            }
            expected_row = (
                base_row
                | {column: better_value}
                | {
                    next_col: sort_order[next_col][-1]
                    for next_col in sort_columns[index + 1 :]
                }
            )
            lower_ranked_row = (
                base_row
                | {column: worse_value}
                | {
                    next_col: sort_order[next_col][0]
                    for next_col in sort_columns[index + 1 :]
                }
            )
            rows += [lower_ranked_row, expected_row, lower_ranked_row]
            expected_rows.append(expected_row)
    return rows, only(expected_rows, group_key, *sort_columns)


def _assert_expected_rows_selected(result_df, expected_rows: list[dict]) -> None:
    renamed_df = result_df.withColumnsRenamed(
        {display_name: name for name, display_name in tenders.DISPLAY_NAMES.items()}
    )
    assert_same_rows(renamed_df.select(*expected_rows[0]), expected_rows)


def test_latest_notice_tiebreak_order(rows_like):
    sort_order = {
        "issue_date": LATEST_FIRST,
        "publication_date": LATEST_FIRST,
        "source_file": LAST,
    }
    sort_order |= {
        "notice_uuid": FIRST,
        "notice_type": FIRST,
        "buyer_org_ref": FIRST,
        "total_value": SMALLEST,
    }
    rows, expected_rows = _build_tiebreak_cases(sort_order)
    _assert_expected_rows_selected(
        silver.latest_notices(rows_like("clean_notices", rows)), expected_rows
    )


def test_canonical_organization_tiebreak_order(rows_like):
    sort_order = {
        "name": NULL_FIRST,
        "city": FIRST,
        "country_code": FIRST,
        "company_id": FIRST,
        "website": FIRST,
    }
    rows, expected_rows = _build_tiebreak_cases(sort_order)
    _assert_expected_rows_selected(
        silver.canonical_organizations(rows_like("organizations", rows)), expected_rows
    )


def test_primary_cpv_code_tiebreak_order(rows_like):
    lots, expected_rows = _build_tiebreak_cases(
        {"value": GREATEST, "lot_id": NULL_FIRST, "cpv_code": FIRST}
    )
    other_dfs = (
        rows_like("clean_notices", expected_rows),
        rows_like("organizations"),
        rows_like("cpv_codes"),
    )
    enriched_df = silver.enrich_notices(rows_like("clean_lots", lots), *other_dfs)
    _assert_expected_rows_selected(
        enriched_df.withColumnRenamed("primary_cpv_code", "cpv_code"),
        only(expected_rows, NOTICE_ID, "cpv_code"),
    )


_LOT_VALUE_ORDER = {"lot_value_eur": GREATEST, "lot_id": FIRST, "lot_name": FIRST}
_OPEN_LOTS_ORDER = _LOT_VALUE_ORDER | {"cpv_name": FIRST, "cpv_division": FIRST}
_AWARDED_LOTS_ORDER = _LOT_VALUE_ORDER | {"tenderer_name": FIRST, "cpv_name": FIRST}
_IT_LOTS_ORDER = {
    "opportunity_score": GREATEST,
    "lot_id": FIRST,
    "lot_name": FIRST,
    "cpv_code": FIRST,
    "lot_value_eur": SMALLEST,
}
RANKED_LIST_CASES = {
    "open": (tenders.largest_open_lots, "lots_enriched", TENDER, _OPEN_LOTS_ORDER),
    "won": (tenders.largest_awarded_lots, "lots_enriched", AWARD, _AWARDED_LOTS_ORDER),
    "it": (radar.ranked_it_tenders, "open_it_lots", TENDER, _IT_LOTS_ORDER),
    "unscored it": (
        radar.ranked_it_tenders,
        "open_it_lots",
        TENDER,
        {"value_proxy_score": GREATEST, "lot_id": FIRST},
    ),
}


@pytest.mark.parametrize("name", RANKED_LIST_CASES)
def test_ranked_list_selects_top_lot_per_notice_then_latest_notice_per_tender(
    rows_like, name
):
    build_report, model, notice_type, sort_order = RANKED_LIST_CASES[name]
    rows, expected_rows = _build_tiebreak_cases(sort_order, notice_type=notice_type)
    _assert_expected_rows_selected(
        build_report(rows_like(model, rows), 100), expected_rows
    )

    versions = [
        # Keep the latest issue date, even if its score is null; break ties by the greatest notice ID.
        ("1", "again", 5.0, LATE, None),
        ("2", "again", 5.0, EARLY, 9.0),
        ("3", "again", 5.0, None, 9.0),
        ("B", None, 5.0, EARLY, None),
        ("a", None, 5.0, EARLY, None),
        # Deduplication compares only each notice's top lot, so notice 5's lower-ranked lot doesn't supersede notice 4.
        ("4", "lesser", 7.0, EARLY, 7.0),
        ("5", "lesser", 7.0, LATE, 7.0),
        ("5", "greater", 8.0, LATE, 8.0),
    ]
    fields = (NOTICE_ID, "lot_name", "lot_value_eur", "issue_date", "opportunity_score")
    ranked_df = build_report(
        rows_like(
            model, [dict(zip(fields, row), notice_type=notice_type) for row in versions]
        ),
        100,
    )
    assert [row[NOTICE_ID] for row in collect_rows(ranked_df.orderBy("rank"))] == [
        "5",
        "4",
        "1",
        "a",
    ]


def test_announced_lot_tiebreak_order(rows_like):
    sort_order = {
        "estimated_value": (2.0, 1.0),
        "cpv_code": ("48", "72"),
        "lot_name": FIRST,
        "description": FIRST,
    }
    sort_order |= {
        "submission_deadline_date": (EARLY, LATE, None),
        "procurement_type": FIRST,
    }
    rows, expected_rows = _build_tiebreak_cases(sort_order, notice_type=ANNOUNCEMENT)
    pins_df = ItMarket.of(rows_like("lots_enriched", rows)).pins()
    _assert_expected_rows_selected(
        pins_df.withColumnRenamed("value_eur", "estimated_value"), expected_rows
    )


def test_watchlist_ranks_by_priority_then_value_and_deduplicates_signals(
    spark, rows_like
):
    lots = [
        ("1", "L1", "rich", False, 9e6, EARLY),
        ("1", "L2", "urgent", True, 1e6, EARLY),
        ("2", None, "null id", False, 5e6, EARLY),
        ("2", "b", "tie", False, 5e6, EARLY),
        ("2", "c", "later id", False, 5e6, EARLY),
        ("2", "a", "cheap", False, 4e6, EARLY),
        ("3", "L1", "again", False, 5e6, LATE),
        ("4", "L1", "again", True, 8e6, EARLY),
        ("5", "L1", "again", True, 8e6, None),
        ("6", "L1", "richest", False, 7e6, None),
    ]
    pins_df = spark.createDataFrame(
        lots, [NOTICE_ID, "lot_id", "lot_name", "priority", "pin_ev", "issue_date"]
    )
    pins_df = (
        ItMarket.of(rows_like("lots_enriched"))
        .pins()
        .unionByName(pins_df, allowMissingColumns=True)
    )
    watchlist_rows = collect_rows(
        signals.build_watchlist(signals.from_pins(pins_df)).orderBy("rank")
    )
    assert [(row[NOTICE_ID], row["title"]) for row in watchlist_rows] == [
        ("1", "urgent"),
        ("6", "richest"),
        ("2", "tie"),
        ("3", "again"),
    ]


def test_display_scores_are_percentiles_with_averaged_ties_when_any_lot_is_scored(
    rows_like,
):
    scores = [
        (None, 1.0),
        (None, 3.0),
        (None, 3.0),
        (3.0, 9.0),
        (None, 8.0),
        (None, 8.0),
        (50.0, 0.5),
        (70.0, None),
    ]
    lots = [
        {
            NOTICE_ID: f"n{i}",
            "lot_name": str(i),
            "opportunity_score": score,
            "value_proxy_score": proxy_score,
        }
        for i, (score, proxy_score) in enumerate([*scores, (None, None)])
    ]

    def get_display_scores(lots_df) -> list:
        display_df, _ = radar.build_display_table(radar.get_it_tenders(lots_df))
        return [
            row["display_score"] for row in collect_rows(display_df.orderBy(NOTICE_ID))
        ]

    assert get_display_scores(rows_like("open_it_lots", lots)) == [
        1.2,
        3.8,
        3.8,
        3.8,
        6.9,
        6.9,
        8.8,
        10.0,
        None,
    ]
    unscored_df = rows_like("open_it_lots", lots).where(isnull("opportunity_score"))
    assert get_display_scores(unscored_df) == [1.0, 3.0, 3.0, 8.0, 8.0, None]
