"""Tests for tender outcomes and supplier concentration, covering edge cases and shuffle volume."""

import random
from itertools import product

import pytest

from tendermill.operators import components
from tendermill.operators.skew import split_off_hot_keys
from tendermill.reports import outcomes, queries
from tendermill.vocabulary import AWARD, NOTICE_ID, TENDER
from tendermill.warehouse import identities
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    shuffles,
    fetch_duckdb_rows,
    write_dataset,
)
from tests.test_scale import LARGE_SCALE_SPARK_CONF

# Synthetic buyers, including two spellings of one name, the same name in another country, a null country and a null name.
BUYERS = [
    ("Town", "DE"),
    ("TOWN", "DE"),
    ("Town", "FR"),
    ("Works", "DE"),
    ("Town", None),
    (None, "DE"),
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    """Write a dataset with few distinct buyers, titles and dates to cover many combinations of nulls, ties and duplicates."""
    random_choice = random.Random(7).choice
    notices, organizations, lots = [], [], []
    issue_dates = ["2026-03-01", "2026-03-02", "2026-03-09", None]
    for i, (notice_type, issue_date, buyer, _) in enumerate(
        product([TENDER, AWARD], issue_dates, BUYERS, range(5))
    ):
        notice = {NOTICE_ID: str(i)}
        notices.append(
            notice
            | {
                "notice_type": notice_type,
                "issue_date": issue_date,
                "buyer_org_ref": "buyer",
            }
        )
        for ref, (name, country) in {
            "buyer": buyer,
            "one": random_choice(BUYERS),
            "other": random_choice(BUYERS),
        }.items():
            organizations.append(
                notice | {"org_ref": ref, "name": name, "country_code": country}
            )
        choices = {
            "lot_id": ["1", "2", "3", None],
            "name": ["Salt", "salt", "Sand", "Ink", "Paper", "Fuel", "Milk", "", None],
            "value": [0.0, -0.0, 10.0, 30.0, None],
            "currency": ["EUR", "EUR", "EUR", "PLN"],
            "status": ["selec-w", None],
            "tenderer_org_ref": ["one", "one", "other", "other", "unknown", None],
            "nb_tenders_received": [1, 2, None],
        }
        lots += [
            notice
            | {column: random_choice(values) for column, values in choices.items()}
            for _ in range(5)
        ]
    tables = {"notices": notices, "organizations": organizations, "lots": lots}
    tables_with_duplicates = {name: rows + rows[::5] for name, rows in tables.items()}
    return write_dataset(tmp_path_factory.mktemp("awkward"), **tables_with_duplicates)


@pytest.fixture(params=["ordinary", "hot"])
def all_keys_alike(request, monkeypatch):
    def fake_split_off_hot_keys(df, _keys):
        return (df.limit(0), df) if request.param == "hot" else (df, df.limit(0))

    for module in (outcomes, identities):
        monkeypatch.setattr(module, "split_off_hot_keys", fake_split_off_hot_keys)


def test_tender_outcomes_match_for_hot_and_regular_keys(spark, awkward, all_keys_alike):
    expected = fetch_duckdb_rows(awkward, "tender_outcomes")
    assert {row["days_to_award"] for row in expected} == {None, 0, 1, 7, 8}
    assert_same_rows(queries.tender_outcomes(spark, awkward), expected)


def test_tenders_are_matched_to_awards_in_one_shuffle(spark, tmp_path):
    base_notices = [
        {NOTICE_ID: notice_type, "notice_type": notice_type}
        for notice_type in (TENDER, AWARD)
    ]
    data_dir = write_dataset(
        tmp_path,
        notices=[
            notice | {"issue_date": "2026-03-01", "buyer_org_ref": "0"}
            for notice in base_notices
        ],
        organizations=[
            notice | {"org_ref": "0", "name": "Town", "country_code": "DE"}
            for notice in base_notices
        ],
        lots=[
            notice | {"lot_id": str(n), "name": f"Item {n}"}
            for notice in base_notices
            for n in range(5_000)
        ],
    )
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        result_df = queries.tender_outcomes(spark, data_dir)
        with shuffles(spark) as shuffle_writes:
            rows = result_df.collect()
    assert len(rows) == 5_000 and all(row.award_lot_id == row.lot_id for row in rows)
    # One shuffle of all lots by the tender-award match key, then one of the tenders by their own key.
    assert sorted(shuffle.rows for shuffle in shuffle_writes if shuffle.rows) == [
        5_000,
        10_000,
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_split_off_hot_keys_isolates_all_rows_of_skewed_key(spark, hot_key):
    keys = [hot_key] * 2_000 + list(range(100, 8_100))
    split_dfs = split_off_hot_keys(make_df(spark, key=keys), ["key"])
    regular_keys, hot_keys = ([row.key for row in df.collect()] for df in split_dfs)
    assert hot_keys.count(hot_key) == 2_000 and len(hot_keys) < 2_200
    assert len(regular_keys) + len(hot_keys) == len(keys) and not set(
        regular_keys
    ) & set(hot_keys)


def test_supplier_concentration_matches_for_hot_and_regular_keys(
    spark, awkward, all_keys_alike
):
    expected = fetch_duckdb_rows(awkward, "buyer_supplier_concentration")
    assert {row["buyer_country_code"] for row in expected} == {"DE", "FR", None}
    assert_same_rows(queries.buyer_supplier_concentration(spark, awkward), expected)


def test_resolved_aliases_match_for_hot_and_regular_keys(spark, all_keys_alike):
    # Synthetic names and company registration numbers.
    records = [
        ("DE", "A", "11-111"),
        ("DE", "B", "11111"),
        ("DE", "b", "22222"),
        ("DE", "C", "22222"),
    ] * 2
    records += [
        ("DE", "11111", None),
        ("DE", "D", "n/a"),
        ("DE", "E", "n/a"),
        ("DE", "", None),
        ("DE", " ", ""),
    ]
    records += [("FR", "F", "11111"), (None, "a", "11111"), ("DE", None, "11111")]
    countries, names, company_ids = zip(*records)
    aliases_df = identities.resolve_aliases(
        make_df(spark, country_code=countries, name=names, company_id=company_ids)
    )
    assert sorted(map(tuple, aliases_df.collect())) == [
        ("DE", " ", ""),
        *(("DE", name, "A") for name in "BCb"),
    ]


def test_sparse_components_iterates_only_over_chained_edges(spark, monkeypatch):
    def spy_connected_components(edges):
        captured_edges.extend(map(tuple, edges.collect()))
        return original_connected_components(edges)

    original_connected_components = components.connected_components
    captured_edges = []
    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    star_edges = [(2, 1), (3, 1), (3, 1), (5, 4)]
    chain_edges = [(11, 10), (12, 11), (22, 20), (22, 21), (23, 21)]
    nodes, parents = zip(*star_edges, *chain_edges)
    actual = components.sparse_components(
        make_df(spark, node=nodes, parent=parents)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (2, 1),
        (3, 1),
        (5, 4),
        (11, 10),
        (12, 10),
        (21, 20),
        (22, 20),
        (23, 20),
    ]
    assert sorted(captured_edges) == chain_edges


def test_supplier_shares_are_computed_in_one_shuffle_by_buyer(spark, tmp_path):
    base_notices = [{NOTICE_ID: str(n)} for n in range(5_000)]
    data_dir = write_dataset(
        tmp_path,
        notices=[
            notice | {"notice_type": AWARD, "buyer_org_ref": "a"}
            for notice in base_notices
        ],
        organizations=[
            notice | {"org_ref": ref, "name": ref + notice[NOTICE_ID]}
            for notice in base_notices
            for ref in "abc"
        ],
        lots=[
            notice | {"tenderer_org_ref": ref, "value": 5.0, "currency": "EUR"}
            for notice in base_notices
            for ref in "bc"
        ],
    )
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        result_df = queries.buyer_supplier_concentration(spark, data_dir)
        with shuffles(spark) as shuffle_writes:
            assert [row.concentration for row in result_df.collect()] == [0.5] * 5_000
    assert [shuffle.rows for shuffle in shuffle_writes if shuffle.rows] == [10_000]
