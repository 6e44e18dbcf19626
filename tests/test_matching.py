from collections import defaultdict
from datetime import date

import pytest

from tendermill.scoring.matching import SEGMENTS, match_suppliers
from tendermill.scoring.queries import supplier_match_scores
from tests.brute_force import first_per_key
from tests.support import (
    read_rows,
    settings,
    shuffles,
    fetch_duckdb_rows,
    write_dataset,
)

LOT_KEY_COLUMNS = ("notice_publication_id", "lot_id")


def _nulls_last(*values):
    return [(value is None, value) for value in values]


@pytest.fixture(scope="module")
def all_pairs(odd):
    """Return each tender lot's suppliers by descending score, using a brute-force all-pairs comparison."""
    lots = [
        lot | {"cpv_group": lot["cpv_code"] and lot["cpv_code"][:3]}
        for lot in fetch_duckdb_rows(odd, "lots_enriched")
    ]
    tenders = [lot for lot in lots if lot["notice_type"] == "ContractNotice"]
    awards = [lot for lot in lots if lot["notice_type"] == "ContractAwardNotice"]
    issue_dates = sorted(
        {
            lot[LOT_KEY_COLUMNS[0]]: lot["issue_date"]
            for lot in tenders + awards
            if lot["issue_date"]
        }.values()
    )
    as_of = issue_dates[int((len(issue_dates) - 1) * 0.95)]
    awards_by_supplier = defaultdict(list)
    for award in (award for award in awards if award["tenderer_name"] is not None):
        awards_by_supplier[
            award["tenderer_name"], award["tenderer_country_code"]
        ].append(award)

    def score_segment(lot, supplier_awards, max_score, match_columns):
        matching_awards = [
            award
            for award in supplier_awards
            if all(
                lot[name] is not None and lot[name] == award[name]
                for name in match_columns
            )
        ]
        award_dates = {
            award["notice_publication_id"]: award["issue_date"]
            for award in matching_awards
        }.values()
        weight = sum(
            0.5 ** (max((as_of - day).days, 0) / 365) if day else 0.5
            for day in award_dates
        )
        return (
            round(max_score * weight / (weight + 1) + 1e-9, 2)
            if matching_awards
            else -1
        )

    scores_by_lot = {}
    candidates = sorted(
        tenders, key=lambda lot: _nulls_last(lot["cpv_code"], lot["lot_name"])
    )
    for lot in first_per_key(candidates, LOT_KEY_COLUMNS):
        scores = [
            (
                *supplier,
                max(
                    score_segment(lot, supplier_awards, *segment)
                    for segment in SEGMENTS.values()
                ),
            )
            for supplier, supplier_awards in awards_by_supplier.items()
        ]
        matches = [score for score in scores if score[2] >= 0]
        scores_by_lot[lot[LOT_KEY_COLUMNS[0]], lot[LOT_KEY_COLUMNS[1]]] = sorted(
            matches, key=lambda score: (-score[2], _nulls_last(*score[:2]))
        )
    return scores_by_lot


def _group_by_lot(matches_df) -> dict:
    matches_by_lot = defaultdict(list)
    for row in matches_df.orderBy("rank").collect():
        matches_by_lot[row[LOT_KEY_COLUMNS[0]], row[LOT_KEY_COLUMNS[1]]].append(
            (row.supplier_name, row.supplier_country, row.match_score)
        )
    return matches_by_lot


def test_top_suppliers_match_brute_force(spark, odd, all_pairs):
    expected = {lot: scores[:3] for lot, scores in all_pairs.items() if scores}
    assert (
        expected
        and _group_by_lot(supplier_match_scores(spark, odd, per_lot=3)) == expected
    )


def test_single_supplier_is_scored_against_all_open_lots(spark, odd, all_pairs):
    supplier_name = max(all_pairs.values(), key=len)[5][0]
    supplier_scores = {
        lot: [score for score in scores if score[0] == supplier_name]
        for lot, scores in all_pairs.items()
    }
    expected = {lot: scores for lot, scores in supplier_scores.items() if scores}
    assert (
        _group_by_lot(supplier_match_scores(spark, odd, supplier=supplier_name))
        == expected
    )


def test_outlier_issue_date_does_not_drop_lots_or_decay_scores(
    spark, odd, all_pairs, tmp_path
):
    tables = {
        name: read_rows(odd, name)
        for name in ("notices", "lots", "organizations", "cpv_codes")
    }
    for name in ("notices", "lots"):
        tables[name].append(
            {
                LOT_KEY_COLUMNS[0]: "misdated",
                "notice_type": "ContractNotice",
                "issue_date": "2062-01-01",
            }
        )
    actual = _group_by_lot(
        supplier_match_scores(spark, write_dataset(tmp_path, **tables), per_lot=1)
    )
    expected = {lot: scores[0][2] for lot, scores in all_pairs.items() if scores}
    assert {lot: scores[0][2] for lot, scores in actual.items()} == pytest.approx(
        expected, rel=0.02
    )


def test_explicit_as_of_date_excludes_closed_lots(spark, odd, all_pairs):
    as_of = date(2026, 1, 1)
    lots = [
        lot
        for lot in fetch_duckdb_rows(odd, "lots_enriched")
        if (lot["submission_deadline_date"] or as_of) >= as_of
    ]
    open_lot_keys = {
        key
        for lot in lots
        if all_pairs.get(key := (lot[LOT_KEY_COLUMNS[0]], lot[LOT_KEY_COLUMNS[1]]))
    }
    assert (
        _group_by_lot(supplier_match_scores(spark, odd, as_of=as_of.isoformat())).keys()
        == open_lot_keys
    )


def test_matching_does_not_shuffle_lot_supplier_pairs(spark):
    n_tenders, n_suppliers = 500, 6
    lots_df = spark.range(n_tenders + n_suppliers).selectExpr(
        "string(id) AS notice_publication_id",
        f"if(id < {n_tenders}, 'ContractNotice', 'ContractAwardNotice') AS notice_type",
        f"if(id < {n_tenders}, NULL, 'Supplier ' || id) AS tenderer_name",
        *(f"'A' AS {name}" for name in ("lot_id", "lot_name", "buyer_name")),
        *(f"'FRA' AS {role}_country_code" for role in ("buyer", "tenderer")),
        *(
            f"DATE '2026-01-01' AS {name}"
            for name in ("issue_date", "submission_deadline_date")
        ),
        "'72000000' AS cpv_code",
        "'72' AS cpv_division",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffles(
        spark
    ) as shuffle_writes:
        matches = match_suppliers(lots_df).collect()
    assert len(matches) == 5 * n_tenders
    assert {
        (row.rank, row.supplier_name, row.match_score, row.matched_on)
        for row in matches
    } == {
        (i + 1, f"Supplier {n_tenders + i}", 50.0, "buyer and group") for i in range(5)
    }
    assert max(shuffle.rows for shuffle in shuffle_writes) == lots_df.count()
