import json
from collections import Counter

import pytest

from tendermill.ingestion import queries, shredding
from tendermill.sources.dataset import Dataset
from tendermill.sources.documents import read_xml
from tendermill.sources.schemas import STORED_TABLES
from tests import brute_force
from tests.odd_rows import files, large_award_xml, random_notice_xml
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    read_rows,
    collect_rows,
    drop_columns,
    write_dataset,
)

DEEPLY_NESTED_XML_PATH = "landing/ojs=202600100/tangled.xml"


@pytest.fixture(scope="module")
def jumbled(tmp_path_factory):
    xml_by_path = {
        f"folder-{seed % 3}/{seed}.xml": random_notice_xml(seed) for seed in range(200)
    }
    return write_dataset(
        tmp_path_factory.mktemp("jumbled"),
        notice_files=files(xml_by_path | {"empty.xml": ""}),
    )


@pytest.fixture(scope="module", params=["odd", "jumbled", "medium"])
def landed(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute_force.shred_files(read_rows(data_dir, "notice_files"))


@pytest.mark.parametrize("table", [*STORED_TABLES, "lot_results"])
def test_shredded_tables_match_reference_implementation(spark, landed, table):
    data_dir, expected = landed
    assert_same_rows(
        getattr(queries, f"shred_{table}")(spark, data_dir), expected[table]
    )


def test_invalid_files_are_quarantined_with_reason(spark, landed):
    data_dir, expected = landed
    rejected_rows = collect_rows(queries.rejected_files(spark, data_dir))
    assert all(row["detail"] for row in rejected_rows)
    assert_same_rows(drop_columns(rejected_rows, "detail"), expected["rejected_files"])


def test_later_entries_override_earlier_entries_in_winner_lookup(spark, odd):
    results_df = (
        queries.shred_lot_results(spark, odd)
        .filter(f"path = '{DEEPLY_NESTED_XML_PATH}'")
        .drop("path", "notice_publication_id")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        ("A", None, 4, "T1", "P1", "ORG-1"),
        ("B", "selec-w", -2, "T2", "P9", None),
        ("C", "selec-w", None, "T9", None, None),
        ("absent", "selec-w", 5, "T1", "P1", "ORG-1"),
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 30_000])
def test_resolves_winner_for_every_lot_regardless_of_notice_size(spark, size):
    lots_df = shredding.explode_table_rows(
        shredding.shred(
            make_df(spark, path=["a.xml"], content=[large_award_xml(size)]), "lots"
        ),
        "lots",
    )
    results_by_lot = {
        lot["lot_id"]: (lot["nb_tenders_received"], lot["tenderer_org_ref"])
        for lot in collect_rows(lots_df)
    }
    assert results_by_lot == {f"L{n}": (n, f"ORG-{n}") for n in range(size)}


def test_tagged_records_include_all_rows_and_errors(spark, landed):
    data_dir, expected = landed
    records_df = queries.tagged_records(spark, data_dir)
    actual_rows = [
        {"tag": row["table_name"], "path": row["path"], **json.loads(row["data"])}
        for row in collect_rows(records_df)
    ]
    expected_errors = [
        row | {"source": row["path"]}
        for row in drop_columns(expected["rejected_files"], "source_file")
    ]
    expected_by_tag = {
        "__error__": expected_errors,
        **{table: expected[table] for table in STORED_TABLES},
    }
    assert_same_rows(
        actual_rows,
        [row | {"tag": tag} for tag, rows in expected_by_tag.items() for row in rows],
    )
    assert_same_rows(
        shredding.parse_tagged_records(records_df, "lots"), expected["lots"]
    )


def test_parse_report_counts_files_and_rows_per_folder(spark, landed, caplog):
    data_dir, expected = landed
    rows_by_column = {table: expected[table] for table in STORED_TABLES}
    rows_by_column["files"] = expected["notices"] + expected["rejected_files"]
    for column, reason in (
        ("malformed", shredding.MALFORMED),
        ("without_id", shredding.MISSING_ID),
    ):
        rows_by_column[column] = [
            row for row in expected["rejected_files"] if row["reason"] == reason
        ]
    counts = {
        column: Counter(row["path"].rpartition("/")[0] for row in rows)
        for column, rows in rows_by_column.items()
    }
    expected_report = [
        {"folder": folder, **{column: counts[column][folder] for column in counts}}
        for folder in counts["files"]
    ]
    assert_same_rows(queries.parse_report(spark, data_dir), expected_report)
    assert f"{len(expected['rejected_files'])} files rejected" in caplog.text


def test_shreds_all_tables_in_single_pass_without_shuffle(spark, small):
    shredded_df = shredding.shred(
        Dataset(spark, small).read("notice_files"), *STORED_TABLES
    )
    plan = get_physical_plan(shredding.tagged_records(shredded_df))
    assert plan.count(") MapInArrow") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("path", "content", "expected"),
    [
        ("a/b", "<r><a/><a><b>1</b></a><a><b>2</b></a></r>", "1"),
        ("a/b", "<r><a><b/></a><a><b>2</b></a></r>", None),
        ("//a", "<a>0<a>1</a></a>", "1"),
        ("//a/b", "<r><a><a><b>1</b></a><b>2</b></a></r>", "1"),
    ],
)
def test_read_xml_returns_first_match_in_document_order(spark, path, content, expected):
    assert (
        read_xml(make_df(spark, path=["a.xml"], content=[content]), {"value": path})
        .first()
        .value
        == expected
    )
