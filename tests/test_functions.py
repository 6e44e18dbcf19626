from datetime import UTC, date, datetime

from pyspark.sql.functions import expr

from tendermill.functions import dates, numbers, paths
from tests.support import evaluate, make_df


def _assert_expression_results(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_parse_date_accepts_only_well_formed_valid_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29Z", "2024-02-29+14:00", "2024-02-29-5:00"],
        date(2024, 2, 29),
    )
    malformed = [
        "2024-02-29ZZ",
        "2024-02-29\n",
        " 2024-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29T10:00:00Z",
        "",
    ]
    invalid = ["2025-02-29", "2025-13-01", "0000-01-01", "２０２４-02-29", None]
    _assert_expression_results(
        spark,
        lambda _: expr(dates.parse_date_sql("input_0")),
        valid | dict.fromkeys(malformed + invalid),
    )


def test_parse_timestamp_requires_date_time_and_offset(spark):
    cases = {
        ("2026-01-15+09:00", "12:00:00+01:00"): datetime(2026, 1, 15, 11, tzinfo=UTC),
        ("2026-01-15 and more", "23:59:59-18:00"): datetime(
            2026, 1, 16, 17, 59, 59, tzinfo=UTC
        ),
        ("2026-01-15", "00:00:00Z"): datetime(2026, 1, 15, tzinfo=UTC),
        ("2026-02-30", "12:00:00Z"): None,
        (None, "12:00:00Z"): None,
    }
    cases |= {
        ("2026-01-15", time): None
        for time in ("12:00:00", "24:00:00Z", "12:00:00.0Z", "12:00:00+18:30", None)
    }
    timestamp_col = expr(dates.parse_timestamp_sql("input_0", "input_1"))
    assert evaluate(spark, lambda *_: timestamp_col, *zip(*cases)) == list(
        cases.values()
    )


def test_utc_year_extracts_year_in_utc(spark):
    _assert_expression_results(
        spark, dates.utc_year, {datetime(2025, 12, 31, 23, 59, tzinfo=UTC): 2025}
    )


def test_finite_number_parses_only_finite_decimals(spark):
    invalid = [
        "12,5",
        "60%",
        "1 000",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        ".",
        "",
        None,
    ]
    valid = {"5": 5.0, "-.5": -0.5, "+5.": 5.0, "1.5E3": 1500.0}
    _assert_expression_results(
        spark, numbers.finite_number, valid | dict.fromkeys(invalid)
    )


def test_whole_number_truncates_toward_zero(spark):
    _assert_expression_results(
        spark,
        numbers.whole_number,
        {2.9: 2, -2.9: -2, 2.0**63: None, -(2.0**63): -(2**63), None: None},
    )


def test_in_millions_rounding_tolerates_floating_point_error(spark):
    _assert_expression_results(
        spark,
        numbers.in_millions,
        {1_234_999.9999999998: 1.24, 1_234_999.99: 1.23, -1_235_000.0: -1.24},
    )


def test_euro_text_rounds_half_to_even(spark):
    _assert_expression_results(
        spark, numbers.euro_text, {1_250_000.5: "€1,250,000", 3.5: "€4", None: None}
    )


def test_paths_are_split_into_folder_file_name_and_editions(spark):
    paths_df = make_df(spark, path=["ojs=1/ojs=2/xojs=3/ojs=4", "bare.xml"])
    rows = paths_df.select(
        paths.parent_folder(), paths.file_name(), paths.enclosing_editions()
    ).collect()
    assert list(map(tuple, rows)) == [
        ("ojs=1/ojs=2/xojs=3", "ojs=4", ["1", "2"]),
        ("", "bare.xml", []),
    ]
