import json

from tendermill.cli import main
from tests.support import assert_same_rows, fetch_duckdb_rows


def test_commands_run_end_to_end(spark, small, tmp_path, capsys):
    data_args = ["--data", small]
    landing_args = ["--landing", f"{tmp_path}/landing"]
    target_args = ["--target", f"{tmp_path}/out"]

    def run_cli(*args):
        assert main(args, spark) == 0
        return capsys.readouterr().out

    assert "files written" in run_cli(
        "backfill", *data_args, *landing_args, *target_args
    )
    assert json.loads(run_cli("ingest", *landing_args, *target_args))["lots"] > 0
    assert "lots_enriched" in run_cli("build", "market_kpis", *data_args, *target_args)
    response = json.loads(
        run_cli("ask", "top_countries", '{"limit": 2}', *data_args, *target_args)
    )
    assert [record["rank"] for record in response] == [1, 2]
    assert "ContractNotice" in run_cli(
        "sql",
        "SELECT DISTINCT notice_type FROM gold_market_kpis",
        *data_args,
        *target_args,
    )
    assert "hours_old" in run_cli("status", *target_args)


def test_named_query_accepts_parameters_and_writes_output(spark, small, tmp_path):
    main(
        [
            "query",
            "recent_runs",
            "--data",
            small,
            "--set",
            "limit=2",
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    expected = [
        row for row in fetch_duckdb_rows(small, "recent_runs") if row["rank"] <= 2
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
