import pytest

from tendermill.plans import queries
from tendermill.plans.daily import Layout
from tendermill.sources.schemas import STORED_TABLES
from tendermill.sources.tables import SnapshotTable
from tendermill.warehouse.catalog import CatalogSchema
from tests import brute_force
from tests.support import assert_same_rows, make_df, fetch_duckdb_rows, write_dataset

VIEWS = ("clean_notices", "clean_lots", "staged_notices", "award_summary")


def _expected_model_metrics(data_dir: str) -> dict[str, dict]:
    models = {
        row["model"]: row
        for row in fetch_duckdb_rows(data_dir, "build_warehouse_models")
    }
    return models | {"notices": models["staged_notices"], "lots": models["clean_lots"]}


def test_new_session_resolves_catalog_tables_before_and_after_rebuild(
    spark, odd, tmp_path
):
    layout = Layout(str(tmp_path / "it's named"))
    post_ingest_dir = write_dataset(tmp_path, **brute_force.tables_after_ingest(odd))
    before = _expected_model_metrics(odd)
    after = _expected_model_metrics(post_ingest_dir)
    expected = [
        {"table_name": name, "materialized": "view" if name in VIEWS else "table"}
        | {
            "rows_before": before[name]["row_count"],
            "rows_after": row["row_count"],
            "value_eur": row["value_eur"],
        }
        for name, row in after.items()
    ]
    assert_same_rows(
        queries.publish_named_tables(
            spark, odd, str(tmp_path / "it's named"), "tenders"
        ),
        expected,
    )

    new_session = spark.newSession()
    for name in ("clean_lots", "clean_notices", "award_summary", "market_kpis"):
        assert_same_rows(
            new_session.table(f"tenders.{name}"),
            fetch_duckdb_rows(post_ingest_dir, name),
        )
    table_paths = {name: f"{layout.stored}/{name}" for name in STORED_TABLES}
    for name, path in (
        table_paths | {"lots_enriched": f"{layout.warehouse}/silver/lots_enriched"}
    ).items():
        assert_same_rows(
            new_session.read.parquet(path), new_session.table(f"tenders.{name}")
        )


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    schema = CatalogSchema(spark, "occupied", str(tmp_path / "schema"))
    table = SnapshotTable(spark, str(tmp_path / "new"))
    make_df(spark, n=[1]).write.saveAsTable(schema["pins"])
    table.replace(make_df(spark, n=[2]))
    with pytest.raises(ValueError, match="already"):
        schema.name_snapshots({"pins": table})
    assert spark.table(schema["pins"]).first().n == 1


def test_row_counts_do_not_read_amount_columns(spark, tmp_path):
    schema = CatalogSchema(spark, "counted", str(tmp_path / "schema"))
    failing_amount_expr = (
        "CAST(raise_error(concat('read ', id)) AS double) AS lot_value_eur"
    )
    spark.sql(
        f"CREATE VIEW {schema['lots']} AS SELECT {failing_amount_expr} FROM range(3)"
    )
    assert_same_rows(
        schema.contents("table_name", "rows"), [{"table_name": "lots", "rows": 3}]
    )
