"""Tests that query plans scale when no table is small enough to broadcast and one key has a third of the rows."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from tendermill.ingestion.loading import ingest_new_files
from tendermill.operators.joins import semi_join, lookup_join
from tendermill.queries import all_queries
from tendermill.reports import queries as reports
from tendermill.sources.dataset import Dataset
from tendermill.sources.landing import Landing
from tendermill.vocabulary import NOTICE_ID
from tendermill.warehouse.models import Warehouse
from tests.odd_rows import files
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    shuffles,
    fetch_duckdb_rows,
    write_dataset,
)

# Simulate a large cluster: disable broadcast joins and lower the partition size thresholds to a few kilobytes.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(scope="module")
def skewed(spark, medium):
    """Return a source table reader that assigns a third of all lots to one notice and one winner."""
    dataset = Dataset(spark, medium)
    is_hot = pmod(xxhash64(NOTICE_ID, "lot_id"), lit(3)) == 0
    hot_keys = {
        NOTICE_ID: dataset.read("notices").first()[NOTICE_ID],
        "tenderer_org_ref": "ORG-0001",
    }
    lots_df = dataset.read("lots").withColumns(
        {name: when(is_hot, hot_keys[name]).otherwise(col(name)) for name in hot_keys}
    )
    return lambda name: (
        lots_df.repartition(12) if name == "lots" else dataset.read(name)
    )


def test_skewed_notice_is_spread_across_partitions(spark, skewed):
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        # Dropping cpv_name leaves a join on the hot key as the last join, so the partition IDs reflect its tasks.
        enriched_df = (
            Warehouse(spark, skewed)["lots_enriched"]
            .drop("cpv_name")
            .withColumn("task", spark_partition_id())
        )
        partition_ids = enriched_df.toPandas().task
    assert len(partition_ids) == skewed("lots").count()
    assert partition_ids.value_counts(normalize=True).max() < 0.1
    assert get_physical_plan(enriched_df).count("Join(skew=true)") >= 2


def test_consecutive_joins_on_same_hot_key_each_use_skew_join(spark, skewed):
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        matched_df = semi_join(skewed("lots"), skewed("notices"), [NOTICE_ID])
        joined_df = lookup_join(
            matched_df, skewed("notices").groupBy(NOTICE_ID).count(), [NOTICE_ID]
        )
        joined_df.collect()
    assert get_physical_plan(joined_df).count("Join(skew=true)") == 2


def test_reports_prune_unused_columns_and_joins(spark, small):
    plan = get_physical_plan(reports.top_countries_by_notices(spark, small))
    assert not any(unused in plan for unused in ("description", "tenderer", "website"))
    assert "TakeOrderedAndProject" in plan
    assert "lots.parquet" not in get_physical_plan(
        reports.buyer_type_distribution(spark, small)
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, small):
    plan = get_physical_plan(reports.largest_open_lots(spark, small))
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        == 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "value_by_deadline",
        "cumulative_notice_volume",
        "notice_volume_forecast",
        "market_summary",
    ],
)
def test_global_aggregates_avoid_cross_joins(spark, small, name):
    plan = get_physical_plan(all_queries()[name](spark, small))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_lots_without_a_winner_are_shuffled_once(spark, small):
    def count_shuffles_per_lots_scan(node, exchange_count=0):
        if node.nodeName().startswith("Scan") and "lots.parquet" in str(
            node.relation().location().rootPaths()
        ):
            yield exchange_count, "isnull(tenderer_org_ref" in str(node.dataFilters())
        for i in range(node.children().size()):
            yield from count_shuffles_per_lots_scan(
                node.children().apply(i),
                exchange_count + (node.nodeName() == "Exchange"),
            )

    with settings(
        spark, LARGE_SCALE_SPARK_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        plan = (
            Warehouse.over(spark, small)["lots_enriched"]
            .drop("cpv_name")
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert sorted(count_shuffles_per_lots_scan(plan)) == [(1, True), (2, False)]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(
            spark.range(1), spark.range(1).selectExpr("CAST(id AS int) AS id"), ["id"]
        )


def test_ingest_shuffles_xml_once_and_uses_zstd_compression(spark, tmp_path):
    def make_notice_xml(notice_id: int) -> str:
        # Incompressible synthetic padding makes a shuffle of the XML identifiable by its size.
        padding = hashlib.shake_128(bytes([notice_id])).hexdigest(10_000)
        return f"<N><NoticePublicationID>{notice_id}</NoticePublicationID><Note>{padding}</Note></N>"

    data_dir = write_dataset(
        tmp_path / "data",
        notice_files=files({f"{n}.xml": make_notice_xml(n) for n in range(50)}),
    )
    landing = Landing(spark, packed=Dataset(spark, data_dir).read("notice_files"))
    with settings(spark, LARGE_SCALE_SPARK_CONF), shuffles(spark) as shuffle_writes:
        assert (
            ingest_new_files(landing, str(tmp_path / "stored")).new_rows["notices"]
            == 50
        )
    assert [shuffle.rows for shuffle in shuffle_writes if shuffle.size > 400_000] == [
        50
    ]
    parquet_metadata = [
        pq.read_metadata(file)
        for file in (tmp_path / "stored" / "notices").glob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in parquet_metadata
    } == {"ZSTD"}


def test_build_deduplicates_organizations_once_and_releases_cache(spark, tmp_path):
    notices = [
        {NOTICE_ID: str(n), "notice_type": "ContractNotice", "buyer_org_ref": "0"}
        for n in range(10)
    ]
    organizations = [
        {NOTICE_ID: str(n // 7), "org_ref": str(n % 7), "name": f"Body {n}"}
        for n in range(70)
    ]
    lots = [{NOTICE_ID: str(n), "tenderer_org_ref": "1"} for n in range(10)]
    data_dir = write_dataset(
        tmp_path / "data", notices=notices, organizations=organizations, lots=lots
    )
    with settings(spark, LARGE_SCALE_SPARK_CONF), shuffles(spark) as shuffle_writes:
        warehouse = Warehouse.over(spark, data_dir, str(tmp_path / "built")).build(
            "silver"
        )
    # One shuffle deduplicates the organizations for both models, and a second is for the winner lookup join.
    assert sum(shuffle.rows == len(organizations) for shuffle in shuffle_writes) == 2
    for name in ("lots_enriched", "notices_enriched"):
        assert_same_rows(warehouse[name], fetch_duckdb_rows(data_dir, name))
    assert "InMemoryRelation" not in get_physical_plan(
        Warehouse.over(spark, data_dir)["lots_enriched"]
    )
