import re

from tendermill.llm import bloom
from tendermill.sources.folders import scratch_folder, write_and_read
from tests.support import get_physical_plan, settings


def test_unique_keys_are_filtered_before_exact_join(spark, monkeypatch):
    plans = {}

    def capture_plan_and_write(df, location):
        plans[location.name] = get_physical_plan(df)
        return write_and_read(df, location)

    monkeypatch.setattr(bloom, "write_and_read", capture_plan_and_write)
    df = spark.range(1_010).selectExpr("id", "id % 1000 AS key")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), scratch_folder(spark, "keys") as work_dir:
        duplicate_ids = sorted(
            row.id for row in bloom.filter_duplicate_keys(df, "key", work_dir).collect()
        )
    assert duplicate_ids == [*range(10), *range(1_000, 1_010)]
    assert re.findall(r"^\(\d+\) (\w+Join)", plans["shared"], re.MULTILINE) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
