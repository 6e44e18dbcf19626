"""Output tables of a scoring run, consumed by reports and the next warehouse build."""

from pyspark.sql import SparkSession

from tendermill.sources.tables import SnapshotTable

PUBLISHED_TABLES = ("opportunities", "buyer_affinity", "pins")


def get_published_table(spark: SparkSession, target: str, name: str) -> SnapshotTable:
    """Return one of the ``PUBLISHED_TABLES`` stored under ``target``."""
    return SnapshotTable(spark, f"{target}/{name}")
