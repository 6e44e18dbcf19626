"""Validate and execute the assistant's logged tool calls against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.assistant import calls
from tendermill.sources.dataset import Dataset
from tendermill.warehouse.models import Warehouse


def resolve_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged call to its report and row limit, or to an error message."""
    return calls.resolve_calls(Dataset(spark, data_dir).read("tool_calls"))


def answer_tool_calls(
    spark: SparkSession, data_dir: str, built: str | None = None
) -> DataFrame:
    """Return each logged call with its result as JSON records.

    ``built`` is the path of an existing warehouse. If omitted, the tables shared by several reports are built first.
    """
    warehouse = Warehouse.over(spark, data_dir, built)
    return calls.answer_calls(
        resolve_tool_calls(spark, data_dir),
        warehouse if built else warehouse.build("market_kpis"),
    )
