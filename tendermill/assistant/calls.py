"""Validate and execute an assistant's tool calls."""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    sort_array,
    struct,
    when,
)

from tendermill.assistant.catalogue import DEFAULT_LIMIT, MAX_LIMIT, REPORTS, TOOLS
from tendermill.functions.numbers import clamp
from tendermill.functions.records import parse_json_object, to_json_record
from tendermill.operators.joins import lookup_join
from tendermill.operators.reshaping import union_tables
from tendermill.warehouse.models import Warehouse

_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def _parse_row_limit(limit: Column) -> Column:
    """Parse a JSON number or integer string and clamp it to the allowed range. Other values use the default."""
    value_type = schema_of_variant(limit)
    text = limit.try_cast("string")
    requested = when(
        value_type == "STRING",
        regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("double"),
    )
    requested = requested.when(value_type != "BOOLEAN", limit.try_cast("double"))
    return coalesce(clamp(requested, 1, MAX_LIMIT).cast("int"), lit(DEFAULT_LIMIT))


def resolve_calls(calls: DataFrame) -> DataFrame:
    """Map each call to the ``query_name`` of a catalogue report and a validated ``row_limit``, or to an ``error``."""
    variant_args = {tool.variant.argument for tool in TOOLS.values() if tool.variant}
    args_ddl = ", ".join(
        [
            "`limit` variant",
            *(f"{argument} string" for argument in sorted(variant_args)),
        ]
    )
    parsed_args = col("given")

    report = lit(None)
    for name, tool in TOOLS.items():
        tool_report = lit(tool.report)
        if variant := tool.variant:
            tool_report = when(
                parsed_args[variant.argument] == variant.value, variant.report
            ).otherwise(tool_report)
        report = when(col("tool") == name, tool_report).otherwise(report)

    reports_with_limit = [name for name, entry in REPORTS.items() if entry.takes_limit]
    resolved = calls.withColumn(
        "given", parse_json_object(col("arguments"), args_ddl)
    ).withColumn("query_name", report)
    return resolved.select(
        "call_id",
        "query_name",
        when(
            col("query_name").isin(reports_with_limit),
            _parse_row_limit(parsed_args["limit"]),
        ).alias("row_limit"),
        when(isnull("query_name"), concat(lit("Unknown tool: "), "tool")).alias(
            "error"
        ),
    )


def _collect_report_records(
    warehouse: Warehouse, reports: Collection[str]
) -> DataFrame:
    """Return one row per report with its ordered JSON records, using the maximum row limit where one applies."""

    def run_report(name: str) -> DataFrame:
        report = REPORTS[name]
        df = report.run(
            warehouse[report.model], *([MAX_LIMIT] if report.takes_limit else [])
        )
        record = struct(
            expr(report.order).cast("bigint").alias("place"),
            to_json_record(struct("*")).alias("text"),
        )
        return df.select(lit(name).alias("query_name"), record.alias("record"))

    sorted_records = sort_array(collect_list("record"))["text"]
    return (
        union_tables(map(run_report, reports))
        .groupBy("query_name")
        .agg(sorted_records.alias("all_records"))
    )


def answer_calls(
    resolved: DataFrame, warehouse: Warehouse, reports: Collection[str] = tuple(REPORTS)
) -> DataFrame:
    """Return the ``records`` for each resolved call as a JSON array.

    A top-N result is a prefix of any larger one, so each report runs once and is sliced for each call.
    """
    all_records = coalesce("all_records", array())
    limited_records = F.slice(
        all_records, 1, coalesce("row_limit", array_size(all_records))
    )
    joined = lookup_join(
        resolved, _collect_report_records(warehouse, reports), ["query_name"]
    )
    return joined.withColumn("wanted", when(isnull("error"), limited_records)).select(
        "call_id",
        "query_name",
        array_size("wanted").cast("bigint").alias("record_count"),
        concat(lit("["), array_join("wanted", ","), lit("]")).alias("records"),
        "error",
    )


def ask(warehouse: Warehouse, tool: str, arguments: Mapping | str | None = None) -> str:
    """Execute one tool call and return a JSON array of records, or a JSON object containing the ``error``."""
    arguments_json = arguments if isinstance(arguments, str) else json.dumps(arguments)
    call = warehouse.spark.range(1, numPartitions=1).select(
        col("id").alias("call_id"),
        lit(tool).alias("tool"),
        lit(arguments_json).alias("arguments"),
    )
    resolved = resolve_calls(call)
    request = resolved.first()
    if request.error:
        return json.dumps({"error": request.error})
    return answer_calls(resolved, warehouse, [request.query_name]).first().records
