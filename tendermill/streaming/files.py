"""Streaming ingestion of notice XML files into relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from tendermill.functions.paths import NOTICE_SUFFIX, is_notice_file
from tendermill.ingestion import shredding
from tendermill.ingestion.batching import DEFAULT_BATCH_SIZE, files_per_task
from tendermill.ingestion.loading import (
    QUARANTINE_TABLE,
    order_notices_last,
    count_rows_per_table,
)
from tendermill.operators.joins import anti_join_small_batch
from tendermill.operators.reshaping import union_tables
from tendermill.sources.dataset import file_stream
from tendermill.sources.folders import materialized
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import STORED_TABLES, TEXT, extend_schema
from tendermill.sources.tables import BatchTables
from tendermill.streaming.runner import run_available_now, drain_in_batches
from tendermill.vocabulary import NOTICE_ID


def get_file_tables(spark: SparkSession, target: str) -> BatchTables:
    """Return the four stored tables, each with a source ``path`` column, and the quarantine table."""
    schemas = {
        name: extend_schema(schema, path=TEXT) for name, schema in STORED_TABLES.items()
    }
    return BatchTables(
        spark, target, {**schemas, QUARANTINE_TABLE: shredding.REJECTED_FILES}
    )


def _write_batch(tables: BatchTables, files_df: DataFrame, label: str | None) -> None:
    with materialized(
        shredding.shred(files_df, *STORED_TABLES), "batch"
    ) as shredded_df:
        dfs = {
            name: shredding.explode_table_rows(shredded_df, name)
            for name in STORED_TABLES
        }
        tables.append(
            order_notices_last(
                {**dfs, QUARANTINE_TABLE: shredding.get_rejected_files(shredded_df)}
            ),
            once=label,
        )


def shred_stream(files_df: DataFrame, target: str) -> BatchTables:
    """Parse a stream of XML files (``path``, ``content``) and append their rows to the tables exactly once."""
    tables = get_file_tables(files_df.sparkSession, target)
    drain_in_batches(
        files_df, target, lambda batch_df, label: _write_batch(tables, batch_df, label)
    )
    tables.create()
    return tables


def ingest_folder(
    spark: SparkSession, folder: str, target: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> BatchTables:
    """Ingest the XML files added under a landing folder since the last run."""
    landing = Landing(spark, folder)
    reader = file_stream(
        spark,
        "path string, modificationTime timestamp, length long, content binary",
        batch_size,
    )
    files_df = reader.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{NOTICE_SUFFIX}",
    )
    relative_path = substr("path", lit(len(landing.folder.qualified) + 1))
    tables = shred_stream(
        files_df.withColumn("path", concat(lit(landing.name), relative_path)), target
    )

    # Spark's file source skips empty files, so quarantine them separately.
    empty_files_df = landing.single_files().filter(
        (col("size") == 0) & is_notice_file()
    )
    new_empty_files_df = anti_join_small_batch(
        empty_files_df, tables.read(QUARANTINE_TABLE), ["path"]
    )
    if not new_empty_files_df.isEmpty():
        _write_batch(
            tables, new_empty_files_df.withColumn("content", lit("")), label=None
        )
    return tables


def ingest_packed_files(
    files_df: DataFrame, target: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> BatchTables:
    """Ingest a stream of XML files stored as Parquet rows.

    Spark limits a micro-batch by Parquet file count, but one file can hold any number of notices. A first stream
    therefore rewrites the input into bundles with a bounded row count, and a second reads those in micro-batches.
    """
    spark = files_df.sparkSession
    staging_path = f"{target}/_inbox"
    files_per_bundle = files_per_task(spark, batch_size)
    run_available_now(
        files_df.writeStream.format("parquet").options(
            path=f"{staging_path}/bundles", maxRecordsPerFile=files_per_bundle
        ),
        staging_path,
    )
    return shred_stream(
        file_stream(spark, files_df.schema, batch_size // files_per_bundle).parquet(
            f"{staging_path}/bundles"
        ),
        target,
    )


def file_outcomes(tables: BatchTables) -> DataFrame:
    """Return one row per file in the tables, with its ``outcome``, notice id and row count per child table."""
    stored_dfs = [
        tables.read(name).select(
            "path", lit("stored").alias("outcome"), NOTICE_ID, lit(name).alias("table")
        )
        for name in STORED_TABLES
    ]
    rejected_df = tables.read(QUARANTINE_TABLE).select(
        "path", "reason", lit(None), lit(QUARANTINE_TABLE)
    )
    return count_rows_per_table(
        union_tables(stored_dfs).union(rejected_df), "path", "outcome", NOTICE_ID
    ).drop("notice_rows")
