"""Load landed files into the four stored tables, either by appending new versions or by inserting new keys."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tendermill.functions.ordering import ascending
from tendermill.functions.paths import is_notice_file
from tendermill.ingestion import shredding
from tendermill.ingestion.batching import (
    DEFAULT_BATCH_SIZE,
    batch_name,
    repartition_backlog,
)
from tendermill.ingestion.inventory import pending_files
from tendermill.operators.joins import lookup_join, anti_join_small_batch
from tendermill.operators.ranking import first_per_key
from tendermill.operators.reshaping import row_counts
from tendermill.sources.folders import materialized
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import TABLE_KEYS, STORED_TABLES, TEXT, extend_schema
from tendermill.sources.tables import BATCH_COLUMN, BatchTables

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_files"
MAX_LOGGED_FAILURES = 10

ROW_COUNT_COLUMNS = {
    "notices": "notice_rows",
    "lots": "lot_rows",
    "award_criteria": "criterion_rows",
    "organizations": "organization_rows",
}


@dataclass(frozen=True)
class LoadResult:
    """The tables after a load and the batches it added. The batches are only read back when a count is requested."""

    tables: BatchTables
    batches: list[str]

    @cached_property
    def counts(self) -> dict[str, int]:
        """Counts of new rows by table and of newly rejected files by reason."""
        rejected_df = self.tables.read(QUARANTINE_TABLE, self.batches)
        reasons = (shredding.MALFORMED, shredding.MISSING_ID)
        added_dfs = {
            name: self.tables.read(name, self.batches) for name in STORED_TABLES
        }
        return row_counts(
            added_dfs
            | {
                reason: rejected_df.filter(col("reason") == reason)
                for reason in reasons
            }
        )

    @property
    def new_rows(self) -> dict[str, int]:
        return {name: self.counts[name] for name in STORED_TABLES}

    @property
    def malformed_files(self) -> int:
        return self.counts[shredding.MALFORMED]

    @property
    def files_without_id(self) -> int:
        return self.counts[shredding.MISSING_ID]


def stored_tables(spark: SparkSession, target: str) -> BatchTables:
    """Return the four stored tables, which keep every version of a notice, and their quarantine table."""
    return BatchTables(
        spark, target, {**STORED_TABLES, QUARANTINE_TABLE: shredding.REJECTED_FILES}
    )


def keyed_tables(spark: SparkSession, target: str) -> BatchTables:
    """Return the four keyed tables (one row per key, tagged with its ``origin``) and their quarantine table."""
    schemas = {
        name: extend_schema(schema, origin=TEXT)
        for name, schema in STORED_TABLES.items()
    }
    return BatchTables(
        spark, target, {**schemas, QUARANTINE_TABLE: shredding.REJECTED_FILES}
    )


def order_notices_last(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Order the tables so that ``notices`` is written last, because a notice row marks its file as processed."""
    return dict(sorted(rows.items(), key=lambda item: item[0] == "notices"))


def count_rows_per_table(rows: DataFrame, *keys: str) -> DataFrame:
    """Count each key's rows in each of the four stored tables, as identified by the ``table`` column."""
    counts = [
        count_if(col("table") == name).alias(column)
        for name, column in ROW_COUNT_COLUMNS.items()
    ]
    return rows.groupBy(*keys).agg(*counts)


def log_failures(rejected_df: DataFrame) -> None:
    """Log the number of rejected files and list the first few with their reasons."""
    if n_rejected := rejected_df.count():
        examples = rejected_df.orderBy("path").take(MAX_LOGGED_FAILURES)
        log.warning(
            "%d files rejected: %s",
            n_rejected,
            "; ".join(f"{row.source_file} ({row.reason})" for row in examples),
        )


@contextmanager
def _parse_backlog(
    landing: Landing, backlog_df: DataFrame, tables: Iterable[str], batch_size: int
) -> Iterator[DataFrame]:
    """Parse each file in a materialized listing once for the given tables and assign it to a batch."""
    n_files = backlog_df.count()
    log.info("%d files to process in batches of up to %d", n_files, batch_size)
    files_df = landing.contents(
        backlog_df, spread=lambda df: repartition_backlog(df, n_files)
    )
    shredded_df = shredding.shred(files_df, *tables, fetch=landing.reader())
    with materialized(
        shredded_df.withColumn(BATCH_COLUMN, batch_name(landing.spark, batch_size)),
        "parsed",
    ) as parsed_df:
        yield parsed_df


def _commit_batches(
    tables: BatchTables, parsed_df: DataFrame, rows: Mapping[str, DataFrame]
) -> LoadResult:
    """Commit the rows and the newly rejected files batch by batch.

    Everything that depends on the stored tables or on other files is resolved up front for the whole backlog, so
    individual batches need no reads.
    """
    rejected_df = anti_join_small_batch(
        shredding.get_rejected_files(parsed_df, BATCH_COLUMN),
        tables.read(QUARANTINE_TABLE),
        ["path"],
    )
    batches = tables.append_batches(
        order_notices_last({**rows, QUARANTINE_TABLE: rejected_df})
    )
    tables.create()

    result = LoadResult(tables, batches)
    if log.isEnabledFor(logging.INFO):
        log.info("%d batches added %s", len(batches), result.counts)
    return result


def bootstrap_stored_tables(
    spark: SparkSession, existing_dfs: Mapping[str, DataFrame], target: str
) -> BatchTables:
    """Initialize the stored tables at ``target`` as copies of existing tables. This is idempotent."""
    tables = stored_tables(spark, target)
    tables.append(existing_dfs, once="adopted")
    return tables


def _find_duplicate_file_names(parsed_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each valid file that shares its name with a valid file at a smaller path."""
    valid_df = parsed_df.filter("reason IS NULL").select("source_file", "path")
    min_paths_df = valid_df.groupBy("source_file").agg(F.min("path").alias("first"))
    return (
        lookup_join(valid_df, min_paths_df, ["source_file"])
        .filter("path != first")
        .select("path")
    )


def ingest_new_files(
    landing: Landing,
    target: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    lot_details: bool = False,
) -> LoadResult:
    """Append the landed XML files whose name isn't stored yet to the tables at ``target``.

    Valid files are deduplicated by name, keeping the smallest path. A known notice under a new file name is stored
    as another version. Invalid files are quarantined once each. Each batch is committed atomically across all
    tables, so neither the batch size nor a restart changes the result.

    With ``lot_details``, the lots table gains ``additional_cpv_code`` and the file's ``landed_at`` time. These columns
    are then visible to every reader, and are null in any earlier or later rows written without them.
    """
    tables = stored_tables(landing.spark, target)
    source_columns = {name: name for name in STORED_TABLES} | (
        {"lots": "detailed_lots"} if lot_details else {}
    )
    with (
        materialized(
            pending_files(landing.listing(), tables.read("notices")), "pending"
        ) as pending_df,
        _parse_backlog(
            landing, pending_df, source_columns.values(), batch_size
        ) as parsed_df,
        materialized(
            _find_duplicate_file_names(parsed_df), "namesakes"
        ) as duplicates_df,
    ):
        deduplicated_df = parsed_df.join(duplicates_df, "path", "left_anti")
        rows = {
            name: shredding.explode_table_rows(deduplicated_df, column, BATCH_COLUMN)
            for name, column in source_columns.items()
        }
        if lot_details:
            rows["lots"] = lookup_join(
                rows["lots"],
                pending_df.selectExpr("path", "modified_at AS landed_at"),
                ["path"],
            )
        return _commit_batches(
            tables, parsed_df, {name: df.drop("path") for name, df in rows.items()}
        )


def _deduplicate_by_key(
    rows: DataFrame, table: str, order_by: list[str], origin: str
) -> DataFrame:
    deduplicated_df = first_per_key(
        rows.dropna(subset=list(TABLE_KEYS[table])),
        TABLE_KEYS[table],
        ascending(*order_by),
    )
    return deduplicated_df.withColumn("origin", lit(origin))


def bootstrap_keyed_tables(
    spark: SparkSession, existing_dfs: Mapping[str, DataFrame], target: str
) -> BatchTables:
    """Initialize the keyed tables at ``target`` from existing tables, keeping the smallest row per non-null key."""
    tables = keyed_tables(spark, target)
    rows = {
        name: _deduplicate_by_key(
            df,
            name,
            [column for column in df.columns if column not in TABLE_KEYS[name]],
            "stored",
        )
        for name, df in existing_dfs.items()
    }
    tables.append(rows, once="adopted")
    return tables


def insert_unseen_keys(
    landing: Landing, target: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> LoadResult:
    """Insert rows with new keys from all landed XML files into the keyed tables at ``target``.

    Existing keys are skipped, each new key is taken from the smallest path that contains it, and rows with a
    null key column are dropped. The load is therefore idempotent.
    """
    tables = keyed_tables(landing.spark, target)

    def get_new_rows(table: str) -> DataFrame:
        new_rows_df = anti_join_small_batch(
            shredding.explode_table_rows(parsed_df, table, BATCH_COLUMN),
            tables.read(table),
            TABLE_KEYS[table],
        )
        return _deduplicate_by_key(new_rows_df, table, ["path"], "inserted").drop(
            "path"
        )

    with (
        materialized(landing.listing().filter(is_notice_file()), "landed") as landed_df,
        _parse_backlog(landing, landed_df, STORED_TABLES, batch_size) as parsed_df,
    ):
        return _commit_batches(
            tables, parsed_df, {name: get_new_rows(name) for name in STORED_TABLES}
        )
