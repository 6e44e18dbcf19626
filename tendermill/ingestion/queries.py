"""Ingestion jobs that run on a folder of source tables.

``notice_files`` represents the files landed so far. The source tables are never modified: jobs write their
output under ``target``, which defaults to a new folder in the session's checkpoint directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tendermill.ingestion import editions, inventory, loading, shredding
from tendermill.ingestion.batching import backlog_batch_size
from tendermill.operators.reshaping import union_tables
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import materialize, create_output_folder
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import STORED_TABLES
from tendermill.sources.tables import BatchTables, SnapshotTable
from tendermill.vocabulary import NOTICE_ID

log = logging.getLogger(__name__)


def _shred(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return shredding.shred(Dataset(spark, data_dir).read("notice_files"), *tables)


def _shredded_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return shredding.explode_table_rows(_shred(spark, data_dir, table), table)


def _unpacking(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[DataFrame, Landing, str]:
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "editions")
    landing = Landing(spark, f"{target}/landing", packed=dataset.read("notice_files"))
    return dataset.read("edition_packages"), landing, f"{target}/unpack_log"


def unpack_edition_packages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unpack all editions that haven't landed and return one row per written file, with its size and checksum."""
    return editions.backfill(*_unpacking(spark, data_dir, target)).files


def catch_up_editions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unpack the editions after the latest landed one until none remain; return one row per attempted edition."""
    return editions.catch_up(*_unpacking(spark, data_dir, target))


def unreadable_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded packages that are truncated or not archives, each with its failure reason."""
    return editions.unreadable_packages(
        Dataset(spark, data_dir).read("edition_packages")
    )


def latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and number of the latest landed edition, from which a catch-up resumes."""
    return inventory.latest_edition(Dataset(spark, data_dir).read("notice_files"))


def landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed XML files: total, already parsed and still pending."""
    dataset = Dataset(spark, data_dir)
    return inventory.landing_counts(
        dataset.read("notice_files"), dataset.read("notices", missing_ok=True)
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed XML files that are not the source of any stored notice."""
    dataset = Dataset(spark, data_dir)
    listing_df = dataset.read("notice_files")
    notices_df = dataset.read("notices", missing_ok=True)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d files landed: %d done, %d new",
            *inventory.landing_counts(listing_df, notices_df).first(),
        )
    return inventory.pending_files(listing_df, notices_df).select("path", "source_file")


def rejected_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the XML files that can't be parsed into a notice to a quarantine table, each with its reason."""
    target = target or create_output_folder(spark, "quarantine")
    return SnapshotTable(spark, f"{target}/{loading.QUARANTINE_TABLE}").replace(
        shredding.get_rejected_files(_shred(spark, data_dir))
    )


def shred_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the notice record from every valid XML file."""
    return _shredded_rows(spark, data_dir, "notices")


def shred_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lots from every valid XML file, with their status, winner and bid count."""
    return _shredded_rows(spark, data_dir, "lots")


def shred_lot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each lot's result, resolving the winner through the tender and party references in the same file."""
    return _shredded_rows(spark, data_dir, "lot_results")


def shred_award_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the award criteria of every lot in the XML files, numbered within each lot."""
    return _shredded_rows(spark, data_dir, "award_criteria")


def shred_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the organizations listed in each valid XML file."""
    return _shredded_rows(spark, data_dir, "organizations")


def tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shredded rows and errors as one DataFrame of JSON records, tagged with their table name."""
    return shredding.tagged_records(_shred(spark, data_dir, *STORED_TABLES))


def parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file, failure and extracted row counts for each landing folder."""
    file_counts_df = materialize(
        shredding.count_rows_per_file(_shred(spark, data_dir, *STORED_TABLES)),
        "parse-report",
    )
    loading.log_failures(shredding.get_rejected_files(file_counts_df))
    return shredding.summarize_by_folder(file_counts_df)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batch_size: int | None,
    **options,
) -> BatchTables:
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "stored")
    loading.bootstrap_stored_tables(
        spark,
        {name: dataset.read(name, missing_ok=True) for name in STORED_TABLES},
        target,
    )
    landing = Landing(spark, packed=dataset.read("notice_files"))
    return loading.ingest_new_files(
        landing, target, batch_size or backlog_batch_size(spark), **options
    ).tables


def ingest_new_notices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Append the pending files to copies of the stored tables and return each notice's row count per table."""
    tables = _ingest(spark, data_dir, target, batch_size)
    tagged_df = union_tables(
        tables.read(name).select(NOTICE_ID, lit(name).alias("table"))
        for name in STORED_TABLES
    )
    return loading.count_rows_per_table(tagged_df, NOTICE_ID)


def ingest_added_columns(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Ingest the pending files with two additional lot columns and return the lots table with its evolved schema."""
    return _ingest(spark, data_dir, target, batch_size, lot_details=True).read("lots")


def load_notices_keyed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the stored rows and then all landed files into tables with one row per key, and return the lots."""
    dataset = Dataset(spark, data_dir)
    target = target or create_output_folder(spark, "keyed")
    loading.bootstrap_keyed_tables(
        spark,
        {name: dataset.read(name, missing_ok=True) for name in STORED_TABLES},
        target,
    )
    landing = Landing(spark, packed=dataset.read("notice_files"))
    return loading.insert_unseen_keys(
        landing, target, batch_size or backlog_batch_size(spark)
    ).tables.read("lots")
