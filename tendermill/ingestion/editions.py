"""Unpack downloaded edition packages into the landing zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    isnull,
    lit,
    when,
)

from tendermill.functions.dates import utc_year
from tendermill.functions.ordering import descending
from tendermill.functions.paths import EDITION_PREFIX, NOTICE_SUFFIX, file_name
from tendermill.ingestion import inventory
from tendermill.operators.joins import lookup_join, anti_join_small_batch
from tendermill.operators.ranking import first_per_key
from tendermill.session import run_concurrently
from tendermill.sources.archives import list_members
from tendermill.sources.folders import Location, scratch_folder, write_and_read
from tendermill.sources.landing import Landing
from tendermill.sources.schemas import INTEGER, TEXT, columns
from tendermill.sources.tables import BatchTables

log = logging.getLogger(__name__)

# An edition name is the year followed by a five-digit sequence number within that year.
EDITION_FORMAT = "%04d%05d"

# Catch-up stops after this many consecutive missing editions, or after a year's worth of weekday editions.
MAX_CONSECUTIVE_MISSES = 10
MAX_ATTEMPTS = 260

UNPACK_LOGS = {
    "unpacked_files": columns(
        path=TEXT, edition=TEXT, package_id=INTEGER, size=INTEGER, sha256=TEXT
    ),
    "unreadable_packages": columns(package_id=INTEGER, edition=TEXT, reason=TEXT),
    "unstorable_members": columns(
        package_id=INTEGER, edition=TEXT, member=TEXT, reason=TEXT
    ),
}


@dataclass(frozen=True)
class UnpackResult:
    """The result of one run: the ingested and skipped editions, and the rows appended to the log tables."""

    ingested: list[str]
    skipped: list[str]
    files: DataFrame
    unreadable: DataFrame
    unstorable: DataFrame


def _is_valid_folder_name(edition: str) -> bool:
    """Reject slashes: edition names become directory names, so a slash would allow path traversal."""
    return "/" not in edition


def _select_member_errors(members: DataFrame) -> DataFrame:
    return members.filter("fault IS NOT NULL").select(
        "package_id", "edition", "member", col("fault").alias("reason")
    )


def _write_members(
    packages: DataFrame, landing: Landing, scratch_dir: Location
) -> tuple[DataFrame, DataFrame]:
    """Extract packages into the landing zone. Return the written files and the package and member errors.

    Path collisions are resolved on the member listing, so only the few exclusions need to be joined to the packages.
    """
    folder = concat(lit(f"{landing.name}/{EDITION_PREFIX}"), "edition")
    members = write_and_read(
        list_members(packages, NOTICE_SUFFIX), scratch_dir / "members"
    )
    files = members.filter("fault IS NULL").withColumn(
        "path", concat_ws("/", folder, file_name("member"))
    )
    latest = first_per_key(
        files, ["path"], descending("fetched_at", "package_id", "position")
    )
    latest = write_and_read(latest, scratch_dir / "files")

    exclusion_aggs = collect_list("position").alias("passed_over"), bool_or(
        isnull("member")
    ).alias("unreadable")
    exclusions = (
        members.join(latest, ["package_id", "position"], "left_anti")
        .groupBy("package_id")
        .agg(*exclusion_aggs)
    )
    packages = lookup_join(
        packages, write_and_read(exclusions, scratch_dir / "exceptions"), ["package_id"]
    )
    landing.extract(
        packages.filter("unreadable IS NOT TRUE").withColumn("folder", folder)
    )
    return latest.select(*UNPACK_LOGS["unpacked_files"].names), _select_member_errors(
        members
    )


def _unpack(
    packages: DataFrame, editions: list[str], landing: Landing, log_dir: str
) -> list[DataFrame]:
    """Unpack the given editions and return the new log rows. Each package's errors are logged only once."""
    logs = BatchTables(landing.spark, log_dir, UNPACK_LOGS)
    batches = []
    valid_editions = list(filter(_is_valid_folder_name, editions))
    if editions:
        invalid = packages.filter(
            col("edition").isin(
                [name for name in editions if name not in valid_editions]
            )
        )
        invalid = invalid.select(
            "package_id", "edition", lit("edition name has a slash").alias("reason")
        )
        with landing.unpacking(valid_editions), scratch_folder(
            landing.spark, "unpacking"
        ) as scratch_dir:
            written, errors = _write_members(
                packages.filter(col("edition").isin(valid_editions)),
                landing,
                scratch_dir,
            )
            error_tables = {
                "unreadable_packages": invalid.union(
                    errors.filter("member IS NULL").drop("member")
                ),
                "unstorable_members": errors.filter("member IS NOT NULL"),
            }
            new_rows = {"unpacked_files": written}
            new_rows |= {
                name: anti_join_small_batch(df, logs.read(name), ["package_id"])
                for name, df in error_tables.items()
            }
            if not all(df.isEmpty() for df in new_rows.values()):
                batches.append(logs.append(new_rows))
    return [logs.read(name, batches) for name in UNPACK_LOGS]


def backfill(
    packages: DataFrame,
    landing: Landing,
    log_dir: str,
    year: int | None = None,
    first: int = 1,
    count: int = MAX_ATTEMPTS,
) -> UnpackResult:
    """Unpack all editions not yet landed, optionally limited to ``count`` editions of ``year`` starting at ``first``.

    Each XML member is written unchanged to its edition's directory. On a name collision, the most recently fetched
    file is kept. Written files, unreadable packages and members with invalid file names are logged under
    ``log_dir``. An edition counts as landed only once fully extracted, so rerunning completes an interrupted run.
    """
    available = packages.select("edition").distinct()
    if year is not None:
        numbers = range(first, first + count)
        available = available.filter(
            col("edition").isin([EDITION_FORMAT % (year, number) for number in numbers])
        )

    # The gazette is published once per weekday, so the edition list is small enough to collect at any data volume.
    landed = (
        inventory.landed_editions(landing.outline())
        .distinct()
        .withColumn("landed", lit(True))
    )
    editions = available.join(landed, "edition", "left").collect()
    pending = sorted(row.edition for row in editions if not row.landed)
    skipped = sorted(row.edition for row in editions if row.landed)

    log_dfs = _unpack(packages, pending, landing, log_dir)
    ingested = list(filter(_is_valid_folder_name, pending))
    log.info("editions ingested: %s; skipped as already landed: %s", ingested, skipped)
    return UnpackResult(ingested, skipped, *log_dfs)


def unreadable_packages(packages: DataFrame) -> DataFrame:
    """Find the corrupt or truncated packages that must be fetched again, without writing anything."""
    return (
        _select_member_errors(list_members(packages.drop("fetched_at"), NOTICE_SUFFIX))
        .filter("member IS NULL")
        .drop("member")
    )


def get_candidate_editions(packages: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the editions after the latest landed one, with ``attempt`` and ``published`` columns.

    The list ends after ``MAX_CONSECUTIVE_MISSES`` consecutive missing editions. Sequence numbers reset each year,
    and the current year is taken from the latest fetch.
    """
    spark = packages.sparkSession
    fetch_year_df = packages.agg(utc_year(F.max("fetched_at")))
    (current_year,), (year, number) = run_concurrently(
        spark, DataFrame.first, [fetch_year_df, inventory.latest_edition(listing)]
    )
    year, number = max((current_year or 0, 0), (year or 0, number or 0))

    attempts = spark.range(
        1, 1 if current_year is None else MAX_ATTEMPTS + 1, numPartitions=1
    ).select(
        format_string(EDITION_FORMAT, lit(year), col("id") + number).alias("edition"),
        col("id").cast("int").alias("attempt"),
    )
    published = packages.select("edition").distinct().withColumn("published", lit(True))
    window = Window.orderBy("attempt")
    miss_limit_reached = (col("attempt") >= MAX_CONSECUTIVE_MISSES) & (
        F.count("published").over(window.rowsBetween(1 - MAX_CONSECUTIVE_MISSES, 0))
        == 0
    )
    prior_gap_count = count_if("gap_closes").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = attempts.join(published, "edition", "left").withColumn(
        "gap_closes", miss_limit_reached
    )
    candidates = candidates.withColumn("earlier_gaps", prior_gap_count).filter(
        "earlier_gaps = 0"
    )
    return candidates.select(
        "edition", "attempt", col("published").isNotNull().alias("published")
    )


def catch_up(packages: DataFrame, landing: Landing, log_dir: str) -> DataFrame:
    """Unpack the editions after the latest landed one, stopping at the consecutive-miss or attempt limit.

    Returns one row per attempted edition, with its ``status`` and the number of ``files`` written. Packages before
    the resume point or after the stopping point are left for :func:`backfill`.
    """
    candidates = landing.spark.createDataFrame(
        get_candidate_editions(packages, landing.outline()).toArrow()
    )
    published = [row.edition for row in candidates.filter("published").collect()]
    files, *_ = _unpack(packages, published, landing, log_dir)
    log.info("caught up on %d editions with %d notices", len(published), files.count())
    return candidates.join(files.groupBy("edition").count(), "edition", "left").select(
        "edition",
        "attempt",
        when(col("published"), "ingested").otherwise("missing").alias("status"),
        coalesce("count", lit(0)).alias("files"),
    )
