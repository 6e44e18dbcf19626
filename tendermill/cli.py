"""Command-line interface: ``python -m tendermill <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tendermill.assistant import calls
from tendermill.ingestion import editions, loading
from tendermill.ingestion.batching import DEFAULT_BATCH_SIZE
from tendermill.plans.daily import (
    Layout,
    build_warehouse,
    ingest_and_build,
    run_daily_refresh,
)
from tendermill.plans.run_log import RunLog
from tendermill.plans.scoring_run import run_scoring
from tendermill.queries import all_queries
from tendermill.reports import runs
from tendermill.scoring.opportunities import LOOKBACK_DAYS
from tendermill.scoring.published import PUBLISHED_TABLES, get_published_table
from tendermill.session import get_spark_session
from tendermill.sources.dataset import Dataset
from tendermill.sources.landing import Landing
from tendermill.streaming import rollups
from tendermill.streaming.files import ingest_folder
from tendermill.warehouse import quality, upkeep
from tendermill.warehouse.models import Warehouse

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_INCREMENTAL_TABLES = {
    "notices": upkeep.CurrentNotices,
    "kpis": upkeep.MarketKpis,
    "streamed-kpis": rollups.kpi_rollup,
    "streamed-volume": rollups.volume_rollup,
}


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of source tables, such as edition_packages and cpv_codes",
    },
    "--landing": {
        "required": True,
        "help": "folder of notice files, with one subfolder per edition",
    },
    "--target": {
        "required": True,
        "help": "folder for the stored tables, the warehouse and the scores",
    },
    "--model": {"required": True, "help": "folder where the competition model is kept"},
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "files per batch; raise it on a cluster",
    },
    "--schema": {
        "help": "also name the tables in this schema of the session's catalog"
    },
    "--lot-details": {
        "action": "store_true",
        "help": "also store each lot's additional category and landing time",
    },
    "--year": {"type": int, "help": "take only editions of this year"},
    "--first": {
        "type": int,
        "default": 1,
        "help": "number of the first edition of that year",
    },
    "--count": {
        "type": int,
        "default": editions.MAX_ATTEMPTS,
        "help": "how many editions of that year",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "how long a tender counts as live",
    },
    "--retrain": {
        "action": "store_true",
        "help": "train a new model even if one is saved",
    },
    "--no-write": {
        "action": "store_true",
        "help": "score without replacing the published tables",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing its first rows"
    },
    "--set": {
        "type": _parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "models": {"nargs": "*", "help": "models or layers; all by default"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "kind": {"choices": sorted(_INCREMENTAL_TABLES), "help": "what the table holds"},
    "location": {"help": "the table's folder"},
    "statement": {"help": "a Spark SQL query"},
    "tool": {"help": "a tool of the assistant's catalogue"},
    "arguments": {"nargs": "?", "help": "a JSON object"},
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _read_packages(spark: SparkSession, options: Options) -> DataFrame:
    return Dataset(spark, options.data).read("edition_packages")


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    layout = Layout(options.target)
    return Warehouse(
        spark,
        layout.sources(Dataset(spark, options.data).read("cpv_codes")),
        layout.warehouse,
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Unpack the editions that are missing from the landing zone."""
    landing = Landing(spark, options.landing)
    log_dir = Layout(options.target).unpack_log
    result = editions.backfill(
        _read_packages(spark, options),
        landing,
        log_dir,
        options.year,
        options.first,
        options.count,
    )
    print(
        f"{len(result.ingested)} editions ingested, {len(result.skipped)} skipped, {result.files.count()} files written"
    )


def catch_up(spark: SparkSession, options: Options) -> None:
    """Unpack the editions newer than the latest one in the landing zone."""
    landing = Landing(spark, options.landing)
    log_dir = Layout(options.target).unpack_log
    _show(
        editions.catch_up(_read_packages(spark, options), landing, log_dir).orderBy(
            "attempt"
        )
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Incrementally load new files from the landing zone into the stored tables."""
    landing = Landing(spark, options.landing)
    stored_dir = Layout(options.target).stored
    print(
        json.dumps(
            loading.ingest_new_files(
                landing, stored_dir, options.batch_size, options.lot_details
            ).new_rows
        )
    )


def load_keyed(spark: SparkSession, options: Options) -> None:
    """Insert rows with new keys from the landing zone into tables that have one row per key."""
    landing = Landing(spark, options.landing)
    keyed_dir = Layout(options.target).keyed
    print(
        json.dumps(
            loading.insert_unseen_keys(landing, keyed_dir, options.batch_size).new_rows
        )
    )


def follow(spark: SparkSession, options: Options) -> None:
    """Ingest the files that have landed since the last run, using Structured Streaming."""
    ingest_folder(
        spark, options.landing, Layout(options.target).streamed, options.batch_size
    )


def check(spark: SparkSession, options: Options) -> int:
    """Run the data quality checks on the stored tables; exit with status 1 if any fails."""
    results = quality.run_checks(
        loading.stored_tables(spark, Layout(options.target).stored).read
    ).collect()
    for result in results:
        print(json.dumps(result.asDict()))
    return 0 if all(result.passed for result in results) else 1


def build(spark: SparkSession, options: Options) -> None:
    """Build warehouse models from the stored tables."""
    cpv_codes = Dataset(spark, options.data).read("cpv_codes")
    _show(
        build_warehouse(
            cpv_codes, options.target, *options.models, schema=options.schema
        ).summary(*options.models)
    )


def update(spark: SparkSession, options: Options) -> None:
    """Run ingest and build in sequence."""
    cpv_codes = Dataset(spark, options.data).read("cpv_codes")
    landing = Landing(spark, options.landing)
    _show(
        ingest_and_build(
            cpv_codes, landing, options.target, None, options.batch_size, options.schema
        ).summary()
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Compact an incremental table's change log to speed up reads."""
    _INCREMENTAL_TABLES[options.kind](spark, options.location).changes.compact()


def score(spark: SparkSession, options: Options) -> None:
    """Score the IT lots and publish opportunities, buyer affinities and announcements."""
    lots = _open_warehouse(spark, options).lots_without_winners()
    scores_dir = Layout(options.target).scores
    run = run_scoring(
        lots,
        options.model,
        scores_dir,
        options.lookback_days,
        options.retrain,
        write=not options.no_write,
    )
    print(run.status, run.message)


def refresh(spark: SparkSession, options: Options) -> None:
    """Run catch-up, ingest, build and score in sequence."""
    cpv_codes = Dataset(spark, options.data).read("cpv_codes")
    landing = Landing(spark, options.landing)
    settings = {"batch_size": options.batch_size, "schema": options.schema}
    run = run_daily_refresh(
        _read_packages(spark, options),
        cpv_codes,
        landing,
        options.target,
        options.model,
        **settings,
    )
    print(run.status, run.message)


def status(spark: SparkSession, options: Options) -> None:
    """Show the latest scoring runs and score freshness."""
    entries = RunLog(spark, Layout(options.target).scores).read()
    _show(runs.recent_runs(entries))
    _show(runs.score_freshness(entries))


def ask(spark: SparkSession, options: Options) -> None:
    """Execute one assistant tool call against the built warehouse and print the result as JSON."""
    print(calls.ask(_open_warehouse(spark, options), options.tool, options.arguments))


def sql(spark: SparkSession, options: Options) -> None:
    """Run SQL on the warehouse's models (such as gold_market_kpis), the published scores and run_status."""
    scores_dir = Layout(options.target).scores
    _open_warehouse(spark, options).register()
    RunLog(spark, scores_dir).read().createOrReplaceTempView("run_status")
    for name in PUBLISHED_TABLES:
        if (table := get_published_table(spark, scores_dir, name)).exists():
            table.read().createOrReplaceTempView(f"gold_{name}")
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a directory of source tables."""
    _write_or_show(
        all_queries()[options.name](spark, options.data, **dict(options.set)), options
    )


_COMMANDS: dict[Callable[[SparkSession, Options], int | None], tuple[str, ...]] = {
    backfill: ("--data", "--landing", "--target", "--year", "--first", "--count"),
    catch_up: ("--data", "--landing", "--target"),
    ingest: ("--landing", "--target", "--batch-size", "--lot-details"),
    load_keyed: ("--landing", "--target", "--batch-size"),
    follow: ("--landing", "--target", "--batch-size"),
    check: ("--target",),
    build: ("models", "--data", "--target", "--schema"),
    update: ("--data", "--landing", "--target", "--batch-size", "--schema"),
    compact: ("kind", "location"),
    score: (
        "--data",
        "--target",
        "--model",
        "--lookback-days",
        "--retrain",
        "--no-write",
    ),
    refresh: ("--data", "--landing", "--target", "--model", "--batch-size", "--schema"),
    status: ("--target",),
    ask: ("tool", "arguments", "--data", "--target"),
    sql: ("statement", "--data", "--target", "--output"),
    query: ("name", "--data", "--set", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tendermill", description="Public-procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tendermill").setLevel(logging.INFO)
    return options.run(spark or get_spark_session(), options) or 0
