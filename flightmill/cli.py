"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from flightmill import storage
from flightmill.functions.dates import FLIGHT_SHIFT_DAYS, LANDING_SHIFT_DAYS
from flightmill.operators import counts
from flightmill.operators.shift import shift_dates
from flightmill.plans import (
    compaction,
    corrections,
    etl,
    incremental,
    landing,
    loads,
    republish,
)
from flightmill.plans.progress import RunProgress
from flightmill.plans.retention import archive_old_days
from flightmill.plans.staged_load import load_warehouse
from flightmill.plans.validated import load_validated
from flightmill.quality.lines import quarantine_bad_lines
from flightmill.schema import CHANGE_SCHEMA, LISTING_SCHEMA
from flightmill.session import get_cluster_session, get_local_session
from flightmill.sinks.bigquery import BigQueryWarehouse
from flightmill.sinks.exports import EXPORT_FORMATS, build_standard_exports
from flightmill.sinks.warehouse import TABLE_FORMATS, Warehouse
from flightmill.sources import deliveries
from flightmill.streaming import feeds, ingest
from flightmill.streaming.counts import count_airlines, count_distinct_routes
from flightmill.streaming.delays import watch_episodes, watch_windows
from flightmill.streaming.runner import StreamConfig

QUERY_PACKAGES = (
    "sources operators sinks plans quality reports network estimates models".split()
)

# Streaming jobs over Parquet files: name -> (source reader, job function, whether to shift dates).
STREAMS = {
    "corrections": (feeds.change_feed, ingest.ingest_corrections, True),
    "airline-counts": (feeds.record_feed, count_airlines, True),
    "distinct-route-counts": (feeds.record_feed, count_distinct_routes, True),
    "delay-windows": (feeds.record_feed, watch_windows, False),
    "delay-episodes": (feeds.record_feed, watch_episodes, False),
}

OPTIONS = {
    "--source": {
        "required": True,
        "help": "input file, folder or glob, such as 'inbox/*.json'",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the tables, or bigquery:PROJECT.DATASET",
    },
    "--database": {"default": "default", "help": "catalog database of the tables"},
    "--table-format": {"default": "parquet", "choices": TABLE_FORMATS},
    "--bucket": {"help": "bucket through which BigQuery tables are loaded"},
    "--exports": {"required": True, "help": "folder of the three exports"},
    "--max-rows-per-file": {
        "type": int,
        "help": "split larger days; without it a day is one file",
    },
    "--plain-exports": {
        "action": "store_true",
        "help": "write CSV and JSON Lines without gzip",
    },
    "--days": {
        "type": int,
        "default": FLIGHT_SHIFT_DAYS,
        "help": "days added to flight dates",
    },
    "--landing": {"required": True, "help": "folder of the landing area"},
    "--landing-days": {
        "type": int,
        "default": LANDING_SHIFT_DAYS,
        "help": "days added to names",
    },
    "--staging": {"required": True, "help": "folder in which the tables are staged"},
    "--run-id": {
        "help": "name of this run; starting it again finishes only what is missing"
    },
    "--listing": {
        "required": True,
        "help": "Parquet table of file_name and received_at",
    },
    "--first-day": {"required": True, "metavar": "YYYY-MM-DD"},
    "--last-day": {"required": True, "metavar": "YYYY-MM-DD"},
    "--before": {
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": "the first day that stays",
    },
    "--changes": {"required": True, "help": "Parquet table of corrections"},
    "--export": {"default": "flights.parquet", "choices": EXPORT_FORMATS},
    "--quarantine": {"required": True, "help": "folder for the bad lines"},
    "--accepted": {
        "required": True,
        "help": "folder for the records of all other lines",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "--state-partitions": {"type": int, "help": "fixed when the stream first starts"},
    "--data": {"required": True, "help": "dataset folder"},
    "--output": {
        "help": "new folder for the whole result, as Parquet, instead of showing it"
    },
}
WAREHOUSE_OPTIONS = ("--warehouse", "--database", "--table-format")
TABLE_OPTIONS = (*WAREHOUSE_OPTIONS, "--days")
EXPORT_OPTIONS = ("--exports", "--max-rows-per-file", "--plain-exports")
STREAM_OPTIONS = ("--checkpoint", "--interval", "--state-partitions")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightmill").setLevel(logging.INFO)
    conf = dict(options.conf)
    spark = (
        get_local_session(options.local, conf)
        if options.local
        else get_cluster_session(conf)
    )
    try:
        run(spark, options)
    finally:
        spark.stop()


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command and show the first rows of its report, if it returns one."""
    report = options.command(spark, options)
    if report is not None and options.show:
        report.show(options.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="flightmill", description="Jobs over flight records."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="0 skips the report"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        return subparser

    publish_flags = ("--source", *TABLE_OPTIONS, "--bucket", *EXPORT_OPTIONS)
    backfill_flags = ("--source", *TABLE_OPTIONS, "--first-day", "--last-day")
    add_command("preview", _preview, "--source", "--days")
    add_command("etl", _etl, *publish_flags, "--run-id")
    add_command("land", _land, "--source", "--landing", "--landing-days")
    add_command(
        "land-and-load", _land_and_load, *publish_flags, "--landing", "--landing-days"
    )
    add_command(
        "load-warehouse",
        _load_warehouse,
        "--source",
        *TABLE_OPTIONS,
        "--bucket",
        "--staging",
    )
    add_command("load-new", _load_new, "--source", *TABLE_OPTIONS)
    add_command(
        "publish-new", _publish_new, "--source", *TABLE_OPTIONS, *EXPORT_OPTIONS
    )
    add_command(
        "load-validated",
        _load_validated,
        "--source",
        *TABLE_OPTIONS,
        *EXPORT_OPTIONS,
        "--listing",
    )
    add_command("load-latest", _load_latest, "--source", *TABLE_OPTIONS, "--listing")
    add_command("backfill", _backfill, *backfill_flags)
    add_command("publish-backfill", _publish_backfill, *backfill_flags, *EXPORT_OPTIONS)
    add_command("merge-corrections", _merge_corrections, "--changes", *TABLE_OPTIONS)
    add_command(
        "publish-corrections",
        _publish_corrections,
        "--changes",
        *TABLE_OPTIONS,
        *EXPORT_OPTIONS,
    )
    add_command("archive", _archive, *WAREHOUSE_OPTIONS, "--exports", "--before")
    add_command("compact", _compact, *EXPORT_OPTIONS, "--export")
    add_command("check-lines", _check_lines, "--source", "--quarantine", "--accepted")
    stream_parser = add_command(
        "stream", _stream, "--source", *TABLE_OPTIONS, *STREAM_OPTIONS
    )
    stream_parser.add_argument("job", choices=["flights", *STREAMS])
    query_parser = add_command("query", _query, "--data", "--output")
    queries = discover_dataset_queries()
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28}{func.__doc__}" for name, func in queries.items()
    )
    return parser


def discover_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions that take ``data_dir`` in each package's ``queries`` module."""
    modules = (
        import_module(f"flightmill.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and "data_dir" in inspect.signature(func).parameters
    }


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preview the schema, the date-shifted flights and both daily count tables."""
    flights = _read_flights(spark, options)
    flights.printSchema()
    counts.preview_flights(flights).show()
    return counts.preview_counts(flights)


def _etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish source files as three tables and three exports."""
    destination = _build_destination(spark, options)
    progress = None
    if options.run_id:
        settings = {
            "source": options.source,
            "days": options.days,
            "format": options.table_format,
        }
        progress = RunProgress(
            spark, f"{options.exports}/_progress", options.run_id, **settings
        )
    etl.run_etl(spark, options.source, destination, options.days, progress)
    return destination.run_summary(progress)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy raw lines to the landing area, partitioned by shifted file date."""
    landing.land_files(spark, options.source, options.landing, options.landing_days)


def _land_and_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy source files to the landing area, then publish the landed data."""
    destination = _build_destination(spark, options)
    landing.land_and_load(
        spark,
        options.source,
        options.landing,
        destination,
        options.landing_days,
        options.days,
    )
    return destination.run_summary()


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage the three tables, load them into a warehouse and audit the load."""
    warehouse = _build_warehouse(spark, options)
    return load_warehouse(
        spark, options.source, options.staging, warehouse, options.days
    )


def _load_new(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load files that no previous run has loaded."""
    warehouse = _build_warehouse(spark, options)
    run_number = incremental.load_new_files(options.source, warehouse, options.days)
    return incremental.load_summary(warehouse).filter(f"load_run = {run_number}")


def _publish_new(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load new files into all three tables and all three exports."""
    destination = _build_destination(spark, options)
    run_number = incremental.publish_new_files(
        options.source, destination, options.days
    )
    return incremental.load_summary(destination.warehouse).filter(
        f"load_run = {run_number}"
    )


def _load_validated(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Separate out invalid and superseded records, publish the rest and audit every file."""
    listing = spark.read.schema(LISTING_SCHEMA).parquet(options.listing)
    destination = _build_destination(spark, options)
    return load_validated(options.source, listing, destination, options.days).read()


def _load_latest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the most recently delivered record for each id."""
    listing = spark.read.schema(LISTING_SCHEMA).parquet(options.listing)
    loads.load_latest_flights(
        options.source, listing, _build_warehouse(spark, options), options.days
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a range of published dates in the flights table."""
    date_range = options.first_day, options.last_day
    loads.backfill_days(
        options.source, _build_warehouse(spark, options), *date_range, options.days
    )


def _publish_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a range of published dates in all three tables and all three exports."""
    date_range = options.first_day, options.last_day
    republish.publish_backfill(
        _read_flights(spark, options), *date_range, _build_destination(spark, options)
    )


def _merge_corrections(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply corrections to the flights table."""
    corrections.merge_corrections(
        _read_changes(spark, options), _build_warehouse(spark, options)
    )


def _publish_corrections(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply corrections to all three tables and all three exports."""
    republish.publish_corrections(
        _read_changes(spark, options), _build_destination(spark, options)
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move flights before the cutoff date to the archive and drop them from the exports."""
    archive_old_days(
        options.before,
        etl.Destination(_build_warehouse(spark, options), options.exports),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact an export's fragmented date partitions into one file each."""
    compress = not options.plain_exports
    exports = build_standard_exports(
        spark, options.exports, options.max_rows_per_file, compress
    )
    return compaction.compact(exports[options.export])


def _check_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Quarantine malformed lines and type mismatches, recording their file and line number."""
    storage.require_outside(spark, options.source, options.quarantine, options.accepted)
    lines = deliveries.read_numbered_lines(spark, options.source)
    return quarantine_bad_lines(lines, options.quarantine, options.accepted)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    warehouse = _build_warehouse(spark, options)
    config = StreamConfig(
        options.checkpoint, options.interval, options.state_partitions
    )
    if options.job == "flights":
        query = ingest.ingest_flights(options.source, warehouse, config, options.days)
    else:
        read_stream, start_job, should_shift = STREAMS[options.job]
        df = shift_dates(
            read_stream(spark, options.source), options.days if should_shift else 0
        )
        query = start_job(df, warehouse, config)
    query.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a report, check or model over a dataset directory."""
    result = discover_dataset_queries()[options.name](spark, options.data)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return None


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _read_flights(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return shift_dates(deliveries.read_flights(spark, options.source), options.days)


def _read_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return shift_dates(
        spark.read.schema(CHANGE_SCHEMA).parquet(options.changes), options.days
    )


def _build_destination(
    spark: SparkSession, options: argparse.Namespace
) -> etl.Destination:
    warehouse = _build_warehouse(spark, options)
    compress = not options.plain_exports
    return etl.Destination(
        warehouse, options.exports, options.max_rows_per_file, compress
    )


def _build_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | BigQueryWarehouse:
    if not options.warehouse.startswith("bigquery:"):
        return Warehouse(
            spark, options.database, options.warehouse, options.table_format
        )
    if not getattr(options, "bucket", None):
        raise SystemExit(
            "BigQuery tables can only be replaced whole, by a command with --bucket"
        )
    return BigQueryWarehouse(
        spark, options.warehouse.removeprefix("bigquery:"), options.bucket
    )
