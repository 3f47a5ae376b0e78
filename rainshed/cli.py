"""Command-line interface with one subcommand per job, for scheduled and manual runs."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from rainshed.analytics import queries as analytics_queries
from rainshed.audits import queries as audit_queries
from rainshed.audits.objects import read_notified_files, validate_notifications
from rainshed.defaults import REPORT_DAY
from rainshed.errors import CheckFailed, DaysFailed, StatementFailed
from rainshed.jobs import queries as job_queries
from rainshed.jobs.backfill import DAYS_PER_PASS, backfill
from rainshed.jobs.catalog import build_partition_inventory, register_tables
from rainshed.jobs.compaction import compact_fact
from rainshed.jobs.curate import curate_folder
from rainshed.jobs.daily import compute_daily_totals, load_period, run_day
from rainshed.jobs.export import export_csv
from rainshed.jobs.file_validation import FileValidation
from rainshed.jobs.incremental import IncrementalLoad
from rainshed.jobs.landing import land
from rainshed.jobs.new_measure import backfill_measure
from rainshed.jobs.publish import (
    merge_newer,
    overwrite_days,
    publish_version,
    upsert_locations,
)
from rainshed.jobs.quarantine import curate_partially
from rainshed.model import ATTRIBUTES, FACT_TABLE
from rainshed.operators.latest import latest_by_key
from rainshed.plans import queries as plan_queries
from rainshed.plans.adhoc import run_query
from rainshed.plans.evidence import run_scripts
from rainshed.plans.tuning import compare_file_layouts
from rainshed.session import build_session
from rainshed.sources.lake import CuratedArea, Lake
from rainshed.sources.objects import read_objects
from rainshed.sources.snapshot import read_source, read_table
from rainshed.streaming import queries as stream_queries
from rainshed.streaming.snapshot_jobs import STREAMS

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        job_queries,
        audit_queries,
        analytics_queries,
        plan_queries,
        stream_queries,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SHARED_OPTIONS = {
    "--snapshot": {
        "required": True,
        "help": "folder that holds the input tables as NAME.parquet",
    },
    "--lake": {"required": True, "help": "storage root of the lake: a folder or a URI"},
    "--database": {
        "default": "weather",
        "help": "catalog database of the lake's tables (default: %(default)s)",
    },
    "--require-all-locations": {
        "action": "store_true",
        "help": "fail if a listed location got no data",
    },
    "--day": {"required": True, **_DAY},
    "--start-date": {"required": True, **_DAY},
    "--end-date": {"required": True, **_DAY},
}
# These commands ignore unknown arguments, because managed job services pass extra ones of their own.
_TOLERANT_COMMANDS = ("curate", "compare-files")


def _show(result: DataFrame) -> None:
    result.show(50, truncate=100)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write usable API responses as raw documents."""
    root = args.lake or f"s3a://{args.bucket}"
    landed = land(
        *read_source(spark, args.snapshot), root, args.start_date, args.end_date
    )
    print(json.dumps({"document_count": landed.count()}))


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Build the fact and dimension tables and a quality report from all raw documents; fail on any invalid row."""
    report = curate_folder(
        args.raw_path, CuratedArea(spark, args.curated_path, args.quality_path)
    )
    print(json.dumps(report.asDict()))


def _curate_partially(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid rows of all raw documents, and quarantine the rest."""
    lake = Lake(spark, args.lake)
    _show(
        curate_partially(read_objects(spark, lake.raw_path), lake).filter(
            "published_count < greatest(row_count, 1)"
        )
    )


def _load_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally upsert unprocessed raw documents into the fact table."""
    lake = Lake(spark, args.lake)
    load = IncrementalLoad(lake)
    load.run_on_folder(lake.raw_path)
    _show(load.history().orderBy("run_no", ascending=False))


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Land, validate and curate one day of data, and print its row count."""
    source = read_source(spark, args.snapshot)
    lake = Lake(spark, args.lake)
    options = {
        "pause_seconds": args.pause_seconds,
        "require_all_locations": args.require_all_locations,
    }
    row_count = run_day(*source, lake, args.database, args.day, **options)
    print(json.dumps({"day": str(args.day), "row_count": row_count}))


def _load_period(spark: SparkSession, args: Namespace) -> None:
    """Land and curate one period, register the tables, and report the weather per city."""
    source = read_source(spark, args.snapshot)
    lake = Lake(spark, args.lake)
    _show(
        load_period(
            *source,
            lake,
            args.database,
            args.start_date,
            args.end_date,
            args.require_all_locations,
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill each day in a date range independently, skipping days completed by an earlier run."""
    source = read_source(spark, args.snapshot)
    lake = Lake(spark, args.lake)
    days = backfill(
        *source,
        lake,
        args.start_date,
        args.end_date,
        args.days_per_pass,
        args.retry_failed,
    )
    _show(days.orderBy("run_date"))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the staged readings to the fact and dimension tables."""
    area = Lake(spark, args.lake).curated
    readings = read_table(spark, args.snapshot, "hourly_readings")
    upsert_locations(area.dimension, readings)
    (overwrite_days if args.replace_days else merge_newer)(area.fact, readings)


def _publish_version(spark: SparkSession, args: Namespace) -> None:
    """Publish the staged readings as the next version of the versioned fact table."""
    fact = Lake(spark, args.lake).curated.fact_versions
    publish_version(
        fact, read_table(spark, args.snapshot, "hourly_readings"), args.note
    )
    _show(fact.history().orderBy("version_no", ascending=False))


def _restore_version(spark: SparkSession, args: Namespace) -> None:
    """Roll back the fact table to an earlier version."""
    fact = Lake(spark, args.lake).curated.fact_versions
    fact.restore(args.version)
    _show(fact.history().orderBy("version_no", ascending=False))


def _show_version(spark: SparkSession, args: Namespace) -> None:
    """Show daily totals for a version of the fact table (default: latest)."""
    _show(
        compute_daily_totals(
            Lake(spark, args.lake).curated.fact_versions.read(args.version)
        ).orderBy("observed_date")
    )


def _add_measure(spark: SparkSession, args: Namespace) -> None:
    """Add a column to the fact table and backfill it from an hourly array in the raw documents."""
    lake = Lake(spark, args.lake)
    days = backfill_measure(
        lake.curated,
        read_objects(spark, lake.raw_path),
        args.name,
        DataType.fromDDL(args.type),
    )
    print(json.dumps({"rewritten_days": days}))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the fact table with location attributes as CSV, with one directory per month."""
    area = Lake(spark, args.lake).curated
    if args.snapshot:
        locations = read_table(spark, args.snapshot, "locations")
    else:
        locations = latest_by_key(area.dimension.read(), ["location_id"], ATTRIBUTES)
    export_csv(area.fact.read(), locations, args.output)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate lake files added since the last run and show the failures in the raw area."""
    validation = FileValidation(
        spark, args.lake, Lake(spark, args.lake).path("quality", "file_verdicts")
    )
    pass_no = validation.run()
    _show(
        validation.verdicts().filter(
            f"pass_no = {pass_no} AND verdict <> 'ok' AND startswith(object_key, 'raw/')"
        )
    )


def _validate_events(spark: SparkSession, args: Namespace) -> None:
    """Validate the lake files referenced by storage notifications and show the notifications that fail."""
    events = read_table(spark, args.snapshot, "storage_events")
    _show(
        validate_notifications(
            events, read_notified_files(events, {args.bucket: args.lake})
        ).filter("status <> 'ok'")
    )


def _ask(spark: SparkSession, args: Namespace) -> None:
    """Register the tables, run an ad hoc query with unqualified table names, and save the full result."""
    lake = Lake(spark, args.lake)
    register_tables(lake, args.database)
    result_path = run_query(lake, args.database, args.sql)
    _show(spark.read.parquet(result_path))
    print(json.dumps({"result": result_path}))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table's fragmented daily partitions."""
    _show(
        compact_fact(Lake(spark, args.lake).curated.fact).filter(
            "files_after < files_before"
        )
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the curated directories as external tables and discover new partitions."""
    register_tables(Lake(spark, args.lake), args.database)
    _show(build_partition_inventory(spark, args.database))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Register the tables, run the given SQL scripts or the default queries, and record execution evidence."""
    scripts = {str(path): path.read_text(encoding="utf-8") for path in args.scripts}
    _show(
        run_scripts(
            Lake(spark, args.lake), args.database, args.day, scripts, args.budget_bytes
        )
    )


def _compare_files(spark: SparkSession, args: Namespace) -> None:
    """Write the fact table as many small files and as a few large files, and benchmark both layouts."""
    _show(
        compare_file_layouts(read_table(spark, args.snapshot, FACT_TABLE), args.output)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Resume a streaming job and run it either until it has caught up or indefinitely."""
    job = STREAMS[args.name](Lake(spark, args.lake), args.snapshot)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        _show(job.catch_up())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a snapshot, and show the first rows or save the full result."""
    result = QUERIES[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="rainshed",
        description="Land, curate, audit and analyse an hourly weather lake.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    land_cmd = add_command("land", _land, "--snapshot")
    destination = land_cmd.add_mutually_exclusive_group(required=True)
    destination.add_argument("--lake", help=_SHARED_OPTIONS["--lake"]["help"])
    destination.add_argument("--bucket", help="name of the S3 bucket that is the lake")
    land_cmd.add_argument(
        "--start-date", help="only periods with this first day", **_DAY
    )
    land_cmd.add_argument("--end-date", help="only periods with this last day", **_DAY)

    curate_cmd = add_command("curate", _curate)
    for area in ("raw", "curated", "quality"):
        curate_cmd.add_argument(
            f"--{area}-path", f"--{area.upper()}_PATH", required=True
        )

    add_command("curate-partially", _curate_partially, "--lake")
    add_command("load-new", _load_new, "--lake")
    daily_cmd = add_command(
        "daily",
        _daily,
        "--snapshot",
        "--lake",
        "--database",
        "--day",
        "--require-all-locations",
    )
    daily_cmd.add_argument(
        "--pause-seconds",
        type=float,
        default=120,
        help="wait before a retry (default: %(default)s)",
    )
    period_options = ("--snapshot", "--lake", "--start-date", "--end-date")
    add_command(
        "load-period",
        _load_period,
        *period_options,
        "--database",
        "--require-all-locations",
    )
    backfill_cmd = add_command("backfill", _backfill, *period_options)
    backfill_cmd.add_argument(
        "--days-per-pass",
        type=int,
        default=DAYS_PER_PASS,
        help="days loaded together (default: %(default)s)",
    )
    backfill_cmd.add_argument(
        "--retry-failed",
        action="store_true",
        help="also load the days that were not published",
    )
    publish_cmd = add_command("publish", _publish, "--snapshot", "--lake")
    publish_cmd.add_argument(
        "--replace-days",
        action="store_true",
        help="replace touched days instead of merging",
    )
    publish_version_cmd = add_command(
        "publish-version", _publish_version, "--snapshot", "--lake"
    )
    publish_version_cmd.add_argument(
        "--note", default="", help="what the history says about this load"
    )
    add_command("restore-version", _restore_version, "--lake").add_argument(
        "version", type=int
    )
    add_command("show-version", _show_version, "--lake").add_argument(
        "version", type=int, nargs="?"
    )
    add_measure_cmd = add_command("add-measure", _add_measure, "--lake")
    add_measure_cmd.add_argument(
        "name", help="name of the hourly array, which the column takes too"
    )
    add_measure_cmd.add_argument(
        "--type",
        choices=("int", "double"),
        default="int",
        help="(default: %(default)s)",
    )
    export_cmd = add_command("export", _export, "--lake")
    export_cmd.add_argument(
        "--output", required=True, help="folder that receives the monthly folders"
    )
    export_cmd.add_argument(
        "--snapshot",
        help="take the attributes from its locations, not from the dimension",
    )
    add_command("validate", _validate, "--lake")
    validate_events_cmd = add_command(
        "validate-events", _validate_events, "--snapshot", "--lake"
    )
    validate_events_cmd.add_argument(
        "--bucket", required=True, help="name by which the notifications know the lake"
    )
    add_command("compact", _compact, "--lake")
    add_command("register", _register, "--lake", "--database")

    sql_cmd = add_command("sql", _sql, "--lake", "--database")
    sql_cmd.add_argument(
        "--day",
        default=REPORT_DAY,
        help="day to ask about (default: %(default)s)",
        **_DAY,
    )
    sql_cmd.add_argument("scripts", nargs="*", type=Path, metavar="SCRIPT")
    sql_cmd.add_argument(
        "--budget-bytes",
        type=int,
        help="most that a statement may read (default: no limit)",
    )
    add_command("ask", _ask, "--lake", "--database").add_argument("sql", metavar="SQL")

    compare_files_cmd = add_command("compare-files", _compare_files, "--snapshot")
    compare_files_cmd.add_argument(
        "--output", required=True, help="folder that receives both layouts"
    )

    stream_cmd = add_command("stream", _stream, "--snapshot", "--lake")
    stream_cmd.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch per interval: '1 minute'",
    )

    query_cmd = add_command("query", _query, "--snapshot")
    query_cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_cmd.add_argument("--output", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a data check, backfill day or SQL statement fails."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rainshed").setLevel(logging.INFO)
    parser = build_parser()
    args, unknown = parser.parse_known_args(argv)
    if unknown and args.command not in _TOLERANT_COMMANDS:
        parser.error(f"unrecognized arguments: {' '.join(unknown)}")
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"rainshed {args.command}"),
            args,
        )
    except (CheckFailed, DaysFailed, StatementFailed) as exc:
        log.error("%s", exc)
        return 1
    return 0
