"""Run the census jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lousa.census import CENSUS_MEMBER
from lousa.plans import daily, export, extract, incoming, models, nightly, search
from lousa.queries.catalog import QUERIES
from lousa.session import build_session
from lousa.sources import fetch, jdbc
from lousa.sources.dictionary import read_dictionary
from lousa.sources.tables import read_loose_files, read_table, read_tables
from lousa.sources.warehouse import Warehouse
from lousa.streaming import archives as archive_stream
from lousa.streaming import edits as edit_streams
from lousa.streaming.feeds import Feed, await_all

MAX_DISPLAY_ROWS = 100
STREAMING_JOBS = {
    "archives": archive_stream.ingest_archives,
    "daily-counts": edit_streams.count_daily_updates,
    "schools": edit_streams.upsert_schools,
    "sessions": edit_streams.group_sessions,
}

# Shared option definitions; each command declares which are required and which are optional.
OPTIONS = {
    "data": {"help": "folder with the input tables, each as NAME.parquet"},
    "warehouse": {"help": "folder on shared storage for the tables that are written"},
    "name": {
        "help": "a name that the command 'list' shows",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "output": {
        "help": f"new folder for the result as Parquet; else {MAX_DISPLAY_ROWS} rows are shown"
    },
    "urls": {"help": "text file with one archive address per line"},
    "header": {
        "help": "request header as 'Name: value'",
        "action": "append",
        "default": [],
    },
    "timeout": {
        "help": "seconds",
        "type": float,
        "default": fetch.DEFAULT_TIMEOUT_SECONDS,
    },
    "year": {"help": "census year", "type": int},
    "municipality": {"help": "seven-digit code", "type": int},
    "pattern": {"help": "regular expression sought in school names, ignoring case"},
    "member": {"help": "path of the CSV inside an archive", "default": CENSUS_MEMBER},
    "files": {"help": "folder with loose census CSV files"},
    "models": {"help": "folder with one SELECT per NAME.sql"},
    "database": {"help": "database of Spark's catalog in which to publish the tables"},
    "table": {"help": "name of a warehouse table"},
    "jdbc-url": {"help": "address of the relational database"},
    "schema": {"help": "schema in the relational database"},
    "user": {"help": "user of the relational database"},
    "password-file": {
        "help": "local file that holds the user's password",
        "type": Path,
    },
    "day": {"help": "UTC day, as 2026-07-08", "type": date.fromisoformat},
    "first-day": {"help": "first UTC day", "type": date.fromisoformat},
    "last-day": {"help": "last UTC day, included", "type": date.fromisoformat},
    "job": {"help": "which table to keep up to date", "choices": STREAMING_JOBS},
    "landing": {"help": "folder in which Parquet files keep arriving"},
    "interval": {
        "help": "such as '1 minute'; without it the job stops when it has caught up"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


@_register_command("query", "name data", "output")
def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


@_register_command("fetch", "urls warehouse", "header timeout")
def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download each URL to the warehouse."""
    manifest = _make_fetcher(args)(
        _read_urls(spark, args), Warehouse(spark, args.warehouse)
    )
    _write_or_show(manifest.filter("error IS NULL").select("url", "size_mib", "path"))
    return _show_failures(
        manifest.filter("error IS NOT NULL").select("url", "status", "error")
    )


@_register_command(
    "explore",
    "urls year municipality pattern warehouse",
    "member header timeout output",
)
def _explore(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch census archives and list one municipality's schools, flagging names that match."""
    warehouse = Warehouse(spark, args.warehouse)
    downloads = fetch.manifest_to_downloads(
        _make_fetcher(args)(_read_urls(spark, args), warehouse), args.year
    )
    result = extract.explore_archives(
        downloads, args.member, args.municipality, args.pattern, warehouse
    )
    result.report.show(truncate=False, vertical=True)
    _write_or_show(result.schools.orderBy("is_match", ascending=False), args.output)
    return _show_failures(result.errors)


@_register_command("search", "data year municipality pattern", "output")
def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the loaded census for a municipality's schools by name."""
    schools = read_table(spark, args.data, "schools")
    _write_or_show(
        search.search_names(schools, args.year, args.municipality, args.pattern),
        args.output,
    )


@_register_command("validate", "files year data warehouse", "output")
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load valid records from standalone CSV files and quarantine the rest."""
    files = read_loose_files(spark, args.files, args.year)
    dictionary = read_dictionary(spark, args.data)
    counts = incoming.validate_files(
        files, dictionary, Warehouse(spark, args.warehouse)
    )
    _write_or_show(
        files.select("file_id", "file_name").join(counts, "file_id"), args.output
    )


@_register_command("export", "data year warehouse")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a census year as one CSV file per municipality."""
    schools = read_table(spark, args.data, "schools")
    _write_or_show(
        export.export_municipalities(
            schools, args.year, Warehouse(spark, args.warehouse)
        )
    )


@_register_command(
    "models", "models data warehouse", "database jdbc-url schema user password-file"
)
def _build_models(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build a table from each SQL model file, optionally publishing it to a relational database."""
    sources = read_tables(spark, args.data, models.MODEL_SOURCES)
    warehouse = Warehouse(spark, args.warehouse)
    target = _get_target_database(args)
    report = models.build_models(
        args.models, sources, warehouse, args.database, target=target
    )
    _write_or_show(report.filter("error IS NULL").drop("error"))
    return _show_failures(
        report.filter("error IS NOT NULL").select("model_name", "error")
    )


@_register_command("publish", "warehouse table jdbc-url", "schema user password-file")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a warehouse table to a relational database, overwriting the target table."""
    df = Warehouse(spark, args.warehouse).table(args.table).read()
    jdbc.publish(df, _get_target_database(args), args.table)


@_register_command("load-days", "data warehouse first-day last-day")
def _load_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or reload the update feed's daily partitions for a date range."""
    updates = read_table(spark, args.data, "school_updates")
    table = Warehouse(spark, args.warehouse).table(daily.DAY_TABLE)
    daily.load_daily_partitions(updates, table, args.first_day, args.last_day)


@_register_command("catch-up", "data warehouse first-day")
def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill all completed days of the update feed that have not been loaded yet."""
    loader = daily.DailyLoader(Warehouse(spark, args.warehouse), args.first_day)
    days = loader.catch_up(
        read_table(spark, args.data, "school_updates"), datetime.now(UTC)
    )
    print(f"loaded {len(days)} days")


@_register_command(
    "nightly",
    "day data models warehouse",
    "urls year header timeout jdbc-url schema user password-file",
)
def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest archives from a year's URLs, or those fetched by end of day, and rebuild models."""
    if (args.urls is None) != (args.year is None):
        raise SystemExit("--urls and --year go together")
    common_args = (
        read_dictionary(spark, args.data),
        args.models,
        read_tables(spark, args.data, ["municipalities", "school_updates"]),
        Warehouse(spark, args.warehouse),
        _get_target_database(args),
    )
    if args.urls:
        urls = _read_urls(spark, args).selectExpr("url", f"{args.year} AS census_year")
        run_log = nightly.fetch_and_run_day(
            args.day, urls, *common_args, _make_fetcher(args)
        )
        has_failed = "NOT succeeded"
    else:
        run_log = nightly.run_day(
            args.day, read_table(spark, args.data, "census_archives"), *common_args
        )
        has_failed = "status = 'failed'"
    tasks = run_log.filter(f"day = DATE '{args.day}'")
    _write_or_show(tasks)
    return _show_failures(tasks.filter(has_failed))


@_register_command("stream", "job landing warehouse", "interval")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from a landing directory."""
    _run_stream(STREAMING_JOBS[args.job], spark, args)


@_register_command("watch", "landing warehouse data year pattern", "interval")
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor the update feed for schools whose names newly match a pattern."""
    schools = read_table(spark, args.data, "schools")
    job = partial(
        edit_streams.watch_names, schools=schools, year=args.year, pattern=args.pattern
    )
    _run_stream(job, spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any download or model failed."""
    parser = argparse.ArgumentParser(prog="lousa", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:<30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0


def _read_urls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.text(args.urls)
        .selectExpr("trim(value) AS url")
        .filter("url <> ''")
        .distinct()
    )


def _make_fetcher(
    args: argparse.Namespace,
) -> Callable[[DataFrame, Warehouse], DataFrame]:
    headers = dict(map(str.strip, header.split(":", 1)) for header in args.header)
    return partial(fetch.fetch, headers=headers, timeout=args.timeout)


def _get_target_database(args: argparse.Namespace) -> jdbc.Database | None:
    password = args.password_file.read_text().strip() if args.password_file else None
    return (
        jdbc.Database(args.jdbc_url, args.schema, args.user, password)
        if args.jdbc_url
        else None
    )


def _run_stream(job: Callable, spark: SparkSession, args: argparse.Namespace) -> None:
    await_all(
        job(
            Feed(args.landing, interval=args.interval), Warehouse(spark, args.warehouse)
        )
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_failures(failures: DataFrame) -> int:
    if failures.isEmpty():
        return 0
    _write_or_show(failures)
    return 1
