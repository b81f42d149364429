"""Load a web shop's logs, publish its reports and run analyses.

A STORE is a Parquet folder, or a database given by its JDBC URL. Database credentials come from
the environment variables SHOPTRAIL_DB_USER and SHOPTRAIL_DB_PASSWORD.
"""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from shoptrail import catalog, scratch
from shoptrail.plans import catch_up, erasure, ingest, mending, publish
from shoptrail.schema import LOGS, TRANS, VIEWS
from shoptrail.session import get_or_create_session
from shoptrail.sources.csv_logs import Landing
from shoptrail.sources.csv_tables import CsvStore
from shoptrail.sources.database import DatabaseStore
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore
from shoptrail.sources.store import StagingStore
from shoptrail.streaming import reports, windows
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.ingest import build_ingest_job
from shoptrail.streaming.job import StreamJob

_DEFAULT_JDBC_DRIVERS = {"postgresql": "org.postgresql.Driver"}
_CREDENTIAL_ENV_VARS = {
    "user": "SHOPTRAIL_DB_USER",
    "password": "SHOPTRAIL_DB_PASSWORD",
}

# Streaming jobs whose only inputs are feeds, with the logs that each one reads.
_STREAM_JOBS = {
    "page-popularity": (reports.page_popularity, [VIEWS]),
    "users-per-page": (reports.users_per_page, [VIEWS]),
    "transactions-per-page": (reports.transactions_per_page, LOGS),
    "time-to-purchase": (reports.time_to_purchase, LOGS),
    "hourly-page-hits": (windows.hourly_page_hits, [VIEWS]),
    "gap-sessions": (windows.gap_sessions, [VIEWS]),
    "session-join": (windows.session_join, LOGS),
    "abandoned-carts": (windows.abandoned_carts, LOGS),
}

_OPTIONS = {
    "--views": {
        "required": True,
        "metavar": "PATH",
        "help": "page-view CSV file or folder",
    },
    "--trans": {
        "required": True,
        "metavar": "PATH",
        "help": "transaction CSV file or folder",
    },
    "--staging": {
        "required": True,
        "metavar": "STORE",
        "help": "holds the two staging tables",
    },
    "--results": {
        "required": True,
        "metavar": "STORE",
        "help": "holds the four result tables",
    },
    "--rejects": {
        "required": True,
        "metavar": "FOLDER",
        "help": "receives the invalid lines",
    },
    "--warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "staging, rejects and progress",
    },
    "--feeds": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds view_feed and trans_feed",
    },
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the <table>.parquet inputs",
    },
    "--out": {"required": True, "metavar": "FOLDER", "help": "receives the output"},
    "--users": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table with a column user_id",
    },
    "--stage-in": {
        "metavar": "STORE",
        "help": "holds the staging tables; default: the warehouse",
    },
    "--driver": {
        "metavar": "CLASS",
        "help": "JDBC driver class; PostgreSQL's is known",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "database connections per table",
    },
    "--recreate": {
        "action": "store_true",
        "help": "drop database results instead of emptying them",
    },
    "--stamp": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time of the run; default: now",
    },
    "--strict": {"action": "store_true", "help": "load nothing if any line is invalid"},
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, e.g. "1 minute"; default: run once',
    },
    "--retries": {
        "type": int,
        "default": catch_up.RETRIES,
        "help": "retries of a failed task",
    },
    "--retry-seconds": {
        "type": float,
        "default": catch_up.RETRY_DELAY.total_seconds(),
        "help": "pause before a retry",
    },
}


def _create_staging_store(
    spark: SparkSession, args: Namespace, location: str
) -> StagingStore:
    if not location.startswith("jdbc:"):
        return ParquetStore(spark, location)
    properties = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    if driver := args.driver or _DEFAULT_JDBC_DRIVERS.get(location.split(":")[1]):
        properties["driver"] = driver
    return DatabaseStore(
        spark, location, properties, args.connections, not args.recreate
    )


def _create_landings(spark: SparkSession, args: Namespace) -> list[Landing]:
    return [Landing(spark, VIEWS, args.views), Landing(spark, TRANS, args.trans)]


def _run_stream(job: StreamJob, trigger_interval: str | None) -> None:
    if trigger_interval is None:
        job.run_available()
    else:
        job.start(processingTime=trigger_interval)
        job.folder.spark.streams.awaitAnyTermination()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the valid lines of both CSV logs to staging."""
    staging = _create_staging_store(spark, args, args.staging)
    rejects = ParquetStore(spark, args.rejects)
    ingest.ingest(
        _create_landings(spark, args), staging, rejects, args.stamp, args.strict
    )


def _process(spark: SparkSession, args: Namespace) -> None:
    """Recompute and overwrite the four result tables from all staged data."""
    staging = _create_staging_store(spark, args, args.staging)
    results = _create_staging_store(spark, args, args.results)
    publish.process(staging, results, args.stamp)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, then run process if ingestion succeeded."""
    publish.ingest_then_process(
        _create_landings(spark, args),
        staging=_create_staging_store(spark, args, args.staging),
        quarantine=ParquetStore(spark, args.rejects),
        target=_create_staging_store(spark, args, args.results),
        stamp=args.stamp,
        strict=args.strict,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Compute the four result tables from all staged data and export them as CSV."""
    publish.process(
        _create_staging_store(spark, args, args.staging),
        CsvStore(spark, args.out),
        args.stamp,
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load and publish all unprocessed files, oldest first."""
    catch_up.catch_up(
        _create_landings(spark, args),
        warehouse=ParquetStore(spark, args.warehouse),
        target=_create_staging_store(spark, args, args.results),
        staging=_create_staging_store(spark, args, args.stage_in or args.warehouse),
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_seconds),
    )


def _repair_rejects(spark: SparkSession, args: Namespace) -> None:
    """Repair rejected lines that have only formatting errors and stage them exactly once."""
    for log in LOGS:
        mending.reload_rejects(ParquetStore(spark, args.warehouse), log, args.stamp)


def _erase_users(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete users from staging, the result tables and their earlier versions."""
    users = spark.read.parquet(args.users)
    erasure.erase_users(ParquetStore(spark, args.warehouse), users, args.stamp)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stage each new CSV file in the landing folders exactly once."""
    job = build_ingest_job(
        _create_landings(spark, args), ParquetStore(spark, args.warehouse)
    )
    _run_stream(job, args.every)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a result from the live feeds."""
    build_job, logs = _STREAM_JOBS[args.name]
    feeds = [Feed(log, Folder(spark, args.feeds) / log.feed.name) for log in logs]
    _run_stream(build_job(*feeds, Folder(spark, args.out)), args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and write its result to a new Parquet folder."""
    catalog.named_queries()[args.name](spark, args.data).write.parquet(args.out)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        option_names = options.split()
        if any(_OPTIONS[option].get("metavar") == "STORE" for option in option_names):
            option_names += ["--driver", "--connections", "--recreate"]
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "ingest", _ingest, "--views --trans --staging --rejects --stamp --strict"
    )
    add_command("process", _process, "--staging --results --stamp")
    add_command(
        "nightly",
        _nightly,
        "--views --trans --staging --rejects --results --stamp --strict",
    )
    add_command("export", _export, "--staging --out --stamp")
    add_command(
        "catch-up",
        _catch_up,
        "--views --trans --warehouse --stage-in --results --retries --retry-seconds",
    )
    add_command("mend", _repair_rejects, "--warehouse --stamp")
    add_command("erase", _erase_users, "--warehouse --users --stamp")
    add_command("watch", _watch, "--views --trans --warehouse --every")
    add_command("stream", _stream, "--feeds --out --every").add_argument(
        "name", choices=_STREAM_JOBS
    )
    add_command("query", _query, "--data --out").add_argument(
        "name",
        choices=catalog.named_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch folders."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        queries = catalog.named_queries()
        print("\n".join(f"{name:35}{query.__doc__}" for name, query in queries.items()))
        return
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_or_create_session(f"shoptrail {args.command}")
    with scratch.cleaned_up():
        args.run(spark, args)
