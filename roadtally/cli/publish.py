"""The `weekly`, `range`, `backfill` and `queue` commands: publish each period's scorecard idempotently."""

import argparse
import os
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from roadtally.cli.options import (
    TABLES_HELP,
    Commands,
    UsageError,
    add_rule_options,
    rules_from_args,
)
from roadtally.operators.periods import Period
from roadtally.plans.extract import extract
from roadtally.plans.ingest import PageLoader, page_scorecard_schema
from roadtally.plans.loads import Loader, journal_table
from roadtally.plans.scorecard import scorecard_schema
from roadtally.session import build_session
from roadtally.sinks.jdbc import JdbcTarget
from roadtally.sinks.targets import ParquetTarget, Target
from roadtally.sources import lists
from roadtally.sources.landing import LandingZone
from roadtally.sources.service import ApiClient, FetchPolicy, HttpTransport
from roadtally.sources.tables import Tables
from roadtally.sources.trip_responses import TRIPS_ENDPOINT

# Read secrets from environment variables so they never appear in the process list.
TOKEN_VARIABLE = "ROADTALLY_API_TOKEN"
LOGIN_VARIABLES = {"user": "ROADTALLY_DB_USER", "password": "ROADTALLY_DB_PASSWORD"}

_ENDPOINTS = (lists.TAGS, lists.VEHICLES, lists.SCORES, TRIPS_ENDPOINT)


def add_commands(subparsers: Commands) -> None:
    weekly_parser = subparsers.add_parser(
        "weekly", help="publish the last complete week"
    )
    weekly_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC instant; default: now"
    )
    _add_source_options(weekly_parser)
    weekly_parser.set_defaults(run=_run_weekly)

    range_parser = subparsers.add_parser(
        "range", help="publish a range of days as one period"
    )
    range_parser.add_argument(
        "numbers", type=int, nargs=6, metavar="N", help="day month year, twice"
    )
    _add_source_options(range_parser)
    range_parser.set_defaults(run=_run_range)

    backfill_parser = subparsers.add_parser(
        "backfill", help="publish the missing weeks between two days"
    )
    backfill_parser.add_argument(
        "days", type=date.fromisoformat, nargs=2, metavar="YYYY-MM-DD"
    )
    _add_source_options(backfill_parser)
    backfill_parser.set_defaults(run=_run_backfill)

    queue_parser = subparsers.add_parser(
        "queue", help="publish every pending run of the table report_runs"
    )
    queue_parser.add_argument(
        "--tables", metavar="DIR", required=True, help=TABLES_HELP
    )
    audit_group = queue_parser.add_mutually_exclusive_group(required=True)
    audit_group.add_argument("--rejected", metavar="DIR", help="table for refused runs")
    audit_group.add_argument(
        "--journal",
        metavar="DIR",
        help="table for the outcome and row counts of every run",
    )
    queue_parser.set_defaults(run=_run_queue, fetch=None, tolerant=False)

    for command in (weekly_parser, range_parser, backfill_parser, queue_parser):
        _add_target_options(command)
        add_rule_options(command)


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", metavar="DIR", help=TABLES_HELP)
    source_group.add_argument(
        "--landing", metavar="DIR", help="raw responses, in a folder per period"
    )
    command.add_argument(
        "--fetch",
        nargs=len(_ENDPOINTS),
        metavar=tuple(f"{name.upper()}_URL" for name in _ENDPOINTS),
        help=f"first fetch what the landing lacks, with the token in ${TOKEN_VARIABLE}",
    )
    command.add_argument(
        "--connections",
        type=int,
        default=FetchPolicy.connections,
        help="requests to make at once",
    )
    command.add_argument(
        "--tolerant",
        action="store_true",
        help="publish despite unanswered requests, with a column skipped_vehicles",
    )


def _add_target_options(command: argparse.ArgumentParser) -> None:
    target_group = command.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--target", metavar="DIR", help="Parquet table to append to"
    )
    target_group.add_argument(
        "--jdbc", nargs=2, metavar=("URL", "TABLE"), help="SQL table to append to"
    )
    command.add_argument("--db-schema", help="schema of the SQL table")
    command.add_argument(
        "--event-table",
        metavar="TABLE",
        help="second SQL table, for every event that occurred",
    )


def _run_weekly(args: argparse.Namespace) -> None:
    as_of = args.as_of or datetime.now(timezone.utc)
    _print_rows_written(
        _load_period(args, Period.previous_week(as_of, rules_from_args(args).zone))
    )


def _run_range(args: argparse.Namespace) -> None:
    _print_rows_written(_load_period(args, Period.from_numbers(args.numbers)))


def _run_backfill(args: argparse.Namespace) -> None:
    date_range = Period(*args.days)
    if args.landing:
        _print_rows_written(
            sum(_load_responses(args, week) for week in date_range.weeks())
        )
    else:
        _print_rows_written(sum(_build_table_loader(args).backfill(date_range)))


def _run_queue(args: argparse.Namespace) -> None:
    loader = _build_table_loader(args)
    runs_df = Tables(build_session(), args.tables).report_runs
    if args.journal:
        _print_rows_written(
            loader.serve_journaled(
                runs_df, journal_table(runs_df.sparkSession, args.journal)
            )
        )
    else:
        _print_rows_written(loader.serve(runs_df, args.rejected))


def _print_rows_written(row_count: int) -> None:
    print(f"{row_count} rows written")


def _load_period(args: argparse.Namespace, period: Period) -> int:
    return (
        _load_responses(args, period)
        if args.landing
        else _build_table_loader(args).load([period])
    )


def _build_target(spark: SparkSession, args: argparse.Namespace, schema: str) -> Target:
    if args.event_table and not args.jdbc:
        raise UsageError("--event-table needs --jdbc")
    if args.target:
        return ParquetTarget(spark, args.target, schema)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    return JdbcTarget(
        spark,
        *args.jdbc,
        schema,
        args.db_schema,
        credentials,
        event_table=args.event_table,
    )


def _build_table_loader(args: argparse.Namespace) -> Loader:
    if args.fetch or args.tolerant:
        raise UsageError("--fetch and --tolerant need --landing")
    rules = rules_from_args(args)
    spark = build_session()
    target = _build_target(spark, args, scorecard_schema(rules))
    return Loader(
        Tables(spark, args.tables).fleet, target, rules=rules, log_stages=True
    )


def _build_client(args: argparse.Namespace) -> ApiClient:
    if TOKEN_VARIABLE not in os.environ:
        raise UsageError(f"--fetch needs the service's token in ${TOKEN_VARIABLE}")
    transport = HttpTransport(
        dict(zip(_ENDPOINTS, args.fetch)), os.environ[TOKEN_VARIABLE]
    )
    return ApiClient(transport, FetchPolicy(connections=args.connections))


def _load_responses(args: argparse.Namespace, period: Period) -> int:
    rules = rules_from_args(args)
    client = _build_client(args) if args.fetch else None
    spark = build_session()
    target = _build_target(
        spark,
        args,
        page_scorecard_schema(rules) if args.tolerant else scorecard_schema(rules),
    )
    period_dir = f"{args.landing}/{period.first_day}_{period.last_day}"
    landing = LandingZone(spark, period_dir)
    if (
        client
        and target.stored_days(Period(period.last_day, period.last_day)).isEmpty()
    ):
        extract(client, landing, [period], rules=rules)
    loader = PageLoader(
        landing,
        target,
        f"{period_dir}/set_aside",
        rules=rules,
        strict=not args.tolerant,
    )
    return loader.load(period)
