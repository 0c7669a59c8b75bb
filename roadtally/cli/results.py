"""The `report`, `query` and `read` commands: show a result or export it as plain Parquet for other tools."""

import argparse
from datetime import date

from pyspark.sql import DataFrame

from roadtally.cli.options import (
    TABLES_HELP,
    Commands,
    add_dispatch_command,
    add_rule_options,
    rules_from_args,
)
from roadtally.operators.periods import Period
from roadtally.plans.scorecard import report, stage_counts, with_every_event
from roadtally.queries import catalog
from roadtally.session import build_session
from roadtally.sinks.parquet import write_table
from roadtally.sinks.versioned import VersionedTable
from roadtally.sources.tables import Tables


def add_commands(subparsers: Commands) -> None:
    report_parser = subparsers.add_parser(
        "report", help="show or store a period's scorecard without publishing it"
    )
    report_parser.add_argument(
        "days", type=date.fromisoformat, nargs=2, metavar="YYYY-MM-DD"
    )
    report_parser.add_argument(
        "--tables", metavar="DIR", required=True, help=TABLES_HELP
    )
    mode_group = report_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--by-week",
        action="store_true",
        help="a scorecard for each week that it touches",
    )
    mode_group.add_argument(
        "--all-events",
        action="store_true",
        help="a column for every event that occurred",
    )
    mode_group.add_argument(
        "--stage-counts",
        action="store_true",
        help="the rows read and kept at each stage",
    )
    add_rule_options(report_parser)
    report_parser.set_defaults(run=_run_report)

    query_parser = add_dispatch_command(
        subparsers, "query", "show or store the result of a ready-made query", catalog()
    )
    query_parser.add_argument(
        "--tables", metavar="DIR", required=True, help=TABLES_HELP
    )
    query_parser.set_defaults(run=_run_query)

    read_parser = subparsers.add_parser(
        "read", help="show or store the newest version of a table that jobs update"
    )
    read_parser.add_argument("table", metavar="DIR")
    read_parser.set_defaults(run=_read)

    for parser in (report_parser, query_parser, read_parser):
        parser.add_argument(
            "--out",
            metavar="DIR",
            help="new Parquet table; default: show the first rows",
        )


def _run_report(args: argparse.Namespace) -> None:
    period = Period(*args.days)
    rules = rules_from_args(args)
    fleet = Tables(build_session(), args.tables).fleet
    if args.stage_counts:
        result_df = stage_counts(fleet, period, rules)
    elif args.all_events:
        result_df = report(fleet, [period], with_every_event(fleet, period, rules))
    else:
        result_df = report(fleet, period.weeks() if args.by_week else [period], rules)
    _write_or_show(result_df, args.out)


def _run_query(args: argparse.Namespace) -> None:
    _write_or_show(catalog()[args.name](build_session(), args.tables), args.out)


def _read(args: argparse.Namespace) -> None:
    _write_or_show(VersionedTable.open(build_session(), args.table).read(), args.out)


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        print(f"{write_table(df, out).count()} rows written")
    else:
        df.show(truncate=False)
