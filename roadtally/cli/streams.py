"""The `stream` command: run a streaming job on the currently available files, or continuously."""

import argparse
from collections.abc import Sequence

from pyspark.sql.streaming import DataStreamWriter

from roadtally.cli.options import (
    TABLES_HELP,
    Commands,
    UsageError,
    add_dispatch_command,
    add_rule_options,
    rules_from_args,
)
from roadtally.operators.groups import get_group_members
from roadtally.rules import Rules
from roadtally.session import build_session
from roadtally.sources.tables import Tables
from roadtally.streaming.files import (
    ResponseStreams,
    TableStreams,
    run_available_now,
    run_continuously,
)
from roadtally.streaming.responses import FetchHealth, RunningAssignment
from roadtally.streaming.scorecards import LiveScorecard, WeekFinalizer
from roadtally.streaming.trips import CurrentTrips, UnassignedAlerts
from roadtally.streaming.vehicles import GroupChangeTracker

Writers = Sequence[DataStreamWriter]


def _scorecard(args: argparse.Namespace, incoming: Tables, rules: Rules) -> Writers:
    """Incrementally update the weekly scorecards from fleet_trips and tag_scores."""
    tables = Tables(incoming.spark, args.tables)
    job = LiveScorecard(tables.vehicles, tables.tags, args.out, rules)
    return [job.writer(incoming.trips, incoming.scores)]


def _week_close(args: argparse.Namespace, incoming: Tables, rules: Rules) -> Writers:
    """Publish each week's assignment metrics once after its grace period, and quarantine late fleet_trips."""
    tables = Tables(incoming.spark, args.tables)
    members_df = get_group_members(tables.vehicles, tables.tags, rules)
    return [
        WeekFinalizer(
            members_df, args.out, args.days_of_grace, args.disorder, rules
        ).writer(incoming.trips)
    ]


def _group_moves(args: argparse.Namespace, incoming: Tables, rules: Rules) -> Writers:
    """Emit an event when a vehicle joins, leaves or changes a group in vehicle_snapshots."""
    job = GroupChangeTracker(Tables(incoming.spark, args.tables).tags, args.out, rules)
    return [job.writer(incoming.snapshots)]


def _current_trips(args: argparse.Namespace, incoming: Tables, rules: Rules) -> Writers:
    """Maintain the latest version of each trip from fleet_trips."""
    return [CurrentTrips(incoming.spark, args.out, rules).writer(incoming.trips)]


def _unassigned_alerts(
    args: argparse.Namespace, incoming: Tables, rules: Rules
) -> Writers:
    """Emit an alert on a vehicle's third unassigned trip of the day in fleet_trips."""
    return [
        UnassignedAlerts(incoming.spark, args.out, rules=rules).writer(incoming.trips)
    ]


def _running_assignment(
    args: argparse.Namespace, incoming: Tables, rules: Rules
) -> Writers:
    """Count trips per vehicle and requested period from trip_pages."""
    return [
        RunningAssignment(incoming.spark, args.out, rules).writer(incoming.trip_pages)
    ]


def _fetch_health(args: argparse.Namespace, incoming: Tables, rules: Rules) -> Writers:
    """Monitor failures, retries and throttling per endpoint from list_pages and trip_pages."""
    job = FetchHealth(incoming.spark, args.out)
    return [job.writer(incoming.list_pages, incoming.trip_pages)]


_JOBS_WITH_GROUPS = {
    "scorecard": _scorecard,
    "week-close": _week_close,
    "group-moves": _group_moves,
}
_RESPONSE_JOBS = {
    "running-assignment": _running_assignment,
    "fetch-health": _fetch_health,
}
JOBS = {
    **_JOBS_WITH_GROUPS,
    "current-trips": _current_trips,
    "unassigned-alerts": _unassigned_alerts,
    **_RESPONSE_JOBS,
}


def add_commands(subparsers: Commands) -> None:
    parser = add_dispatch_command(
        subparsers, "stream", "keep a table current as files arrive", JOBS
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--incoming",
        metavar="DIR",
        help="Parquet files arrive here, in a folder per table",
    )
    source_group.add_argument(
        "--landing",
        metavar="DIR",
        help="the publishing commands land raw responses here",
    )
    parser.add_argument(
        "--tables", metavar="DIR", help=f"{TABLES_HELP}, for jobs that need the groups"
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        required=True,
        help="for the job's tables and its progress",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; default: catch up and stop",
    )
    parser.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="files per batch; default: all new ones",
    )
    parser.add_argument(
        "--days-of-grace", type=int, default=1, metavar="N", help="for week-close"
    )
    parser.add_argument(
        "--disorder",
        default="0 seconds",
        metavar="INTERVAL",
        help="for week-close: how far files may lag",
    )
    add_rule_options(parser)
    parser.set_defaults(run=_run)


def _run(args: argparse.Namespace) -> None:
    if args.name in _JOBS_WITH_GROUPS and not args.tables:
        raise UsageError(f"{args.name} needs --tables")
    if args.landing and args.name not in _RESPONSE_JOBS:
        raise UsageError(f"only {' and '.join(_RESPONSE_JOBS)} can follow a landing")
    rules = rules_from_args(args)
    source_cls = ResponseStreams if args.landing else TableStreams
    incoming = source_cls(
        build_session(), args.landing or args.incoming, args.max_files
    )
    writers = JOBS[args.name](args, incoming, rules)
    if args.every:
        run_continuously(*writers, every=args.every)
    else:
        run_available_now(*writers)
