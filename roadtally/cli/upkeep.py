"""The `upkeep` command: run a table maintenance job. Each job returns a one-line summary."""

import argparse

from roadtally.cli.options import (
    TABLES_HELP,
    Commands,
    add_dispatch_command,
    add_rule_options,
    rules_from_args,
)
from roadtally.operators.groups import get_group_members
from roadtally.plans.load_history import migrate_cutoffs
from roadtally.plans.restatement import WeeklyAssignmentTable
from roadtally.plans.score_tables import ScoreHistory, ScoreTable
from roadtally.plans.trip_tables import TripTable, compact_trips, validate_trips
from roadtally.plans.vehicle_tables import VehicleTagHistory, VehicleTable
from roadtally.rules import Rules
from roadtally.session import build_session
from roadtally.sources import lists
from roadtally.sources.tables import Tables
from roadtally.sources.trip_responses import parse_trip_deliveries


def _validate_trips(tables: Tables, out: str, rules: Rules) -> str:
    """Split trips into valid and quarantined rows and write both to a new directory."""
    valid_df, quarantine_df = validate_trips(
        tables.trips_as_stored, tables.vehicles, out
    )
    return f"{quarantine_df.count()} rows quarantined, {valid_df.count()} accepted"


def _compact_trips(tables: Tables, out: str, rules: Rules) -> str:
    """Archive the latest version of each trip by date, overwriting the date partitions in the input."""
    return f"{compact_trips(tables.trips, out, rules).count()} trips in the archive"


def _merge_trips(tables: Tables, out: str, rules: Rules) -> str:
    """Upsert trips from trip_pages into a trip table, initialized from fleet_trips."""
    trip_table = TripTable(tables.spark, out, rules)
    if not trip_table.table.exists():
        trip_table.load(tables.trips)
    return f"{trip_table.merge(parse_trip_deliveries(tables.trip_pages))} trips new or changed"


def _merge_scores(tables: Tables, out: str, rules: Rules) -> str:
    """Upsert scores from list_pages into a score table, initialized from tag_scores."""
    score_table = ScoreTable(tables.spark, out, rules)
    if not score_table.table.exists():
        score_table.load(tables.scores)
    updates_df = lists.parse_scores(
        lists.accepted_pages(tables.list_pages, lists.SCORES)
    )
    return f"{score_table.merge(updates_df)} scores new or changed"


def _merge_vehicles(tables: Tables, out: str, rules: Rules) -> str:
    """Merge fleet_vehicles into a table of all current and retired vehicles, initialized from the snapshots."""
    vehicle_table = VehicleTable(tables.spark, out)
    if not vehicle_table.table.exists():
        vehicle_table.load(tables.snapshots)
    return f"{vehicle_table.merge(tables.vehicles)} vehicles new, changed or retired"


def _track_placements(tables: Tables, out: str, rules: Rules) -> str:
    """Apply unprocessed snapshots to the effective-dated history of each vehicle's tag and parent."""
    return f"{VehicleTagHistory(tables.spark, out).apply(tables.snapshots)} versions new or changed"


def _restate_weeks(tables: Tables, out: str, rules: Rules) -> str:
    """Load assignment metrics for new weeks as of week end, then restate all weeks with late-arriving trips."""
    members_df = get_group_members(tables.vehicles, tables.tags, rules)
    assignment_table = WeeklyAssignmentTable(tables.spark, out, rules)
    assignment_table.load(tables.trips, members_df)
    return f"{assignment_table.restate(tables.trips, members_df)} rows restated"


def _extend_score_history(tables: Tables, out: str, rules: Rules) -> str:
    """Append missing weeks to the wide-format safety event history."""
    return (
        f"{ScoreHistory(tables.spark, out, rules).append(tables.scores)} rows written"
    )


def _repair_cutoffs(tables: Tables, out: str, rules: Rules) -> str:
    """Copy loaded_rows to a new directory, correcting cutoffs to local time and removing duplicate loads."""
    return f"{migrate_cutoffs(tables.loaded_rows, out, rules).count()} rows kept"


JOBS = {
    "validate-trips": _validate_trips,
    "compact-trips": _compact_trips,
    "merge-trips": _merge_trips,
    "merge-scores": _merge_scores,
    "merge-vehicles": _merge_vehicles,
    "track-placements": _track_placements,
    "restate-weeks": _restate_weeks,
    "extend-score-history": _extend_score_history,
    "repair-cutoffs": _repair_cutoffs,
}


def add_commands(subparsers: Commands) -> None:
    parser = add_dispatch_command(
        subparsers, "upkeep", "bring a stored table up to date", JOBS
    )
    parser.add_argument("--tables", metavar="DIR", required=True, help=TABLES_HELP)
    parser.add_argument(
        "--out", metavar="DIR", required=True, help="where the job keeps its table"
    )
    add_rule_options(parser)
    parser.set_defaults(run=_run)


def _run(args: argparse.Namespace) -> None:
    rules = rules_from_args(args)
    print(JOBS[args.name](Tables(build_session(), args.tables), args.out, rules))
