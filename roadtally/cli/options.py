"""Command-line options shared by multiple subcommands."""

import argparse
from collections.abc import Callable, Mapping
from zoneinfo import available_timezones

from roadtally.rules import DEFAULT_RULES, Rules

Commands = argparse._SubParsersAction

TABLES_HELP = "folder of typed Parquet tables"


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid or incompatible."""


def add_dispatch_command(
    subparsers: Commands, name: str, summary: str, handlers: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Add a subcommand that selects a handler by name. Its help lists each handler's first docstring line."""
    epilog = "\n".join(
        f"{key}\n    {handler.__doc__.splitlines()[0]}"
        for key, handler in handlers.items()
    )
    parser = subparsers.add_parser(
        name,
        help=summary,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=handlers, metavar="NAME", help="one of those listed below"
    )
    return parser


def add_rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("reporting rules")
    group.add_argument(
        "--zone", default=DEFAULT_RULES.zone, help="default: %(default)s"
    )
    group.add_argument(
        "--groups", nargs="+", metavar="NAME", default=DEFAULT_RULES.group_names
    )
    group.add_argument(
        "--events", nargs="+", metavar="NAME", default=DEFAULT_RULES.events
    )
    group.add_argument(
        "--score-type", default=DEFAULT_RULES.score_type, help="default: %(default)s"
    )
    group.add_argument(
        "--keep-eventless", action="store_true", help="report scores without any event"
    )
    group.add_argument(
        "--null-is-unassigned",
        action="store_true",
        help="a missing driver id is no driver",
    )
    group.add_argument(
        "--fixed-offset-hours",
        type=int,
        metavar="N",
        help="stamp cutoffs N hours behind UTC all year",
    )


def rules_from_args(args: argparse.Namespace) -> Rules:
    if args.zone not in available_timezones():
        raise UsageError(f"unknown time zone: {args.zone}")
    return Rules(
        zone=args.zone,
        group_names=tuple(args.groups),
        events=tuple(args.events),
        score_type=args.score_type,
        keep_eventless=args.keep_eventless,
        null_is_assigned=not args.null_is_unassigned,
        fixed_offset_hours=args.fixed_offset_hours,
    )
