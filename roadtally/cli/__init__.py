"""Command-line interface for the jobs and queries. Any failure exits with a non-zero status."""

import argparse
import logging
from collections.abc import Sequence

from roadtally.cli import publish, results, streams, upkeep
from roadtally.cli.options import UsageError
from roadtally.operators.periods import InvalidPeriod


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Each subcommand validates its arguments before starting Spark."""
    parser = argparse.ArgumentParser(
        "roadtally", description="Fleet safety and driver-assignment reporting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for module in (publish, upkeep, streams, results):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadtally").setLevel(logging.INFO)
    try:
        args.run(args)
    except (UsageError, InvalidPeriod) as error:
        parser.error(str(error))
