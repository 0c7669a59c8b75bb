"""Parsing of a landing zone into typed tables, with access to malformed responses and unfinished scans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.sources import lists
from roadtally.sources.cursors import CursorTraversal
from roadtally.sources.landing import LandingZone
from roadtally.sources.records import union_responses
from roadtally.sources.tables import Fleet
from roadtally.sources.trip_responses import get_first_successful_trips, parse_attempts
from roadtally.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class ParsedLanding:
    """The parsed output of an extract.

    Attributes:
        fleet: Records from finished scans, and trips from each request's first successful response.
        walk: The cursor traversal of each list scan.
        trip_attempts: All trip responses, as returned by `parse_attempts`.
    """

    fleet: Fleet
    walk: CursorTraversal
    trip_attempts: DataFrame

    @classmethod
    def of(cls, landing: LandingZone) -> "ParsedLanding":
        """Parse each landed file once, materializing the results that downstream steps reuse."""

        def parse_lists() -> tuple[CursorTraversal, DataFrame, DataFrame, DataFrame]:
            traversal = CursorTraversal(landing.list_pages)
            pages = traversal.accepted_pages()
            vehicles, tags = run_concurrently(
                landing.spark,
                lambda: materialize(lists.parse_vehicles(pages)),
                lambda: materialize(lists.parse_tags(pages)),
            )
            return traversal, vehicles, tags, lists.parse_scores(pages)

        attempts, (traversal, *list_dfs) = run_concurrently(
            landing.spark,
            lambda: materialize(parse_attempts(landing.trip_pages)),
            parse_lists,
        )
        return cls(
            Fleet(get_first_successful_trips(attempts), *list_dfs), traversal, attempts
        )

    def malformed_responses(self) -> DataFrame:
        """Return the list and trip responses with HTTP status 200 whose body is not a JSON object."""
        is_malformed = F.col("error") == "malformed"
        return union_responses(
            self.walk.pages.filter(is_malformed),
            self.trip_attempts.filter(is_malformed),
        )

    def unfinished_scans(self) -> DataFrame:
        """Return the scans that did not finish, each with its resume cursor."""
        return self.walk.summary().filter(~F.col("finished"))
