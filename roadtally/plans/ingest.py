"""Jobs that ingest raw API responses from the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.groups import Groups
from roadtally.operators.periods import Period, Periods, require_recognizable_cutoffs
from roadtally.operators.scores import is_request_for
from roadtally.plans.loads import load_once
from roadtally.plans.scorecard import scorecard_schema, scorecard_with_events
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import write_table
from roadtally.sinks.targets import Target
from roadtally.sinks.versioned import replace_table
from roadtally.sources import lists
from roadtally.sources.landing import LandingZone
from roadtally.sources.parsed import ParsedLanding
from roadtally.sources.trip_responses import get_request_outcomes
from roadtally.workspace import materialize, run_concurrently


class IncompleteExtractError(RuntimeError):
    """Raised when some requests have no successful response, so a report would undercount."""


def resolve_request_outcomes(
    trip_pages: DataFrame, skipped_path: str, strict: bool = False
) -> DataFrame:
    """Return each trip request's outcome, and write the skipped ones to a side table.

    With `strict`, a skipped request fails the job once that table has been written.
    """
    outcomes = materialize(get_request_outcomes(trip_pages))
    skipped = write_table(outcomes.filter(F.col("outcome") == "skipped"), skipped_path)
    if strict and not skipped.isEmpty():
        raise IncompleteExtractError(
            f"{skipped.count()} requests were skipped; see {skipped_path}"
        )
    return outcomes


def page_scorecard_schema(rules: Rules = DEFAULT_RULES) -> str:
    """Return the scorecard schema plus a per-group count of vehicles with no successful trip response."""
    return f"{scorecard_schema(rules)}, skipped_vehicles BIGINT"


@dataclass(frozen=True)
class PageLoader:
    """Publishes a period's scorecard directly from raw responses.

    Unusable input is recorded in side tables under `side_path`, in one directory per period end
    date: `malformed_responses`, `unfinished_scans` and `skipped_vehicles`. With `strict`, the job
    fails before publishing if a vehicle was skipped or the latest scan of a list or any of its
    slices did not finish. Otherwise the output includes the extra column in `page_scorecard_schema`.
    """

    landing: LandingZone
    target: Target
    side_path: str
    earlier_loads: DataFrame | None = None
    rules: Rules = DEFAULT_RULES
    strict: bool = False

    def load(self, period: Period) -> int:
        """Load `period` unless it is already loaded; return the number of rows written."""
        return load_once([period], self._build, self.target, self.earlier_loads)

    def _build(self, periods: Periods) -> DataFrame:
        """Build the scorecard for a single period, writing the side tables as a side effect."""
        require_recognizable_cutoffs(periods, self.rules)
        period = periods.span
        parsed = ParsedLanding.of(self.landing)
        groups = Groups(parsed.fleet.tags, self.rules)

        def write_side_table(df: DataFrame, name: str) -> DataFrame:
            return replace_table(df, f"{self.side_path}/{period.last_day}/{name}")

        scorecard, skipped, *_ = run_concurrently(
            self.landing.spark,
            lambda: scorecard_with_events(parsed.fleet, periods, self.rules, groups),
            lambda: write_side_table(
                self._unanswered(parsed, groups, period), "skipped_vehicles"
            ),
            lambda: write_side_table(
                parsed.malformed_responses(), "malformed_responses"
            ),
            lambda: write_side_table(parsed.unfinished_scans(), "unfinished_scans"),
        )
        if self.strict:
            self._require_complete(parsed.walk.requests(), skipped, period)
            return scorecard
        skipped_counts = skipped.groupBy("group_id").agg(
            F.count("*").alias("skipped_vehicles")
        )
        return scorecard.join(skipped_counts, "group_id", "left").fillna(
            0, ["skipped_vehicles"]
        )

    def _unanswered(
        self, parsed: ParsedLanding, groups: Groups, period: Period
    ) -> DataFrame:
        is_for_period = F.col("period_start_ms") == period.start_ms(self.rules.zone)
        fetched_vehicles = (
            parsed.trip_attempts.filter(is_for_period & F.isnull("error"))
            .select("vehicle_id")
            .distinct()
        )
        return groups.members(parsed.fleet.vehicles).join(
            fetched_vehicles, "vehicle_id", "left_anti"
        )

    def _require_complete(
        self, requests: DataFrame, skipped: DataFrame, period: Period
    ) -> None:
        is_required = (F.col("endpoint") != lists.SCORES) | is_request_for(
            period, self.rules
        )
        endpoints = (lists.TAGS, lists.VEHICLES, lists.SCORES)
        required = requests.filter(is_required & F.col("endpoint").isin(*endpoints))
        finished_by_endpoint = dict(
            required.groupBy("endpoint").agg(F.bool_and("finished")).collect()
        )
        errors = [
            f"no finished scan of {endpoint}"
            for endpoint in endpoints
            if not finished_by_endpoint.get(endpoint)
        ]
        if skipped_count := skipped.count():
            errors.append(f"no trips of {skipped_count} vehicles")
        if errors:
            raise IncompleteExtractError(
                f"the landing for {period} has {'; '.join(errors)}"
            )
