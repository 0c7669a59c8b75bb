"""Parse raw per-vehicle responses into typed trips and track the status of their requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions import responses
from roadtally.operators.periods import Period
from roadtally.operators.skew import max_row_per_key
from roadtally.operators.trips import TRIP_COLUMNS
from roadtally.rules import DEFAULT_RULES, Rules

TRIPS_ENDPOINT = "trips"
REQUEST_KEY = ["vehicle_id", "period_start_ms", "period_end_ms"]

# One schema for all vehicles: missing fields are null and extra fields are ignored.
_TRIP_TYPE = (
    "STRUCT<startMs: BIGINT, endMs: BIGINT, driverId: STRING, distanceMeters: BIGINT>"
)


def parse_trip_entries() -> Column:
    """Parse the array of trips from the response body, keeping the API's field names."""
    return responses.parse_typed_entries(TRIPS_ENDPOINT, _TRIP_TYPE)


def _flatten_trips(responses_df: DataFrame, entries: Column | str) -> DataFrame:
    exploded_df = responses_df.select(
        "request_id",
        "vehicle_id",
        "fetched_at",
        F.posexplode(entries).alias("index", "trip"),
    )
    return exploded_df.select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        "vehicle_id",
        F.col("trip.startMs").alias("start_ms"),
        F.col("trip.endMs").alias("end_ms"),
        F.col("trip.driverId").alias("driver_id"),
        F.col("trip.distanceMeters").alias("distance_meters"),
        F.col("fetched_at").alias("landed_at"),
    )


def parse_attempts(trip_pages: DataFrame) -> DataFrame:
    """Add an `error` column, and replace the body of each successful response with typed `entries`."""
    is_success = F.isnull("error")
    return trip_pages.withColumn("error", responses.response_error()).withColumns(
        {
            "entries": F.when(is_success, parse_trip_entries()),
            "body": F.when(~is_success, F.col("body")),
        }
    )


def get_first_successful_trips(attempts_df: DataFrame) -> DataFrame:
    """Return the trips from each request's first successful attempt, with the requested vehicle ID.

    Expects the output of `parse_attempts`.
    """
    candidates_df = attempts_df.select(
        "request_id",
        F.isnull("error").alias("is_good"),
        (-F.col("attempt")).alias("earliness"),
        "vehicle_id",
        "fetched_at",
        "entries",
    )
    return _flatten_trips(
        max_row_per_key(candidates_df, ["request_id"], ["is_good", "earliness"]),
        "entries",
    )


def parse_trip_deliveries(trip_pages: DataFrame) -> DataFrame:
    """Return one row per trip in each successful response, using the trip table's schema."""
    return _flatten_trips(
        trip_pages.filter(responses.is_good()), parse_trip_entries()
    ).select(*TRIP_COLUMNS)


def get_request_outcomes(trip_pages: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Return one row per request: `ok` with its first successful attempt, or `skipped` with its last error."""
    is_success = F.isnull("error")
    attempts_df = (
        trip_pages.filter(F.col("attempt").between(1, max_attempts))
        .select(
            "request_id",
            "vehicle_id",
            "attempt",
            responses.response_error().alias("error"),
            responses.entry_count(TRIPS_ENDPOINT).alias("trips"),
        )
        .withColumn("is_ok", is_success)
        .withColumn(
            "precedence",
            F.when(is_success, -F.col("attempt")).otherwise(F.col("attempt")),
        )
    )
    return max_row_per_key(attempts_df, ["request_id"], ["is_ok", "precedence"]).select(
        "request_id",
        "vehicle_id",
        "attempt",
        F.when(is_success, "ok").otherwise("skipped").alias("outcome"),
        "error",
        F.when(is_success, F.col("trips")).alias("trips"),
    )


def find_pending_requests(
    vehicles: DataFrame,
    periods: Sequence[Period],
    trip_pages: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per vehicle and period with no successful response, including `failed_attempts`."""
    period_bounds = [
        F.struct(
            period.start_ms(rules.zone).alias("period_start_ms"),
            period.end_ms(rules.zone).alias("period_end_ms"),
        )
        for period in periods
    ]
    request_status_df = (
        trip_pages.select(
            *REQUEST_KEY, "request_id", "attempt", responses.is_good().alias("good")
        )
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(F.bool_or("good").alias("answered"), F.count("*").alias("failed_attempts"))
    )
    return (
        vehicles.select("*", F.inline(F.array(*period_bounds)))
        .join(request_status_df, REQUEST_KEY, "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .fillna(0, ["failed_attempts"])
        .drop("answered")
    )
