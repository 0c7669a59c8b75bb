"""Date derivation, validation and deduplication for ingested trip records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.evaluation import evaluate_once
from roadtally.operators.skew import max_row_per_key, lookup_join
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sources.tables import require_columns

TRIP_KEY = ("vehicle_id", "start_ms")
TRIP_VALUE_COLUMNS = ("end_ms", "driver_id", "distance_meters")
TRIP_COLUMNS = (*TRIP_KEY, *TRIP_VALUE_COLUMNS, "landed_at")
# `start_ms` comes first because Spark sorts numbers much faster than IDs with a common prefix.
VERSION_KEY = ("start_ms", "vehicle_id")
VERSION_ORDER = ("landed_at", *TRIP_VALUE_COLUMNS)


def filter_trips_with_start(trips: DataFrame) -> DataFrame:
    """Keep the rows with a non-null `start_ms`."""
    return trips.filter(F.isnotnull("start_ms"))


def with_trip_date(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows with a start time and add its local date as `trip_date`."""
    return filter_trips_with_start(trips).withColumn(
        "trip_date", localtime.local_date("start_ms", rules.zone)
    )


def with_week_start(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows with a start time and add the Monday of its local week as `week_start`."""
    return filter_trips_with_start(trips).withColumn(
        "week_start", localtime.local_week("start_ms", rules.zone)
    )


def with_deadline(
    trips: DataFrame, grace_days: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `with_week_start`, but also add `deadline_ms` and an `on_time` flag.

    The deadline is `grace_days` after the week ends. A row is on time if it landed before then.
    """
    week_start = localtime.local_week("start_ms", rules.zone)
    deadline_ms = localtime.day_start_ms(
        F.date_add(week_start, 7 + grace_days), rules.zone
    )
    return (
        filter_trips_with_start(trips)
        .select("*", evaluate_once(week_start=week_start, deadline_ms=deadline_ms))
        .withColumn(
            "on_time", F.col("landed_at") < localtime.to_timestamp("deadline_ms")
        )
    )


def deduplicate_trips(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest record by `landed_at` for each vehicle and start time.

    Ties are broken by the value columns, preferring non-null values, so the result never depends
    on row order. `extra_aggs` are computed over all records of a trip.
    """
    return max_row_per_key(
        filter_trips_with_start(trips), VERSION_KEY, VERSION_ORDER, *extra_aggs
    )


def with_rejection_reason(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add each row's first failed validation check as `reason`, or null if the row is valid."""
    require_columns(trips, TRIP_COLUMNS)
    known_vehicles_df = vehicles.select(
        F.col("id").alias("vehicle_id"), F.lit(True).alias("is_listed")
    )
    reason = (
        F.when(F.isnull("start_ms"), "no_start")
        .when(F.isnull("end_ms"), "no_end")
        .when(F.col("end_ms") < F.col("start_ms"), "ends_before_start")
        .when(F.isnull("is_listed"), "unknown_vehicle")
    )
    joined_df = lookup_join(
        trips.select(*TRIP_COLUMNS), known_vehicles_df.distinct(), "vehicle_id", "left"
    )
    return joined_df.select(*TRIP_COLUMNS, reason.alias("reason"))


def compute_arrival_completeness(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of each week's trips that had arrived `days_of_grace` after the week ended.

    Returns one row per week and `days_of_grace` value at which new trips arrived. A trip's arrival
    time is its earliest `landed_at`.
    """
    first_seen_df = trips.groupBy(*TRIP_KEY).agg(F.min("landed_at").alias("landed_at"))
    arrival_date = localtime.local_date(localtime.to_ms(F.col("landed_at")), rules.zone)
    grace_days = F.greatest(F.datediff(arrival_date, "week_start") - 6, F.lit(0))
    week_window = Window.partitionBy("week_start")
    cumulative_trips = F.sum("trips").over(week_window.orderBy("days_of_grace"))
    return (
        with_week_start(first_seen_df, rules)
        .groupBy("week_start", grace_days.alias("days_of_grace"))
        .agg(F.count("*").alias("trips"))
        .withColumn("completeness", cumulative_trips / F.sum("trips").over(week_window))
    )
