"""Daily vehicle utilization and peak concurrency per group.

Trips are split at midnight and at every full hour. The sweep-line pass then runs per hourly slot,
so a skewed vehicle or a very large group is never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.units import MS_PER_HOUR
from roadtally.operators.intervals import split_by_day_and_slot, uncovered_length
from roadtally.operators.skew import lookup_join
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize

# Longer trips are treated as bad data and filtered out.
MAX_TRIP_DURATION_MS = 24 * MS_PER_HOUR

_GROUP_DAY_KEY = ["group_name", "use_date"]


def _merge_driving_intervals(
    trips: DataFrame, members: DataFrame, rules: Rules
) -> DataFrame:
    """Return each member vehicle's driving time as non-overlapping intervals, each within one `slot`."""
    start, end = F.col("start_ms"), F.col("end_ms")
    valid_trips = trips.filter(
        F.try_subtract(end, start).between(1, MAX_TRIP_DURATION_MS)
    ).select("vehicle_id", start, end)
    group_trips = lookup_join(
        valid_trips, members.select("vehicle_id", "group_name"), "vehicle_id"
    )
    return (
        split_by_day_and_slot(group_trips, "use_date", rules.zone, MS_PER_HOUR)
        .groupBy("slot", "vehicle_id", *_GROUP_DAY_KEY, start)
        .agg(F.max(end).alias("end_ms"))
        .withColumn("start_ms", end - uncovered_length(["slot", "vehicle_id"]))
        .filter(start < end)
    )


def _compute_peak_concurrency(intervals: DataFrame) -> DataFrame:
    boundary_events = F.array(
        F.struct(F.col("start_ms").alias("at_ms"), F.lit(1).alias("change")),
        F.struct(F.col("end_ms").alias("at_ms"), F.lit(-1).alias("change")),
    )
    return (
        intervals.select("slot", *_GROUP_DAY_KEY, F.inline(boundary_events))
        .groupBy("slot", *_GROUP_DAY_KEY, "at_ms")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "under_way",
            F.sum("change").over(
                Window.partitionBy("slot", *_GROUP_DAY_KEY).orderBy("at_ms")
            ),
        )
        .groupBy(*_GROUP_DAY_KEY)
        .agg(
            F.max("under_way").alias("peak_vehicles"),
            F.min_by("at_ms", F.struct(-F.col("under_way"), "at_ms")).alias(
                "peak_at_ms"
            ),
        )
    )


def compute_daily_utilization(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return listed and used vehicle counts, driving time and peak concurrency per group name and local day.

    Days without driving are omitted. A vehicle's duplicate and overlapping trips count once.
    `peak_vehicles` is the maximum number of vehicles driving at the same time, and `peak_at_ms`
    is when that maximum was first reached.
    """
    intervals = materialize(_merge_driving_intervals(trips, members, rules))
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("listed_vehicles")
    )
    daily_usage = intervals.groupBy(*_GROUP_DAY_KEY).agg(
        F.count_distinct("vehicle_id").alias("used_vehicles"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("under_way_ms"),
    )
    metric_columns = [
        "listed_vehicles",
        "used_vehicles",
        "under_way_ms",
        "peak_vehicles",
        "peak_at_ms",
    ]
    return (
        daily_usage.join(_compute_peak_concurrency(intervals), _GROUP_DAY_KEY)
        .join(group_sizes, "group_name")
        .select(*_GROUP_DAY_KEY, *metric_columns)
    )
