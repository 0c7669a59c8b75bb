"""Driver assignment ratios (the share of trips that have a driver) at each reporting level.

Trips are aggregated per vehicle before any join. The counts are combined map-side, so even a skewed
vehicle id with a third of all trips enters the join as only a few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.assignment import (
    has_known_driver,
    is_assigned,
    is_unassigned,
    trip_count_rollup_aggs,
    trip_count_aggs,
)
from roadtally.functions.units import MS_PER_HOUR
from roadtally.operators.groups import Groups
from roadtally.operators.skew import lookup_join, top_n_per_group
from roadtally.operators.trips import (
    TRIP_COLUMNS,
    TRIP_VALUE_COLUMNS,
    deduplicate_trips,
    filter_trips_with_start,
    with_week_start,
)
from roadtally.rules import DEFAULT_RULES, Rules

_DRILLDOWN_LEVELS = ["vehicle", "tag", "group", "fleet"]


def count_by_vehicle(
    trips: DataFrame, *by: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count assigned and total trips per vehicle and any additional trip columns in `by`."""
    return trips.groupBy("vehicle_id", *by).agg(*trip_count_aggs(rules))


def roll_up(counts: DataFrame, vehicles: DataFrame, *by: str) -> DataFrame:
    """Sum per-vehicle counts by columns of either table. Vehicles not in `vehicles` are dropped."""
    return (
        counts.join(vehicles, "vehicle_id").groupBy(*by).agg(*trip_count_rollup_aggs())
    )


def count_by_group(
    trips: DataFrame, members: DataFrame, *by: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts and ratio per group name and `by` columns. Groups that share a name are combined."""
    return roll_up(
        count_by_vehicle(trips, *by, rules=rules), members, *by, "group_name"
    )


def count_by_group_and_week(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts and ratio per local week and group name."""
    return count_by_group(
        with_week_start(trips, rules), members, "week_start", rules=rules
    )


def count_by_group_and_hour(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts and ratio per group name, local weekday (Monday is 1) and local hour."""
    time_columns = {
        "day_of_week": F.weekday(localtime.local_date("start_ms", rules.zone)) + 1,
        "hour_of_day": localtime.local_hour("start_ms", rules.zone),
    }
    counts = count_by_vehicle(
        filter_trips_with_start(trips).withColumns(time_columns),
        *time_columns,
        rules=rules,
    )
    return roll_up(counts, members, "group_name", *time_columns)


def trip_details(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every trip row of the group members, with its group, week and `assigned` flag."""
    return lookup_join(
        trips.select("vehicle_id", "start_ms", "end_ms", "driver_id"),
        members.select("vehicle_id", "tag_id", "group_id", "group_name"),
        "vehicle_id",
    ).withColumns(
        {
            "assigned": is_assigned(rules).cast("int"),
            "week_start": localtime.local_week("start_ms", rules.zone),
        }
    )


def drilldown(
    trips: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly counts per vehicle with subtotals per tag, per group and for the fleet.

    `vehicles` is the result of `Groups.label`. Vehicles missing from it count as ungrouped.
    """
    rollup_columns = ["week_start", "group_name", "tag_id", "vehicle_id"]
    level_index = F.bit_count(F.grouping_id())
    return (
        count_by_vehicle(with_week_start(trips, rules), "week_start", rules=rules)
        .join(vehicles, "vehicle_id", "left")
        .fillna({"group_name": rules.ungrouped_label})
        .groupingSets(
            [rollup_columns[:length] for length in range(1, len(rollup_columns) + 1)],
            *rollup_columns,
        )
        .agg(
            F.get(F.lit(_DRILLDOWN_LEVELS), level_index).alias("level"),
            *trip_count_rollup_aggs(),
        )
        .select(
            "week_start",
            "level",
            *rollup_columns[1:],
            "assigned_trips",
            "total_trips",
            "assigned_ratio",
        )
    )


def most_unassigned(
    trips: DataFrame, members: DataFrame, limit: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top `limit` vehicles by unassigned trips per week and group name, breaking ties by lowest id."""
    unassigned_counts = (
        with_week_start(trips, rules)
        .groupBy("vehicle_id", "week_start")
        .agg(
            F.count_if(is_unassigned(rules)).alias("unassigned_trips"),
            F.count("*").alias("total_trips"),
        )
        .filter(F.col("unassigned_trips") > 0)
        .join(members, "vehicle_id")
    )
    partition_keys = ["week_start", "group_name"]
    ranked = top_n_per_group(
        unassigned_counts,
        partition_keys,
        [F.desc("unassigned_trips"), "vehicle_id"],
        limit,
    )
    return ranked.select(
        *partition_keys, "place", "vehicle_id", "unassigned_trips", "total_trips"
    )


def vehicle_trend(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each vehicle's weekly ratio, week-over-week change in points and rolling four-week ratio.

    The window frames are day ranges, not row offsets, so an older week never replaces one without trips.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day_number")

    def ratio_over_weeks(start_offset: int, end_offset: int) -> Column:
        frame = vehicle_window.rangeBetween(7 * start_offset, 7 * end_offset)
        return F.sum("assigned_trips").over(frame) / F.sum("total_trips").over(frame)

    current_ratio = F.col("assigned_trips") / F.col("total_trips")
    return (
        count_by_vehicle(with_week_start(trips, rules), "week_start", rules=rules)
        .withColumn("day_number", F.unix_date("week_start"))
        .withColumns(
            {
                "assigned_ratio": current_ratio,
                "change_points": 100 * current_ratio - 100 * ratio_over_weeks(-1, -1),
                "four_week_ratio": ratio_over_weeks(-3, 0),
            }
        )
        .drop("day_number")
    )


def decompose_ratio_change(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each group's week-over-week ratio change, in percentage points, into rate and mix effects.

    `habit_points` is the rate effect: the change for vehicles active in both weeks, weighted by this
    week's trips. `mix_points` is the remainder, caused by shifts in trip volume between vehicles.
    Both, and `change_points`, are null after a calendar week without trips.
    """
    group_window = Window.partitionBy("group_name").orderBy(F.unix_date("week_start"))
    prev_week_ratio = F.max("assigned_ratio").over(group_window.rangeBetween(-7, -7))
    weighted_change = F.sum(
        F.coalesce("change_points", F.lit(0.0)) * F.col("total_trips")
    )
    return (
        vehicle_trend(trips, rules)
        .join(members, "vehicle_id")
        .groupBy("week_start", "group_name")
        .agg(
            *trip_count_rollup_aggs(),
            (weighted_change / F.sum("total_trips")).alias("habit"),
        )
        .withColumn("change_points", 100 * (F.col("assigned_ratio") - prev_week_ratio))
        .withColumn(
            "habit_points", F.when(F.isnotnull("change_points"), F.col("habit"))
        )
        .withColumn("mix_points", F.col("change_points") - F.col("habit"))
        .drop("habit")
    )


def count_by_group_as_of_trip(
    trips: DataFrame, history: DataFrame, groups: Groups, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly counts, attributing each trip to its vehicle's group as of the trip start.

    `history` has one row per placement change (SCD Type 2), so the point-in-time join compares a trip
    with its vehicle's few changes rather than with every snapshot of the vehicle list.
    """
    membership_history = groups.attach(history, "parent_tag_id").select(
        "vehicle_id", "group_name", "valid_from", "valid_to"
    )
    start_ts = localtime.to_timestamp("start_ms")
    is_valid_at_start = (start_ts >= F.col("valid_from")) & (
        F.isnull("valid_to") | (start_ts < F.col("valid_to"))
    )
    facts = filter_trips_with_start(trips).select("vehicle_id", "start_ms", "driver_id")
    return (
        lookup_join(facts, membership_history, "vehicle_id")
        .filter(is_valid_at_start)
        .groupBy(
            localtime.local_week("start_ms", rules.zone).alias("week_start"),
            "group_name",
        )
        .agg(*trip_count_aggs(rules))
        .withColumn("assigned_ratio", F.col("assigned_trips") / F.col("total_trips"))
    )


def compare_assignment_rules(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each group's ratio as published, with known drivers only, and with known drivers after deduplication."""
    latest_trips = deduplicate_trips(
        trips.select(*TRIP_COLUMNS),
        F.count("*").alias("rows"),
        F.count_if(is_assigned(rules)).alias("assigned_rows"),
        F.count_if(has_known_driver(rules)).alias("known_rows"),
    )
    counts = latest_trips.groupBy("vehicle_id").agg(
        *(F.sum(name).alias(name) for name in ("rows", "assigned_rows", "known_rows")),
        F.count("*").alias("versions"),
        F.count_if(has_known_driver(rules)).alias("known_versions"),
    )
    return (
        counts.join(members, "vehicle_id")
        .groupBy("group_name")
        .agg(
            F.sum("rows").alias("trip_rows"),
            (F.sum("assigned_rows") / F.sum("rows")).alias("published_ratio"),
            (F.sum("known_rows") / F.sum("rows")).alias("strict_ratio"),
            F.sum("versions").alias("trips"),
            (F.sum("known_versions") / F.sum("versions")).alias("current_ratio"),
        )
    )


def summarize_corrections(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the changes between the first and latest version of each trip, per week and group name.

    `corrected` counts the `trips` with any changed value. `added`, `removed` and `replaced` count changes
    of known driver, and `hours_to_add` is the mean time between the two versions where one was added.
    """
    first_version = F.min(F.struct("landed_at", *TRIP_VALUE_COLUMNS)).alias("first")
    had_driver = has_known_driver(rules, "first.driver_id")
    has_driver = has_known_driver(rules)
    is_driver_added = has_driver & ~had_driver
    delay_ms = localtime.to_ms(F.col("landed_at")) - localtime.to_ms(
        F.col("first.landed_at")
    )
    count_aggs = {
        "trips": F.count("*"),
        "corrected": F.count_if(
            F.struct(*TRIP_VALUE_COLUMNS) != F.col("first").dropFields("landed_at")
        ),
        "added": F.count_if(is_driver_added),
        "removed": F.count_if(had_driver & ~has_driver),
        "replaced": F.count_if(
            had_driver & has_driver & (F.col("driver_id") != F.col("first.driver_id"))
        ),
    }
    return (
        with_week_start(
            deduplicate_trips(trips.select(*TRIP_COLUMNS), first_version), rules
        )
        .groupBy("vehicle_id", "week_start")
        .agg(
            *(agg.alias(name) for name, agg in count_aggs.items()),
            F.sum(F.when(is_driver_added, delay_ms / MS_PER_HOUR)).alias(
                "hours_waited"
            ),
        )
        .join(members, "vehicle_id")
        .groupBy("week_start", "group_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.try_divide(F.sum("hours_waited"), F.sum("added")).alias("hours_to_add"),
        )
    )
