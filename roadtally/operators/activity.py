"""Vehicle and driver activity over time.

No window here spans all rows of a vehicle or a driver. Either the partition key includes a time slot,
or the rows are pre-aggregated per time slot, so the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.assignment import has_known_driver, is_unassigned
from roadtally.functions.units import MS_PER_HOUR, hours
from roadtally.operators.graph import find_connected_components
from roadtally.operators.intervals import (
    split_by_day_and_slot,
    find_overlapping_pairs,
    gap_before,
    uncovered_length,
)
from roadtally.operators.periods import Period
from roadtally.operators.skew import lookup_join, with_group_totals
from roadtally.operators.trips import filter_trips_with_start
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize

# Short enough to split a skewed driver id, and long enough that few trips cross into the next slot.
_SLOT_MS = 6 * MS_PER_HOUR


def find_idle_vehicles(
    trips: DataFrame, members: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the group members with no trips in `period`, and the days since their last trip."""
    last_trip_dates = (
        trips.filter(F.col("start_ms") < period.stop_ms(rules.zone))
        .groupBy("vehicle_id")
        .agg(
            localtime.local_date(F.max("start_ms"), rules.zone).alias("last_trip_date")
        )
    )
    return (
        members.join(last_trip_dates, "vehicle_id", "left")
        .filter(
            F.isnull("last_trip_date") | (F.col("last_trip_date") < period.first_day)
        )
        .select(
            "vehicle_id",
            "group_name",
            "last_trip_date",
            F.datediff(F.lit(period.last_day), "last_trip_date").alias("idle_days"),
        )
    )


def sessionize_shifts(
    trips: DataFrame, max_gap_ms: int = 2 * MS_PER_HOUR, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each vehicle's trips into shifts, splitting on gaps longer than `max_gap_ms`.

    Trips that start in the same slot of that length always share a shift, so they are pre-aggregated
    before the shuffle. With the default gap, that leaves at most 12 rows to sort per vehicle and day.
    """
    slots = (
        trips.filter(F.col("end_ms") >= F.col("start_ms"))
        .groupBy("vehicle_id", F.floor(F.col("start_ms") / max(max_gap_ms, 1)))
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.count("*").alias("trips"),
            F.count_if(is_unassigned(rules)).alias("unassigned"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("start_ms")
    return (
        slots.withColumn("after_pause", gap_before(["vehicle_id"]) > max_gap_ms)
        .withColumn("shift", F.count_if("after_pause").over(vehicle_window))
        .groupBy("vehicle_id", "shift")
        .agg(
            F.min("start_ms").alias("shift_start_ms"),
            F.max("end_ms").alias("shift_end_ms"),
            F.sum("trips").alias("total_trips"),
            F.sum("unassigned").alias("unassigned_trips"),
        )
        .drop("shift")
    )


def _find_adjacent_slot_candidates(trip_starts: DataFrame) -> DataFrame:
    """For each slot that needs a driver, return the vehicle's nearest candidates in earlier and later slots."""
    slots = trip_starts.groupBy("vehicle_id", "slot").agg(
        F.bool_or("needs_driver").alias("is_needed"),
        F.min("candidate").alias("earliest"),
        F.max("candidate").alias("latest"),
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    prev_candidate = F.last("latest", ignorenulls=True).over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_candidate = F.expr("lead(earliest) IGNORE NULLS").over(vehicle_window)
    return (
        slots.withColumn(
            "outside", F.array_compact(F.array(prev_candidate, next_candidate))
        )
        .filter("is_needed")
        .select("vehicle_id", "slot", F.explode("outside").alias("candidate"))
        .withColumn("start_ms", F.col("candidate.start_ms"))
    )


def suggest_drivers(
    trips: DataFrame, tolerance_ms: int = 12 * MS_PER_HOUR, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each unassigned trip, suggest the driver of the same vehicle's nearest trip within `tolerance_ms`.

    Ties are broken by earliest start, then lowest driver id. Trips are partitioned by vehicle and hour,
    and each hour with an unassigned trip also receives the nearest candidate before and after it. A
    single sort per partition then finds both neighbors of a trip without a self-join.
    """
    start_ms = F.col("start_ms")
    trip_starts = materialize(
        filter_trips_with_start(trips)
        .groupBy("start_ms", "vehicle_id")
        .agg(
            F.bool_or(is_unassigned(rules)).alias("needs_driver"),
            F.min(
                F.when(has_known_driver(rules), F.struct("start_ms", "driver_id"))
            ).alias("candidate"),
        )
        .withColumn("slot", F.floor(start_ms / MS_PER_HOUR))
    )

    def abs_gap_ms(candidate_column: str) -> Column:
        return F.abs(F.col(f"{candidate_column}.start_ms") - start_ms)

    slot_window = Window.partitionBy("slot", "vehicle_id").orderBy("start_ms")
    neighbor_columns = {
        "before": F.last("candidate", ignorenulls=True).over(
            slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "after": F.expr("lead(candidate) IGNORE NULLS").over(slot_window),
    }
    next_if_closer = F.when(abs_gap_ms("after") < abs_gap_ms("before"), F.col("after"))
    return (
        trip_starts.unionByName(
            _find_adjacent_slot_candidates(trip_starts), allowMissingColumns=True
        )
        .withColumns(neighbor_columns)
        .filter("needs_driver")
        .withColumn("nearest", F.coalesce(next_if_closer, "before", "after"))
        .withColumn(
            "nearest", F.when(abs_gap_ms("nearest") <= tolerance_ms, F.col("nearest"))
        )
        .select(
            "vehicle_id",
            "start_ms",
            F.col("nearest.driver_id").alias("suggested_driver_id"),
            (F.col("nearest.start_ms") - start_ms).alias("gap_ms"),
        )
    )


def _get_known_driver_spans(trips: DataFrame, *keys: str, rules: Rules) -> DataFrame:
    """Return the longest trip span for each known driver, `keys` and start time."""
    return (
        trips.filter(has_known_driver(rules) & (F.col("end_ms") > F.col("start_ms")))
        .groupBy("driver_id", *keys, "start_ms")
        .agg(F.max("end_ms").alias("end_ms"))
    )


def daily_driving_time(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum driving time per driver and local day. Trips are split at midnight; overlaps count once."""
    return (
        split_by_day_and_slot(
            _get_known_driver_spans(trips, rules=rules),
            "drive_date",
            rules.zone,
            _SLOT_MS,
        )
        .withColumn("added_ms", uncovered_length(["slot", "driver_id"]))
        .groupBy("driver_id", "drive_date")
        .agg(F.sum("added_ms").alias("drive_ms"))
        .withColumn("drive_hours", hours(F.col("drive_ms")))
    )


def _explode_to_slots(spans: DataFrame) -> DataFrame:
    """Explode each span to its start `slot` and each later slot it covers in which its driver starts a trip.

    Copies in later slots are flagged as `carried`. Skipping the other slots bounds the fan-out: a span
    with an end far in the future costs no more than one that ends at the driver's last trip.
    """
    first_slot, last_slot = (
        F.expr(f"{time_expr} div {_SLOT_MS}")
        for time_expr in ("start_ms", "(end_ms - 1)")
    )
    slotted_spans = spans.withColumns({"slot": first_slot, "carried": F.lit(False)})
    driver_slots = slotted_spans.groupBy("driver_id").agg(
        F.collect_set("slot").alias("slots")
    )
    later_slot = F.explode(
        F.filter("slots", lambda slot: (slot > first_slot) & (slot <= last_slot))
    )
    carried_spans = lookup_join(
        spans.filter(last_slot > first_slot), driver_slots, "driver_id"
    ).select(*spans.columns, later_slot, F.lit(True))
    return slotted_spans.union(carried_spans)


def find_double_bookings(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find pairs of overlapping trips with the same driver on different vehicles, lower vehicle id first.

    Each pair is emitted only once, in the time slot of its later start.
    """
    spans = _explode_to_slots(
        materialize(_get_known_driver_spans(trips, "vehicle_id", rules=rules))
    )
    trip_a = F.least("earlier", "later")
    trip_b = F.greatest("earlier", "later")
    return find_overlapping_pairs(spans, ["slot", "driver_id"], "vehicle_id").select(
        "driver_id",
        trip_a["vehicle_id"].alias("vehicle_a"),
        trip_a["start_ms"].alias("start_a_ms"),
        trip_b["vehicle_id"].alias("vehicle_b"),
        trip_b["start_ms"].alias("start_b_ms"),
        (F.least("earlier.end_ms", "later.end_ms") - F.col("later.start_ms")).alias(
            "overlap_ms"
        ),
    )


def find_driver_pools(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each vehicle to a pool: the connected component of vehicles linked by shared drivers.

    A driver's vehicles are each linked to the one with the lowest id (the anchor) rather than pairwise,
    so the edge count never exceeds the number of distinct vehicle-driver pairs.
    """
    driver_id = F.when(has_known_driver(rules), F.col("driver_id")).alias("driver_id")
    vehicle_drivers = materialize(trips.select("vehicle_id", driver_id).distinct())
    edges = with_group_totals(
        vehicle_drivers.dropna(),
        "driver_id",
        "vehicle_id",
        anchor=(F.min, "vehicle_id"),
    )
    components = find_connected_components(edges.select("vehicle_id", "anchor"))

    driver_anchors = (
        vehicle_drivers.dropna()
        .groupBy("driver_id")
        .agg(F.min("vehicle_id").alias("vehicle_id"))
    )
    vehicles = (
        driver_anchors.unionByName(
            vehicle_drivers.select("vehicle_id"), allowMissingColumns=True
        )
        .groupBy("vehicle_id")
        .agg(F.count("driver_id").alias("anchored_drivers"))
        .join(components.withColumnRenamed("node", "vehicle_id"), "vehicle_id", "left")
        .withColumn("pool_id", F.coalesce("root", "vehicle_id"))
    )
    return with_group_totals(
        vehicles,
        "pool_id",
        "vehicle_id",
        pool_vehicles=(F.sum, F.lit(1)),
        pool_drivers=(F.sum, "anchored_drivers"),
    ).select("vehicle_id", "pool_id", "pool_vehicles", "pool_drivers")
