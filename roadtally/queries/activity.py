"""Vehicle and driver activity queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import activity
from roadtally.operators.periods import Period
from roadtally.operators.utilization import compute_daily_utilization
from roadtally.queries import sql_parts as sql
from roadtally.queries.fleet import vehicle_groups
from roadtally.queries.reports import AS_OF
from roadtally.sources.tables import Tables


def idle_vehicles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the group vehicles with no trips in the previous week, and how many days each has been idle."""
    trips = Tables(spark, data_dir).trips
    members = vehicle_groups(spark, data_dir)
    return activity.find_idle_vehicles(trips, members, Period.previous_week(as_of))


IDLE_VEHICLES_SQL = f"""
WITH {sql.MEMBERS_CTE}, {sql.DATED_TRIPS_CTE}
SELECT vehicle_id, group_name, max(trip_date) FILTER (trip_date < '2023-01-02') AS last_trip_date,
       (DATE '2023-01-08' - last_trip_date)::INT AS idle_days
FROM members LEFT JOIN dated USING (vehicle_id)
GROUP BY vehicle_id, group_name HAVING count(*) FILTER (week_start = '2023-01-02') = 0
"""


def unassigned_driver_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unassigned trip, suggest the driver of the same vehicle's nearest trip within 12 hours."""
    return activity.suggest_drivers(Tables(spark, data_dir).trips)


UNASSIGNED_DRIVER_SUGGESTIONS_SQL = f"""
SELECT t.vehicle_id, t.start_ms, c.driver_id AS suggested_driver_id, c.start_ms - t.start_ms AS gap_ms
FROM (FROM fleet_trips WHERE driver_id = '0' AND start_ms IS NOT NULL) t
LEFT JOIN (FROM fleet_trips WHERE {sql.HAS_KNOWN_DRIVER}) c
ON c.vehicle_id = t.vehicle_id AND c.start_ms BETWEEN t.start_ms - 43200000 AND t.start_ms + 43200000
QUALIFY row_number() OVER (
    PARTITION BY t.vehicle_id, t.start_ms ORDER BY abs(gap_ms), gap_ms, c.driver_id
) = 1
"""


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's trips into shifts, to distinguish fully unassigned shifts from missed sign-ins."""
    return activity.sessionize_shifts(Tables(spark, data_dir).trips)


VEHICLE_SHIFTS_SQL = """
WITH marked AS (
    SELECT *, start_ms - max(end_ms) OVER (
        PARTITION BY vehicle_id ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 7200000 AS begins
    FROM fleet_trips WHERE end_ms >= start_ms
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY vehicle_id ORDER BY start_ms) AS shift FROM marked
)
SELECT vehicle_id, min(start_ms) AS shift_start_ms, max(end_ms) AS shift_end_ms,
       count(*) AS total_trips, count(*) FILTER (driver_id = '0') AS unassigned_trips
FROM numbered GROUP BY vehicle_id, shift
"""


def driver_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignment errors: pairs of overlapping trips with the same driver on different vehicles."""
    return activity.find_double_bookings(Tables(spark, data_dir).trips)


DRIVER_DOUBLE_BOOKINGS_SQL = f"""
WITH trips AS (
    SELECT driver_id, vehicle_id, start_ms, max(end_ms) AS end_ms
    FROM fleet_trips WHERE {sql.HAS_KNOWN_DRIVER} AND end_ms > start_ms GROUP BY ALL
)
SELECT a.driver_id, a.vehicle_id AS vehicle_a, a.start_ms AS start_a_ms,
       b.vehicle_id AS vehicle_b, b.start_ms AS start_b_ms,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM trips a JOIN trips b ON a.driver_id = b.driver_id AND a.vehicle_id < b.vehicle_id
WHERE a.start_ms < b.end_ms AND b.start_ms < a.end_ms
"""


def driver_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving time per driver and local day, split at midnight and with overlaps counted once."""
    return activity.daily_driving_time(Tables(spark, data_dir).trips)


DRIVER_DAILY_HOURS_SQL = f"""
WITH {sql.DATED_TRIPS_CTE},
days AS (
    SELECT driver_id, start_ms, end_ms, unnest(generate_series(
        trip_date, {sql.local("epoch_ms(end_ms - 1)")}::DATE, INTERVAL 1 DAY
    ))::DATE AS drive_date
    FROM dated WHERE {sql.HAS_KNOWN_DRIVER} AND end_ms > start_ms
),
edges AS (
    SELECT driver_id, drive_date, greatest(start_ms, epoch_ms({sql.to_utc("drive_date")})) AS ms, 1 AS step
    FROM days UNION ALL
    SELECT driver_id, drive_date, least(end_ms, epoch_ms({sql.to_utc("drive_date + 1")})), -1 FROM days
),
swept AS (
    SELECT *, sum(step) OVER w AS running, lead(ms) OVER w - ms AS length
    FROM edges WINDOW w AS (PARTITION BY driver_id, drive_date ORDER BY ms)
)
SELECT driver_id, drive_date, sum(length)::BIGINT AS drive_ms, {sql.hours("drive_ms")} AS drive_hours
FROM swept WHERE running > 0 GROUP BY driver_id, drive_date
"""


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles used, driving time and peak concurrent vehicles per group and day."""
    return compute_daily_utilization(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


FLEET_UTILIZATION_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
days AS (
    SELECT group_name, vehicle_id, start_ms, end_ms, unnest(generate_series(
        trip_date, {sql.local("epoch_ms(end_ms - 1)")}::DATE, INTERVAL 1 DAY
    ))::DATE AS use_date
    FROM group_trips WHERE end_ms - start_ms BETWEEN 1 AND 86400000
),
edges AS (
    SELECT *, greatest(start_ms, epoch_ms({sql.to_utc("use_date")})) AS ms, 1 AS step FROM days
    UNION ALL SELECT *, least(end_ms, epoch_ms({sql.to_utc("use_date + 1")})), -1 FROM days
),
states AS (
    SELECT DISTINCT group_name, use_date, vehicle_id, ms,
           (sum(step) OVER (PARTITION BY vehicle_id, use_date ORDER BY ms) > 0)::INT AS moving
    FROM edges
),
changes AS (
    SELECT *, moving - lag(moving, 1, 0) OVER (PARTITION BY vehicle_id, use_date ORDER BY ms) AS change FROM states
),
swept AS (SELECT *, sum(change) OVER (PARTITION BY group_name, use_date ORDER BY ms) AS under_way FROM changes)
SELECT group_name, use_date, (SELECT count(*) FROM members WHERE group_name = swept.group_name) AS listed_vehicles,
       count(DISTINCT vehicle_id) AS used_vehicles, sum(-change * ms)::BIGINT AS under_way_ms,
       max(under_way)::BIGINT AS peak_vehicles, first(ms ORDER BY under_way DESC, ms) AS peak_at_ms
FROM swept GROUP BY group_name, use_date
"""


def shared_driver_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicles that share drivers, to compare actual crews with the tag hierarchy."""
    return activity.find_driver_pools(Tables(spark, data_dir).trips)


SHARED_DRIVER_POOLS_SQL = f"""
WITH RECURSIVE crews AS (SELECT DISTINCT vehicle_id, driver_id FROM fleet_trips WHERE {sql.HAS_KNOWN_DRIVER}),
links AS MATERIALIZED (
    SELECT DISTINCT a.vehicle_id AS here, b.vehicle_id AS there FROM crews a JOIN crews b USING (driver_id)
),
reach AS (
    SELECT DISTINCT vehicle_id, vehicle_id AS reached FROM fleet_trips
    UNION SELECT vehicle_id, there FROM reach JOIN links ON here = reached
),
pooled AS (SELECT vehicle_id, min(reached) AS pool_id, count(*) AS pool_vehicles FROM reach GROUP BY ALL),
staffed AS (
    SELECT pool_id, count(DISTINCT driver_id) AS pool_drivers
    FROM pooled LEFT JOIN crews USING (vehicle_id) GROUP BY ALL
)
FROM pooled JOIN staffed USING (pool_id)
"""
