"""Driver assignment metrics across different dimensions."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import assignment
from roadtally.operators.groups import Groups
from roadtally.operators.placements import build_placement_history
from roadtally.queries import sql_parts as sql
from roadtally.queries.fleet import vehicle_groups
from roadtally.sources.tables import Tables


def assignment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting group's ratio of assigned trips to total trips."""
    return assignment.count_by_group(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


ASSIGNMENT_RATIO_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT group_name, {sql.ASSIGNMENT_METRICS} FROM fleet_trips JOIN members USING (vehicle_id) GROUP BY ALL
"""


def group_trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's underlying trip rows, each with its group, week and assignment flag."""
    return assignment.trip_details(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


GROUP_TRIP_DETAILS_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT vehicle_id, start_ms, end_ms, driver_id, tag_id, group_id, group_name,
       (driver_id IS DISTINCT FROM '0')::INT AS assigned,
       date_trunc('week', {sql.local("epoch_ms(start_ms)")})::DATE AS week_start
FROM fleet_trips JOIN members USING (vehicle_id)
"""


def assignment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly assignment metrics at the fleet, group, tag and vehicle levels."""
    tables = Tables(spark, data_dir)
    return assignment.drilldown(
        tables.trips, Groups(tables.tags).label(tables.vehicles)
    )


ASSIGNMENT_DRILLDOWN_SQL = f"""
WITH {sql.GROUPS_CTE}, {sql.PRIMARY_TAGS_CTE}, {sql.DATED_TRIPS_CTE},
labelled AS (
    SELECT * REPLACE (coalesce(group_name, 'Sin Parent Tag') AS group_name)
    FROM dated LEFT JOIN placed USING (vehicle_id) LEFT JOIN reporting ON group_id = parent_tag_id
)
SELECT week_start,
       CASE grouping(group_name, tag_id, vehicle_id)
            WHEN 0 THEN 'vehicle' WHEN 1 THEN 'tag' WHEN 3 THEN 'group' ELSE 'fleet' END AS level,
       group_name, tag_id, vehicle_id, {sql.ASSIGNMENT_METRICS}
FROM labelled GROUP BY week_start, ROLLUP (group_name, tag_id, vehicle_id)
"""


def top_unassigned_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the most unassigned trips in each group and week."""
    return assignment.most_unassigned(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


TOP_UNASSIGNED_VEHICLES_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
counts AS (
    SELECT week_start, group_name, vehicle_id, count(*) FILTER (driver_id = '0') AS unassigned_trips,
           count(*) AS total_trips
    FROM group_trips GROUP BY ALL
)
SELECT week_start, group_name,
       (row_number() OVER (
           PARTITION BY week_start, group_name ORDER BY unassigned_trips DESC, vehicle_id
       ))::INT AS place,
       vehicle_id, unassigned_trips, total_trips
FROM counts WHERE unassigned_trips > 0 QUALIFY place <= 10
"""


def assignment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's weekly ratio, week-over-week change and rolling four-week ratio."""
    return assignment.vehicle_trend(Tables(spark, data_dir).trips)


ASSIGNMENT_TREND_SQL = f"""
WITH {sql.DATED_TRIPS_CTE}, weeks AS (SELECT vehicle_id, week_start, {sql.ASSIGNMENT_METRICS} FROM dated GROUP BY ALL)
SELECT w.*,
       100 * w.assigned_ratio - 100 * max(p.assigned_ratio) FILTER (p.week_start = w.week_start - 7)
           AS change_points,
       sum(p.assigned_trips) / sum(p.total_trips) AS four_week_ratio
FROM weeks w JOIN weeks p
ON p.vehicle_id = w.vehicle_id AND p.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY 1, 2, 3, 4, 5
"""


def assignment_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each group's week-over-week ratio change into per-vehicle rate and vehicle mix effects."""
    return assignment.decompose_ratio_change(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


ASSIGNMENT_CHANGE_BREAKDOWN_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
vehicles AS (SELECT week_start, group_name, vehicle_id, {sql.ASSIGNMENT_METRICS} FROM group_trips GROUP BY ALL),
weeks AS (SELECT week_start, group_name, {sql.ASSIGNMENT_METRICS} FROM group_trips GROUP BY ALL),
gains AS (
    SELECT v.week_start, v.group_name, sum(v.assigned_trips - v.total_trips * p.assigned_ratio) AS gained
    FROM vehicles v JOIN vehicles p ON p.vehicle_id = v.vehicle_id AND p.week_start = v.week_start - 7
    GROUP BY ALL
)
SELECT w.*, 100 * (w.assigned_ratio - p.assigned_ratio) AS change_points,
       if(change_points IS NULL, NULL, 100 * coalesce(gained, 0) / w.total_trips) AS habit_points,
       change_points - habit_points AS mix_points
FROM weeks w LEFT JOIN gains USING (week_start, group_name)
LEFT JOIN weeks p ON p.group_name = w.group_name AND p.week_start = w.week_start - 7
"""


def assignment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's assignment ratio by local weekday and hour."""
    trips = Tables(spark, data_dir).trips
    return assignment.count_by_group_and_hour(trips, vehicle_groups(spark, data_dir))


ASSIGNMENT_BY_HOUR_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT group_name, isodow(local_start)::INT AS day_of_week, hour(local_start)::INT AS hour_of_day,
       {sql.ASSIGNMENT_METRICS}
FROM group_trips GROUP BY ALL
"""


def assignment_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly assignment metrics by each vehicle's group as of the trip start."""
    tables = Tables(spark, data_dir)
    history = build_placement_history(tables.snapshots)
    return assignment.count_by_group_as_of_trip(
        tables.trips, history, Groups(tables.tags)
    )


ASSIGNMENT_POINT_IN_TIME_SQL = f"""
WITH {sql.GROUPS_CTE}, {sql.DATED_TRIPS_CTE},
pulls AS (SELECT DISTINCT id, pulled_at, tags[1].parent_tag_id AS parent FROM vehicle_snapshots),
placed AS (FROM dated ASOF JOIN pulls ON vehicle_id = id AND epoch_ms(start_ms) >= pulled_at)
SELECT week_start, group_name, {sql.ASSIGNMENT_METRICS} FROM placed JOIN reporting ON group_id = parent GROUP BY ALL
"""


def assignment_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much missing drivers and duplicate trip rows bias each group's published ratio."""
    return assignment.compare_assignment_rules(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


ASSIGNMENT_RULE_COMPARISON_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT group_name, count(*) AS trip_rows, {sql.ASSIGNED_COUNT} / count(*) AS published_ratio,
       count(*) FILTER (known) / count(*) AS strict_ratio, count(*) FILTER (is_current) AS trips,
       count(*) FILTER (is_current AND known) / trips AS current_ratio
FROM (SELECT *, {sql.HAS_KNOWN_DRIVER} AS known, {sql.IS_LATEST_VERSION} AS is_current FROM group_trips)
GROUP BY group_name
"""


def trip_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips corrected after first landing per group and week, with the average time to add a driver."""
    return assignment.summarize_corrections(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir)
    )


TRIP_CORRECTION_AUDIT_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
versions AS (SELECT *, {sql.HAS_KNOWN_DRIVER} AS known FROM group_trips),
new AS (FROM versions QUALIFY {sql.IS_LATEST_VERSION}),
old AS (
    FROM versions QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, start_ms
        ORDER BY landed_at, end_ms NULLS FIRST, driver_id NULLS FIRST, distance_meters NULLS FIRST
    ) = 1
)
SELECT week_start, group_name, count(*) AS trips,
       count(*) FILTER ({sql.TRIP_CHANGED}) AS corrected,
       count(*) FILTER (new.known AND NOT old.known) AS added,
       count(*) FILTER (old.known AND NOT new.known) AS removed,
       count(*) FILTER (old.known AND new.known AND old.driver_id <> new.driver_id) AS replaced,
       avg(epoch_us(new.landed_at) // 1000 - epoch_us(old.landed_at) // 1000)
           FILTER (new.known AND NOT old.known) / 3600000 AS hours_to_add
FROM new JOIN old USING (vehicle_id, start_ms, week_start, group_name) GROUP BY week_start, group_name
"""
