"""Jobs that validate, compact, merge and restate stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.nested import first_tag_field
from roadtally.operators.groups import get_group_members
from roadtally.operators.scores import with_list_totals
from roadtally.operators.trips import compute_arrival_completeness
from roadtally.plans.restatement import WeeklyAssignmentTable
from roadtally.plans.score_tables import ScoreHistory, ScoreTable
from roadtally.plans.trip_tables import (
    TripTable,
    compact_trips,
    compute_daily_totals,
    validate_trips,
)
from roadtally.plans.vehicle_tables import VehicleTagHistory, VehicleTable
from roadtally.queries import sql_parts as sql
from roadtally.queries.ingest import FETCHED_DELIVERIES_SQL, PARSED_SCORES_SQL
from roadtally.sources import lists
from roadtally.sources.tables import Tables
from roadtally.sources.trip_responses import parse_trip_deliveries
from roadtally.workspace import new_scratch_path


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips and return the quarantined rows with their rejection reasons."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "validated-trips")
    _, quarantined_df = validate_trips(
        tables.trips_as_stored, tables.vehicles, output_path
    )
    return quarantined_df


TRIP_VALIDATION_SQL = """
SELECT *, CASE WHEN start_ms IS NULL THEN 'no_start' WHEN end_ms IS NULL THEN 'no_end'
               WHEN end_ms < start_ms THEN 'ends_before_start'
               WHEN vehicle_id NOT IN (SELECT id FROM fleet_vehicles) THEN 'unknown_vehicle' END AS reason
FROM fleet_trips WHERE reason IS NOT NULL
"""


def trip_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact trips into a deduplicated, date-partitioned archive and return its daily totals."""
    archive = compact_trips(
        Tables(spark, data_dir).trips, new_scratch_path(spark, "trip-archive")
    )
    return compute_daily_totals(archive)


TRIP_ARCHIVE_COMPACTION_SQL = f"""
WITH {sql.DATED_TRIPS_CTE}
SELECT trip_date, count(*) FILTER (is_current) AS trips,
       count(*) FILTER (is_current AND driver_id = '0') AS unassigned_trips,
       coalesce(sum(distance_meters) FILTER (is_current), 0)::BIGINT AS distance_meters,
       count(*) AS deliveries
FROM (SELECT *, {sql.IS_LATEST_VERSION} AS is_current FROM dated) GROUP BY trip_date
"""


def merge_fetched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly fetched trips into the trip table and return it with each row's merge action."""
    tables = Tables(spark, data_dir)
    trip_table = TripTable(spark, new_scratch_path(spark, "trips"))
    trip_table.load(tables.trips)
    trip_table.merge(parse_trip_deliveries(tables.trip_pages))
    return trip_table.table.read().drop("landed_at", "trip_date")


MERGE_FETCHED_TRIPS_SQL = f"""
WITH old AS (FROM fleet_trips WHERE start_ms IS NOT NULL QUALIFY {sql.IS_LATEST_VERSION}),
new AS (FROM ({FETCHED_DELIVERIES_SQL}) WHERE start_ms IS NOT NULL QUALIFY {sql.IS_LATEST_VERSION})
SELECT * EXCLUDE (landed_at), 'kept' AS action FROM old ANTI JOIN new USING (vehicle_id, start_ms)
UNION ALL
SELECT new.* EXCLUDE (landed_at),
       CASE WHEN old.landed_at IS NULL THEN 'inserted'
            WHEN {sql.TRIP_CHANGED} THEN 'updated' ELSE 'kept' END
FROM new LEFT JOIN old USING (vehicle_id, start_ms)
"""


def merge_fetched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly fetched scores into the score table and return it with revised scores marked as updated."""
    tables = Tables(spark, data_dir)
    score_table = ScoreTable(spark, new_scratch_path(spark, "scores"))
    score_table.load(tables.scores)
    score_table.merge(
        lists.parse_scores(lists.accepted_pages(tables.list_pages, lists.SCORES))
    )
    return with_list_totals(score_table.table.read()).drop("first_day")


MERGE_FETCHED_SCORES_SQL = f"""
WITH old AS (SELECT DISTINCT *, [tag_id, score_type, start_time, end_time] AS key FROM tag_scores),
new AS (SELECT *, [tag_id, score_type, start_time, end_time] AS key FROM ({PARSED_SCORES_SQL})),
changed AS (FROM new EXCEPT FROM old),
merged AS (
    SELECT *, 'kept' AS action FROM old ANTI JOIN changed USING (key)
    UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN old USING (key)
    UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN old USING (key)
)
SELECT * EXCLUDE (behaviors, speeding, key),
       {sql.behavior_sum()} AS behavior_count, {sql.speeding_sum()} AS speeding_ms
FROM merged
"""


def merge_vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current vehicle list into the vehicle table, marking rows inserted, updated, retired or kept."""
    tables = Tables(spark, data_dir)
    vehicle_table = VehicleTable(spark, new_scratch_path(spark, "vehicles"))
    vehicle_table.load(tables.snapshots)
    vehicle_table.merge(tables.vehicles)
    return vehicle_table.table.read().select(
        F.col("id").alias("vehicle_id"),
        F.col("name").alias("vehicle_name"),
        first_tag_field("id").alias("tag_id"),
        first_tag_field("parent_tag_id").alias("parent_tag_id"),
        "action",
    )


MERGE_VEHICLE_LIST_SQL = """
WITH old AS (
    FROM vehicle_snapshots QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) = 1
),
new AS (SELECT DISTINCT id, name, tags FROM fleet_vehicles),
merged AS (
    SELECT id, name, tags, 'retired' AS action FROM old ANTI JOIN new USING (id)
    UNION ALL
    SELECT new.*, CASE WHEN pulled_at IS NULL THEN 'inserted'
                       WHEN new.name IS DISTINCT FROM old.name OR new.tags IS DISTINCT FROM old.tags
                       THEN 'updated' ELSE 'kept' END
    FROM new LEFT JOIN old USING (id)
)
SELECT id AS vehicle_id, name AS vehicle_name, tags[1].id AS tag_id,
       tags[1].parent_tag_id AS parent_tag_id, action
FROM merged
"""


def vehicle_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's SCD Type 2 tag history from earlier snapshots, then apply the latest snapshot."""
    snapshots = Tables(spark, data_dir).snapshots
    is_latest = F.col("pulled_at") == snapshots.agg(F.max("pulled_at")).scalar()
    history = VehicleTagHistory(spark, new_scratch_path(spark, "placements"))
    history.apply(snapshots.filter(~is_latest))
    history.apply(snapshots.filter(is_latest))
    return history.read().drop("last_pulled_at")


VEHICLE_GROUP_HISTORY_SQL = """
WITH seen AS (
    SELECT DISTINCT id AS vehicle_id, pulled_at, tags[1].id AS tag_id, tags[1].parent_tag_id AS parent_tag_id
    FROM vehicle_snapshots
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY pulled_at)
            - row_number() OVER (PARTITION BY vehicle_id, tag_id, parent_tag_id ORDER BY pulled_at) AS stretch
    FROM seen
)
SELECT vehicle_id, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY vehicle_id ORDER BY min(pulled_at)) AS valid_to,
       tag_id, parent_tag_id, count(*) AS pulls
FROM stretches GROUP BY vehicle_id, tag_id, parent_tag_id, stretch
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's data completeness by days since the week ended, to help choose when to publish."""
    return compute_arrival_completeness(Tables(spark, data_dir).trips)


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {sql.DATED_TRIPS_CTE},
firsts AS (SELECT vehicle_id, start_ms, week_start, min(landed_at) AS seen FROM dated GROUP BY ALL),
counts AS (
    SELECT week_start, greatest({sql.local("seen")}::DATE - (week_start + 6), 0)::INT AS days_of_grace,
           count(*) AS trips
    FROM firsts GROUP BY ALL
)
SELECT *, sum(trips) OVER (w ORDER BY days_of_grace) / sum(trips) OVER w AS completeness
FROM counts WINDOW w AS (PARTITION BY week_start)
"""


def restate_late_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly assignment metrics restated for late-arriving trips, with the originally published counts."""
    tables = Tables(spark, data_dir)
    members = get_group_members(tables.vehicles, tables.tags)
    assignment_table = WeeklyAssignmentTable(
        spark, new_scratch_path(spark, "weekly-figures")
    )
    assignment_table.load(tables.trips, members)
    assignment_table.restate(tables.trips, members)
    return assignment_table.table.read()


RESTATE_LATE_WEEKS_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT week_start, group_name, {sql.ASSIGNMENT_METRICS},
       count(*) FILTER (on_time AND driver_id IS DISTINCT FROM '0') AS first_assigned,
       count(*) FILTER (on_time) AS first_total, total_trips > first_total AS restated
FROM (SELECT *, landed_at < {sql.to_utc("week_start + 7")} AS on_time FROM group_trips)
GROUP BY week_start, group_name
"""


def score_history_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide weekly score history with an evolving schema and return its non-null event counts."""
    history = ScoreHistory(spark, new_scratch_path(spark, "score-history"))
    history.append(Tables(spark, data_dir).scores)
    return history.cells()


SCORE_HISTORY_EVOLVING_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE}, {sql.events_cte("weekly")}
SELECT week_start, tag_id,
       translate(event, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event,
       sum(amount)::BIGINT AS event_count
FROM events GROUP BY ALL
"""
