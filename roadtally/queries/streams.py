"""Queries that run the streaming jobs on historical data.

Each query replays its input tables in arrival order, stopping and resuming the stream between
batches, and returns the job's output table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions import localtime
from roadtally.queries import sql_parts as sql
from roadtally.queries.fleet import vehicle_groups
from roadtally.queries.ingest import GOOD_TRIP_PAGES_SQL
from roadtally.sources.tables import Tables
from roadtally.streaming.files import ParquetFileSource
from roadtally.streaming.replay import ReplaySource, replay
from roadtally.streaming.responses import FetchHealth, RunningAssignment
from roadtally.streaming.scorecards import LiveScorecard, WeekFinalizer
from roadtally.streaming.trips import CurrentTrips, UnassignedAlerts
from roadtally.streaming.vehicles import GroupChangeTracker
from roadtally.workspace import new_scratch_path


def _build_replay_source(
    df: DataFrame, schema: str, arrival_time: Column
) -> ReplaySource:
    spark = df.sparkSession
    return ReplaySource(
        df,
        arrival_time,
        ParquetFileSource(spark, new_scratch_path(spark, "inbox"), schema),
    )


def _build_trip_replay_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return _build_replay_source(
        Tables(spark, data_dir).trips, schemas.TRIPS, F.col("landed_at")
    )


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly scorecards incrementally as trips and scores arrive."""
    tables = Tables(spark, data_dir)
    trip_source = _build_trip_replay_source(spark, data_dir)
    period_end = F.coalesce(localtime.parse_iso("end_time"), F.lit(0))
    score_source = _build_replay_source(tables.scores, schemas.SCORES, period_end)
    job = LiveScorecard(
        tables.vehicles, tables.tags, new_scratch_path(spark, "live-scorecard")
    )
    replay(
        [trip_source, score_source],
        job.writer(trip_source.inbox.stream(), score_source.inbox.stream()),
    )
    return job.read()


STREAM_SCORECARD_SQL = sql.scorecard(
    f"WITH {sql.DATED_TRIPS_CTE} SELECT DISTINCT week_start AS first_day, week_start + 6 AS last_day FROM dated"
)


def stream_week_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each group's assignment metrics one day after the week ends, dropping late trips."""
    trip_source = _build_trip_replay_source(spark, data_dir)
    job = WeekFinalizer(
        vehicle_groups(spark, data_dir), new_scratch_path(spark, "closed-weeks")
    )
    replay([trip_source], job.writer(trip_source.inbox.stream()))
    return job.closed.read()


STREAM_WEEK_CLOSE_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT week_start, group_name, {sql.ASSIGNMENT_METRICS}
FROM (SELECT *, {sql.to_utc("week_start + 8")} AS closes FROM group_trips)
WHERE landed_at < closes AND closes <= (SELECT max(landed_at) FROM fleet_trips) GROUP BY ALL
"""


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each trip, handling duplicate, corrected and late records."""
    trip_source = _build_trip_replay_source(spark, data_dir)
    job = CurrentTrips(spark, new_scratch_path(spark, "current-trips"))
    replay([trip_source], job.writer(trip_source.inbox.stream()))
    return job.read()


STREAM_TRIP_UPSERT_SQL = (
    f"FROM fleet_trips WHERE start_ms IS NOT NULL QUALIFY {sql.IS_LATEST_VERSION}"
)


def stream_unassigned_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per vehicle and day when its third unassigned trip arrives."""
    trip_source = _build_trip_replay_source(spark, data_dir)
    job = UnassignedAlerts(spark, new_scratch_path(spark, "alerts"))
    replay([trip_source], job.writer(trip_source.inbox.stream()))
    return job.read()


STREAM_UNASSIGNED_ALERTS_SQL = f"""
WITH {sql.DATED_TRIPS_CTE}
SELECT vehicle_id, trip_date, min(landed_at) AS alerted_at
FROM dated WHERE driver_id = '0' GROUP BY vehicle_id, trip_date, start_ms
QUALIFY row_number() OVER (PARTITION BY vehicle_id, trip_date ORDER BY alerted_at) = 3
"""


def stream_trip_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update trip counts per vehicle and requested period as API responses arrive."""
    page_source = _build_replay_source(
        Tables(spark, data_dir).trip_pages, schemas.TRIP_PAGES, F.col("fetched_at")
    )
    job = RunningAssignment(spark, new_scratch_path(spark, "running-assignment"))
    replay([page_source], job.writer(page_source.inbox.stream()))
    return job.read()


STREAM_TRIP_PAGE_INGEST_SQL = f"""
SELECT vehicle_id, period_start_ms, period_end_ms, request_id,
       len([t FOR t IN entries IF (t->>'driverId') IS DISTINCT FROM '0']) AS assigned_trips,
       len(entries) AS total_trips
FROM ({GOOD_TRIP_PAGES_SQL})
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, period_start_ms, period_end_ms
    ORDER BY fetched_at DESC, request_id DESC, attempt DESC
) = 1
"""


def stream_group_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicles that joined, left or changed reporting groups between snapshots."""
    tables = Tables(spark, data_dir)
    snapshot_source = _build_replay_source(
        tables.snapshots, schemas.VEHICLE_SNAPSHOTS, F.col("pulled_at")
    )
    job = GroupChangeTracker(tables.tags, new_scratch_path(spark, "group-moves"))
    replay([snapshot_source], job.writer(snapshot_source.inbox.stream()))
    return job.read()


STREAM_GROUP_MOVES_SQL = f"""
WITH {sql.GROUPS_CTE},
pulls AS (SELECT DISTINCT id AS vehicle_id, pulled_at, tags[1].parent_tag_id AS parent FROM vehicle_snapshots)
SELECT vehicle_id, pulled_at, lag(group_id) OVER w AS from_group_id, group_id AS to_group_id
FROM pulls LEFT JOIN reporting ON group_id = parent
WINDOW w AS (PARTITION BY vehicle_id ORDER BY pulled_at)
QUALIFY row_number() OVER w > 1 AND from_group_id IS DISTINCT FROM to_group_id
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, retried and throttled requests per endpoint over 30-minute sliding windows."""
    tables = Tables(spark, data_dir)
    list_source = _build_replay_source(
        tables.list_pages, schemas.LIST_PAGES, F.col("fetched_at")
    )
    trip_source = _build_replay_source(
        tables.trip_pages, schemas.TRIP_PAGES, F.col("fetched_at")
    )
    job = FetchHealth(spark, new_scratch_path(spark, "fetch-health"))
    replay(
        [list_source, trip_source],
        job.writer(list_source.inbox.stream(), trip_source.inbox.stream()),
    )
    return job.read()


STREAM_FETCH_HEALTH_SQL = f"""
WITH responses AS (
    SELECT DISTINCT *, endpoint AS source FROM list_pages
    UNION ALL BY NAME SELECT DISTINCT *, 'trips' AS source FROM trip_pages
)
SELECT source, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(10 * back) AS window_start,
       count(*) AS responses, count(*) FILTER (NOT {sql.IS_VALID_RESPONSE}) AS failures,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (attempt > 1) AS retries,
       failures / count(*) AS failure_rate
FROM responses, range(3) t(back) GROUP BY 1, 2
"""
