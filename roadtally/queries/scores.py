"""Queries that flatten, pivot and analyze safety scores."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import groups, safety, scores
from roadtally.queries import sql_parts as sql
from roadtally.sources.tables import Tables

_SCORE_SQL = f"""
tag_id, score_type, start_time, end_time, tag_score,
{sql.hours("drive_time_milliseconds")} AS drive_hours, drive_distance_meters / 1000 AS drive_km
"""
_TAG_WEEKS_SQL = f"""{sql.WEEKLY_SCORES_CTE}, {sql.PRIMARY_TAGS_CTE}, {sql.DATED_TRIPS_CTE},
tag_weeks AS (
    SELECT week_start, tag_id, {sql.ASSIGNMENT_METRICS}
    FROM dated JOIN placed USING (vehicle_id) WHERE tag_id IS NOT NULL GROUP BY ALL
)"""


def _speeding_hours_sql(speeding_type: str) -> str:
    return sql.hours(sql.speeding_sum(f"s.speeding_type = '{speeding_type}'"))


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each score's behavior and `maxSpeed` entries to long format, in hours and kilometers."""
    return scores.flatten_events(Tables(spark, data_dir).scores)


SCORE_EVENTS_SQL = f"""
SELECT {_SCORE_SQL}, b.behavior_type AS event, b.count AS event_count, NULL::DOUBLE AS duration_hours
FROM (SELECT *, unnest(if(len(behaviors) > 0, behaviors, [NULL])) AS b FROM tag_scores)
UNION ALL
SELECT {_SCORE_SQL}, s.speeding_type, NULL, {sql.hours("s.duration_milliseconds")}
FROM (SELECT *, unnest(speeding) AS s FROM tag_scores) WHERE s.speeding_type = 'maxSpeed'
"""


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scores to one column per reported event type, dropping scores with no events."""
    return scores.pivot_events(Tables(spark, data_dir).scores)


SCORE_MATRIX_SQL = f"WITH {sql.SCORE_MATRIX_CTE} FROM matrix"


def score_matrix_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all scores to wide format, zero-filling missing events and including max-speed hours."""
    return scores.pivot_all_events(Tables(spark, data_dir).scores)


SCORE_MATRIX_COMPLETE_SQL = f"""
SELECT DISTINCT {_SCORE_SQL},
       {sql.behavior_sum("b.behavior_type = 'harshAccel'")} AS harshAccel,
       {sql.behavior_sum("b.behavior_type = 'harshBrake'")} AS harshBrake,
       {sql.behavior_sum("b.behavior_type = 'harshTurn'")} AS harshTurn,
       {sql.behavior_sum()} - harshAccel - harshBrake - harshTurn AS other_events,
       {_speeding_hours_sql("maxSpeed")} AS max_speed_hours
FROM tag_scores
"""


def score_matrix_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scores dynamically, with one column per event type found in the data."""
    return scores.pivot_events(Tables(spark, data_dir).scores, discover=True)


def group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting group's score for every scored period and score type, null if missing."""
    tables = Tables(spark, data_dir)
    return scores.group_score_grid(tables.scores, groups.Groups(tables.tags))


GROUP_SCORES_SQL = f"""
WITH {sql.GROUPS_CTE}, {sql.SCORE_MATRIX_CTE},
grid AS (FROM reporting, (SELECT DISTINCT score_type, start_time, end_time FROM tag_scores))
SELECT group_id, score_type, start_time, end_time, group_name, tag_score AS group_score,
       drive_hours, drive_km, {sql.local(sql.from_iso("end_time"))} AS cutoff_ts,
       {sql.from_iso("end_time")} - INTERVAL 6 HOUR AS fixed_cutoff_ts
FROM grid LEFT JOIN (SELECT *, tag_id AS group_id FROM matrix)
USING (group_id, score_type, start_time, end_time)
"""


def behavior_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per 1,000 km by tag and behavior, to normalize for fleet size."""
    return safety.events_per_distance(Tables(spark, data_dir).scores)


BEHAVIOR_RATES_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE},
used AS (
    SELECT *, sum(drive_distance_meters) OVER (PARTITION BY tag_id) / 1000 AS drive_km
    FROM weekly WHERE drive_distance_meters > 0
)
SELECT tag_id, b.behavior_type, coalesce(sum(b.count), 0)::BIGINT AS event_count, drive_km,
       1000 * event_count / drive_km AS per_1000_km
FROM used, unnest(behaviors) t(b) WHERE b.behavior_type IS NOT NULL
GROUP BY tag_id, b.behavior_type, drive_km
"""


def speeding_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speeding hours by severity and their share of driving time, per tag and week."""
    return safety.speeding_shares(Tables(spark, data_dir).scores)


SPEEDING_TIME_SHARE_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE}
SELECT tag_id, week_start, {_speeding_hours_sql("light")} AS light_hours,
       {_speeding_hours_sql("moderate")} AS moderate_hours, {_speeding_hours_sql("heavy")} AS heavy_hours,
       {_speeding_hours_sql("maxSpeed")} AS max_speed_hours,
       {sql.speeding_sum("s.speeding_type IN ('light', 'moderate', 'heavy', 'maxSpeed')")}
           / if(drive_time_milliseconds > 0, drive_time_milliseconds, NULL) AS speeding_share
FROM weekly
"""


def sibling_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sibling tags by weekly score and compute the difference from their parent's score."""
    tables = Tables(spark, data_dir)
    return safety.rank_sibling_tags(tables.scores, tables.tags)


SIBLING_SCORE_RANKS_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE}
SELECT w.week_start, w.tag_id, parent_tag_id, w.tag_score,
       (rank() OVER (league ORDER BY w.tag_score DESC))::INT AS place,
       count(*) OVER league AS competitors, w.tag_score - parent.tag_score AS gap_to_parent
FROM weekly w JOIN fleet_tags ON id = w.tag_id
LEFT JOIN weekly parent ON parent.tag_id = parent_tag_id AND parent.week_start = w.week_start
WHERE w.tag_score IS NOT NULL AND parent_tag_id IS NOT NULL
WINDOW league AS (PARTITION BY w.week_start, parent_tag_id)
"""


def score_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive weekly declines in a tag's score."""
    return safety.find_decline_streaks(Tables(spark, data_dir).scores)


SCORE_DECLINE_STREAKS_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE},
falls AS (
    SELECT w.tag_id, w.week_start, w.tag_score, p.tag_score AS previous,
           w.week_start - 7 * (row_number() OVER (PARTITION BY w.tag_id ORDER BY w.week_start))::INT AS run
    FROM weekly w JOIN weekly p ON p.tag_id = w.tag_id AND p.week_start = w.week_start - 7
    WHERE w.tag_score < p.tag_score
)
SELECT tag_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INT AS falls,
       arg_min(previous, week_start) AS score_before, arg_max(tag_score, week_start) AS score_after
FROM falls GROUP BY tag_id, run HAVING count(*) >= 3
"""


def tag_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly assignment and safety metrics per tag, one level below the group scorecard."""
    tables = Tables(spark, data_dir)
    return safety.tag_scorecard(tables.trips, tables.vehicles, tables.scores)


TAG_WEEKLY_SCORECARD_SQL = f"""
WITH {_TAG_WEEKS_SQL}
FROM tag_weeks
FULL JOIN (SELECT week_start, tag_id, tag_score, {sql.behavior_sum()} AS behavior_count FROM weekly)
USING (week_start, tag_id)
"""


def assignment_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assignment ratio per weekly score band, to relate safety to driver sign-in rates."""
    tables = Tables(spark, data_dir)
    return safety.assignment_per_band(tables.trips, tables.vehicles, tables.scores)


ASSIGNMENT_BY_SCORE_BAND_SQL = f"""
WITH {_TAG_WEEKS_SQL}
SELECT (floor(tag_score / 10) * 10)::BIGINT AS score_band, count(*) AS tag_weeks,
       sum(assigned_trips)::BIGINT AS assigned_trips, sum(total_trips)::BIGINT AS total_trips,
       sum(assigned_trips) / sum(total_trips) AS assigned_ratio
FROM tag_weeks JOIN weekly USING (week_start, tag_id) WHERE tag_score IS NOT NULL GROUP BY 1
"""


def score_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested trip distance against the API-reported distance per tag and week."""
    tables = Tables(spark, data_dir)
    return safety.reconcile_distance(tables.trips, tables.vehicles, tables.scores)


SCORE_TRIP_RECONCILIATION_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE}, {sql.DATED_TRIPS_CTE},
entries AS (SELECT id AS vehicle_id, unnest(tags) AS entry FROM fleet_vehicles),
carried AS (
    SELECT vehicle_id, entry.id AS tag_id FROM entries
    UNION SELECT vehicle_id, entry.parent_tag_id FROM entries
),
once AS (SELECT vehicle_id, start_ms, week_start, max(distance_meters) AS meters FROM dated GROUP BY ALL),
landed AS (
    SELECT tag_id, week_start, count(*) AS n, sum(meters) AS meters
    FROM once JOIN carried USING (vehicle_id) GROUP BY ALL
)
SELECT tag_id, week_start, drive_distance_meters AS score_meters, coalesce(n, 0) AS trips,
       coalesce(meters, 0)::BIGINT AS trip_meters,
       trip_meters / if(score_meters > 0, score_meters, NULL) AS coverage
FROM weekly LEFT JOIN landed USING (tag_id, week_start)
"""
