"""Pieces of DuckDB SQL that several of the queries' statements share.

They spell out the default rules on their own, so that a comparison also covers those.
"""

TIME_ZONE = "'America/Mexico_City'"
GROUP_NAMES = "('EC-01', 'EC-02', 'EC-03', 'EC-05', 'EC-08', 'EC-10')"
HAS_KNOWN_DRIVER = "coalesce(driver_id NOT IN ('', '0'), false)"
ASSIGNED_COUNT = "count(*) FILTER (driver_id IS DISTINCT FROM '0')"
ASSIGNMENT_METRICS = f"{ASSIGNED_COUNT} AS assigned_trips, count(*) AS total_trips, {ASSIGNED_COUNT} / count(*) AS assigned_ratio"
IS_VALID_RESPONSE = "coalesce(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false)"


def local(utc: str) -> str:
    return f"timezone({TIME_ZONE}, timezone('UTC', {utc}))"


def to_utc(local_time: str) -> str:
    return f"timezone('UTC', timezone({TIME_ZONE}, ({local_time})::TIMESTAMP))"


def to_iso(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def from_iso(text: str) -> str:
    return f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def end_of_day(day: str) -> str:
    return f"({day} + INTERVAL 86399 SECOND)"


def hours(milliseconds: str) -> str:
    return f"((({milliseconds}) + 1800) // 3600 / 1000)"


def behavior_sum(condition: str = "true") -> str:
    return f"coalesce(list_sum([b.count FOR b IN behaviors IF {condition}]), 0)::BIGINT"


def speeding_sum(condition: str = "true") -> str:
    return f"coalesce(list_sum([s.duration_milliseconds FOR s IN speeding IF {condition}]), 0)::BIGINT"


GROUPS_CTE = f"""
reporting AS (SELECT id AS group_id, name AS group_name FROM fleet_tags WHERE name IN {GROUP_NAMES})"""

PRIMARY_TAGS_CTE = """
placed AS (
    SELECT DISTINCT id AS vehicle_id, name AS vehicle_name, tags[1].id AS tag_id,
           tags[1].name AS tag_name, tags[1].parent_tag_id AS parent_tag_id
    FROM fleet_vehicles
)"""

MEMBERS_CTE = f"""{GROUPS_CTE}, {PRIMARY_TAGS_CTE},
members AS (SELECT * EXCLUDE (parent_tag_id) FROM placed JOIN reporting ON parent_tag_id = group_id)"""

DATED_TRIPS_CTE = f"""
dated AS (
    SELECT *, {local("epoch_ms(start_ms)")} AS local_start, local_start::DATE AS trip_date,
           date_trunc('week', local_start)::DATE AS week_start
    FROM fleet_trips WHERE start_ms IS NOT NULL
)"""

GROUP_TRIPS_CTE = f"""{MEMBERS_CTE}, {DATED_TRIPS_CTE},
group_trips AS (SELECT * FROM dated JOIN members USING (vehicle_id))"""

IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY vehicle_id, start_ms
    ORDER BY landed_at DESC, end_ms DESC NULLS LAST, driver_id DESC NULLS LAST,
             distance_meters DESC NULLS LAST
) = 1"""

TRIP_CHANGED = """
new.end_ms IS DISTINCT FROM old.end_ms OR new.driver_id IS DISTINCT FROM old.driver_id
OR new.distance_meters IS DISTINCT FROM old.distance_meters"""

WEEKLY_SCORES_CTE = f"""
weekly AS (
    SELECT DISTINCT *, date_trunc('week', {local(from_iso("start_time"))})::DATE AS week_start
    FROM tag_scores
    WHERE score_type = 'vehicle' AND start_time = {to_iso(to_utc("week_start"))}
      AND end_time = {to_iso(to_utc(end_of_day("week_start + 6")))}
)"""


def events_cte(scores: str) -> str:
    return f"""
events AS (
    SELECT r.*, b.behavior_type AS event, coalesce(b.count, 0) AS amount
    FROM {scores} r, unnest(behaviors) t(b) WHERE b.behavior_type IS NOT NULL
    UNION ALL
    SELECT r.*, 'maxSpeed', 0 FROM {scores} r, unnest(speeding) t(s) WHERE s.speeding_type = 'maxSpeed'
)"""


SCORE_MATRIX_CTE = f"""{events_cte("tag_scores")},
matrix AS (
    SELECT tag_id, score_type, start_time, end_time, tag_score,
           {hours("drive_time_milliseconds")} AS drive_hours, drive_distance_meters / 1000 AS drive_km,
           (sum(amount) FILTER (event = 'harshAccel'))::BIGINT AS harshAccel,
           (sum(amount) FILTER (event = 'harshBrake'))::BIGINT AS harshBrake,
           (sum(amount) FILTER (event = 'harshTurn'))::BIGINT AS harshTurn,
           (sum(amount) FILTER (event = 'maxSpeed'))::BIGINT AS maxSpeed
    FROM events GROUP BY ALL
)"""

NOT_LOADED = "last_day NOT IN (SELECT cutoff_ts::DATE FROM loaded_rows)"

REQUESTED_PERIODS_CTE = f"""
numbered AS (
    SELECT *, len(args) = 0 AS scheduled, [try_cast(a AS INT) FOR a IN args] AS n,
           date_trunc('week', {local("requested_at")})::DATE AS monday
    FROM report_runs
),
asked AS (
    SELECT *,
        CASE WHEN scheduled THEN monday - 7
             WHEN n[3] BETWEEN 1 AND 9999 THEN try(make_date(n[3], n[2], n[1])) END AS day_a,
        CASE WHEN scheduled THEN monday - 1
             WHEN n[6] BETWEEN 1 AND 9999 THEN try(make_date(n[6], n[5], n[4])) END AS day_b,
        CASE WHEN scheduled THEN 'ok'
             WHEN len(args) <> 6 THEN 'wrong_count'
             WHEN len([a FOR a IN args IF regexp_full_match(a, '[0-9]+')]) < 6 THEN 'not_integer'
             WHEN day_a IS NULL OR day_b IS NULL THEN 'invalid_date'
             WHEN day_a > day_b THEN 'reversed' ELSE 'ok' END AS status
    FROM numbered
),
requested AS (
    SELECT run_id, requested_at, scheduled, status,
           if(status = 'ok', day_a, NULL) AS first_day, if(status = 'ok', day_b, NULL) AS last_day
    FROM asked
)"""

PENDING_PERIODS_QUERY = f"""
WITH {REQUESTED_PERIODS_CTE}
SELECT run_id, first_day, last_day, {end_of_day("last_day")} AS cutoff_ts
FROM requested WHERE status = 'ok' AND {NOT_LOADED}
QUALIFY row_number() OVER (PARTITION BY last_day ORDER BY requested_at, run_id) = 1
"""


def periods(*ranges: tuple[str, str]) -> str:
    rows = ", ".join(f"(DATE '{first}', DATE '{last}')" for first, last in ranges)
    return f"SELECT * FROM (VALUES {rows}) t(first_day, last_day)"


def weeks(first_monday: str, count: int) -> str:
    return f"""SELECT DATE '{first_monday}' + 7 * n::INT AS first_day, first_day + 6 AS last_day
               FROM range({count}) t(n)"""


def scorecard(period_rows: str) -> str:
    return f"""
WITH periods AS ({period_rows}), {GROUP_TRIPS_CTE}, {SCORE_MATRIX_CTE},
counted AS (
    SELECT last_day, group_name, {ASSIGNMENT_METRICS}
    FROM group_trips JOIN periods ON trip_date BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT group_id, group_name, assigned_trips, total_trips, assigned_ratio, tag_score AS group_score,
       drive_hours, drive_km, harshAccel, harshBrake, harshTurn, maxSpeed,
       {end_of_day("last_day")} AS cutoff_ts
FROM (SELECT first_day, last_day, reporting.* FROM periods, reporting)
LEFT JOIN counted USING (last_day, group_name)
LEFT JOIN matrix ON tag_id = group_id AND score_type = 'vehicle'
     AND start_time = {to_iso(to_utc("first_day"))} AND end_time = {to_iso(to_utc(end_of_day("last_day")))}
"""
