"""Input table schemas, as Spark DDL strings.

Ids are strings. Timestamps are timezone-naive and in UTC, except `cutoff_ts`, which is in local
time. Columns ending in `_ms` are epoch milliseconds.
"""

_EMBEDDED_TAGS_TYPE = "ARRAY<STRUCT<id: STRING, name: STRING, parent_tag_id: STRING>>"

TAGS = "id STRING, name STRING, parent_tag_id STRING"

VEHICLES = f"id STRING, name STRING, tags {_EMBEDDED_TAGS_TYPE}"

VEHICLE_SNAPSHOTS = (
    f"id STRING, pulled_at TIMESTAMP_NTZ, name STRING, tags {_EMBEDDED_TAGS_TYPE}"
)

TRIPS = """
    vehicle_id STRING, start_ms BIGINT, end_ms BIGINT, driver_id STRING,
    distance_meters BIGINT, landed_at TIMESTAMP_NTZ
"""

SCORES = """
    tag_id STRING, score_type STRING, start_time STRING, end_time STRING,
    tag_score BIGINT, drive_time_milliseconds BIGINT, drive_distance_meters BIGINT,
    behaviors ARRAY<STRUCT<behavior_type: STRING, count: BIGINT>>,
    speeding ARRAY<STRUCT<speeding_type: STRING, duration_milliseconds: BIGINT>>
"""

LIST_PAGES = """
    response_id BIGINT, scan_id BIGINT, endpoint STRING,
    score_type STRING, start_time STRING, end_time STRING, after_cursor STRING,
    attempt INT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING
"""

# Landed pages also record the slice of the list that the scan requested, as URL parameters; null for a full list.
LANDED_LIST_PAGES = f"{LIST_PAGES}, slice STRING"

TRIP_PAGES = """
    request_id BIGINT, vehicle_id STRING, period_start_ms BIGINT, period_end_ms BIGINT,
    attempt INT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING
"""

REPORT_RUNS = "run_id BIGINT, requested_at TIMESTAMP_NTZ, args ARRAY<STRING>"

LOADED_ROWS = "cutoff_ts TIMESTAMP_NTZ, group_id STRING, group_name STRING, loaded_at TIMESTAMP_NTZ"
