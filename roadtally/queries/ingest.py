"""Ingestion queries: parse raw API responses into typed tables and report extract status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.groups import get_group_members, explode_vehicle_tags
from roadtally.operators.periods import Period
from roadtally.operators.scores import with_list_totals
from roadtally.plans.ingest import resolve_request_outcomes
from roadtally.queries import sql_parts as sql
from roadtally.sinks.parquet import write_table
from roadtally.sources import lists, records
from roadtally.sources.cursors import CursorTraversal
from roadtally.sources.tables import Tables
from roadtally.sources.trip_responses import (
    REQUEST_KEY,
    get_first_successful_trips,
    find_pending_requests,
    parse_attempts,
)
from roadtally.workspace import new_scratch_path

FETCHED_WEEKS = tuple(Period(date(2023, 1, 9), date(2023, 1, 22)).weeks())

_CURSOR_CHAINS_CTE = f"""
RECURSIVE responses AS (SELECT DISTINCT *, {sql.IS_VALID_RESPONSE} AS good FROM list_pages),
pages AS MATERIALIZED (
    SELECT *, try_cast(body AS JSON) AS doc,
           CASE WHEN 'true' IN ((doc->'$.pagination.hasNextPage')::VARCHAR,
                                (doc->'$.pagination.has_next_page')::VARCHAR)
                THEN nullif(doc->>'$.pagination.endCursor', '') END AS next_cursor
    FROM responses WHERE good
    QUALIFY row_number() OVER (PARTITION BY scan_id, endpoint, after_cursor ORDER BY response_id) = 1
),
chain AS (
    SELECT scan_id, endpoint, response_id, next_cursor FROM pages WHERE after_cursor IS NULL
    UNION
    SELECT p.scan_id, p.endpoint, p.response_id, p.next_cursor FROM chain c JOIN pages p
    ON p.scan_id = c.scan_id AND p.endpoint = c.endpoint AND p.after_cursor = c.next_cursor
),
broken AS (
    SELECT scan_id, endpoint, next_cursor AS resume_cursor FROM chain c ANTI JOIN pages p
    ON p.scan_id = c.scan_id AND p.endpoint = c.endpoint AND p.after_cursor = c.next_cursor
    WHERE next_cursor IS NOT NULL
),
taken AS (SELECT *, doc->'$.data[*]' AS entries FROM pages SEMI JOIN chain USING (response_id)),
records AS (
    SELECT endpoint, score_type, start_time, end_time, response_id,
           unnest(entries) AS record, generate_subscripts(entries, 1) AS entry
    FROM taken ANTI JOIN broken USING (scan_id, endpoint)
)"""


def _latest_record_sql(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY response_id DESC, entry DESC) = 1"


def _json_integer_sql(json_expr: str, field: str) -> str:
    field_expr = f"json_extract({json_expr}, '{field}')"
    return f"CASE WHEN json_type({field_expr}) IN ('BIGINT', 'UBIGINT') THEN try_cast({field_expr} AS BIGINT) END"


def _json_array_sql(field: str) -> str:
    """Build SQL to extract a JSON array field, yielding NULL (not []) if missing or not an array."""
    return f"if(json_type(record, '$.{field}') = 'ARRAY', json_extract(record, '$.{field}[*]'), NULL)"


def _load_accepted_pages(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return lists.accepted_pages(Tables(spark, data_dir).list_pages, endpoint)


def scan_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each paginated scan: completion status, page and record counts, and resume cursor."""
    return CursorTraversal(Tables(spark, data_dir).list_pages).summary()


SCAN_CURSOR_PAGES_SQL = f"""
WITH {_CURSOR_CHAINS_CTE},
scans AS (SELECT scan_id, endpoint, count(*) FILTER (NOT good) AS failed FROM responses GROUP BY ALL),
held AS (SELECT scan_id, endpoint, count(*) AS n, sum(len(entries)) AS size FROM taken GROUP BY ALL)
SELECT scan_id, endpoint, n IS NOT NULL AND resume_cursor IS NULL AS finished, coalesce(n, 0) AS pages,
       coalesce(size, 0)::BIGINT AS records, failed AS failed_responses, resume_cursor
FROM scans LEFT JOIN held USING (scan_id, endpoint) LEFT JOIN broken USING (scan_id, endpoint)
"""


def scan_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed tag table from completed tag scans and return it."""
    tags = lists.parse_tags(_load_accepted_pages(spark, data_dir, lists.TAGS))
    stored_tags = write_table(tags, new_scratch_path(spark, "tags"))
    return stored_tags.withColumnsRenamed({"id": "tag_id", "name": "tag_name"})


PARSED_TAGS_SQL = f"""
WITH {_CURSOR_CHAINS_CTE}
SELECT record->>'id' AS id, record->>'name' AS name, record->>'parentTagId' AS parent_tag_id
FROM records WHERE endpoint = 'tags' AND id IS NOT NULL {_latest_record_sql("id")}
"""
SCAN_TAGS_SQL = (
    f"SELECT id AS tag_id, name AS tag_name, parent_tag_id FROM ({PARSED_TAGS_SQL})"
)


def scan_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed vehicle table with nested tags and return it exploded to one row per tag."""
    vehicles = lists.parse_vehicles(
        _load_accepted_pages(spark, data_dir, lists.VEHICLES)
    )
    return explode_vehicle_tags(
        write_table(vehicles, new_scratch_path(spark, "vehicles"))
    )


PARSED_VEHICLES_SQL = f"""
WITH {_CURSOR_CHAINS_CTE}
SELECT record->>'id' AS id, record->>'name' AS name,
       [struct_pack(id := t->>'id', name := t->>'name', parent_tag_id := t->>'parentTagId')
        FOR t IN json_extract(record, '$.tags[*]')] AS tags
FROM records WHERE endpoint = 'vehicles' AND id IS NOT NULL {_latest_record_sql("id")}
"""
SCAN_VEHICLES_SQL = f"""
SELECT id AS vehicle_id, n::INT AS position, name AS vehicle_name, tags[n].id AS tag_id,
       tags[n].name AS tag_name, tags[n].parent_tag_id AS parent_tag_id
FROM ({PARSED_VEHICLES_SQL}), unnest(if(len(tags) > 0, generate_series(1, len(tags)), [0])) t(n)
"""


def scan_tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed score table and return it with its behavior and speeding arrays summed."""
    scores = lists.parse_scores(_load_accepted_pages(spark, data_dir, lists.SCORES))
    return with_list_totals(write_table(scores, new_scratch_path(spark, "scores")))


PARSED_SCORES_SQL = f"""
WITH {_CURSOR_CHAINS_CTE}
SELECT record->>'tagId' AS tag_id, score_type, start_time, end_time,
       {_json_integer_sql("record", "tagScore")} AS tag_score,
       {_json_integer_sql("record", "driveTimeMilliseconds")} AS drive_time_milliseconds,
       {_json_integer_sql("record", "driveDistanceMeters")} AS drive_distance_meters,
       [struct_pack(behavior_type := b->>'behaviorType', count := {_json_integer_sql("b", "count")})
        FOR b IN {_json_array_sql("behaviors")}] AS behaviors,
       [struct_pack(speeding_type := s->>'speedingType',
                    duration_milliseconds := {_json_integer_sql("s", "durationMilliseconds")})
        FOR s IN {_json_array_sql("speeding")}] AS speeding
FROM records WHERE endpoint = 'tag_scores' AND tag_id IS NOT NULL
{_latest_record_sql("tag_id, score_type, start_time, end_time")}
"""
SCAN_TAG_SCORES_SQL = f"""
SELECT * EXCLUDE (behaviors, speeding),
       {sql.behavior_sum()} AS behavior_count, {sql.speeding_sum()} AS speeding_ms
FROM ({PARSED_SCORES_SQL})
"""


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trip table from each request's first successful response and return it."""
    trips = get_first_successful_trips(
        parse_attempts(Tables(spark, data_dir).trip_pages)
    )
    return write_table(trips, new_scratch_path(spark, "trips")).drop(
        "distance_meters", "landed_at"
    )


GOOD_TRIP_PAGES_SQL = f"""
SELECT DISTINCT *, try_cast(body AS JSON)->'$.trips[*]' AS entries FROM trip_pages WHERE {sql.IS_VALID_RESPONSE}
"""
TRIP_FIELDS_SQL = f"""
vehicle_id, {_json_integer_sql("trip", "startMs")} AS start_ms, {_json_integer_sql("trip", "endMs")} AS end_ms,
trip->>'driverId' AS driver_id
"""
FETCHED_DELIVERIES_SQL = f"""
SELECT {TRIP_FIELDS_SQL}, {_json_integer_sql("trip", "distanceMeters")} AS distance_meters, fetched_at AS landed_at
FROM (SELECT vehicle_id, fetched_at, unnest(entries) AS trip FROM ({GOOD_TRIP_PAGES_SQL}))
"""
SCAN_TRIPS_SQL = f"""
WITH firsts AS (
    FROM ({GOOD_TRIP_PAGES_SQL}) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
)
SELECT request_id, n::INT AS position, {TRIP_FIELDS_SQL}
FROM (SELECT request_id, vehicle_id, unnest(entries) AS trip, generate_subscripts(entries, 1) AS n
      FROM firsts)
"""


def scan_tolerant(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each trip request's outcome within three attempts. If `strict`, raise on any skip."""
    trip_pages = Tables(spark, data_dir).trip_pages
    return resolve_request_outcomes(
        trip_pages, new_scratch_path(spark, "skipped-requests"), strict
    )


SCAN_TOLERANT_SQL = f"""
SELECT request_id, vehicle_id, attempt, if(good, 'ok', 'skipped') AS outcome,
       CASE WHEN good THEN NULL WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 200 THEN 'malformed' ELSE 'http_' || http_status END AS error,
       CASE WHEN good THEN len(try_cast(body AS JSON)->'$.trips[*]') END AS trips
FROM (SELECT *, {sql.IS_VALID_RESPONSE} AS good FROM trip_pages WHERE attempt BETWEEN 1 AND 3)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY good DESC, if(good, attempt, -attempt)) = 1
"""


def trip_fetch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending trip requests needed to resume an interrupted extract."""
    tables = Tables(spark, data_dir)
    members = get_group_members(tables.vehicles, tables.tags)
    return find_pending_requests(members, FETCHED_WEEKS, tables.trip_pages).select(
        *REQUEST_KEY, "group_name", "failed_attempts"
    )


TRIP_FETCH_RESUME_SQL = f"""
WITH {sql.MEMBERS_CTE},
needed AS (
    SELECT vehicle_id, epoch_ms({sql.to_utc("first_day")}) AS period_start_ms,
           epoch_ms({sql.to_utc(sql.end_of_day("last_day"))}) AS period_end_ms, group_name
    FROM members, ({sql.weeks("2023-01-09", 2)})
)
SELECT needed.*, count(attempt) AS failed_attempts
FROM needed LEFT JOIN (SELECT DISTINCT * FROM trip_pages) USING (vehicle_id, period_start_ms, period_end_ms)
GROUP BY ALL HAVING NOT bool_or({sql.IS_VALID_RESPONSE})
"""


def record_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in API records to detect schema drift."""
    tables = Tables(spark, data_dir)
    return records.profile_fields(
        records.union_responses(tables.list_pages, tables.trip_pages)
    )


RECORD_SCHEMA_PROFILE_SQL = f"""
WITH entries AS (
    SELECT endpoint AS source, unnest(try_cast(body AS JSON)->'$.data[*]') AS record
    FROM (SELECT DISTINCT * FROM list_pages WHERE {sql.IS_VALID_RESPONSE})
    UNION ALL SELECT 'trips', unnest(entries) FROM ({GOOD_TRIP_PAGES_SQL})
),
records AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total FROM entries WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT source, total, field, lower(json_type(record, '/' || field)) AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
)
SELECT source, field,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
       count(*) AS records, count(*) / any_value(total) AS share
FROM fields GROUP BY ALL
"""


def scan_records(
    spark: SparkSession, data_dir: str, source: str = "trips"
) -> DataFrame:
    """Parse one source's records with an inferred schema, including undeclared fields.

    Struct and array columns are serialized as JSON strings.
    """
    tables = Tables(spark, data_dir)
    pages = records.union_responses(tables.list_pages, tables.trip_pages)
    parsed_records = records.parse_with_inferred_schema(pages, source)
    nested_columns = [
        name
        for name, dtype in parsed_records.dtypes
        if dtype.startswith(("struct", "array"))
    ]
    return parsed_records.withColumns(
        {name: F.to_json(f"`{name}`") for name in nested_columns}
    )
