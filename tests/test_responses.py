"""Tests for parsing landed API responses. All bodies, including the malformed ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from roadtally import Tables, schemas, workspace
from roadtally.functions import responses
from roadtally.plans.ingest import IncompleteExtractError, resolve_request_outcomes
from roadtally.queries.ingest import scan_records
from roadtally.sources import lists, records
from roadtally.sources.cursors import CursorTraversal
from roadtally.sources.landing import LandingZone
from roadtally.sources.parsed import ParsedLanding
from roadtally.sources.trip_responses import get_first_successful_trips, parse_attempts
from tests.support import plan_of, collect_sorted_rows, table

FETCHED_AT = datetime(2022, 3, 13, 2, 30, 0, 123456)


def page(
    response_id,
    cursor,
    next_cursor=None,
    data=(),
    scan_id=1,
    endpoint="tags",
    status=200,
):
    pagination = {"endCursor": next_cursor, "hasNextPage": next_cursor is not None}
    body = json.dumps({"data": data, "pagination": pagination})
    return (
        response_id,
        scan_id,
        endpoint,
        None,
        None,
        None,
        cursor,
        1,
        FETCHED_AT,
        status,
        body,
    )


def make_trip_response(request_id, attempt, status, body):
    return (request_id, "101", 0, 1, attempt, FETCHED_AT, status, body)


def accepted(*pages):
    return CursorTraversal(table(schemas.LIST_PAGES, pages)).accepted_pages()


def reference_pagination(pages):
    """Traverse one scan in plain Python and return (finished, visited response IDs, resume cursor)."""
    first_success_by_cursor = {
        row[6]: row for row in sorted(pages, reverse=True) if row[9] == 200
    }
    cursor, visited = None, {}
    while cursor not in visited:
        if cursor not in first_success_by_cursor:
            return False, list(visited.values()), cursor
        visited[cursor] = first_success_by_cursor[cursor][0]
        cursor = (
            json.loads(first_success_by_cursor[cursor][10])["pagination"]["endCursor"]
            or None
        )
    return True, list(visited.values()), None


def test_body_must_be_single_complete_json_object():
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    truncated_or_invalid = [
        "",
        None,
        "null",
        "5",
        "[{}]",
        '{"a": [1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    trailing_content = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        '{"trips":[{"startMs":1}]},{}] junk',
    ]
    bodies = valid + truncated_or_invalid + trailing_content
    pages_df = table(
        schemas.TRIP_PAGES,
        [make_trip_response(n, 1, 200, body) for n, body in enumerate(bodies)],
    )

    errors = collect_sorted_rows(
        pages_df.select("request_id", responses.response_error())
    )
    assert [error for _, error in errors] == [
        None if body in valid else "malformed" for body in bodies
    ]


@pytest.mark.parametrize("block_size", [1, 7, 100_000])
def test_cursor_traversal_matches_reference_on_random_scans(block_size):
    rng = random.Random(block_size)
    scans = {}
    for scan_id in range(60):
        cursors = [None, *map(str, range(1, rng.randint(1, 20)))]
        links = list(zip(cursors, [*cursors[1:], None]))
        links += [
            (rng.choice(cursors), rng.choice([*cursors, "", "lost"])) for _ in range(3)
        ]
        if scan_id % 2:
            rng.shuffle(links)
        scans[scan_id] = [
            page(
                100 * scan_id + n,
                *link,
                scan_id=scan_id,
                status=rng.choice([200] * 30 + [500]),
            )
            for n, link in enumerate(links)
        ]
    expected = {
        scan_id: reference_pagination(pages) for scan_id, pages in scans.items()
    }
    traversal = CursorTraversal(
        table(schemas.LIST_PAGES, sum(scans.values(), [])), block_size
    )

    assert collect_sorted_rows(
        traversal.summary(), "scan_id", "finished", "pages", "resume_cursor"
    ) == [
        (scan_id, finished, len(response_ids), cursor)
        for scan_id, (finished, response_ids, cursor) in expected.items()
    ]
    assert collect_sorted_rows(traversal.accepted_pages(), "response_id") == sorted(
        (response_id,)
        for finished, response_ids, _ in expected.values()
        if finished
        for response_id in response_ids
    )


def test_deduplicates_to_latest_record_and_casts_numeric_ids_to_string():
    pages = [
        page(
            1,
            None,
            "a",
            [{"id": 1, "name": "old"}, {"name": "no id"}, 7, None, {"id": "2"}],
        ),
        page(
            2,
            "a",
            None,
            [{"id": "1", "name": "zz"}, {"id": 1, "name": " Ñu ", "parentTagId": 2}],
        ),
    ]
    tags_df = lists.parse_tags(accepted(*pages))
    assert collect_sorted_rows(tags_df) == [("1", " Ñu ", "2"), ("2", None, None)]


def test_measure_with_wrong_type_becomes_null_without_dropping_record():
    values = [85, "85", "n/a", 85.5, True, [85], {"value": 85}, 10**30]
    data = [
        {"tagId": n, "tagScore": value, "driveDistanceMeters": 5}
        for n, value in enumerate(values)
    ]
    pages_df = accepted(page(1, None, None, data, endpoint="tag_scores"))

    scores = collect_sorted_rows(
        lists.parse_scores(pages_df), "tag_score", "drive_distance_meters"
    )
    assert scores == [(85, 5)] + [(None, 5)] * 7


def test_trips_come_only_from_first_successful_attempt():
    first_success = make_trip_response(
        1, 2, 200, '{"trips": [{"startMs": 5, "driverId": 0, "x": {}}, {"endMs": 9}]}'
    )
    truncated = make_trip_response(1, 1, 200, '{"trips": [{')
    second_success = make_trip_response(1, 3, 200, '{"trips": [{}]}')
    pages_df = table(
        schemas.TRIP_PAGES, [truncated, first_success, first_success, second_success]
    )
    trips_df = get_first_successful_trips(parse_attempts(pages_df))
    assert collect_sorted_rows(
        trips_df, "position", "start_ms", "end_ms", "driver_id"
    ) == [
        (1, 5, None, "0"),
        (2, None, 9, None),
    ]


def test_strict_mode_raises_after_recording_skipped_requests(spark, folder):
    successful_request = [
        make_trip_response(1, 1, 500, None),
        make_trip_response(1, 2, 200, "{}"),
    ]
    skipped_request = [
        make_trip_response(2, 1, None, None),
        make_trip_response(2, 3, 429, "{}"),
        make_trip_response(2, 4, 200, "{}"),
    ]

    resolve_request_outcomes(
        table(schemas.TRIP_PAGES, successful_request), f"{folder}/none", strict=True
    )
    with pytest.raises(IncompleteExtractError, match="1 requests"):
        resolve_request_outcomes(
            table(schemas.TRIP_PAGES, successful_request + skipped_request),
            f"{folder}/one",
            strict=True,
        )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/one")) == [
        (2, "101", 3, "skipped", "http_429", None)
    ]


def test_responses_round_trip_through_landing_zone(spark, folder):
    pages = [
        make_trip_response(1, 1, 200, '{"a": "ñ\\n "}\n'),
        make_trip_response(2, 1, None, None),
        make_trip_response(3, 1, 200, ""),
    ]
    landing = LandingZone(spark, folder)
    landing.add_trip_pages(table(schemas.TRIP_PAGES, pages))
    assert collect_sorted_rows(landing.trip_pages) == pages
    assert landing.list_pages.isEmpty()


def test_large_body_is_landed_and_parsed_without_truncation(spark, folder):
    trips = [{"startMs": n, "note": "x" * 100} for n in range(200_000)]
    landing = LandingZone(spark, folder)
    landing.add_trip_pages(
        table(
            schemas.TRIP_PAGES,
            [make_trip_response(1, 1, 200, json.dumps({"trips": trips}))],
        )
    )
    assert get_first_successful_trips(
        parse_attempts(landing.trip_pages)
    ).count() == len(trips)


def test_schema_inference_preserves_all_records_and_fields(spark, any_tables):
    source_records = []
    for row in set(
        Tables(spark, any_tables).trip_pages.filter("http_status = 200").collect()
    ):
        try:
            source_records += [
                record
                for record in json.loads(row.body)["trips"]
                if isinstance(record, dict)
            ]
        except (ValueError, TypeError, KeyError):
            continue
    inferred_df = scan_records(spark, any_tables)

    assert set(inferred_df.columns) == {
        field for record in source_records for field in record
    }
    assert Counter(collect_sorted_rows(inferred_df, "startMs", "driverId")) == Counter(
        (
            record.get("startMs"),
            None if record.get("driverId") is None else str(record["driverId"]),
        )
        for record in source_records
    )


def test_malformed_array_element_keeps_position_without_affecting_other_elements():
    vehicles = [
        {"id": 1, "tags": [{"id": 11, "parentTagId": 1}, 12, [], {"id": 13}]},
        {"id": 2, "tags": "none"},
    ]
    behaviors = [
        {"behaviorType": "a", "count": 3},
        7,
        {"behaviorType": "b", "count": 4},
    ]
    scores = [
        {
            "tagId": 1,
            "behaviors": behaviors,
            "speeding": ["x", {"durationMilliseconds": 5}],
            "tagScore": 9,
        }
    ]
    pages_df = accepted(
        page(1, None, None, vehicles, 1, "vehicles"),
        page(2, None, None, scores, 2, "tag_scores"),
    )

    def normalize_entries(entries):
        return entries and [
            tuple(entry) if entry and any(entry) else None for entry in entries
        ]

    assert [
        normalize_entries(tags)
        for _, tags in collect_sorted_rows(lists.parse_vehicles(pages_df), "id", "tags")
    ] == [
        [("11", None, "1"), None, None, ("13", None, None)],
        None,
    ]
    score = lists.parse_scores(pages_df).first()
    assert normalize_entries(score.behaviors) == [("a", 3), None, ("b", 4)]
    assert (
        normalize_entries(score.speeding) == [None, (None, 5)] and score.tag_score == 9
    )


def test_duplicate_json_key_uses_last_value_without_dropping_records():
    body = (
        '{"trips": [{"a": 1}, {"b": 1, "b": "2"}, {"a": 3, "c": {"d": 1, "d": 2}}, {}]}'
    )
    duplicate_pages_df = table(
        schemas.TRIP_PAGES, [make_trip_response(1, 1, 200, body)] * 2
    )
    pages_df = records.union_responses(table(schemas.LIST_PAGES), duplicate_pages_df)
    assert collect_sorted_rows(records.profile_fields(pages_df)) == [
        ("trips", "a", "number", 2, 0.5),
        ("trips", "b", "string", 1, 0.25),
        ("trips", "c", "object", 1, 0.25),
    ]
    assert collect_sorted_rows(
        records.parse_with_inferred_schema(pages_df, "trips"), "a", "b", "c.d"
    ) == [
        (1, None, None),
        (3, None, 2),
        (None, "2", None),
        (None, None, None),
    ]


def test_landed_files_are_scanned_once_and_bodies_are_not_shuffled(
    spark, folder, monkeypatch
):
    landing, original_write_table, plans = (
        LandingZone(spark, folder),
        workspace.write_table,
        [],
    )
    landing.add_list_pages(table(schemas.LIST_PAGES, [page(1, None)]))
    landing.add_trip_pages(
        table(schemas.TRIP_PAGES, [make_trip_response(1, 1, 200, "{}")])
    )

    def capture_plan_and_write(df, path):
        plans.append(plan_of(df))
        return original_write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", capture_plan_and_write)
    parsed = ParsedLanding.of(landing)
    plans += map(
        plan_of,
        [
            *vars(parsed.fleet).values(),
            parsed.malformed_responses(),
            parsed.unfinished_scans(),
        ],
    )
    assert sum(plan.count("FileScan json") for plan in plans) == 2
    assert not any("Exchange" in plan and "body#" in plan for plan in plans)
