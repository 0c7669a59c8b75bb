"""Test streaming jobs across restarts and crashes. Their results are also compared with SQL."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.operators.groups import get_group_members
from roadtally.sinks import versioned
from roadtally.streaming.files import (
    ParquetFileSource,
    run_available_now,
    run_continuously,
    for_each_batch,
)
from roadtally.streaming.replay import ReplaySource, replay
from roadtally.streaming.responses import FetchHealth, RunningAssignment
from roadtally.streaming.scorecards import LiveScorecard, WeekFinalizer
from roadtally.streaming.trips import CurrentTrips, UnassignedAlerts
from roadtally.streaming.vehicles import GroupChangeTracker
from tests.small_fleet import EXPECTED_SCORECARD, SCORES, TRIPS, fleet
from tests.support import (
    DAY,
    HOUR,
    build_arrow_table,
    failing_call,
    ms,
    collect_sorted_rows,
    count_parquet_rows,
    table,
    ms_to_utc,
)

MONDAY_MS = ms("2024-01-08")
T0, T1, T2, T3 = (datetime(2024, 1, 9) + timedelta(hours=n) for n in range(4))
FILE_COUNTER = count()


@pytest.fixture
def inbox(spark, folder):
    return lambda schema, **options: ParquetFileSource(
        spark, f"{folder}/inbox-{next(FILE_COUNTER)}", schema, **options
    )


def write_input_file(source, *rows):
    pq.write_table(
        build_arrow_table(source.schema, rows),
        Path(source.path, f"{next(FILE_COUNTER)}.parquet"),
    )


def crash_and_resume(writers, target, method_name, after):
    with failing_call(target, method_name, after=after), pytest.raises(
        StreamingQueryException, match="killed"
    ):
        run_available_now(*writers)
    run_available_now(*writers)


def test_replay_delivers_each_row_once_in_arrival_order(spark, folder, inbox):
    df = spark.range(90).select((F.col("id") % 30).alias("arrival"))
    source = ReplaySource(df, F.col("arrival"), inbox("arrival BIGINT"))
    batches = []
    replay(
        [source],
        for_each_batch(
            source.inbox.stream(),
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
            folder,
        ),
    )

    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(df)


def test_run_continuously_stops_all_queries_when_one_fails(spark, folder, inbox):
    def fail_batch(batch_df, batch_id):
        raise OSError("the job was killed")

    trips = inbox(schemas.TRIPS)
    healthy_writer = for_each_batch(
        trips.stream(), lambda batch_df, batch_id: None, f"{folder}/healthy"
    )
    write_input_file(trips, *TRIPS)
    with pytest.raises(StreamingQueryException, match="killed"):
        run_continuously(
            healthy_writer,
            for_each_batch(trips.stream(), fail_batch, f"{folder}/failing"),
            every="1 second",
        )
    assert not spark.streams.active


def test_live_scorecard_counts_retried_batch_once(folder, inbox):
    trips = inbox(schemas.TRIPS)
    scores = inbox(schemas.SCORES)
    job = LiveScorecard(fleet().vehicles, fleet().tags, f"{folder}/job")
    writer = job.writer(trips.stream(), scores.stream())

    write_input_file(scores, *SCORES)
    run_available_now(writer)
    assert job.read().isEmpty()

    write_input_file(trips, *TRIPS[:4])
    crash_and_resume([writer], job.table, "fold", after=True)
    write_input_file(trips, *TRIPS[4:])
    run_available_now(writer)
    assert collect_sorted_rows(job.read()) == EXPECTED_SCORECARD


def test_week_is_finalized_at_deadline_and_unchanged_by_late_data(folder, inbox):
    deadline = ms("2024-01-16")
    trips = inbox(schemas.TRIPS)
    job = WeekFinalizer(
        get_group_members(fleet().vehicles, fleet().tags), f"{folder}/job"
    )
    writers = [job.writer(trips.stream())]

    future_trip = ("101", MONDAY_MS + 365 * DAY, None, "7", None, T0)
    on_time_trip = ("102", MONDAY_MS, None, "0", None, ms_to_utc(deadline - 1))
    write_input_file(
        trips, ("101", MONDAY_MS, None, "7", None, T0), on_time_trip, future_trip
    )
    run_available_now(*writers)
    assert job.closed.read().isEmpty()

    write_input_file(trips, ("unlisted", None, None, None, None, ms_to_utc(deadline)))
    crash_and_resume(writers, job.closed, "append", after=True)
    expected = [(date(2024, 1, 8), "EC-01", 1, 2, 0.5)]
    assert collect_sorted_rows(job.closed.read()) == expected

    late_trip = ("101", MONDAY_MS + HOUR, None, "7", None, ms_to_utc(deadline))
    write_input_file(trips, late_trip)
    run_available_now(*writers)
    assert collect_sorted_rows(job.closed.read()) == expected
    assert collect_sorted_rows(job.late.read().drop("batch")) == [late_trip]


@pytest.mark.parametrize(("disorder", "counted"), [("0 seconds", 1), ("2 hours", 2)])
def test_out_of_order_row_is_counted_or_routed_to_late_table(
    folder, inbox, disorder, counted
):
    deadline = ms("2024-01-16")
    trips = inbox(schemas.TRIPS)
    job = WeekFinalizer(
        get_group_members(fleet().vehicles, fleet().tags),
        f"{folder}/job",
        disorder=disorder,
    )
    writer = job.writer(trips.stream())

    write_input_file(
        trips,
        ("101", MONDAY_MS, None, "7", None, T0),
        ("x", None, None, None, None, ms_to_utc(deadline + HOUR)),
    )
    run_available_now(writer)
    out_of_order_trip = ("102", MONDAY_MS, None, "7", None, ms_to_utc(deadline - 1000))
    write_input_file(
        trips,
        out_of_order_trip,
        ("x", None, None, None, None, ms_to_utc(deadline + 2 * HOUR)),
    )
    crash_and_resume([writer], job.tally, "fold", after=True)

    assert collect_sorted_rows(job.closed.read(), "total_trips") == [(counted,)]
    assert collect_sorted_rows(job.late.read().drop("batch")) == [out_of_order_trip] * (
        2 - counted
    )


def test_late_correction_appends_one_row_until_partition_is_compacted(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 3)
    job = CurrentTrips(spark, folder)
    job.absorb(
        table(
            schemas.TRIPS,
            [(str(n), MONDAY_MS, None, "0", None, T0) for n in range(5000)],
        )
    )
    job.absorb(table(schemas.TRIPS, [("7", MONDAY_MS, None, "ann", None, T2)]))
    assert count_parquet_rows(folder) == 5001
    assert versioned.VersionedTable.open(spark, folder).read().count() == 5000

    job.absorb(table(schemas.TRIPS, [("7", MONDAY_MS, None, "bo", None, T1)]))
    assert [len(layers) for layers in job.table.latest().folders.values()] == [1]
    assert collect_sorted_rows(job.read().groupBy("driver_id").count()) == [
        ("0", 4999),
        ("ann", 1),
    ]


def test_late_unassigned_trip_appends_one_state_row(spark, folder, inbox):
    trips = inbox(schemas.TRIPS)
    job = UnassignedAlerts(spark, f"{folder}/job")
    writer = job.writer(trips.stream())
    write_input_file(
        trips, *((str(n // 2), MONDAY_MS + n, None, "0", None, T0) for n in range(5000))
    )
    run_available_now(writer)
    write_input_file(trips, ("7", MONDAY_MS + HOUR, None, "0", None, T1))
    run_available_now(writer)
    assert count_parquet_rows(job.sightings.path) == 5001
    assert collect_sorted_rows(job.read()) == [("7", date(2024, 1, 8), T1)]


def test_stale_record_does_not_overwrite_newer_record(spark, folder, inbox):
    trips = inbox(schemas.TRIPS, max_files_per_batch=1)
    job = CurrentTrips(spark, f"{folder}/job")
    writer = job.writer(trips.stream())
    latest_trip = ("1", MONDAY_MS, None, "7", None, T1)
    other_trip = ("1", MONDAY_MS + DAY, 5, "0", 1, T0)

    write_input_file(trips, latest_trip, ("1", None, 5, "7", 1, T3))
    write_input_file(
        trips,
        ("1", MONDAY_MS, 5, "9", 1, T0),
        ("1", MONDAY_MS, None, None, 9, T1),
        other_trip,
    )
    crash_and_resume([writer], job.table, "append", after=True)
    assert collect_sorted_rows(job.read()) == [latest_trip, other_trip]
    assert job.table.latest().version == 2


@pytest.mark.parametrize("state_was_saved", [False, True])
def test_alert_is_emitted_once_in_batch_that_reaches_threshold(
    spark, folder, inbox, state_was_saved
):
    trips = inbox(schemas.TRIPS)
    job = UnassignedAlerts(spark, f"{folder}/job")
    writer = job.writer(trips.stream())

    def make_unassigned_trip(hour, landed_at):
        return ("1", MONDAY_MS + hour * HOUR, None, "0", None, landed_at)

    write_input_file(
        trips,
        make_unassigned_trip(1, T0),
        make_unassigned_trip(2, T0),
        make_unassigned_trip(2, T1),
    )
    run_available_now(writer)
    write_input_file(
        trips,
        make_unassigned_trip(1, T1),
        make_unassigned_trip(4, T2),
        make_unassigned_trip(3, T3),
    )
    crash_and_resume([writer], job.sightings, "append", after=state_was_saved)
    write_input_file(trips, make_unassigned_trip(5, T3))
    run_available_now(writer)

    assert collect_sorted_rows(job.alerts.read()) == [("1", date(2024, 1, 8), T2, 1)]
    assert job.sightings.read().count() == 3


@pytest.mark.parametrize("state_was_saved", [False, True])
def test_group_change_is_emitted_once(folder, inbox, state_was_saved):
    snapshots = inbox(schemas.VEHICLE_SNAPSHOTS)
    job = GroupChangeTracker(fleet().tags, f"{folder}/job")
    writer = job.writer(snapshots.stream())

    def make_snapshot(vehicle_id, pulled_at, parent_tag_id):
        return (vehicle_id, pulled_at, None, [("depot", None, parent_tag_id)])

    write_input_file(
        snapshots,
        make_snapshot("a", T0, "1"),
        make_snapshot("b", T0, "no group"),
        make_snapshot("b", T1, None),
    )
    run_available_now(writer)
    write_input_file(
        snapshots,
        make_snapshot("a", T2, "2"),
        make_snapshot("a", T2, "2"),
        make_snapshot("a", T3, None),
        make_snapshot("c", T3, "1"),
    )
    write_input_file(
        snapshots,
        make_snapshot("a", T0, "1"),
        make_snapshot("b", T0 + timedelta(minutes=1), "1"),
    )
    crash_and_resume([writer], job.last_seen, "replace", after=state_was_saved)
    assert collect_sorted_rows(job.read()) == [
        ("a", T2, "1", "2"),
        ("a", T3, "2", None),
    ]


def test_failed_response_is_quarantined_without_overwriting_counts(
    spark, folder, inbox
):
    pages = inbox(schemas.TRIP_PAGES)
    job = RunningAssignment(spark, f"{folder}/job")
    writer = job.writer(pages.stream())

    def make_response(request_id, fetched_at, status, body):
        return (
            request_id,
            "1",
            MONDAY_MS,
            MONDAY_MS + DAY,
            1,
            fetched_at,
            status,
            body,
        )

    write_input_file(
        pages,
        make_response(
            1, T1, 200, '{"trips": [{"driverId": 0}, {"driverId": "0"}, {}, null]}'
        ),
    )
    run_available_now(writer)
    # The truncated body is synthetic test data.
    truncated_response = make_response(3, T2, 200, '{"trips": [')
    write_input_file(
        pages,
        make_response(2, T0, 200, "{}"),
        truncated_response,
        make_response(4, T3, None, None),
    )
    crash_and_resume([writer], job.counts, "fold", after=False)

    assert collect_sorted_rows(job.read()) == [
        ("1", MONDAY_MS, MONDAY_MS + DAY, 1, 2, 4)
    ]
    assert collect_sorted_rows(job.failed.read(), "request_id", "error") == [
        (3, "malformed"),
        (4, "timeout"),
    ]


@pytest.mark.parametrize("ids_were_saved", [False, True])
def test_late_responses_are_deduplicated_in_counts_and_state(
    spark, folder, inbox, ids_were_saved
):
    list_pages = inbox(schemas.LIST_PAGES)
    trip_pages = inbox(schemas.TRIP_PAGES)
    job = FetchHealth(spark, f"{folder}/job")
    writer = job.writer(list_pages.stream(), trip_pages.stream())

    def make_throttled_response(request_id, fetched_at):
        return (request_id, "1", 0, 1, 1, fetched_at, 429, None)

    write_input_file(
        trip_pages, make_throttled_response(1, T0), make_throttled_response(2, T3)
    )
    run_available_now(writer)
    write_input_file(
        trip_pages,
        make_throttled_response(1, T0),
        make_throttled_response(3, T0),
        make_throttled_response(3, T0),
    )
    crash_and_resume([writer], job.seen, "append", after=ids_were_saved)

    windows = collect_sorted_rows(job.read(), "window_start", "responses", "throttled")
    assert windows[:3] == [
        (T0 - timedelta(minutes=offset), 2, 2) for offset in (20, 10, 0)
    ]
    assert (
        count_parquet_rows(job.seen.path) == 3
        and not Path(folder, "job/_checkpoint/state").exists()
    )
