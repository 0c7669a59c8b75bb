from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtally import Period, Tables, schemas
from roadtally.operators.groups import get_group_members
from roadtally.operators.history import repair_cutoffs
from roadtally.operators.placements import build_placement_history
from roadtally.plans.restatement import WeeklyAssignmentTable
from roadtally.plans.score_tables import ScoreHistory, ScoreTable
from roadtally.plans.trip_tables import TripTable, compact_trips, validate_trips
from roadtally.plans.vehicle_tables import VehicleTagHistory, VehicleTable
from roadtally.sinks.versioned import VersionedTable
from tests.small_fleet import WEEK, fleet
from tests.support import (
    DAY,
    period_bounds_iso,
    ms,
    collect_sorted_rows,
    count_parquet_rows,
    table,
    ms_to_utc,
)

MONDAY_MS = ms("2024-01-08")
EARLY = datetime(2024, 1, 10)
LATE = datetime(2024, 1, 20)
NORTH = ("11", "north", "1")
SOUTH = ("12", "south", "1")


def trips(*rows):
    return table(schemas.TRIPS, rows)


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward_tables, folder
):
    tables = Tables(spark, awkward_tables)
    valid_df, quarantined_df = validate_trips(
        tables.trips, tables.vehicles, f"{folder}/checked"
    )
    assert collect_sorted_rows(
        valid_df.union(quarantined_df.drop("reason"))
    ) == collect_sorted_rows(tables.trips)


def test_validation_error_lists_missing_columns(folder):
    inputs = fleet()
    with pytest.raises(ValueError, match="end_ms, driver_id"):
        validate_trips(
            inputs.trips.drop("end_ms", "driver_id"), inputs.vehicles, folder
        )


def test_compaction_is_idempotent_and_overwrites_only_input_partitions(spark, folder):
    monday_trips = [
        ("1", MONDAY_MS, None, "0", 1, EARLY),
        ("1", MONDAY_MS, 5, "0", 1, EARLY),
    ]
    other_trips = [
        ("1", MONDAY_MS + DAY, 5, "7", 2, EARLY),
        ("1", None, 5, "7", 3, EARLY),
    ]
    first_result = collect_sorted_rows(
        compact_trips(trips(*monday_trips, *other_trips), folder)
    )
    assert (
        collect_sorted_rows(compact_trips(trips(*monday_trips, *other_trips), folder))
        == first_result
    )

    corrected_df = compact_trips(
        trips(*monday_trips, ("1", MONDAY_MS, 4, "9", 1, LATE)), folder
    )
    assert collect_sorted_rows(corrected_df, "start_ms", "driver_id", "deliveries") == [
        (MONDAY_MS, "9", 3),
        (MONDAY_MS + DAY, "7", 1),
    ]
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{folder}/undated").read(), "distance_meters"
    ) == [(3,)]


def test_trip_merge_is_idempotent(spark, folder):
    target = TripTable(spark, folder)
    target.load(
        trips(*((vehicle_id, MONDAY_MS, None, "0", None, LATE) for vehicle_id in "123"))
    )
    updates_df = trips(
        ("2", MONDAY_MS, None, "0", None, EARLY),
        ("3", MONDAY_MS, None, None, None, EARLY),
        ("4", MONDAY_MS + DAY, None, None, None, EARLY),
    )

    assert [target.merge(updates_df), target.merge(updates_df)] == [2, 0]
    assert target.table.latest().version == 2
    assert collect_sorted_rows(
        target.table.read(), "vehicle_id", "driver_id", "action"
    ) == [
        ("1", "0", "kept"),
        ("2", "0", "kept"),
        ("3", None, "updated"),
        ("4", None, "inserted"),
    ]


def test_score_merge_upserts_rows_even_with_unparseable_period(spark, folder):
    def make_score(tag_id, behaviors, period=period_bounds_iso(WEEK)):
        return (tag_id, "vehicle", *period, 90, 1, 1, behaviors)

    unchanged = make_score("1", [("brake", None)])
    revised = make_score("2", [("brake", 2)])
    target = ScoreTable(spark, folder)
    target.load(
        table(
            schemas.SCORES,
            [
                unchanged,
                unchanged,
                make_score("2", [("brake", 1)]),
                make_score("3", None),
            ],
        )
    )
    updates_df = table(
        schemas.SCORES, [unchanged, revised, make_score("4", [], period=(None, "soon"))]
    )
    empty_behaviors_df = table(schemas.SCORES, [make_score("3", [])])

    assert [target.merge(updates_df), target.merge(updates_df)] == [2, 0]
    assert collect_sorted_rows(
        target.table.read(), "tag_id", "behaviors.count", "action"
    ) == [
        ("1", [None], "kept"),
        ("2", [2], "updated"),
        ("3", None, "kept"),
        ("4", [], "inserted"),
    ]
    assert target.merge(empty_behaviors_df) == 1


def test_vehicle_merge_compares_exactly_and_reactivates_retired_vehicles(spark, folder):
    initial_rows = [
        ("1", None, None),
        ("2", "b", None),
        ("3", "c", [NORTH, SOUTH]),
        ("4", "d", []),
    ]
    current_rows = [
        ("1", None, None),
        ("2", "b", []),
        ("3", "c", [SOUTH, NORTH]),
        ("5", None, None),
    ]
    target = VehicleTable(spark, folder)
    target.load(
        table(
            schemas.VEHICLE_SNAPSHOTS,
            [(key, EARLY, *rest) for key, *rest in initial_rows],
        )
    )

    assert [
        target.merge(table(schemas.VEHICLES, current_rows * 2)) for _ in range(2)
    ] == [4, 0]
    actions = [
        action for _, action in collect_sorted_rows(target.table.read(), "id", "action")
    ]
    assert actions == ["kept", "updated", "updated", "retired", "inserted"]

    assert target.merge(table(schemas.VEHICLES, [*current_rows, initial_rows[3]])) == 1
    assert target.table.read().filter("action = 'retired'").isEmpty()


def test_incremental_tag_history_matches_full_rebuild(spark, folder):
    placements = [[NORTH], [NORTH, SOUTH], None, [], [NORTH]]
    snapshots = [
        ("1", EARLY + timedelta(weeks=n), "a", tags)
        for n, tags in enumerate(placements)
    ]
    history = VehicleTagHistory(spark, folder)
    for batch in (snapshots[:1], snapshots[:3], snapshots[3:]):
        history.apply(table(schemas.VEHICLE_SNAPSHOTS, batch))

    all_snapshots_df = table(schemas.VEHICLE_SNAPSHOTS, snapshots)
    history_df = history.read()
    assert history.apply(all_snapshots_df) == 0
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        build_placement_history(all_snapshots_df), *history_df.columns
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(history_df, "valid_from", "tag_id", "pulls")
    ] == [
        ("11", 2),
        (None, 2),
        ("11", 1),
    ]


def test_new_snapshot_does_not_rewrite_closed_versions(spark, folder):
    snapshots = [
        ("1", EARLY + timedelta(weeks=n), "a", [[NORTH], [SOUTH]][n % 2])
        for n in range(21)
    ]
    history = VehicleTagHistory(spark, folder)
    history.apply(table(schemas.VEHICLE_SNAPSHOTS, snapshots[:20]))
    history.apply(table(schemas.VEHICLE_SNAPSHOTS, snapshots[20:]))
    assert history.read().count() == 21 and count_parquet_rows(folder) == 20 + 2


def test_restatement_rewrites_only_changed_weeks(spark, folder):
    week_end = ms("2024-01-15")
    trips_df = trips(
        ("101", MONDAY_MS - DAY, None, "7", None, ms_to_utc(MONDAY_MS - 1)),
        ("101", MONDAY_MS, None, "7", None, ms_to_utc(week_end - 1)),
        ("101", MONDAY_MS, None, "0", None, ms_to_utc(week_end)),
        ("103", MONDAY_MS, None, "7", None, LATE),
    )
    members_df = get_group_members(fleet().vehicles, fleet().tags)
    target = WeeklyAssignmentTable(spark, folder)
    target.load(trips_df, members_df)
    unchanged_partition = target.table.latest().folders["2024-01-01"]

    assert [target.restate(trips_df, members_df) for _ in range(2)] == [2, 0]
    target.load(trips_df, members_df)
    assert target.table.latest().folders["2024-01-01"] == unchanged_partition
    assert collect_sorted_rows(target.table.read()) == [
        (date(2024, 1, 1), "EC-01", 1, 1, 1.0, 1, 1, False),
        (date(2024, 1, 8), "EC-01", 1, 2, 0.5, 1, 1, True),
        (date(2024, 1, 8), "EC-02", 1, 1, 1.0, 0, 0, True),
    ]


def test_score_history_partitions_contain_only_their_own_event_columns(spark, folder):
    def make_score(week, behaviors):
        return ("1", "vehicle", *period_bounds_iso(week), 90, 1, 1, behaviors)

    week1_score = make_score(WEEK, [("Brake", 1), ("brake", 2), ("tag_id", None)])
    week2_score = make_score(
        Period.week_of(date(2024, 1, 15)), [("É.x", 4), ("é.x", 5)]
    )
    history = ScoreHistory(spark, folder)
    assert history.append(table(schemas.SCORES, [week1_score])) == 1
    assert (
        history.append(table(schemas.SCORES, [week1_score, week2_score, week2_score]))
        == 1
    )

    week1_file = next(Path(folder, "week_start=2024-01-08").glob("*.parquet"))
    assert pq.read_schema(week1_file).names == ["tag_id", "event_brake", "event_tag_id"]
    assert collect_sorted_rows(history.read(), "event_brake") == [(3,), (None,)]
    event_counts = collect_sorted_rows(history.cells(), "event", "event_count")
    assert event_counts == [("brake", 3), ("tag_id", 0), ("É.x", 4), ("é.x", 5)]


def test_cutoff_repair_row_counts_reconcile_with_input(spark, awkward_tables):
    loaded_df = Tables(spark, awkward_tables).loaded_rows
    retained_df, removed_df = repair_cutoffs(loaded_df)
    removed_count = sum(
        copies for (copies,) in collect_sorted_rows(removed_df, "copies")
    )
    assert (
        removed_count
        == sum(count for (count,) in collect_sorted_rows(retained_df, "rows_removed"))
        > 0
    )
    assert retained_df.count() + removed_count == loaded_df.count()
