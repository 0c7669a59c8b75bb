import random
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.operators import activity
from roadtally.operators.utilization import compute_daily_utilization
from tests.support import DAY, HOUR, MINUTE, ms, collect_sorted_rows, table

NOON_MS = ms("2022-10-29 12:00")


def trips(*rows):
    return table(schemas.TRIPS, rows)


def generate_random_trips(seed, count, step):
    rng = random.Random(seed)
    starts = [NOON_MS + step * rng.randrange(100) for _ in range(count)]
    return [
        (
            rng.choice("aaabc"),
            start,
            start + step * rng.choice([1, 1, 2, 5, 60]),
            rng.choice("0012"),
        )
        for start in starts
    ]


def test_shift_ends_only_when_idle_gap_exceeds_two_hours():
    trips_df = trips(
        ("a", NOON_MS, NOON_MS + 9 * HOUR, "0"),
        ("a", NOON_MS + HOUR, NOON_MS + HOUR, "7"),
        ("a", NOON_MS + 11 * HOUR, NOON_MS + 12 * HOUR, None),
        ("a", NOON_MS + 14 * HOUR + 1, NOON_MS + 15 * HOUR, "0"),
        ("a", NOON_MS + 13 * HOUR, NOON_MS, "0"),
    )
    assert collect_sorted_rows(activity.sessionize_shifts(trips_df)) == [
        ("a", NOON_MS, NOON_MS + 12 * HOUR, 3, 1),
        ("a", NOON_MS + 14 * HOUR + 1, NOON_MS + 15 * HOUR, 1, 1),
    ]


def test_daily_driving_time_counts_25_hours_when_dst_ends():
    trips_df = trips(
        ("a", NOON_MS, ms("2022-10-31"), "7"), ("b", NOON_MS + HOUR, NOON_MS + DAY, "7")
    )
    assert collect_sorted_rows(
        activity.daily_driving_time(trips_df), "drive_date", "drive_hours"
    ) == [
        (date(2022, 10, 29), 12.0),
        (date(2022, 10, 30), 25.0),
    ]


def test_driver_suggestions_match_brute_force_search():
    rows = generate_random_trips(seed=1, count=150, step=6 * HOUR)

    def find_nearest_driver(vehicle, start):
        gaps = [
            (abs(s - start), s - start, d)
            for v, s, _, d in rows
            if v == vehicle and d != "0"
        ]
        distance, gap, driver_id = min(gaps)
        return (driver_id, gap) if distance <= 12 * HOUR else (None, None)

    expected = {
        (v, s, *find_nearest_driver(v, s))
        for v, s, _, driver_id in rows
        if driver_id == "0"
    }
    assert collect_sorted_rows(activity.suggest_drivers(trips(*rows))) == sorted(
        expected
    )


def test_double_bookings_match_pairwise_comparison():
    rows = generate_random_trips(seed=2, count=300, step=HOUR)
    end_times = {(d, v, s): end for v, s, end, d in sorted(rows) if d != "0"}
    overlaps = [
        (*a, *b[1:], min(end_times[a], end_times[b]) - max(a[2], b[2]))
        for a, b in combinations(sorted(end_times), 2)
        if a[0] == b[0] and a[1] != b[1]
    ]
    assert collect_sorted_rows(activity.find_double_bookings(trips(*rows))) == [
        pair for pair in overlaps if pair[-1] > 0
    ]


def test_far_future_end_time_does_not_explode_to_one_row_per_day():
    far_future_ms = ms("9999-01-01")
    max_long = 2**63 - 1
    trips_df = trips(
        ("a", NOON_MS, max_long, "7"),
        ("b", NOON_MS + DAY, far_future_ms, "7"),
        ("c", NOON_MS + 9 * DAY, NOON_MS + 10 * DAY, "7"),
    )
    assert collect_sorted_rows(
        activity.find_double_bookings(trips_df), "vehicle_a", "vehicle_b", "overlap_ms"
    ) == [
        ("a", "b", far_future_ms - NOON_MS - DAY),
        ("a", "c", DAY),
        ("b", "c", DAY),
    ]
    assert activity._explode_to_slots(trips_df).count() == 6


def test_utilization_merges_overlapping_trips_and_splits_at_midnight():
    members_df = table(
        "vehicle_id STRING, group_name STRING",
        [(vehicle, "EC-01") for vehicle in "abcd"],
    )
    trips_df = trips(
        ("a", NOON_MS, NOON_MS + 2 * HOUR),
        ("a", NOON_MS, NOON_MS + 2 * HOUR),
        ("a", NOON_MS + 90 * MINUTE, NOON_MS + 150 * MINUTE),
        ("b", NOON_MS + 150 * MINUTE, NOON_MS + 13 * HOUR),
        ("c", NOON_MS + 200 * MINUTE, NOON_MS + 5 * HOUR),
        ("c", NOON_MS + 6 * HOUR, NOON_MS + 7 * HOUR),
        ("d", NOON_MS, NOON_MS + DAY + 1),
        ("d", NOON_MS, NOON_MS),
        ("d", -5, 2**63 - 1),
        ("unlisted", NOON_MS, NOON_MS + HOUR),
    )
    assert collect_sorted_rows(compute_daily_utilization(trips_df, members_df)) == [
        (
            "EC-01",
            date(2022, 10, 29),
            4,
            3,
            (150 + 570 + 160) * MINUTE,
            2,
            NOON_MS + 200 * MINUTE,
        ),
        ("EC-01", date(2022, 10, 30), 4, 1, HOUR, 1, ms("2022-10-30")),
    ]


def test_double_bookings_avoid_quadratic_join_on_same_vehicle(spark):
    """A pairwise self-join of these trips would take 20 billion comparisons."""
    count = 200_000
    trips_df = spark.range(count + 1).select(
        F.when(F.col("id") == count // 2, "other")
        .otherwise("shared")
        .alias("vehicle_id"),
        (NOON_MS + F.col("id")).alias("start_ms"),
        (NOON_MS + F.col("id") + 30 * MINUTE).alias("end_ms"),
        F.lit("7").alias("driver_id"),
    )
    assert activity.find_double_bookings(trips_df).count() == count


def test_driver_pools_do_not_link_vehicle_and_driver_with_same_id():
    assignments = [
        ("1", "x"),
        ("2", "x"),
        ("2", "3"),
        ("3", "0"),
        ("4", "0"),
        ("4", ""),
        ("5", ""),
    ]
    pools_df = activity.find_driver_pools(
        trips(*((vehicle, None, None, driver) for vehicle, driver in assignments))
    )
    assert collect_sorted_rows(pools_df) == [
        ("1", "1", 2, 2),
        ("2", "1", 2, 2),
        *((v, v, 1, 0) for v in "345"),
    ]
