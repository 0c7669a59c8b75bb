from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadtally import InvalidPeriod, Period, Rules, schemas
from roadtally.functions import localtime
from roadtally.operators.periods import (
    create_date_df,
    get_pending_runs,
    get_rejected_runs,
    resolve_requested_periods,
    with_period_bounds,
)
from tests.support import HOUR, ms, collect_sorted_rows, table

# Each case is (run time in UTC, Monday of the reporting week, week end, fixed-offset cutoff hour).
# In order, they cover one second before and exactly at the start of a local Monday, a year
# boundary, and the start, middle and end of daylight saving time (DST).
CALENDAR_CASES = [
    ("2024-01-15 05:59:59", "2024-01-01", "2024-01-08T05:59:59.000Z", 23),
    ("2024-01-15 06:00:00", "2024-01-08", "2024-01-15T05:59:59.000Z", 23),
    ("2025-01-08 12:00:00", "2024-12-30", "2025-01-06T05:59:59.000Z", 23),
    ("2022-04-06 12:00:00", "2022-03-28", "2022-04-04T04:59:59.000Z", 22),
    ("2022-07-13 12:00:00", "2022-07-04", "2022-07-11T04:59:59.000Z", 22),
    ("2022-11-02 12:00:00", "2022-10-24", "2022-10-31T05:59:59.000Z", 23),
]
NOON = datetime(2023, 1, 18, 12)


def get_scheduled_periods():
    runs = [
        (run_id, datetime.fromisoformat(case[0]), [])
        for run_id, case in enumerate(CALENDAR_CASES)
    ]
    return resolve_requested_periods(table(schemas.REPORT_RUNS, runs))


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", "America/Mexico_City"])
def test_week_bounds_are_independent_of_session_time_zone(configure, session_zone):
    configure("spark.sql.session.timeZone", session_zone)
    cutoff_offset = timedelta(days=7, seconds=-1)
    assert collect_sorted_rows(
        with_period_bounds(get_scheduled_periods()),
        "run_id",
        "start_ms",
        "end_iso",
        "cutoff_ts",
    ) == [
        (run_id, ms(monday), end_iso, datetime.fromisoformat(monday) + cutoff_offset)
        for run_id, (_, monday, end_iso, _) in enumerate(CALENDAR_CASES)
    ]


def test_fixed_offset_cutoff_is_one_hour_early_during_dst():
    cutoffs = collect_sorted_rows(
        with_period_bounds(get_scheduled_periods(), Rules(fixed_offset_hours=6)),
        "run_id",
        "cutoff_ts",
    )
    assert [cutoff.hour for _, cutoff in cutoffs] == [
        case[3] for case in CALENDAR_CASES
    ]


@pytest.mark.parametrize(("as_of", "monday"), [case[:2] for case in CALENDAR_CASES])
def test_previous_week_matches_scheduled_run_period(as_of, monday):
    assert Period.previous_week(datetime.fromisoformat(as_of)) == Period.week_of(
        date.fromisoformat(monday)
    )


def test_previous_week_accepts_timezone_aware_datetime():
    still_sunday_locally = datetime(
        2024, 1, 15, 14, tzinfo=timezone(timedelta(hours=9))
    )
    assert Period.previous_week(still_sunday_locally).first_day == date(2024, 1, 1)


def test_date_range_is_parsed_as_day_month_year():
    assert Period.from_numbers([3, 5, 2026, 9, 6, 2026]) == Period(
        date(2026, 5, 3), date(2026, 6, 9)
    )


@pytest.mark.parametrize(
    "numbers",
    [
        (1, 2, 2023, 30, 2, 2023),
        (2, 1, 2023, 1, 1, 2023),
        (1, 1, 2023),
        (1, 1, 2023, 1, 1, 10**30),
    ],
)
def test_invalid_date_ranges_are_rejected(numbers):
    with pytest.raises(InvalidPeriod):
        Period.from_numbers(numbers)


def test_weeks_cover_range_that_starts_and_ends_midweek():
    weeks = Period(date(2024, 12, 29), date(2025, 1, 6)).weeks()
    assert [str(week.first_day) for week in weeks] == [
        "2024-12-23",
        "2024-12-30",
        "2025-01-06",
    ]


def test_run_status_follows_validation_precedence():
    cases = [
        (["x"], "wrong_count"),
        (["1", "1", "2023", None, "1", "2023"], "not_integer"),
        (["1", "1", "2023", "2\n", "1", "2023"], "not_integer"),
        (["1", "1", "2023", "٢", "13", "2023"], "not_integer"),
        (["29", "2", "2023", "1", "1", "2023"], "invalid_date"),
        (["1", "1", "0", "1", "1", "2023"], "invalid_date"),
        (["1", "1", "2023", "1", "1", "9" * 40], "invalid_date"),
        (["2", "1", "2023", "1", "1", "2023"], "reversed"),
        (["29", "0" * 30 + "2", "2020", "29", "2", "2020"], "ok"),
    ]
    runs_df = table(
        schemas.REPORT_RUNS,
        [(run_id, NOON, args) for run_id, (args, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(
        resolve_requested_periods(runs_df), "run_id", "status"
    ) == [(run_id, status) for run_id, (_, status) in enumerate(cases)]


def test_each_run_is_pending_or_rejected_with_reason(spark):
    runs = [
        (1, NOON, ["1", "1", "2023", "15", "1", "2023"]),
        (2, NOON - timedelta(hours=1), []),
        (3, NOON, ["1", "1", "2023", "8", "1", "2023"]),
        (4, NOON, ["1"]),
    ]
    requests_df = resolve_requested_periods(table(schemas.REPORT_RUNS, runs))
    loaded_df = create_date_df(spark, last_day=[date(2023, 1, 8)] * 2)

    assert collect_sorted_rows(get_pending_runs(requests_df, loaded_df)) == [
        (2, date(2023, 1, 9), date(2023, 1, 15))
    ]
    assert collect_sorted_rows(
        get_rejected_runs(requests_df, loaded_df), "run_id", "reason"
    ) == [
        (1, "same_last_day"),
        (3, "already_loaded"),
        (4, "wrong_count"),
    ]


def test_timestamps_round_trip_even_in_session_time_zone_dst_gap():
    timestamps_ms = [-1, 0, 1_647_138_600_007, 1_647_138_600_120]
    formatted_df = table(
        "ms BIGINT", [(epoch_ms,) for epoch_ms in timestamps_ms]
    ).withColumn("text", localtime.format_iso(F.col("ms")))
    round_trip_df = formatted_df.select(
        localtime.parse_iso("text"), localtime.to_ms(localtime.to_timestamp("ms"))
    )

    assert collect_sorted_rows(formatted_df)[2] == (
        timestamps_ms[2],
        "2022-03-13T02:30:00.007Z",
    )
    assert collect_sorted_rows(round_trip_df) == [
        (epoch_ms, epoch_ms) for epoch_ms in timestamps_ms
    ]


def test_parse_iso_returns_null_for_invalid_input():
    invalid_values = ["soon", "2022-02-30T06:00:00.000Z", "2022-11-07 06:00:00", None]
    parsed_df = table("text STRING", [(value,) for value in invalid_values]).select(
        localtime.parse_iso("text")
    )
    assert collect_sorted_rows(parsed_df) == [(None,)] * len(invalid_values)


def test_local_hour_repeats_during_dst_overlap():
    timestamps_df = table(
        "ms BIGINT", [(ms("2022-10-30") + n * HOUR,) for n in range(4)]
    )
    hours_df = timestamps_df.select(localtime.local_hour("ms", Rules().zone))
    assert collect_sorted_rows(hours_df) == [(0,), (1,), (1,), (2,)]
