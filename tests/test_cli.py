import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtally import cli
from roadtally.cli import publish, streams, upkeep
from roadtally.streaming.responses import RunningAssignment
from tests.fake_service import FakeService
from tests.small_fleet import (
    AS_OF,
    CUTOFF,
    EXPECTED_SCORECARD,
    SCORES,
    TAGS,
    TRIPS,
    VEHICLES,
    WEEK,
)
from tests.support import (
    TABLE_SCHEMAS,
    build_arrow_table,
    period_bounds_iso,
    period_bounds_ms,
    collect_sorted_rows,
    ms_to_utc,
)


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Write the small fleet as batch tables and as one streaming input folder per table. Response bodies are synthetic."""
    trips = [(*trip, 1, ms_to_utc(trip[2])) for trip in TRIPS]
    score_page = (
        1,
        1,
        "tag_scores",
        "vehicle",
        *period_bounds_iso(WEEK),
        None,
        1,
        AS_OF,
        200,
    )
    rows_by_table = {
        "fleet_trips": [*trips, ("103", TRIPS[0][1] + 1, None, "0", 1, AS_OF)],
        "fleet_vehicles": VEHICLES,
        "fleet_tags": TAGS,
        "tag_scores": SCORES,
        "vehicle_snapshots": [
            ("101", AS_OF - timedelta(weeks=1)),
            ("101", AS_OF, *VEHICLES[0][1:]),
        ],
        "list_pages": [(*score_page, '{"data": [{"tagId": 1, "tagScore": 5}]}')],
        "trip_pages": [
            (
                1,
                "101",
                *period_bounds_ms(WEEK),
                1,
                AS_OF,
                200,
                '{"trips": [{"startMs": 5}]}',
            )
        ],
        "loaded_rows": [(CUTOFF, "1")] * 2,
    }
    folder = tmp_path_factory.mktemp("small")
    for name, rows in rows_by_table.items():
        Path(folder, name).mkdir()
        for file in (f"{name}.parquet", f"{name}/first.parquet"):
            pq.write_table(build_arrow_table(TABLE_SCHEMAS[name], rows), folder / file)
    return folder


@pytest.fixture
def run(capsys):
    def run_and_get_row_count(command: str) -> int:
        cli.main(command.split())
        return int(capsys.readouterr().out.split()[0])

    return run_and_get_row_count


def test_backfill_from_service_writes_landing_data_readable_by_stream(
    spark, folder, run, monkeypatch
):
    # The token is a dummy value, and the URLs are never called.
    monkeypatch.setenv(publish.TOKEN_VARIABLE, "made-up")
    monkeypatch.setattr(
        publish, "HttpTransport", lambda urls, token: FakeService(page_size=100)
    )
    command = f"backfill 2024-01-14 2024-01-15 --landing {folder}/raw --fetch a b c d --target {folder}/cards"

    assert run(command) == 2 * len(EXPECTED_SCORECARD)
    assert len(list(Path(folder, "raw").iterdir())) == 2
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/cards/cutoff_date={WEEK.last_day}")
        )
        == EXPECTED_SCORECARD
    )

    cli.main(
        f"stream running-assignment --landing {folder}/raw --out {folder}/running".split()
    )
    counts_df = (
        RunningAssignment(spark, f"{folder}/running")
        .read()
        .filter("vehicle_id = '101'")
    )
    assert collect_sorted_rows(counts_df, "assigned_trips", "total_trips") == [
        (0, 0),
        (2, 3),
    ]


@pytest.mark.parametrize(
    ("options", "rows", "columns"),
    [
        ("--by-week --groups EC-01", 2, 13),
        ("--all-events", 5, 9),
        ("--stage-counts", 7, 2),
    ],
)
def test_report_writes_output_without_publishing(
    spark, small_tables, folder, run, options, rows, columns
):
    assert (
        run(
            f"report 2024-01-08 2024-01-15 --tables {small_tables} --out {folder}/card {options}"
        )
        == rows
    )
    assert len(spark.read.parquet(f"{folder}/card").columns) == columns


def test_named_query_writes_output(spark, awkward_tables, folder, run):
    rows_written = run(
        f"query range_report --tables {awkward_tables} --out {folder}/october"
    )
    assert spark.read.parquet(f"{folder}/october").count() == rows_written > 0


# Count reported by each maintenance job on its first run, and on a rerun if it can reuse its output folder.
EXPECTED_MAINTENANCE_RESULTS = {
    "validate-trips": [1],
    "compact-trips": [11, 11],
    "merge-trips": [1, 0],
    "merge-scores": [1, 0],
    "merge-vehicles": [8, 0],
    "track-placements": [2, 0],
    "restate-weeks": [1, 0],
    "extend-score-history": [4, 0],
    "repair-cutoffs": [1],
}


@pytest.mark.parametrize("job", upkeep.JOBS)
def test_maintenance_job_resumes_from_existing_table(small_tables, folder, run, job):
    expected = EXPECTED_MAINTENANCE_RESULTS[job]
    assert [
        run(f"upkeep {job} --tables {small_tables} --out {folder}/table")
        for _ in expected
    ] == expected


# Final row count and output subfolder of each streaming job. The subfolder is None for versioned tables.
EXPECTED_STREAM_RESULTS = {
    "scorecard": (5, None),
    "week-close": (3, "closed"),
    "group-moves": (1, "moves"),
    "current-trips": (11, None),
    "unassigned-alerts": (1, "alerts"),
    "running-assignment": (1, "counts"),
    "fetch-health": (6, None),
}


@pytest.mark.parametrize("job", streams.JOBS)
def test_streaming_job_processes_available_data_and_stops(
    spark, small_tables, folder, run, job
):
    cli.main(
        f"stream {job} --incoming {small_tables} --tables {small_tables} --out {folder}/job".split()
    )
    expected, parquet_subfolder = EXPECTED_STREAM_RESULTS[job]
    if parquet_subfolder:
        assert (
            spark.read.parquet(f"{folder}/job/{parquet_subfolder}").count() == expected
        )
    else:
        assert run(f"read {folder}/job --out {folder}/copy") == expected


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("range 30 2 2023 1 3 2023 --tables t --target x", "calendar dates"),
        ("range 1 oct 2023 1 3 2023 --tables t --target x", "invalid int"),
        ("backfill 2023-02-01 2023-01-01 --tables t --target x", "reversed"),
        ("weekly --tables t --target x --zone Mars/Olympus", "unknown time zone"),
        ("stream current-trips --landing i --out x", "can follow a landing"),
        ("stream scorecard --incoming i --out x", "needs --tables"),
        ("weekly --tables t --target x --tolerant", "need --landing"),
        ("weekly --tables t --target x --event-table events", "needs --jdbc"),
        ("weekly --landing t --target x --fetch a b c d", publish.TOKEN_VARIABLE),
    ],
)
def test_invalid_arguments_exit_with_usage_error(
    capsys, monkeypatch, command, complaint
):
    monkeypatch.delenv(publish.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
