"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, time, timezone
from itertools import count
from pathlib import Path
from unittest import mock
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally import Period, schemas

TIME_ZONE = ZoneInfo("America/Mexico_City")
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

TABLE_SCHEMAS = {
    "fleet_trips": schemas.TRIPS,
    "fleet_vehicles": schemas.VEHICLES,
    "fleet_tags": schemas.TAGS,
    "tag_scores": schemas.SCORES,
    "vehicle_snapshots": schemas.VEHICLE_SNAPSHOTS,
    "list_pages": schemas.LIST_PAGES,
    "trip_pages": schemas.TRIP_PAGES,
    "report_runs": schemas.REPORT_RUNS,
    "loaded_rows": schemas.LOADED_ROWS,
}


def build_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling omitted columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows: Iterable[Sequence | dict] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(
        build_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(map(tuple, frame.select(*columns or ["*"]).collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `folder` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def arrow_to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns)))


def fetch(folder: str, statement: str) -> list[tuple]:
    return arrow_to_tuples(run_sql(folder, statement))


def ms(local_time: str) -> int:
    """Convert `local_time` in the reporting time zone to epoch milliseconds."""
    return round(
        datetime.fromisoformat(local_time).replace(tzinfo=TIME_ZONE).timestamp() * 1000
    )


def ms_to_utc(epoch_ms: int) -> datetime:
    return datetime.fromtimestamp(epoch_ms / 1000, timezone.utc).replace(tzinfo=None)


def period_bounds_ms(period: Period) -> tuple[int, int]:
    return ms(str(period.first_day)), ms(
        str(datetime.combine(period.last_day, time(23, 59, 59)))
    )


def period_bounds_iso(period: Period) -> tuple[str, str]:
    start, end = (
        ms_to_utc(bound).isoformat(timespec="milliseconds") + "Z"
        for bound in period_bounds_ms(period)
    )
    return start, end


@contextmanager
def failing_call(
    owner: object, method: str, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise `OSError` on call number `on_call`, running the original first if `after` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("the job was killed")

    with mock.patch.object(owner, method, inject_failure):
        yield


def count_parquet_rows(folder: str) -> int:
    """Count the rows in all Parquet files under `folder`, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()
