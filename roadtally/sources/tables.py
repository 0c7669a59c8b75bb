"""Readers for the typed input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadtally import schemas


@dataclass(frozen=True)
class Fleet:
    """The four input DataFrames of a scorecard, regardless of source. See `roadtally.schemas`."""

    trips: DataFrame
    vehicles: DataFrame
    tags: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class Tables:
    """A folder that holds each table as a Parquet file or directory named `<table>.parquet`.

    Every table is read with its declared schema, so opening one does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def trips(self) -> DataFrame:
        """One row per trip delivery; the same trip can be delivered more than once."""
        return self._read("fleet_trips", schemas.TRIPS)

    @property
    def trips_as_stored(self) -> DataFrame:
        """The trips with the schema inferred from the files, since a declared schema hides missing columns."""
        return self.spark.read.parquet(self.path("fleet_trips"))

    @property
    def vehicles(self) -> DataFrame:
        """The current vehicle list, with an ordered array of denormalized tags per vehicle."""
        return self._read("fleet_vehicles", schemas.VEHICLES)

    @property
    def tags(self) -> DataFrame:
        """The tag hierarchy, one row per tag."""
        return self._read("fleet_tags", schemas.TAGS)

    @property
    def scores(self) -> DataFrame:
        """The API's safety score per tag, score type and requested period."""
        return self._read("tag_scores", schemas.SCORES)

    @property
    def snapshots(self) -> DataFrame:
        """Historical snapshots of the vehicle list."""
        return self._read("vehicle_snapshots", schemas.VEHICLE_SNAPSHOTS)

    @property
    def list_pages(self) -> DataFrame:
        """Raw responses from the paginated tag, vehicle and score endpoints."""
        return self._read("list_pages", schemas.LIST_PAGES)

    @property
    def trip_pages(self) -> DataFrame:
        """Raw responses to the per-vehicle trip requests."""
        return self._read("trip_pages", schemas.TRIP_PAGES)

    @property
    def report_runs(self) -> DataFrame:
        """The queue of requested report runs."""
        return self._read("report_runs", schemas.REPORT_RUNS)

    @property
    def loaded_rows(self) -> DataFrame:
        """The keys of previously published scorecard rows."""
        return self._read("loaded_rows", schemas.LOADED_ROWS)

    @property
    def fleet(self) -> Fleet:
        return Fleet(self.trips, self.vehicles, self.tags, self.scores)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing all required columns that are missing from `df`, if any."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
