"""Jobs that validate, compact and upsert stored trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions.assignment import is_unassigned
from roadtally.operators.trips import (
    TRIP_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIP_KEY,
    deduplicate_trips,
    with_trip_date,
    with_rejection_reason,
)
from roadtally.plans.merging import upsert_changed_rows
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import build_parquet_writer
from roadtally.sinks.versioned import VersionedTable
from roadtally.workspace import run_concurrently

UNDATED_TRIPS_SCHEMA = f"{schemas.TRIPS}, deliveries BIGINT"
ARCHIVE_SCHEMA = f"{UNDATED_TRIPS_SCHEMA}, trip_date DATE"
TRIP_TABLE_SCHEMA = f"{schemas.TRIPS}, action STRING, trip_date DATE"


def validate_trips(
    trips: DataFrame, vehicles: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split trips into accepted rows and quarantined rows with a reason, in one pass and one commit.

    The outputs are the `verdict=accepted` and `verdict=quarantined` partitions under `path`.
    """
    validated = with_rejection_reason(trips, vehicles)
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    classified = validated.withColumn("verdict", verdict)
    build_parquet_writer(classified).partitionBy("verdict").parquet(path)
    stored = trips.sparkSession.read.schema(classified.schema).parquet(path)
    accepted = stored.filter(F.col("verdict") == "accepted").drop("verdict", "reason")
    return accepted, stored.filter(F.col("verdict") == "quarantined").drop("verdict")


def compact_trips(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Archive the latest version of each trip, partitioned by local start date, and return the archive.

    Only the date partitions in `trips` are overwritten, so pass all raw rows for each date. Rows
    with a null start go to the `undated` table next to `archive`. In both tables, `deliveries` is
    the number of input rows that were deduplicated into each row.
    """
    spark = trips.sparkSession
    archive = VersionedTable(spark, f"{path}/archive", ARCHIVE_SCHEMA, "trip_date")
    undated = VersionedTable(spark, f"{path}/undated", UNDATED_TRIPS_SCHEMA)
    delivery_count = F.count("*").alias("deliveries")
    undated_trips = (
        trips.filter(F.isnull("start_ms")).groupBy(*TRIP_COLUMNS).agg(delivery_count)
    )
    run_concurrently(
        spark,
        lambda: archive.replace(
            with_trip_date(deduplicate_trips(trips, delivery_count), rules)
        ),
        lambda: undated.upsert(undated_trips, TRIP_COLUMNS),
    )
    return archive.read()


def compute_daily_totals(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the archive's trip counts, total distance and raw input row count per date."""
    return archive.groupBy("trip_date").agg(
        F.count("*").alias("trips"),
        F.count_if(is_unassigned(rules)).alias("unassigned_trips"),
        F.coalesce(F.sum("distance_meters"), F.lit(0)).alias("distance_meters"),
        F.sum("deliveries").alias("deliveries"),
    )


class TripTable:
    """The latest version of each trip, partitioned by date and updated by upsert.

    `action` records a trip's last change: `inserted`, `updated`, or `kept` if unchanged since it was loaded.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.table = VersionedTable(spark, path, TRIP_TABLE_SCHEMA, "trip_date")

    def load(self, raw_trips: DataFrame) -> None:
        """Deduplicate the trips and overwrite the date partitions they cover."""
        trips = with_trip_date(deduplicate_trips(raw_trips), self.rules)
        self.table.replace(trips.withColumn("action", F.lit("kept")))

    def merge(self, raw_trips: DataFrame) -> int:
        """Deduplicate and upsert trips, replacing entire rows; return the number of new or changed trips."""
        trips = with_trip_date(deduplicate_trips(raw_trips), self.rules)
        return upsert_changed_rows(self.table, trips, TRIP_KEY, TRIP_VALUE_COLUMNS)
