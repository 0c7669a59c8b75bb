"""Tables updated incrementally from the stream of trip deliveries.

These jobs accept arbitrarily late data, so their state cannot expire. It is therefore stored in tables
partitioned by trip start date, to which each batch only appends its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.functions.assignment import is_unassigned
from roadtally.operators.skew import top_n_per_group
from roadtally.operators.trips import VERSION_KEY, VERSION_ORDER, with_trip_date
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import AppendOnceTable
from roadtally.sinks.versioned import VersionedTable
from roadtally.streaming.files import for_each_batch
from roadtally.workspace import temporary_table

UNASSIGNED_TRIPS_SCHEMA = (
    "vehicle_id STRING, trip_date DATE, start_ms BIGINT, landed_at TIMESTAMP_NTZ"
)
ALERTS_SCHEMA = (
    "vehicle_id STRING, trip_date DATE, alerted_at TIMESTAMP_NTZ, batch BIGINT"
)

_VEHICLE_DAY_KEY = ["vehicle_id", "trip_date"]


class CurrentTrips:
    """Maintains the latest version of each trip. An older delivery never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        schema = f"{schemas.TRIPS}, trip_date DATE"
        self.table = VersionedTable(
            spark, path, schema, "trip_date", VERSION_KEY, VERSION_ORDER
        )

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        return for_each_batch(trips, self.absorb, self.table.path)

    def absorb(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        self.table.append(with_trip_date(batch_df, self.rules), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("trip_date")


class UnassignedAlerts:
    """Emits one alert when a vehicle reaches `threshold` unassigned trips in a local day.

    Only the first `threshold` distinct trips per vehicle and day are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = 3,
        rules: Rules = DEFAULT_RULES,
    ):
        self.threshold, self.rules = threshold, rules
        self.sightings = VersionedTable(
            spark, f"{path}/sightings", UNASSIGNED_TRIPS_SCHEMA, "trip_date"
        )
        self.alerts = AppendOnceTable(spark, f"{path}/alerts", ALERTS_SCHEMA, "batch")

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        unassigned_df = with_trip_date(
            trips.filter(is_unassigned(self.rules)), self.rules
        )
        projected_df = unassigned_df.select(*_VEHICLE_DAY_KEY, "start_ms", "landed_at")
        return for_each_batch(projected_df, self._absorb, self.sightings.path)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit the alerts for a micro-batch and update the state.

        Alerts are written first for idempotency: a retried batch either finds them already written
        or recomputes the same alerts.
        """
        state_df = self.sightings.read_beside(batch_df).join(
            batch_df.select(_VEHICLE_DAY_KEY).distinct(), _VEHICLE_DAY_KEY, "semi"
        )
        first_seen_df = (
            state_df.withColumn("known_since", F.col("landed_at"))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_VEHICLE_DAY_KEY, "start_ms")
            .agg(
                F.min("landed_at").alias("landed_at"),
                F.min("known_since").alias("known_since"),
            )
        )
        prior_counts_df = state_df.groupBy(*_VEHICLE_DAY_KEY).agg(
            F.count_distinct("start_ms").alias("trips")
        )
        ranked_df = top_n_per_group(
            first_seen_df, _VEHICLE_DAY_KEY, ["landed_at", "start_ms"], self.threshold
        )
        not_alerted_df = ranked_df.join(
            prior_counts_df.filter(F.col("trips") >= self.threshold),
            _VEHICLE_DAY_KEY,
            "anti",
        )
        with temporary_table(not_alerted_df) as earliest_trips_df:
            alerts_df = earliest_trips_df.filter(F.col("place") == self.threshold)
            self.alerts.append_as(
                alerts_df.select(
                    *_VEHICLE_DAY_KEY, F.col("landed_at").alias("alerted_at")
                ),
                batch_id,
            )
            self.sightings.append(
                earliest_trips_df.filter(~F.equal_null("landed_at", "known_since")),
                batch_id,
            )
