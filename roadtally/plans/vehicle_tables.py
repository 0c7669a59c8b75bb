"""Jobs that maintain the vehicle table and its tag history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.operators.placements import HISTORY_SCHEMA, compute_history_changes
from roadtally.operators.skew import max_row_per_key
from roadtally.sinks.versioned import VersionedTable

VEHICLE_TABLE_SCHEMA = f"{schemas.VEHICLES}, action STRING"


class VehicleTable:
    """One row per vehicle, with soft deletes for vehicles that are no longer listed.

    `action` records a vehicle's last change: `inserted`, `updated`, `retired`, or `kept` if
    unchanged since it was loaded. A retired vehicle that reappears is marked as updated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, VEHICLE_TABLE_SCHEMA)

    def load(self, snapshots: DataFrame) -> None:
        """Overwrite the table with each vehicle's latest snapshot."""
        latest = max_row_per_key(snapshots, ["id"], ["pulled_at"])
        self.table.replace(latest.withColumn("action", F.lit("kept")))

    def merge(self, vehicles: DataFrame) -> int:
        """Merge a full snapshot of the vehicle list; return the number of changed vehicles."""
        record = F.struct("name", "tags")
        existing = self.table.read().select("id", record.alias("old"), "action")
        incoming = vehicles.select("id", record.alias("new")).dropDuplicates(["id"])
        was_retired = F.col("action") == "retired"
        change_type = (
            F.when(F.isnull("old"), "inserted")
            .when(F.isnull("new"), F.when(~was_retired, "retired"))
            .when(was_retired | ~F.equal_null("old", "new"), "updated")
        )
        changes = (
            existing.join(incoming, "id", "full")
            .select(
                "id",
                F.coalesce("new", "old").alias("record"),
                change_type.alias("action"),
            )
            .dropna(subset="action")
            .select("id", "record.*", "action")
        )
        return self.table.upsert(changes, ["id"])


class VehicleTagHistory:
    """SCD Type 2 history of each vehicle's first tag and its parent, with non-overlapping versions.

    Versions are partitioned by end date, with open versions in their own partition. Applying a
    snapshot therefore reads and rewrites only open versions, never those closed on earlier days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, f"{HISTORY_SCHEMA}, ended_on DATE", "ended_on"
        )

    def apply(self, snapshots: DataFrame) -> int:
        """Apply one or more snapshots; return the number of versions added or changed."""
        open_end_date = F.lit(date.max.isoformat()).cast("date")
        open_versions = self.table.read_beside(
            self.table.spark.range(1).select(open_end_date.alias("ended_on"))
        )
        ended_on = F.coalesce(F.col("valid_to").cast("date"), open_end_date)
        changes = compute_history_changes(
            open_versions.drop("ended_on"), snapshots
        ).withColumn("ended_on", ended_on)
        return self.table.upsert(changes, ["vehicle_id", "valid_from"])

    def read(self) -> DataFrame:
        return self.table.read().drop("ended_on")
