"""Detect group membership changes in the stream of vehicle snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtally.functions.nested import first_tag_field
from roadtally.operators.groups import Groups
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import AppendOnceTable
from roadtally.sinks.versioned import VersionedTable
from roadtally.streaming.files import for_each_batch
from roadtally.workspace import temporary_table

LAST_SEEN_SCHEMA = "vehicle_id STRING, pulled_at TIMESTAMP_NTZ, group_id STRING"
GROUP_CHANGES_SCHEMA = """
    vehicle_id STRING, pulled_at TIMESTAMP_NTZ, from_group_id STRING, to_group_id STRING,
    batch BIGINT
"""


class GroupChangeTracker:
    """Appends a change event whenever a vehicle joins, leaves or changes a reporting group.

    Only each vehicle's latest snapshot is kept in state. An older snapshot that arrives after a newer
    one is ignored, since emitted events cannot be retracted.
    """

    def __init__(self, tags: DataFrame, path: str, rules: Rules = DEFAULT_RULES):
        self._groups = Groups(tags, rules)
        self.last_seen = VersionedTable(
            tags.sparkSession, f"{path}/last_seen", LAST_SEEN_SCHEMA
        )
        self.moves = AppendOnceTable(
            tags.sparkSession, f"{path}/moves", GROUP_CHANGES_SCHEMA, "batch"
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        parent_tags_df = snapshots.select(
            F.col("id").alias("vehicle_id"),
            "pulled_at",
            first_tag_field("parent_tag_id").alias("parent"),
        )
        vehicle_groups_df = self._groups.attach(
            parent_tags_df, "parent", "left"
        ).select("vehicle_id", "pulled_at", "group_id")
        return for_each_batch(vehicle_groups_df, self._absorb, self.last_seen.path)

    def read(self) -> DataFrame:
        return self.moves.read().drop("batch")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit the change events for a micro-batch and update the state.

        Events are written first for idempotency: a retried batch either finds them already written
        or recomputes the same events.
        """
        with temporary_table(self._in_sequence(batch_df)) as snapshots_df:
            changes_df = snapshots_df.filter("moved").select(
                "vehicle_id",
                "pulled_at",
                "from_group_id",
                F.col("group_id").alias("to_group_id"),
            )
            self.moves.append_as(changes_df, batch_id)
            self.last_seen.replace(snapshots_df.filter("is_last"))

    def _in_sequence(self, batch_df: DataFrame) -> DataFrame:
        """From each vehicle's stored and newer snapshots, keep group changes (`moved`) and the latest (`is_last`)."""
        state_df = self.last_seen.read().withColumn("known_until", F.col("pulled_at"))
        vehicle_window = Window.partitionBy("vehicle_id")
        ordered_window = vehicle_window.orderBy("pulled_at")
        previous_group = F.lag("group_id").over(ordered_window)
        change_columns = {
            "from_group_id": previous_group,
            "moved": (F.row_number().over(ordered_window) > 1)
            & ~F.equal_null(previous_group, "group_id"),
            "is_last": F.lead("pulled_at").over(ordered_window).isNull(),
        }
        return (
            state_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("vehicle_id", "pulled_at", "group_id")
            .agg(F.max("known_until").alias("known_until"))
            .withColumn("known_until", F.max("known_until").over(vehicle_window))
            .filter(
                F.isnull("known_until") | (F.col("pulled_at") >= F.col("known_until"))
            )
            .withColumns(change_columns)
            .filter("moved OR is_last")
        )
