"""Restatement of published weekly assignment metrics with late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.assignment import count_by_group, count_by_group_and_week
from roadtally.operators.trips import with_deadline
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.versioned import VersionedTable

WEEKLY_ASSIGNMENT_SCHEMA = """
    week_start DATE, group_name STRING, assigned_trips BIGINT, total_trips BIGINT,
    assigned_ratio DOUBLE, first_assigned BIGINT, first_total BIGINT, restated BOOLEAN
"""
_MERGE_KEY = ["week_start", "group_name"]


class WeeklyAssignmentTable:
    """Assignment metrics per week and group name, along with the originally published counts."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.table = VersionedTable(spark, path, WEEKLY_ASSIGNMENT_SCHEMA, "week_start")

    def load(self, trips: DataFrame, members: DataFrame) -> None:
        """Add the weeks that are not stored yet, using only rows that landed by the end of each week."""
        is_new = ~F.col("week_start").isin(self.table.partitions())
        on_time_trips = with_deadline(trips, 0, self.rules).filter(
            is_new & F.col("on_time")
        )
        initial_columns = {
            "first_assigned": F.col("assigned_trips"),
            "first_total": F.col("total_trips"),
            "restated": F.lit(False),
        }
        self.table.replace(
            count_by_group(
                on_time_trips, members, "week_start", rules=self.rules
            ).withColumns(initial_columns)
        )

    def restate(self, trips: DataFrame, members: DataFrame) -> int:
        """Recompute the weeks in `trips` and upsert the changed rows; return their count.

        `trips` must contain all rows for each week it covers. Other weeks are left unchanged.
        """
        counts = F.struct("assigned_trips", "total_trips")
        existing = self.table.read().select(
            *_MERGE_KEY, counts.alias("stored"), "first_assigned", "first_total"
        )
        changes = (
            count_by_group_and_week(trips, members, self.rules)
            .join(existing, _MERGE_KEY, "left")
            .filter(~counts.eqNullSafe(F.col("stored")))
            .fillna(0, ["first_assigned", "first_total"])
            .withColumn("restated", F.col("total_trips") > F.col("first_total"))
        )
        return self.table.upsert(changes, _MERGE_KEY)
