"""Streaming weekly metrics, either updated continuously or published once when the week closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.functions import localtime
from roadtally.functions.assignment import is_assigned, trip_count_rollup_aggs
from roadtally.operators.assignment import count_by_group
from roadtally.operators.groups import Groups
from roadtally.operators.periods import (
    cutoff_timestamp,
    is_calendar_week,
    week_to_period,
)
from roadtally.operators.trips import TRIP_COLUMNS, with_deadline, with_week_start
from roadtally.plans.scorecard import (
    ROW_KEY,
    merged_scores,
    score_rows,
    scorecard_schema,
)
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import AppendOnceTable
from roadtally.sinks.versioned import VersionedTable
from roadtally.streaming.files import for_each_batch
from roadtally.workspace import materialize, temporary_table

CLOSED_WEEKS_SCHEMA = """
    week_start DATE, group_name STRING,
    assigned_trips BIGINT, total_trips BIGINT, assigned_ratio DOUBLE
"""
# The row with a null `week_start` stores the maximum `landed_at`, which drives the job's watermark.
WEEK_STATE_SCHEMA = (
    f"{CLOSED_WEEKS_SCHEMA}, deadline_ms BIGINT, landed_at TIMESTAMP_NTZ"
)


class LiveScorecard:
    """Incrementally updates the weekly scorecards as trips and scores arrive. Late data is never dropped.

    All metrics are additive or passed through, so each batch's aggregates are merged into the affected
    weeks without rereading old trips. Groups and their vehicles are fixed at startup.
    """

    def __init__(
        self,
        vehicles: DataFrame,
        tags: DataFrame,
        path: str,
        rules: Rules = DEFAULT_RULES,
    ):
        self.rules = rules
        self._groups = Groups(tags, rules)
        members = self._groups.members(vehicles)
        self._members = materialize(
            members.select("vehicle_id", F.col("group_name").alias("member_of"))
        )
        self._figures = [*trip_count_rollup_aggs(), *merged_scores(rules)]
        schema = f"{scorecard_schema(rules)}, has_trips BOOLEAN, first_day DATE, last_day DATE"
        self.table = VersionedTable(tags.sparkSession, path, schema, "last_day")

    def writer(self, trips: DataFrame, scores: DataFrame) -> DataStreamWriter:
        """Union both streams into one query, so that the table has a single writer."""
        trip_counts_df = with_week_start(trips, self.rules).select(
            "week_start",
            "vehicle_id",
            is_assigned(self.rules).cast("int").alias("assigned_trips"),
            F.lit(1).alias("total_trips"),
        )
        weekly_scores_df = score_rows(scores, self._groups, self.rules).filter(
            is_calendar_week()
        )
        combined_df = week_to_period(trip_counts_df).unionByName(
            weekly_scores_df, allowMissingColumns=True
        )
        return for_each_batch(combined_df, self._absorb, self.table.path)

    def read(self) -> DataFrame:
        """Return the weeks with at least one trip. Scores that arrive earlier are stored but hidden until then."""
        return (
            self.table.read()
            .filter("has_trips")
            .drop("has_trips", "first_day", "last_day")
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pre-aggregate a micro-batch and merge it into the table.

        A single pass reduces the batch to a few rows per week: trips by `member_of`, scores by group.
        """
        aggregated_df = (
            batch_df.groupBy(*ROW_KEY, "vehicle_id")
            .agg(*self._figures)
            .join(self._members, "vehicle_id", "left")
            .groupBy(*ROW_KEY, "member_of")
            .agg(*self._figures)
        )
        with temporary_table(aggregated_df) as totals_df:
            self.table.fold(totals_df, self._add_up, batch_id)

    def _add_up(self, existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        scores_df = totals_df.filter(F.isnotnull("group_id"))
        return (
            self._trip_rows(totals_df)
            .unionByName(scores_df, allowMissingColumns=True)
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(*self._figures, F.bool_or("has_trips").alias("has_trips"))
            .withColumn("cutoff_ts", cutoff_timestamp(F.col("last_day"), self.rules))
        )

    def _trip_rows(self, totals_df: DataFrame) -> DataFrame:
        """Give every group a row for each week with trips, counting trips only for the vehicle's own group."""
        trip_totals_df = totals_df.filter(F.isnull("group_id")).drop(
            "group_id", "group_name"
        )
        is_member = F.col("member_of") == F.col("group_name")
        count_columns = {
            name: F.when(is_member, F.col(name))
            for name in ("assigned_trips", "total_trips")
        }
        return self._groups.repeat(trip_totals_df).withColumns(
            {**count_columns, "has_trips": F.lit(True)}
        )


class WeekFinalizer:
    """Publishes each week's final, immutable assignment counts `days_of_grace` days after the week ends.

    The watermark is the maximum `landed_at` seen minus `disorder`. A week closes in the batch where the
    watermark reaches its deadline. Until then, its counts accumulate in the `tally` state table, with
    one row per group and week.

    Every trip with a start time is either counted or written to the `late` table. A trip is late if it
    landed after its week's deadline, or if its file arrived after the week had closed.
    """

    def __init__(
        self,
        members: DataFrame,
        path: str,
        days_of_grace: int = 1,
        disorder: str = "0 seconds",
        rules: Rules = DEFAULT_RULES,
    ):
        spark = members.sparkSession
        self.members, self.rules = members, rules
        self.days_of_grace = days_of_grace
        self.disorder = disorder
        self.closed = AppendOnceTable(
            spark, f"{path}/closed", CLOSED_WEEKS_SCHEMA, "week_start"
        )
        self.late = AppendOnceTable(
            spark, f"{path}/late", f"{schemas.TRIPS}, batch BIGINT", "batch"
        )
        self.tally = VersionedTable(spark, f"{path}/tally", WEEK_STATE_SCHEMA)

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        return for_each_batch(trips, self._absorb, self.tally.path)

    def _is_closed(self) -> Column:
        watermark_df = self.tally.read().agg(
            localtime.to_ms(F.max("landed_at") - F.lit(self.disorder).cast("interval"))
        )
        return (F.col("deadline_ms") <= watermark_df.scalar()).eqNullSafe(True)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record late trips, update the running counts and publish closed weeks.

        Writes that already completed are skipped, so retrying a batch is idempotent.
        """
        trips = with_deadline(batch_df, self.days_of_grace, self.rules)
        should_count = F.col("on_time") & ~self._is_closed()
        self.late.append_as(trips.filter(~should_count).select(*TRIP_COLUMNS), batch_id)
        counts_df = count_by_group(
            trips.filter(should_count),
            self.members,
            "week_start",
            "deadline_ms",
            rules=self.rules,
        )
        max_landed_at_df = batch_df.agg(F.max("landed_at").alias("landed_at"))
        with temporary_table(
            counts_df.unionByName(max_landed_at_df, allowMissingColumns=True)
        ) as totals_df:
            self.tally.fold(totals_df, self._add_up, batch_id)
        self.closed.append(
            self.tally.read().filter(self._is_closed()).drop("deadline_ms", "landed_at")
        )

    @staticmethod
    def _add_up(existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(totals_df).groupBy(
            "week_start", "deadline_ms", "group_name"
        )
        return grouped.agg(
            *trip_count_rollup_aggs(), F.max("landed_at").alias("landed_at")
        )
