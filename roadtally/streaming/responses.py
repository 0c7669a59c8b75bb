"""Tables updated incrementally from the streams of raw API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.functions import localtime, responses
from roadtally.functions.assignment import is_assigned
from roadtally.operators.skew import max_row_per_key
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import AppendOnceTable
from roadtally.sinks.versioned import VersionedTable
from roadtally.sources.records import union_responses
from roadtally.sources.trip_responses import REQUEST_KEY, parse_attempts
from roadtally.streaming.files import for_each_batch
from roadtally.workspace import temporary_table

RUNNING_COUNTS_SCHEMA = """
    vehicle_id STRING, period_start_ms BIGINT, period_end_ms BIGINT, request_id BIGINT,
    assigned_trips BIGINT, total_trips BIGINT, fetched_at TIMESTAMP_NTZ, attempt INT, first_day DATE
"""
FAILED_RESPONSES_SCHEMA = f"{schemas.TRIP_PAGES}, error STRING, batch BIGINT"
FETCH_HEALTH_SCHEMA = """
    source STRING, window_start TIMESTAMP_NTZ, responses BIGINT, failures BIGINT,
    throttled BIGINT, retries BIGINT, failure_rate DOUBLE, window_date DATE
"""
SEEN_RESPONSES_SCHEMA = "source STRING, id BIGINT, attempt INT, fetch_date DATE"

_RESPONSE_KEY = ["id", "attempt", "source", "fetch_date"]
_RECENCY_COLUMNS = ["fetched_at", "request_id", "attempt"]


class RunningAssignment:
    """Maintains trip counts per vehicle and requested period from the latest successful response.

    Failed and malformed responses go to the `failed` dead-letter table and never overwrite a successful one.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.counts = VersionedTable(
            spark, f"{path}/counts", RUNNING_COUNTS_SCHEMA, "first_day"
        )
        self.failed = AppendOnceTable(
            spark, f"{path}/failed", FAILED_RESPONSES_SCHEMA, "batch"
        )

    def writer(self, trip_pages: DataFrame) -> DataStreamWriter:
        return for_each_batch(trip_pages, self._absorb, self.counts.path)

    def read(self) -> DataFrame:
        return self.counts.read().drop("fetched_at", "attempt", "first_day")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(self._counted(batch_df)) as parsed_df:
            failed_df = parsed_df.filter(F.isnotnull("error")).select(
                *batch_df.columns, "error"
            )
            self.failed.append_as(failed_df, batch_id)
            self.counts.fold(
                parsed_df.filter(F.isnull("error")).drop(
                    "error", "http_status", "body"
                ),
                lambda existing_df, updates_df: max_row_per_key(
                    existing_df.unionByName(updates_df), REQUEST_KEY, _RECENCY_COLUMNS
                ),
                batch_id,
            )

    def _counted(self, trip_pages: DataFrame) -> DataFrame:
        """Add an `error` column, and replace the body of each successful response with trip counts."""
        assigned_trips = F.filter(
            "entries", lambda trip: is_assigned(self.rules, trip["driverId"])
        )
        derived_columns = {
            "assigned_trips": F.coalesce(F.array_size(assigned_trips), F.lit(0)),
            "total_trips": F.coalesce(F.array_size("entries"), F.lit(0)),
            "first_day": localtime.local_date("period_start_ms", self.rules.zone),
        }
        return parse_attempts(trip_pages).withColumns(derived_columns).drop("entries")


class FetchHealth:
    """Maintains failure, throttling and retry counts per endpoint over sliding windows in UTC.

    Late responses are never dropped. Responses are deduplicated against the keys in the `seen` table
    instead of Spark's state store, and each batch reads only the date partitions that it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "30 minutes",
        slide: str = "10 minutes",
    ):
        self.length, self.slide = length, slide
        self.table = VersionedTable(spark, path, FETCH_HEALTH_SCHEMA, "window_date")
        self.seen = VersionedTable(
            spark, f"{path}/seen", SEEN_RESPONSES_SCHEMA, "fetch_date"
        )

    def writer(self, list_pages: DataFrame, trip_pages: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            union_responses(list_pages, trip_pages), self._absorb, self.table.path
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("window_date")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and add it to the windowed counts.

        Counts are written before `seen` for idempotency: a retried batch either skips that write
        or finds the same unseen keys.
        """
        dated_df = batch_df.withColumn("fetch_date", F.col("fetched_at").cast("date"))
        deduplicated_df = (
            dated_df.withColumn("good", responses.is_good())
            .drop("body")
            .dropDuplicates(_RESPONSE_KEY)
        )
        with temporary_table(
            deduplicated_df.join(self.seen.read_beside(dated_df), _RESPONSE_KEY, "anti")
        ) as unseen_df:
            self.table.fold(self._windows(unseen_df), self._add_up, batch_id)
            self.seen.append(unseen_df, batch_id)

    def _windows(self, responses_df: DataFrame) -> DataFrame:
        window_start = F.col("window.start")
        return (
            responses_df.groupBy(
                "source", F.window("fetched_at", self.length, self.slide)
            )
            .agg(
                F.count("*").alias("responses"),
                F.count_if(~F.col("good")).alias("failures"),
                F.count_if(F.col("http_status") == responses.HTTP_THROTTLED).alias(
                    "throttled"
                ),
                F.count_if(F.col("attempt") > 1).alias("retries"),
            )
            .withColumns(
                {"window_start": window_start, "window_date": window_start.cast("date")}
            )
        )

    @staticmethod
    def _add_up(existing_df: DataFrame, window_counts_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(window_counts_df, allowMissingColumns=True)
            .groupBy("source", "window_start", "window_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("responses", "failures", "throttled", "retries")
                )
            )
            .withColumn("failure_rate", F.col("failures") / F.col("responses"))
        )
