"""Jobs that maintain the safety score table and its weekly history."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import compress
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions import localtime
from roadtally.operators.scores import (
    SCORE_KEY,
    collect_distinct_events,
    event_pivot_aggs,
    explode_events,
    weekly_scores,
)
from roadtally.plans.merging import upsert_changed_rows
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import AppendOnceTable
from roadtally.sinks.versioned import VersionedTable
from roadtally.workspace import materialize_partitioned, run_concurrently

SCORE_TABLE_SCHEMA = f"{schemas.SCORES}, action STRING, first_day DATE"

_SCORE_VALUE_COLUMNS = (
    "tag_score",
    "drive_time_milliseconds",
    "drive_distance_meters",
    "behaviors",
    "speeding",
)
# Fallback partition for scores whose start time cannot be parsed.
_UNKNOWN_DATE = date(1970, 1, 1)
_TAG_WEEK_KEY = ["week_start", "tag_id"]
_EVENT_COLUMN_PREFIX = "event_"


class ScoreTable:
    """Deduplicated scores, partitioned by period start date and updated by upsert.

    The API revises a score when late trips arrive. `action` records a score's last change:
    `inserted`, `updated`, or `kept` if unchanged since it was loaded.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.table = VersionedTable(spark, path, SCORE_TABLE_SCHEMA, "first_day")

    def load(self, scores: DataFrame) -> None:
        """Deduplicate the scores and overwrite the `first_day` partitions they cover."""
        self.table.replace(
            self._dated(scores.distinct()).withColumn("action", F.lit("kept"))
        )

    def merge(self, scores: DataFrame) -> int:
        """Upsert the output of `parse_scores`; return the number of new or changed scores."""
        return upsert_changed_rows(
            self.table, self._dated(scores), SCORE_KEY, _SCORE_VALUE_COLUMNS
        )

    def _dated(self, scores: DataFrame) -> DataFrame:
        first_day = localtime.local_date(
            localtime.parse_iso("start_time"), self.rules.zone
        )
        return scores.withColumn(
            "first_day", F.coalesce(first_day, F.lit(_UNKNOWN_DATE))
        )


def _encode_event_column(event: str) -> str:
    """Return a column name that cannot collide with a key column or, ignoring case, another event's column."""
    return _EVENT_COLUMN_PREFIX + quote(event, safe="")


def _decode_event_column(column: str) -> str:
    return unquote(column.removeprefix(_EVENT_COLUMN_PREFIX))


def _group_weeks_by_event_set(events: DataFrame) -> list[tuple[list[str], list[date]]]:
    """Return each distinct set of event names with the weeks that have it.

    The size of the collected result is bounded by the number of weeks.
    """
    event_names = collect_distinct_events(events)
    has_event = [F.bool_or(F.col("event") == name) for name in event_names]
    event_sets = (
        events.groupBy("week_start")
        .agg(F.array(*has_event).alias("present"))
        .groupBy("present")
        .agg(F.collect_list("week_start"))
    )
    return [
        (list(compress(event_names, mask)), weeks)
        for mask, weeks in event_sets.collect()
    ]


class ScoreHistory:
    """One row per week and tag, with a column `event_<name>` for each event of that week.

    Event names are lowercased because columns cannot differ only by case. A week's files contain
    only that week's event columns; schemas are merged on read, and missing columns are null.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.table = AppendOnceTable(
            spark, path, "tag_id STRING, week_start DATE", "week_start"
        )

    def append(self, scores: DataFrame) -> int:
        """Append the weeks that are not stored yet; return the number of rows written.

        Weeks with the same events are written together, so the job count scales with the number of
        distinct schemas rather than the number of weeks. Each write reads only its own partitions.
        """
        is_new = ~F.col("week_start").isin(self.table.partitions())
        new_scores = weekly_scores(
            scores, "behaviors", "speeding", rules=self.rules
        ).filter(is_new)
        lowercase_event = F.translate("event", ascii_uppercase, ascii_lowercase)
        named_events = explode_events(new_scores, self.rules).dropna(subset="event")
        events = materialize_partitioned(
            named_events.select(
                *_TAG_WEEK_KEY, lowercase_event.alias("event"), "event_count"
            ),
            "week_start",
        )
        writes = [
            partial(self._append_alike, events, event_names, weeks)
            for event_names, weeks in _group_weeks_by_event_set(events)
        ]
        return sum(run_concurrently(self.table.spark, *writes))

    def _append_alike(
        self, events: DataFrame, event_names: Sequence[str], weeks: Sequence[date]
    ) -> int:
        pivot_aggs = event_pivot_aggs(
            {name: _encode_event_column(name) for name in event_names}
        )
        return self.table.append(
            events.filter(F.col("week_start").isin(*weeks))
            .groupBy(*_TAG_WEEK_KEY)
            .agg(*pivot_aggs)
        )

    def read(self) -> DataFrame:
        return self.table.read(evolving=True)

    def cells(self) -> DataFrame:
        """Unpivot the history to long format: one row per week, tag and event with a non-null count."""
        wide = self.read()
        event_structs = [
            F.struct(
                F.lit(_decode_event_column(name)).alias("event"),
                F.col(f"`{name}`").alias("event_count"),
            )
            for name in wide.columns
            if name not in _TAG_WEEK_KEY
        ]
        event_array = F.array(*event_structs).cast(
            "ARRAY<STRUCT<event: STRING, event_count: BIGINT>>"
        )
        return wide.select(*_TAG_WEEK_KEY, F.inline(event_array)).dropna(
            subset="event_count"
        )
