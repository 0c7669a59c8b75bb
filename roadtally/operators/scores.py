"""Flatten and pivot the API's nested safety scores."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.evaluation import evaluate_once
from roadtally.functions.nested import behavior_count, other_behavior_count, speeding_ms
from roadtally.functions.units import hours, meters_to_km
from roadtally.operators.groups import Groups
from roadtally.operators.history import LEGACY_OFFSET_HOURS
from roadtally.operators.periods import Period, is_calendar_week
from roadtally.rules import DEFAULT_RULES, Rules

REQUEST_COLUMNS = ("score_type", "start_time", "end_time")
SCORE_KEY = ("tag_id", *REQUEST_COLUMNS)
MEASURE_COLUMNS = ("tag_score", "drive_hours", "drive_km")

_ENTRIES_SCHEMA = "ARRAY<STRUCT<event: STRING, amount: BIGINT>>"


def measures() -> list[Column]:
    """Return the expressions for `MEASURE_COLUMNS`, converted to reporting units."""
    return [
        F.col("tag_score"),
        hours(F.col("drive_time_milliseconds")).alias("drive_hours"),
        meters_to_km(F.col("drive_distance_meters")).alias("drive_km"),
    ]


def with_list_totals(scores: DataFrame) -> DataFrame:
    """Replace both nested arrays with their totals over all types, `behavior_count` and `speeding_ms`."""
    totals = {"behavior_count": behavior_count(), "speeding_ms": speeding_ms()}
    return scores.withColumns(totals).drop("behaviors", "speeding")


def is_request_for(period: Period, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a score, or a page of scores, has the configured type and covers exactly `period`."""
    return (
        (F.col("score_type") == rules.score_type)
        & (F.col("start_time") == localtime.format_iso(period.start_ms(rules.zone)))
        & (F.col("end_time") == localtime.format_iso(period.end_ms(rules.zone)))
    )


def explode_events(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode both nested arrays into rows with `event`, `event_count` and `duration_ms`.

    Each behavior and each top-speed entry produces a row. A score without behaviors gets a null
    placeholder row so that it is never dropped. The arrays are concatenated first, so a single
    scan flattens both.
    """
    behaviors = F.arrays_zip("behaviors.behavior_type", "behaviors.count").cast(
        _ENTRIES_SCHEMA
    )
    speeding = F.arrays_zip(
        "speeding.speeding_type", "speeding.duration_milliseconds"
    ).cast(_ENTRIES_SCHEMA)
    entries = F.concat(
        F.when(F.array_size("behaviors") > 0, behaviors).otherwise(
            F.array(F.lit(None))
        ),
        F.coalesce(speeding, F.array()),
    )
    is_behavior = F.col("index") < F.col("behavior_rows")
    event = F.col("entry.event")
    amount = F.col("entry.amount")
    return (
        scores.withColumn(
            "behavior_rows", F.greatest(F.array_size("behaviors"), F.lit(1))
        )
        .select("*", F.posexplode(entries).alias("index", "entry"))
        .filter(is_behavior | (event == rules.top_speed_type))
        .withColumns(
            {
                "event": event,
                "event_count": F.when(is_behavior, amount),
                "duration_ms": F.when(~is_behavior, amount),
            }
        )
        .drop("behaviors", "speeding", "behavior_rows", "index", "entry")
    )


def flatten_events(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flatten scores to long format: one row per behavior entry (count) or top-speed entry (hours)."""
    events = explode_events(
        scores.select(*SCORE_KEY, *measures(), "behaviors", "speeding"), rules
    )
    return events.withColumn("duration_hours", hours(F.col("duration_ms"))).drop(
        "duration_ms"
    )


def filter_reported_events(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows with a null event, and thus scores with no events, unless `rules.keep_eventless` is set."""
    return events if rules.keep_eventless else events.filter(F.isnotnull("event"))


def event_amount(event: str) -> Column:
    """Return the count of an `explode_events` row for `event`: 0 if missing, null for other events."""
    return F.when(
        F.equal_null("event", F.lit(event)), F.coalesce("event_count", F.lit(0))
    )


def event_pivot_aggs(
    event_columns: Mapping[str, str], fill: int | None = None
) -> list[Column]:
    """Build aggregates that pivot `event` and `event_count`, given each event's column name.

    Missing events default to `fill`. Unlike `GroupedData.pivot`, this needs only one shuffle and
    can give distinct column names to events that differ only in case.
    """
    default = F.lit(fill)
    return [
        F.coalesce(F.sum(event_amount(event)), default).alias(name)
        for event, name in event_columns.items()
    ]


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks, since event names may contain any character."""
    return "`" + column.replace("`", "``") + "`"


def resolve_event_column_names(
    events: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map each event to a unique column name, adding a numeric suffix on collision.

    Column names are case-insensitive in Spark, Parquet readers and most databases, so `HarshBrake`
    collides with `harshBrake`.
    """
    used_names = {name.lower() for name in reserved} | {""}
    event_columns = {}
    for event in events:
        column, suffix = event, 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{event}_{suffix}"
        used_names.add(column.lower())
        event_columns[event] = column
    return event_columns


def collect_distinct_events(events: DataFrame) -> list[str]:
    """The values of `event`, sorted. Like any pivot, fails beyond `spark.sql.pivotMaxValues`."""
    max_values = int(events.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = events.select("event").dropna().distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"over {max_values} event names are too many for columns; use the long table"
        )
    return sorted(
        (row.event for row in rows), key=lambda name: (name.lower(), name.swapcase())
    )


def pivot_events(
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fill: int | None = None,
    discover: bool = False,
) -> DataFrame:
    """Pivot scores to the scorecard's wide format: one row per score and one column per event.

    Counts from duplicate entries and duplicate scores are summed. Top-speed entries have no count,
    so their column only distinguishes presence (0) from absence. With `discover`, every event in
    the data gets a column.
    """
    events = filter_reported_events(flatten_events(scores, rules), rules)
    event_names = collect_distinct_events(events) if discover else rules.events
    event_columns = resolve_event_column_names(
        event_names, reserved=SCORE_KEY + MEASURE_COLUMNS
    )
    measure_aggs = [F.max(name).alias(name) for name in MEASURE_COLUMNS]
    return events.groupBy(*SCORE_KEY).agg(
        *measure_aggs, *event_pivot_aggs(event_columns, fill)
    )


def pivot_all_events(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot to wide format, keeping every distinct score, all event counts and the hours at top speed."""
    behaviors = [event for event in rules.events if event != rules.top_speed_type]
    return scores.select(
        *SCORE_KEY,
        *measures(),
        *(behavior_count(name).alias(name) for name in behaviors),
        other_behavior_count(*behaviors).alias("other_events"),
        hours(speeding_ms(rules.top_speed_type)).alias("max_speed_hours"),
    ).distinct()


def _pivot_group_scores(scores: DataFrame, groups: Groups, rules: Rules) -> DataFrame:
    """Pivot the scores of the groups' own tags. Other tags are filtered out before flattening."""
    group_scores_df = groups.attach(scores, "tag_id")
    column_mapping = {"tag_id": "group_id", "tag_score": "group_score"}
    return pivot_events(group_scores_df, rules).withColumnsRenamed(column_mapping)


def group_score_grid(
    scores: DataFrame, groups: Groups, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per group, scored period and score type, with the group's score if it has one."""
    end_ms = localtime.parse_iso("end_time")
    return (
        groups.repeat(scores.select(*REQUEST_COLUMNS).distinct())
        .join(
            _pivot_group_scores(scores, groups, rules),
            ["group_id", *REQUEST_COLUMNS],
            "left",
        )
        .select(
            "group_id",
            *REQUEST_COLUMNS,
            "group_name",
            "group_score",
            "drive_hours",
            "drive_km",
            localtime.local_timestamp(end_ms, rules.zone).alias("cutoff_ts"),
            localtime.to_fixed_offset_timestamp(end_ms, LEGACY_OFFSET_HOURS).alias(
                "fixed_cutoff_ts"
            ),
        )
    )


def with_period(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep scores of the configured type that span whole local days, and add `first_day` and `last_day`."""
    bounds_ms = evaluate_once(
        start_ms=localtime.parse_iso("start_time"),
        end_ms=localtime.parse_iso("end_time"),
    )
    date_columns = {
        "first_day": localtime.local_date("start_ms", rules.zone),
        "last_day": localtime.local_date("end_ms", rules.zone),
    }
    is_day_start = F.col("start_ms") == localtime.day_start_ms("first_day", rules.zone)
    is_day_end = F.col("end_ms") == localtime.day_end_ms("last_day", rules.zone)
    return (
        scores.filter(F.col("score_type") == rules.score_type)
        .select("*", bounds_ms)
        .withColumns(date_columns)
        .filter(is_day_start & is_day_end)
        .drop("start_ms", "end_ms")
    )


def filter_weekly_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep scores of the configured type that span exactly one local week, and add `week_start`."""
    weekly_df = with_period(scores, rules).filter(is_calendar_week())
    return weekly_df.withColumnRenamed("first_day", "week_start").drop("last_day")


def weekly_scores(
    scores: DataFrame, *measure_columns: Column | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `tag_id` and `week_start`. Only those keys and `measure_columns` are shuffled."""
    return (
        filter_weekly_scores(scores, rules)
        .select("tag_id", "week_start", *measure_columns)
        .distinct()
    )
