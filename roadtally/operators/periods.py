"""Reporting periods, given either as job arguments or as rows in a queue of requested runs."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import create_empty_df
from roadtally.workspace import materialize_with_metrics


class InvalidPeriod(ValueError):
    """Raised when the given dates do not form a valid reporting period or set of periods."""


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive range of whole local days."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise InvalidPeriod(f"the range {self} is reversed")

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    def __contains__(self, day: date) -> bool:
        return self.first_day <= day <= self.last_day

    @classmethod
    def week_of(cls, day: date) -> "Period":
        """Return the Monday-to-Sunday week that contains `day`."""
        year, week, _ = day.isocalendar()
        return cls(
            date.fromisocalendar(year, week, 1), date.fromisocalendar(year, week, 7)
        )

    @classmethod
    def previous_week(cls, as_of: datetime, zone: str = DEFAULT_RULES.zone) -> "Period":
        """Return the last complete week in `zone` at `as_of`. A naive `as_of` is treated as UTC."""
        instant = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        return cls.week_of(
            instant.astimezone(ZoneInfo(zone)).date() - timedelta(weeks=1)
        )

    @classmethod
    def from_numbers(cls, date_parts: Sequence[int]) -> "Period":
        """Build a period from the day, month and year of its first day, followed by those of its last."""
        if len(date_parts) != 6:
            raise InvalidPeriod(f"a range takes six numbers, not {len(date_parts)}")
        try:
            days = [date(*reversed(date_parts[:3])), date(*reversed(date_parts[3:]))]
        except (ValueError, OverflowError) as error:
            raise InvalidPeriod(
                f"{tuple(date_parts)} are not two calendar dates: {error}"
            ) from error
        return cls(*days)

    def weeks(self) -> list["Period"]:
        """Return every Monday-to-Sunday week that overlaps this period."""
        monday = Period.week_of(self.first_day).first_day
        offsets = range(0, (self.last_day - monday).days + 1, 7)
        return [Period.week_of(monday + timedelta(days=offset)) for offset in offsets]

    def start_ms(self, zone: str) -> Column:
        """Return the inclusive start of the period in epoch milliseconds."""
        return localtime.day_start_ms(localtime.date_literal(self.first_day), zone)

    def end_ms(self, zone: str) -> Column:
        """Return 23:59:59.000 on the last day, the end time used in API requests."""
        return localtime.day_end_ms(localtime.date_literal(self.last_day), zone)

    def stop_ms(self, zone: str) -> Column:
        """Return the exclusive end of the period in epoch milliseconds."""
        return localtime.day_start_ms(
            F.date_add(localtime.date_literal(self.last_day), 1), zone
        )

    def holds(self, epoch_ms: Column, zone: str) -> Column:
        """Check whether `epoch_ms` is within the period. The bounds are pushed down to the file scan."""
        return (epoch_ms >= self.start_ms(zone)) & (epoch_ms < self.stop_ms(zone))


def require_distinct_last_days(periods: Sequence[Period]) -> list[date]:
    """Return the periods' last days, which must be unique because each identifies a load."""
    if not periods:
        raise InvalidPeriod("no period was given")
    last_days = [period.last_day for period in periods]
    [(day, count)] = Counter(last_days).most_common(1)
    if count > 1:
        raise InvalidPeriod(
            f"{count} periods end on {day}, but the last day identifies a load"
        )
    return last_days


def create_date_df(spark: SparkSession, **columns: Sequence[date]) -> DataFrame:
    """Create a DataFrame of date columns from job arguments."""
    rows = [
        "(" + ", ".join(f"DATE '{day}'" for day in days) + ")"
        for days in zip(*columns.values())
    ]
    if not rows:
        return create_empty_df(spark, ", ".join(f"{name} DATE" for name in columns))
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(*columns)


def is_calendar_week() -> Column:
    """Check whether `first_day` and `last_day` are the Monday and Sunday of the same week."""
    return F.expr("weekday(first_day) = 0 AND datediff(last_day, first_day) = 6")


def week_to_period(df: DataFrame) -> DataFrame:
    """Replace `week_start` with that week's `first_day` and `last_day`."""
    with_last_day_df = df.withColumn("last_day", F.date_add("week_start", 6))
    return with_last_day_df.withColumnRenamed("week_start", "first_day")


@dataclass(frozen=True)
class Periods:
    """The periods covered by one query plan. They may overlap, but their last days are unique.

    Attributes:
        frame: One row per period, with `first_day` and `last_day`.
        span: The period that encloses all of them, used to prune scans.
        single: Whether there is exactly one period, equal to `span`.
        weekly: Whether every period is a Monday-to-Sunday week.
    """

    frame: DataFrame
    span: Period
    single: bool
    weekly: bool

    @classmethod
    def of(cls, spark: SparkSession, periods: Sequence[Period]) -> "Periods":
        first_days = [period.first_day for period in periods]
        last_days = require_distinct_last_days(periods)
        return cls(
            create_date_df(spark, first_day=first_days, last_day=last_days),
            Period(min(first_days), max(last_days)),
            single=len(periods) == 1,
            weekly=all(
                period == Period.week_of(period.first_day) for period in periods
            ),
        )

    @classmethod
    def freeze(cls, periods_df: DataFrame) -> "Periods | None":
        """Materialize the periods so that all downstream steps see the same rows. Return None if empty."""
        periods_df, metrics = materialize_with_metrics(
            periods_df.select("first_day", "last_day"),
            periods=F.count("*"),
            first_day=F.min("first_day").cast("string"),
            last_day=F.max("last_day").cast("string"),
            weeks=F.count_if(is_calendar_week()),
        )
        if not metrics["periods"]:
            return None
        span = Period(
            date.fromisoformat(metrics["first_day"]),
            date.fromisoformat(metrics["last_day"]),
        )
        return cls(
            periods_df,
            span,
            metrics["periods"] == 1,
            metrics["periods"] == metrics["weeks"],
        )

    def attach(self, daily_df: DataFrame, day_column: str) -> DataFrame:
        """Join each row of daily totals to every period that contains its day.

        Using the month as a join key turns this range join into an equi-join for periods of any length.
        """
        months = F.sequence(
            F.trunc("first_day", "month"), "last_day", F.expr("INTERVAL 1 MONTH")
        )
        return (
            daily_df.withColumn("month", F.trunc(day_column, "month"))
            .join(self.frame.withColumn("month", F.explode(months)), "month")
            .filter(F.col(day_column).between(F.col("first_day"), F.col("last_day")))
            .drop("month")
        )


def cutoff_timestamp(last_day: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the timestamp that identifies a period's rows in the target table."""
    if rules.fixed_offset_hours is None:
        return localtime.end_of_day(last_day)
    end_ms = localtime.day_end_ms(last_day, rules.zone)
    return localtime.to_fixed_offset_timestamp(end_ms, rules.fixed_offset_hours)


def require_recognizable_cutoffs(periods: Periods, rules: Rules) -> None:
    """Raise if a fixed offset shifts a cutoff to another date, where later runs would not find it."""
    if rules.fixed_offset_hours is None:
        return
    last_day = F.col("last_day")
    if not periods.frame.filter(
        cutoff_timestamp(last_day, rules).cast("date") != last_day
    ).isEmpty():
        raise InvalidPeriod(
            f"{rules.fixed_offset_hours} hours behind UTC, a cutoff falls on another day"
        )


def _parse_date_argument(offset: int) -> Column:
    day, month, year = (
        F.get("args", offset + index).try_cast("int") for index in range(3)
    )
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(date.min.year, date.max.year), midnight.cast("date"))


def resolve_requested_periods(
    runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a validation `status` to each run, plus `first_day` and `last_day` when it is `ok`.

    A run without arguments is `scheduled` and defaults to the week before it was requested.
    Any other run must provide the day, month and year of both the first and the last day.
    """
    is_scheduled = F.size("args") == 0
    request_week = localtime.local_week(
        localtime.to_ms(F.col("requested_at")), rules.zone
    )
    parsed_df = runs.withColumns(
        {
            "scheduled": is_scheduled,
            "first_day": F.when(is_scheduled, F.date_sub(request_week, 7)).otherwise(
                _parse_date_argument(0)
            ),
            "last_day": F.when(is_scheduled, F.date_sub(request_week, 1)).otherwise(
                _parse_date_argument(3)
            ),
        }
    )
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    status = (
        F.when(is_scheduled, "ok")
        .when(F.size("args") != 6, "wrong_count")
        .when(
            F.exists("args", lambda arg: arg.isNull() | ~arg.rlike(r"\A[0-9]+\z")),
            "not_integer",
        )
        .when(first_day.isNull() | last_day.isNull(), "invalid_date")
        .when(first_day > last_day, "reversed")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return parsed_df.withColumn("status", status).withColumns(
        {"first_day": F.when(is_ok, first_day), "last_day": F.when(is_ok, last_day)}
    )


def with_period_bounds(periods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each period's bounds in the API's formats (ISO 8601, epoch milliseconds) and its cutoff."""
    start_ms = localtime.day_start_ms("first_day", rules.zone)
    end_ms = localtime.day_end_ms("last_day", rules.zone)
    return periods.withColumns({"start_ms": start_ms, "end_ms": end_ms}).withColumns(
        {
            "start_iso": localtime.format_iso(F.col("start_ms")),
            "end_iso": localtime.format_iso(F.col("end_ms")),
            "cutoff_ts": cutoff_timestamp(F.col("last_day"), rules),
        }
    )


def get_loaded_days(loaded_df: DataFrame) -> DataFrame:
    """Return the `last_day` of every loaded period.

    Only the date is compared, because cutoffs written with a fixed offset are an hour early during
    daylight saving time.
    """
    return loaded_df.select(
        F.col("cutoff_ts").cast("date").alias("last_day")
    ).distinct()


def get_pending_runs(requests: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Return the earliest valid run for each last day that has not been loaded.

    `requests` is the output of `resolve_requested_periods`.
    """
    return (
        requests.filter(F.col("status") == "ok")
        .groupBy("last_day")
        .agg(F.min(F.struct("requested_at", "run_id", "first_day")).alias("earliest"))
        .join(loaded_days, "last_day", "left_anti")
        .select("earliest.run_id", "earliest.first_day", "last_day")
    )


def get_rejected_runs(requests: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Return the runs excluded by `get_pending_runs`, each with its rejection `reason`."""
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("stored"), "already_loaded")
        .otherwise("same_last_day")
    )
    return (
        requests.join(get_pending_runs(requests, loaded_days), "run_id", "left_anti")
        .join(
            loaded_days.distinct().withColumn("stored", F.lit(True)), "last_day", "left"
        )
        .select("run_id", "requested_at", "args", reason.alias("reason"))
    )
