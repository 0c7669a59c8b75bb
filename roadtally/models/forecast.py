"""Forecast daily trip counts per group, as a baseline for detecting incomplete loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators.assignment import count_by_group
from roadtally.operators.periods import Period
from roadtally.operators.trips import with_trip_date
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize


def daily_trips(
    trips: DataFrame, members: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count `actual_trips` per day of `period` for each group name with trips, filling missing days with 0."""
    period_trips = with_trip_date(
        trips.filter(period.holds(F.col("start_ms"), rules.zone)), rules
    )
    counts = materialize(
        count_by_group(period_trips, members, "trip_date", rules=rules)
    )
    all_dates = F.explode(F.sequence(F.lit(period.first_day), F.lit(period.last_day)))
    date_spine = (
        counts.select("group_name").distinct().withColumn("trip_date", all_dates)
    )
    return date_spine.join(counts, ["group_name", "trip_date"], "left").select(
        "group_name",
        "trip_date",
        F.coalesce("total_trips", F.lit(0)).alias("actual_trips"),
    )


def forecast_daily_trips(daily_counts: DataFrame, training_period: Period) -> DataFrame:
    """Fit on `training_period` only and return the later `daily_trips` rows with `forecast_trips` added.

    The forecast is the group's linear trend times a day-of-week seasonal factor. The factor is a
    median, so holidays do not pull it down. Each window partition holds one row per day.
    """
    group_window = Window.partitionBy("group_name")
    weekday_window = Window.partitionBy("group_name", F.weekday("trip_date"))
    training_trips = F.when(
        F.col("trip_date").between(training_period.first_day, training_period.last_day),
        F.col("actual_trips"),
    )
    week_index = F.floor(F.datediff("trip_date", F.lit(training_period.first_day)) / 7)
    linear_trend = (
        F.regr_intercept(training_trips, week_index).over(group_window)
        + F.regr_slope(training_trips, week_index).over(group_window) * week_index
    )
    weekday_factor = F.percentile(
        F.when(F.col("trend") > 0, training_trips / F.col("trend")), 0.5
    ).over(weekday_window)
    return (
        daily_counts.withColumn("mean", F.avg(training_trips).over(group_window))
        .withColumn("trend", F.greatest(F.coalesce(linear_trend, "mean"), F.lit(0)))
        .withColumn(
            "forecast_trips", F.col("trend") * F.coalesce(weekday_factor, F.lit(1))
        )
        .filter((F.col("trip_date") > training_period.last_day) & (F.col("mean") > 0))
        .drop("mean", "trend")
    )
